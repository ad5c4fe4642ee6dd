"""Batch jobs and reports: ingestion, gold tables, data quality checks, analyses and models."""
