"""Flight-delay analytics on Spark: batch history, live ingest, gold tables and reports."""

__version__ = "0.1.0"
