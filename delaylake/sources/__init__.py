"""Readers for flight data sources: CSV directory trees, Parquet extracts and topics."""
