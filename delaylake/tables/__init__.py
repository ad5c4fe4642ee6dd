"""Storage layer: Parquet tables in the session catalog, and scratch space."""
