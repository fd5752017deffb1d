"""Data sources: stored Parquet tables and raw text feeds."""
