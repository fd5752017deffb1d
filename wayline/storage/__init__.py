"""Storage layer for Parquet tables on any Spark-supported file system."""
