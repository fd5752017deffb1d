"""Table readers that use explicit schemas to avoid running a schema inference job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayline.sources import schemas
from wayline.storage.files import join_path


def table_path(data_dir: str, table_name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single file or a directory."""
    return join_path(data_dir, f"{table_name}.parquet")


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema declared for ``table_name``."""
    return spark.read.schema(schemas.to_ddl(schemas.TABLES[table_name])).parquet(path)


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a table by name from ``data_dir``."""
    return read_table(spark, table_path(data_dir, table_name), table_name)


def load_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Load multiple tables by name from ``data_dir``."""
    return [load_table(spark, data_dir, table_name) for table_name in table_names]
