"""Write results as Parquet tables and read them back for downstream steps.

The caller's output directory is never overwritten as a whole; only the job's own tables inside it
are.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from wayline.session import run_concurrently
from wayline.storage.files import join_path

# The directory name Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class WrittenTable:
    """A newly written table and the metrics collected during the write."""

    spark: SparkSession
    path: str
    schema: StructType
    metrics: dict[str, Any]

    @property
    def rows(self) -> int:
        """The number of rows written."""
        return self.metrics["rows"]

    @cached_property
    def frame(self) -> DataFrame:
        """The table read back, with truncated lineage and size statistics for the planner."""
        return self.read(self.spark)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table in the given session."""
        return spark.read.schema(self.schema).parquet(self.path)


def _write(
    df: DataFrame, path: str, mode: str, metrics: Mapping[str, Column]
) -> WrittenTable:
    observation = Observation()
    observed_df = df.observe(
        observation,
        count("*").alias("rows"),
        *(aggregate.alias(name) for name, aggregate in metrics.items()),
    )
    observed_df.write.mode(mode).parquet(path)
    return WrittenTable(df.sparkSession, path, df.schema, observation.get)


def create_table(df: DataFrame, path: str, **metrics: Column) -> WrittenTable:
    """Write ``df`` to a new ``path``, collecting the aggregate ``metrics`` during the write."""
    return _write(df, path, "errorifexists", metrics)


def write_table(df: DataFrame, folder: str, name: str) -> WrittenTable:
    """Write ``df`` as the table ``name`` in ``folder``, overwriting any existing table."""
    return _write(df, join_path(folder, name), "overwrite", {})


def write_tables(folder: str, **tables: DataFrame) -> dict[str, WrittenTable]:
    """Write independent tables concurrently, each under its name in ``folder``."""
    write_tasks = {
        name: partial(write_table, df, folder, name) for name, df in tables.items()
    }
    return run_concurrently(next(iter(tables.values())).sparkSession, write_tasks)


def write_partitioned(
    df: DataFrame,
    folder: str,
    name: str,
    by: Sequence[str],
    only: Sequence[int | None] | None = None,
) -> DataFrame:
    """Write ``df`` partitioned by the integer columns ``by`` and return the full table.

    If ``only`` is given, with one value per partition column, overwrite just that partition, even
    if ``df`` has no rows for it.
    """
    table_path = join_path(folder, name)
    if only is None:
        writer = df.hint("rebalance", *by).write.partitionBy(*by)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            table_path
        )
    else:
        partition_df, partition_dirs = df, []
        for column, value in zip(by, only, strict=True):
            partition_df = partition_df.filter(col(column).eqNullSafe(value))
            partition_dirs.append(
                f"{column}={NULL_PARTITION if value is None else int(value)}"
            )
        write_table(partition_df.drop(*by), table_path, "/".join(partition_dirs))
    return (
        df.sparkSession.read.schema(df.schema).parquet(table_path).select(*df.columns)
    )
