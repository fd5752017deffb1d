"""Read raw input as rows of ``line_id``, ``file_name`` and ``line_text``.

The input is either text files (a file, directory or glob, optionally compressed) or a line table:
a Parquet dataset with those three columns, at a path ending in ``.parquet``.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, lit, xxhash64

from wayline.operators.cumulative import number_rows
from wayline.sources import schemas


def is_line_table(path: str) -> bool:
    """Return whether ``path`` refers to a Parquet line table, based on its suffix."""
    return path.rstrip("/").endswith(".parquet")


def read_lines(
    spark: SparkSession,
    path: str,
    number_by: Literal["file", "delivery"] | None = None,
    with_paths: bool = False,
) -> DataFrame:
    """Read raw lines from text files or a line table.

    A line table already has IDs. Numbering text lines requires materializing them, so ``line_id``
    is null unless ``number_by`` is set: ``"file"`` numbers lines within each file, and
    ``"delivery"`` numbers them across all files, ordered by path.

    ``with_paths`` adds ``file_path`` to distinguish text files with the same name. For a line
    table, ``file_path`` equals ``file_name``.
    """
    if is_line_table(path):
        lines = spark.read.schema(schemas.to_ddl(schemas.LINES)).parquet(path)
        lines = lines.withColumn("file_path", col("file_name"))
    else:
        lines = with_file_position(spark.read.text(path))
        lines = (
            number_lines(lines, each_file=number_by == "file")
            if number_by
            else with_null_line_ids(lines)
        )
    return lines if with_paths else lines.drop("file_path")


def file_digests(lines: DataFrame) -> DataFrame:
    """Return ``file_path``, ``file_name`` and an order-independent ``digest`` of each file's lines."""
    hash_sums = (
        F.sum(xxhash64(lit(seed), "line_text").cast("decimal(38)")) for seed in range(2)
    )
    return lines.groupBy("file_path", "file_name").agg(
        concat_ws(":", count("*"), *hash_sums).alias("digest")
    )


def with_file_position(text_df: DataFrame) -> DataFrame:
    """Add the file name, path and split offset to rows from Spark's text source."""
    return text_df.select(
        "_metadata.file_name",
        "_metadata.file_path",
        "_metadata.file_block_start",
        col("value").alias("line_text"),
    )


def number_lines(
    lines: DataFrame, first: int = 1, each_file: bool = False
) -> DataFrame:
    """Assign consecutive line IDs, starting at ``first``, to the output of :func:`with_file_position`."""
    partition_columns = ["file_path"] if each_file else []
    numbered_df = number_rows(
        lines, "line_id", ["file_path", "file_block_start"], partition_columns
    )
    return numbered_df.withColumn("line_id", col("line_id") + first).select(
        *schemas.LINES, "file_path"
    )


def with_null_line_ids(lines: DataFrame) -> DataFrame:
    """Add null line IDs to the output of :func:`with_file_position`; use when order does not matter."""
    return lines.withColumn("line_id", lit(None).cast("bigint")).select(
        *schemas.LINES, "file_path"
    )
