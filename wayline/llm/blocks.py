"""Partitioning of rows into blocks that each fit in a task's memory.

A block is read several times, and recomputed after executor loss, so block assignment must be
deterministic. Hashing a row's values achieves that at no cost, but colocates duplicates. If those would
overflow a block, rows are partitioned by position instead and materialised to keep the assignment stable.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from wayline.storage.scratch import materialize


class SizeStats(NamedTuple):
    """A table's row count, its total size, and the size of the largest multi-row group sharing a key."""

    rows: int
    size: int
    heaviest_group: int


def compute_size_stats(df: DataFrame, key: Column, size: Column) -> SizeStats:
    """Compute size statistics in one pass; only keys and partial aggregates are shuffled."""
    groups_df = df.groupBy(key.alias("key")).agg(
        count("*").alias("rows"), F.sum(size).alias("size")
    )
    stats_df = groups_df.agg(
        F.sum("rows"), F.sum("size"), F.max(when(col("rows") > 1, col("size")))
    )
    return SizeStats(*(value or 0 for value in stats_df.first()))


def assign_blocks_by_key(df: DataFrame, key: Column, block_count: int) -> DataFrame:
    """Add a ``block`` column computed as the hash ``key`` modulo ``block_count``."""
    return df.withColumn("block", pmod(key, lit(block_count)))


def deal_by_position(df: DataFrame, block_count: int) -> DataFrame:
    """Add a ``block`` column based on row position, so that even duplicates spread across all blocks."""
    return materialize(
        assign_blocks_by_key(df, xxhash64(monotonically_increasing_id()), block_count)
    ).frame
