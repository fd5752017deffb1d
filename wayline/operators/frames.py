"""Helpers for building and combining DataFrames without joins."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, inline, lit


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def combine_single_rows(*frames: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row into exactly one row, with nulls for empty inputs."""
    unioned = union_all(frames)
    return unioned.agg(*(F.max(name).alias(name) for name in unioned.columns))


def typed_literal(value: object, data_type: str) -> Column:
    """Build a literal of a nested type with one Spark call instead of one per element."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_table(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence[object]]
) -> DataFrame:
    """Create a small DataFrame of literals, such as model weights, without starting a Python worker."""
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    fields = ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
    return spark.range(1, numPartitions=1).select(
        inline(typed_literal(records, f"array<struct<{fields}>>"))
    )
