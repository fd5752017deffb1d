"""Bounded-size sketches that approximate quantiles and frequent items without counting every value."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    floor,
    inline,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    when,
)

from wayline.functions.rows import sum_or_zero

# Number of per-task sketches combined in each intermediate merge, before the final merge.
MERGE_FAN_IN = 512

# A KLL sketch of this size takes about 50 kB and has a normalised rank error of about 0.15%.
QUANTILE_SKETCH_SIZE = 2000


def _merge_group() -> Column:
    return floor(spark_partition_id() / MERGE_FAN_IN)


def quantile_sketches(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return, per ``by`` group, the row count ``rows`` and a KLL sketch in place of each integer column."""
    sketches = (
        kll_sketch_agg_bigint(c, QUANTILE_SKETCH_SIZE).alias(c) for c in columns
    )
    partial_df = df.groupBy(*by, _merge_group()).agg(
        count("*").alias("rows"), *sketches
    )
    return merge_quantile_sketches(partial_df, columns, by)


def merge_quantile_sketches(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Merge the output of :func:`quantile_sketches` into coarser groups."""
    merged_sketches = (
        kll_merge_agg_bigint(c, QUANTILE_SKETCH_SIZE).alias(c) for c in columns
    )
    return df.groupBy(*by).agg(sum_or_zero("rows").alias("rows"), *merged_sketches)


def percentile_from_sketch(sketch: str, p: float) -> Column:
    """Return the approximate ``p`` quantile without interpolation, or null if the sketch is empty."""
    quantile = kll_sketch_get_quantile_bigint(sketch, lit(float(p)))
    return when(kll_sketch_get_n_bigint(sketch) > 0, quantile).cast("double")


def frequent_items(
    df: DataFrame, column: str, support: float, error: float
) -> DataFrame:
    """Return ``column`` and its count ``estimate`` for values whose relative frequency exceeds ``support``.

    Counts are accurate to within ``error`` times the non-null row count, and no value with frequency
    below ``support - error`` is reported. Each task keeps a Misra-Gries sketch whose size depends
    only on ``error``, and only the sketches are shuffled.
    """
    if not 0 < error < support < 1:
        raise ValueError("expected 0 < error < support < 1")
    max_reported = math.ceil(1 / (support - error))
    max_tracked = max(max_reported, math.ceil(8 / error))
    sketches_df = (
        df.filter(col(column).isNotNull())
        .groupBy(_merge_group())
        .agg(
            expr(f"approx_top_k_accumulate(`{column}`, {max_tracked})").alias(
                "summary"
            ),
            count("*").alias("rows"),
        )
    )
    # Group by a constant so that empty input, which has no sketches to combine, produces no rows.
    merged_df = sketches_df.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(summary, {max_tracked})").alias("summary"),
        F.sum("rows").alias("rows"),
    )
    # The sketch never underestimates, so no frequent value falls below the threshold.
    return (
        merged_df.select(
            "rows", inline(expr(f"approx_top_k_estimate(summary, {max_reported})"))
        )
        .filter(col("count") > support * col("rows"))
        .select(col("item").alias(column), col("count").alias("estimate"))
    )
