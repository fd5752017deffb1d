"""Count the matching pairs of an interval join without materialising them."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from wayline.session import choose_partition_count

# Wider buckets split fewer ranges across boundaries; narrower ones distribute hot keys better.
RANGES_PER_BUCKET = 3
# A Python worker holds one batch in memory at a time, and using many batches balances the partitions.
BATCHES_PER_PARTITION = 16


def count_range_pairs(
    left: DataFrame,
    right: DataFrame,
    by: Sequence[str],
    min_lag: int,
    max_lag: int,
    unlike: str | None = None,
) -> DataFrame:
    """Count, per ``by`` group, the ``pairs`` in which a ``right`` row follows a ``left`` row.

    Both inputs need integer ``time`` and ``value`` columns. A pair matches if the right row is
    ``min_lag`` to ``max_lag`` later, and ``lower`` counts the pairs in which it has the smaller value.
    Pairs with equal values in the ``unlike`` column are excluded. Equality is null-safe, and keys
    with no pairs are omitted. The inputs are counted first, so both should be materialised tables
    rather than expensive query plans.

    Time is split into buckets a few ranges wide, which distributes hot keys. Each row is shuffled
    once, to every bucket it overlaps, where range queries use sorted prefix sums over dyadic blocks
    of 1, 2, 4, ... time units. The cost scales with the number of rows, not the number of pairs.

    The shuffle carries one time per row and the value delta-encoded against it, which compresses
    well when both are timestamps. Batch, bucket and offset are derived after the shuffle.
    """
    range_width = max_lag - min_lag + 1
    bucket_width = RANGES_PER_BUCKET * range_width
    keys = list(by)
    exclusion_cols = [unlike] if unlike else []

    def explode_to_buckets(
        df: DataFrame, shift: int, length: int, is_right: bool
    ) -> DataFrame:
        start = col("time").cast("bigint") + shift
        steps = sequence(
            lit(0),
            floor((start + length - 1) / bucket_width) - floor(start / bucket_width),
        )
        value_delta = (col("value") - start).alias("excess")
        exploded_df = df.withColumns({"follows": lit(is_right), "step": explode(steps)})
        return exploded_df.select(
            *keys, *exclusion_cols, "follows", "step", start.alias("start"), value_delta
        )

    def count_in_buckets(pdf: pd.DataFrame) -> pd.DataFrame:
        counts = _count_pairs_within_groups(
            pdf, [*keys, "bucket"], range_width, bucket_width
        )
        if unlike:
            counts -= _count_pairs_within_groups(
                pdf, [*keys, "bucket", unlike], range_width, bucket_width
            )
        counts_pdf = pdf[keys].assign(pairs=counts[0], lower=counts[1])
        return counts_pdf.groupby(keys, dropna=False, sort=False, as_index=False).sum()

    partitions = choose_partition_count(left.sparkSession, left.count() + right.count())
    bucket = floor(col("start") / bucket_width) + col("step")
    batch = pmod(xxhash64(*keys, bucket), lit(BATCHES_PER_PARTITION * partitions))
    combined_df = explode_to_buckets(left, min_lag, range_width, False).union(
        explode_to_buckets(right, 0, 1, True)
    )
    partitioned_df = combined_df.repartition(partitions, batch).withColumn(
        "batch", batch
    )
    weighted_df = partitioned_df.groupBy(*partitioned_df.columns).agg(
        count("*").alias("weight")
    )
    derived_cols = {
        "bucket": bucket,
        "offset": col("start") - bucket * bucket_width,
        "value": expr("start + excess"),
    }
    bucketed_df = weighted_df.withColumns(derived_cols).drop("start", "step", "excess")

    schema = weighted_df.selectExpr(*keys, "weight AS pairs", "weight AS lower").schema
    counts_df = bucketed_df.groupBy("batch").applyInPandas(
        lambda pdf: count_in_buckets(pdf), schema
    )
    totals = (F.sum(name).alias(name) for name in ("pairs", "lower"))
    return counts_df.groupBy(*keys).agg(*totals).where("pairs > 0")


def _count_pairs_within_groups(
    pdf: pd.DataFrame, keys: list[str], range_width: int, bucket_width: int
) -> np.ndarray:
    """Return each row's total and lower-valued pair counts within its ``keys`` group.

    Each count is a prefix sum difference: right rows before the range end minus those before its start.
    """
    levels = bucket_width.bit_length()
    group_base = (
        pdf.groupby(keys, dropna=False, sort=False).ngroup().to_numpy() << levels
    )
    values, rank = np.unique(pdf["value"], return_inverse=True)
    offset, weight, is_right = (
        pdf[name].to_numpy() for name in ("offset", "weight", "follows")
    )
    start = group_base + offset.clip(min=0)
    end = group_base + (offset + range_width).clip(max=bucket_width)
    counts = np.zeros((2, len(pdf)), np.int64)
    for level in range(levels):
        sort_keys = (start[is_right] >> level) * len(values) + rank[is_right]
        order = np.argsort(sort_keys)
        sort_keys = sort_keys[order]
        prefix_sums = np.append(0, weight[is_right][order].cumsum())
        for bound, sign in ((end, 1), (start, -1)):
            query_idx = np.flatnonzero(~is_right & (bound >> level & 1 == 1))
            block_key = ((bound[query_idx] >> level) - 1) * len(values)
            sums = prefix_sums[
                np.searchsorted(
                    sort_keys,
                    [block_key, block_key + len(values), block_key + rank[query_idx]],
                )
            ]
            counts[:, query_idx] += sign * (sums[1:] - sums[0]) * weight[query_idx]
    return counts
