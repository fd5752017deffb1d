"""Group counts and top-k selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from wayline.operators.joins import join_skewed
from wayline.storage.scratch import materialize


def count_by(df: DataFrame, *keys: str) -> DataFrame:
    """Return ``keys`` and ``count``, sorted by descending count and then by key; nulls form their own group."""
    return df.groupBy(*keys).count().orderBy(desc("count"), *keys)


def top_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], k: int, output: str
) -> DataFrame:
    """Keep the first ``k`` rows of each group, adding their 1-based row number as ``output``.

    Spark applies the limit in every task before the shuffle, so a skewed group shuffles only each
    task's top ``k`` rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn(output, row_number).filter(col(output) <= k)


def top_k_per_group(
    df: DataFrame, by: Sequence[str], value: str, k: int, output: str
) -> DataFrame:
    """Keep each group's top ``k`` rows by descending ``value``, including ties, with their rank as ``output``.

    Any number of rows can share a rank, so the window computes ranks from the counts of distinct
    values, which are then joined back to the rows. ``df`` should be a materialised table.
    """
    counts_df = df.groupBy(*by, value).agg(count("*").alias("_tied"))
    top_values_df = top_per_group(counts_df, by, [desc(value)], k, output)
    running_count = F.sum("_tied").over(Window.partitionBy(*by).orderBy(desc(value)))
    ranks_df = top_values_df.withColumn(
        output, running_count - col("_tied") + 1
    ).filter(col(output) <= k)
    lookup_df = materialize(ranks_df.select(*by, value, col(output).cast("int"))).frame
    return join_skewed(df, lookup_df, [*by, value], null_safe=True)
