"""Deduplication and upserts for versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from wayline.operators.joins import fits_broadcast, join_null_safe, join_skewed
from wayline.operators.sieve import BloomFilter
from wayline.storage.scratch import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with nulls sorting lowest.

    Unlike a window, the aggregation reduces keys with many versions before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return latest.select(
        *(name if name in keys else f"_row.{name}" for name in df.columns)
    )


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    version_col: str | None = None,
) -> DataFrame:
    """Upsert ``source``, which has one row per key, replacing all ``target`` rows with that key.

    Key comparison is null-safe. A source row whose ``version_col`` is lower than that of a matching
    target row is dropped as stale. The ``outcome`` column marks each result row as ``inserted``,
    ``updated`` or ``kept``.

    Matching keys are found first, without reading full rows. Most of a batch is usually new, so
    the matches tend to be small enough to broadcast, which avoids shuffling full rows. Otherwise,
    a Bloom filter on the source keys lets unaffected target rows bypass the joins.
    """
    key_casts = {key: col(key).cast(target.schema[key].dataType) for key in keys}
    materialized = materialize(source.withColumns(key_casts))
    source = materialized.frame
    version = col(version_col) if version_col else lit(0)
    source_versions = source.select(*keys, version.alias("_offered"))
    bloom_filter = (
        None
        if fits_broadcast(source_versions)
        else BloomFilter(source_versions, keys, materialized.rows)
    )
    target_versions = (
        bloom_filter.suspects(target)
        if bloom_filter
        else join_null_safe(target, source_versions, keys, "left_semi")
    )
    target_versions = target_versions.groupBy(*keys).agg(F.max(version).alias("_held"))
    outcome = when(col("_offered") < col("_held"), "stale").otherwise("updated")
    matches = join_null_safe(source_versions, target_versions, keys, "inner").select(
        *keys, outcome.alias("outcome")
    )
    matches = materialize(matches).frame

    updated_keys = matches.filter(col("outcome") == "updated").select(*keys)
    if bloom_filter and not fits_broadcast(updated_keys):
        unchanged_candidates = join_skewed(
            bloom_filter.suspects(target),
            updated_keys,
            keys,
            "left_anti",
            null_safe=True,
        )
        unchanged = bloom_filter.strangers(target).unionByName(unchanged_candidates)
    else:
        unchanged = join_skewed(target, updated_keys, keys, "left_anti", null_safe=True)
    changes = join_null_safe(source, matches, keys, "left").fillna(
        {"outcome": "inserted"}
    )
    return unchanged.withColumn("outcome", lit("kept")).unionByName(
        changes.filter(col("outcome") != "stale")
    )
