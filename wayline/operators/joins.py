"""Skew-resistant joins using key salting."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

SALT_COLUMN = "_salt"

# Sample fraction for estimating key frequencies, and the row count below which salting is not worthwhile.
HOT_KEY_SAMPLE = 0.01
HOT_KEY_ROWS = 50_000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


@dataclass(frozen=True)
class SaltingPlan:
    """Salting plan for a table's hot keys; ``hot`` maps each salt bucket count to its key hashes.

    Salting affects only partitioning, never the join result: a key that the sample misses or
    whose hash collides with a hot key is still joined correctly.
    """

    on: Sequence[str]
    hot: Mapping[int, list[int]]

    @classmethod
    def detect(
        cls,
        rows: DataFrame,
        on: Sequence[str],
        partitions: int | None = None,
        at_most: float = math.inf,
    ) -> SaltingPlan:
        """Detect keys too large for one of ``partitions`` (default: the session's shuffle partitions).

        There are fewer hot keys than partitions. Each gets salt buckets in proportion to its row
        count, so the total is a small multiple of the partition count. Detection is skipped if
        ``at_most``, an upper bound on the row count, is too low for any key to be hot.
        """
        if at_most <= HOT_KEY_ROWS:
            return cls(on, {})
        partitions = partitions or int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        top_key_counts = dict(
            rows.select(xxhash64(*on).alias("key_hash"))
            .sample(fraction=HOT_KEY_SAMPLE, seed=0)
            .rollup("key_hash")
            .count()
            .orderBy(desc("count"))
            .take(partitions + 1)
        )
        skew_threshold = max(
            top_key_counts.pop(None, 0) / partitions, HOT_KEY_ROWS * HOT_KEY_SAMPLE
        )
        hot = defaultdict(list)
        for key_hash, sample_count in top_key_counts.items():
            if sample_count > skew_threshold:
                hot[
                    2 ** math.ceil(math.log2(4 * sample_count / skew_threshold))
                ].append(key_hash)
        return cls(on, hot)

    def spread(self, rows: DataFrame, by: Column) -> DataFrame:
        """Add a salt column: ``by`` modulo the key's number of salt buckets."""
        return rows.withColumn(SALT_COLUMN, pmod(by, self._parts()))

    def replicate(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each hot key's lookup rows once per salt value."""
        if not self.hot:
            return lookup_df.withColumn(SALT_COLUMN, lit(0))
        return lookup_df.withColumn(
            SALT_COLUMN, explode(sequence(lit(0), self._parts() - 1))
        )

    def is_hot(self, *keys: str) -> Column:
        """Return a boolean column that is true where the ``keys`` columns hold a hot key."""
        return xxhash64(*keys).isin(
            [key_hash for hashes in self.hot.values() for key_hash in hashes]
        )

    def _parts(self) -> Column:
        key_hash = xxhash64(*self.on)
        cases = (
            when(key_hash.isin(hashes), num_buckets)
            for num_buckets, hashes in self.hot.items()
        )
        return coalesce(*cases, lit(1))


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Join using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in on}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_skewed(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup_df`` with few rows per key.

    ``how`` must be an inner join or any left join. Spark broadcasts a lookup that is within the
    broadcast threshold, so ``rows`` is not shuffled. A larger lookup uses a shuffle join with the
    hot keys of ``rows`` salted. Detecting them takes an extra scan of the keys, so both sides
    should be materialised tables rather than expensive query plans.
    """
    join = join_null_safe if null_safe else DataFrame.join
    if not (fits_broadcast(lookup_df) or fits_broadcast(rows)):
        if rows.select(*on).dtypes != lookup_df.select(*on).dtypes:
            raise TypeError(
                "the keys must have the same types on both sides, or their hashes differ"
            )
        salting = SaltingPlan.detect(rows, on)
        if salting.hot:
            # Salting by input partition ID separates even duplicate rows and is stable across retries.
            salted_df = salting.spread(rows, spark_partition_id())
            return join(
                salted_df, salting.replicate(lookup_df), [*on, SALT_COLUMN], how
            ).drop(SALT_COLUMN)
    return join(rows, lookup_df, list(on), how)


def deduplicate_lookup(
    lookup_df: DataFrame, code: str, label: str, as_key: str
) -> DataFrame:
    """Return one row per ``code``, renamed to ``as_key``, with its minimum non-null ``label``.

    Lookups can contain duplicate rows or several labels per code; deduplicating prevents join fan-out.
    """
    return lookup_df.groupBy(col(code).alias(as_key)).agg(F.min(label).alias(label))
