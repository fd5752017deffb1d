"""Feature preprocessing and deterministic, hash-based data splits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    floor,
    lit,
    shiftrightunsigned,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wayline.functions.rows import has_multiple_values
from wayline.operators.cumulative import number_rows
from wayline.operators.joins import join_skewed
from wayline.operators.ranking import count_by
from wayline.storage.scratch import materialize


@dataclass(frozen=True)
class CategoryIndex:
    """Zero-based index of a column's values, ordered by descending frequency and then by value.

    The indices match MLlib's ``StringIndexer``, but are stored in a DataFrame instead of an
    in-memory list, so there is no limit on cardinality.
    """

    column: str
    table: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, column: str) -> CategoryIndex:
        """Build an index of the non-null values of ``column``."""
        ranked_df = count_by(df.filter(col(column).isNotNull()), column).select(column)
        return cls(column, number_rows(ranked_df, f"{column}_index"))

    def transform(self, df: DataFrame, keep_unseen: bool = False) -> DataFrame:
        """Add ``<column>_index``; unseen values get null, or the next unused index if ``keep_unseen``."""
        output = f"{self.column}_index"
        index = (
            coalesce(output, lit(self.table.count())) if keep_unseen else col(output)
        )
        indexed_df = join_skewed(df, self.table, [self.column], "left")
        return indexed_df.select(*df.columns, index.cast("double").alias(output))


def _mean_and_scale(column: str) -> Column:
    """Return ``[mean, 1 / sample standard deviation]``, with a scale of 0 for a constant column."""
    factor = when(
        has_multiple_values(column), try_divide(lit(1.0), stddev_samp(column))
    )
    return array(zeroifnull(avg(column)), zeroifnull(factor))


@dataclass(frozen=True)
class FeatureScaler:
    """Per-column mean and scale factor for standardising to zero mean and unit sample variance."""

    columns: Mapping[str, Sequence[float]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> FeatureScaler:
        """Compute scaling statistics for ``columns`` in one pass; constant columns scale to 0."""
        return cls(
            df.agg(*(_mean_and_scale(c).alias(c) for c in columns)).first().asDict()
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each column with its standardised value."""
        return df.withColumns(
            {
                name: (col(name) - mean) * factor
                for name, (mean, factor) in self.columns.items()
            }
        )


def standardize_by_group(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Standardise ``columns`` like :class:`FeatureScaler`, but within each ``by`` group."""
    stats_cols = {name: f"_scale_{name}" for name in columns}
    stats_df = df.groupBy(*by).agg(
        *(_mean_and_scale(c).alias(stats_cols[c]) for c in columns)
    )
    scaled_df = join_skewed(
        df, materialize(stats_df).frame, by, null_safe=True
    ).withColumns(
        {
            name: (col(name) - col(stats)[0]) * col(stats)[1]
            for name, stats in stats_cols.items()
        }
    )
    return scaled_df.select(*df.columns)


def assemble_features(
    df: DataFrame, columns: Sequence[str], output: str = "features"
) -> DataFrame:
    """Assemble the non-null numeric ``columns`` into an MLlib vector column."""
    return VectorAssembler(inputCols=list(columns), outputCol=output).transform(df)


def _uniform_hash(key: str, seed: int) -> Column:
    """Hash the key and seed to a uniformly distributed value in [0, 1).

    Unlike ``randomSplit``, this is deterministic across retries, file layouts and cluster sizes.
    """
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / float(2**53)


def train_test_split(key: str, test_fraction: float, seed: int) -> Column:
    """Assign ``"test"`` with probability ``test_fraction``, otherwise ``"train"``, by hashing ``key``."""
    return when(_uniform_hash(key, seed) < test_fraction, "test").otherwise("train")


def fold(key: str, num_folds: int, seed: int) -> Column:
    """Assign a uniformly distributed fold index from 0 to ``num_folds - 1`` by hashing ``key``."""
    return floor(_uniform_hash(key, seed) * num_folds).cast("int")
