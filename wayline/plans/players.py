"""Feature engineering and profiling of player accounts for the subscriber model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    covar_samp,
    lit,
    stddev_samp,
    try_divide,
    when,
)

from wayline.functions.rows import explode_rows, has_multiple_values
from wayline.functions.text import binary_flag
from wayline.operators.frames import literal_table, union_all
from wayline.operators.learning.drift import feature_drift
from wayline.operators.learning.features import (
    CategoryIndex,
    FeatureScaler,
    train_test_split,
)
from wayline.operators.percentiles import exact_percentiles

# Per-account activity counts: friends, days active, and plays of each game.
ACTIVITY_COLUMNS = ("friend_count", "lifetime", "game1", "game2", "game3", "game4")
NUMERIC_COLUMNS = ("age", *ACTIVITY_COLUMNS)

# Model features. Revenue is excluded to avoid label leakage.
FEATURES = ("gender", *NUMERIC_COLUMNS, "country_index")
LABEL = "paid_customer"

# Account fields required by the model.
MODEL_FIELDS = (
    "player_id",
    "gender",
    "age",
    "country",
    *ACTIVITY_COLUMNS,
    "paid_subscriber",
)

TEST_FRACTION = 0.1
SEED = 10


def is_subscriber() -> Column:
    """Return the label column: 1.0 for a paying subscriber, otherwise 0.0."""
    return binary_flag("paid_subscriber", "yes").alias(LABEL)


def encode_gender_and_label(players: DataFrame) -> DataFrame:
    """Encode ``gender`` as 1.0 for male and 0.0 otherwise, and add the label."""
    return players.withColumns(
        {"gender": binary_flag("gender", "male"), LABEL: is_subscriber()}
    )


def prepare_valid_players(players: DataFrame) -> DataFrame:
    """Drop players with a null country or numeric feature, then apply :func:`encode_gender_and_label`."""
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in ("country", *NUMERIC_COLUMNS)
    )
    return encode_gender_and_label(players.filter(not_null_filter))


@dataclass(frozen=True)
class FeatureEncoder:
    """A fitted country index and scaler that encode valid players as standardised features."""

    countries: CategoryIndex
    scaling: FeatureScaler

    @classmethod
    def fit(cls, valid_players: DataFrame) -> FeatureEncoder:
        """Fit the country index and scaler on the output of :func:`prepare_valid_players`."""
        country_index = CategoryIndex.fit(valid_players, "country")
        return cls(
            country_index,
            FeatureScaler.fit(country_index.transform(valid_players), FEATURES),
        )

    def transform(
        self, valid_players: DataFrame, keep_unseen: bool = False
    ) -> DataFrame:
        """Standardise the features. With ``keep_unseen``, unseen countries share the next index."""
        return self.scaling.transform(
            self.countries.transform(valid_players, keep_unseen)
        )


def player_country_index(players: DataFrame) -> DataFrame:
    """Index each player's country by descending frequency, starting at 0. Nulls stay null."""
    countries = players.select("player_id", "country")
    return CategoryIndex.fit(countries, "country").transform(countries)


def player_feature_vectors(players: DataFrame) -> DataFrame:
    """Return each valid player's nine-element ``features`` array and label."""
    valid_players = prepare_valid_players(players)
    indexed = CategoryIndex.fit(valid_players, "country").transform(valid_players)
    return indexed.select("player_id", array(*FEATURES).alias("features"), LABEL)


def player_features_standardized(players: DataFrame) -> DataFrame:
    """Return each valid player's nine features, scaled to mean 0 and sample standard deviation 1."""
    valid_players = prepare_valid_players(players)
    return (
        FeatureEncoder.fit(valid_players)
        .transform(valid_players)
        .select("player_id", *FEATURES)
    )


def player_train_test_split(
    players: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Assign each player to the train or test ``split`` deterministically from the ID and seed."""
    return players.select(
        "player_id", train_test_split("player_id", test_fraction, seed).alias("split")
    )


def player_feature_profile(players: DataFrame) -> DataFrame:
    """Return the null count, summary statistics and label correlation of each numeric feature."""
    feature_rows = (
        {"feature": lit(name), "value": col(name)} for name in NUMERIC_COLUMNS
    )
    unpivoted = players.select(*NUMERIC_COLUMNS, is_subscriber()).select(
        LABEL, explode_rows(*feature_rows)
    )

    label = when(col("value").isNotNull(), col(LABEL))
    std_dev = stddev_samp("value")
    correlation = try_divide(covar_samp("value", label), std_dev * stddev_samp(label))
    # Placeholder rows ensure every feature appears in the output, even if the input is empty.
    feature_names = literal_table(
        players.sparkSession, {"feature": "string"}, zip(NUMERIC_COLUMNS)
    )
    stats = (
        union_all([unpivoted, feature_names])
        .groupBy("feature")
        .agg(
            (count(LABEL) - count("value")).alias("missing"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean_value"),
            std_dev.alias("std_dev"),
            when(
                has_multiple_values("value") & has_multiple_values(label), correlation
            ).alias("label_corr"),
        )
    )
    medians = exact_percentiles(
        unpivoted, {"median_value": ("value", 0.5)}, ["feature"]
    )
    summary_cols = ("min_value", "max_value", "mean_value", "median_value")
    return stats.join(medians, "feature", "left").select(
        "feature", "missing", *summary_cols, "std_dev", "label_corr"
    )


def subscriber_rate_by_segment(players: DataFrame) -> DataFrame:
    """Return the subscriber rate per country and gender, as a baseline for models."""
    return (
        encode_gender_and_label(players)
        .groupBy("country", col("gender").cast("int").alias("gender"))
        .agg(
            count("*").alias("players"),
            count_if(col(LABEL) == 1).alias("subscribers"),
            avg(LABEL).alias("subscriber_rate"),
            avg("friend_count").alias("mean_friend_count"),
            avg("lifetime").alias("mean_lifetime"),
        )
    )


def player_feature_drift(players: DataFrame, incoming: DataFrame) -> DataFrame:
    """Measure the drift of each feature between the valid rows of ``players`` and ``incoming``."""
    return feature_drift(
        prepare_valid_players(players),
        prepare_valid_players(incoming),
        NUMERIC_COLUMNS,
        ["country", "gender"],
    )
