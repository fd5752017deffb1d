"""Training and scoring jobs for subscriber prediction, player segmentation and late arrivals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wayline.operators.frames import literal_table
from wayline.operators.learning.evaluation import evaluate_binary
from wayline.operators.learning.features import FeatureScaler, train_test_split
from wayline.operators.learning.kmeans import fit_kmeans
from wayline.operators.learning.logistic import fit_logistic
from wayline.plans.airlines import TAKE_OFF_FEATURES
from wayline.plans.players import (
    LABEL,
    MODEL_FIELDS,
    NUMERIC_COLUMNS,
    SEED,
    TEST_FRACTION,
)
from wayline.plans.subscribers import SubscriberModel
from wayline.sources import feeds
from wayline.sources.lines import read_lines
from wayline.sources.loading import load_lines, load_players
from wayline.storage.files import require_disjoint_paths
from wayline.storage.output import write_table
from wayline.storage.scratch import materialize, scratch_scope

LATE_MINUTES = 15


@dataclass(frozen=True)
class HoldoutRun:
    """A model's ``predictions`` and a single row of ``quality`` metrics on the holdout set.

    ``quality`` holds the confusion matrix counts, ``accuracy``, ``auc`` (area under the ROC curve),
    ``prediction_auc`` and ``log_loss``. It is also written to the job's output directory.
    """

    predictions: DataFrame
    quality: DataFrame


def _evaluate_holdout(
    predictions: DataFrame, holdout: DataFrame, label_col: str, output: str
) -> HoldoutRun:
    metrics = write_table(evaluate_binary(holdout, label_col), output, "quality")
    return HoldoutRun(predictions, metrics.frame)


def predict_subscribers(
    spark: SparkSession,
    players_path: str,
    output: str,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> HoldoutRun:
    """Train the subscriber model on 90% of the input rows by default, and evaluate it on the rest.

    Country indices, scaling and weights are fitted on the training set only. The split is per row,
    so the proportions hold even when an account appears many times. Every valid line gets a
    prediction; malformed lines go to ``rejected_players``.
    """
    require_disjoint_paths(spark, output, players_path)
    lines = read_lines(spark, players_path, number_by="delivery")
    loaded_players = load_lines(lines, feeds.PLAYERS, output, MODEL_FIELDS)
    players = loaded_players.numbered.withColumn(
        "split", train_test_split("line_id", test_fraction, seed)
    )

    is_test = col("split") == "test"
    scored = SubscriberModel.fit(players.filter(~is_test)).predict(players)
    predictions = scored.select(
        "player_id", "split", LABEL, "probability", "prediction"
    )
    return _evaluate_holdout(predictions, scored.filter(is_test), LABEL, output)


@scratch_scope()
def score_players(
    spark: SparkSession, model_path: str, players_path: str, output: str
) -> DataFrame:
    """Score player files with a saved subscriber model, then write and return ``predictions``.

    The model is not refitted. Malformed lines go to ``rejected_players``.
    """
    require_disjoint_paths(spark, output, players_path)
    model = SubscriberModel.load(spark, model_path)
    players = load_players(spark, players_path, output, MODEL_FIELDS).records
    predictions = model.predict(players).select(
        "player_id", "probability", "prediction"
    )
    return write_table(predictions, output, "predictions").frame


@scratch_scope()
def segment_players(
    players: DataFrame, output: str, segments: int = 4, seed: int = SEED
) -> DataFrame:
    """Cluster players into ``segments`` groups using k-means on standardised age and activity.

    Writes and returns the ``segments`` table: each player's ``segment`` and ``distance`` from its
    centroid. Players with missing features are dropped. The ``model`` table holds, per ``feature``,
    the scaling ``mean`` and ``factor`` and the centroid coordinates in ``centres``.
    """
    features = players.select("player_id", *NUMERIC_COLUMNS).dropna(
        subset=list(NUMERIC_COLUMNS)
    )
    scaler = FeatureScaler.fit(features, NUMERIC_COLUMNS)
    scaled = materialize(scaler.transform(features)).frame
    model = fit_kmeans(scaled, NUMERIC_COLUMNS, segments, seed)

    schema = {
        "feature": "string",
        "mean": "double",
        "factor": "double",
        "centres": "array<double>",
    }
    rows = (
        (name, *scaler.columns[name], coords)
        for name, *coords in zip(NUMERIC_COLUMNS, *model.centres)
    )
    write_table(literal_table(players.sparkSession, schema, rows), output, "model")
    assignments = model.assign(scaled).selectExpr(
        "player_id", "cluster AS segment", "distance"
    )
    return write_table(assignments, output, "segments").frame


def predict_late_arrivals(
    flights: DataFrame, output: str, last_training_month: int = 10
) -> HoldoutRun:
    """Predict the probability of a ``late`` arrival from features known at take-off.

    Uses a time-based split: scaling and weights are fitted only on months up to and including
    ``last_training_month``, and predictions cover the later months.
    """
    feature_cols = {f"scaled_{name}": col(name) for name in TAKE_OFF_FEATURES}
    examples = flights.dropna(
        subset=["flight_month", "arr_delay", *TAKE_OFF_FEATURES]
    ).withColumns(
        {"late": (col("arr_delay") >= LATE_MINUTES).cast("int"), **feature_cols}
    )
    is_training = col("flight_month") <= last_training_month
    scaled = FeatureScaler.fit(
        examples.filter(is_training), list(feature_cols)
    ).transform(examples)
    model = fit_logistic(scaled.filter(is_training), list(feature_cols), "late")

    scored = model.predict(scaled.filter(~is_training))
    predictions = scored.select(
        *TAKE_OFF_FEATURES, "late", "probability", col("prediction").cast("int")
    )
    return _evaluate_holdout(predictions, scored, "late", output)
