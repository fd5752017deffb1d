"""Player analytics and subscriber prediction queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wayline.jobs import learning
from wayline.plans import players, subscribers
from wayline.plans.subscribers import SubscriberModel
from wayline.sources import feeds
from wayline.sources.tables import load_table, table_path
from wayline.storage.scratch import scratch_folder


def player_country_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each player's country as an index, ordered by descending frequency."""
    return players.player_country_index(load_table(spark, data_dir, "players"))


def player_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each player's nine features into a vector and return it with the label."""
    return players.player_feature_vectors(load_table(spark, data_dir, "players"))


def player_features_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each feature to zero mean and unit variance."""
    return players.player_features_standardized(load_table(spark, data_dir, "players"))


def player_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a reproducible 90/10 train/test split of the players."""
    return players.player_train_test_split(load_table(spark, data_dir, "players"))


def player_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric features and their correlation with the subscriber label."""
    return players.player_feature_profile(load_table(spark, data_dir, "players"))


def subscriber_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subscription rate by country and gender."""
    return players.subscriber_rate_by_segment(load_table(spark, data_dir, "players"))


def subscriber_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the subscriber scorecard to every player."""
    return subscribers.subscriber_predict(load_table(spark, data_dir, "players"))


def subscriber_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scorecard's confusion matrix, accuracy and exact ROC AUC values."""
    return subscribers.subscriber_evaluation(load_table(spark, data_dir, "players"))


def subscriber_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scorecard's ROC and precision curves at its integer score thresholds."""
    curve = subscribers.subscriber_roc_curve(load_table(spark, data_dir, "players"))
    return curve.withColumn("threshold", col("threshold").cast("bigint"))


def subscriber_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the elastic-net subscriber model and return its coefficients."""
    return SubscriberModel.fit(load_table(spark, data_dir, "players")).terms()


def subscriber_models_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one subscriber model per country and return the coefficients."""
    return subscribers.subscriber_models_by_country(
        load_table(spark, data_dir, "players")
    )


def subscriber_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate six penalties, save the best model refitted on all players, and return metrics."""
    metrics_df, best_model = subscribers.tune_subscriber_model(
        load_table(spark, data_dir, "players")
    )
    best_model.save(scratch_folder(spark, "tuned-model"))
    return metrics_df


def subscriber_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored players, save the model, and use it to score incoming players."""
    model_path = scratch_folder(spark, "model")
    SubscriberModel.fit(load_table(spark, data_dir, "players")).save(model_path)
    input_path = table_path(data_dir, "player_lines")
    output_dir = scratch_folder(spark, "scoring")
    return learning.score_players(spark, model_path, input_path, output_dir)


def subscriber_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a subscriber model on 90% of the incoming players and return per-record predictions."""
    return _run_subscriber_holdout(spark, data_dir).predictions


def subscriber_prediction_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the subscriber model on the holdout set; duplicate accounts may leak across the split."""
    return _run_subscriber_holdout(spark, data_dir).quality


def _run_subscriber_holdout(spark: SparkSession, data_dir: str) -> learning.HoldoutRun:
    input_path = table_path(data_dir, "player_lines")
    output_dir = scratch_folder(spark, "subscribers")
    return learning.predict_subscribers(spark, input_path, output_dir)


def player_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into four segments, save the segments, and assign each player to one."""
    return learning.segment_players(
        load_table(spark, data_dir, "players"), scratch_folder(spark, "segments")
    )


def player_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each subscriber model feature between stored and incoming players."""
    incoming_df = feeds.PLAYERS.records(load_table(spark, data_dir, "player_lines"))
    return players.player_feature_drift(
        load_table(spark, data_dir, "players"), incoming_df
    )
