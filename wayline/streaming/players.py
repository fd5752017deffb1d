"""Streaming subscriber predictions for incoming player records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayline.operators.learning.logistic import LogisticModel
from wayline.operators.upsert import latest_per_key
from wayline.plans.subscribers import SCORECARD, apply_model
from wayline.sources import feeds
from wayline.streaming.job import LineStreamJob
from wayline.streaming.keyed_table import KeyedTable


class SubscriberScores(LineStreamJob):
    """Maintains the ``model`` prediction for each player's latest record.

    Records are ordered by line ID rather than batch ID, so late-arriving older records are ignored.
    """

    line_format = feeds.PLAYERS
    needs_line_order = True

    def __init__(
        self, spark: SparkSession, folder: str, model: LogisticModel = SCORECARD
    ):
        super().__init__(spark, folder)
        self._model = model
        self.fields = list(
            dict.fromkeys(["player_id", "gender", "paid_subscriber", *model.weights])
        )
        schema = (
            "player_id string, line_id bigint, probability double, prediction double"
        )
        self._scores = KeyedTable(
            spark, self.path("scores"), schema, ["player_id"], ["line_id"]
        )

    def store_records(self, records_df: DataFrame, batch_id: int) -> None:
        scores_df = apply_model(records_df, self._model).select(
            "player_id", "line_id", "probability", "prediction"
        )
        self._scores.upsert(
            latest_per_key(scores_df, ["player_id"], ["line_id"]), batch_id
        )

    def result(self) -> DataFrame:
        return self._scores.read().drop("line_id")
