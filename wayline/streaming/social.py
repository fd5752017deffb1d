"""Streaming out-degree metrics for users in the social link feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from wayline.plans.social import LINK_ENDPOINT_COLUMNS
from wayline.sources import feeds
from wayline.streaming.job import StreamJob
from wayline.streaming.keyed_table import KeyedTable


class OutDegrees(StreamJob):
    """Maintains per-user counts of distinct targets (``out_degree``) and links (``out_weight``).

    Deduplication state is keyed by (user, target) rather than by user, so the links of a
    high-degree user are distributed across all tasks.
    """

    state = "rows"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "user_id bigint, out_degree bigint, out_weight bigint"
        self._degrees = KeyedTable(spark, self.path("degrees"), schema, ["user_id"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        links_df = (
            feeds.SOCIAL_LINKS.records(stream_df)
            .select(*LINK_ENDPOINT_COLUMNS)
            .toDF("user_id", "target")
        )
        distinct_edges_df = links_df.dropDuplicates().withColumn("is_edge", lit(True))
        return (
            distinct_edges_df.unionByName(links_df.withColumn("is_edge", lit(False)))
            .groupBy("user_id")
            .agg(
                count_if("is_edge").alias("out_degree"),
                count_if(~col("is_edge")).alias("out_weight"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._degrees.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._degrees.read()
