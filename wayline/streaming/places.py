"""Streaming word counts over place names from the gazetteer feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from wayline.functions.rows import explode_rows
from wayline.functions.text import split_words
from wayline.sources import feeds
from wayline.streaming.job import LineStreamJob
from wayline.streaming.keyed_table import CountTable
from wayline.streaming.place_names import name_changes


class PlaceWordCounts(LineStreamJob):
    """Maintains the ``count`` of each ``word`` across the current names of all places.

    A place's current version is the most recently modified one, with ties going to the last line.
    A newer version retracts the words of the previous name, and stale versions are ignored. Each
    batch looks up state only for its own places and writes only deltas, so it reads no stored table.
    """

    state = "rows"
    line_format = feeds.PLACES
    fields = ("place_id", "modified_on", "place_name")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = CountTable(
            spark, self.path("counts"), "word string, count bigint", ["word"]
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        position_defaults = {"file_path": lit(""), "file_block_start": lit(0)}
        missing_columns = (
            position_defaults
            if "line_id" in stream_df.columns
            else {"line_id": lit(None).cast("bigint")}
        )
        return name_changes(
            self.line_format.parse(
                stream_df.withColumns(missing_columns),
                self.fields,
                list(position_defaults),
            )
        )

    def parse(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df

    def store_records(self, records_df: DataFrame, batch_id: int) -> None:
        addition = {"name": col("name"), "count": lit(1)}
        retraction = {"name": col("replaces"), "count": lit(-1)}
        deltas_df = records_df.select(explode_rows(addition, retraction)).select(
            explode(split_words("name")).alias("word"), "count"
        )
        self._counts.upsert(self._counts.fold(deltas_df), batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()
