"""Streaming ingestion and aggregation of flight reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, date_sub, explode, sequence

from wayline.functions.rows import row_digest
from wayline.operators.joins import deduplicate_lookup
from wayline.operators.moving_average import centered_moving_average, daily_totals
from wayline.plans.flights import (
    FLIGHT_DATE,
    FLIGHT_MONTH,
    SMOOTHING_DAYS,
    traffic_aggregates,
)
from wayline.sources import feeds, schemas
from wayline.streaming.job import LineStreamJob, StreamJob
from wayline.streaming.keyed_table import KeyedTable


class FlightIngest(LineStreamJob):
    """Parses incoming flight lines and appends each to the ``flights`` table exactly once."""

    line_format = feeds.FLIGHTS

    def store_records(self, records_df: DataFrame, batch_id: int) -> None:
        self.append(records_df.select(*schemas.FLIGHTS), "flights", batch_id)

    def flights(self) -> DataFrame:
        """Read the flight reports ingested so far."""
        return self.appended("flights", schemas.to_ddl(schemas.FLIGHTS))

    def result(self) -> DataFrame:
        """Return monthly control totals of ingested reports for reconciliation with the source."""
        return (
            self.flights()
            .groupBy(*FLIGHT_MONTH)
            .agg(
                *traffic_aggregates(),
                F.sum("distance").alias("total_distance"),
                F.sum("dep_delay").alias("total_dep_delay"),
            )
        )


class AircraftFlightCounts(StreamJob):
    """Maintains the ``count`` of deduplicated flight reports per ``tail_num``.

    Duplicates can arrive arbitrarily late, so the state holds a digest of every report seen. The
    state is partitioned by digest, and counts are pre-aggregated before the shuffle by aircraft.
    """

    state = "rows"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "tail_num string, count bigint"
        self._counts = KeyedTable(spark, self.path("counts"), schema, ["tail_num"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        reports_df = stream_df.select(
            "tail_num", row_digest(stream_df.dtypes).alias("digest")
        )
        return reports_df.dropDuplicates(["digest"]).groupBy("tail_num").count()

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._counts.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._counts.read()


class CancellationRates(StreamJob):
    """Maintains the fraction of departures cancelled (``percentage``) per airport in the lookup."""

    state = "totals"
    reads = ("origin", "cancelled")

    def __init__(self, spark: SparkSession, folder: str, airports: DataFrame):
        super().__init__(spark, folder)
        self._names = deduplicate_lookup(airports, "iata", "airport", as_key="origin")
        schema = "origin string, airport string, flights bigint, cancellations bigint, percentage double"
        self._rates = KeyedTable(spark, self.path("rates"), schema, ["origin"])

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.groupBy("origin").agg(*traffic_aggregates())

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        rate = col("cancellations") / col("flights")
        self._rates.upsert(
            batch_df.join(self._names, "origin").withColumn("percentage", rate),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._rates.read()


class DelayMovingAverage(StreamJob):
    """Maintains a centered moving average of departure delay over +/- ``radius`` calendar days.

    The state holds one total per day. However late a report arrives, it updates only the stored
    averages within ``radius`` days of its flight date.
    """

    state = "totals"
    reads = (*FLIGHT_DATE, "dep_delay")

    def __init__(self, spark: SparkSession, folder: str, radius: int = SMOOTHING_DAYS):
        super().__init__(spark, folder)
        self._radius = radius
        totals_schema = "date date, total bigint, observations bigint"
        averages_schema = "date string, observations bigint, moving_average double"
        self._totals = KeyedTable(
            spark, self.path("daily_totals"), totals_schema, ["date"]
        )
        self._averages = KeyedTable(
            spark, self.path("averages"), averages_schema, ["date"]
        )

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return daily_totals(stream_df, FLIGHT_DATE, "dep_delay")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_totals_df = self._totals.upsert(batch_df, batch_id)
        window_dates = sequence(
            date_sub("date", self._radius), date_add("date", self._radius)
        )
        affected_dates_df = updated_totals_df.select(
            explode(window_dates.cast("array<string>")).alias("date")
        )
        averages_df = centered_moving_average(
            self._totals.read(), self._radius, frame="days"
        )
        self._averages.upsert(
            averages_df.join(affected_dates_df, "date", "left_semi"), batch_id
        )

    def result(self) -> DataFrame:
        return self._averages.read()
