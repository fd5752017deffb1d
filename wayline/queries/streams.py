"""Streaming queries, each backfilled from a full stored table in several micro-batches.

Each query writes its checkpoint and tables to ``folder``, which defaults to a scratch directory.
Pass the folder of a stopped query to resume it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayline.sources.tables import load_table, table_path
from wayline.storage.scratch import scratch_folder
from wayline.streaming import flights, places, players, social
from wayline.streaming.inputs import backfill


def stream_flights_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest raw flight lines into a typed table and return its monthly control totals."""
    job = flights.FlightIngest(spark, folder or scratch_folder(spark, "flight-ingest"))
    return backfill(job, table_path(data_dir, "flight_lines"), "flight_lines")


def stream_flights_per_aircraft(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain flight counts per aircraft, deduplicating resent records."""
    job = flights.AircraftFlightCounts(
        spark, folder or scratch_folder(spark, "aircraft-counts")
    )
    return backfill(job, table_path(data_dir, "flights"), "flights")


def stream_airport_cancellation_rate(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain the cancellation rate for each airport in the lookup table."""
    airports = load_table(spark, data_dir, "airports")
    job = flights.CancellationRates(
        spark, folder or scratch_folder(spark, "cancellation-rates"), airports
    )
    return backfill(job, table_path(data_dir, "flights"), "flights")


def stream_delay_moving_average(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain the moving average of departure delay, updating past days as late data arrives."""
    job = flights.DelayMovingAverage(
        spark, folder or scratch_folder(spark, "delay-average")
    )
    return backfill(job, table_path(data_dir, "flights"), "flights")


def stream_place_word_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain word counts for place names, replacing the old words when a place is renamed."""
    job = places.PlaceWordCounts(spark, folder or scratch_folder(spark, "place-words"))
    return backfill(job, table_path(data_dir, "place_lines"), "place_lines")


def stream_user_out_degrees(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain each user's out-degree as link dumps arrive."""
    job = social.OutDegrees(spark, folder or scratch_folder(spark, "out-degrees"))
    return backfill(job, table_path(data_dir, "social_lines"), "social_lines")


def stream_subscriber_scoring(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain one scorecard prediction per player as records arrive."""
    job = players.SubscriberScores(
        spark, folder or scratch_folder(spark, "subscriber-scores")
    )
    return backfill(job, table_path(data_dir, "player_lines"), "player_lines")
