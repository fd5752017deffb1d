"""Tests for streaming recovery after worst-case interruptions and for text file streams.

All input lines, including malformed ones, are synthetic.
"""

from __future__ import annotations

import pytest

from tests.awkward_tables import format_line
from tests.support import assert_rows, write_parquet, write_text
from wayline.sources import schemas
from wayline.sources.tables import table_path
from wayline.streaming.flights import (
    AircraftFlightCounts,
    CancellationRates,
    DelayMovingAverage,
    FlightIngest,
)
from wayline.streaming.inputs import backfill, read_line_stream, read_table_stream
from wayline.streaming.keyed_table import KeyedTable
from wayline.streaming.places import PlaceWordCounts
from wayline.streaming.players import SubscriberScores
from wayline.streaming.social import OutDegrees

STREAMS = {
    "stream_flights_ingest": (FlightIngest, "flight_lines"),
    "stream_flights_per_aircraft": (AircraftFlightCounts, "flights"),
    "stream_airport_cancellation_rate": (CancellationRates, "flights"),
    "stream_delay_moving_average": (DelayMovingAverage, "flights"),
    "stream_place_word_counts": (PlaceWordCounts, "place_lines"),
    "stream_user_out_degrees": (OutDegrees, "social_lines"),
    "stream_subscriber_scoring": (SubscriberScores, "player_lines"),
}


@pytest.mark.parametrize("files", [1, 6])
def test_backfill_runs_in_multiple_micro_batches(spark, tmp_path, files):
    path = table_path(str(tmp_path), "flights")
    for n in range(files):
        rows = [{"flight_num": 10 * n + m} for m in range(6)]
        write_parquet(tmp_path / "flights.parquet" / f"{n}.parquet", "flights", rows)
    counts_df = backfill(
        AircraftFlightCounts(spark, str(tmp_path / "job")), path, "flights"
    )
    assert_rows(counts_df, [(None, 6 * files)])
    assert len(list((tmp_path / "job" / "checkpoint" / "commits").glob("[0-9]"))) == 3


def test_late_report_updates_only_affected_windows(spark, tmp_path):
    def ingest_delays(filename, delays):
        month = {"flight_year": 2024, "flight_month": 1}
        rows = [
            {**month, "day_of_month": day, "dep_delay": delay}
            for day, delay in delays.items()
        ]
        write_parquet(tmp_path / "in" / filename, "flights", rows)
        job = DelayMovingAverage(spark, str(tmp_path / "job"))
        return job.catch_up(
            read_table_stream(spark, str(tmp_path / "in"), "flights"), partitions=1
        )

    ingest_delays("first.parquet", {6: 10, 7: 20, 25: 30})
    updated = [("2024-01-01", 2, 50.0), ("2024-01-06", 3, 40.0)]
    unchanged = [("2024-01-07", 2, 15.0), ("2024-01-25", 1, 30.0)]
    assert_rows(ingest_delays("late.parquet", {1: 90}), updated + unchanged)
    latest_changes_dir = max((tmp_path / "job" / "averages" / "changes").iterdir())
    assert_rows(spark.read.parquet(str(latest_changes_dir)).drop("batch_id"), updated)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes a text file and processes it with a new job instance."""

    def ingest_file(job_class, filename, lines):
        write_text(tmp_path / "in" / filename, lines)
        job = job_class(spark, str(tmp_path / "job"))
        return job.catch_up(read_line_stream(spark, str(tmp_path / "in")), partitions=1)

    return ingest_file


def make_place_line(place_id, name, modified_on="2020-01-01"):
    fields = {"place_id": place_id, "place_name": name, "modified_on": modified_on}
    return format_line(
        {**fields, "latitude": 0, "longitude": 0, "dem": 0}, "places", "\t"
    )


def test_small_place_batch_updates_only_affected_state(
    spark, tmp_path, deliver, monkeypatch
):
    deliver(
        PlaceWordCounts,
        "a.txt",
        [make_place_line(10**17 + 100 * n, "Mill") for n in range(500)],
    )
    write_text(
        tmp_path / "in" / "b.txt",
        [make_place_line(10**17, name) for name in ("Weir", "Zoo", "Pond")],
    )
    job = PlaceWordCounts(spark, str(tmp_path / "job"))
    with monkeypatch.context() as patch:
        patch.delattr(KeyedTable, "_history")
        query = job.start(read_line_stream(spark, str(tmp_path / "in")))
        query.awaitTermination()
    assert (
        query.lastProgress.numInputRows,
        query.lastProgress.stateOperators[0].numRowsUpdated,
    ) == (3, 1)
    assert_rows(job.result(), [("Mill", 499), ("Pond", 1)])


def test_reports_differing_only_in_nulls_or_commas_are_not_duplicates(spark, tmp_path):
    routes = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a,", ""),
        ("a", ","),
        ("1:a", None),
    ]
    path = write_parquet(
        tmp_path / "f.parquet",
        "flights",
        [{"origin": a, "dest": b} for a, b in routes * 2],
    )
    assert_rows(
        backfill(AircraftFlightCounts(spark, str(tmp_path / "job")), path, "flights"),
        [(None, 6)],
    )


def test_place_rename_retracts_previous_word_counts(deliver):
    first = [
        make_place_line(2, "Mill Pond", "2020-01-01"),
        make_place_line(1, "Old Old Mill", "2020-01-01"),
    ]
    assert_rows(
        deliver(PlaceWordCounts, "b.txt", first), [("Old", 2), ("Mill", 2), ("Pond", 1)]
    )
    second = [
        make_place_line(1, "New Mill", "2020-01-01"),
        make_place_line(2, "Stale", "2019-12-31"),
        "broken",
    ]
    assert_rows(
        deliver(PlaceWordCounts, "a.txt", second),
        [("New", 1), ("Mill", 2), ("Pond", 1)],
    )


def test_scoring_uses_latest_record_per_player(deliver):
    def make_line(friend_count):
        fields = {"player_id": "p", "friend_count": friend_count, "lifetime": 0}
        return format_line(dict.fromkeys(schemas.PLAYERS, 1) | fields, "players")

    scores_df = deliver(
        SubscriberScores, "a.data", [make_line(0), make_line(0), make_line(900)]
    )
    assert scores_df.first().prediction == 1
    assert_rows(
        deliver(SubscriberScores, "b.data", [make_line(300)]), [("p", 0.5, 0.0)]
    )


def test_duplicate_link_increases_weight_but_not_degree(deliver):
    deliver(OutDegrees, "a.dat", ["1|2", "1|2", "(2 rows)"])
    assert_rows(deliver(OutDegrees, "b.dat", ["1|2", "1|1"]), [(1, 2, 4)])


def test_running_stream_ingests_new_files(spark, tmp_path):
    line = format_line(
        {"flight_year": 2025, "flight_month": 1, "distance": 5}, "flights"
    )
    write_text(tmp_path / "in" / "a.csv", ["Year,Month", line])
    job = FlightIngest(spark, str(tmp_path / "job"))
    assert job.result().isEmpty()
    query = job.start(
        read_line_stream(spark, str(tmp_path / "in")), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        write_text(tmp_path / "b.csv", [line, "broken"])
        (tmp_path / "b.csv").rename(tmp_path / "in" / "b.csv")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(job.result(), [(2025, 1, 2, 0, 10, None)])
    assert job.rejected().count() == 1
