"""End-to-end job tests on real files, covering outputs, idempotency and crash recovery.

All input lines, including the malformed ones, are synthetic.
"""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from tests import brute_force
from tests.awkward_tables import format_line
from tests.support import assert_rows, frame, collect_tuples, write_parquet, write_text
from wayline.functions.geo import Point
from wayline.jobs import monthly_tables, social_graph, upserts, validation
from wayline.jobs.gazetteer import deduplicate_gazetteer, gazetteer_report
from wayline.jobs.rank_store import RankStore, refresh_user_ranks
from wayline.operators.graph import pagerank
from wayline.plans.airports import aircraft_per_airport
from wayline.plans.social import social_edges
from wayline.queries.catalog import QUERIES
from wayline.sources import schemas


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed mid-run."""


def stop(*args, **kwargs):
    raise SimulatedCrash


def make_flight(**fields):
    date_fields = {"flight_year": 2025, "flight_month": 1, "day_of_month": 2}
    return {
        **date_fields,
        "unique_carrier": "AA",
        "flight_num": 1,
        "origin": "LAS",
        "dest": "JFK",
        **fields,
    }


def make_place(place_id, name, modified_on, **fields):
    location = {"latitude": 60.0, "longitude": 25.0, "dem": 10, "country_code": "SE"}
    return {
        "place_id": place_id,
        "place_name": name,
        "modified_on": modified_on,
        **location,
        **fields,
    }


@pytest.fixture
def read(spark, tmp_path):
    """Return a function that reads a Parquet table from the output directory."""
    return lambda name: spark.read.parquet(str(tmp_path / "out" / name))


def test_gazetteer_report_accepts_custom_country_and_centre(spark, tmp_path, read):
    rows = [
        make_place(1, "Bay  Hotel", "2024-01-01"),
        make_place(2, "Bay  Hotel", "2024-01-01", dem=20),
        make_place(3, "  Bay", "2024-01-01", country_code="FI"),
    ]
    places_path = write_text(
        tmp_path / "p.txt", [*(format_line(row, "places", "\t") for row in rows), "x"]
    )
    countries_path = write_text(tmp_path / "c.csv", ["Name,Code", '"Elk, Land of",SE'])
    for _ in range(2):
        summary = gazetteer_report(
            spark, places_path, countries_path, "SE", Point(60, 25), f"{tmp_path}/out"
        )
    assert summary.columns[2:4] == ["se_places", "se_mean_dem"]
    assert_rows(summary, [(3, 1, 2, 15.0, "Bay", 3, "Elk, Land of", 1)])
    assert_rows(read("elevations"), [(10,), (20,)])
    assert_rows(read("word_counts"), [("", 4), ("Bay", 3), ("Hotel", 2)], ordered=True)


def test_graph_report_writes_graph_and_ranks(spark, tmp_path, read):
    for lines in (["8|9"], ["1|2", "1|2", "2|1", "2|x"]):
        dump_path = write_text(tmp_path / "dump.dat", lines)
        summary = social_graph.social_graph_report(
            spark, dump_path, str(tmp_path / "out")
        )
    assert_rows(summary, [(3, 2, 2, 1, 1, 1, 1.0)])
    assert_rows(read("vertices"), [(1,), (2,)])
    assert_rows(read("edges"), [(1, 2, 2), (2, 1, 1)])
    assert_rows(read("ranks").select("id", "pagerank"), [(1, 1.0), (2, 1.0)])
    assert_rows(
        read("rejected_social_links").select("line_text", "reason"),
        [("2|x", "bad second_user_id")],
    )


def test_dump_file_is_merged_exactly_once_across_reruns_and_crashes(
    spark, tmp_path, monkeypatch
):
    existing_links = frame(spark, schemas.SOCIAL_LINKS, [(1, 2), (1, 2), (None, 3)])

    def merge():
        return social_graph.merge_link_dump(
            existing_links, str(tmp_path / "in"), str(tmp_path / "store")
        )

    write_text(tmp_path / "in" / "first.dat", ["1|2", "2|1"])
    for _ in range(2):
        assert_rows(merge(), [(1, 2, 2, 3), (2, 1, 0, 1)])

    write_text(tmp_path / "in" / "second.dat", ["2|1", "5|5"])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(social_graph, "vertices", stop)
        merge()
    for _ in range(2):
        assert_rows(merge(), [(1, 2, 3, 3), (2, 1, 1, 2), (5, 5, 0, 1)])
    latest_version = max((tmp_path / "store").iterdir())
    assert_rows(
        spark.read.parquet(str(latest_version / "vertices")), [(1,), (2,), (5,)]
    )


def test_dump_files_with_same_name_are_each_merged_once(spark, tmp_path):
    def merge(dir_glob):
        dump_path = str(tmp_path / "in" / dir_glob / "links.dat")
        store_path = str(tmp_path / "store")
        return social_graph.merge_link_dump(
            frame(spark, schemas.SOCIAL_LINKS, []), dump_path, store_path
        )

    write_text(tmp_path / "in" / "d1" / "links.dat", ["1|2"])
    write_text(tmp_path / "in" / "d2" / "links.dat", ["1|2", "3|4"])
    merge("d1")
    for dir_glob in ("d2", "d1", "*"):
        assert_rows(merge(dir_glob), [(1, 2, 1, 2), (3, 4, 0, 1)])


def test_files_with_same_name_are_validated_separately(spark, tmp_path, read):
    for dir_name in ("d1", "d2"):
        write_text(tmp_path / "in" / dir_name / "links.dat", ["1|x"])
    for dir_glob in ("d1", "d2", "*"):
        paths = {"social_lines": str(tmp_path / "in" / dir_glob / "links.dat")}
        report = validation.validate_feeds(
            spark, paths, str(tmp_path / "out" / "quarantine")
        )
    assert_rows(report.select("file_name", "malformed"), [("links.dat", 1)] * 2)
    assert sorted(
        row.file_path.split("/")[-2] for row in read("quarantine").collect()
    ) == ["d1", "d2"]


def test_reports_leave_no_scratch_tables_and_views_remain_queryable(spark, data_dirs):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    tables_before = set(checkpoint_dir.glob("*/table-*"))
    flight_count = (
        QUERIES["air_traffic_report"](spark, data_dirs["awkward"]).first().flights
    )
    QUERIES["gazetteer_report"](spark, data_dirs["awkward"])
    assert set(checkpoint_dir.glob("*/table-*")) == tables_before
    assert spark.table("airtraffic").count() == flight_count
    assert not any(
        spark.table(name).isEmpty()
        for name in ("carriers", "airports", "country_codes")
    )


def test_interrupted_rank_refresh_preserves_published_ranks_and_resumes(
    spark, tmp_path, monkeypatch
):
    old_links = [(0, 1), (1, 0), (1, 2)]
    new_links = [(n, n + 1) for n in range(2, 25)]
    old_links_df = frame(spark, schemas.SOCIAL_LINKS, old_links)
    dump_path = write_text(
        tmp_path / "dump.dat", [f"{src}|{dst}" for src, dst in new_links]
    )
    store_path = str(tmp_path / "store")
    published_ranks = collect_tuples(
        RankStore(spark, store_path).refresh(social_edges(old_links_df))
    )

    calls = []
    original_take_steps = pagerank._take_steps

    def crash_on_third_call(*args):
        calls.append(args)
        return stop() if len(calls) == 3 else original_take_steps(*args)

    monkeypatch.setattr(pagerank, "_take_steps", crash_on_third_call)
    with pytest.raises(SimulatedCrash):
        refresh_user_ranks(old_links_df, dump_path, store_path)
    assert_rows(RankStore(spark, store_path).current(), published_ranks)

    # The chain converges in three jobs and two were checkpointed, so resuming runs one; a rerun is a no-op.
    for _ in range(2):
        rows = refresh_user_ranks(old_links_df, dump_path, store_path).collect()
        assert len(calls) == 4
    expected_old, expected_new = (
        brute_force.pagerank(brute_force.edge_weights(links))
        for links in (old_links, old_links + new_links)
    )
    assert {row.user_id: row.pagerank for row in rows} == pytest.approx(
        expected_new, rel=0.002
    )
    old_ranks = {
        row.user_id: row.old_pagerank for row in rows if row.old_pagerank is not None
    }
    assert old_ranks == pytest.approx(expected_old, rel=0.002)


def test_malformed_lines_are_quarantined_once_across_reruns(spark, tmp_path, read):
    def validate():
        paths = {"social_lines": str(tmp_path / "in")}
        return validation.validate_feeds(
            spark, paths, str(tmp_path / "out" / "quarantine")
        )

    write_text(tmp_path / "in" / "b.dat", ["1|2", " 1|x ", "(1 row)", " 1|x "])
    assert_rows(
        validate().drop("file_path"), [("social_lines", "b.dat", 4, 1, 1, 2, 2)]
    )
    validate()
    write_text(tmp_path / "in" / "a.dat", ["|"])
    validate()
    quarantined = read("quarantine").select("file_name", "line_text", "reason")
    expected = [("b.dat", " 1|x ", "bad second_user_id")] * 2 + [
        ("a.dat", "|", "bad first_user_id")
    ]
    assert_rows(quarantined, expected)


def test_flight_audit_writes_invalid_rows(spark, tmp_path, read):
    rows = [make_flight(tail_num="T"), make_flight(tail_num="", flight_num=2)]
    validation.audit_flights(frame(spark, schemas.FLIGHTS, rows), str(tmp_path / "out"))
    assert collect_tuples(read("offenders").select("flight_num", "broken_rules")) == [
        (2, ["missing_tail"])
    ]


def test_flight_upsert_is_idempotent(spark, tmp_path, read):
    existing = [
        make_flight(arr_delay=1),
        make_flight(arr_delay=2),
        *[make_flight(flight_num=2, tail_num="")] * 2,
    ]
    existing_path = write_parquet(tmp_path / "stored.parquet", "flights", existing)
    updates = [
        make_flight(arr_delay=3),
        make_flight(arr_delay=None),
        make_flight(origin=None),
    ]
    updates_path = write_text(
        tmp_path / "d.csv", [*(format_line(row, "flights") for row in updates), "x"]
    )
    original_bytes = (tmp_path / "stored.parquet").read_bytes()

    # Simulate partial output left by a run that was killed mid-write.
    write_parquet(tmp_path / "out" / "flights" / "part-0.parquet", "flights", existing)
    merged = upserts.upsert_flights(
        spark, existing_path, updates_path, str(tmp_path / "out")
    )
    assert_rows(
        merged.select("flight_num", "origin", "arr_delay", "outcome"),
        [
            (1, "LAS", None, "updated"),
            (1, None, None, "inserted"),
            *[(2, "LAS", None, "kept")] * 2,
        ],
    )
    assert read("rejected_flights").count() == 1
    assert (tmp_path / "stored.parquet").read_bytes() == original_bytes

    rerun_result = upserts.upsert_flights(
        spark, f"{tmp_path}/out/flights", updates_path, f"{tmp_path}/next"
    )
    assert_rows(rerun_result.drop("outcome"), collect_tuples(merged.drop("outcome")))
    with pytest.raises(ValueError, match="overlaps"):
        upserts.upsert_flights(
            spark, f"{tmp_path}/out/flights", updates_path, f"{tmp_path}/out"
        )


def test_place_upsert_ignores_stale_updates_and_preserves_all_columns(spark, tmp_path):
    day = date(2024, 5, 5)
    existing = [
        make_place(1, "stored", day, population=9),
        make_place(2, "stored", day),
        make_place(3, "stored", None),
    ]
    updates = [
        make_place(1, "stale", "2024-05-04"),
        make_place(2, "same day", day),
        make_place(2, "same day, later line", day, population=70),
        make_place(2, "stale, last line", "2020-01-01"),
        make_place(3, "dated", "0001-01-01"),
        make_place(4, "new", day),
    ]
    existing_path = write_parquet(tmp_path / "stored.parquet", "places", existing)
    updates_path = write_text(
        tmp_path / "d.txt", [format_line(row, "places", "\t") for row in updates]
    )
    merged = upserts.upsert_places(
        spark, existing_path, updates_path, str(tmp_path / "out")
    )
    assert merged.columns == [*schemas.PLACES, "outcome"]
    assert_rows(
        merged.select("place_id", "place_name", "population", "outcome"),
        [
            (1, "stored", 9, "kept"),
            (2, "same day, later line", 70, "updated"),
            (3, "dated", None, "updated"),
            (4, "new", None, "inserted"),
        ],
    )
    rerun_result = upserts.upsert_places(
        spark, f"{tmp_path}/out/places", updates_path, f"{tmp_path}/next"
    )
    assert_rows(rerun_result.drop("outcome"), collect_tuples(merged.drop("outcome")))


def test_reprocessing_a_month_overwrites_only_its_partition(spark, tmp_path):
    def write_summary(months, partition=None):
        flights = frame(
            spark,
            schemas.FLIGHTS,
            [make_flight(flight_month=m, dest=None) for m in months],
        )
        summary = monthly_tables.write_airport_summary(
            flights, str(tmp_path / "summary"), partition
        )
        return summary.select("flight_month", "departures")

    write_summary([1, 2, 3, None])
    assert_rows(
        write_summary([1, 1, 2, 2], partition=(2025, 2)),
        [(1, 1), (2, 2), (3, 1), (None, 1)],
    )
    assert_rows(
        write_summary([None] * 3, partition=(2025, None)),
        [(1, 1), (2, 2), (3, 1), (None, 3)],
    )
    assert_rows(write_summary([1], partition=(2025, 3)), [(1, 1), (2, 2), (None, 3)])


def test_stored_sketches_can_be_merged_over_any_period(spark, tmp_path):
    month_tails = [(1, "A"), (1, "B"), (2, "B"), (2, ""), (3, "C")]
    flights = frame(
        spark,
        schemas.FLIGHTS,
        [make_flight(flight_month=m, tail_num=t) for m, t in month_tails],
    )
    monthly_tables.write_fleet_sketches(flights, str(tmp_path))
    sketches = spark.read.parquet(str(tmp_path / "fleet_sketches"))
    assert_rows(
        aircraft_per_airport(sketches.filter("flight_month <= 2")), [("LAS", 4, 2)]
    )


def test_deduplication_keeps_latest_record_among_transitive_matches(
    spark, tmp_path, read
):
    records = [
        (1, "Mill", 179.9990, None),
        (2, " MILL ", -179.9995, date(2020, 1, 1)),
        (3, "mill", -179.9980, date(2020, 1, 1)),
        (4, "Mill", -179.9950, date(2024, 1, 1)),
        (5, "Míll", 179.9990, None),
        (6, " ", 0.0, None),
        (7, "", 0.0, None),
        (8, "Mill", 180.0005, None),
    ]
    columns = ("place_id", "place_name", "longitude", "modified_on")
    rows = [dict(zip(columns, record), latitude=0.0) for record in records]
    places_path = write_parquet(tmp_path / "stored.parquet", "places", rows)
    id_mapping = deduplicate_gazetteer(spark, places_path, str(tmp_path / "out"))
    assert_rows(
        id_mapping, [(n, 2, 3) for n in (1, 2, 3)] + [(n, n, 1) for n in range(4, 9)]
    )
    assert_rows(
        read("places"),
        collect_tuples(
            spark.read.parquet(places_path).filter("place_id NOT IN (1, 3)")
        ),
    )
