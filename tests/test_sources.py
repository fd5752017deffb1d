"""Tests for reading source files from disk. All lines, including malformed ones, are synthetic."""

from __future__ import annotations

import gzip
import re
from datetime import date

import pytest

from tests.awkward_tables import format_line
from tests.support import assert_rows, collect_tuples, write_text
from wayline.session import scoped_settings
from wayline.sources import feeds, loading, schemas
from wayline.sources.lines import read_lines
from wayline.sources.tables import table_path

FLIGHT = dict.fromkeys(schemas.FLIGHTS) | {
    "flight_year": 2025,
    "origin": " las",
    "dep_delay": -7,
}
FLIGHT_LINE = format_line(FLIGHT, "flights", null="NA")
PLACE = {
    "place_id": 1,
    "latitude": 1.5,
    "longitude": -2,
    "dem": -9999,
    "modified_on": "2024-02-29",
}
PLAYER = dict.fromkeys(schemas.PLAYERS, 1) | {
    "player_id": "p",
    "country": " X ",
    "age": " 20.5 ",
}


@pytest.mark.parametrize("name", schemas.TABLES)
def test_declared_schemas_match_sample_tables(spark, data_dirs, name):
    sample_df = spark.read.parquet(table_path(data_dirs["sample"], name))
    assert sample_df.dtypes == list(schemas.TABLES[name].items())


def test_load_flights_parses_nulls_and_registers_view(spark, tmp_path):
    bad_number_line = format_line({**FLIGHT, "distance": "+5"}, "flights")
    write_text(
        tmp_path / "in" / "a.csv",
        ["Year,Month", FLIGHT_LINE, "", "Year,Month", "1,2,3"],
    )
    with gzip.open(tmp_path / "in" / "b.csv.gz", "wt", newline="") as gzip_file:
        gzip_file.write(f"{FLIGHT_LINE}\r\n{bad_number_line}")

    result = loading.load_flights(spark, str(tmp_path / "in"), str(tmp_path / "bad"))
    assert (result.accepted, result.rejected) == (2, 2)
    assert result.records.dtypes == list(schemas.FLIGHTS.items())
    assert_rows(spark.sql("SELECT * FROM airtraffic"), [FLIGHT.values()] * 2)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/bad/rejected_flights").drop("line_id"),
        [
            ("a.csv", "1,2,3", "expected 29 fields, found 3"),
            ("b.csv.gz", bad_number_line, "bad distance"),
        ],
    )


def test_load_lookup_preserves_na_and_quoted_commas(spark, tmp_path):
    lines = [
        "Name,Code",
        '"Dunes, ""Free"" State of",NA',
        '"",',
        'A "B",C',
        "Name,Code",
    ]
    path = write_text(tmp_path / "any name.csv", lines)
    result = loading.load_lookup(spark, path, "country_codes", str(tmp_path / "bad"))
    expected = [('Dunes, "Free" State of', "NA"), (None, None), ("Name", "Code")]
    assert_rows(result.records, expected)
    assert_rows(spark.table("country_codes"), expected)
    rejected_df = spark.read.parquet(f"{tmp_path}/bad/rejected_country_codes")
    assert_rows(rejected_df.select("line_id", "reason"), [(4, "misplaced quote")])


def test_load_places_preserves_raw_text(spark, tmp_path):
    place = {
        **PLACE,
        "place_name": ' "Old", Mill ',
        "country_code": "NA",
        "elevation": "high",
    }
    path = write_text(tmp_path / "places.txt", [format_line(place, "places", "\t")])
    columns = ["place_name", "country_code", "cc2", "elevation", "dem", "modified_on"]
    result = loading.load_places(spark, path, str(tmp_path / "bad"), columns)
    assert_rows(
        result.records, [(' "Old", Mill ', "NA", "", None, -9999, date(2024, 2, 29))]
    )


def test_load_links_skips_headers_and_footers(spark, tmp_path):
    dump = [
        " from_id | to_id ",
        "---+---",
        "   1 |  10",
        "5000000000|2",
        "(2 rows)",
        " a_listing",
    ]
    result = loading.load_links(
        spark, write_text(tmp_path / "d", dump), str(tmp_path / "bad")
    )
    assert_rows(result.records, [(1, 10), (5_000_000_000, 2)])
    assert result.rejected == 0


def test_load_players_accepts_padded_numbers(spark, tmp_path):
    path = write_text(tmp_path / "players.data", [format_line(PLAYER, "players")])
    result = loading.load_players(
        spark, path, str(tmp_path / "bad"), ["age", "country"]
    )
    assert_rows(result.records, [(20.5, " X ")])


@pytest.mark.parametrize(
    ("load", "good"),
    [
        (loading.load_flights, FLIGHT_LINE),
        (loading.load_places, format_line(PLACE, "places", "\t")),
        (loading.load_players, format_line(PLAYER, "players")),
        (loading.load_links, "1|2"),
    ],
)
def test_strict_load_fails_only_on_malformed_line(spark, tmp_path, load, good):
    quarantine_dir = str(tmp_path / "bad")
    assert (
        load(
            spark, write_text(tmp_path / "a", [good, ""]), quarantine_dir, strict=True
        ).accepted
        == 1
    )
    with pytest.raises(loading.MalformedLineError, match="cut.short"):
        load(
            spark,
            write_text(tmp_path / "b", [good, "cut|short"]),
            quarantine_dir,
            strict=True,
        )


def test_lines_are_numbered_in_order_across_files_and_splits(spark, tmp_path):
    content = {
        name: [f"{name} {n}" for n in range(size)]
        for name, size in zip("abc", (3, 900, 70))
    }
    for name, lines in content.items():
        write_text(tmp_path / name, lines)
    split_settings = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "1",
    }
    with scoped_settings(spark, split_settings):
        lines = collect_tuples(read_lines(spark, str(tmp_path), number_by="delivery"))
        by_file = collect_tuples(read_lines(spark, str(tmp_path), number_by="file"))
    ordered_lines = ((name, line) for name, texts in content.items() for line in texts)
    assert sorted(lines) == [(n, *line) for n, line in enumerate(ordered_lines, 1)]
    assert_rows(by_file, [(int(text[2:]) + 1, name, text) for _, name, text in lines])


def test_date_pattern_matches_exactly_the_valid_dates():
    def is_valid_date(text):
        try:
            return bool(date.fromisoformat(text))
        except ValueError:
            return False

    texts = [f"{year:04d}-02-{day}" for year in range(10_000) for day in (28, 29)]
    texts += [f"2024-{month:02d}-{day:02d}" for month in range(14) for day in range(33)]
    assert [
        text
        for text in texts
        if bool(re.fullmatch(feeds.DATE_PATTERN, text)) != is_valid_date(text)
    ] == []
