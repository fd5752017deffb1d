"""Tests for the generic operators on inputs not covered by the sample tables."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length, spark_partition_id

from tests.support import assert_rows, final_plan, frame, collect_tuples
from wayline.operators.cumulative import number_rows, with_bands
from wayline.operators.frames import combine_single_rows
from wayline.operators.joins import (
    SALT_COLUMN,
    SaltingPlan,
    join_null_safe,
    join_skewed,
)
from wayline.operators.learning.evaluation import evaluate_binary
from wayline.operators.ranking import top_k_per_group
from wayline.operators.sieve import BloomFilter
from wayline.operators.sketches import frequent_items
from wayline.operators.upsert import upsert
from wayline.plans.airports import aircraft_per_airport, monthly_fleet_sketches
from wayline.queries.catalog import QUERIES
from wayline.session import scoped_settings
from wayline.sources.tables import load_table


def test_rows_are_numbered_across_partitions(spark):
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = number_rows(spark.range(1000).orderBy(desc("id")), "position")
    assert_rows(numbered_df, [(n, 999 - n) for n in range(1000)])


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, beyond_broadcast, how, null_safe):
    keys = ["hot"] * 100 + [None] * 100 + ["unlisted"] * 50 + ["cold", "other"]
    df = frame(spark, "key string, n int", [(key, n % 3) for n, key in enumerate(keys)])
    lookup_df = frame(
        spark, "key string, label int", [("hot", 1), ("hot", 2), (None, 3), ("cold", 4)]
    )
    unsalted_df = (
        join_null_safe(df, lookup_df, ["key"], how)
        if null_safe
        else df.join(lookup_df, "key", how)
    )
    salted_df = join_skewed(df, lookup_df, ["key"], how, null_safe)
    assert SALT_COLUMN in final_plan(salted_df)
    assert salted_df.columns == unsalted_df.columns
    assert_rows(salted_df, collect_tuples(unsalted_df))


def test_skewed_join_spreads_duplicate_rows_across_partitions(spark, beyond_broadcast):
    df = spark.range(0, 4000, 1, 16).select((col("id") * 0).alias("key"))
    joined_df = join_skewed(df, spark.range(5).toDF("key"), ["key"])
    with scoped_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = Counter(
            collect_tuples(joined_df.select(spark_partition_id()))
        )
    assert partition_sizes.total() == 4000
    assert max(partition_sizes.values()) <= 2000


def test_salt_bucket_count_scales_with_hot_key_share(spark, beyond_broadcast):
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, if(id % 30 = 1, -2, id DIV 90)) AS key"
    )
    replicated_df = SaltingPlan.detect(df, ["key"], partitions=100).replicate(
        df.distinct()
    )
    assert_rows(
        replicated_df.groupBy("key").count().filter("count > 1"), [(-1, 256), (-2, 16)]
    )


def test_small_lookup_is_broadcast_without_salting(spark):
    plan = final_plan(join_skewed(spark.range(10**5), spark.range(5), ["id"]))
    assert "BroadcastHashJoin" in plan
    assert SALT_COLUMN not in plan


def test_upsert_replaces_all_rows_for_hot_key(spark, beyond_broadcast):
    existing_df = frame(
        spark, "key string, n int", [(None, 1)] * 60 + [("hot", 2)] * 60 + [("", 3)]
    )
    incoming_df = frame(spark, "key string, n int", [(None, 4), ("new", None)])
    expected = [("hot", 2, "kept")] * 60 + [("", 3, "kept")]
    expected += [(None, 4, "updated"), ("new", None, "inserted")]
    assert_rows(upsert(existing_df, incoming_df, ["key"]), expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter(spark.range(0, 100_000, 20), ["id"], 5000)
    df = spark.range(100_000)
    candidate_ids = {row.id for row in bloom_filter.suspects(df).collect()}
    assert candidate_ids >= set(range(0, 100_000, 20)) and len(candidate_ids) < 6000
    assert bloom_filter.strangers(df).count() == 100_000 - len(candidate_ids)


def test_narrow_score_range_is_balanced_across_bands(spark):
    count = 200_000
    scores_df = spark.range(count).selectExpr(
        "id % 2 AS label", f"-0.4D + id * 0.001D / {count} AS log_odds"
    )
    band_sizes = [
        row["count"]
        for row in with_bands(scores_df, "log_odds").groupBy("_band").count().collect()
    ]
    assert len(band_sizes) == 32 and max(band_sizes) < 1.5 * count / 32
    assert evaluate_binary(scores_df, "label").first().auc == pytest.approx(
        0.5 + 1 / count, abs=1e-12
    )


def test_top_k_assigns_same_rank_to_all_ties(spark, beyond_broadcast):
    values = (
        [("a", 9)]
        + [("a", 7)] * 100
        + [("a", 5), (None, 3), (None, 3), (None, 2), (None, 1)]
    )
    ranked_df = top_k_per_group(
        frame(spark, "key string, n int", values), ["key"], "n", 3, "rank"
    )
    assert_rows(
        ranked_df,
        [("a", 9, 1)]
        + [("a", 7, 2)] * 100
        + [(None, 3, 1), (None, 3, 1), (None, 2, 3)],
    )


def test_combine_single_rows_fills_empty_input_with_nulls(spark):
    assert_rows(
        combine_single_rows(spark.range(7, 8).toDF("a"), spark.range(0).toDF("b")),
        [(7, None)],
    )


def assert_frequency_estimates(estimates: dict, counts: Counter):
    total = counts.total()
    assert {item for item, n in counts.items() if n > 0.002 * total} <= estimates.keys()
    for item, estimate in estimates.items():
        assert counts[item] >= 0.001 * total
        assert abs(estimate - counts[item]) <= 0.001 * total


def test_frequent_items_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr("wayline.operators.sketches.MERGE_FAN_IN", 2)
    word_expr = "cast(if(id % 3 = 0, -1 - floor(sqrt(id * 7919 % 10007)), id) AS string) AS word"
    words_df = spark.range(0, 300_000, 1, 5).selectExpr(word_expr)
    estimates = dict(
        collect_tuples(frequent_items(words_df, "word", support=0.002, error=0.001))
    )
    assert len(estimates) > 50
    assert_frequency_estimates(
        estimates, Counter(row.word for row in words_df.collect())
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_frequent_place_words_are_within_error_bounds(spark, data_dirs, tables):
    names = (
        row.place_name or ""
        for row in load_table(spark, data_dirs[tables], "places").collect()
    )
    counts = Counter(word for name in names for word in name.split(" ") if word)
    estimates_df = QUERIES["approx_frequent_place_words"](spark, data_dirs[tables])
    assert_frequency_estimates(dict(collect_tuples(estimates_df)), counts)


def load_departure_groups(spark, data_dir) -> dict:
    groups = defaultdict(list)
    for flight in load_table(spark, data_dir, "flights").collect():
        groups[flight.origin].append(flight)
    return groups


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_approx_percentiles_are_within_error_bounds(spark, data_dirs, tables):
    by_origin = load_departure_groups(spark, data_dirs[tables])
    groups = {
        ("origin", code): rows for code, rows in by_origin.items() if code is not None
    }
    groups["all", None] = [flight for rows in by_origin.values() for flight in rows]
    estimates = QUERIES["approx_flight_percentiles"](spark, data_dirs[tables]).collect()
    assert Counter((row.scope, row.origin) for row in estimates) == Counter(
        groups.keys()
    )
    for scope, origin, flight_count, median, p95 in estimates:
        assert flight_count == len(groups[scope, origin])
        for column, p, estimate in [
            ("distance", 0.5, median),
            ("carrier_delay", 0.95, p95),
        ]:
            values = sorted(
                f[column] for f in groups[scope, origin] if f[column] is not None
            )
            n = len(values)
            allowed = values[
                max(math.floor((p - 0.005) * n) - 1, 0) : math.ceil((p + 0.005) * n) + 1
            ]
            assert estimate in (allowed or [None])


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_approx_aircraft_counts_are_within_error_bounds(spark, data_dirs, tables):
    expected = {
        origin: (
            len(rows),
            pytest.approx(len({f.tail_num for f in rows} - {None, ""}), rel=0.05),
        )
        for origin, rows in load_departure_groups(spark, data_dirs[tables]).items()
        if origin is not None
    }
    estimates = collect_tuples(
        QUERIES["approx_aircraft_per_airport"](spark, data_dirs[tables])
    )
    assert {
        origin: (flights, aircraft) for origin, flights, aircraft in estimates
    } == expected


def test_fleet_sketches_stay_small_and_merge_across_months(spark):
    flights_df = spark.range(400_000).selectExpr(
        "2024 AS flight_year",
        "int(id % 3) AS flight_month",
        "'HUB' AS origin",
        "string(id % 100000) AS tail_num",
    )
    sketches_df = monthly_fleet_sketches(flights_df)
    assert sketches_df.agg(F.max(length("fleet"))).first()[0] < 17_000
    assert aircraft_per_airport(sketches_df).first().aircraft == pytest.approx(
        100_000, rel=0.05
    )
