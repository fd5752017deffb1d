"""Tests for source mixing: targets match iterative redistribution, and systematic sampling bounds hold."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from tests.llm.corpus import (
    make_documents,
    make_skewed_rows,
    make_edge_case_rows,
    spy_on_results,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, sample_data_dir, collect_tuples
from wayline.llm import mixing
from wayline.llm.mixing import mix_sources, plan_mix
from wayline.llm.queries import source_mix, default_source_weights


def expected_targets(sizes, weights, total_budget, max_copies):
    capped = set()
    while True:
        remaining_budget = total_budget - sum(
            max_copies * sizes[source] for source in capped
        )
        budget_per_weight = remaining_budget / (
            sum(weights[source] for source in sizes.keys() - capped) or 1
        )
        targets = {
            name: (
                max_copies * sizes[name]
                if name in capped
                else budget_per_weight * weights[name]
            )
            for name in sizes
        }
        if not (
            over_cap := {
                source
                for source in sizes
                if targets[source] > max_copies * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def assert_mix(plan, weights=None, budget=1.0, max_copies=3):
    sources = sorted(
        {row.source for row in plan}, key=lambda source: (source is None, source)
    )
    weights = weights or {source: index % 3 + 1 for index, source in enumerate(sources)}
    sizes = {
        source: sum(row.size for row in plan if row.source == source)
        for source in sources
    }
    for source, target in expected_targets(
        sizes, weights, budget * sum(sizes.values()), max_copies
    ).items():
        source_rows = [row for row in plan if row.source == source]
        expected_copies = target / (sizes[source] or 1)
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(target),
            )
            assert row.copies in (
                {math.floor(expected_copies), math.ceil(expected_copies)}
                if row.size
                else {0}
            )
        assert abs(sum(row.size * row.copies for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_edge_case_rows_meet_source_targets(spark):
    rows = [
        *make_edge_case_rows(),
        (900, None, "en", "wordless"),
        (901, "a b", "en", "Z"),
        (902, "c", "en", "é"),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "size", "rank", "weight", "cell"
    )
    plan = plan_mix(docs, default_source_weights(docs)).collect()
    expected = [(row[0], len((row[1] or "").encode().split()), "mine") for row in rows]
    assert_rows([(row.doc_id, row.size, row.rank) for row in plan], expected)
    assert_mix(plan)


def test_skewed_source_mix_is_independent_of_partitioning(spark, beyond_broadcast):
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "rare", "plain", "unwanted", None], [60, 2, 20, 9, 9], k=1500
    )
    rows = [
        (n, "w " * rng.choice([5, 5, rng.randint(1, 60)]), "en", name)
        for n, name in enumerate(sources)
    ]
    weights = {"hot": 1.0, "rare": 5.0, "plain": 1.5, None: 0.5}
    weights_df = table(
        spark,
        "source string, weight double",
        [*weights.items(), ("absent", 9.0), ("hot", None)],
    )
    docs = make_documents(spark, rows)

    plan = plan_mix(docs, weights_df, 0.8, 2).collect()
    assert_mix(plan, weights | {"unwanted": 0}, 0.8, 2)
    mixed = mix_sources(docs.repartition(5), weights_df, 0.8, 2)
    assert mixed.columns == docs.columns
    assert Counter(collect_tuples(mixed)) == Counter(
        {row[:5]: row.copies for row in plan}
    )


def test_splitting_skewed_cell_does_not_change_mix_plan(spark, monkeypatch):
    docs = make_documents(spark, make_skewed_rows()).repartition(6)
    unsplit_plan = plan_mix(docs, default_source_weights(docs)).collect()
    monkeypatch.setattr(mixing, "CROWDED_CELL_ROWS", 20)
    part_offsets = spy_on_results(monkeypatch, mixing, "_starts_of_parts")
    assert Counter(plan_mix(docs, default_source_weights(docs)).collect()) == Counter(
        unsplit_plan
    )
    assert max(Counter(row.lot for row in part_offsets[0].collect()).values()) == 6
    assert_mix(unsplit_plan)


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert mix_sources(docs, default_source_weights(docs)).collect() == []


def test_source_mix_query_samples_each_source_close_to_target(spark):
    plan = source_mix(spark, sample_data_dir("sf0.01")).collect()
    assert all(row.taken == row.size * row.copies for row in plan)
    assert_mix(plan)
