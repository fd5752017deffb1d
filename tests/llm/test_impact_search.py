"""Tests for top-k inner product search against brute-force pairwise scoring."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import table, with_conflicting_columns
from tests.support import assert_rows, sample_data_dir
from wayline.llm.impact_search import ImpactIndex, to_fixed_point, top_k_inner_products
from wayline.llm.queries import nearest_embeddings
from wayline.llm.statements import NEAREST_EMBEDDINGS_SQL
from wayline.sources.tables import table_path

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force(candidates, queries, k):
    for query_id, query in queries:
        other_vectors = (
            (vec_id, vector) for vec_id, vector in candidates if vec_id != query_id
        )
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in other_vectors
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize(
    ("spread", "density"), [(1, 1.0), (130, 1.0), (130, 0.1), (10**8, 1.0)]
)
def test_pruning_keeps_top_k_with_ties_and_drops_most_candidates(spread, density):
    rng = np.random.default_rng(0)
    vectors = np.rint(
        rng.normal(0, spread, (2000, 24)) * (rng.random((2000, 24)) < density)
    ).astype(np.int64)
    index, candidate_counts = ImpactIndex(vectors), []
    for query in vectors[:40]:
        candidates = index.possible_members(query, 10, np.arange(2000))
        scores = vectors @ query
        assert set(np.flatnonzero(scores >= np.sort(scores)[-10])) <= set(candidates)
        candidate_counts.append(len(candidates))
    assert np.median(candidate_counts) <= 250


def test_edge_case_vectors_match_brute_force_across_shards_and_blocks(spark):
    rng = np.random.default_rng(1)
    rows = [(n - 50, rng.integers(-900, 900, 6).tolist()) for n in range(200)]
    rows += [(1000 + n, rows[0][1]) for n in range(100)]
    rows += [
        (300, [0] * 6),
        (301, []),
        (302, [5]),
        (303, [1] * 9),
        (304, [2 * 10**9, -1]),
        rows[1],
    ]
    invalid_rows = [
        (None, [9999] * 6),
        (400, None),
        (401, [9999, None]),
        (402, [2**62] * 2),
    ]
    queries = rows[:10] + rows[-6:-1]
    actual = top_k_inner_products(
        with_conflicting_columns(
            table(spark, VECTORS_SCHEMA, rows + invalid_rows), "row", "shard", "score"
        ),
        table(spark, VECTORS_SCHEMA, queries + queries + invalid_rows),
        k=5,
        shard_components=700,
        block_queries=6,
    )
    assert_rows(actual, brute_force(rows, queries, 5))


@pytest.mark.parametrize(
    ("candidates", "queries"), [(0, 0), (0, 2), (3, 0), (1, 1), (3, 2)]
)
def test_returns_all_candidates_when_fewer_than_k(spark, candidates, queries):
    rows = [(n, [n, -1]) for n in range(3)]
    inputs = rows[:candidates], rows[:queries]
    actual = top_k_inner_products(
        *(table(spark, VECTORS_SCHEMA, input_rows) for input_rows in inputs)
    )
    assert_rows(actual, brute_force(*inputs, 10))


def test_fixed_point_rounds_down_and_maps_non_finite_values_to_null(spark):
    floats = table(
        spark,
        "x array<float>",
        [([0.5, -0.0001, math.nan, math.inf, -math.inf, None],)],
    )
    assert floats.select(to_fixed_point(col("x"), 1024)).first()[0] == [
        512,
        -1,
        None,
        None,
        None,
        None,
    ]


def test_nearest_embeddings_matches_reference_sql(spark):
    data_dir = sample_data_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(data_dir, "embeddings")).create_view(
            "embeddings"
        )
        assert_rows(
            nearest_embeddings(spark, data_dir),
            connection.sql(NEAREST_EMBEDDINGS_SQL).fetchall(),
        )
