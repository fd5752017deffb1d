"""Tests that friend suggestions are exact and task sizes are bounded, however the paths are partitioned."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_rows, run_duckdb, write_data_dir
from wayline.operators.graph import neighbourhoods
from wayline.queries import load_duckdb_sql
from wayline.queries.catalog import QUERIES

PAIRS_PER_TASK = 1000


def bidirectional_links(pairs):
    return [link for src, dst in pairs for link in ((src, dst), (dst, src))]


def make_star_graphs(count: int, size: int = 25):
    return bidirectional_links(
        (100 * n, 100 * n + leaf) for n in range(count) for leaf in range(1, size)
    )


def assert_matches_sql(spark, directory, links):
    data_dir = write_data_dir(directory, {"social_links": links})
    result_df = QUERIES["friend_suggestions"](spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_rows(
        result_df, run_duckdb(load_duckdb_sql("friend_suggestions"), data_dir)[1]
    )


@pytest.fixture
def ranked_by_task(monkeypatch, beyond_broadcast):
    """Lower the task size and record the candidate count per partition at the first ranking step."""
    partition_sizes = []
    original_top_per_group = neighbourhoods.top_per_group

    def top_per_group_spy(df, *args):
        if not partition_sizes:
            partition_sizes.extend(
                row["count"]
                for row in df.groupBy(spark_partition_id()).count().collect()
            )
        return original_top_per_group(df, *args)

    monkeypatch.setattr(neighbourhoods, "PAIRS_PER_TASK", PAIRS_PER_TASK, raising=False)
    monkeypatch.setattr(neighbourhoods, "top_per_group", top_per_group_spy)
    return partition_sizes


@pytest.mark.parametrize("count", [15, 45])
def test_task_size_stays_bounded_as_path_count_grows(
    spark, tmp_path, ranked_by_task, count
):
    assert_matches_sql(spark, tmp_path, make_star_graphs(count))
    assert max(ranked_by_task) < 2 * PAIRS_PER_TASK


def test_high_degree_user_candidates_are_distributed_across_tasks(
    spark, tmp_path, ranked_by_task
):
    assert_matches_sql(
        spark,
        tmp_path,
        make_star_graphs(400, 9)
        + bidirectional_links((-1, 100 * n) for n in range(400)),
    )
    assert max(ranked_by_task) < 2 * PAIRS_PER_TASK


def test_counts_are_exact_with_edge_case_links_hubs_and_split_neighbourhoods(
    spark, tmp_path, beyond_broadcast, monkeypatch
):
    monkeypatch.setattr(neighbourhoods, "PAIRS_PER_TASK", 200, raising=False)
    rng = random.Random(11)
    pairs = [
        (hub, user)
        for hub in range(9)
        for user in range(150)
        if rng.random() < 0.6 - hub / 16
    ]
    pairs += [(rng.randrange(200), rng.randrange(200)) for _ in range(300)]
    edge_case_links = [
        (None, 1),
        (1, None),
        (None, None),
        (3, 3),
        *((8, user) for user in range(120)),
    ]
    assert_matches_sql(
        spark, tmp_path, bidirectional_links(pairs) + pairs[:100] + edge_case_links
    )
