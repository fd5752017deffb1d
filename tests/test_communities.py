"""Tests for community detection against known partitions, exhaustive search and a sequential greedy baseline."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests import brute_force
from tests.support import assert_rows, shuffle_row_counts, collect_tuples
from tests.test_graph import make_skewed_links, make_links_df, load_edge_weights
from wayline.operators.graph import communities
from wayline.plans import social
from wayline.queries.catalog import QUERIES


def validate_and_score_communities(rows, links):
    """Assert that communities are connected and have the correct ids and sizes, and return the modularity."""
    community_by_user = {user: community_id for user, community_id, _ in rows}
    internal_edges = [
        (a, b) for a, b in links if community_by_user[a] == community_by_user[b]
    ]
    self_loops = [(user, user) for pair in links for user in pair]
    assert_rows(
        rows,
        brute_force.connected_components(
            brute_force.edge_weights(internal_edges + self_loops)
        ),
    )
    return brute_force.modularity(
        brute_force.undirected_edges(links), community_by_user
    )


def assert_modularity_near_baseline(rows, links):
    edges = brute_force.undirected_edges(links)
    baseline_modularity = brute_force.modularity(
        edges, brute_force.greedy_communities(edges)
    )
    assert validate_and_score_communities(rows, links) > baseline_modularity - 0.03


def enumerate_partitions(user_count):
    """Return every partition of the users in ``range(user_count)`` into communities."""
    partitions = [[0]]
    for _ in range(user_count - 1):
        partitions = [
            [*partition, label]
            for partition in partitions
            for label in range(max(partition) + 2)
        ]
    return partitions


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_query_modularity_is_near_sequential_baseline(spark, data_dirs, tables):
    rows = collect_tuples(QUERIES["social_communities"](spark, data_dirs[tables]))
    assert_modularity_near_baseline(rows, load_edge_weights(spark, data_dirs[tables]))


def test_ring_of_cliques_yields_one_community_per_clique(spark):
    clique_edges = [
        pair
        for start in range(0, 48, 6)
        for pair in combinations(range(start, start + 6), 2)
    ]
    ring_edges = [(start, (start + 7) % 48) for start in range(0, 48, 6)]
    result_df = social.social_communities(
        make_links_df(spark, [*clique_edges, *ring_edges, (-1, -1), (None, 99)])
    )
    assert_rows(
        result_df, [(-1, -1, 1), *((user, user - user % 6, 6) for user in range(48))]
    )


def test_users_with_only_self_loops_form_singleton_communities(spark):
    result_df = social.social_communities(
        make_links_df(spark, [(1, 1), (1, 1), (2, 2)])
    )
    assert_rows(result_df, [(1, 1, 1), (2, 2, 1)])


def test_small_graph_modularity_is_near_optimal(spark):
    links = random.Random(1).sample(list(combinations(range(9), 2)), 13)
    max_modularity = max(
        brute_force.modularity(links, partition)
        for partition in enumerate_partitions(9)
    )
    assert (
        validate_and_score_communities(
            collect_tuples(social.social_communities(make_links_df(spark, links))),
            links,
        )
        > max_modularity - 0.1
    )


def test_result_is_invariant_to_duplicates_edge_direction_and_hub_splitting(
    spark, request
):
    links = make_skewed_links()
    rows = collect_tuples(social.social_communities(make_links_df(spark, links)))
    assert_modularity_near_baseline(rows, links)

    request.getfixturevalue("beyond_broadcast")
    shuffled_df = make_links_df(
        spark, [*((b, a) for a, b in links), *links[::3]]
    ).repartition(5)
    assert_rows(social.social_communities(shuffled_df), rows)


def test_iteration_shuffles_each_message_once(spark, beyond_broadcast, monkeypatch):
    shuffle_counts = []
    original_choose = communities._choose

    def choose_spy(*args):
        shuffle_counts.append(
            sorted(written for written, _ in shuffle_row_counts(original_choose(*args)))
        )
        return original_choose(*args)

    monkeypatch.setattr(communities, "_choose", choose_spy)
    clique_edges = [
        pair
        for start in range(0, 30, 10)
        for pair in combinations(range(start, start + 10), 2)
    ]
    result_df = social.social_communities(make_links_df(spark, clique_edges))
    assert_rows(result_df, [(user, user - user % 10, 10) for user in range(30)])
    # Only edge partitioning and the messages sent along edges shuffle more than one row per user.
    assert [row_count for row_count in shuffle_counts[0] if row_count > 30] == [
        300,
        300,
    ]
