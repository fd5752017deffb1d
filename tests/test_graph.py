"""Test the graph algorithms against reference implementations."""

from __future__ import annotations

import random

import pytest

from tests import brute_force
from tests.support import assert_rows, frame, run_duckdb, collect_tuples, write_data_dir
from wayline.operators.errors import NotConvergedError
from wayline.operators.graph import paths
from wayline.operators.graph.adjacency import Adjacency
from wayline.operators.graph.edges import vertices
from wayline.operators.graph.pagerank import STEPS_PER_ROUND, pagerank
from wayline.plans import social
from wayline.queries import load_duckdb_sql
from wayline.queries.catalog import QUERIES
from wayline.sources import schemas
from wayline.sources.tables import load_table
from wayline.storage.scratch import materialize

RANK_TOLERANCE = 0.002

STAR_LINKS = [(1, 10), (10, 1), (1, 11), (11, 1), (1, 12)]


def make_links_df(spark, links):
    return frame(spark, schemas.SOCIAL_LINKS, links)


def load_edge_weights(spark, data_dir):
    return brute_force.edge_weights(
        collect_tuples(load_table(spark, data_dir, "social_links"))
    )


def make_skewed_links():
    """Build skewed links: a third from one user, a third to another, and the rest random or in a chain."""
    rng = random.Random(3)
    random_links = [(rng.randrange(2, 260), rng.randrange(2, 260)) for _ in range(180)]
    chain = [(n, n + 1) for n in range(500, 520)]
    return (
        [(0, n) for n in range(2, 202)]
        + [(n, 1) for n in range(50, 250)]
        + random_links
        + chain
    )


def test_duplicate_links_are_aggregated_into_edge_weights(spark):
    links = make_links_df(spark, [(1, 2), (1, 2), (2, 1), (1, 3), (2, 3), (None, 4)])
    edges = social.social_edges(links)
    assert_rows(edges, [(1, 2, 2), (2, 1, 1), (1, 3, 1), (2, 3, 1)])
    assert_rows(vertices(edges), [(1,), (2,), (3,)])


def test_star_hub_is_most_active_and_has_highest_pagerank(spark):
    links = make_links_df(spark, STAR_LINKS)
    assert_rows(social.most_active_user(links), [(1, 3)])
    assert collect_tuples(social.highest_pagerank_user(links)) == [
        (1, pytest.approx(1.64904, rel=1e-3))
    ]


def test_highest_pagerank_breaks_ties_by_smallest_id(spark):
    cycle = make_links_df(spark, [(5, 3), (3, 9), (9, 5)])
    assert_rows(social.highest_pagerank_user(cycle), [(3, 1.0)])


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", ["user_pagerank", "user_weighted_pagerank"])
def test_user_pagerank_matches_linear_system_solution(spark, data_dirs, name, tables):
    expected = brute_force.pagerank(
        load_edge_weights(spark, data_dirs[tables]), "weighted" in name
    )
    ranks = dict(collect_tuples(QUERIES[name](spark, data_dirs[tables])))
    assert ranks == pytest.approx(expected, rel=RANK_TOLERANCE)
    assert sum(ranks.values()) == pytest.approx(len(ranks))


def test_airport_pagerank_matches_reference_on_non_cancelled_flights(spark, data_dirs):
    flights = load_table(spark, data_dirs["awkward"], "flights").collect()
    edges = brute_force.edge_weights(
        (f.origin, f.dest) for f in flights if f.cancelled == 0
    )
    rows = QUERIES["airport_pagerank"](spark, data_dirs["awkward"]).collect()
    expected = brute_force.pagerank(edges, weighted=True)
    assert {row.airport: row.pagerank for row in rows} == pytest.approx(
        expected, rel=RANK_TOLERANCE
    )
    out_degrees = {
        code: len(targets)
        for code, targets in brute_force.build_adjacency(edges).items()
    }
    assert {row.airport: row.out_degree for row in rows} == out_degrees


def test_pagerank_converges_on_slow_mixing_cycle(spark):
    links = [(n, (n + 1) % 11) for n in range(11)] + [(100 + n, 0) for n in range(200)]
    ranks = dict(collect_tuples(social.user_pagerank(make_links_df(spark, links))))
    expected = brute_force.pagerank(brute_force.edge_weights(links))
    assert ranks == pytest.approx(expected, rel=RANK_TOLERANCE)
    assert {ranks[100 + n] for n in range(200)} == {min(ranks.values())}


def test_large_pagerank_scores_converge_within_absolute_tolerance(spark):
    cycle_len, num_leaves = 23, 20_000
    links = [(n, (n + 1) % cycle_len) for n in range(cycle_len)] + [
        (100 + n, 0) for n in range(num_leaves)
    ]
    scores = (
        pagerank(social.social_edges(make_links_df(spark, links)))
        .filter("id < 100")
        .select("id", "score")
    )
    expected = {
        n: 1 + 0.15 * 0.85 * num_leaves * 0.85**n / (1 - 0.85**cycle_len)
        for n in range(cycle_len)
    }
    assert expected[0] > 2000
    assert dict(collect_tuples(scores)) == pytest.approx(expected, abs=1e-4 / 0.15)


def test_pagerank_is_independent_of_initial_scores(spark):
    initial_scores = frame(
        spark, "id bigint, score double", [(10, 500.0), (1, 0.0), (404, 9.0)]
    )
    ranks = pagerank(
        social.social_edges(make_links_df(spark, STAR_LINKS)), start=initial_scores
    )
    expected = brute_force.pagerank(brute_force.edge_weights(STAR_LINKS))
    assert dict(collect_tuples(ranks.select("id", "pagerank"))) == pytest.approx(
        expected, rel=RANK_TOLERANCE
    )


def test_pagerank_reads_shuffled_messages_once_and_leaves_nothing_cached(
    spark, shuffles_by_table
):
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    ranks = dict(collect_tuples(social.user_pagerank(make_links_df(spark, STAR_LINKS))))
    assert ranks == pytest.approx(
        brute_force.pagerank(brute_force.edge_weights(STAR_LINKS)), rel=RANK_TOLERANCE
    )
    assert (
        sum(read == written for written, read in shuffles_by_table[-1])
        >= STEPS_PER_ROUND
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


def test_pagerank_raises_when_not_converged(spark):
    chain = make_links_df(spark, [(n, n + 1) for n in range(40)])
    with pytest.raises(NotConvergedError):
        pagerank(social.social_edges(chain), max_steps=10)


def test_graph_report_returns_counts_and_top_users(spark, data_dirs):
    _, rows = run_duckdb(load_duckdb_sql("social_graph_load"), data_dirs["awkward"])
    edges = {(src, dst): weight for src, dst, weight in rows}
    adjacency = brute_force.build_adjacency(edges)
    ranks = brute_force.pagerank(edges)
    most_active = min(adjacency, key=lambda user: (-len(adjacency[user]), user))
    top_ranked = max(ranks, key=ranks.get)
    counts = (sum(edges.values()), len(edges), len(adjacency))
    top_users = (
        most_active,
        len(adjacency[most_active]),
        top_ranked,
        pytest.approx(ranks[top_ranked], rel=RANK_TOLERANCE),
    )
    assert collect_tuples(
        QUERIES["social_graph_report"](spark, data_dirs["awkward"])
    ) == [counts + top_users]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_connected_components_match_reference(spark, data_dirs, tables):
    expected = brute_force.connected_components(
        load_edge_weights(spark, data_dirs[tables])
    )
    assert_rows(QUERIES["social_components"](spark, data_dirs[tables]), expected)


def test_long_chain_is_a_single_component(spark):
    chain = [(n, n + 1) if n % 3 else (n + 1, n) for n in range(5000)]
    components = social.social_components(make_links_df(spark, [*chain, (-7, -7)]))
    assert_rows(components, [(-7, -7, 1), *((n, 0, 5001) for n in range(5001))])


def expected_hops(edges):
    adjacency = brute_force.build_adjacency(edges)
    distances = brute_force.hop_distances(
        adjacency, min(adjacency, key=lambda u: (-len(adjacency[u]), u))
    )
    return [(user, distances.get(user)) for user in adjacency]


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_hop_distances_match_reference(spark, data_dirs, tables):
    expected = expected_hops(load_edge_weights(spark, data_dirs[tables]))
    assert_rows(
        QUERIES["hops_from_most_active_user"](spark, data_dirs[tables]), expected
    )


def test_hop_distances_on_long_chains_are_exact_and_use_few_jobs(spark, monkeypatch):
    directed_chain = [(n, n + 1) for n in range(1200)]
    bidirectional_chain = [
        pair for n in range(2000, 2300) for pair in [(n, n + 1), (n + 1, n)]
    ]
    shortcuts = [
        (100, 107),
        (400, 523),
        (700, 300),
        (2200, 650),
        (1100, 2),
        (5000, 900),
    ]
    links = [
        *directed_chain,
        *bidirectional_chain,
        *shortcuts,
        *((0, n) for n in (2000, 3000, 3001, 3002)),
    ]
    unreachable_hub = [
        pair for n in range(10_001, 12_401) for pair in [(10_000, n), (n, 10_000)]
    ]
    links += [*unreachable_hub, *((0, n) for n in range(20_000, 22_500))]
    calls, original_advance = [], paths._advance
    monkeypatch.setattr(
        paths, "_advance", lambda *args: calls.append(args) or original_advance(*args)
    )
    distances = social.hops_from_most_active_user(make_links_df(spark, links))
    assert_rows(distances, expected_hops(links))
    assert len(calls) < 10


def assert_reach_is_close(rows, edges):
    adjacency = brute_force.build_adjacency(edges)
    assert {row.user_id: row.out_degree for row in rows} == {
        u: len(n) for u, n in adjacency.items()
    }
    for user, _, estimate in rows:
        exact = len(
            {user}.union(adjacency[user], *(adjacency[n] for n in adjacency[user]))
        )
        assert estimate == pytest.approx(exact, rel=0.1, abs=2)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_two_hop_reach_approximates_exact_count(spark, data_dirs, tables):
    rows = QUERIES["approx_two_hop_reach"](spark, data_dirs[tables]).collect()
    assert_reach_is_close(rows, load_edge_weights(spark, data_dirs[tables]))


@pytest.mark.usefixtures("beyond_broadcast")
class TestWithHubsTooLargeForOneTask:
    edges = brute_force.edge_weights(make_skewed_links())

    @pytest.fixture
    def links(self, spark):
        return make_links_df(spark, make_skewed_links())

    def test_hub_edges_span_multiple_partitions(self, links):
        with Adjacency(materialize(social.social_edges(links))) as adjacency:
            hub_edges = adjacency.outgoing(adjacency.session.range(1))
            partition_ids = hub_edges.selectExpr(
                "spark_partition_id() AS part"
            ).collect()
        assert len(partition_ids) == 200
        assert len(set(partition_ids)) > 1

    def test_pagerank(self, links):
        ranks = dict(collect_tuples(social.user_pagerank(links)))
        assert ranks == pytest.approx(
            brute_force.pagerank(self.edges), rel=RANK_TOLERANCE
        )

    def test_connected_components(self, links):
        assert_rows(
            social.social_components(links),
            brute_force.connected_components(self.edges),
        )

    def test_hop_distances(self, links):
        assert_rows(social.hops_from_most_active_user(links), expected_hops(self.edges))

    def test_two_hop_reach(self, links):
        assert_reach_is_close(social.approx_two_hop_reach(links).collect(), self.edges)


def test_suggestions_and_triangles_are_exact_with_overlapping_hubs(
    spark, tmp_path, beyond_broadcast
):
    rng = random.Random(5)
    pairs = [
        (hub, user) for hub in range(4) for user in range(150) if rng.random() < 0.5
    ]
    pairs += [(rng.randrange(200), rng.randrange(200)) for _ in range(250)]
    links = [
        *pairs,
        *((dst, src) for src, dst in pairs if rng.random() < 0.9),
        *((7, n) for n in range(60)),
    ]
    data_dir = write_data_dir(tmp_path, {"social_links": links})
    for name in ("friend_suggestions", "user_triangles"):
        assert_rows(
            QUERIES[name](spark, data_dir),
            run_duckdb(load_duckdb_sql(name), data_dir)[1],
        )
