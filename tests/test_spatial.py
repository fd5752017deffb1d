"""Compare spatial neighbour searches with brute-force pairwise distances."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.brute_force import connected_components, distances_km
from tests.support import frame, collect_tuples
from wayline.functions.geo import Point, is_within
from wayline.operators import spatial
from wayline.operators.frames import union_all
from wayline.operators.spatial import grid, search
from wayline.plans.hotels import hotel_clusters
from wayline.session import scoped_settings
from wayline.sources import schemas

POINTS_SCHEMA = "id bigint, latitude double, longitude double"


@pytest.fixture(autouse=True)
def small_cubes(spark, monkeypatch):
    """Lower limits so a few thousand sites fill several grid levels and blocks span Arrow batches."""
    monkeypatch.setattr(grid, "CUBE_CAPACITY", 128)
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        yield


def scatter(seed: int, city_size: int) -> np.ndarray:
    """Generate a dense city with a denser core, plus antimeridian, polar, global and duplicate points."""
    rng = np.random.default_rng(seed)
    points = np.vstack(
        [
            rng.normal((48.0, 11.0), 0.08, (city_size, 2)),
            rng.normal((48.03, 11.02), 0.00001, (city_size // 3, 2)),
            rng.normal((-17.0, 180.0), 0.06, (100, 2)),
            np.column_stack([rng.uniform(89.85, 90, 100), rng.uniform(-180, 180, 100)]),
            np.column_stack([rng.uniform(-90, 90, 100), rng.uniform(-180, 180, 100)]),
            np.repeat([[0.0, 0.0], [90.0, 0.0]], 30, axis=0),
        ]
    )
    points[:, 1] = (points[:, 1] + 180) % 360 - 180
    return points


def make_points_df(spark, points):
    return frame(
        spark,
        POINTS_SCHEMA,
        [(n, *map(float, point)) for n, point in enumerate(points)],
    )


def assert_counts_are_exact(spark, probes, sites, radius_km):
    result_df = spatial.count_within(
        make_points_df(spark, probes), "id", make_points_df(spark, sites), radius_km
    )
    _, counts, nearest_km = zip(*sorted(collect_tuples(result_df)))
    pairwise_km = distances_km(probes, sites)
    assert list(counts) == (pairwise_km <= radius_km).sum(axis=1).tolist()
    expected = np.where(
        pairwise_km.min(axis=1) <= radius_km, pairwise_km.min(axis=1), np.nan
    )
    np.testing.assert_allclose(np.array(nearest_km, float), expected, atol=1e-8)


@pytest.mark.parametrize("radius_km", [10, 3000])
def test_counts_and_nearest_distances_are_exact(spark, radius_km):
    assert_counts_are_exact(spark, scatter(1, 300), scatter(2, 1500), radius_km)


def test_counts_are_exact_without_broadcast(spark, beyond_broadcast):
    sites = np.random.default_rng(5).normal((48.0, 11.0), 0.05, (1500, 2))
    assert_counts_are_exact(spark, scatter(1, 300), sites, 10)


def test_grid_prunes_candidate_pairs_in_dense_regions(spark):
    rng = np.random.default_rng(4)
    probes, sites = (rng.normal((48.0, 11.0), 0.04, (n, 2)) for n in (50, 40_000))
    _, candidate_dfs = search._traverse_grid(
        make_points_df(spark, probes),
        "id",
        make_points_df(spark, sites),
        [],
        grid.SearchRadius.of(10),
    )
    pairs = expr("count_if(is_probe) * count_if(NOT is_probe)").alias("pairs")
    pair_count = sum(
        row.pairs
        for row in union_all(candidate_dfs)
        .groupBy("depth", "cube")
        .agg(pairs)
        .collect()
    )
    assert pair_count < (distances_km(probes, sites) <= 10).sum() / 10


@pytest.fixture(params=[2, 4096], ids=["through the grid", "from a short list"])
def either_way(request, monkeypatch):
    monkeypatch.setattr(search, "FEW_SITES", request.param)


def test_nearest_site_is_found_at_any_distance(spark, either_way):
    probes = scatter(1, 100)
    sites = np.unique(scatter(2, 300)[:500], axis=0)
    sites_df = make_points_df(spark, sites).withColumnRenamed("id", "site")
    result_df = spatial.nearest(make_points_df(spark, probes), "id", sites_df, "site")
    _, labels, nearest_km = zip(*sorted(collect_tuples(result_df)))
    pairwise_km = distances_km(probes, sites)
    assert list(labels) == pairwise_km.argmin(axis=1).tolist()
    np.testing.assert_allclose(nearest_km, pairwise_km.min(axis=1), atol=1e-8)


def test_nearest_breaks_ties_by_smallest_label(spark, either_way):
    schema = "code string, latitude double, longitude double"
    sites_df = frame(
        spark, schema, [("C", 20.0, 29.0), ("B", 20.0, 31.0), ("D", 20.0, 31.0)]
    )
    result_df = spatial.nearest(
        make_points_df(spark, [(20, 30)]), "id", sites_df, "code"
    )
    assert result_df.first().code == "B"


def test_nearest_returns_nulls_without_sites(spark):
    sites_df = frame(spark, "code string, latitude double, longitude double", [])
    result_df = spatial.nearest(
        make_points_df(spark, [(20, 30)]), "id", sites_df, "code"
    )
    assert collect_tuples(result_df) == [(0, None, None)]


def test_pairs_within_radius_match_brute_force(spark):
    probes, sites = scatter(1, 30), scatter(2, 300)
    sites_df = make_points_df(spark, sites).withColumnRenamed("id", "site")
    pairs_df = spatial.pairs_within(make_points_df(spark, probes), sites_df, 10).select(
        "id", "site"
    )
    assert sorted(collect_tuples(pairs_df)) == list(
        map(tuple, np.argwhere(distances_km(probes, sites) <= 10))
    )


@pytest.mark.parametrize(
    "centre", [(48, 11), (-17, 179.99), (-17, -180), (89.95, 40), (80, 0)]
)
@pytest.mark.parametrize("radius_km", [10, 1115])
def test_bounding_box_keeps_all_points_within_radius(spark, centre, radius_km):
    sites = scatter(2, 300)
    result_df = make_points_df(spark, sites).filter(
        is_within(Point(*centre), radius_km)
    )
    expected = np.flatnonzero(
        distances_km(np.array([centre], float), sites)[0] <= radius_km
    )
    assert sorted(row.id for row in result_df.collect()) == expected.tolist()


def expected_clusters(adjacency: np.ndarray) -> dict[int, int]:
    return {
        point: group
        for point, group, _ in connected_components(
            map(tuple, np.argwhere(adjacency).tolist())
        )
    }


def test_chained_groups_match_connected_components(spark):
    points = scatter(3, 600)
    groups_df = spatial.chained_groups(make_points_df(spark, points), "id", 1.2)
    assert dict(collect_tuples(groups_df)) == expected_clusters(
        distances_km(points, points) <= 1.2
    )


def test_hotel_clusters_match_brute_force_dbscan(spark):
    points = scatter(4, 150)
    rows = [
        {
            "place_id": n,
            "place_name": f"Hotel {n}",
            "latitude": latitude,
            "longitude": longitude,
        }
        for n, (latitude, longitude) in enumerate(points.tolist())
    ]
    adjacency = distances_km(points, points) <= 2
    is_core = adjacency.sum(axis=1) >= 5
    clusters = expected_clusters(adjacency & is_core & is_core[:, None])
    expected = []
    for n in range(len(points)):
        cluster = min(
            (
                clusters[neighbour]
                for neighbour in np.flatnonzero(adjacency[n] & is_core)
            ),
            default=None,
        )
        expected.append(
            (
                n,
                "core" if is_core[n] else "isolated" if cluster is None else "border",
                cluster,
            )
        )
    assert {role for _, role, _ in expected} == {"core", "border", "isolated"}
    assert (
        sorted(
            collect_tuples(
                hotel_clusters(frame(spark, schemas.PLACES, rows), radius_km=2)
            )
        )
        == expected
    )
