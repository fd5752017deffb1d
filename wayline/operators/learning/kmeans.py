"""k-means with multiple restarts to reduce sensitivity to initialisation.

MLlib first reduces the data to a coreset of a few dozen weighted points. The restarts run on the
coreset, and the best solution is refined on the full dataset.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    sqrt,
    struct,
    transform,
)

from wayline.operators.frames import typed_literal
from wayline.operators.learning.features import assemble_features

CORESET_POINTS_PER_CLUSTER = 24
NUM_RESTARTS = 40
ITERATIONS_PER_RESTART = 25


@dataclass(frozen=True)
class ClusterModel:
    """Fitted k-means model: rows are assigned to the nearest of ``seeds``; ``centres`` are the cluster means."""

    features: Sequence[str]
    seeds: list[list[float]]
    centres: list[list[float]]

    def assign(self, df: DataFrame) -> DataFrame:
        """Add each row's ``cluster`` and its ``distance`` from that cluster's centroid."""
        assigned_df = df.withColumn(
            "cluster", _nearest_centroid(self.features, self.seeds)
        )
        return assigned_df.withColumn(
            "distance",
            sqrt(_squared_distances(self.features, self.centres)[col("cluster")]),
        )


def fit_kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    seed: int = 0,
    tolerance: float = 0.005,
) -> ClusterModel:
    """Fit ``k`` clusters to ``df``, a materialised table with standardised ``features``.

    Iteration stops once the fraction of rows that would change cluster is at most ``tolerance``.
    Some clusters remain empty if there are too few distinct rows.
    """
    if df.isEmpty():
        return ClusterModel(features, *[[[0.0] * len(features)] * k] * 2)
    coreset_model = KMeans(k=k * CORESET_POINTS_PER_CLUSTER, maxIter=3, seed=seed).fit(
        assemble_features(df, features)
    )
    points = np.array(coreset_model.clusterCenters())
    weights = np.array(coreset_model.summary.clusterSizes[: len(points)], float)
    rng = np.random.default_rng(seed)
    _, centroids = min(
        _run_weighted_kmeans(points, weights, k, rng) for _ in range(NUM_RESTARTS)
    )

    prev_centroids = None
    while True:
        cluster = _nearest_centroid(features, centroids)
        num_reassigned = count_if(
            cluster != _nearest_centroid(features, prev_centroids or centroids)
        )
        cluster_stats = (
            df.groupBy(cluster)
            .agg(count("*"), num_reassigned, array(*map(avg, features)))
            .take(k)
        )
        cluster_ids, sizes, reassigned_counts, means = zip(*cluster_stats)
        if prev_centroids and sum(reassigned_counts) <= tolerance * sum(sizes):
            return ClusterModel(features, prev_centroids, centroids)
        prev_centroids = centroids
        centroids = list(
            (dict(enumerate(centroids)) | dict(zip(cluster_ids, means))).values()
        )


def _squared_distances(features: Sequence[str], centroids: list[list[float]]) -> Column:
    """Return an array of the squared Euclidean distances to each centroid."""

    def squared_distance(centroid: Column) -> Column:
        return sum((col(name) - centroid[i]) ** 2 for i, name in enumerate(features))

    return transform(typed_literal(centroids, "array<array<double>>"), squared_distance)


def _nearest_centroid(features: Sequence[str], centroids: list[list[float]]) -> Column:
    indexed_distances = transform(
        _squared_distances(features, centroids),
        lambda dist, i: struct(dist, i.alias("place")),
    )
    return array_min(indexed_distances)["place"]


def _run_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[list[float]]]:
    """Run weighted k-means with k-means++ initialisation and return the cost and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids = points[:0]
    while len(centroids) < k:
        sampling_weights = (
            weights * squared_distances(centroids).min(axis=1)
            if len(centroids)
            else weights
        )
        sampling_weights = sampling_weights if sampling_weights.any() else weights
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
    for _ in range(ITERATIONS_PER_RESTART):
        member_weights = weights[:, None] * (
            squared_distances(centroids).argmin(axis=1)[:, None] == np.arange(k)
        )
        non_empty = member_weights.any(axis=0)
        centroids[non_empty] = (
            member_weights.T[non_empty]
            @ points
            / member_weights.sum(axis=0)[non_empty, None]
        )
    return weights @ squared_distances(centroids).min(axis=1), centroids.tolist()
