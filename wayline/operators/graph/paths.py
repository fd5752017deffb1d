"""Exact shortest path lengths from source vertices, and approximate two-hop reach for every vertex."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    when,
)

from wayline.functions.rows import explode_rows
from wayline.operators.frames import union_all
from wayline.operators.graph.adjacency import Adjacency
from wayline.operators.graph.edges import edge_endpoints, vertices
from wayline.operators.joins import join_skewed
from wayline.storage.scratch import ScratchTable, materialize

# Steps per Spark job. Most vertices are near the source, so later jobs are small and can run more steps.
INITIAL_STEPS = 4
MAX_STEPS = 16

# Shortcuts bypass a vertex if its in-degree times out-degree is at most this, as it is along chains.
MAX_SHORTCUTS = 9
DOUBLINGS_PER_JOB = 3

# Sketches of 2^11 registers take at most 2 kB and have a standard error of 2.3%.
REACH_SKETCH_PRECISION = 11


def shortest_path_lengths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each ``id`` with the ``hops`` on its shortest path from any ``id`` in ``sources``.

    ``hops`` is null for unreachable vertices. The search is breadth-first and runs until the frontier
    is empty. After every job, edges into settled vertices are dropped, so later jobs scan only the
    remaining graph. If the search runs deep, increasingly long shortcut edges bypass low-degree
    vertices, regardless of the structure of the rest of the graph. ``edges`` should be a
    materialized table.
    """
    state = materialize(sources.selectExpr("id", "0 AS hops", "true AS frontier"))
    distances = [state.frame]
    links = _drop_edges_to_visited(_edges_with_self_loops(edges), state.frame)
    steps, shortcuts = INITIAL_STEPS, None
    while True:
        state = _advance(links, state, steps)
        distances.append(state.read(edges.sparkSession))
        if state.metrics["nearest"] is None:
            links.discard()
            return (
                union_all([edge_endpoints(edges), *distances])
                .groupBy("id")
                .agg(F.min("hops").alias("hops"))
            )

        edge_frames = [links.frame]
        for _ in range(DOUBLINGS_PER_JOB if steps == MAX_STEPS else 0):
            shortcuts = materialize(
                _build_shortcut_edges(
                    shortcuts.frame if shortcuts else links.frame.filter("length > 0")
                )
            )
            edge_frames.append(shortcuts.frame)
        # A shortcut may reach a vertex before a shorter path does, so only distances up to the frontier's minimum are final.
        settled = distances[-1].filter(col("hops") <= state.metrics["nearest"])
        old_links = links
        links = _drop_edges_to_visited(union_all(edge_frames), settled)
        steps = min(2 * steps, MAX_STEPS)
        old_links.discard()


def _edges_with_self_loops(edges: DataFrame) -> DataFrame:
    """Return the edges with a ``length`` of 1, and a self-loop of length 0 at each vertex."""
    self_loops = vertices(edges).selectExpr("id AS src", "id AS dst", "0 AS length")
    return (
        edges.selectExpr("src", "dst", "1 AS length")
        .filter("src != dst")
        .unionByName(self_loops)
    )


def _drop_edges_to_visited(links: DataFrame, visited: DataFrame) -> ScratchTable:
    return materialize(
        join_skewed(links, visited.selectExpr("id AS dst"), ["dst"], "left_anti")
    )


def _advance(links: ScratchTable, newest: ScratchTable, steps: int) -> ScratchTable:
    """Relax the frontier's outgoing edges for ``steps`` iterations.

    The frontier holds the vertices whose distance just improved. Self-loops carry the others forward.
    """
    is_improved = "coalesce(min(hops + length) < min(if(length = 0, hops, NULL)), true)"
    aggregates = expr("min(hops + length) AS hops"), expr(f"{is_improved} AS frontier")
    with Adjacency(links) as adjacency:
        state = newest.read(adjacency.session)
        for _ in range(steps):
            messages = adjacency.outgoing(state).filter("frontier OR length = 0")
            state = messages.groupBy(expr("dst AS id")).agg(*aggregates)
        return materialize(state, nearest=F.min(when(col("frontier"), col("hops"))))


def _build_shortcut_edges(links: DataFrame) -> DataFrame:
    """Build shortcut edges from the two-edge paths through low-degree vertices, summing their lengths."""
    endpoints = links.select(
        explode_rows(
            {
                "id": col("src"),
                "other": col("dst"),
                "length": col("length"),
                "leaves": lit(True),
            },
            {
                "id": col("dst"),
                "other": col("src"),
                "length": col("length"),
                "leaves": lit(False),
            },
        )
    )
    pair_count = expr("double(count_if(leaves)) * count_if(NOT leaves) AS pairs")
    low_degree_vertices = (
        endpoints.groupBy("id")
        .agg(pair_count)
        .filter(col("pairs").between(1, MAX_SHORTCUTS))
    )
    incident_edges = join_skewed(
        endpoints,
        materialize(low_degree_vertices.select("id")).frame,
        ["id"],
        "left_semi",
    )
    incoming = incident_edges.filter("NOT leaves").selectExpr(
        "id", "other AS src", "length"
    )
    outgoing = incident_edges.filter("leaves").selectExpr(
        "id", "other AS dst", "length AS rest"
    )
    paths = incoming.join(outgoing, "id").filter("src != dst")
    return paths.groupBy("src", "dst").agg(expr("min(length + rest) AS length"))


def approx_two_hop_reach(edges: DataFrame) -> DataFrame:
    """Return ``id``, its exact ``out_degree``, and its estimated ``reach`` within two hops.

    Reach includes the vertex itself. Enumerating paths would cost in-degree times out-degree at every
    hub. Instead, each vertex's neighbours are summarised in a HyperLogLog sketch that is propagated
    back along its incoming edges, so the cost is linear in the number of edges (Boldi, Rosa and Vigna,
    "HyperANF", 2011). ``edges`` should be a materialized table.
    """
    self_rows = vertices(edges).selectExpr("id", "id AS neighbour", "false AS is_edge")
    neighbour_rows = edges.selectExpr(
        "src AS id", "dst AS neighbour", "true AS is_edge"
    )
    one_hop = materialize(
        self_rows.unionByName(neighbour_rows)
        .groupBy("id")
        .agg(
            count_if("is_edge").alias("out_degree"),
            hll_sketch_agg("neighbour", REACH_SKETCH_PRECISION).alias("sketch"),
        )
    ).frame
    two_hop = join_skewed(
        edges.select("src", "dst"), one_hop.selectExpr("id AS dst", "sketch"), ["dst"]
    )
    return (
        union_all([one_hop, two_hop.selectExpr("src AS id", "sketch")])
        .groupBy("id")
        .agg(
            F.max("out_degree").alias("out_degree"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("reach"),
        )
    )
