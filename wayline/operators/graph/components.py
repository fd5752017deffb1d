"""Connected components by randomised contraction.

Each vertex is labelled with the smallest hash within a few hops. Vertices with the same label are
merged, and the process repeats on the contracted graph until no edges remain. Hashing orders the
vertices at random, so even a long chain shrinks by a constant factor each time and the number of
passes grows with the logarithm of the graph size, not with its diameter (Bögeholz, Brand and Todor,
"In-database connected component analysis", 2020).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.types import IntegralType

from wayline.operators.graph.adjacency import Adjacency
from wayline.operators.graph.edges import symmetrize_with_self_loops
from wayline.operators.joins import join_skewed
from wayline.storage.scratch import ScratchTable, materialize

# Label propagation steps per contraction: few on the full graph, more once it has shrunk.
INITIAL_STEPS = 3
LATER_STEPS = 8


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``id``, ``component_id`` (the smallest member id) and ``component_size``.

    Ids must be integers. Edge direction is ignored, and duplicate edges are allowed.
    """
    if not isinstance(edges.schema["src"].dataType, IntegralType):
        raise TypeError("connected components need integer ids")

    graph = materialize(symmetrize_with_self_loops(edges))
    labels = _propagate_min_labels(graph, INITIAL_STEPS)
    members = labels.withColumn("depth", lit(0))
    depth = 0
    while (graph := _contract(graph, labels)).rows:
        labels = _propagate_min_labels(graph, LATER_STEPS)
        members = _update_member_labels(members, labels, depth)
        depth += 1

    members = materialize(members).frame
    summary = members.groupBy("depth", "label").agg(
        F.min("id").alias("component_id"), count("*").alias("component_size")
    )
    labelled = join_skewed(members, materialize(summary).frame, ["depth", "label"])
    return labelled.select("id", "component_id", "component_size")


def _propagate_min_labels(graph: ScratchTable, steps: int) -> DataFrame:
    """Assign each ``id`` the smallest hash within ``steps`` hops as its ``label``.

    xxhash64 is a bijection on 64-bit integers, so each label identifies exactly one vertex.
    """
    with Adjacency(graph) as adjacency:
        self_loops = graph.read(adjacency.session).filter("src = dst")
        labels = self_loops.selectExpr("src AS id", "xxhash64(src) AS label")
        for _ in range(steps):
            messages_by_dst = adjacency.outgoing(labels).groupBy(expr("dst AS id"))
            labels = messages_by_dst.agg(expr("min(label) AS label"))
        return materialize(labels).read(graph.spark)


def _contract(graph: ScratchTable, labels: DataFrame) -> ScratchTable:
    """Contract ``graph`` to one vertex per label, dropping finished components and discarding the input."""
    edges = graph.frame.filter("src < dst")
    for endpoint in ("src", "dst"):
        labelled = join_skewed(
            edges, labels.withColumnRenamed("id", endpoint), [endpoint]
        )
        edges = labelled.drop(endpoint).withColumnRenamed("label", endpoint)
    contracted = materialize(symmetrize_with_self_loops(edges.filter("src != dst")))
    graph.discard()
    return contracted


def _update_member_labels(
    members: DataFrame, labels: DataFrame, depth: int
) -> DataFrame:
    """Relabel the original vertices whose current label was merged again."""
    label_mapping = labels.selectExpr(
        "id AS label", f"{depth} AS depth", "label AS next_label"
    )
    return join_skewed(members, label_mapping, ["label", "depth"], "left").selectExpr(
        "id",
        "coalesce(next_label, label) AS label",
        "if(next_label IS NULL, depth, depth + 1) AS depth",
    )
