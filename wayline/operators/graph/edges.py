"""Build edge tables from raw links and compute vertex degrees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
)

from wayline.functions.rows import explode_rows


def weighted_edges(links: DataFrame, src: str, dst: str) -> DataFrame:
    """Aggregate links into one edge per directed pair, with the link count as its ``weight``.

    Links with a null endpoint are dropped; self-loops are kept.
    """
    return (
        links.filter(col(src).isNotNull() & col(dst).isNotNull())
        .groupBy(col(src).alias("src"), col(dst).alias("dst"))
        .agg(count("*").alias("weight"))
    )


def symmetrize_with_self_loops(edges: DataFrame) -> DataFrame:
    """Return the distinct edges in both directions plus a self-loop per vertex, with ids cast to bigint."""
    endpoints = [col(name).cast("bigint") for name in ("src", "dst")]
    pairs = (
        {"src": source, "dst": target} for source in endpoints for target in endpoints
    )
    return edges.select(explode_rows(*pairs)).distinct()


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Return one ``id`` row for each endpoint of each edge."""
    return edges.select(explode(array("src", "dst")).alias("id"))


def vertices(edges: DataFrame) -> DataFrame:
    """Return the distinct edge endpoints as ``id``."""
    return edge_endpoints(edges).distinct()


def top_out_degree(edges: DataFrame) -> DataFrame:
    """Return the ``id`` with the most outgoing edges and its ``out_degree``, breaking ties by smallest id."""
    counts = edges.groupBy(col("src").alias("id")).agg(count("*").alias("out_degree"))
    return counts.orderBy(desc("out_degree"), "id").limit(1)


def degrees(links: DataFrame, src: str, dst: str) -> DataFrame:
    """Return ``id``, ``out_degree``, ``in_degree``, ``out_weight`` and ``mutual`` from raw links.

    Degrees count distinct neighbours, ``out_weight`` counts links, and ``mutual`` counts the other
    vertices linked in both directions. Grouping by unordered pair aggregates duplicates and matches
    each edge with its reverse in the same shuffle, so no self-join is needed.
    """
    source, target = col(src), col(dst)
    pairs = (
        links.filter(source.isNotNull() & target.isNotNull())
        .groupBy(
            least(source, target).alias("low"), greatest(source, target).alias("high")
        )
        .agg(
            count_if(source <= target).alias("up"),
            count_if(source > target).alias("down"),
        )
    )
    endpoints = pairs.select(
        explode_rows(
            {"id": col("low"), "sent": col("up"), "received": col("down")},
            {"id": col("high"), "sent": col("down"), "received": col("up")},
        )
    )
    has_outgoing = col("sent") > 0
    has_incoming = col("received") > 0
    return endpoints.groupBy("id").agg(
        count_if(has_outgoing).alias("out_degree"),
        count_if(has_incoming).alias("in_degree"),
        F.sum("sent").alias("out_weight"),
        count_if(has_outgoing & has_incoming).alias("mutual"),
    )
