"""Social graph queries computed from raw links.

An edge is a distinct directed pair of users, including self-loops. Links with a null ID are
dropped. The users (vertices) are the endpoints of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, try_divide, zeroifnull

from wayline.functions.rows import explode_rows
from wayline.operators.graph import neighbourhoods, paths
from wayline.operators.graph.communities import communities
from wayline.operators.graph.components import connected_components
from wayline.operators.graph.edges import degrees, top_out_degree, weighted_edges
from wayline.operators.graph.pagerank import pagerank, top_pagerank
from wayline.storage.scratch import materialize

LINK_ENDPOINT_COLUMNS = ("first_user_id", "second_user_id")


def _rename_id_to_user_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("id", "user_id")


def _links_to_edges(links: DataFrame) -> DataFrame:
    return links.select(*LINK_ENDPOINT_COLUMNS).dropna().toDF("src", "dst")


def social_edges(links: DataFrame) -> DataFrame:
    """Return each edge's ``src``, ``dst`` and link count (``weight``)."""
    return weighted_edges(links, *LINK_ENDPOINT_COLUMNS)


def most_active_user(links: DataFrame) -> DataFrame:
    """Return the user with the highest ``out_degree``."""
    return _rename_id_to_user_id(top_out_degree(social_edges(links)))


def user_degrees(links: DataFrame) -> DataFrame:
    """Return each user's out-degree, in-degree, mutual connection count and outgoing link count."""
    return _rename_id_to_user_id(degrees(links, *LINK_ENDPOINT_COLUMNS))


def degree_distribution(links: DataFrame) -> DataFrame:
    """Count ``users`` per ``direction`` and ``degree``, with the share at or above that degree.

    Window partitions stay small because k distinct degrees require about k * k / 2 edges.
    """
    degree_rows = (
        {"direction": lit(direction), "degree": col(f"{direction}_degree")}
        for direction in ("out", "in")
    )
    histogram = (
        user_degrees(links)
        .select(explode_rows(*degree_rows))
        .groupBy("direction", "degree")
        .agg(count("*").alias("users"))
    )
    direction_window = Window.partitionBy("direction")
    cumulative_users = F.sum("users").over(direction_window.orderBy(desc("degree")))
    return histogram.withColumn(
        "share_at_least", cumulative_users / F.sum("users").over(direction_window)
    )


def user_pagerank(links: DataFrame, weighted: bool = False) -> DataFrame:
    """Return each user's ``pagerank``. If ``weighted``, edges are weighted by link count."""
    return _rename_id_to_user_id(
        pagerank(social_edges(links), weighted).select("id", "pagerank")
    )


def highest_pagerank_user(links: DataFrame) -> DataFrame:
    """Return the user with the highest ``pagerank``."""
    return _rename_id_to_user_id(top_pagerank(pagerank(social_edges(links))))


def social_components(links: DataFrame) -> DataFrame:
    """Return each user's connected component: ``component_id`` and ``component_size``."""
    return _rename_id_to_user_id(connected_components(_links_to_edges(links)))


def social_communities(links: DataFrame) -> DataFrame:
    """Detect communities and return each user's ``community_id`` and ``community_size``."""
    return _rename_id_to_user_id(communities(_links_to_edges(links)))


def hops_from_most_active_user(links: DataFrame) -> DataFrame:
    """Return the shortest-path ``hops`` from the most active user to each user, null if unreachable."""
    edges = materialize(social_edges(links).drop("weight")).frame
    return _rename_id_to_user_id(
        paths.shortest_path_lengths(edges, top_out_degree(edges))
    )


def approx_two_hop_reach(links: DataFrame) -> DataFrame:
    """Return each user's ``out_degree`` and the estimated number of users within two hops."""
    edges = materialize(social_edges(links).drop("weight")).frame
    return _rename_id_to_user_id(paths.approx_two_hop_reach(edges))


def user_triangles(links: DataFrame) -> DataFrame:
    """Return each user's ``neighbours`` and ``triangles`` counts and local ``clustering`` coefficient."""
    counts = neighbourhoods.triangles(_links_to_edges(links))
    max_triangles = col("neighbours") / 2 * (col("neighbours") - 1)
    return _rename_id_to_user_id(
        counts.withColumn(
            "clustering", zeroifnull(try_divide("triangles", max_triangles))
        )
    )


def friend_suggestions(links: DataFrame, k: int = 10) -> DataFrame:
    """For each user, suggest the top ``k`` users they do not link to, ranked by ``common_friends``."""
    suggestions = neighbourhoods.suggest_friends(
        materialize(social_edges(links).drop("weight")).frame, k
    )
    return suggestions.selectExpr(
        "id AS user_id",
        "rank AS suggestion_rank",
        "other AS suggested_id",
        "common AS common_friends",
    )
