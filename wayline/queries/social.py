"""Social graph queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayline.jobs import rank_store, social_graph
from wayline.plans import social
from wayline.sources.tables import load_table, table_path
from wayline.storage.scratch import scratch_folder


def social_graph_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a graph from incoming link dumps and return its weighted edges."""
    dump_path = table_path(data_dir, "social_lines")
    output_dir = scratch_folder(spark, "graph")
    return social_graph.load_social_graph(spark, dump_path, output_dir).edges.frame


def social_graph_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a graph from incoming link dumps and return its size and top-ranked users."""
    dump_path = table_path(data_dir, "social_lines")
    output_dir = scratch_folder(spark, "graph-report")
    return social_graph.social_graph_report(spark, dump_path, output_dir)


def social_graph_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incoming link dumps into the stored graph and return each edge's old and new weight."""
    dump_path = table_path(data_dir, "social_lines")
    store_dir = scratch_folder(spark, "graph-store")
    return social_graph.merge_link_dump(
        load_table(spark, data_dir, "social_links"), dump_path, store_dir
    )


def pagerank_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stored PageRank scores with incoming dumps and return each user's old and new rank."""
    dump_path = table_path(data_dir, "social_lines")
    store_dir = scratch_folder(spark, "rank-store")
    return rank_store.refresh_user_ranks(
        load_table(spark, data_dir, "social_links"), dump_path, store_dir
    )


def most_active_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user with the highest out-degree."""
    return social.most_active_user(load_table(spark, data_dir, "social_links"))


def user_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's out-degree, in-degree and reciprocal link count."""
    return social.user_degrees(load_table(spark, data_dir, "social_links"))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degree distribution to identify hubs and inactive accounts."""
    return social.degree_distribution(load_table(spark, data_dir, "social_links"))


def user_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank."""
    return social.user_pagerank(load_table(spark, data_dir, "social_links"))


def user_weighted_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's PageRank with edges weighted by link count."""
    return social.user_pagerank(
        load_table(spark, data_dir, "social_links"), weighted=True
    )


def highest_pagerank_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user with the highest PageRank."""
    return social.highest_pagerank_user(load_table(spark, data_dir, "social_links"))


def social_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the social graph."""
    return social.social_components(load_table(spark, data_dir, "social_links"))


def social_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected users."""
    return social.social_communities(load_table(spark, data_dir, "social_links"))


def hops_from_most_active_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's hop distance from the most active user."""
    return social.hops_from_most_active_user(
        load_table(spark, data_dir, "social_links")
    )


def approx_two_hop_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users reachable within two hops of each user."""
    return social.approx_two_hop_reach(load_table(spark, data_dir, "social_links"))


def user_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's triangle count and local clustering coefficient."""
    return social.user_triangles(load_table(spark, data_dir, "social_links"))


def friend_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten friend suggestions per user, ranked by mutual friend count."""
    return social.friend_suggestions(load_table(spark, data_dir, "social_links"))
