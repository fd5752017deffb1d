"""Jobs that build the social graph from link dumps, update it incrementally and report on it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wayline.functions.rows import sum_or_zero
from wayline.operators.frames import combine_single_rows, union_all
from wayline.operators.graph.edges import top_out_degree, vertices
from wayline.operators.graph.pagerank import pagerank, top_pagerank
from wayline.operators.joins import join_skewed
from wayline.plans.social import LINK_ENDPOINT_COLUMNS, social_edges
from wayline.sources import feeds
from wayline.sources.lines import file_digests, read_lines
from wayline.sources.loading import load_lines, load_links
from wayline.storage.files import join_path, require_disjoint_paths
from wayline.storage.output import WrittenTable, write_table, write_tables
from wayline.storage.scratch import materialize, scratch_scope
from wayline.storage.versions import VersionStore


@dataclass(frozen=True)
class LoadedGraph:
    """The written ``vertices`` and weighted ``edges``, with counts of valid links and rejected lines."""

    vertices: WrittenTable
    edges: WrittenTable
    links: int
    rejected: int


@scratch_scope()
def load_social_graph(spark: SparkSession, dump_path: str, output: str) -> LoadedGraph:
    """Load link dumps into the ``edges``, ``vertices`` and ``rejected_social_links`` tables."""
    require_disjoint_paths(spark, output, dump_path)
    loaded_links = load_links(spark, dump_path, output)
    edges = write_table(social_edges(loaded_links.records), output, "edges")
    users = write_table(vertices(edges.frame), output, "vertices")
    return LoadedGraph(users, edges, loaded_links.accepted, loaded_links.rejected)


@scratch_scope()
def social_graph_report(spark: SparkSession, dump_path: str, output: str) -> DataFrame:
    """Write the graph and its ``ranks``; return its size, most active user and top-ranked user."""
    graph = load_social_graph(spark, dump_path, output)
    edges = graph.edges.frame
    ranks = write_table(pagerank(edges), output, "ranks").frame
    counts = {
        "links": graph.links,
        "edges": graph.edges.rows,
        "users": graph.vertices.rows,
    }
    summary = combine_single_rows(
        top_out_degree(edges).toDF("most_active_user", "out_degree"),
        top_pagerank(ranks).toDF("top_ranked_user", "top_pagerank"),
    ).select(
        *(lit(count).cast("bigint").alias(name) for name, count in counts.items()), "*"
    )
    return write_table(summary, output, "summary").frame


@scratch_scope()
def merge_link_dump(initial_links: DataFrame, dump_path: str, store: str) -> DataFrame:
    """Merge a dump's unprocessed files into the graph in ``store``, seeded from ``initial_links``.

    Returns the edges with their ``weight`` and their ``old_weight`` before the last merge that added
    a file. Files are deduplicated by name and content digest, so each is applied exactly once,
    regardless of its directory. The edges, vertices and list of applied files are published
    atomically as one version, so an interrupted run leaves the graph unchanged.
    """
    spark = initial_links.sparkSession
    require_disjoint_paths(spark, store, dump_path)
    versions = VersionStore(spark, store)
    lines = read_lines(spark, dump_path, with_paths=True)
    file_key = ["file_name", "digest"]
    incoming_files = (
        file_digests(lines).groupBy(file_key).agg(F.min("file_path").alias("file_path"))
    )

    if current_dir := versions.latest():
        edges = spark.read.parquet(join_path(current_dir, "edges"))
        applied = spark.read.parquet(join_path(current_dir, "applied_files"))
    else:
        edges = social_edges(initial_links)
        applied = incoming_files.limit(0)
    new_files = materialize(incoming_files.join(applied, file_key, "left_anti"))
    if current_dir and not new_files.rows:
        return edges

    with versions.draft() as draft_dir:
        new_lines = join_skewed(lines, new_files.frame, ["file_path"], "left_semi")
        links = load_lines(new_lines, feeds.SOCIAL_LINKS, draft_dir).records
        existing_edges = edges.withColumn("old_weight", col("weight"))
        new_edges = links.select(*LINK_ENDPOINT_COLUMNS, lit(1)).toDF(
            "src", "dst", "weight"
        )
        merged = (
            union_all([existing_edges, new_edges])
            .groupBy("src", "dst")
            .agg(
                sum_or_zero("old_weight").alias("old_weight"),
                F.sum("weight").alias("weight"),
            )
        )
        edges = write_table(merged, draft_dir, "edges").frame
        write_tables(
            draft_dir,
            vertices=vertices(edges),
            applied_files=applied.unionByName(new_files.frame),
        )
    return edges
