"""Versioned storage for user PageRank scores, refreshed as the graph grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, xxhash64

from wayline.operators.graph.pagerank import pagerank
from wayline.plans.social import social_edges
from wayline.sources.loading import load_links
from wayline.storage.files import join_path, require_disjoint_paths
from wayline.storage.output import create_table
from wayline.storage.scratch import materialize, scratch_scope
from wayline.storage.versions import VersionStore

_SCHEMA = "user_id bigint, old_pagerank double, pagerank double, graph_digest string"


class RankStore:
    """Stores a graph's published PageRank scores in ``ranks`` and checkpoints in ``progress``.

    Readers see the previous ranks until the new version is complete. A refresh warm-starts from the
    last saved scores: those of an interrupted run, or else those of the previous refresh, which are
    close to convergence when the graph has changed little.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._versions = VersionStore(spark, join_path(base_dir, "ranks"))
        self._progress = join_path(base_dir, "progress")

    def current(self) -> DataFrame | None:
        """Return the published ``user_id``, ``old_pagerank`` and ``pagerank``, or None if absent."""
        published = self._published()
        return None if published is None else published.drop("graph_digest")

    @scratch_scope()
    def refresh(self, edges: DataFrame) -> DataFrame:
        """Publish and return a graph's ranks, reusing the current version if the graph is unchanged.

        ``old_pagerank`` is a user's rank before the refresh, or null for a new user. On the first
        refresh it equals ``pagerank``.
        """
        graph = materialize(
            edges.select("src", "dst"), hashes=bit_xor(xxhash64("src", "dst"))
        )
        digest = f"{graph.rows}:{graph.metrics['hashes']}"
        previous = self._published()
        if (
            previous is None
            or previous.limit(1).filter(col("graph_digest") == digest).isEmpty()
        ):
            ranks = pagerank(graph.frame, progress=self._progress).withColumnRenamed(
                "id", "user_id"
            )
            if previous is None:
                ranks = ranks.withColumn("old_pagerank", col("pagerank"))
            else:
                old_ranks = previous.select(
                    "user_id", col("pagerank").alias("old_pagerank")
                )
                ranks = ranks.join(old_ranks, "user_id", "left")
            columns = (
                "user_id",
                "old_pagerank",
                "pagerank",
                lit(digest).alias("graph_digest"),
            )
            with self._versions.draft() as path:
                create_table(ranks.select(*columns), path)
        return self.current()

    def _published(self) -> DataFrame | None:
        path = self._versions.latest()
        return self._spark.read.schema(_SCHEMA).parquet(path) if path else None


@scratch_scope()
def refresh_user_ranks(
    stored_links: DataFrame, dump_path: str, store: str
) -> DataFrame:
    """Run PageRank on the stored links plus a new dump, and return each user's old and new rank.

    If ``store`` has no ranks yet, a baseline is first published from the stored links alone. The job
    is safe to rerun after an interruption at any point. Malformed lines go to ``rejected_social_links``.
    """
    spark = stored_links.sparkSession
    require_disjoint_paths(spark, store, dump_path)
    rank_store = RankStore(spark, store)
    if rank_store.current() is None:
        rank_store.refresh(social_edges(stored_links))
    new_links = load_links(spark, dump_path, store).records
    return rank_store.refresh(social_edges(stored_links.unionByName(new_links)))
