"""Pre-partitioned, cached edges for iterative joins with vertex values."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from wayline.operators.joins import SALT_COLUMN, SaltingPlan
from wayline.session import child_session, choose_partition_count
from wayline.storage.output import WrittenTable


class Adjacency:
    """A materialized edge table, partitioned by ``src`` and cached for the duration of a ``with`` block.

    Values aggregated by ``dst`` are already co-partitioned with the edges, so a step costs one
    shuffle of pre-aggregated messages and never shuffles the edges. Many steps can be chained into
    one Spark job. Skewed vertices are salted: their edges are split and their values replicated
    to each salt. Losing an executor only requires re-reading its share of the table.

    Re-planning between stages would break that partitioning. Iterations therefore run in
    ``session``, which has adaptive query execution disabled, and must read their initial values there.

    If ``order`` is given, edges are sorted by that column within each partition.
    """

    def __init__(self, edges: WrittenTable, order: str | None = None):
        partitions = choose_partition_count(edges.spark, edges.rows)
        self.session = child_session(
            edges.spark,
            {
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": str(partitions),
                # Lets identical steps reuse the same generated class.
                "spark.sql.codegen.useIdInClassName": "false",
                # These optimizations never apply here and slow down the planning of every step.
                "spark.sql.constraintPropagation.enabled": "false",
                "spark.sql.optimizer.dynamicPartitionPruning.enabled": "false",
                "spark.sql.optimizer.runtime.bloomFilter.enabled": "false",
            },
        )
        self._salting = SaltingPlan.detect(
            edges.frame, ["src"], partitions, at_most=edges.rows
        )

        edges_df = edges.read(self.session)
        self._keys = ["src"]
        if self._salting.hot:
            edges_df = self._salting.spread(edges_df, F.hash("dst"))
            self._keys.append(SALT_COLUMN)
        self._edges = edges_df.repartition(partitions, *self._keys)
        if order:
            self._edges = self._edges.sortWithinPartitions(order)

    def __enter__(self) -> Adjacency:
        self._edges.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        return self

    def __exit__(self, *error) -> None:
        self._edges.unpersist()

    def degrees(self) -> DataFrame:
        """Return the total outgoing edge ``weight`` of each ``id`` as its ``degree``."""
        return self._edges.groupBy(expr("src AS id")).agg(expr("sum(weight) AS degree"))

    def outgoing(self, values: DataFrame) -> DataFrame:
        """Join each ``id`` in ``values`` to its outgoing edges, keeping the other columns."""
        values = values.withColumnRenamed("id", "src")
        if self._salting.hot:
            values = self._salting.replicate(values)
        return self._edges.join(values.hint("shuffle_hash"), self._keys)

    def deliver(self, messages: DataFrame, values: DataFrame) -> list[DataFrame]:
        """Join ``messages`` to the ``values`` of their destination ``id``. The graph must be symmetric.

        The first DataFrame is partitioned by ``id``, so grouping within a vertex needs no further
        shuffle. Messages to hubs are returned unshuffled in a second DataFrame so they can be
        aggregated map-side. Only the hubs' values are broadcast, and there are fewer hubs than partitions.
        """
        if not self._salting.hot:
            return [messages.join(values.hint("shuffle_hash"), "id")]
        is_hub = self._salting.is_hot("id")
        return [
            messages.filter(~is_hub).join(values.hint("shuffle_hash"), "id"),
            messages.filter(is_hub).join(broadcast(values.filter(is_hub)), "id"),
        ]
