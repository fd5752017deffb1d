"""Exact top-k search by inner product over impact-ordered indexes.

Vectors are partitioned into shards and queries into blocks, both of bounded size. Each task indexes
one shard and evaluates one block score-at-a-time (Anh and Moffat, "Pruned query evaluation using
pre-computed impacts", 2006). It emits only each query's top k within that shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from wayline.llm.arrays import run_offsets, stable_argsort, slice_by_size
from wayline.llm.frames import AliasedInput
from wayline.operators.ranking import top_per_group
from wayline.storage.scratch import materialize

# Components are quantised to this many impact levels on either side of zero.
IMPACT_LEVELS = 31
# Maximum number of pruning checks per query.
PRUNING_CHECKS = 12
# Stop reading postings once at most this fraction of a shard can still be in the top k.
RESCORED_SHARE = 1 / 8
# Well above the relative error of the floating-point sums.
ROUNDING_TOLERANCE = 1e-9
# Below this squared norm, no inner product of two vectors overflows 64 bits.
MAX_SQUARED_LENGTH = 9e18


def to_fixed_point(embedding: Column, scale: float) -> Column:
    """Convert each component ``x`` to ``floor(scale * x)``; non-finite values become null."""

    def convert(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < float("inf"), floor(scaled))

    return transform(embedding, convert)


def top_k_inner_products(
    candidates: DataFrame,
    queries: DataFrame,
    k: int = 10,
    shard_components: int = 2**19,
    block_queries: int = 2**11,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top ``k`` matches.

    Both inputs have ``vec_id`` and an integer ``vector``; other columns are ignored. The score is
    the exact inner product, and ties go to the smaller ``vec_id``. A query never matches its own id.

    A row is dropped if its id, its vector or a component is null, or if its norm is so large that
    scores could overflow 64 bits. Shorter vectors are zero-padded. Duplicate candidates are ranked
    separately. Duplicate queries are deduplicated, while different queries that share an id are
    evaluated independently. The output is empty if either input is empty.

    Shards are assigned at random, so duplicate vectors cannot cause skew. Each shard holds about
    ``shard_components`` components, and each block about ``block_queries`` queries.
    """
    if k < 1:
        raise ValueError("k must be positive")
    row_id = monotonically_increasing_id()
    candidate_table = materialize(
        _filter_valid_vectors(candidates).withColumn("row", row_id),
        size=F.sum(size("vector") + 1),
    )
    query_table = materialize(
        _filter_valid_vectors(queries).distinct().withColumn("row", row_id)
    )
    partition_counts = {
        "shard": (candidate_table.metrics["size"] or 0) // shard_components + 1,
        "block": query_table.rows // block_queries + 1,
    }

    def partition_and_replicate(
        df: DataFrame, partition_col: str, replica_col: str
    ) -> GroupedData:
        partitioned_df = df.withColumn(
            partition_col, pmod(xxhash64("row"), lit(partition_counts[partition_col]))
        )
        replica_ids = explode(
            sequence(lit(0).cast("bigint"), lit(partition_counts[replica_col] - 1))
        )
        return partitioned_df.withColumn(replica_col, replica_ids).groupBy(
            *partition_counts
        )

    matches_df = (
        partition_and_replicate(candidate_table.frame, "shard", "block")
        .cogroup(partition_and_replicate(query_table.frame, "block", "shard"))
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k),
            "query_row bigint, query_id bigint, vec_id bigint, score bigint",
        )
    )
    ranked_df = top_per_group(
        matches_df, ["query_row"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


class ImpactIndex:
    """An inverted index from each dimension and quantised value to a *segment* (posting list) of vectors."""

    def __init__(self, vectors: np.ndarray):
        step = max(1.0, np.abs(vectors).max(initial=0) / IMPACT_LEVELS)
        levels = np.rint(vectors / step).astype(np.int64)
        self._leeway = np.linalg.norm(vectors - levels * step, axis=1)
        self._leeway += ROUNDING_TOLERANCE * np.linalg.norm(vectors, axis=1)

        rows, dimensions = np.nonzero(levels)
        keys = (
            dimensions * (2 * IMPACT_LEVELS + 1)
            + levels[rows, dimensions]
            + IMPACT_LEVELS
        )
        order = stable_argsort(keys)
        offsets = run_offsets(keys[order])
        self._segments = np.split(rows[order], offsets[1:-1])
        self._sizes = np.diff(offsets)
        self._dimensions, shifted_levels = np.divmod(
            keys[order[offsets[:-1]]], 2 * IMPACT_LEVELS + 1
        )
        self._impacts = (shifted_levels - IMPACT_LEVELS) * step

    def possible_members(
        self, query: np.ndarray, k: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Prune the indices in ``candidates`` to a subset guaranteed to include the top ``k`` and all ties.

        Segments are accumulated in descending order of absolute contribution. A vector is in at most
        one segment per dimension, so the per-dimension extremes of the unread segments bound how far
        its score can still move. Together with the quantisation error, this bounds every score, and a
        vector is pruned once its upper bound falls below the ``k``-th largest lower bound.
        """
        contributions = query[self._dimensions] * self._impacts
        order = np.argsort(-np.abs(contributions))[: np.count_nonzero(contributions)]
        error_bounds = np.linalg.norm(query) * self._leeway
        scores = np.zeros(len(error_bounds))
        for batch in slice_by_size(
            self._sizes[order], self._sizes[order].sum() // PRUNING_CHECKS + 1
        ):
            if len(candidates) <= max(k, RESCORED_SHARE * len(scores)):
                break
            current, unread = order[batch], order[batch.stop :]
            postings = np.concatenate(
                [self._segments[segment] for segment in current.tolist()]
            )
            scores += np.bincount(
                postings,
                np.repeat(contributions[current], self._sizes[current]),
                len(scores),
            )

            max_remaining = np.zeros(len(query))
            min_remaining = np.zeros(len(query))
            np.maximum.at(
                max_remaining, self._dimensions[unread], contributions[unread]
            )
            np.minimum.at(
                min_remaining, self._dimensions[unread], contributions[unread]
            )
            remaining_range = (max_remaining.sum() - min_remaining.sum()) * (
                1 + ROUNDING_TOLERANCE
            )
            threshold = np.partition((scores - error_bounds)[candidates], -k)[-k]
            candidates = candidates[
                (scores + error_bounds)[candidates] + remaining_range >= threshold
            ]
        return candidates


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    vectors_df = AliasedInput(df).select(vec_id="bigint", vector="array<bigint>")
    return vectors_df.filter(
        col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_LENGTH)
    )


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Return one matrix of row vectors per table, all zero-padded to the same width."""
    lengths_by_table = [
        pc.list_value_length(table["vector"]).to_numpy() for table in tables
    ]
    columns = np.arange(max(lengths.max(initial=0) for lengths in lengths_by_table))
    matrices = [
        np.zeros((len(lengths), len(columns)), np.int64) for lengths in lengths_by_table
    ]
    for matrix, lengths, table in zip(matrices, lengths_by_table, tables):
        matrix[columns < lengths[:, None]] = pc.list_flatten(table["vector"]).to_numpy()
    return matrices


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    vectors, queries = _to_padded_matrices(shard, block)
    ids = shard["vec_id"].to_numpy()
    index = ImpactIndex(vectors)
    matches = [np.zeros((4, 0), np.int64)]
    for query_row, query_id, query in zip(
        block["row"].to_numpy(), block["vec_id"].to_numpy(), queries
    ):
        candidates = index.possible_members(query, k, np.flatnonzero(ids != query_id))
        scores = vectors[candidates] @ query
        top_k = np.lexsort([ids[candidates], -scores])[:k]
        matches.append(
            np.stack(
                np.broadcast_arrays(
                    query_row, query_id, ids[candidates[top_k]], scores[top_k]
                )
            )
        )
    return pa.table(
        list(np.hstack(matches)), ["query_row", "query_id", "vec_id", "score"]
    )
