"""PageRank by power iteration, accelerated by extrapolation.

Raw scores solve ``r(v) = reset + (1 - reset) * sum(r(u) * w / W(u))`` over the edges ``u -> v``,
where ``W(u)`` is the total outgoing weight of ``u``; scores of dangling vertices are not redistributed.

Each Spark job runs ``STEPS_PER_ROUND`` steps and writes one score column per step. The next job starts
from the weighted mean of those steps that minimizes the residual (reduced rank extrapolation; Sidi,
"Vector extrapolation methods with applications to solution of large systems of equations and to
PageRank computations", 2008), which roughly halves the number of passes over the edges.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, lit, rint

from wayline.functions.rows import explode_rows
from wayline.operators.errors import NotConvergedError
from wayline.operators.graph.adjacency import Adjacency
from wayline.operators.joins import join_skewed
from wayline.storage.output import WrittenTable, create_table
from wayline.storage.scratch import ScratchTable, materialize, scratch_folder
from wayline.storage.versions import VersionStore

STEPS_PER_ROUND = 10
_STEP_PAIRS = list(combinations_with_replacement(range(STEPS_PER_ROUND), 2))


def pagerank(
    edges: DataFrame,
    weighted: bool = False,
    reset: float = 0.15,
    tolerance: float = 1e-4,
    max_steps: int = 1000,
    start: DataFrame | None = None,
    progress: str | None = None,
) -> DataFrame:
    """Return ``id``, the raw ``score``, and ``pagerank``, scaled to sum to the number of vertices.

    Iteration stops once a step changes no score by more than ``tolerance``. Every score then has a
    relative error of at most about ``tolerance / reset``.

    ``start`` provides previous scores (``id``, ``score``) for a warm start. Each job's scores are
    checkpointed in the ``progress`` directory, and a later call with the same directory resumes from
    the latest checkpoint. Neither affects the result, even if the graph has changed in between.
    """
    spark = edges.sparkSession
    checkpoints = VersionStore(spark, progress or scratch_folder(spark, "pagerank"))
    if checkpoint_path := checkpoints.latest():
        start = spark.read.parquet(checkpoint_path).select(
            "id", col(f"s{STEPS_PER_ROUND}").alias("score")
        )

    vertices, transitions = _normalize_edge_weights(
        edges, col("weight") if weighted else lit(1)
    )
    if start is not None:
        vertices = materialize(vertices.frame.select("id").join(start, "id", "left"))
    initial_score = "1D" if start is None else "coalesce(score, 1D)"
    # Sorting by dst keeps the messages to each vertex contiguous, improving memory locality when summing.
    with Adjacency(transitions, order="dst") as adjacency:
        state = vertices.read(adjacency.session).selectExpr(
            "id", f"{initial_score} AS score"
        )
        for _ in range(0, max_steps, STEPS_PER_ROUND):
            with checkpoints.draft() as path, ExitStack() as caches:
                scores = _take_steps(adjacency, state, reset, caches)
                step_scores = create_table(
                    scores, path, products=_residual_inner_products()
                )
            checkpoints.drop_superseded()
            estimate = _select_best_estimate(step_scores)
            if estimate.largest_change <= tolerance:
                break
            state = step_scores.frame.select("id", estimate.score.alias("score"))
        else:
            raise NotConvergedError(f"scores still move by {estimate.largest_change:g}")
    transitions.discard()
    vertices.discard()

    ranks = step_scores.read(spark).select("id", estimate.score.alias("score"))
    return ranks.withColumn("pagerank", col("score") / estimate.mean_score)


def top_pagerank(ranks: DataFrame) -> DataFrame:
    """Return the ``id`` with the highest ``pagerank``, breaking ties after rounding by smallest id."""
    return (
        ranks.select("id", "pagerank")
        .orderBy(rint(col("pagerank") * -1e9), "id")
        .limit(1)
    )


def _normalize_edge_weights(
    edges: DataFrame, weight: Column
) -> tuple[ScratchTable, ScratchTable]:
    """Return the vertices, and the edges with their transition probability as ``share``.

    A vertex without incoming edges gets a self-loop with share 0, which keeps it in each step's result.
    """
    raw_edges = materialize(
        edges.select("src", "dst", weight.cast("double").alias("weight"))
    )
    src_row = {"id": col("src"), "weight": col("weight"), "receives": lit(False)}
    endpoints = explode_rows(
        src_row,
        {"id": col("dst"), "weight": lit(0.0), "receives": col("src").isNotNull()},
    )
    totals = (F.sum("weight").alias("outflow"), bool_or("receives").alias("receives"))
    vertices = materialize(raw_edges.frame.select(endpoints).groupBy("id").agg(*totals))
    with_outflow = join_skewed(
        raw_edges.frame, vertices.frame.selectExpr("id AS src", "outflow"), ["src"]
    )
    self_loops = vertices.frame.filter("NOT receives").selectExpr(
        "id AS src", "id AS dst", "0D AS share"
    )
    transitions = materialize(
        with_outflow.selectExpr("src", "dst", "weight / outflow AS share").union(
            self_loops
        )
    )
    raw_edges.discard()
    return vertices, transitions


def _take_steps(
    adjacency: Adjacency, state: DataFrame, reset: float, caches: ExitStack
) -> DataFrame:
    """Run one round, returning the input ``score`` as ``s0`` and each step's scores as ``s1``, ``s2``, ...

    A step shuffles one number per message. The step results are co-partitioned and stay cached
    until ``caches`` closes, so pivoting them into columns does not re-read any messages.
    """
    score = expr(f"{reset}D + {1 - reset}D * sum(score * share) AS score")
    states = [state.repartition("id")]
    for _ in range(STEPS_PER_ROUND):
        states.append(
            adjacency.outgoing(states[-1])
            .groupBy(expr("dst AS id"))
            .agg(score)
            .persist()
        )
        caches.callback(states[-1].unpersist)
    step_frames = (
        scores.selectExpr("id", "score", f"{step} AS step")
        for step, scores in enumerate(states)
    )
    columns = (
        expr(f"max(if(step = {step}, score, NULL)) AS s{step}")
        for step in range(STEPS_PER_ROUND + 1)
    )
    return (
        reduce(lambda acc, df: acc.union(df), step_frames).groupBy("id").agg(*columns)
    )


def _residual_sql(step: int) -> str:
    return f"(s{step + 1} - s{step})"


def _residual_inner_products() -> Column:
    """Return the pairwise inner products of the step residuals, the only input extrapolation needs."""
    sums = (f"sum({_residual_sql(i)} * {_residual_sql(j)})" for i, j in _STEP_PAIRS)
    return expr(f"array({', '.join(sums)})")


def _extrapolation_weights(products: list[float | None]) -> np.ndarray:
    """Return weights that sum to 1 and minimize the norm of the weighted sum of residuals."""
    gram = np.zeros((STEPS_PER_ROUND, STEPS_PER_ROUND))
    for (i, j), product in zip(_STEP_PAIRS, products):
        gram[i, j] = gram[j, i] = product or 0.0
    regularized = gram / (np.trace(gram) or 1.0) + 1e-14 * np.eye(STEPS_PER_ROUND)
    weights = np.linalg.solve(regularized, np.ones(STEPS_PER_ROUND))
    return weights / weights.sum()


@dataclass(frozen=True)
class _Estimate:
    score: Column
    mean_score: float
    total_change: float
    largest_change: float


def _select_best_estimate(step_scores: WrittenTable) -> _Estimate:
    """Return the last step or the extrapolation, whichever has the smaller L1 residual.

    Every power iteration step reduces that residual, so this choice can only speed up convergence.
    """
    candidates = [
        np.eye(STEPS_PER_ROUND)[-1],
        _extrapolation_weights(step_scores.metrics["products"]),
    ]
    scores, metric_exprs = [], []
    for weights in candidates:
        terms = [
            (step, f"{float(weight)}D") for step, weight in enumerate(weights) if weight
        ]
        score = " + ".join(f"{weight} * s{step + 1}" for step, weight in terms)
        residual = " + ".join(
            f"{weight} * {_residual_sql(step)}" for step, weight in terms
        )
        scores.append(expr(score))
        metric_exprs.append(
            f"array(coalesce(avg({score}), 1D), coalesce(sum(abs({residual})), 0D), "
            f"coalesce(max(abs({residual})), 0D))"
        )
    metrics = step_scores.frame.selectExpr(*metric_exprs).first()
    estimates = (_Estimate(score, *values) for score, values in zip(scores, metrics))
    return min(estimates, key=lambda estimate: estimate.total_change)
