"""Fit many regularised logistic regressions at once using the proximal Newton method.

MLlib runs a separate series of jobs per model, and fitting each group in a single task fails on a
skewed group that holds a third of the rows. Here all models share each pass over the data: every
task pre-aggregates the loss, gradient and Hessian per model before the shuffle. Each model's small
quadratic subproblem is then solved within its own row by coordinate descent (Friedman, Hastie and
Tibshirani, "Regularization paths for generalized linear models via coordinate descent", 2010). A
few passes are enough, and neither data nor models are collected to the driver.

The number of aggregates is quadratic in the feature count, so this is meant for about a dozen features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    expr,
    lit,
    monotonically_increasing_id,
)

from wayline.operators.errors import NotConvergedError
from wayline.operators.joins import fits_broadcast, join_skewed
from wayline.session import choose_partition_count, scoped_settings
from wayline.storage.scratch import materialize

# Sweeps per pass. A model whose quadratic subproblem has not converged by then takes another pass.
COORDINATE_DESCENT_SWEEPS = 60
# A relative increase in the objective up to this size is round-off error from summation order.
ROUNDOFF_TOLERANCE = 1e-12

# The penalised objective at the trial weights. The intercept comes first and is not penalised.
_TRIAL_OBJECTIVE = """
    loss + aggregate(
        slice(trial, 2, size(trial)), 0D, (total, w) -> total + l1 * abs(w) + l2 * w * w / 2
    )
"""

# The minimiser of the objective's quadratic approximation around the trial weights, found by
# cyclic coordinate descent with soft-thresholding for the L1 penalty.
_NEWTON_TARGET = f"""
    aggregate(
        sequence(0, {COORDINATE_DESCENT_SWEEPS} * size(trial) - 1),
        trial,
        (point, turn) -> transform(point, (w, j) -> if(
            j != turn % size(trial),
            w,
            aggregate(
                transform(curvature[j], (h, k) -> h * (point[k] - trial[k])),
                curvature[j][j] * w - gradient[j],
                (pull, term) -> pull - term,
                pull -> sign(pull) * greatest(abs(pull) - if(j = 0, 0D, l1), 0D)
                    / (curvature[j][j] + if(j = 0, 0D, l2) + 1e-12D)
            )
        ))
    )
"""

# The largest optimality (KKT) violation of the quadratic subproblem at the next weights; 0 at its minimum.
_RESIDUAL_GRADIENT = """
    array_max(transform(_next, (w, j) -> aggregate(
        transform(curvature[j], (h, k) -> h * (_next[k] - trial[k])),
        gradient[j] + if(j = 0, 0D, l2 * w + l1 * sign(w)),
        (slope, term) -> slope + term,
        slope -> abs(slope) - if(j > 0 AND w = 0, l1, 0D)
    )))
"""


def log_odds_sql(features: Sequence[str], weights: str = "weights") -> str:
    """Build the SQL expression for a row's log-odds from an array of weights (intercept first)."""
    terms = (f"{weights}[{i}] * `{name}`" for i, name in enumerate(features, 1))
    return " + ".join([f"{weights}[0]", *terms])


def fit_logistic_groups(
    df: DataFrame,
    models_df: DataFrame,
    on: Sequence[str],
    features: Sequence[str],
    label: str,
    tolerance: float = 0.01,
    max_passes: int = 50,
) -> DataFrame:
    """Fit one model per row of ``models_df`` and add its ``weights`` (intercept first).

    Each model is trained on the rows of ``df`` that match its join keys ``on``, using its own
    elastic net ``penalty`` and ``l1_share``; several models may share rows. ``df`` is scanned on
    every pass, so it should be a materialised table with standardised ``features``. If ``models_df``
    has a ``start`` column, fitting is warm-started from those weights instead of 0.

    A model has converged, and is excluded from later passes, once a full, exactly solved Newton
    step changes no weight by more than ``tolerance``; the remaining error is about ``tolerance**2``.
    A model also stops when its objective falls below ``tolerance**2``, as with single-class data,
    where the intercept would diverge. A model with no training rows keeps its initial weights.
    Raises :class:`NotConvergedError` if any model has not converged after ``max_passes``.
    """
    init_weights = (
        col("start")
        if "start" in models_df.columns
        else array_repeat(lit(0.0), len(features) + 1)
    )
    init_state = {
        "accepted": init_weights,
        "objective": lit(float("inf")),
        "trial": init_weights,
        "finished": lit(False),
    }
    # ``_point`` keys a model's loss aggregates; models with the same rows and initial weights share them in the first pass.
    indexed_df = models_df.withColumns(
        {"_model": monotonically_increasing_id(), **init_state}
    )
    state = materialize(
        indexed_df.withColumn(
            "_point", F.min("_model").over(Window.partitionBy(*on, "trial"))
        )
    )

    # Only the training data is large. Unless it needs a shuffle, each pass runs as one job with a small plan.
    partitions = str(
        choose_partition_count(df.sparkSession, state.rows * COORDINATE_DESCENT_SWEEPS)
    )
    single_job_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": partitions,
    }
    for _ in range(max_passes):
        trials_df = state.frame.filter("NOT finished AND _point = _model").select(
            *on, "_point", "trial"
        )
        derivatives_df = _compute_loss_derivatives(
            join_skewed(df, trials_df, on), features, label
        )
        updated_df = _damped_newton_step(
            state.frame.join(derivatives_df.hint("shuffle_hash"), "_point", "left"),
            tolerance,
        )
        prev_state = state
        with scoped_settings(
            df.sparkSession, single_job_conf if fits_broadcast(trials_df) else {}
        ):
            state = materialize(
                updated_df.select(*state.schema.names), left=expr("count_if(!finished)")
            )
        prev_state.discard()
        if not state.metrics["left"]:
            return state.frame.select(*models_df.columns, col("trial").alias("weights"))
    raise NotConvergedError(f"some models still move after {max_passes} passes")


def _compute_loss_derivatives(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Return each model's mean ``loss``, ``gradient`` and Hessian (``curvature``) at its trial weights."""
    inputs = ["1D", *(f"`{name}`" for name in features)]

    def build_means_sql(terms) -> str:
        return f"array({', '.join(f'sum({term}) / count(*)' for term in terms)})"

    # Identical expressions for both halves of the symmetric Hessian let Spark compute each sum once.
    hessian_rows = (
        build_means_sql(f"_spread * {min(a, b)} * {max(a, b)}" for b in inputs)
        for a in inputs
    )
    return (
        df.withColumn("_odds", expr(log_odds_sql(features, "trial")))
        .withColumn("_tail", expr("exp(-abs(_odds))"))
        .withColumns(
            {
                "_loss": expr(
                    f"greatest(_odds, 0D) + log1p(_tail) - `{label}` * _odds"
                ),
                "_error": expr(f"if(_odds > 0, 1D, _tail) / (1 + _tail) - `{label}`"),
                "_spread": expr("_tail / ((1 + _tail) * (1 + _tail))"),
            }
        )
        .groupBy("_point")
        .agg(
            expr("sum(_loss) / count(*) AS loss"),
            expr(
                build_means_sql(f"_error * {value}" for value in inputs)
                + " AS gradient"
            ),
            expr(f"array({', '.join(hessian_rows)}) AS curvature"),
        )
    )


def _damped_newton_step(state_df: DataFrame, tolerance: float) -> DataFrame:
    """Accept trial weights that lowered the objective and take a Newton step; otherwise halve the step."""
    backtracked_weights = "zip_with(accepted, trial, (a, b) -> (a + b) / 2)"
    max_weight_change = "array_max(zip_with(trial, _next, (a, b) -> abs(a - b)))"
    converged = f"_better AND {max_weight_change} <= {tolerance}D AND {_RESIDUAL_GRADIENT} <= {tolerance**2}D"
    objective_near_zero = f"coalesce(_reached <= {tolerance**2}D, false)"
    return (
        state_df.selectExpr(
            "*", "penalty * l1_share AS l1", "penalty * (1 - l1_share) AS l2"
        )
        .withColumn("_reached", expr(_TRIAL_OBJECTIVE))
        .withColumn(
            "_better",
            expr(f"coalesce(_reached <= objective * {1 + ROUNDOFF_TOLERANCE}D, false)"),
        )
        .withColumn(
            "_next",
            expr(
                f"if(loss IS NULL, trial, if(_better, {_NEWTON_TARGET}, {backtracked_weights}))"
            ),
        )
        .withColumns(
            {
                "finished": expr(
                    f"loss IS NULL OR {converged} OR {objective_near_zero}"
                ),
                "accepted": expr("if(_better, trial, accepted)"),
                "objective": expr("if(_better, _reached, objective)"),
                "trial": expr(f"if({objective_near_zero}, trial, _next)"),
                "_point": col("_model"),
            }
        )
    )
