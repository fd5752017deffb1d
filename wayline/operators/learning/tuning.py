"""Cross-validated penalty selection, with all folds and candidates fitted together."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    min_by,
    row_number,
    when,
)

from wayline.operators.frames import literal_table
from wayline.operators.joins import join_skewed
from wayline.operators.learning.evaluation import evaluate_binary
from wayline.operators.learning.logistic import ElasticNetPenalty
from wayline.operators.learning.logistic_groups import fit_logistic_groups, log_odds_sql

# Mean AUCs equal to this many decimals are tied; further digits are floating-point summation noise.
AUC_DECIMALS = 12


def cross_validate(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    num_folds: int,
    candidates: Sequence[ElasticNetPenalty],
) -> DataFrame:
    """Return ``penalty``, ``l1_share``, ``mean_auc``, ``mean_log_loss`` and ``best`` per candidate.

    An additional ``start`` column holds the first fold's weights, to warm-start a fit on all rows.

    ``df`` should be a materialised table with standardised ``features`` and a ``fold`` from 0 to
    ``num_folds - 1``. Each fold is scored by a model trained on the other folds. The best candidate
    has the highest mean AUC; ties are broken by the stronger penalty, then the larger L1 ratio.
    """
    grid_df = literal_table(
        df.sparkSession,
        {"held_out": "int", "penalty": "double", "l1_share": "double"},
        (
            (held_out, *candidate)
            for held_out in range(num_folds)
            for candidate in candidates
        ),
    )
    other_folds = array(
        *((col("fold") + shift) % num_folds for shift in range(1, num_folds))
    )
    train_df = df.withColumn("held_out", explode(other_folds))
    models_df = fit_logistic_groups(train_df, grid_df, ["held_out"], features, label)

    scored_df = join_skewed(
        df.withColumnRenamed("fold", "held_out"), models_df, ["held_out"]
    )
    scored_df = scored_df.withColumn("log_odds", expr(log_odds_sql(features)))
    metrics_df = evaluate_binary(scored_df, label, by=grid_df.columns)

    # The union retains candidates that no fold could evaluate; the window sees one row per candidate.
    rank_window = Window.orderBy(desc("mean_auc"), desc("penalty"), desc("l1_share"))
    return (
        metrics_df.unionByName(models_df, allowMissingColumns=True)
        .groupBy("penalty", "l1_share")
        .agg(
            F.round(avg("auc"), AUC_DECIMALS).alias("mean_auc"),
            avg("log_loss").alias("mean_log_loss"),
            min_by("weights", when(isnotnull("weights"), col("held_out"))).alias(
                "start"
            ),
        )
        .withColumn("best", row_number().over(rank_window) == 1)
    )
