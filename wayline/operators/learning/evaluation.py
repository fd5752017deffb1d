"""Exact binary classification metrics, computed from label counts per score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    exp,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
    zeroifnull,
)

from wayline.functions.rows import sum_or_zero
from wayline.operators.cumulative import running_totals


def _cumulative_label_counts(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    """Count ``pos`` and ``neg`` labels per score, with running totals in descending score order."""
    counts_df = (
        df.filter(col(score).isNotNull())
        .groupBy(*by, score)
        .agg(
            count_if(col(label) == 1).alias("pos"),
            count_if(col(label) == 0).alias("neg"),
        )
    )
    return running_totals(counts_df, score, ["pos", "neg"], by, descending=True)


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """Return one ROC point per distinct score, predicting 1 at or above that ``threshold``.

    The columns are ``threshold``, ``true_pos``, ``false_pos``, ``tpr``, ``fpr`` and ``precision``;
    a rate is null if its class is absent.
    """
    true_pos = col("pos_running")
    false_pos = col("neg_running")
    return _cumulative_label_counts(df, label, score, ()).select(
        col(score).alias("threshold"),
        true_pos.alias("true_pos"),
        false_pos.alias("false_pos"),
        try_divide(true_pos, "pos_total").alias("tpr"),
        try_divide(false_pos, "neg_total").alias("fpr"),
        try_divide(true_pos, true_pos + false_pos).alias("precision"),
    )


def evaluate_binary(
    df: DataFrame, label: str, log_odds: str = "log_odds", by: Sequence[str] = ()
) -> DataFrame:
    """Compute classification metrics per ``by`` group, predicting 1 where ``log_odds`` is positive.

    Returns ``true_pos``, ``false_pos``, ``true_neg``, ``false_neg``, ``accuracy``, ``auc``,
    ``prediction_auc`` and ``log_loss``. ``auc`` is the area under the ROC curve, without binning
    and with ties counted as 0.5. ``prediction_auc`` is the AUC of the hard predictions. Both
    are null unless both classes are present.
    """
    logit = col(log_odds)
    pos = col("pos")
    neg = col("neg")

    def softplus(x: Column) -> Column:
        return greatest(x, lit(0.0)) + log1p(exp(-F.abs(x)))

    true_pos = sum_or_zero(when(logit > 0, pos))
    false_pos = sum_or_zero(when(logit > 0, neg))
    positives = zeroifnull(F.max("pos_total"))
    negatives = zeroifnull(F.max("neg_total"))
    true_neg = negatives - false_pos
    concordant_pairs = F.sum(neg * (col("pos_running") - pos / 2))
    total_loss = sum_or_zero(when(pos > 0, pos * softplus(-logit))) + sum_or_zero(
        when(neg > 0, neg * softplus(logit))
    )
    recall_sum = try_divide(true_pos, positives) + try_divide(true_neg, negatives)
    return (
        _cumulative_label_counts(df, label, log_odds, by)
        .groupBy(*by)
        .agg(
            true_pos.alias("true_pos"),
            false_pos.alias("false_pos"),
            true_neg.alias("true_neg"),
            (positives - true_pos).alias("false_neg"),
            try_divide(true_pos + true_neg, positives + negatives).alias("accuracy"),
            try_divide(concordant_pairs, positives.cast("double") * negatives).alias(
                "auc"
            ),
            (recall_sum / 2).alias("prediction_auc"),
            try_divide(total_loss, positives + negatives).alias("log_loss"),
        )
    )
