"""Feature drift metrics between a baseline and a current dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    log,
    try_divide,
)

from wayline.functions.rows import explode_rows
from wayline.operators.cumulative import running_totals
from wayline.operators.frames import union_all
from wayline.storage.scratch import materialize

QUANTILE_BINS = 10
# Added to every bin count so the log ratio stays finite when a bin is empty in one dataset.
SMOOTHING = 0.5


def feature_drift(
    baseline_df: DataFrame,
    current_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
) -> DataFrame:
    """Compute drift metrics for non-null feature columns; the result is empty if either input is.

    Returns one row per ``feature`` with the number of non-empty ``bins``, the population stability
    index ``psi`` and, for ``numeric_cols``, the exact Kolmogorov-Smirnov statistic ``ks``. Numeric
    features are binned at the deciles of ``baseline_df``; ``categorical_cols`` get one bin per
    value. Each input is scanned once and aggregated into value counts.
    """

    def build_feature_row(name: str) -> dict[str, Column]:
        number, category = (
            (col(name), lit(None)) if name in numeric_cols else (lit(None), col(name))
        )
        return {
            "feature": lit(name),
            "number": number.cast("double"),
            "bin": category.cast("string"),
        }

    unpivot = explode_rows(*map(build_feature_row, [*numeric_cols, *categorical_cols]))
    long_df = baseline_df.select(unpivot, lit(True).alias("is_old")).union(
        current_df.select(unpivot, lit(False))
    )
    count_exprs = count_if("is_old").alias("old"), count_if(~col("is_old")).alias("new")
    counts_df = materialize(
        long_df.groupBy("feature", "number", "bin").agg(*count_exprs)
    ).frame

    cumulative_df = running_totals(
        counts_df.filter("number IS NOT NULL"), "number", ["old", "new"], ["feature"]
    )
    bin_index = expr(
        f"{QUANTILE_BINS} * (old_running - old) div greatest(old_total, 1)"
    )
    cdf_diff = F.abs(
        try_divide("old_running", "old_total") - try_divide("new_running", "new_total")
    )
    binned_df = cumulative_df.groupBy(
        "feature", least(bin_index, lit(QUANTILE_BINS - 1)).alias("decile")
    ).agg(
        F.sum("old").alias("old"),
        F.sum("new").alias("new"),
        F.max(cdf_diff).alias("gap"),
    )

    # Each dataset's bin proportions sum to 1, so the totals cancel out of the log term.
    baseline = col("old") + SMOOTHING
    current = col("new") + SMOOTHING
    log_ratio = log(current / baseline)
    psi = F.sum(current * log_ratio) / F.sum(current) - F.sum(
        baseline * log_ratio
    ) / F.sum(baseline)
    has_both = (least(F.sum("old"), F.sum("new")) > 0).alias("has_both")
    return (
        union_all([binned_df, counts_df.filter("number IS NULL")])
        .groupBy("feature")
        .agg(
            count("*").alias("bins"),
            psi.alias("psi"),
            F.max("gap").alias("ks"),
            has_both,
        )
        .filter("has_both")
        .drop("has_both")
    )
