"""Running totals and row numbers for data too large to sort in a single task.

A window over a whole table or a hot key runs in a single task. These operators instead split the
ordered rows into ranges, aggregate each range, and offset it by the total of all preceding
ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    get,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    shiftright,
    when,
    zeroifnull,
)
from pyspark.sql.types import ByteType, IntegerType, ShortType

from wayline.operators.frames import typed_literal
from wayline.operators.joins import join_null_safe
from wayline.storage.scratch import materialize

# monotonically_increasing_id stores the row index in this many low bits and the partition id above them.
_ROW_ID_BITS = 33

BANDS_PER_PARTITION = 4


def with_bands(histogram: DataFrame, value_col: str) -> DataFrame:
    """Add ``_band``, a range bucket id that is non-decreasing in ``value_col`` and has few rows per group.

    32-bit integers map to at most 65,536 bands of 65,536 values. Wider types can be arbitrarily skewed,
    so the histogram is materialized and split at its quantiles into a few bands per shuffle partition.
    """
    if isinstance(
        histogram.schema[value_col].dataType, (ByteType, ShortType, IntegerType)
    ):
        return histogram.withColumn("_band", shiftright(col(value_col).cast("int"), 16))

    num_bands = BANDS_PER_PARTITION * int(
        histogram.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    value = col(value_col).cast("double")
    probabilities = typed_literal(
        [band / num_bands for band in range(1, num_bands)], "array<double>"
    )
    table = materialize(
        histogram, edges=percentile_approx(value, probabilities, 10 * num_bands)
    )
    boundaries = sorted(set(filter(math.isfinite, table.metrics["edges"] or ())))

    # Binary search for the number of boundaries less than or equal to the value.
    boundary_array = typed_literal(boundaries, "array<double>")
    band = col("_band")
    banded = table.frame.withColumn("_band", lit(0))
    for step in (2**power for power in reversed(range(len(boundaries).bit_length()))):
        is_at_or_above = value >= get(boundary_array, band + (step - 1))
        banded = banded.withColumn(
            "_band", when(is_at_or_above, band + step).otherwise(band)
        )
    return banded


def running_totals(
    histogram: DataFrame,
    value_col: str,
    count_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    descending: bool = False,
) -> DataFrame:
    """Compute running totals over a histogram with one row per group and non-null numeric ``value_col``.

    For each column in ``count_cols``, adds ``<name>_running``, the inclusive cumulative sum ordered
    by ``value_col``, and ``<name>_total``, the sum over the row's group.
    """
    direction = desc if descending else asc
    banded = with_bands(histogram, value_col)

    band_window = Window.partitionBy(*group_cols).orderBy(direction("_band"))
    preceding_bands = band_window.rowsBetween(Window.unboundedPreceding, -1)
    all_bands = band_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        banded.groupBy(*group_cols, "_band")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .select(
            *group_cols,
            "_band",
            *(
                F.sum(name).over(preceding_bands).alias(f"{name}_running")
                for name in count_cols
            ),
            *(
                F.sum(name).over(all_bands).alias(f"{name}_total")
                for name in count_cols
            ),
        )
    )

    running_window = (
        Window.partitionBy(*group_cols, "_band")
        .orderBy(direction(value_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"{name}_running": zeroifnull(f"{name}_running")
        + F.sum(name).over(running_window)
        for name in count_cols
    }
    joined = join_null_safe(banded, offsets, [*group_cols, "_band"], "inner")
    return joined.withColumns(running_sums).drop("_band")


def number_rows(
    df: DataFrame,
    output_col: str,
    order_cols: Sequence[str] = (),
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive zero-based row numbers in the existing row order of ``df``.

    With ``order_cols``, rows are ordered by those columns first. Rows with equal values in them must
    be contiguous within one Spark partition, like the lines of a file split. Numbering restarts for
    each group of ``partition_cols``, which must be a subset of ``order_cols``.
    """
    table = materialize(
        df.withColumn(output_col, monotonically_increasing_id()), last=F.max(output_col)
    )
    with_ids = table.frame
    if not order_cols:
        if table.metrics["last"] in (None, table.rows - 1):
            return with_ids
        with_ids = with_ids.withColumn("_task", shiftright(output_col, _ROW_ID_BITS))
        order_cols = ["_task"]

    # This window processes only one row per task or file split.
    running_count = F.sum("_length").over(
        Window.partitionBy(*partition_cols).orderBy(*order_cols)
    )
    offset = running_count - col("_length") - col("_first")
    offsets = (
        with_ids.groupBy(*order_cols)
        .agg(count("*").alias("_length"), F.min(output_col).alias("_first"))
        .select(*order_cols, offset.alias("_shift"))
    )
    numbered = with_ids.join(offsets, list(order_cols)).withColumn(
        output_col, col(output_col) + col("_shift")
    )
    return numbered.select(*table.schema.names)
