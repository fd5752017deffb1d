"""Weighted mixing of corpus sources by systematic sampling.

Independent draws would miss a source's target because of sampling variance. Instead, its documents get
consecutive intervals, each as wide as the expected number of copies, and sample points at unit spacing
from a random offset select the documents they fall in. Documents are ordered by size, so the sampled
word count differs from the target by no more than the size of the largest document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from wayline.llm.frames import AliasedInput
from wayline.llm.words import word_count
from wayline.operators.cumulative import running_totals
from wayline.operators.joins import join_skewed
from wayline.storage.scratch import materialize

# Documents with the same source and size are hashed into this many buckets (cells) to avoid hot keys.
CELLS_PER_SIZE = 4096
# Duplicate rows share a cell. A cell with more rows than this is skewed and is ranked in subpartitions.
CROWDED_CELL_ROWS = 50_000


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    ``budget`` times the total word count of ``docs`` is allocated to sources in proportion to
    ``weights`` (``source``, ``weight``). Each source is capped at ``max_copies`` times its own word
    count, and the excess is redistributed to the others. Returns every row with ``size`` (its word
    count), ``source_size``, ``target`` (its source's target word count) and ``copies``, which replace
    columns of the same names.

    A null ``source`` is treated as a regular source. Sources without a positive weight are not
    sampled, and multiple weights for one source are summed. A null or empty text has zero words and
    zero copies. Ties in size are broken by a hash of ``doc_id``, text and ``seed``, so the result does
    not depend on partitioning. Duplicate rows are sampled individually. Empty input produces empty output.
    """
    source = AliasedInput(docs)
    plan_df = _with_copies(source, weights, budget, max_copies, seed)
    return source.restore(plan_df, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each row of ``docs`` repeated the number of times computed by :func:`plan_mix`."""
    source = AliasedInput(docs)
    sampled_df = _with_copies(source, weights, budget, max_copies, seed).filter(
        "copies > 0"
    )
    return source.restore(
        sampled_df.withColumn("copy", explode(sequence(lit(1), "copies")))
    )


def _with_copies(
    source: AliasedInput, weights: DataFrame, budget: float, max_copies: int, seed: int
) -> DataFrame:
    df = source.rows.withColumns(
        {
            "source_key": _null_safe_join_key(source["source"]),
            "size": word_count(source["text"]),
            "lot": xxhash64(lit(seed), source["doc_id"], source["text"]),
        }
    )
    df = df.withColumn(
        "cell", col("size") * CELLS_PER_SIZE + pmod("lot", lit(CELLS_PER_SIZE))
    )
    cell_keys = ["source_key", "cell"]
    counts_df = df.groupBy(cell_keys).agg(
        count("*").alias("rows"), F.sum("size").alias("words")
    )
    cell_stats = materialize(
        counts_df, crowded=count_if(col("rows") > CROWDED_CELL_ROWS)
    )

    sizes_df = cell_stats.frame.groupBy("source_key").agg(
        F.sum("words").alias("source_size")
    )
    targets = materialize(_with_source_targets(sizes_df, weights, budget, max_copies))
    offsets_df = running_totals(cell_stats.frame, "cell", ["rows"], ["source_key"])
    offsets_df = offsets_df.select(
        *cell_keys, (col("rows_running") - col("rows")).alias("rows_before")
    )
    offsets_df = join_skewed(offsets_df, targets.frame, ["source_key"])
    if cell_stats.metrics["crowded"]:
        df = materialize(df.withColumn("part", spark_partition_id())).frame
        offsets_df = _starts_of_parts(df, offsets_df, cell_keys)
        cell_keys = [*cell_keys, "lot", "part"]
    rank = col("rows_before") + row_number().over(
        Window.partitionBy(cell_keys).orderBy("lot")
    )
    ranked_df = df.join(offsets_df, cell_keys, "left").withColumn("rank", rank)

    # All documents in a source have the same expected copy count, so the prefix sum is rank times that count.
    # The integer part is added separately so that rounding error cannot affect it.
    expected_copies = zeroifnull(try_divide("target", "source_size"))
    fraction = expected_copies - floor(expected_copies)
    offset = shiftrightunsigned(xxhash64(lit(seed), "source_key"), 11) / 2**53
    extra_copies = floor(offset + col("rank") * fraction) - floor(
        offset + (col("rank") - 1) * fraction
    )
    return ranked_df.withColumn(
        "copies",
        when(col("size") > 0, floor(expected_copies) + extra_copies).otherwise(0),
    )


def _starts_of_parts(
    rows: DataFrame, offsets_df: DataFrame, cell: list[str]
) -> DataFrame:
    """Compute ``rows_before`` for each (``lot``, ``part``) subpartition of a cell, preserving ranks."""
    subpartitions_df = rows.groupBy(*cell, "lot", "part").count().join(offsets_df, cell)
    preceding_rows = F.sum("count").over(
        Window.partitionBy(cell).orderBy("lot", "part")
    ) - col("count")
    return subpartitions_df.withColumn(
        "rows_before", col("rows_before") + preceding_rows
    ).drop("count")


def _null_safe_join_key(source: Column) -> Column:
    """Encode each source, including null, as a non-null key for equi-joins."""
    return coalesce(concat(lit("="), source.cast("string")), lit(""))


def _with_source_targets(
    sizes_df: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling: its weight times a common level, up to its cap.

    Sources reach their caps in order of cap-to-weight ratio. Each source gives a candidate level by
    assuming that exactly the preceding sources are capped. A wrong assumption underestimates the
    level, so the highest candidate is the correct one. The unpartitioned windows process only one row
    per source.
    """
    source_weights_df = (
        AliasedInput(weights)
        .select(source="string", weight="double")
        .filter("weight > 0 AND NOT isnan(weight)")
        .groupBy(_null_safe_join_key(col("source")).alias("source_key"))
        .agg(F.sum("weight").alias("weight"))
    )
    cap = col("source_size").cast("double") * max_copies
    weight = col("weight")
    window = Window.orderBy((cap / weight).asc_nulls_last(), "source_key")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    remaining_words = F.sum("source_size").over(full_window) * budget - zeroifnull(
        F.sum(cap).over(preceding_window)
    )
    remaining_weight = F.sum(weight).over(full_window) - zeroifnull(
        F.sum(weight).over(preceding_window)
    )
    level = when(weight.isNotNull(), try_divide(remaining_words, remaining_weight))
    levels_df = sizes_df.join(source_weights_df, "source_key", "left").withColumn(
        "level", level
    )
    target = least(cap, zeroifnull(weight * F.max("level").over(full_window)))
    return levels_df.select("source_key", "source_size", target.alias("target"))
