"""Schemas and loading helpers for the corpus tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayline.llm.frames import AliasedInput
from wayline.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Minimum amount of stored text that justifies the overhead of a separate task.
MIN_BYTES_PER_TASK = 2**20


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def select_document_columns(df: DataFrame) -> DataFrame:
    """Select the columns of the ``documents`` schema with their declared types."""
    return AliasedInput(df).select(
        **dict(column.split() for column in SCHEMAS["documents"].split(","))
    )


def repartition_small_input(docs: DataFrame) -> DataFrame:
    """Repartition a stored document table that is too small for Spark to use every core.

    Spark sizes tasks by input bytes, but processing text costs far more per byte than reading it.
    Only tables that fit in one file split are shuffled, and the rows are unchanged.
    """
    spark = docs.sparkSession
    size_bytes = int(
        str(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    )
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // MIN_BYTES_PER_TASK
    )
    is_small = (
        size_bytes
        <= spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        docs.repartition(num_partitions, "doc_id")
        if is_small and 2 * len(docs.inputFiles()) < num_partitions
        else docs
    )
