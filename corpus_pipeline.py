"""Corpus pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Every
stage except the last returns the document columns. Extra columns are dropped regardless of name, texts
are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from wayline.llm.line_chunks import remove_repeated_chunks
from wayline.llm.mixing import mix_sources
from wayline.llm.packing import pack_documents
from wayline.llm.quality import fit_references, evaluate_quality
from wayline.llm.queries import (
    END_OF_DOCUMENT_ID,
    default_tokenizer_file,
    default_source_weights,
)
from wayline.llm.simhash import drop_near_duplicates
from wayline.llm.tables import (
    select_document_columns,
    load_corpus_table,
    repartition_small_input,
)
from wayline.storage.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, too repetitive or too far from their language reference.

    Null and empty texts count as too short. Documents with a null ``lang`` are compared with the nearest
    language, and duplicate rows get the same result.
    """
    docs = repartition_small_input(select_document_columns(docs))
    return select_document_columns(
        evaluate_quality(docs, fit_references(docs)).filter("kept")
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line chunks, keeping the first occurrence, and drop documents left blank as a result.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or empty are unchanged, a
    null ``doc_id`` sorts last, and duplicate rows count as one document and get the same result.
    """
    has_removed_chunks = col("n_removed_chunks") > 0
    cleaned = remove_repeated_chunks(select_document_columns(docs)).filter(
        ~has_removed_chunks | col("text").rlike(r"\S")
    )
    n_chars = when(has_removed_chunks, length("text")).otherwise(col("n_chars"))
    return select_document_columns(cleaned.withColumn("n_chars", n_chars))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster.

    Null texts and texts with no words form one cluster, a null ``doc_id`` sorts last, and duplicate
    rows are reduced to one.
    """
    return drop_near_duplicates(
        select_document_columns(docs), shingle_words=3, max_distance=2
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (at most three copies) to each source's target share of words.

    A null ``source`` sorts last. Null and empty texts are never sampled, and duplicate rows are
    sampled individually.
    """
    docs = select_document_columns(docs)
    return mix_sources(docs, default_source_weights(docs), budget=1.0, max_copies=3)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document copies into 1024-token sequences, returning one row per segment with its token ids.

    A null or empty text yields only the end-of-document token, and a null ``doc_id`` is packed normally.
    """
    segments = pack_documents(
        docs, default_tokenizer_file(), END_OF_DOCUMENT_ID, capacity=1024
    )
    return segments.withColumn("ids_crc32", crc32("token_ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing the output between stages."""
    (_, first_stage), *remaining_stages = STAGES
    docs = first_stage(spark, load_corpus_table(spark, sf_dir, "documents"), sf_dir)
    previous = None
    for _, stage in remaining_stages:
        materialized = materialize(docs)
        if previous:
            previous.discard()
        docs = stage(spark, materialized.frame, sf_dir)
        previous = materialized
    return docs
