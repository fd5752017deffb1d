"""Queries that run the corpus operators with default parameters, as functions of ``(spark, data_dir)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    row_number,
    sha2,
    size,
    zeroifnull,
)

from wayline.llm.cross_entropy import cross_entropy_difference
from wayline.llm.impact_search import to_fixed_point, top_k_inner_products
from wayline.llm.line_chunks import remove_repeated_chunks
from wayline.llm.mixing import plan_mix
from wayline.llm.packing import pack_documents
from wayline.llm.quality import fit_references, evaluate_quality
from wayline.llm.repeated_spans import remove_repeated_spans
from wayline.llm.simhash import near_duplicate_groups
from wayline.llm.tables import load_corpus_table, repartition_small_input
from wayline.llm.url_filter import ALLOW, BLOCK, filter_urls
from wayline.operators.frames import literal_table

# Default URL rules as (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
# Mixing weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_NAME = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
EMBEDDING_SCALE = 1024
QUERY_ID_STEP = 100


def default_tokenizer_file() -> str:
    """Return the path of the default tokenizer file under ``TOKENIZER_DIR``."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_NAME)


def default_source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources, sorted by code point with nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit(list(SOURCE_WEIGHTS))[source_index % len(SOURCE_WEIGHTS)]
    return docs.select("source").distinct().withColumn("weight", weight)


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ bytes seen in earlier documents, returning counts and a hash of the remaining bytes."""
    docs = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = zeroifnull(octet_length("text")).cast("bigint")
    return remove_repeated_spans(docs, min_bytes=50).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position and token ID checksum."""
    docs = _load_documents(spark, data_dir)
    pieces = pack_documents(
        docs, default_tokenizer_file(), END_OF_DOCUMENT_ID, capacity=1024
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the default rules, falling back to its host's trust and distrust scores."""
    rules = literal_table(
        spark, {"host": "string", "path": "string", "verdict": "string"}, URL_RULES
    )
    return filter_urls(load_corpus_table(spark, data_dir, "pages"), rules).drop(
        "url", "html"
    )


def line_chunk_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that occur earlier in the corpus."""
    return remove_repeated_chunks(
        _load_documents(spark, data_dir).select("doc_id", "text")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using references fitted on the corpus."""
    docs = _load_documents(spark, data_dir).select("doc_id", "text", "lang")
    return evaluate_quality(docs, fit_references(docs)).drop("text", "lang")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix the same size as the corpus."""
    weights = default_source_weights(load_corpus_table(spark, data_dir, "documents"))
    mix_plan = plan_mix(
        _load_documents(spark, data_dir), weights, budget=1.0, max_copies=3
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labelled high-quality and non-toxic. Lower is more similar."""
    target = load_corpus_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    return cross_entropy_difference(_load_documents(spark, data_dir), target)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 embeddings by inner product, using every 100th ``vec_id`` as a query."""
    embeddings = load_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", to_fixed_point(col("embedding"), EMBEDDING_SCALE).alias("vector")
    )
    return top_k_inner_products(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), k=10
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the first document of its near-duplicate group."""
    groups = near_duplicate_groups(
        _load_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(load_corpus_table(spark, data_dir, "documents"))
