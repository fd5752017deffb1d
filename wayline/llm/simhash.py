"""Near-duplicate document detection using SimHash fingerprints and covering LSH.

Each hash table buckets fingerprints by the bits selected by one mask. For any two fingerprints
within the maximum Hamming distance, at least one mask excludes all differing bits, so there are no
false negatives (Pagh, "Locality-sensitive hashing without false negatives", 2016).
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)

from wayline.llm.frames import AliasedInput
from wayline.operators.frames import union_all
from wayline.operators.graph.components import connected_components
from wayline.operators.joins import join_skewed
from wayline.storage.scratch import materialize

BITS = 64
HASH_SEED = 42
SHINGLES_PER_BATCH = 2**15
# Buckets with more distinct fingerprints than this are split further.
BUCKET_LIMIT = 256


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the unsigned SimHash of a text's ASCII-lowercased word shingles, including duplicates.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. A text shorter than
    ``shingle_words`` forms a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(words) - width + 1), "little"
    )


def covering_masks(max_distance: int, fixed_bits: int = 0) -> list[int]:
    """Return masks such that any ``max_distance`` free bits are excluded by at least one mask.

    Every mask includes ``fixed_bits``. The remaining, free bits are labelled round-robin with the
    non-zero vectors of ``max_distance + 1`` bits. Each vector defines a mask of the bits whose label
    has an odd dot product with it. Any ``max_distance`` labels are all orthogonal to some non-zero
    vector, so that vector's mask excludes them. Masks are signed to match Spark's integers.
    """
    vectors = range(1, 2 ** (max_distance + 1))
    bits = [*(1 << position for position in range(BITS - 1)), -1 << (BITS - 1)]
    labels = {
        bit: vectors[i % len(vectors)]
        for i, bit in enumerate(bit for bit in bits if not fixed_bits & bit)
    }

    def build_mask(vector: int) -> int:
        return sum(
            bit for bit, label in labels.items() if (label & vector).bit_count() % 2
        )

    return sorted({fixed_bits | build_mask(vector) for vector in vectors})


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return the fingerprint pairs ``src < dst`` within Hamming distance ``max_distance``.

    Input ``fingerprint`` values must be unique. Each bucket is collected into one row and compared
    there, so only matching pairs are emitted. Oversized buckets are repeatedly split by covering
    masks over the bits in which their members can still differ, which bounds the bucket size
    without losing pairs. The number of hash tables doubles with each increment of
    ``max_distance``, which must be at most 6.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be from 0 to 6")
    pending = fingerprints.select("fingerprint", lit(0).cast("bigint").alias("mask"))
    masks, pair_dfs = [0], []
    bucket_keys = ["mask", "key"]
    is_oversized = col("count") > BUCKET_LIMIT
    while masks:
        entries = pending.select(
            "fingerprint", explode(_refine_masks(masks, max_distance)).alias("mask")
        )
        # Different parent masks can produce the same refined mask, so deduplicate after the first pass.
        entries = (entries.distinct() if pair_dfs else entries).withColumn(
            "key", expr("fingerprint & mask")
        )
        bucket_sizes = materialize(
            entries.groupBy(bucket_keys).count().filter("count > 1"),
            crowded_masks=collect_set(when(is_oversized, col("mask"))),
        )
        candidates = materialize(
            join_skewed(entries, bucket_sizes.frame, bucket_keys)
        ).frame
        bucket_sizes.discard()
        buckets = (
            candidates.filter(~is_oversized)
            .groupBy(bucket_keys)
            .agg(collect_list("fingerprint").alias("members"))
        )
        pair_dfs.append(
            buckets.select(inline(_links_within_bucket(col("members"), max_distance)))
        )
        pending = candidates.filter(is_oversized)
        masks = list(bucket_sizes.metrics["crowded_masks"])
    return union_all(pair_dfs).distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (signed 64-bit) and ``component_id`` for every row.

    Two documents are connected if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest ``doc_id`` in the document's connected component. Fingerprints
    are deduplicated before comparison, so exact duplicates generate no extra pairs.

    Null texts and texts with no words have fingerprint zero and are matched normally. A row with a
    null ``doc_id`` can connect other documents but is ignored when choosing the component id.
    Duplicate rows are preserved, other columns are ignored, and empty input returns an empty result.
    """
    fingerprints = _compute_fingerprints(AliasedInput(docs), shingle_words)
    labelled = join_skewed(
        fingerprints,
        _find_representatives(fingerprints, max_distance).drop("document"),
        ["fingerprint"],
    )
    return labelled.select(
        "document.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`.

    The row with the smallest ``doc_id`` (nulls last) is kept, with ties broken by the smallest text
    hash. Heavily duplicated rows are salted, and each task emits only one copy.
    """
    source = AliasedInput(docs)
    representatives = _find_representatives(
        _compute_fingerprints(source, shingle_words), max_distance
    ).filter("leader = document")
    # Match the join key types exactly so that the window below can reuse the join's shuffle.
    keyed_docs = source.rows.withColumn(
        "document",
        _document_key(source).cast(representatives.schema["document"].dataType),
    )
    matched_docs = join_skewed(
        keyed_docs, representatives.select("document"), ["document"], "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    return source.restore(
        matched_docs.withColumn("copy", row_number).filter("copy = 1")
    )


def _document_key(source: AliasedInput) -> Column:
    """Build a sortable document key that only duplicate rows share."""
    doc_id = source["doc_id"]
    text_hash = xxhash64(source["text"])
    return struct(
        doc_id.isNull().alias("has_no_id"),
        doc_id.alias("doc_id"),
        text_hash.alias("hash"),
    )


def _compute_fingerprints(source: AliasedInput, shingle_words: int) -> DataFrame:
    @arrow_udf("bigint")
    def signed_fingerprints(texts: pa.Array) -> pa.Array:
        values = (fingerprint(text.as_py() or b"", shingle_words) for text in texts)
        return pa.array(np.fromiter(values, np.uint64).view(np.int64))

    fingerprint_col = signed_fingerprints(source["text"].cast("binary")).alias(
        "fingerprint"
    )
    return materialize(
        source.rows.select(_document_key(source).alias("document"), fingerprint_col)
    ).frame


def _find_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each ``fingerprint``, its minimum ``document`` key, and its component's minimum as ``leader``."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("document"))
    ).frame
    components = connected_components(find_near_duplicate_pairs(distinct, max_distance))
    members = materialize(
        components.join(distinct, col("id") == col("fingerprint"))
    ).frame
    representatives = materialize(
        members.groupBy("component_id").agg(F.min("document").alias("leader"))
    ).frame
    assignments = join_skewed(members, representatives, ["component_id"]).select(
        "fingerprint", "leader"
    )
    labelled = distinct.join(assignments, "fingerprint", "left").withColumn(
        "leader", coalesce("leader", "document")
    )
    return materialize(labelled).frame


def _refine_masks(masks: Sequence[int], max_distance: int) -> Column:
    """Look up the covering masks for the free bits of a row's ``mask``, which must be in ``masks``."""
    literals_by_mask = {
        mask: ", ".join(f"{refined}L" for refined in covering_masks(max_distance, mask))
        for mask in masks
    }
    entries = ", ".join(
        f"{mask}L, array({literals})" for mask, literals in literals_by_mask.items()
    )
    return expr(f"map({entries})[mask]")


def _links_within_bucket(members: Column, max_distance: int) -> Column:
    def build_pairs(src: Column) -> Column:
        matches = F.filter(
            members,
            lambda dst: (src < dst) & (bit_count(src.bitwiseXOR(dst)) <= max_distance),
        )
        return transform(
            matches, lambda dst: struct(src.alias("src"), dst.alias("dst"))
        )

    return flatten(transform(members, build_pairs))
