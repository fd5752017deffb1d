"""Depth-limited suffix sorting by bucket-pointer refinement.

Based on Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction", 2007. All
buckets at the same depth are refined together, so each level takes only a few array operations.
"""

from __future__ import annotations

import numpy as np

from wayline.llm.arrays import run_offsets, stable_argsort

INITIAL_GRAM_BYTES = 7


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a uint64 view of the eight bytes starting at each position, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def bucket_pointers(ngrams: np.ndarray, ngram_length: int, depth: int) -> np.ndarray:
    """Return the start offset of each suffix's bucket in the suffix array sorted to ``depth`` symbols.

    ``ngrams`` holds the first ``ngram_length`` symbols of every suffix as an integer. Two suffixes of
    at least ``depth`` symbols share a pointer if and only if their first ``depth`` symbols match.

    Suffixes with a common prefix of length ``n`` are ordered by the pointers of the suffixes ``n``
    positions later. The previous level has already updated those, so each level doubles ``n``.
    Singleton buckets are final and are skipped in later levels.
    """
    pointers = np.full(len(ngrams) + depth, len(ngrams))
    suffixes = stable_argsort(ngrams)
    positions = np.arange(len(ngrams))
    keys = ngrams[suffixes]
    sorted_depth = ngram_length
    while True:
        boundaries = run_offsets(keys)
        sizes = np.diff(boundaries)
        buckets = np.repeat(positions[boundaries[:-1]], sizes)
        pointers[suffixes] = buckets
        unresolved = np.flatnonzero(np.repeat(sizes > 1, sizes))
        if sorted_depth >= depth or not len(unresolved):
            return pointers[: len(ngrams)]

        offset = min(sorted_depth, depth - sorted_depth)
        suffixes = suffixes[unresolved]
        positions = positions[unresolved]
        keys = buckets[unresolved] * (len(ngrams) + 1) + pointers[suffixes + offset]
        order = stable_argsort(keys)
        suffixes = suffixes[order]
        keys = keys[order]
        sorted_depth = sorted_depth + offset


def byte_bucket_pointers(data: np.ndarray, depth: int) -> np.ndarray:
    """Apply :func:`bucket_pointers` to a byte array."""
    ngram_length = min(depth, INITIAL_GRAM_BYTES)
    return bucket_pointers(
        sliding_uint64_view(data, ">") >> 8 * (8 - ngram_length), ngram_length, depth
    )
