"""Minimizer-based splitting of texts into fragments, so that equal byte windows can be colocated.

A window's *anchor* is its minimizer: the smallest hash among its substrings of half its length. Equal
windows have equal anchors, and adjacent windows usually share one, so a run of them is shuffled as one
*fragment* (Roberts et al., "Reducing storage requirements for biological sequence comparison", 2004).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from wayline.llm.arrays import (
    HASH_MULTIPLIER,
    SLICE_BYTES,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    slice_by_size,
)
from wayline.llm.suffix_sort import sliding_uint64_view

# Maximum windows per fragment, since periodic text can keep the same anchor indefinitely.
MAX_WINDOWS = 64
# Windows hashed per batch, sized to fit in the CPU cache.
WINDOWS_PER_BATCH = 15_000


def _hash_windows(
    words: np.ndarray, positions: np.ndarray | slice, length: int
) -> np.ndarray:
    """Hash the ``length`` bytes starting at each of ``positions``."""
    hashes = np.uint64(length)
    for offset in range(0, length, 8):
        word = words[offset:][positions]
        excess_bytes = offset + 8 - length
        hashes = hashes ^ (word << 8 * excess_bytes if excess_bytes > 0 else word)
        hashes *= HASH_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _anchor_bytes(length: int) -> int:
    return max(1, (length - 1) // 2)


class Fragments(NamedTuple):
    """Runs of overlapping ``length``-byte windows in ``data``, with offsets ``starts`` and counts ``windows``."""

    data: np.ndarray
    length: int
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, offsets: np.ndarray, length: int) -> Fragments:
        """Build fragments that cover every window within each text exactly once; ``offsets`` delimit the texts."""
        words = sliding_uint64_view(data)
        ngram_length = _anchor_bytes(length)
        starts = [np.zeros(1, np.int64)]
        anchors = [np.zeros(1, np.uint64)]
        for batch_start in range(0, len(data) - length + 1, WINDOWS_PER_BATCH):
            batch = words[
                batch_start : batch_start + WINDOWS_PER_BATCH + length - 1
            ].copy()
            minimizers = _sliding_minimum(
                _hash_windows(
                    batch, slice(len(batch) - ngram_length + 1), ngram_length
                ),
                length - ngram_length + 1,
            )
            run_starts = run_offsets(minimizers)[:-1]
            starts.append(run_starts + batch_start)
            # Minimizers are biased towards small values; multiplying redistributes them over all 64 bits.
            anchors.append(minimizers[run_starts] * HASH_MULTIPLIER)
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)

        text_starts = offsets[offsets < len(data)]
        insert_indices = np.searchsorted(starts, text_starts, "right")
        starts = np.insert(starts, insert_indices, text_starts)
        anchors = np.insert(anchors, insert_indices, anchors[insert_indices - 1])
        text_ends = offsets.take(np.searchsorted(offsets, starts, "right"), mode="clip")
        stops = np.minimum(np.append(starts[1:], len(data)), text_ends - length + 1)
        return cls(
            data, length, starts, np.maximum(stops - starts, 0), anchors
        ).divided(MAX_WINDOWS)

    @property
    def stops(self) -> np.ndarray:
        """The exclusive end offset of each fragment's last window."""
        return self.starts + self.windows + self.length - 1

    def pick(self, selector: np.ndarray) -> Fragments:
        """Select fragments by boolean mask or index array."""
        return Fragments(
            self.data,
            self.length,
            self.starts[selector],
            self.windows[selector],
            self.anchors[selector],
        )

    def divided(self, max_windows: int | np.ndarray) -> Fragments:
        """Split fragments with more than ``max_windows`` windows, and drop empty fragments."""
        split_counts = -(-self.windows // max_windows)
        parents = np.repeat(np.arange(len(split_counts)), split_counts)
        limits = np.broadcast_to(max_windows, len(split_counts))[parents]
        offsets = concat_ranges(np.zeros_like(split_counts), split_counts) * limits
        windows = np.minimum(self.windows[parents] - offsets, limits)
        return Fragments(
            self.data,
            self.length,
            self.starts[parents] + offsets,
            windows,
            self.anchors[parents],
        )

    def scatter(self, mask: np.ndarray) -> Fragments:
        """Split the fragments selected by ``mask`` into single windows, each anchored by its full hash."""
        result = self.divided(np.where(mask, 1, MAX_WINDOWS))
        needs_rehash = np.repeat(mask, np.where(mask, self.windows, 1))
        result.anchors[needs_rehash] = _hash_windows(
            sliding_uint64_view(self.data), result.starts[needs_rehash], self.length
        )
        return result

    def outlines(self) -> np.ndarray:
        """Fingerprint each fragment by its prefix and suffix, which distinguishes most that share an anchor."""
        words = sliding_uint64_view(self.data)
        ngram_length = _anchor_bytes(self.length)
        return _hash_windows(words, self.starts, ngram_length) + 2 * _hash_windows(
            words, self.stops - ngram_length, ngram_length
        )

    def contents(self) -> pa.BinaryArray:
        """Return the bytes of each fragment."""
        sizes = self.stops - self.starts
        chunks = [
            self.data[concat_ranges(self.starts[batch], sizes[batch])]
            for batch in slice_by_size(sizes, SLICE_BYTES)
        ]
        return to_binary_array(
            np.concatenate([self.data[:0], *chunks]), lengths_to_offsets(sizes)
        )
