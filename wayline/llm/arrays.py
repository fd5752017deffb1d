"""NumPy and Arrow helpers shared by the executor-side code of several operators."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text per batch for tasks that allocate several numbers per byte.
SLICE_BYTES = 2**19
# Bytes of text per batch for tasks that allocate a few numbers per word, plus a hash table of the words.
CHUNK_BYTES = 2**23
# An odd multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, treating nulls as empty."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, values.offset * 4
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """View ``data`` as an Arrow binary array, with one value between each pair of consecutive ``offsets``."""
    byte_offsets = pa.array(offsets * data.itemsize).cast(pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(data.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start .. start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``keys``, followed by the end offset of the last run."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort an array of non-negative integers.

    Each key is packed into a 64-bit word with its position, as many bits per pass as fit, because
    NumPy's ``sort`` is several times faster than its ``argsort``.
    """
    keys = keys.astype(np.uint64, copy=False)
    position_bits = len(keys).bit_length()
    positions = np.arange(len(keys), dtype=np.uint64)
    order = positions.view(np.int64)
    for shift in range(0, int(keys.max(initial=0)).bit_length(), 64 - position_bits):
        packed = (keys[order] >> shift if shift else keys) << position_bits
        packed |= positions
        packed.sort()
        packed &= (1 << position_bits) - 1
        order = order[packed.view(np.int64)] if shift else packed.view(np.int64)
    return order


def scatter_run_values(
    order: np.ndarray, offsets: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Scatter each run's value to the original positions of its items; ``offsets`` delimit runs in ``order``."""
    result = np.empty(len(order), values.dtype)
    result[order] = np.repeat(values, np.diff(offsets))
    return result


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices whose total size exceeds ``limit`` by at most one item."""
    for start, stop in pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(stop))


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch of texts into slices of bounded size, keeping each text whole."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), SLICE_BYTES)


def iter_text_chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch of texts into evenly sized chunks, releasing unused Arrow memory after each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    total_bytes = int(sizes.sum())
    for chunk in slice_by_size(sizes, total_bytes // (total_bytes // limit + 1) + 1):
        yield chunk
        pa.default_memory_pool().release_unused()
