"""Vectorized distance computation over blocks of sites and probes (query points), using NumPy.

A block holds the bounded set of sites in one grid cell, followed by any number of probes, which
are streamed. A matrix product computes a pair's distance about a hundred times faster than a join
would, and the task emits only each probe's matches.

This module imports nothing else from the library because it is pickled by value for the executors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

# Limit the pairs computed at once so that the distance matrix fits in the CPU cache.
MAX_PAIRS_PER_BATCH = 2**17
# Upper bound on the matrix product's rounding error, relative to the largest squared norm.
DOT_PRODUCT_TOLERANCE = 1e-14


def measure_blocks(
    batches: Iterable[pa.RecordBatch],
    key: str,
    labels: Sequence[str],
    reach: float,
    tie_km: float,
) -> Iterator[pa.RecordBatch]:
    """Map rows sorted by ``block`` and ``is_probe`` to ``key``, ``labels``, ``gap``, ``weight``.

    Each probe yields a row for its nearest site within the squared chord distance ``reach``, and
    for any ties within ``tie_km``. ``gap`` is the squared chord distance to the site. ``weight``
    sums over these rows to the total weight of all sites in range, times the probe's weight.
    """
    carryover_sites = []
    for input_batch in batches:
        batch = pa.concat_batches([*carryover_sites, input_batch])
        block_ids = batch["block"].to_numpy()
        weights = batch["weight"].to_numpy()
        is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
        points = np.column_stack([batch[axis].to_numpy() for axis in "xyz"])

        matches = []
        starts = [0, *np.flatnonzero(block_ids[1:] != block_ids[:-1]) + 1]
        for start, end in zip(starts, [*starts[1:], len(block_ids)]):
            site_slice = slice(
                start, start + np.searchsorted(is_probe[start:end], True)
            )
            chunk_size = max(1, MAX_PAIRS_PER_BATCH // (site_slice.stop - start))
            for offset in range(site_slice.stop, end, chunk_size):
                probes = points[offset : min(offset + chunk_size, end)]
                probe_idx, site_idx, totals = _search_block(
                    probes, points[site_slice], weights[site_slice], reach, tie_km
                )
                matches.append((probe_idx + offset, site_idx + start, totals))
        # The last block may continue in the next batch, so carry its sites over.
        carryover_sites = [batch[site_slice]]

        if matches:
            probe_idx, site_idx, totals = map(np.concatenate, zip(*matches))
            yield pa.record_batch(
                {
                    key: batch[key].take(probe_idx),
                    **{label: batch[label].take(site_idx) for label in labels},
                    "gap": ((points[probe_idx] - points[site_idx]) ** 2).sum(axis=1),
                    "weight": totals * weights[probe_idx],
                }
            )


def nearest_sites(probes: np.ndarray, sites: np.ndarray, tie_km: float) -> pa.ListArray:
    """Return the indices of each probe's nearest site and any ties within ``tie_km``."""
    chunk_size = max(1, MAX_PAIRS_PER_BATCH // len(sites))
    weights = np.ones(len(sites), np.int64)
    counts, matches = [[0]], []
    for offset in range(0, len(probes), chunk_size):
        probe_idx, site_idx, _ = _search_block(
            probes[offset : offset + chunk_size], sites, weights, np.inf, tie_km
        )
        counts.append(np.bincount(probe_idx))
        matches.append(site_idx)
    return pa.ListArray.from_arrays(
        np.concatenate(counts).cumsum(), np.concatenate(matches)
    )


def _search_block(
    probes: np.ndarray,
    sites: np.ndarray,
    weight: np.ndarray,
    reach: float,
    tie_km: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (probe, nearest site) index pairs, with the in-range weight on each probe's first pair."""
    # Centre on one of the sites to keep the norms, and hence the rounding error, small.
    probes = probes - sites[0]
    sites = sites - sites[0]
    probe_sq_norms = (probes**2).sum(axis=1)
    site_sq_norms = (sites**2).sum(axis=1)
    sq_distances = probes @ (-2 * sites.T)
    sq_distances += site_sq_norms
    sq_distances += probe_sq_norms[:, None]

    rounding_error = DOT_PRODUCT_TOLERANCE * (probe_sq_norms + site_sq_norms.max())
    tie_threshold = (
        np.sqrt(np.abs(sq_distances.min(axis=1)) + rounding_error) + tie_km
    ) ** 2
    probe_idx, site_idx = np.divmod(
        np.flatnonzero(sq_distances <= np.minimum(tie_threshold, reach)[:, None]),
        len(sites),
    )

    totals = np.einsum("ij,j->i", sq_distances <= reach, weight)
    return (
        probe_idx,
        site_idx,
        np.where(np.diff(probe_idx, prepend=-1) > 0, totals[probe_idx], 0),
    )
