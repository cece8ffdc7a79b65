"""Word shingle sets and their one-permutation MinHash signatures."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendloom.llm.batches import (
    Words,
    splitmix64_finalise,
    sorted_distinct,
    hash_strings,
    iter_text_slices,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes. Fewer than ``width`` words form a single shingle."""
    for row_slice in iter_text_slices(texts):
        words = Words.of(pc.ascii_lower(texts[row_slice]))
        word_hashes = hash_strings(words.vocabulary)[words.ids]
        window_hashes = _hash_windows(word_hashes, width)
        for start, end in pairwise(words.bounds.tolist()):
            if end - start >= width:
                yield sorted_distinct(window_hashes[start : end - width + 1])
            else:
                yield _hash_windows(word_hashes[start:end], max(end - start, 1))


def _hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows]
    for offset in range(1, width):
        combined = combined * _HASH_MULTIPLIER + hashes[offset : offset + num_windows]
    return splitmix64_finalise(combined)


class OnePermutationHasher:
    """Computes LSH band keys using one-permutation hashing with optimal densification (Shrivastava, ICML 2017).

    The shingle hash space is split into equal bins, and each bin keeps its minimum value. An empty bin copies the
    first non-empty bin in its own random probe order, which is the same for all documents.
    """

    def __init__(self, bands: int, rows_per_band: int):
        num_bins = bands * rows_per_band
        rng = np.random.default_rng(0)
        self._lower_edges = np.arange(num_bins, dtype=np.uint64) * np.uint64(
            (2**64 - 1) // num_bins
        )
        self._probe_order = rng.permuted(
            np.tile(np.arange(num_bins), (num_bins, 1)), axis=1
        )
        # Entry [i, j] is the attempt at which bin j probes bin i.
        self._attempt = np.ascontiguousarray(
            np.argsort(self._probe_order, axis=1).T, np.uint16
        )
        self._band_weights = rng.integers(
            0, 2**64, (bands, rows_per_band), np.uint64
        ) | np.uint64(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the MinHash signature, one value per bin. ``shingles`` must be sorted, distinct and non-empty."""
        min_indices = np.searchsorted(shingles, self._lower_edges)
        is_filled = min_indices < np.append(min_indices[1:], len(shingles))
        empty_bins = np.flatnonzero(~is_filled)
        if len(empty_bins):
            attempts = self._attempt[is_filled].min(axis=0)[empty_bins]
            min_indices[empty_bins] = min_indices[
                self._probe_order[empty_bins, attempts]
            ]
        return shingles[min_indices]

    def band_keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return one key per band, or an empty array if there are no shingles."""
        if not len(shingles):
            return np.empty(0, np.int64)
        bands = self.signature(shingles).reshape(self._band_weights.shape)
        return (bands * self._band_weights).sum(axis=1).view(np.int64)
