"""Active-set fitting of a factorisation machine where few features are relevant, some only through interactions.

Most parameters are fixed at zero. After each fit, the loss gradient is tested for every feature pair, and for every
feature against the learned factors. Features with a significant gradient join the active set, and the model is
refitted until none are added. A feature is therefore not excluded just because it is rare or has no main effect.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

from lendloom.llm.batches import lengths_to_offsets, slice_by_size, sum_segments
from lendloom.llm.factorisation import FactorisationMachine

ENTRIES_AT_ONCE = 500_000
MAX_CELLS_PER_BATCH = 8_000_000
LARGEST_BLOCK = 1024

# Upper bound on one example's contribution to a feature pair's test statistic.
MAX_STATISTIC_PER_EXAMPLE = 4 * math.log(2)


@dataclass(frozen=True)
class Examples:
    """Binary examples in CSR layout: column indices in ``features``, row offsets in ``bounds``, and ``size`` columns."""

    features: np.ndarray
    bounds: np.ndarray
    size: int

    def restricted_to(self, mask: np.ndarray) -> "Examples":
        """Return the same examples with only the features selected by ``mask``, reindexed from zero."""
        new_indices = (np.cumsum(mask) - 1).astype(np.int32)
        features = [np.empty(0, np.int32)]
        lengths = [np.empty(0, np.int64)]
        for _, chunk_features, offsets in self._chunks():
            features.append(new_indices[chunk_features[mask[chunk_features]]])
            lengths.append(sum_segments(mask[chunk_features], offsets))
        return Examples(
            np.concatenate(features),
            lengths_to_offsets(np.concatenate(lengths)),
            int(mask.sum()),
        )

    def per_feature(self, example_values: np.ndarray) -> np.ndarray:
        """For each feature, sum ``example_values`` over the examples that contain it."""
        sums = np.zeros(self.size)
        for rows, features, offsets in self._chunks():
            sums += np.bincount(
                features, np.repeat(example_values[rows], np.diff(offsets)), self.size
            )
        return sums

    def columns(self, block: range) -> np.ndarray:
        """Return a contiguous range of features as a dense matrix with one row per example."""
        matrix = np.zeros((len(self.bounds) - 1, len(block)), np.float32)
        positions = np.flatnonzero(
            (self.features >= block.start) & (self.features < block.stop)
        )
        matrix[
            np.searchsorted(self.bounds, positions, "right") - 1,
            self.features[positions] - block.start,
        ] = 1
        return matrix

    def _chunks(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        for rows in slice_by_size(np.diff(self.bounds), ENTRIES_AT_ONCE):
            offsets = self.bounds[rows.start : rows.stop + 1]
            yield rows, self.features[offsets[0] : offsets[-1]], offsets - offsets[0]


def chi_squared_threshold(significance: float, tries: int = 1) -> float:
    """Return the chi-squared critical value (one degree of freedom), Bonferroni-corrected for ``tries`` tests."""
    return NormalDist().inv_cdf(significance / 2 / max(tries, 1)) ** 2


def fit_sparse_model(
    examples: Examples,
    labels: np.ndarray,
    active_mask: np.ndarray,
    rank: int,
    threshold: float,
) -> tuple[np.ndarray, FactorisationMachine]:
    """Expand ``active_mask`` with significant features, and return the final mask and the model fitted on it."""
    while True:
        active_examples = examples.restricted_to(active_mask)
        features = active_examples.features.astype(np.intp)
        model = FactorisationMachine.fit(
            features, active_examples.bounds, labels, active_examples.size, rank
        )
        if rank == 0:
            return active_mask, model
        errors = labels - model.probabilities(features, active_examples.bounds)
        selected_mask = select_interaction_features(examples, errors, threshold)
        for sums in model.factor_sums(features, active_examples.bounds):
            gradient = examples.per_feature(errors * sums)
            variance = examples.per_feature(np.abs(errors) * sums**2) / 2
            selected_mask |= gradient**2 > threshold * variance
        if not (selected_mask & ~active_mask).any():
            return active_mask, model
        active_mask = active_mask | selected_mask


def select_interaction_features(
    examples: Examples, errors: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the features in any pair whose shared examples are significantly under- or overpredicted.

    A pair's total error cannot exceed that of either feature, so most features are pruned before the pairwise tests.
    """
    positive_errors = np.maximum(errors, 0)
    negative_errors = np.maximum(-errors, 0)
    is_candidate = (
        MAX_STATISTIC_PER_EXAMPLE
        * np.maximum(*map(examples.per_feature, (positive_errors, negative_errors)))
        >= threshold
    )
    candidates = examples.restricted_to(is_candidate)
    block_size = min(LARGEST_BLOCK, MAX_CELLS_PER_BATCH // (len(errors) + 1) + 1)
    blocks = [
        range(start, min(start + block_size, candidates.size))
        for start in range(0, candidates.size, block_size)
    ]
    has_interaction = np.zeros(candidates.size, bool)
    for block_idx, left_block in enumerate(blocks):
        left_matrix = candidates.columns(left_block).T
        weighted_matrices = [
            left_matrix * weights.astype(np.float32)
            for weights in (positive_errors, negative_errors)
        ]
        for right_block in blocks[block_idx:]:
            right_matrix = candidates.columns(right_block)
            is_significant = (
                _error_imbalance_statistic(
                    *[matrix @ right_matrix for matrix in weighted_matrices]
                )
                >= threshold
            )
            has_interaction[left_block] |= is_significant.any(axis=1)
            has_interaction[right_block] |= is_significant.any(axis=0)
    selected_mask = np.zeros(examples.size, bool)
    selected_mask[is_candidate] = has_interaction
    return selected_mask


def _error_imbalance_statistic(
    positive_errors: np.ndarray, negative_errors: np.ndarray
) -> np.ndarray:
    """Return the likelihood-ratio statistic for the null hypothesis of equal positive and negative error totals."""
    eps = np.float32(1e-9)
    mean = (positive_errors + negative_errors) / 2 + eps
    return 4 * (
        positive_errors * np.log(positive_errors / mean + eps)
        + negative_errors * np.log(negative_errors / mean + eps)
    )
