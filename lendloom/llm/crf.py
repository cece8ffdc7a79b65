"""Batched inference for a linear-chain conditional random field (Lafferty, McCallum and Pereira, ICML 2001).

Sequences are concatenated and delimited by ``offsets``. ``emissions`` holds a score per token and label, and
``transitions`` a score per pair of adjacent labels. Every sequence starts with an implicit transition from label 0.
"""

from collections.abc import Iterator

import numpy as np

from lendloom.llm.batches import lengths_to_offsets


class PackedSequences:
    """Tokens in time-major order, longest sequence first, so that each step is vectorised across all sequences."""

    def __init__(self, offsets: np.ndarray):
        lengths = np.diff(offsets)
        starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self._step_bounds = lengths_to_offsets(batch_sizes)
        position = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        self._tokens = (
            starts[np.arange(len(position)) - self._step_bounds[position]] + position
        )
        self._first = slice(0, np.count_nonzero(lengths))

    def viterbi(self, emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return each token's label on the highest-scoring path of its sequence."""
        scores = np.ascontiguousarray(emissions[self._tokens].T)
        scores[:, self._first] += transitions[0][:, None]
        for previous, current in self._steps():
            scores[:, current] += (
                scores[:, None, previous] + transitions[:, :, None]
            ).max(axis=0)

        # Backtrack: take the best label for each sequence's last token, then the best predecessor at each step.
        path = np.zeros(len(self._tokens), np.intp)
        for previous, current in self._steps(backwards=True):
            path[current] = scores[:, current].argmax(axis=0)
            scores[:, previous] += transitions[:, path[current]]
        path[self._first] = scores[:, self._first].argmax(axis=0)
        return self._in_text_order(path)

    def marginals(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token label probabilities and expected transition counts with the forward-backward algorithm."""
        exp_emissions = np.exp(emissions - emissions.max(axis=1, keepdims=True))[
            self._tokens
        ]
        exp_transitions = np.exp(transitions)
        forward = exp_emissions.copy()
        backward = np.ones_like(exp_emissions)
        forward[self._first] = _normalise_rows(
            exp_emissions[self._first] * exp_transitions[0]
        )
        for previous, current in self._steps():
            forward[current] = _normalise_rows(
                forward[previous] @ exp_transitions * exp_emissions[current]
            )

        expected_counts = np.zeros_like(exp_transitions)
        for previous, current in self._steps(backwards=True):
            weighted_backward = exp_emissions[current] * backward[current]
            unscaled_backward = weighted_backward @ exp_transitions.T
            scale = (forward[previous] * unscaled_backward).sum(axis=1, keepdims=True)
            backward[previous] = unscaled_backward / scale
            expected_counts += exp_transitions * (
                (forward[previous] / scale).T @ weighted_backward
            )
        probabilities = forward * backward
        expected_counts[0] += probabilities[self._first].sum(axis=0)
        return self._in_text_order(probabilities), expected_counts

    def _steps(self, backwards: bool = False) -> Iterator[tuple[slice, slice]]:
        """Yield aligned ``(previous, current)`` token slices for each position after the first."""
        positions = range(1, len(self._step_bounds) - 1)
        for position in reversed(positions) if backwards else positions:
            prev_start, start, end = self._step_bounds[
                position - 1 : position + 2
            ].tolist()
            yield slice(prev_start, prev_start + end - start), slice(start, end)

    def _in_text_order(self, values: np.ndarray) -> np.ndarray:
        ordered = np.empty_like(values)
        ordered[self._tokens] = values
        return ordered


def find_safe_split_points(
    emissions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Find offsets where a sequence can be split for batched decoding without changing its Viterbi path.

    A split is safe after a token where the margin of label 0 exceeds what the paths on both sides could gain
    from any other label.
    """
    margins = np.ascontiguousarray((emissions - emissions[:, :1]).T)
    left_gain = _gain_upper_bound(np.roll(margins, 1, axis=1), transitions)
    right_gain = _gain_upper_bound(
        np.roll(margins, -1, axis=1), transitions.T, at_edge=0
    )
    return np.flatnonzero(((margins + left_gain + right_gain)[1:] < 0).all(axis=0)) + 1


def _gain_upper_bound(
    neighbour_margins: np.ndarray, transitions: np.ndarray, at_edge: float = -np.inf
) -> np.ndarray:
    """Bound, per label and token, the score that the path on one side gains if the token has that label instead of 0.

    The neighbour can either keep its label or also switch to 0, so the smaller of the two gains applies. A token
    without a neighbour gains ``at_edge``; the start of a sequence is already equivalent to a neighbour with label 0.
    """
    gain_if_kept = transitions - transitions[:, :1]
    max_outer_gain = gain_if_kept.max(axis=0, initial=at_edge)
    gain = np.full_like(neighbour_margins, at_edge)
    for label, margin in enumerate(neighbour_margins):
        gain_if_switched = (
            margin
            + (transitions[label] - transitions[0, 0] + max_outer_gain[label])[:, None]
        )
        np.maximum(
            gain,
            np.minimum(
                gain_if_switched, gain_if_kept[label][:, None], out=gain_if_switched
            ),
            out=gain,
        )
    return gain


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
