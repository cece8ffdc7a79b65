"""PII tagger: a conditional random field (CRF) over the word-shape features of each word and its neighbours."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from lendloom.llm.batches import slice_by_size
from lendloom.llm.crf import PackedSequences, find_safe_split_points
from lendloom.llm.expressions import WORD_PATTERN
from lendloom.llm.fitting import minimise_with_adam
from lendloom.llm.word_shapes import CLOSING, OPENING, ShapedLines

Span = tuple[int, int, str]

CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2)
WORDS_PER_BATCH = 400_000

# Viterbi decoding takes one step per word of the longest line, so lines over LONG_LINE words are split at every
# CUT_SPACING-th safe split point.
LONG_LINE, CUT_SPACING = 1000, 32

_LINE_PADDING_ATTRIBUTE = "beyond"
_WORD_REGEX = re.compile(WORD_PATTERN)


@dataclass(frozen=True)
class Tagger:
    """CRF with BIO labels: 0 is outside any span, ``2k + 1`` begins a span of kind ``k``, ``2k + 2`` continues it."""

    kinds: tuple[str, ...]
    attribute_ids: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[str],
        spans: Sequence[Sequence[Span]],
        steps: int = 160,
        l2: float = 0.3,
    ) -> "Tagger":
        """Train by maximising the conditional likelihood of the labelled spans, with L2 regularisation."""
        kinds = tuple(
            sorted({kind for text_spans in spans for _, _, kind in text_spans})
        )
        lines = ShapedLines.of(pa.array(texts, pa.string()))
        attribute_names = sorted({_LINE_PADDING_ATTRIBUTE}.union(*lines.attributes))
        attribute_ids = {name: index for index, name in enumerate(attribute_names)}
        has_attribute = _sum_by_word_type(
            np.eye(len(attribute_names), dtype=np.float32), lines, attribute_ids
        )
        neighbours = [lines.neighbours(offset) for offset in CONTEXT_OFFSETS]
        sequences = PackedSequences(lines.line_bounds)
        num_labels = 2 * len(kinds) + 1

        labels = np.array(
            [
                label
                for example in zip(texts, spans)
                for label in _spans_to_labels(*example, kinds)
            ],
            np.intp,
        )
        prev_labels = np.where(
            lines.neighbours(-1) < len(lines.attributes), np.roll(labels, 1), 0
        )
        observed = np.bincount(
            prev_labels * num_labels + labels, minlength=num_labels * num_labels
        ).reshape(num_labels, num_labels)
        flat_indices = [
            (types[:, None] * num_labels + np.arange(num_labels)).ravel()
            for types in neighbours
        ]

        def compute_gradients(
            weights: np.ndarray, transitions: np.ndarray
        ) -> list[np.ndarray]:
            emissions = sum(
                scores[types]
                for scores, types in zip(has_attribute @ weights, neighbours)
            )
            errors, expected = sequences.marginals(emissions, transitions)
            errors[np.arange(len(labels)), labels] -= 1
            errors_by_type = np.array(
                [
                    np.bincount(
                        indices, errors.ravel(), len(has_attribute) * num_labels
                    )
                    for indices in flat_indices
                ]
            )
            weight_gradients = has_attribute.T @ errors_by_type.reshape(
                len(CONTEXT_OFFSETS), -1, num_labels
            )
            return [
                weight_gradients + l2 * weights,
                expected - observed + l2 * transitions,
            ]

        initial_params = [
            np.zeros((len(CONTEXT_OFFSETS), len(attribute_names), num_labels)),
            np.zeros((num_labels, num_labels)),
        ]
        weights, transitions = minimise_with_adam(
            compute_gradients, initial_params, (0.2, 0.2), steps
        )
        return cls(
            kinds,
            attribute_ids,
            weights.astype(np.float32),
            transitions.astype(np.float32),
        )

    def tag(self, texts: pa.Array) -> list[list[Span]]:
        """Return the PII spans of each text. A span covers whole words on one line, minus surrounding punctuation."""
        lines = ShapedLines.of(texts)
        scores_by_type = _sum_by_word_type(
            self.weights.swapaxes(0, 1), lines, self.attribute_ids
        )
        neighbours = [lines.neighbours(offset) for offset in CONTEXT_OFFSETS]
        labels = np.zeros(len(lines.types), np.int32)
        for batch in slice_by_size(np.diff(lines.line_bounds), WORDS_PER_BATCH):
            bounds = lines.line_bounds[batch.start : batch.stop + 1]
            word_slice = slice(bounds[0], bounds[-1])
            emissions = sum(
                scores_by_type[:, index].take(types[word_slice], axis=0)
                for index, types in enumerate(neighbours)
            )
            sequences = PackedSequences(
                self._with_long_lines_cut(bounds - bounds[0], emissions)
            )
            labels[word_slice] = sequences.viterbi(emissions, self.transitions)
        return [
            (
                self._spans(text.as_py(), labels[start:end])
                if labels[start:end].any()
                else []
            )
            for text, (start, end) in zip(texts, pairwise(lines.text_bounds.tolist()))
        ]

    def _with_long_lines_cut(
        self, bounds: np.ndarray, emissions: np.ndarray
    ) -> np.ndarray:
        split_points = [
            bounds[line]
            + find_safe_split_points(
                emissions[bounds[line] : bounds[line + 1]], self.transitions
            )[::CUT_SPACING]
            for line in np.flatnonzero(np.diff(bounds) > LONG_LINE)
        ]
        return np.sort(np.concatenate([bounds, *split_points]))

    def _spans(self, text: str, labels: np.ndarray) -> list[Span]:
        word_spans = [word.span() for word in _WORD_REGEX.finditer(text)]
        spans: list[Span] = []
        for index in np.flatnonzero(labels).tolist():
            (start, end), label = word_spans[index], labels[index]
            continues_span = (
                index and label % 2 == 0 and labels[index - 1] in (label - 1, label)
            )
            if continues_span and "\n" not in text[word_spans[index - 1][1] : start]:
                start = spans.pop()[0]
            spans.append((start, end, self.kinds[(label - 1) // 2]))
        trimmed = (
            (
                end - len(text[start:end].lstrip(OPENING)),
                start + len(text[start:end].rstrip(CLOSING)),
                kind,
            )
            for start, end, kind in spans
        )
        return [span for span in trimmed if span[0] < span[1]]


def _sum_by_word_type(
    attribute_rows: np.ndarray, lines: ShapedLines, attribute_ids: dict[str, int]
) -> np.ndarray:
    """Sum the rows of each word type's known attributes. The last output row is for padding outside a line."""
    return np.array(
        [
            attribute_rows[
                [attribute_ids[name] for name in names if name in attribute_ids]
            ].sum(axis=0)
            for names in [*lines.attributes, [_LINE_PADDING_ATTRIBUTE]]
        ]
    )


def _spans_to_labels(
    text: str, spans: Sequence[Span], kinds: Sequence[str]
) -> np.ndarray:
    starts, ends = (
        np.array([word.span() for word in _WORD_REGEX.finditer(text)], np.intp)
        .reshape(-1, 2)
        .T
    )
    labels = np.zeros(len(starts), np.intp)
    for start, end, kind in spans:
        word_indices = np.flatnonzero((starts < end) & (ends > start))
        labels[word_indices] = 2 * kinds.index(kind) + 2
        labels[word_indices[:1]] -= 1
    return labels
