"""Token features for the PII tagger: word shape, trailing punctuation and cue word category."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendloom.llm.batches import Words

OPENING, CLOSING = "\"'<[", "\"'>].,;:!?"

# Words that often appear in or next to PII, grouped by category.
CUE_WORDS_BY_CATEGORY = {
    "title": "mr mrs ms miss dr prof herr frau mme mlle monsieur madame señor señora",
    "naming": "name named dear signed regards sincerely patient applicant",
    "header": "from: to: cc: attn: author: sender:",
    # Common given names in several languages, excluding those that are also ordinary words.
    "given": """
        adam ahmed alexander alice amanda andrew anthony antonio barbara benjamin brian carlos catherine charles
        charlotte christopher claire daniel david deborah dmitri edward elizabeth emily emma eric fatima francesca
        francisco george giovanni giuseppe hannah hans helen henry hiroshi ibrahim isabel ivan jacob james jane jason
        jennifer jessica john jonathan jorge josé joseph joshua juan julia kenneth kevin laura linda lucy margaret
        maria mary matthew michael michelle mohammed muhammad nancy natalia nicholas olga oliver olivia patricia
        patrick paul pedro peter pierre priya rachel rahul rebecca richard robert ryan samuel sarah sophie stephanie
        stephen steven susan thomas timothy william wolfgang
    """,
    "thing": "file folder project product brand domain table column field report",
    "institution": "university college school institute hospital museum library airport foundation inc ltd company",
    "street": "street st road rd avenue ave lane drive boulevard blvd square court crescent terrace way",
    "birth": "born birth birthday birthdate dob",
    "month": "january february march april may june july august september october november december",
    "phone": "phone tel telephone mobile cell fax call",
    "account": "ssn passport iban account card",
    "spelled_at": "(at) [at] {at}",
    "spelled_dot": "dot (dot) [dot] {dot}",
}
_CUE_WORDS = [
    word for words in CUE_WORDS_BY_CATEGORY.values() for word in words.split()
]
_CUE_CATEGORIES = [
    category for category, words in CUE_WORDS_BY_CATEGORY.items() for _ in words.split()
] + ["none"]

# Regex replacements, applied in order, that map a word to its shape. Runs of under 20 digits keep their length.
_SHAPE_RULES = (
    (r"[\p{Ll}\p{Lm}\p{Lo}\p{M}]+", "x"),
    (r"[\p{Lu}\p{Lt}]", "X"),
    (r"XX+", "XX"),
    (r"[0-9]{20,}", "D"),
    (r"[0-9]", "d"),
)


@dataclass(frozen=True)
class ShapedLines:
    """A batch of texts tokenised by line. Words with the same shape and cue word share a type ID and attribute list."""

    types: np.ndarray
    attributes: list[list[str]]
    line_bounds: np.ndarray
    text_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "ShapedLines":
        lines = pc.split_pattern(texts, "\n")
        words = Words.of(lines.flatten())
        shapes = words.vocabulary
        shape_ids = np.arange(len(shapes))
        for pattern, replacement in _SHAPE_RULES:
            encoded = pc.replace_substring_regex(
                shapes, pattern, replacement
            ).dictionary_encode()
            shapes = encoded.dictionary
            shape_ids = encoded.indices.to_numpy().astype(np.intp)[shape_ids]
        normalised = pc.utf8_lower(pc.ascii_trim(words.vocabulary, "\"'.,;:!?"))
        cue_ids = (
            pc.index_in(normalised, pa.array(_CUE_WORDS, normalised.type))
            .fill_null(len(_CUE_WORDS))
            .to_numpy()
        )

        type_keys, type_ids = np.unique(
            shape_ids * len(_CUE_CATEGORIES) + cue_ids, return_inverse=True
        )
        type_shape_ids, type_cue_ids = np.divmod(type_keys, len(_CUE_CATEGORIES))
        cues = [_CUE_CATEGORIES[cue_id] for cue_id in type_cue_ids]
        attributes = list(
            map(_build_attributes, shapes.take(type_shape_ids).to_pylist(), cues)
        )
        return cls(
            type_ids[words.ids],
            attributes,
            words.bounds,
            words.bounds[lines.offsets.to_numpy()],
        )

    def neighbours(self, offset: int) -> np.ndarray:
        """Return the type ID at ``offset`` from each word, or ``len(attributes)`` if that is outside the line."""
        shifted = np.roll(self.types, -offset)
        pad_indices = (
            self.line_bounds[:, None] + np.arange(min(-offset, 0), max(-offset, 0))
        ).ravel()
        shifted[pad_indices[(pad_indices >= 0) & (pad_indices < len(shifted))]] = len(
            self.attributes
        )
        return shifted


def _build_attributes(shape: str, cue: str) -> list[str]:
    stripped = shape.lstrip(OPENING).rstrip(CLOSING)
    return [
        f"shape={stripped}",
        f"brief={re.sub('d+', 'd', stripped)}",
        f"symbols={''.join(sorted(set(stripped)))}",
        f"digits={stripped.count('d').bit_length()}",
        f"closing={shape[-1] if shape[-1] in CLOSING else ''}",
        f"cue={cue}",
    ]
