"""Detect PII using regular expressions for strict formats and a trained tagger for everything else."""

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8, struct

from lendloom.llm.batches import ship_package_to_executors, iter_text_slices
from lendloom.llm.expressions import text_or_empty
from lendloom.llm.fitting import sample_by_hash
from lendloom.llm.pii_tagger import Span, Tagger
from lendloom.llm.spans import SPANS_ARROW_TYPE, SPANS_TYPE, sort_spans

PATTERN_KINDS = ("email", "ip", "card", "phone")

# The email and IP patterns also match a run that is not part of an address, leaving the capture group unset.
# This consumes the run in one step, whereas a failed match would be retried from each of its characters.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD_PATTERN = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def train_tagger(labelled: DataFrame, max_examples: int = 5000) -> Tagger:
    """Fit the tagger on at most ``max_examples`` distinct sentences from the ``text`` and ``spans`` columns.

    Null ``spans`` are treated as empty. A tagger trained without any spans detects nothing.
    """
    valid_spans = F.filter(
        "spans", lambda span: (span["start"] < span["end"]) & span["kind"].isNotNull()
    )
    example = struct(text_or_empty().alias("text"), valid_spans.alias("spans"))
    examples = labelled.select(example.alias("example")).distinct()
    sampled = (
        sample_by_hash(examples, "example", max_examples, examples.count())
        .select("example.*")
        .collect()
    )
    rows = sorted(
        (text, [(span.start, span.end, span.kind) for span in spans or []])
        for text, spans in sampled
    )
    return Tagger.fit([text for text, _ in rows], [spans for _, spans in rows])


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add a ``spans`` column of detected PII, sorted by start and then by kind, with regex kinds first.

    The patterns and the tagger run independently, so spans may overlap; use ``spans.redact_spans`` to redact them.
    Texts are never truncated; null and empty texts have no spans. Rows are processed independently, so duplicates
    and nulls in other columns have no effect. An existing ``spans`` column is replaced and all other columns pass
    through. Empty input returns an empty result.
    """
    ship_package_to_executors(docs.sparkSession)
    return docs.withColumn(
        "spans",
        sort_spans(_spans(text_or_empty(), tagger), [*PATTERN_KINDS, *tagger.kinds]),
    )


def find_pattern_spans(text: str) -> list[Span]:
    """Find email and IPv4 addresses, card numbers that pass the Luhn check, and international phone numbers."""
    detectors = [
        (
            "email",
            _EMAIL_PATTERN.finditer(text) if "@" in text else (),
            lambda match: match[1],
        ),
        (
            "ip",
            _IP_PATTERN.finditer(text),
            lambda match: match[1] and all(map(_is_octet, match[0].split("."))),
        ),
        (
            "card",
            _CARD_PATTERN.finditer(text),
            lambda match: _is_card_number(_extract_digits(match[0])),
        ),
        (
            "phone",
            _PHONE_PATTERN.finditer(text),
            lambda match: 10 <= len(_extract_digits(match[0])) <= 15,
        ),
    ]
    return [
        (*match.span(), kind)
        for kind, matches, is_valid in detectors
        for match in matches
        if is_valid(match)
    ]


def _spans(text: Column, tagger: Tagger) -> Column:
    @arrow_udf(SPANS_TYPE)
    def find_pii_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = [
            spans
            for rows in iter_text_slices(texts)
            for spans in tagger.tag(texts[rows])
        ]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist():
            spans_by_row[row] = list(
                {*spans_by_row[row], *find_pattern_spans(texts[row].as_py())}
            )
        return pa.array(spans_by_row, SPANS_ARROW_TYPE)

    return find_pii_spans(make_valid_utf8(text))


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_octet(part: str) -> bool:
    return not part[:-3].strip("0") and int(part[-3:]) <= 255


def _is_card_number(digits: str) -> bool:
    weighted_digits = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        14 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0
    )
