"""Text spans, represented as arrays of ``(start, end, kind)`` with code-point offsets and an exclusive end."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    concat,
    concat_ws,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from lendloom.llm.expressions import bind_once, prefix_sums

SPANS_TYPE = "array<struct<start: long, end: long, kind: string>>"
SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.string()})
)


def find_regexp_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``(start, end, value)``. The pattern must not match ''."""

    def matches_to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, value: (length(gap) + length(value)).cast("long")
        )
        spans = zip_with(
            matches,
            prefix_sums(lengths),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(pattern), 0), matches_to_spans)


def tag_spans(spans: Column, kind: str) -> Column:
    """Convert structs with ``start`` and ``end`` fields to spans of the given kind."""
    return transform(
        spans,
        lambda span: struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            lit(kind).alias("kind"),
        ),
    )


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def sort_spans(spans: Column, kinds: Sequence[str]) -> Column:
    """Sort spans by start offset, then by the position of their kind in ``kinds``."""

    def with_sort_key(span: Column) -> Column:
        kind_rank = array_position(lit(list(kinds)), span["kind"])
        return struct(
            span["start"].alias("start"), kind_rank.alias("place"), span.alias("span")
        )

    return sort_array(transform(spans, with_sort_key))["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def redact_spans(
    text: Column, spans: Column, placeholder: str = "[redacted]"
) -> Column:
    """Replace each contiguous region covered by the spans with one placeholder. Spans may overlap."""

    def redact(chars: Column) -> Column:
        # With starts and ends sorted independently, the text to keep lies between each end and the next start.
        gap_starts = concat(array(lit(0)), sort_array(spans["end"]))
        gap_ends = concat(sort_array(spans["start"]), array(size(chars)))

        def extract_gap(start: Column, end: Column) -> Column:
            is_at_boundary = (start == 0) | (end == size(chars))
            gap_chars = F.slice(
                chars, (start + 1).cast("int"), (end - start).cast("int")
            )
            return when((end > start) | is_at_boundary, array_join(gap_chars, ""))

        return array_join(zip_with(gap_starts, gap_ends, extract_gap), placeholder)

    return when(size(spans) > 0, bind_once(split(text, ""), redact)).otherwise(text)
