"""Deduplicate passages across a corpus using sliding windows of lines.

Each window of consecutive lines (three by default) is hashed to 128 bits, and only hashes and positions are grouped.
The first occurrence of a window is kept. Lines covered by later occurrences are merged into spans and removed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    get,
    greatest,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from lendloom.llm.expressions import array_sum, bind_once, text_or_empty
from lendloom.operators.joins import broadcast_if_small, lookup_join
from lendloom.operators.lineage import materialise

WINDOW_LINES = 3

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
_WINDOW_HASH_COLUMNS = ["hash_high", "hash_low"]


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return every row of ``docs`` with repeated lines removed from ``text``.

    Adds ``n_lines`` (before removal), ``n_removed`` and ``removed`` (spans of 0-based line numbers, end
    exclusive). Input columns with those names are replaced, and all others pass through.

    Lines are split on line feeds and compared exactly. Occurrences are ordered by ``doc_id`` (nulls last, ties
    broken by text hash), then by position in the document. Whitespace-only windows are ignored. Texts shorter
    than a window, empty texts and nulls are unchanged; the last two have zero lines. Rows with the same id and
    text are treated as one document and get the same result. Texts are read in full regardless of length.
    Empty input returns an empty result.
    """
    keyed_df = docs.select(struct("*").alias("row"), *_document_key())
    spans_df = broadcast_if_small(find_repeated_line_spans(docs, window_lines))
    joined_df = lookup_join(keyed_df, spans_df, _DOCUMENT_KEY_COLUMNS, match_nulls=True)

    text = col("row.text")
    removed_spans = coalesce("removed", array())
    cleaned_text = when(
        size(removed_spans) > 0, _remove_line_spans(text, removed_spans)
    ).otherwise(text)
    row = (
        col("row")
        .withField("text", cleaned_text)
        .withField(
            "n_lines",
            when(text != "", size(split(text, "\n"))).otherwise(0).cast("long"),
        )
        .withField(
            "n_removed",
            array_sum(
                transform(removed_spans, lambda span: span["end"] - span["start"])
            ),
        )
        .withField("removed", removed_spans)
    )
    return joined_df.select(row.alias("row")).select("row.*")


def find_repeated_line_spans(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the ``removed`` spans for each document that repeats an earlier window."""
    if window_lines < 1:
        raise ValueError("A window needs at least one line.")
    windows_df = materialise(_hash_line_windows(docs, window_lines))
    position = struct(
        col("doc_id").isNull().alias("unnamed"), *_DOCUMENT_KEY_COLUMNS, "line"
    )
    repeated_hashes_df = (
        windows_df.groupBy(*_WINDOW_HASH_COLUMNS)
        .agg(F.min(position).alias("first_place"), count("*").alias("occurrences"))
        .filter(col("occurrences") > 1)
    )
    duplicates_df = lookup_join(
        windows_df,
        repeated_hashes_df,
        _WINDOW_HASH_COLUMNS,
        "left_semi",
        where=position > col("first_place"),
    )
    starts_df = duplicates_df.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
        sort_array(collect_set("line")).alias("starts")
    )
    return starts_df.select(
        *_DOCUMENT_KEY_COLUMNS, _merged(col("starts"), window_lines).alias("removed")
    )


def _document_key() -> list[Column]:
    return [col("doc_id"), xxhash64(text_or_empty()).alias("text_hash")]


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    lines_df = docs.select(
        *_document_key(), split(text_or_empty(), "\n").alias("lines")
    )
    n_windows = greatest(size("lines") - window_lines + 1, lit(0))
    shifted_lines = [
        F.slice("lines", offset + 1, n_windows) for offset in range(window_lines)
    ]
    windows_df = lines_df.select(
        *_DOCUMENT_KEY_COLUMNS,
        posexplode(arrays_zip(*shifted_lines)).alias("line", "window")
    )
    lines = [col("window")[str(offset)] for offset in range(window_lines)]
    has_content = btrim(concat(*lines), lit(" \t\v\f\r")) != ""
    return windows_df.filter(has_content).select(
        *_DOCUMENT_KEY_COLUMNS,
        "line",
        xxhash64(*lines).alias("hash_high"),
        xxhash64(lit(1), *lines).alias("hash_low")
    )


def _merged(starts: Column, window_lines: int) -> Column:
    """Merge overlapping or adjacent windows into spans. ``starts`` must be sorted."""

    def has_gap(start: Column, neighbour: Column) -> Column:
        return coalesce(F.abs(start - neighbour) > window_lines, lit(True))

    first_starts = F.filter(
        starts, lambda start, index: has_gap(start, get(starts, index - 1))
    )
    last_starts = F.filter(
        starts, lambda start, index: has_gap(start, get(starts, index + 1))
    )
    return zip_with(
        first_starts,
        last_starts,
        lambda first, last: struct(
            first.alias("start"), (last + window_lines).alias("end")
        ),
    )


def _remove_line_spans(text: Column, spans: Column) -> Column:
    def get_remaining_lines(lines: Column) -> Column:
        keep_starts = concat(array(lit(0)), spans["end"])
        keep_ends = concat(spans["start"], array(size(lines)))
        return flatten(
            zip_with(
                keep_starts,
                keep_ends,
                lambda start, end: F.slice(lines, start + 1, end - start),
            )
        )

    return array_join(bind_once(split(text, "\n"), get_remaining_lines), "\n")
