"""Measure how document filters overlap and how their order affects the removals attributed to each.

Each filter is evaluated once per document, independently of the others. Documents are then counted by the set of
filters they fail, and ``PackedOutcomes`` derives the results for every filter order from those counts.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    unhex,
)

from lendloom.functions import evaluate_once
from lendloom.functions.measures import to_flag, is_true
from lendloom.llm.batches import ship_package_to_executors
from lendloom.llm.expressions import WORD_PATTERN, text_or_empty
from lendloom.llm.packed_outcomes import OUTCOMES, packed_outcomes
from lendloom.operators.joins import broadcast_if_small, lookup_join
from lendloom.operators.lineage import materialise

# A: too short, B: too repetitive, C: too many capitals, D: markup symbols, E: duplicate of an earlier document.
FILTER_COLUMNS = ("A", "B", "C", "D", "E")
LABEL_COLUMNS = ("good", "toxic")


def flag_documents(
    docs: DataFrame,
    labels: DataFrame,
    *,
    min_words: int = 200,
    min_distinct_pct: int = 50,
    max_capital_pct: int = 3,
    symbols: str = "[#$%&*|]",
) -> DataFrame:
    """Return ``doc_id``, language (``part``), ``FILTER_COLUMNS`` (true on failure) and ``LABEL_COLUMNS`` for each row.

    Texts are read in full regardless of length. Null texts and languages are treated as empty strings. A row is a
    duplicate if a row with a smaller id, in any language, has the same text by SHA-256. Rows with the same id and
    text therefore get the same flags, and rows with a null id are excluded from duplicate detection. A label is true
    if it equals 1 in any of the document's rows in ``labels``. Other columns are not read.
    """
    text, words = col("text"), col("words")
    word_count = size(words).cast("long")
    capital_count = regexp_count(text, lit("[A-Z]")).cast("long")
    language = coalesce(col("lang").cast("string"), lit(""))
    flagged_df = materialise(
        docs.select("doc_id", language.alias("part"), text_or_empty().alias("text"))
        .withColumn(
            "words", evaluate_once(regexp_extract_all(text, lit(WORD_PATTERN), 0))
        )
        .select(
            "doc_id",
            "part",
            (word_count < min_words).alias("A"),
            (
                100 * size(array_distinct(words)).cast("long")
                < min_distinct_pct * word_count
            ).alias("B"),
            (100 * capital_count > max_capital_pct * length(text).cast("long")).alias(
                "C"
            ),
            text.rlike(symbols).alias("D"),
            unhex(sha2(text, 256)).alias("digest"),
        )
    )
    first_id = F.min("doc_id").alias("first_id")
    last_id = F.max("doc_id").alias("last_id")
    duplicates_df = (
        flagged_df.groupBy("digest")
        .agg(first_id, last_id)
        .filter(col("first_id") < col("last_id"))
        .drop("last_id")
    )
    doc_labels_df = (
        labels.select(
            "doc_id",
            (col("quality") == 1).alias("good"),
            (col("toxic") == 1).alias("toxic"),
        )
        .filter(col("good") | col("toxic"))
        .groupBy("doc_id")
        .agg(*[bool_or(label).alias(label) for label in LABEL_COLUMNS])
    )
    return (
        lookup_join(
            lookup_join(flagged_df, broadcast_if_small(duplicates_df), ["digest"]),
            doc_labels_df,
            ["doc_id"],
        )
        .withColumn("E", is_true(col("first_id") < col("doc_id")))
        .select(
            "doc_id",
            "part",
            *FILTER_COLUMNS,
            *[is_true(col(label)).alias(label) for label in LABEL_COLUMNS],
        )
    )


def audit_filter_orders(
    flags: DataFrame,
    filters: Sequence[str] = FILTER_COLUMNS,
    labels: Sequence[str] = LABEL_COLUMNS,
) -> DataFrame:
    """Return document counts for each ``part``, ``filter_order`` and 1-based ``step``.

    ``filters`` and ``labels`` name boolean columns of ``flags``; null is treated as false. ``kept`` counts documents
    remaining after the step, ``removed`` those it removes, and ``<label>_lost`` the removed documents with that label.
    ``redundant`` counts documents that fail the step's filter but were already removed, and ``unique_fails`` those
    that fail only this filter. ``shapley`` is the filter's removals summed over all orders; divide it by the number
    of orders to get the filter's Shapley value.

    All rows are counted, including duplicates, and a null ``part`` forms its own group. Steps that remove nothing are
    included. Other columns are not read. Empty input returns an empty result.
    """
    ship_package_to_executors(flags.sparkSession)
    steps = packed_outcomes(len(filters)).steps
    orders = ["".join(filters[index] for index in order) for order, _ in steps]
    step_numbers = pa.array([step + 1 for _, step in steps], pa.int32())
    *step_metrics, shapley = OUTCOMES
    metric_columns = [*step_metrics, *[f"{label}_lost" for label in labels], shapley]

    def audit_part(counts: pa.Table) -> pa.Table:
        outcomes = packed_outcomes(len(filters))
        masks = counts["mask"].to_pylist()

        def sum_outcomes(count_column: str) -> dict[str, list[int]]:
            return outcomes.unpacked(
                outcomes.total(masks, counts[count_column].to_pylist())
            )

        metrics = sum_outcomes("documents") | {
            f"{label}_lost": sum_outcomes(f"with_{label}")["removed"]
            for label in labels
        }
        keys = {
            "part": pa.repeat(counts["part"][0], len(orders)),
            "filter_order": orders,
            "step": step_numbers,
        }
        return pa.table(
            keys
            | {name: pa.array(metrics[name], pa.int64()) for name in metric_columns}
        )

    failure_mask = sum(
        to_flag(col(name)) * (1 << index) for index, name in enumerate(filters)
    )
    schema = ", ".join(
        [
            "part string",
            "filter_order string",
            "step int",
            *[f"{name} long" for name in metric_columns],
        ]
    )
    return (
        flags.groupBy(col("part").cast("string"), failure_mask.alias("mask"))
        .agg(
            count("*").alias("documents"),
            *[count_if(label).alias(f"with_{label}") for label in labels],
        )
        # Pre-aggregation leaves one row per bitmask, so each group is small regardless of its document count.
        .groupBy("part")
        .applyInArrow(audit_part, schema)
    )
