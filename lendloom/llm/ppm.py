"""Byte-level prediction by partial matching (PPM), with escape method C and symbol exclusion (Moffat, 1990).

An n-gram (the ``gram`` column) is a byte and the ``order`` bytes before it, packed into one big-endian integer.
The context trie is stored as two DataFrames, so it need not fit on one machine: one node per context of every
order, and one edge per byte that followed that context.

A byte is coded in its longest known context. If it never followed that context, an escape is coded, with a
count equal to the number of distinct bytes seen there, and the model backs off to the next shorter context,
excluding those bytes. Below the empty context, it falls back to a uniform distribution over the remaining bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    expr,
    lit,
    log10,
    shiftright,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from lendloom.llm.batches import get_data_and_offsets, split_words
from lendloom.operators.joins import lookup_join
from lendloom.operators.lineage import materialise
from lendloom.operators.reshape import explode_records

MAX_ORDER = 6
END_TOKEN = "\n"
GRAMS_PER_PART = 4 << 20


def iter_ngrams(texts: pa.Array, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the concatenated n-grams of all texts in bounded chunks, each with every text's offsets in that chunk.

    Each text is normalised to words separated by single spaces and terminated with ``END_TOKEN``, which also
    pads the context before its start.
    """
    normalised = pc.binary_join(split_words(texts.cast(pa.string())), " ")
    data, offsets = get_data_and_offsets(
        pc.binary_join_element_wise(END_TOKEN * order, normalised, END_TOKEN, "")
    )
    byte_windows = np.ndarray(
        len(data), ">u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    within_one_text = np.ones(len(data), bool)
    within_one_text[offsets[1:, None] - np.arange(1, order + 1)] = False
    offsets = offsets - order * np.arange(len(offsets))
    for start in range(0, len(data), GRAMS_PER_PART):
        chunk = slice(start, start + GRAMS_PER_PART)
        ngrams = (byte_windows[chunk] >> 8 * (7 - order))[within_one_text[chunk]].view(
            np.int64
        )
        yield ngrams, offsets.clip(0, len(ngrams))
        offsets = offsets - len(ngrams)


@dataclass(frozen=True)
class ContextTrie:
    """PPM context trie stored as an edge table and a node table.

    ``edges`` has ``order``, ``edge`` and ``count``. ``nodes`` has ``order``, ``context``, ``total`` (the sum of its
    edge counts), ``branches`` (its number of edges) and ``excluded`` (the count of the same bytes in the next
    shorter context).
    """

    order: int
    edges: DataFrame
    nodes: DataFrame

    @classmethod
    def from_counts(cls, ngram_counts: DataFrame, order: int) -> "ContextTrie":
        """Build the trie from a corpus's n-gram counts, given as ``gram`` and ``count`` columns."""
        suffixes = ngram_counts.select(_explode_suffixes(order), "count")
        edges = materialise(
            suffixes.groupBy("order", "edge").agg(F.sum("count").alias("count"))
        )
        lower_order_edges = edges.select(
            (col("order") + 1).alias("order"), "edge", "count"
        ).toDF("order", "suffix", "shorter")
        edges_with_suffix = edges.withColumn(
            "suffix", expr("edge % shiftleft(1L, 8 * order)")
        )
        nodes = (
            lookup_join(edges_with_suffix, lower_order_edges, ["order", "suffix"])
            .groupBy("order", shiftright("edge", 8).alias("context"))
            .agg(
                F.sum("count").alias("total"),
                count("*").alias("branches"),
                F.sum("shorter").alias("excluded"),
            )
        )
        return cls(order, edges, nodes)

    def known_grams(self) -> DataFrame:
        """Return ``gram``, ``count`` and ``log10_p`` for the n-grams that need no escape (at most 256 per context)."""
        ngrams = self.edges.filter(col("order") == self.order).select(
            col("edge").alias("gram"), "count"
        )
        total_with_escapes = F.sum(col("count") + 1).over(
            Window.partitionBy(shiftright("gram", 8))
        )
        return ngrams.withColumn("log10_p", log10(col("count") / total_with_escapes))

    def log_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return each ``gram`` with the ``log10_p`` of its last byte. N-grams may be unseen but must be distinct."""
        suffixes = ngrams.select("gram", _explode_suffixes(self.order)).withColumn(
            "context", shiftright("edge", 8)
        )
        suffixes = lookup_join(
            lookup_join(suffixes, self.nodes, ["order", "context"]),
            self.edges,
            ["order", "edge"],
        )
        count_columns = [
            zeroifnull(name).alias(name)
            for name in ("total", "branches", "excluded", "count")
        ]
        step = struct("order", *count_columns)
        backoff_paths = suffixes.groupBy("gram").agg(
            sort_array(collect_list(step), asc=False).alias("steps")
        )
        return backoff_paths.select(
            "gram", _compute_backoff_score(col("steps")).alias("log10_p")
        )


def _explode_suffixes(order: int) -> Column:
    return explode_records(
        {"order": suffix_order, "edge": col("gram") % (1 << 8 * (suffix_order + 1))}
        for suffix_order in range(order + 1)
    )


def _compute_backoff_score(steps: Column) -> Column:
    def merge(acc: Column, node: Column) -> Column:
        # A context's bytes all occur in the shorter context too, so exclusions depend only on the previous node.
        branches = node["branches"] - acc["ruled_out"]
        total = node["total"] - acc["excluded"] + branches
        found = node["count"] > 0
        log10_p = when(
            branches > 0, log10(when(found, node["count"]).otherwise(branches) / total)
        ).otherwise(0.0)
        next_state = build_state(
            acc["log10_p"] + log10_p, found, node["branches"], node["excluded"]
        )
        return when(acc["found"], acc).otherwise(next_state)

    def finish(acc: Column) -> Column:
        return acc["log10_p"] - when(acc["found"], 0.0).otherwise(
            log10(256 - acc["ruled_out"])
        )

    def build_state(*values: Column) -> Column:
        names = ("log10_p", "found", "ruled_out", "excluded")
        return struct(*[value.alias(name) for name, value in zip(names, values)])

    zero = lit(0).cast("long")
    return aggregate(
        steps, build_state(lit(0.0), lit(False), zero, zero), merge, finish
    )
