"""Mix data sources to target weights using systematic sampling.

Each source gets a target word count, and each of its documents has ``target / source size`` expected copies.
Within a source, the expected copies are accumulated in order of document size and shifted by one random offset.
A document is emitted once for every integer that the running total crosses. Its copy count is therefore the
expected value rounded up or down, and a source misses its target by less than its longest document.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from lendloom.llm.expressions import text_or_empty, word_count
from lendloom.operators.cumulative import with_running_totals
from lendloom.operators.joins import broadcast_if_small, lookup_join
from lendloom.operators.lineage import materialise

# Expected copies are summed as integer multiples of 1 / FIXED_POINT_SCALE, so sums do not depend on partitioning.
FIXED_POINT_SCALE = 1 << 24
COPIES_PER_CHUNK = 10_000

Weights = Mapping[str | None, float] | Sequence[float]

_DOCUMENT_KEY_COLUMNS = ["doc_id", "content_hash"]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    A total of ``budget`` times the corpus word count is allocated to the sources by weight. Each source is capped
    at ``max_epochs`` times its own word count, and any excess is redistributed to the others by weight. ``weights``
    is either a mapping from source to weight, defaulting to 0, or a sequence that is cycled over the sources in
    code point order with null last.

    Returns one row per input row: ``doc_id``, ``content_hash``, ``source``, ``size`` in words, ``source_size``,
    ``target`` and ``copies``. The result is deterministic for the same rows and ``seed``, regardless of partitioning.
    Null is a valid source and ID. Texts are never truncated; null and empty texts have size 0, and a source with no
    words contributes nothing. Ties on size are broken by a seeded hash, and duplicate rows are sampled
    individually. Other columns are not read. Empty input returns an empty result.
    """
    weight_values = weights.values() if isinstance(weights, Mapping) else weights
    if not weights or min(*weight_values, budget, max_epochs) < 0:
        raise ValueError(
            "There must be weights, and no weight, budget or number of epochs may be negative."
        )
    doc_sizes = materialise(
        docs.select(
            *_document_key(),
            "source",
            word_count(text_or_empty()).alias("size"),
            # Only breaks ties between otherwise identical rows, so its values do not affect the result.
            monotonically_increasing_id().alias("tie_break"),
        )
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = compute_source_targets(
        _with_weights(sources, weights), budget, max_epochs
    )
    with_targets = lookup_join(
        doc_sizes, broadcast_if_small(targets), ["source"], "inner", match_nulls=True
    )
    sampled = _sample_systematically(with_targets, seed)
    return sampled.select(
        *_DOCUMENT_KEY_COLUMNS, "source", "size", "source_size", "target", "copies"
    )


def compute_source_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Compute the ``target`` of each ``source`` from its ``source_size`` and ``weight`` by water-filling.

    A target is the minimum of the source's cap and its weight times a common level. Each candidate level assumes that
    the sources that saturate first are capped and the rest share the remaining budget; the highest one is correct.
    """
    cap = when(col("weight") > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    with_caps = sources.withColumn("cap", cap)
    with_sort_key = with_caps.withColumn(
        "fills_last", struct(-try_divide("cap", "weight"), "source")
    )
    running_totals = with_running_totals(
        with_sort_key, [], "fills_last", ["cap", "weight", "source_size"]
    )
    saturated_total = col("cap_total") - col("cap_below") - col("cap")
    remaining_budget = col("source_size_total") * float(budget) - saturated_total
    level = (
        running_totals.agg(
            F.max(try_divide(remaining_budget, col("weight_below") + col("weight")))
        ).first()[0]
        or 0.0
    )
    return with_caps.select(
        "source", "source_size", least("cap", col("weight") * level).alias("target")
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by replicating each row of ``docs``, with all its columns, according to ``plan``.

    Rows with the same ID, source and text are indistinguishable, so one of them is used for all their copies.
    """
    totals = materialise(
        plan.groupBy(*_DOCUMENT_KEY_COLUMNS).agg(
            F.sum("copies").alias("copies"), count("*").alias("repeats")
        )
    )
    selected = totals.filter(col("copies") > 0)
    rows = docs.select(struct("*").alias("row"), *_document_key())
    unique_keys = selected.filter(col("repeats") == 1)
    duplicate_keys = selected.filter(col("repeats") > 1)
    mixed = lookup_join(
        rows, unique_keys, _DOCUMENT_KEY_COLUMNS, "inner", match_nulls=True
    ).select("row", "copies")
    if not duplicate_keys.isEmpty():
        matched = lookup_join(
            rows,
            broadcast_if_small(duplicate_keys),
            _DOCUMENT_KEY_COLUMNS,
            "inner",
            match_nulls=True,
        )
        deduplicated = matched.groupBy(*_DOCUMENT_KEY_COLUMNS, "copies").agg(
            any_value("row").alias("row")
        )
        chunks = deduplicated.withColumn(
            "done", explode(sequence(lit(0), col("copies") - 1, lit(COPIES_PER_CHUNK)))
        )
        chunk_copies = least(col("copies") - col("done"), lit(COPIES_PER_CHUNK))
        mixed = mixed.union(
            chunks.repartition(*_DOCUMENT_KEY_COLUMNS, "done").select(
                "row", chunk_copies
            )
        )
    return mixed.select("row", explode(sequence(lit(1), "copies"))).select("row.*")


def _document_key() -> list[Column]:
    return [
        col("doc_id"),
        xxhash64(col("source").isNull(), "source", text_or_empty()).alias(
            "content_hash"
        ),
    ]


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return materialise(
            sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
        )
    with_sort_key = sources.withColumns(
        {"name_order": struct(col("source").isNull(), "source"), "sources": lit(1)}
    )
    ranked = with_running_totals(with_sort_key, [], "name_order", ["sources"])
    weight = get(
        lit([float(weight) for weight in weights]),
        (col("sources_below") % len(weights)).cast("int"),
    )
    return materialise(ranked.select("source", "source_size", weight.alias("weight")))


def _sample_systematically(rows: DataFrame, seed: int) -> DataFrame:
    expected_copies = F.round(
        zeroifnull(try_divide("target", "source_size")) * FIXED_POINT_SCALE
    ).cast("long")
    sort_key = struct("size", xxhash64(lit(seed), *_DOCUMENT_KEY_COLUMNS), "tie_break")
    with_sort_key = rows.withColumns({"expected": expected_copies, "order": sort_key})
    running_totals = with_running_totals(
        with_sort_key, ["source"], "order", ["expected"]
    )
    interval_start = col("expected_below") + pmod(
        xxhash64(lit(seed), "source"), lit(FIXED_POINT_SCALE)
    )
    return running_totals.withColumn(
        "copies",
        floor(
            (interval_start % FIXED_POINT_SCALE + col("expected")) / FIXED_POINT_SCALE
        ),
    )
