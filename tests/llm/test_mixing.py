import math
import random
from collections import Counter
from fractions import Fraction
from itertools import cycle, groupby

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from lendloom.llm import mixing
from lendloom.llm.mixing import apply_mix_plan, plan_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_multiset,
    random_text,
    with_clashing_columns,
    words,
)
from tests.tables import make_df


def make_docs_with_source(spark, rows):
    return with_clashing_columns(
        make_df(spark, "doc_id long, text string, source string", rows)
    )


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped = {}
    while uncapped := {
        source: weight
        for source, weight in weights.items()
        if weight and source not in capped
    }:
        share = (budget * sum(sizes.values()) - sum(capped.values())) / sum(
            uncapped.values()
        )
        over_cap = {
            source
            for source, weight in uncapped.items()
            if weight * share > max_epochs * sizes[source]
        }
        if not over_cap:
            return {
                source: weight * share for source, weight in weights.items()
            } | capped
        capped |= {source: max_epochs * sizes[source] for source in over_cap}
    return dict.fromkeys(weights, 0) | capped


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    sources = rng.choices(
        ["web", "Web", "books", "é", "😀", "￮", None], [30, 3, 9, 1, 12, 8, 5], k=600
    )
    rows = [
        (doc_id, random_text(rng, rng.randint(1, 60)), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(None, text, "books") for text in EDGE_CASE_TEXTS]
    return [
        *rows,
        (700, None, "wordless"),
        (701, "w " * 100_000, "tome"),
        *[(702, "a repeated row", "Web")] * 200,
    ]


@pytest.mark.parametrize(
    ("weights", "budget", "max_epochs"),
    [((5, 2, 1), 1.5, 2), ((1, 3), 0.1, 1), ({"web": 1, None: 4, "absent": 9}, 3, 2.5)],
)
def test_sources_meet_redistributed_targets(spark, rows, weights, budget, max_epochs):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    sources = [*sorted(sizes.keys() - {None}), None]
    source_weights = dict(
        zip(
            sources,
            (
                [weights.get(name, 0) for name in sources]
                if "web" in weights
                else cycle(weights)
            ),
        )
    )
    targets = reference_targets(sizes, source_weights, budget, max_epochs)

    plan = plan_mix(
        make_docs_with_source(spark, rows), weights, budget, max_epochs
    ).collect()
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(words(row[1]))) for row in rows
    )
    for source, target in targets.items():
        source_rows, rate = [row for row in plan if row.source == source], target / max(
            sizes[source], 1
        )
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 1
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_plan_depends_on_seed_but_not_on_partitioning(spark, rows, configure):
    docs = make_docs_with_source(spark, rows)
    baseline = row_multiset(plan_mix(docs, [1], 0.05), "doc_id", "size", "copies")
    assert (
        row_multiset(plan_mix(docs, [1], 0.05, seed=1), "doc_id", "size", "copies")
        != baseline
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert (
        row_multiset(
            plan_mix(docs.repartition(7), [1], 0.05), "doc_id", "size", "copies"
        )
        == baseline
    )


def test_apply_mix_plan_preserves_columns_and_emits_planned_copies(
    spark, rows, monkeypatch
):
    monkeypatch.setattr(mixing, "COPIES_PER_CHUNK", 64)
    docs = make_docs_with_source(spark, rows)
    plan = plan_mix(docs, (5, 2, 1), 0.2, 2)
    planned_copies = Counter()
    for row in plan.collect():
        planned_copies[row.doc_id, row.source] += row.copies
    mixed = apply_mix_plan(docs, plan)
    assert mixed.columns == docs.columns
    assert row_multiset(mixed, "doc_id", "source") == +planned_copies


def test_empty_input(spark):
    docs = make_docs_with_source(spark, [])
    assert apply_mix_plan(docs, plan_mix(docs, [1])).isEmpty()


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="negative"):
        plan_mix(make_docs_with_source(spark, []), {"web": -1})


def test_copy_counts_match_systematic_sampling(spark, rows):
    plan = plan_mix(make_docs_with_source(spark, rows[:600]), (5, 2, 1), 1.5, 2, seed=3)
    offset = pmod(xxhash64(lit(3), "source"), lit(mixing.FIXED_POINT_SCALE))
    sorted_plan = plan.withColumn("offset", offset).orderBy(
        "source", "size", xxhash64(lit(3), "doc_id", "content_hash")
    )
    for _, source_rows in groupby(sorted_plan.collect(), lambda row: row.source):
        running_sum = None
        for row in source_rows:
            previous_sum = (
                Fraction(row.offset, mixing.FIXED_POINT_SCALE)
                if running_sum is None
                else running_sum
            )
            running_sum = previous_sum + Fraction(row.target) / row.source_size
            assert row.copies == math.floor(running_sum) - math.floor(previous_sum)
