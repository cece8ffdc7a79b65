"""Test the generic operators against brute-force implementations, on random rows with nulls, ties and a hot key."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, spark_partition_id

from lendloom.operators import checks, components, evaluation, timelines
from lendloom.operators.cumulative import with_running_totals
from lendloom.operators.joins import broadcast_if_small, lookup_join, bloom_prefilter
from lendloom.operators.lineage import materialise, materialise_only_result
from lendloom.operators.ranking import max_per_key_with_ties, top_n_per_key
from lendloom.operators.reshape import (
    collapse_duplicates,
    fill_missing_dates,
    sort_and_expand,
)
from lendloom.operators.statistics import compute_correlation_matrix
from lendloom.session import BROADCAST_SETTINGS
from tests.compare import assert_same_rows
from tests.tables import make_df, values

NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
NO_BROADCAST = dict.fromkeys(BROADCAST_SETTINGS, "-1")
SKEWED_KEYS = ["hot"] * 5 + [*"abcdefghi", None]


@pytest.fixture
def dice():
    return random.Random(7)


def final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_lookup_join_enables_aqe_skew_join_against_aggregated_table(spark, configure):
    configure(NO_BROADCAST)
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = spark.range(90_000).groupBy((col("id") % 45_000).alias("key")).count()
    aggs = [count("*"), F.sum("count"), F.max("payload")]
    lookup_join_df = lookup_join(df, lookup_df, ["key"]).agg(*aggs)
    plain_join_df = df.join(lookup_df, "key", "left").agg(*aggs)
    assert "skew=true" in final_plan(lookup_join_df)
    assert "skew=true" not in final_plan(plain_join_df)
    assert lookup_join_df.collect() == plain_join_df.collect()


def test_lookup_join_is_null_safe_only_when_requested(spark):
    df = make_df(spark, "key string", [("a",), (None,)])
    lookup_df = make_df(spark, "key string, x int", [("a", 1), (None, 2)])
    assert values(lookup_join(df, lookup_df, ["key"])) == [(None, None), ("a", 1)]
    assert values(lookup_join(df, lookup_df, ["key"], match_nulls=True)) == [
        (None, 2),
        ("a", 1),
    ]


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (100, False)])
def test_broadcast_if_small_respects_size_limit(spark, configure, limit, is_broadcast):
    configure(NO_BROADCAST)
    joined_df = spark.range(1000).join(
        broadcast_if_small(spark.range(100), limit), "id"
    )
    assert ("BroadcastHashJoin" in final_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 100


def test_top_n_per_key_applies_limit_before_shuffle(spark):
    top_df = top_n_per_key(
        spark.range(0, 1000, 1, 4).selectExpr("id % 2 AS key", "id"),
        ["key"],
        [desc("id")],
        2,
    )
    assert values(top_df) == [(0, 996, 2), (0, 998, 1), (1, 997, 2), (1, 999, 1)]
    assert "row_number(), 2, Partial" in final_plan(top_df)


def test_max_per_key_keeps_all_ties(spark, dice):
    rows = [
        (dice.choice(SKEWED_KEYS), dice.choice([None, 1, 2]), dice.choice([None, 1]), i)
        for i in range(60)
    ]
    rows += [("unranked", None, None, 60), ("unranked", None, None, 61)]

    def sort_key(row):
        return [value or 0 for value in row[1:3]]

    expected = [
        r
        for r in rows
        if r[0]
        and sort_key(r) == max(sort_key(other) for other in rows if other[0] == r[0])
    ]
    result = max_per_key_with_ties(
        make_df(spark, "key string, a int, b int, at int", rows), ["key"], ["a", "b"]
    )
    assert_same_rows(result.collect(), expected)


def test_as_of_join(spark, dice):
    def random_date():
        return dice.choice(
            [None, *[date(2025, 1, 1) + timedelta(days=n) for n in range(20)]]
        )

    rows = [(dice.choice([*SKEWED_KEYS, "absent"]), random_date()) for _ in range(200)]
    history = [
        (dice.choice(SKEWED_KEYS), random_date(), dice.randrange(100))
        for _ in range(80)
    ]

    def get_latest_value(key, as_of):
        candidates = [
            (d, x)
            for k, d, x in history
            if key and as_of and d and k == key and d <= as_of
        ]
        return max(candidates)[1] if candidates else None

    result = timelines.as_of_join(
        make_df(spark, "key string, day date", rows),
        make_df(spark, "key string, day date, x int", history),
        ["key"],
        "day",
        {"x": F.max("x")},
    )
    assert_same_rows(
        result.collect(),
        [(key, as_of, get_latest_value(key, as_of)) for key, as_of in rows],
    )


def test_month_join_prefers_earlier_over_same_month_and_ignores_later(spark):
    df = make_df(
        spark,
        "key string, month date",
        [(key, "2025-03-01") for key in ("earlier", "same", "later")],
    )
    history = [
        ("earlier", "2024-12-01", 1),
        ("earlier", "2025-01-01", 3),
        ("earlier", "2025-01-01", 2),
        ("earlier", "2025-03-01", 0),
        ("same", "2025-03-01", 4),
        ("later", "2025-04-01", 5),
    ]
    result = timelines.join_earlier_or_same_month(
        df, make_df(spark, "key string, month date, x int", history), ["key"], ["x"]
    )
    assert values(result, "key", "x", "match_tier") == [
        ("earlier", 2, 1),
        ("same", 4, 2),
    ]


def test_join_nearby_months_coalesces_each_column_independently(spark):
    df = make_df(
        spark, "key string, month date", [("a", "2025-03-01"), ("b", "2025-03-01")]
    )
    history = [
        ("a", "2025-02-01", 1, None),
        ("a", "2025-04-01", 2, 3),
        ("b", "2025-05-01", 4, 5),
    ]
    result = timelines.join_nearby_months(
        df,
        make_df(spark, "key string, month date, x int, y int", history),
        ["key"],
        [0, -1, 1],
        ["x"],
    )
    assert values(result, "key", "x", "y", "matched_offset") == [
        ("a", 1, 3, -1),
        ("b", None, None, None),
    ]


def test_running_totals_accumulate_across_range_partitions(spark, configure, dice):
    configure(NO_COALESCE)
    rows = [
        (dice.choice(["hot", "hot", "hot", "cold", None]), pos, dice.randrange(5))
        for pos in range(600)
    ]
    expected = [
        (
            g,
            pos,
            n,
            sum(m for h, other_pos, m in rows if h == g and other_pos < pos),
            sum(m for h, _, m in rows if h == g),
        )
        for g, pos, n in rows
    ]
    result = with_running_totals(
        make_df(spark, "g string, at int, n bigint", rows), ["g"], "at", ["n"]
    )
    assert_same_rows(result.collect(), expected)


def test_connected_components_match_union_find(spark, dice):
    edges = [(dice.randrange(400), dice.randrange(400)) for _ in range(220)]
    edges += [(999, leaf) for leaf in range(500, 700)] + [(800, 800)]
    component_by_node = {node: {node} for a, b in edges if a != b for node in (a, b)}
    for a, b in edges:
        if a != b:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    result = components.connected_components(
        make_df(spark, "node int, other int", edges)
    )
    assert_same_rows(
        result.collect(),
        [
            (node, min(members), len(members))
            for node, members in component_by_node.items()
        ],
    )


def test_connected_components_converge_in_few_iterations_on_long_chain(
    spark, monkeypatch
):
    calls, original = [], components._choose_merges
    monkeypatch.setattr(
        components,
        "_choose_merges",
        lambda edges, seed: calls.append(seed) or original(edges, seed),
    )
    result = components.connected_components(
        make_df(spark, "node int, other int", pairwise(range(2000)))
    )
    assert Counter(values(result, "component", "size")) == {(0, 2000): 2000}
    assert len(calls) < 20


def test_materialise_keeps_size_estimates_bounded_in_iterative_joins(spark):
    df = spark.range(100)
    for _ in range(4):
        df = materialise(df.join(df, "id").join(df, "id"))
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000


def test_sort_and_expand_distributes_duplicate_rows_across_partitions(spark, configure):
    configure(NO_COALESCE)
    rows = [("b", None)] * 1005 + [("a", 2), ("c", 1), ("a", 1), (None, 9)]
    sorted_df = sort_and_expand(
        collapse_duplicates(make_df(spark, "key string, x int", rows)),
        ["key", "x"],
        copies_per_chunk=10,
    )
    result = sorted_df.withColumn("task", spark_partition_id()).collect()
    assert [row[:2] for row in result] == [
        (None, 9),
        ("a", 1),
        ("a", 2),
        *[("b", None)] * 1005,
        ("c", 1),
    ]
    assert max(Counter(row.task for row in result).values()) < 300


def test_fill_missing_dates(spark):
    result = fill_missing_dates(
        make_df(spark, "day date, n int", [("2024-02-28", 1), ("2024-03-01", 2)]), "day"
    )
    assert values(result) == [
        (date(2024, 2, 28), 1),
        (date(2024, 2, 29), None),
        (date(2024, 3, 1), 2),
    ]


def test_auc_and_ks_match_brute_force(spark, configure, dice):
    configure(NO_COALESCE)
    noisy_rows = [
        ("noisy", round(dice.random() + label / 4, 1), label)
        for label in dice.choices([0, 1], k=300)
    ]
    edge_cases = [
        ("perfect", 0.1, 0),
        ("perfect", 0.9, 1),
        ("reversed", 0.9, 0),
        ("reversed", 0.1, 1),
    ]
    edge_cases += [(None, 0.5, 0), (None, 0.5, 1), ("one label", 0.5, 1)]
    df = make_df(spark, "g string, score double, label int", noisy_rows + edge_cases)
    result = {
        row.g: (row.auc, row.ks)
        for row in evaluation.compute_discrimination_metrics(
            df, ["g"], "score", "label"
        ).collect()
    }

    positives, negatives = (
        [score for _, score, label in noisy_rows if label == target]
        for target in (1, 0)
    )
    auc = (
        sum((a > b) + (a == b) / 2 for a in positives for b in negatives)
        / len(positives)
        / len(negatives)
    )
    ks = max(
        abs(
            sum(a <= t for a in positives) / len(positives)
            - sum(b <= t for b in negatives) / len(negatives)
        )
        for t in positives + negatives
    )
    assert result.pop("noisy") == pytest.approx((auc, ks))
    assert result == {
        "perfect": (1, 1),
        "reversed": (0, 1),
        None: (0.5, 0),
        "one label": (None, None),
    }


def test_tied_scores_fall_in_same_decile(spark):
    df = make_df(
        spark,
        "score double, label int",
        [(0.1, 0)] * 6 + [(0.1, 1), (0.5, 0), (0.5, 1), (0.9, 1)],
    )
    result = evaluation.compute_decile_lift(
        df.withColumn("g", lit("all")), ["g"], "score", "label"
    )
    assert values(result, "decile", "scored", "captured") == [
        (0, 7, 1),
        (7, 2, 2 / 3),
        (9, 1, 1 / 3),
    ]


def test_weight_of_evidence_matches_hand_computed_values(spark):
    rows = [("a", 1)] * 3 + [("a", 0)] + [("b", 1)] + [("b", 0)] * 3 + [(None, 0)] * 4
    df = make_df(spark, "make string, label int", rows).withColumn("g", lit("all"))
    result = values(
        evaluation.compute_weight_of_evidence(df, ["g"], [], ["make"], "label"),
        "bin",
        "woe",
        "iv",
    )
    iv = (3 / 4 - 1 / 8) * math.log(6) + (1 / 4 - 3 / 8) * math.log(2 / 3)
    assert_same_rows(
        result, [(None, None, iv), ("a", math.log(6), iv), ("b", math.log(2 / 3), iv)]
    )


def test_correlation_uses_pairwise_complete_rows(spark):
    df = make_df(
        spark,
        "a int, b int, flat double",
        [(1, 6, 0.1), (2, 4, 0.1), (3, 2, 0.1), (100, None, 0.1)],
    )
    result = {
        row[:2]: row[2:]
        for row in compute_correlation_matrix(df, ["a", "b", "flat"]).collect()
    }
    assert len(result) == 9
    assert result["a", "b"] == result["b", "a"] == (3, pytest.approx(-1))
    assert result["a", "flat"] == result["flat", "flat"] == (4, None)


def test_data_quality_checks_raise_on_invalid_data(spark):
    df = make_df(spark, "key int", [(1,), (1,), (None,)])
    checks.require_unique(df.distinct(), ["key"])
    with pytest.raises(checks.DataQualityError, match="More than one row per key"):
        checks.require_unique(df, ["key"])
    row_counter = checks.RowCounter(df)
    row_counter.rows.write.format("noop").mode("append").save()
    with pytest.raises(checks.DataQualityError, match="3 rows instead of 2"):
        row_counter.require(2, "The join")
    with pytest.raises(SparkRuntimeException, match="Key missing"):
        checks.require_all_rows(df, col("key") > 0, "Key missing").collect()


@pytest.mark.parametrize(("words", "most_strays"), [(125, 0.04), (1, 1)])
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spark, words, most_strays
):
    filtered_ids = values(
        bloom_prefilter(spark.range(21_000), "id", spark.range(1000), words), "id"
    )
    assert filtered_ids[:1000] == list(range(1000))
    assert len(filtered_ids) - 1000 <= most_strays * 20_000


def test_materialise_only_result_deletes_only_intermediate_tables(spark):
    tables = [materialise(spark.range(3))]

    def build():
        tables.append(materialise(tables[0].filter("id > 0")))
        return tables[1]

    tables.append(materialise_only_result(build))
    assert [
        Path(urlparse(table.inputFiles()[0]).path).exists() for table in tables
    ] == [True, False, True]
    assert values(tables[2], "id") == [1, 2]
