"""Tests that merging stored bitmaps and sketches matches a full recomputation for any grain or range."""

import random
import re
from collections import defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit

from lendloom.defaults import AS_OF_DATE
from lendloom.operators import bitmaps
from lendloom.operators.bitmaps import BLOCK_COLUMN, BitmapCube
from lendloom.operators.sketches import merge_quantile_sketches, build_quantile_sketches
from lendloom.plans.scores import ranges
from lendloom.plans.scores.consolidation import unified_scores
from lendloom.plans.scores.jobs import score_range_quantiles
from lendloom.plans.takeup import cube, customer_cube
from lendloom.plans.takeup.jobs import (
    CUSTOMER_CUBE,
    OUTCOMES,
    takeup_any_grain_rollup,
    takeup_dashboard_refresh,
)
from lendloom.sources.warehouse import Warehouse
from tests.compare import assert_matches_statement, assert_same_rows, connect
from tests.probes import last_written_dates, physical_plan, stop, count_writes
from tests.tables import append_to_warehouse, make_df, values

BITMAP_CUBE = BitmapCube(["a", "b", "c"], sets=["everyone", "buyers"], sums=["spent"])


def build_cube_cells(df):
    measures = {
        "everyone": lit(True),
        "buyers": col("amount") > 0,
        "spent": col("amount"),
    }
    return BITMAP_CUBE.build(df, "member", measures)


def test_every_grain_matches_brute_force_distinct_counts(spark):
    rng = random.Random(7)
    members = [None, "", "007", "7", "07", *map(str, range(10, 60))]
    rows = [
        (*rng.choices([None, "", "x"], k=3), rng.choice(members), rng.choice([0, 0, 5]))
        for _ in range(400)
    ]
    groups = defaultdict(lambda: (set(), set(), []))
    for *cell, member, amount in rows:
        for grain in (
            subset for size in range(4) for subset in combinations("abc", size)
        ):
            key = (
                ",".join(grain) or "all",
                *[value if name in grain else None for name, value in zip("abc", cell)],
            )
            everyone, buyers, amounts = groups[key]
            everyone.update({member} - {None})
            buyers.update({member} - {None} if amount else ())
            amounts.append(amount)
    cells = build_cube_cells(
        make_df(
            spark, "a string, b string, c string, member string, amount int", rows
        ).repartition(3)
    )
    expected = [
        (*key, len(everyone), len(buyers), sum(amounts))
        for key, (everyone, buyers, amounts) in groups.items()
    ]
    assert_same_rows(BITMAP_CUBE.at_every_grain(cells).collect(), expected)


def test_large_cells_span_blocks_and_bitmaps_are_shuffled_once(spark, store):
    df = spark.range(300_000).selectExpr(
        "id % 3 AS a",
        "id % 2 AS b",
        "0 AS c",
        "string(id % 100000) AS member",
        "if(id % 10 = 0, 1, 0) AS amount",
    )
    cells = store.publish("cells", build_cube_cells(df))
    assert cells.select(BLOCK_COLUMN).distinct().count() >= 4
    assert values(BITMAP_CUBE.at_grain(cells, ["b"])) == [
        (0, 50_000, 10_000, 30_000),
        (1, 50_000, 0, 0),
    ]
    all_grains = BITMAP_CUBE.at_every_grain(cells)
    assert (
        len(
            re.findall(
                rf"Exchange hashpartitioning\(.*{BLOCK_COLUMN}",
                physical_plan(all_grains, "simple"),
            )
        )
        == 1
    )
    assert values(all_grains.filter("grain = 'all'"), "everyone", "buyers") == [
        (100_000, 10_000)
    ]


def test_members_are_indexed_without_a_join_using_one_task_per_block(
    spark, monkeypatch
):
    monkeypatch.setattr(bitmaps, "MEMBERS_PER_TASK", 100)
    df = spark.range(6000).selectExpr(
        "id % 7 AS a",
        "nullif(id % 3, 0) AS b",
        "0 AS c",
        "string(nullif(id % 400, 0)) AS member",
        "1 AS amount",
    )
    cells = build_cube_cells(df.union(df))
    assert "Join" not in physical_plan(cells, "simple")
    assert (
        cells.filter(col(BLOCK_COLUMN).isNotNull())
        .select(BLOCK_COLUMN)
        .distinct()
        .count()
        == 4
    )
    assert values(BITMAP_CUBE.at_grain(cells, ["c"])) == [(0, 399, 399, 12_000)]
    assert values(
        BITMAP_CUBE.at_grain(cells.filter(col(BLOCK_COLUMN).isNull()), ["c"])
    ) == [(0, 0, 0, 30)]


def test_rollup_reads_only_the_stored_cube(
    spark, awkward_dir, output, store, monkeypatch
):
    takeup_dashboard_refresh(spark, awkward_dir, output=output)
    monkeypatch.setattr(Warehouse, "table", stop)
    for _ in range(2):
        rollup = takeup_any_grain_rollup(spark, awkward_dir, output=output)
    assert count_writes(store, CUSTOMER_CUBE) == 1
    assert all(f"/{CUSTOMER_CUBE}/" in file for file in rollup.inputFiles())
    assert_matches_statement(
        rollup.columns,
        rollup.collect(),
        "takeup_any_grain_rollup",
        connect(awkward_dir),
    )

    outcomes = cube.filter_completed_months(store.read(OUTCOMES), AS_OF_DATE)
    month_filter = "offer_month IN ('2025-04', '2025-05')"
    sliced = customer_cube.takeup_at_grain(
        store.read(CUSTOMER_CUBE).filter(month_filter), ["product_code"]
    )
    assert (
        values(sliced)
        == values(
            cube.aggregate_takeup(outcomes.filter(month_filter), ["product_code"])
        )
        != []
    )
    by_source = takeup_any_grain_rollup(
        spark, awkward_dir, output=output, grain=["source"]
    )
    assert values(by_source) == values(cube.aggregate_takeup(outcomes, ["source"]))


def test_empty_offers_and_scores_produce_no_rows(spark, raw):
    assert takeup_any_grain_rollup(spark, append_to_warehouse(raw)).isEmpty()
    assert score_range_quantiles(spark, raw).isEmpty()


def assert_within_rank_error(scores: list[float], summary: tuple) -> None:
    sorted_scores = np.sort(scores)
    count, min_score, *quartiles, max_score = summary
    assert (count, min_score, max_score) == (
        len(sorted_scores),
        sorted_scores[0],
        sorted_scores[-1],
    )
    for quantile, value in zip((0.25, 0.5, 0.75), quartiles, strict=True):
        min_rank = np.searchsorted(sorted_scores, value) + 1
        max_rank = np.searchsorted(sorted_scores, value, "right")
        assert (
            min_rank <= max_rank
            and min_rank - 0.01 * count - 1
            <= quantile * count
            <= max_rank + 0.01 * count + 1
        )


def test_merging_sketches_of_different_distributions_stays_within_rank_error(spark):
    df = spark.range(0, 400_000, numPartitions=5).selectExpr(
        "id % 40 AS part", "pow(id, 1 + id % 40 / 40) AS value"
    )
    sketches = build_quantile_sketches(df, ["part"], "value").withColumn(
        "whole", lit(1)
    )
    assert max(values(sketches.select(length("sketch").alias("size")), "size")) < 30_000
    (merged,) = merge_quantile_sketches(sketches, ["whole"], ranges.QUARTILES).collect()
    assert_within_rank_error(df.toArrow()["value"].to_pylist(), merged[1:])


def test_quantiles_for_every_month_range_are_within_rank_error(spark, large_dir):
    scores = unified_scores(Warehouse(spark, large_dir).score_feeds).dropna(
        subset="propensity_score"
    )
    rows = [
        (f"{row.period:%Y-%m}", row.source, row.propensity_score)
        for row in scores.collect()
    ]
    months = [f"2025-{month:02d}" for month in range(1, 12)]
    expected = defaultdict(list)
    for month, source, score in rows:
        for bounds in (
            (start, end) for start in months for end in months if start <= month <= end
        ):
            expected[*bounds, source].append(score)
    actual = {
        row[:3]: row[3:] for row in score_range_quantiles(spark, large_dir).collect()
    }
    assert actual.keys() == expected.keys()
    for key, summary in actual.items():
        assert_within_rank_error(expected[key], summary)


@pytest.mark.parametrize("unusable", [None, float("nan")])
def test_new_batch_overwrites_only_the_sketch_for_its_month(
    spark, raw, output, store, unusable
):
    def score_rows(day: str, *scores) -> list[dict]:
        return [
            {"feed": "new_sept", "primary_key": f"01|A|{day}", "scores": score}
            for score in scores
        ]

    initial_rows = (
        score_rows("2025-01-31", 0.1, 0.2)
        + score_rows("2025-02-01", 0.3)
        + score_rows("2025-03-31", 9.0, unusable)
    )
    score_range_quantiles(
        spark, append_to_warehouse(raw, propensity_feeds=initial_rows), output=output
    )
    score_range_quantiles(
        spark,
        append_to_warehouse(
            raw, propensity_feeds=score_rows("2025-02-28", 0.4, unusable)
        ),
        output=output,
    )
    assert last_written_dates(store, ranges.SKETCHES) == ["2025-02-01"]
    actual = ranges.quartiles_between(
        store.read(ranges.SKETCHES), date(2025, 1, 15), date(2025, 2, 1)
    )
    assert values(actual) == [("new", 4, 0.1, 0.1, 0.2, 0.3, 0.4)]
