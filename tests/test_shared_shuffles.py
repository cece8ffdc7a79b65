"""Tests that customer lookup joins reuse one shuffle of the offers, match on all join keys and handle skew."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from lendloom.operators.joins import lookup_join
from lendloom.plans.scores.attachment import with_propensity
from lendloom.plans.takeup.disbursements import with_disbursement
from tests.probes import physical_plan
from tests.tables import make_df, values

OFFERS_SCHEMA = "customer_id string, source string, business_date date, key_date date"
SCORES_SCHEMA = """customer_id string, source string, period date,
    propensity_score double, propensity_score_bin int, model_iteration string"""
DISBURSEMENTS_SCHEMA = """customer_id string, deal_type string, facility_start_date date,
    plafond decimal(18,2), plafond_facility decimal(18,2)"""


@pytest.fixture(autouse=True)
def nothing_is_broadcast(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )


def build_offer_outcomes(spark, offers_df):
    scores = [
        ("a", "new", "2025-03-31", 0.3, 3, "i"),
        ("a", "new", "2025-04-30", 0.4, 4, "i"),
    ]
    scores += [
        ("a", "carry over", "2025-03-31", 0.9, 9, "i"),
        ("a", None, "2025-03-31", 0.1, 1, "i"),
    ]
    disbursements = [
        ("a", "DL08", "2025-03-20", 5, 10),
        ("a", "DL08", "2025-04-02", 6, 10),
        (None, "DL08", "2025-03-20", 7, 9),
    ]
    return with_disbursement(
        with_propensity(offers_df, make_df(spark, SCORES_SCHEMA, scores)),
        make_df(spark, DISBURSEMENTS_SCHEMA, disbursements),
    )


def test_score_and_disbursement_joins_shuffle_offers_once(spark):
    offers_df = make_df(
        spark, OFFERS_SCHEMA, [("a", "new", "2025-03-31", "2025-03-01")] * 2
    )
    plan = physical_plan(build_offer_outcomes(spark, offers_df))
    assert len(re.findall(r"\) Exchange\nInput .*key_date", plan)) == 1


def test_joins_match_on_source_and_month_but_not_on_null_keys(spark):
    expected_rows = [
        ("a", "new", "2025-03-31", "2025-03-01", 3, 5),
        ("a", "new", "2025-03-31", "2025-03-01", 3, 5),
        ("a", "new", "2025-04-30", "2025-03-25", 4, None),
        ("a", "carry over", "2025-04-30", "2025-04-01", None, 6),
        ("a", None, "2025-03-31", None, None, None),
        ("a", "new", None, "2025-02-01", None, None),
        ("", "new", "2025-03-31", "2025-03-01", None, None),
        (None, "new", "2025-03-31", "2025-03-01", None, None),
    ]
    result_df = build_offer_outcomes(
        spark, make_df(spark, OFFERS_SCHEMA, [row[:4] for row in expected_rows])
    )
    expected_df = make_df(
        spark,
        f"{OFFERS_SCHEMA}, propensity_score_bin int, plafond decimal(18,2)",
        expected_rows,
    )
    assert values(result_df, *expected_df.columns) == values(expected_df)


def test_skew_join_applies_to_each_lookup_sharing_a_shuffle(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) key", "id % 2 side", "md5(string(id)) x"
    )
    for name in ("first", "second"):
        lookup_df = (
            spark.range(90_000)
            .groupBy(col("id").alias("key"), (col("id") % 2).alias("side"))
            .count()
        )
        skewed_df = lookup_join(
            skewed_df,
            lookup_df.withColumnRenamed("count", name),
            ["key", "side"],
            shuffle_by=["key"],
        )
    totals_df = skewed_df.agg(count("*"), F.sum("first"), F.sum("second"), F.max("x"))
    assert totals_df.collect()[0][:3] == (90_000, 75_000, 75_000)
    assert physical_plan(totals_df, "simple").count("SortMergeJoin(skew=true)") == 2
