"""Consolidate the modelling team's score feeds into one typed score table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, lit, size, struct, when

from lendloom.functions import evaluate_once
from lendloom.functions.labels import first_match
from lendloom.functions.text import parse_date
from lendloom.plans.offers.rules import CARRY_OVER, NEW

BINS = range(10)


@dataclass(frozen=True)
class ScoreFeed:
    """Score feed configuration. Development feeds list their allowed splits; production feeds have none."""

    name: str
    source: str
    model_iteration: str
    splits: tuple[str, ...] = ()

    def tags(self) -> Column:
        """Return a struct of source, model iteration and split for rows matching this feed, otherwise null."""
        matches_feed = col("feed") == self.name
        split = lit("production")
        if self.splits:
            split = col("split_tagging")
            matches_feed &= split.isin(*self.splits)
        tags = {
            "source": self.source,
            "model_iteration": self.model_iteration,
            "split_tagging": split,
        }
        return when(
            matches_feed,
            struct(*[lit(value).alias(name) for name, value in tags.items()]),
        )


FEEDS = (
    ScoreFeed("new_dev", NEW, "iter5", ("train", "test")),
    ScoreFeed("new_oot", NEW, "iter5", ("oot",)),
    ScoreFeed("new_sept", NEW, "iter7_sept"),
    ScoreFeed("new_oct", NEW, "iter7_oct"),
    ScoreFeed("new_nov", NEW, "iter7_nov"),
    ScoreFeed("carry_dev", CARRY_OVER, "iter6", ("train", "test")),
    ScoreFeed("carry_oot", CARRY_OVER, "iter6", ("oot",)),
    ScoreFeed("carry_sept", CARRY_OVER, "iter8_sept"),
    ScoreFeed("carry_oct", CARRY_OVER, "iter8_oct"),
    ScoreFeed("carry_nov", CARRY_OVER, "iter8_nov"),
)


def delivered_bin() -> Column:
    """Cast the feed's float bin to an integer, returning null unless it is a whole number in range."""
    raw_bin = col("scores_bin")
    return when(
        raw_bin.between(BINS[0], BINS[-1]) & (raw_bin % 1 == 0), raw_bin.try_cast("int")
    )


def filter_by_feeds(raw_scores: DataFrame, feeds: Sequence[ScoreFeed]) -> DataFrame:
    return raw_scores.filter(col("feed").isin([feed.name for feed in feeds]))


def _parse_primary_key(raw_scores: DataFrame) -> DataFrame:
    """Split the pipe-delimited ``primary_key`` into ``customer_id``, ``appid`` and ``period``."""
    return (
        raw_scores.withColumn("pieces", evaluate_once(F.split("primary_key", r"\|", 4)))
        .withColumn("period", evaluate_once(parse_date(get("pieces", 2))))
        .withColumns({"customer_id": get("pieces", 0), "appid": get("pieces", 1)})
    )


def unified_scores(
    raw_scores: DataFrame, feeds: Sequence[ScoreFeed] = FEEDS
) -> DataFrame:
    """Return one typed row per feed row with a valid key. Duplicates are kept so validation can detect them."""
    feed_rows = filter_by_feeds(raw_scores, feeds)
    tagged = feed_rows.withColumn(
        "tags", evaluate_once(coalesce(*[feed.tags() for feed in feeds]))
    )
    return (
        _parse_primary_key(tagged.filter(col("tags").isNotNull()))
        .filter((col("customer_id") != "") & col("period").isNotNull())
        .select(
            "customer_id",
            "appid",
            "period",
            "tags.*",
            "flag_takeup",
            col("scores").alias("propensity_score"),
            delivered_bin().alias("propensity_score_bin"),
        )
    )


def get_rejected_scores(raw_scores: DataFrame) -> DataFrame:
    """Return rows with an invalid key, regardless of feed or split, with the rejection ``reason``."""
    reasons = {
        "no key": col("primary_key").isNull(),
        "too few pieces": size("pieces") < 3,
        "no customer": col("customer_id") == "",
        "unreadable period": col("period").isNull(),
    }
    checked = _parse_primary_key(raw_scores).select(
        *raw_scores.columns, first_match(reasons).alias("reason")
    )
    return checked.filter(col("reason").isNotNull())
