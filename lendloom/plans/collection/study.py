"""Build the collection study's population and feature tables from a warehouse."""

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lendloom.operators.joins import bloom_prefilter
from lendloom.operators.lineage import materialise
from lendloom.plans.collection import effort, mart
from lendloom.plans.collection.mart import LOAN_KEY
from lendloom.plans.collection.population import (
    POPULATION_COLUMNS,
    STUDY_PERIOD,
    Period,
    build_study_population,
    with_origination_scores,
    with_partner,
)
from lendloom.plans.marts import Marts

FEATURE_MART = "collection_feature_mart"


class CollectionStudy:
    """Builds the study's feature tables. Each extends the previous one, so a report reads only the logs it needs.

    If ``marts`` contains an up-to-date feature mart for the same period, the tables are read from it instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        period: Period = STUDY_PERIOD,
        marts: str | None = None,
        output: str | None = None,
    ):
        self._tables = Marts(spark, data_dir, marts, output=output)
        self.warehouse = self._tables.warehouse
        self.period = period

    @cached_property
    def population(self) -> DataFrame:
        """The study loans, computed once because they both filter each log and are joined to its aggregates."""
        loans = self._stored_or(
            lambda: materialise(
                build_study_population(self.warehouse.loans, self.period)
            )
        )
        return loans.select(POPULATION_COLUMNS)

    @property
    def bad_loans(self) -> DataFrame:
        """The loans that were more than three days past due at some point in their first month."""
        return self.population.filter(col("flag_bad_customer") == 1)

    def call_log(self, loans: DataFrame) -> DataFrame:
        """Bloom-filter the raw call log to ``loans`` before any shuffle. A few false positives may remain."""
        return bloom_prefilter(self.warehouse.calls, "card_no", loans.select(LOAN_KEY))

    def reported_calls(self, loans: DataFrame) -> DataFrame:
        """Return the prefiltered calls by report date.

        Dates before the study period are not read, because no contact window starts that early.
        """
        return effort.reported_calls(
            self.call_log(loans).filter(col("business_date") >= self.period[0])
        )

    def calls(self, *, detailed: bool = False) -> DataFrame:
        return mart.aggregate_first_month_calls(
            self.population, self.call_log(self.population), detailed=detailed
        )

    def call_features(self) -> DataFrame:
        """Return the population with call totals and call timing features."""
        return self._stored_or(
            lambda: mart.with_call_features(self.population, self.calls())
        )

    def contact_features(self) -> DataFrame:
        """Return the call features plus notification counts."""
        return self._stored_or(
            lambda: self._with_contacts(self.population, self.calls())
        )

    def model_features(self) -> DataFrame:
        """Return the contact features plus origination risk scores."""
        return self._stored_or(
            lambda: self._with_contacts(self._scored(), self.calls())
        )

    def feature_mart(self) -> DataFrame:
        """Return the model features plus the partner and segment counters, scanning the call log only once."""
        calls = materialise(self.calls(detailed=True))
        loans = self._with_contacts(
            with_partner(self._scored(), self.warehouse.customers), calls
        )
        return loans.join(
            mart.pivot_segment_counters(
                mart.build_segment_counters(self.population, calls)
            ),
            LOAN_KEY,
        )

    def store_feature_mart(self) -> DataFrame:
        return self._tables.publish(
            FEATURE_MART, self.feature_mart(), {"period": self.period}
        )

    def _stored_or(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        return self._tables.stored_or(FEATURE_MART, build_fn, period=self.period)

    def _scored(self) -> DataFrame:
        return with_origination_scores(self.population, self.warehouse.risk_scores)

    def _with_contacts(self, loans: DataFrame, calls: DataFrame) -> DataFrame:
        push_counts = mart.build_notification_counters(
            self.population, self.warehouse.notifications
        )
        return mart.with_call_features(loans, calls).join(push_counts, LOAN_KEY)
