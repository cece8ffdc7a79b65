"""Collection study jobs. ``period`` is the range of facility start dates included in the study."""

from pyspark.sql import DataFrame, SparkSession

from lendloom.operators.lineage import materialise
from lendloom.operators.statistics import compute_correlation_matrix, describe_columns
from lendloom.plans.collection import effort, mart, outcomes, population, strategy
from lendloom.plans.collection.mart import LOAN_KEY
from lendloom.plans.collection.population import STUDY_PERIOD, Period
from lendloom.plans.collection.study import CollectionStudy
from lendloom.sources.store import TableStore
from lendloom.sources.warehouse import Warehouse

MAIN_FEATURES = [
    "pred_total_calls",
    "manual_total_calls",
    "rpc_total_calls",
    "total_notif_sent",
    "total_notif_read",
    "ews_score",
    "device_score",
]


def _publish_call_detail(study: CollectionStudy, store: TableStore) -> DataFrame:
    detail = effort.build_call_detail(
        study.population, study.reported_calls(study.population)
    )
    return store.publish("collection_call_detail", detail)


def _build_study_contact_summary(study: CollectionStudy, loans: DataFrame) -> DataFrame:
    return effort.build_contact_summary(loans, study.reported_calls(loans))


def collection_population(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Publish the loans drawn in their facility's first month, with due date, partner and first-month outcome."""
    warehouse = Warehouse(spark, data_dir)
    loans = population.with_partner(
        population.build_study_population(warehouse.loans, period), warehouse.customers
    )
    return TableStore(spark, output).publish("collection_population", loans)


def loan_origination_scores(
    spark: SparkSession, data_dir: str, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return each study loan's three risk scores as of its facility start date."""
    study = CollectionStudy(spark, data_dir, period)
    scored_loans = population.with_origination_scores(
        study.population, study.warehouse.risk_scores
    )
    return scored_loans.select(LOAN_KEY, *population.ORIGINATION_SCORES)


def loan_call_segment_counters(
    spark: SparkSession, data_dir: str, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Count each loan's calls by outcome class across seven segments of dialer, person contacted and phone."""
    study = CollectionStudy(spark, data_dir, period)
    return mart.build_segment_counters(study.population, study.calls(detailed=True))


def loan_call_timing(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Return each loan's first and last call dates before and after its first due date."""
    features = CollectionStudy(spark, data_dir, period, marts).call_features()
    return features.select(
        LOAN_KEY, *mart.TIMING_DATE_COLUMNS, *mart.TIMING_OFFSET_COLUMNS
    )


def loan_notification_counters(
    spark: SparkSession, data_dir: str, *, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Count the repayment reminders and overdue notices sent and read per loan."""
    study = CollectionStudy(spark, data_dir, period)
    return mart.build_notification_counters(
        study.population, study.warehouse.notifications
    )


def notification_timing_check(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Check whether reminders are sent before the first due date and overdue notices after it."""
    study = CollectionStudy(spark, data_dir, period, marts)
    return mart.summarize_notification_timing(
        study.population, study.warehouse.notifications
    )


def notification_link_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Report the drop-off at each stage from sending a reminder to attributing it to a study loan."""
    study = CollectionStudy(spark, data_dir, period, marts)
    return mart.build_notification_funnel(
        study.population, study.warehouse.notifications
    )


def collection_feature_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Publish one wide row per study loan: outcome, risk scores, call timing, and call and notification counts."""
    return CollectionStudy(spark, data_dir, period, output=output).store_feature_mart()


def collection_outcome_cuts(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    output: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Publish payment outcomes by eight effort dimensions and export them to CSV with matrices and headline metrics."""
    features = materialise(
        CollectionStudy(spark, data_dir, period, marts).contact_features()
    )
    store = TableStore(spark, output)
    breakdowns = store.publish(
        "collection_outcome_cuts", outcomes.summarize_outcomes_by_dimension(features)
    )
    store.export_csv("collection_cuts_csv", breakdowns, split_by="cut")
    store.export_csv(
        "collection_matrices_csv",
        outcomes.build_outcome_matrix(features),
        split_by="cut",
    )
    store.export_csv(
        "collection_headline_csv", outcomes.compute_headline_metrics(features)
    )
    return breakdowns


def collection_headline_figures(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Return the study size and the loan and effort averages as metric/value rows."""
    return outcomes.compute_headline_metrics(
        CollectionStudy(spark, data_dir, period, marts).contact_features()
    )


def collection_recovery_by_intensity(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Summarise the recovery of first-month delinquent loans by cohort and call count."""
    return outcomes.summarize_recovery_by_intensity(
        CollectionStudy(spark, data_dir, period, marts).call_features()
    )


def collection_recovery_by_cohort(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Summarise first-month delinquent customers, recovered loans and loan size per cohort."""
    return outcomes.summarize_recovery_by_cohort(
        CollectionStudy(spark, data_dir, period, marts).bad_loans
    )


def collection_feature_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Compute the correlation matrix of collection effort, reminders, risk scores and payment outcome."""
    features = CollectionStudy(spark, data_dir, period, marts).model_features()
    matrix = compute_correlation_matrix(features, [*MAIN_FEATURES, "acct_3dpd_max"])
    return matrix.withColumnRenamed("observations", "loans")


def collection_feature_quantiles(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Compute null counts, moments and approximate quartiles for the study's main features."""
    return describe_columns(
        CollectionStudy(spark, data_dir, period, marts).model_features(), MAIN_FEATURES
    )


def collection_call_detail(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    output: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Publish the calls on study loans with their timing buckets, sorted by date within each loan."""
    return _publish_call_detail(
        CollectionStudy(spark, data_dir, period, marts), TableStore(spark, output)
    )


def collection_contact_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    output: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Publish the call detail, then the per-loan contact summary derived from it.

    Also publishes two small reports: the row counts of both tables and the most contacted loans.
    """
    study = CollectionStudy(spark, data_dir, period, marts)
    store = TableStore(spark, output)
    detail = _publish_call_detail(study, store)
    summary = store.publish(
        "collection_contact_summary",
        effort.build_contact_summary(study.population, detail),
    )
    store.publish("collection_contact_counts", effort.count_table_rows(detail, summary))
    store.publish("collection_most_contacted", effort.get_most_contacted_loans(summary))
    return summary


def contact_effort_outliers(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Find delinquent loans with unusually high or low call counts relative to their peers."""
    study = CollectionStudy(spark, data_dir, period, marts)
    return effort.find_effort_outliers(
        _build_study_contact_summary(study, study.bad_loans)
    )


def contact_treatment_consistency(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Summarise call count variation among loans with the same cohort, due day and outcome."""
    study = CollectionStudy(spark, data_dir, period, marts)
    return effort.summarize_treatment_consistency(
        study.population, _build_study_contact_summary(study, study.population)
    )


def contact_effectiveness(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Summarise call volume, its variation and contact rates per customer rather than per loan."""
    study = CollectionStudy(spark, data_dir, period, marts)
    return effort.summarize_contact_effectiveness(
        study.population, study.reported_calls(study.population)
    )


def call_cap_breaches(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    period: Period = STUDY_PERIOD,
    cap: int = effort.CALL_CAP,
) -> DataFrame:
    """Find customers called more than ``cap`` times within 60 days of origination."""
    study = CollectionStudy(spark, data_dir, period, marts)
    return effort.find_cap_breaches(
        study.population, study.call_log(study.population), cap
    )


def due_date_call_counters(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Count each loan's calls by result before and after the due date, and reconcile them with the total."""
    study = CollectionStudy(spark, data_dir, period, marts)
    return strategy.build_due_date_counters(
        study.population, study.call_log(study.population)
    )


def collector_performance(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    period: Period = STUDY_PERIOD,
    min_calls: int = strategy.MIN_COLLECTOR_CALLS,
) -> DataFrame:
    """Report workload and pickup rate for collectors who meet the ``min_calls`` threshold after the due date."""
    study = CollectionStudy(spark, data_dir, period, marts)
    return strategy.summarize_collector_performance(
        study.population, study.call_log(study.population), min_calls
    )


def collection_cost_benefit(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    period: Period = STUDY_PERIOD,
    cost_per_call: float = strategy.COST_PER_CALL,
    recovery_rate: float = strategy.RECOVERY_RATE,
) -> DataFrame:
    """Compare the cost of calls on delinquent loans with the expected recovery."""
    study = CollectionStudy(spark, data_dir, period, marts)
    calls_after_due = strategy.count_calls_after_due(
        study.bad_loans, study.call_log(study.bad_loans)
    )
    return strategy.compute_cost_benefit(
        study.bad_loans, calls_after_due, cost_per_call, recovery_rate
    )


def collection_follow_up_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Profile which delinquent loans receive follow-up calls, by loan size, risk and partner."""
    study = CollectionStudy(spark, data_dir, period, marts)
    warehouse = study.warehouse
    scored_loans = population.with_origination_scores(
        study.bad_loans, warehouse.risk_scores
    )
    calls_after_due = strategy.count_calls_after_due(study.bad_loans, warehouse.calls)
    return strategy.build_follow_up_profile(
        population.with_partner(scored_loans, warehouse.customers), calls_after_due
    )


def collection_call_persistence(
    spark: SparkSession,
    data_dir: str,
    *,
    marts: str | None = None,
    period: Period = STUDY_PERIOD,
) -> DataFrame:
    """Summarise how long calls continue after the due date, to identify the vendor's escalation and cut-off days."""
    study = CollectionStudy(spark, data_dir, period, marts)
    return strategy.summarize_call_persistence(
        strategy.count_calls_after_due(
            study.population, study.call_log(study.population)
        )
    )


def calls_around_closing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days with calls before and after closure for each closed loan."""
    warehouse = Warehouse(spark, data_dir)
    return strategy.count_call_days_around_closing(warehouse.loans, warehouse.calls)
