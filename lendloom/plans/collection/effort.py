"""Call effort metrics per loan and customer, from origination to 60 days after the due date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    stddev_samp,
    struct,
    when,
)

from lendloom.functions.labels import band, first_match
from lendloom.functions.measures import percent, safe_divide, total
from lendloom.operators.joins import lookup_join
from lendloom.operators.lineage import materialise
from lendloom.operators.ranking import top_n_per_key
from lendloom.operators.reshape import (
    DUPLICATE_COUNT_COLUMN,
    collapse_duplicates,
    sort_and_expand,
)
from lendloom.plans.collection.mart import LOAN_KEY, call_days
from lendloom.plans.contacts import statuses

CONTACT_WINDOW_DAYS = 60
CALL_CAP = 10
OUTLIER_STDDEV_THRESHOLD = 2

# Each bucket is (label, inclusive upper bound in days from the due date, count column name).
TIMING_BUCKETS = (
    ("Before Due Date", -1, "calls_before_due"),
    ("On Due Date", 0, "calls_on_due"),
    ("1-3 Days After Due", 3, "calls_1_3_days_after"),
    ("4-7 Days After Due", 7, "calls_4_7_days_after"),
    ("7+ Days After Due", CONTACT_WINDOW_DAYS, "calls_7plus_days_after"),
)


def reported_calls(calls: DataFrame) -> DataFrame:
    """Select calls with the vendor's reporting date as ``contact_date``, since that date is always valid."""
    return calls.select(
        col("card_no").alias(LOAN_KEY),
        col("business_date").alias("contact_date"),
        "status",
        "dpd",
        "person_contacted",
        "collector",
    )


def _filter_to_contact_window(calls_with_loans: DataFrame) -> DataFrame:
    window_bounds = col("facility_start_date"), date_add(
        "due_date", CONTACT_WINDOW_DAYS
    )
    upper_bounds = {label: upper_bound for label, upper_bound, _ in TIMING_BUCKETS}
    return (
        calls_with_loans.filter(col("contact_date").between(*window_bounds))
        .withColumn("days_from_due", datediff("contact_date", "due_date"))
        .withColumn("timing_bucket", band("days_from_due", upper_bounds, above=None))
    )


def aggregate_daily_contacts(population: DataFrame, calls: DataFrame) -> DataFrame:
    """Aggregate calls per loan and day within the contact window.

    ``calls`` is the output of either ``reported_calls`` or ``build_call_detail``.
    """
    status = col("status")
    daily_calls = calls.groupBy(LOAN_KEY, "contact_date").agg(
        count("*").alias("calls"),
        count_if(status == statuses.NO_ANSWER).alias("unanswered"),
        count_if(status.isin(*statuses.SUCCESSFUL_CONTACT)).alias("successful"),
        F.max("dpd").alias("dpd"),
    )
    return _filter_to_contact_window(daily_calls.join(population, LOAN_KEY))


def build_call_detail(population: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each loan's calls within its contact window in date order, or one 'Unknown' row if it has none.

    Called and uncalled loans are unioned because an outer join from the loans could not split skewed loan keys.
    """
    call_columns = [name for name in calls.columns if name != LOAN_KEY]
    loan_columns = [LOAN_KEY, "customer_id", "due_date"]
    loan_calls = _filter_to_contact_window(
        lookup_join(collapse_duplicates(calls), population, [LOAN_KEY], "inner")
    )
    loan_calls = materialise(
        loan_calls.select(
            *loan_columns,
            *call_columns,
            "days_from_due",
            "timing_bucket",
            DUPLICATE_COUNT_COLUMN,
        )
    )
    uncalled_loans = population.select(loan_columns).join(
        loan_calls.select(LOAN_KEY).distinct(), LOAN_KEY, "left_anti"
    )
    detail = loan_calls.unionByName(uncalled_loans, allowMissingColumns=True).fillna(
        "Unknown", "timing_bucket"
    )
    return sort_and_expand(detail, [LOAN_KEY, "contact_date"])


def build_contact_summary(population: DataFrame, calls: DataFrame) -> DataFrame:
    """Return one row per loan with call counts by timing and result, contact date range and call frequency."""
    count_exprs = {
        "count_contact": F.sum("calls"),
        "count_no_answer": F.sum("unanswered"),
        **{
            name: total("calls", col("timing_bucket") == label)
            for label, _, name in TIMING_BUCKETS
        },
    }
    loan_metrics = (
        aggregate_daily_contacts(population, calls)
        .groupBy(LOAN_KEY)
        .agg(
            *[expr.alias(name) for name, expr in count_exprs.items()],
            F.min("contact_date").alias("first_contact"),
            F.max("contact_date").alias("last_contact"),
            count("*").alias("distinct_days_contacted"),
            safe_divide(
                F.sum(col("calls") * col("days_from_due")), F.sum("calls")
            ).alias("avg_days_from_due"),
            F.max("dpd").alias("max_dpd"),
        )
        .withColumn(
            "avg_calls_per_day", safe_divide("count_contact", "distinct_days_contacted")
        )
        .withColumn("no_answer_rate_pct", percent("count_no_answer", "count_contact"))
    )
    loans = population.select(
        LOAN_KEY, "customer_id", "cohort_month", "flag_bad_customer"
    )
    return loans.join(loan_metrics, LOAN_KEY, "left").fillna(
        0, [*count_exprs, "distinct_days_contacted"]
    )


def count_table_rows(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """Return one row with the row counts of both tables and the number of loans never called."""
    return summary.agg(
        count("*").alias("summary_rows"),
        count_if(col("count_contact") == 0).alias("loans_never_called"),
    ).withColumn("detail_rows", detail.agg(count("*")).scalar())


def get_most_contacted_loans(summary: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` loans by contact count, separately for bad and good loans."""
    return top_n_per_key(
        summary, ["flag_bad_customer"], [desc("count_contact"), LOAN_KEY], n
    )


def find_effort_outliers(summary: DataFrame) -> DataFrame:
    """Find bad loans whose contact count is over ``OUTLIER_STDDEV_THRESHOLD`` standard deviations from their mean."""
    columns = [LOAN_KEY, "customer_id", "cohort_month", "count_contact"]
    bad_loans = materialise(
        summary.filter(col("flag_bad_customer") == 1).select(columns)
    )
    call_count = col("count_contact")
    mean = col("mean_calls")
    margin = OUTLIER_STDDEV_THRESHOLD * col("stddev_calls")
    peer_stats = bad_loans.agg(
        struct(
            avg(call_count).alias("mean_calls"),
            stddev_samp(call_count).alias("stddev_calls"),
        )
    )
    categories = {
        "Very High Contact": call_count > mean + margin,
        "Very Low Contact": call_count < mean - margin,
    }
    return (
        bad_loans.withColumn("peers", peer_stats.scalar())
        .select(*columns, "peers.*")
        .withColumn("contact_effort_category", first_match(categories))
        .filter(col("contact_effort_category").isNotNull())
    )


def summarize_treatment_consistency(
    population: DataFrame, summary: DataFrame
) -> DataFrame:
    """Summarise call count variation among loans that should be treated alike: same cohort, due day and outcome."""
    call_count = col("count_contact")
    return (
        summary.join(population.select(LOAN_KEY, "day_maturity", "due_date"), LOAN_KEY)
        .groupBy("cohort_month", "day_maturity", "flag_bad_customer")
        .agg(
            count("*").alias("loans"),
            count_if(call_count == 0).alias("loans_never_called"),
            avg(call_count).alias("avg_calls"),
            F.min(call_count).alias("min_calls"),
            F.max(call_count).alias("max_calls"),
            stddev_samp(call_count).alias("stddev_calls"),
            avg(datediff("first_contact", "due_date")).alias("avg_first_call_offset"),
        )
    )


def summarize_contact_effectiveness(
    population: DataFrame, calls: DataFrame
) -> DataFrame:
    """Summarise calls per customer and contact rates for the good and bad loans in each cohort."""
    return (
        aggregate_daily_contacts(
            population.filter(col("customer_id").isNotNull()), calls
        )
        .groupBy("cohort_month", "flag_bad_customer", "customer_id")
        .agg(
            count_distinct("contact_date").alias("call_days"),
            *[
                F.sum(name).alias(name)
                for name in ("calls", "successful", "unanswered")
            ],
        )
        .groupBy("cohort_month", "flag_bad_customer")
        .agg(
            count("*").alias("customers"),
            avg("calls").alias("avg_calls"),
            F.min("calls").alias("min_calls"),
            F.max("calls").alias("max_calls"),
            stddev_samp("calls").alias("stddev_calls"),
            avg("call_days").alias("avg_call_days"),
            percent(F.sum("successful"), F.sum("calls")).alias(
                "pct_successful_contact"
            ),
            percent(F.sum("unanswered"), F.sum("calls")).alias("pct_no_answer"),
        )
    )


def find_cap_breaches(
    population: DataFrame, calls: DataFrame, cap: int = CALL_CAP
) -> DataFrame:
    """Find customers called more than ``cap`` times within 60 days of origination, with the breach date."""
    start_date = col("facility_start_date")
    loans = population.select(LOAN_KEY, "customer_id", start_date).dropna()
    # Both windows run over one row per day, so partition size is bounded by the number of days.
    is_first_call_day = col("call_day") == F.min("call_day").over(
        Window.partitionBy(LOAN_KEY)
    )
    cumulative_attempts = F.sum("attempts").over(
        Window.partitionBy("customer_id").orderBy("call_day")
    )
    return (
        call_days(calls)
        .join(loans, LOAN_KEY)
        .filter(
            col("call_day").between(
                start_date, date_add(start_date, CONTACT_WINDOW_DAYS)
            )
        )
        .withColumn("is_first_call_day", is_first_call_day)
        .groupBy("customer_id", "call_day")
        .agg(
            F.sum("calls").alias("attempts"),
            count_if("is_first_call_day").alias("new_loans"),
        )
        .withColumn("over_cap", cumulative_attempts > cap)
        .groupBy("customer_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            (F.sum("attempts") - cap).alias("excess"),
            F.sum("new_loans").alias("loans_called"),
            F.min(when(col("over_cap"), col("call_day"))).alias("breach_date"),
        )
        .filter(col("excess") > 0)
    )
