"""Compare take-up counts across alternative definitions of the offer month."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from lendloom.functions.dates import format_year_month, same_month
from lendloom.functions.measures import any_row_matches, rounded_percent, total
from lendloom.operators.reshape import create_literal_df, explode_records

OFFER_SNAPSHOT_KEY = ["business_date", "loan_offer_id"]
ALL, SAME_MONTH = "all", "same month"


def takeup_by_definition(outcomes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Aggregate offers, customers and take-up by snapshot, agreement and effective month, plus two overall totals."""
    agreed_at = col("agreement_agreed_at")
    always_true = lit(True)
    null_month = lit(None).cast("string")
    definitions = {
        ALL: (null_month, always_true),
        SAME_MONTH: (null_month, same_month(agreed_at, "business_date")),
        "snapshot": (format_year_month("business_date"), always_true),
        "agreement": (format_year_month(agreed_at), agreed_at.isNotNull()),
        "effective": (format_year_month("key_date"), always_true),
    }
    exploded_definitions = explode_records(
        {"definition": name, "offer_month": month, "applies": applies}
        for name, (month, applies) in definitions.items()
    )
    per_customer = (
        outcomes.join(
            snapshots.filter(agreed_at.isNotNull())
            .select(*OFFER_SNAPSHOT_KEY, agreed_at)
            .distinct(),
            OFFER_SNAPSHOT_KEY,
            "left",
        )
        .select("customer_id", "flag_disburse", exploded_definitions)
        .filter("applies")
        .groupBy("definition", "offer_month", "customer_id")
        .agg(
            count("*").alias("records"),
            any_row_matches(col("flag_disburse") == 1).alias("took_up"),
        )
    )
    placeholder_rows = create_literal_df(
        outcomes.sparkSession, [{"definition": ALL}, {"definition": SAME_MONTH}]
    )
    return (
        per_customer.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("definition", "offer_month")
        .agg(
            total("records").alias("records"),
            count("customer_id").alias("customers"),
            count_if("took_up").alias("customers_disbursed"),
        )
        .withColumn(
            "take_up_rate_pct", rounded_percent("customers_disbursed", "customers")
        )
    )
