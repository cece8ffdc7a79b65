"""Credit quality jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendloom.defaults import AS_OF_DATE
from lendloom.operators.checks import require_unique
from lendloom.plans.credit import facilities, flows, portfolio, vintages
from lendloom.plans.credit.facilities import (
    ARREARS_COLUMNS,
    FACILITY_DATE_KEY,
    WRITE_OFF_COLUMNS,
)
from lendloom.sources.store import TableStore
from lendloom.sources.warehouse import Warehouse


def _build_facility_history(warehouse: Warehouse, as_of: date) -> DataFrame:
    credit_status = facilities.build_credit_status(warehouse.facilities, as_of)
    return facilities.with_loan_history(credit_status, warehouse.loans, as_of)


def cost_of_credit_panel(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF_DATE
) -> DataFrame:
    """Publish the dashboard's monthly facility panel: borrower, utilisation, arrears, impairment and losses."""
    warehouse = Warehouse(spark, data_dir)
    return TableStore(spark, output).publish(
        "cost_of_credit_panel",
        facilities.build_cost_of_credit(
            _build_facility_history(warehouse, as_of), warehouse.customers, as_of
        ),
        partition_by=["business_date"],
        check=lambda df: require_unique(df, FACILITY_DATE_KEY),
    )


def cost_of_credit_detail(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF_DATE
) -> DataFrame:
    """Publish panel details: product, reported grade, impairment components, write-offs and ever-overdue balances."""
    warehouse = Warehouse(spark, data_dir)
    return TableStore(spark, output).publish(
        "cost_of_credit_detail",
        vintages.build_facility_detail(warehouse.facilities, warehouse.loans, as_of),
        check=lambda df: require_unique(df, FACILITY_DATE_KEY),
    )


def loan_vintage_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF_DATE
) -> DataFrame:
    """Publish monthly loan rows with arrears thresholds ever crossed, first-crossing balances and new/repeat flags."""
    warehouse = Warehouse(spark, data_dir)
    return TableStore(spark, output).publish(
        "loan_vintages",
        vintages.loan_vintages(warehouse.loans, warehouse.facilities, as_of),
        partition_by=["business_date"],
        check=lambda df: require_unique(df, vintages.LOAN_DATE_KEY),
    )


def facility_credit_status(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Return each direct-lending facility's age, utilisation, arrears grades and impairment per month-end."""
    return facilities.build_credit_status(Warehouse(spark, data_dir).facilities, as_of)


def facility_write_offs(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Return each facility's monthly write-offs and its lifetime write-offs and recoveries."""
    return _build_facility_history(Warehouse(spark, data_dir), as_of).select(
        *FACILITY_DATE_KEY, *WRITE_OFF_COLUMNS
    )


def facility_delinquent_balances(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF_DATE
) -> DataFrame:
    """Return each facility's active loan count, maximum days past due and overdue balance per threshold."""
    return _build_facility_history(Warehouse(spark, data_dir), as_of).select(
        *FACILITY_DATE_KEY, *ARREARS_COLUMNS
    )


def vintage_default_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate and loan status counts by booking month and months on book."""
    return portfolio.build_vintage_curves(Warehouse(spark, data_dir).loans)


def dpd_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active loans by snapshot date and days-past-due bucket."""
    return portfolio.compute_arrears_distribution(Warehouse(spark, data_dir).loans)


def npl_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-performing loan (NPL) ratio and impairment coverage by date and product."""
    return portfolio.compute_non_performing_share(Warehouse(spark, data_dir).facilities)


def facility_product_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the latest facility snapshot by product: counts, limits, balances and tenors."""
    return portfolio.build_product_profile(Warehouse(spark, data_dir).facilities)


def dpd_flow_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly transition matrix of loans and balances across arrears, paid and written-off states."""
    return flows.compute_flow_rates(Warehouse(spark, data_dir).loans)


def dpd_flow_projection(
    spark: SparkSession, data_dir: str, *, months: int = 12
) -> DataFrame:
    """Project the current loan book forward at the observed flow rates, assuming no new lending."""
    return flows.project_loan_states(Warehouse(spark, data_dir).loans, months)
