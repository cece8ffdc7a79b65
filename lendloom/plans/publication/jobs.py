"""Jobs that refresh the tables read by dashboards and downstream jobs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendloom.defaults import AS_OF_DATE
from lendloom.plans.collection.population import STUDY_PERIOD, Period
from lendloom.plans.publication.offers import publish_offers
from lendloom.plans.publication.shared import refresh_shared_tables
from lendloom.sources.namespace import Namespace
from lendloom.sources.store import TableStore
from lendloom.sources.warehouse import Warehouse


def offer_mart_publication(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    output: str | None = None,
    as_of: date = AS_OF_DATE,
    rebuild: bool = False,
) -> DataFrame:
    """Publish the enriched offer tables to the catalog, overwriting only the date partitions affected by new data.

    ``data_dir`` is usually the source namespace, as ``catalog:<namespace>``. The ``target`` namespace receives
    ``offer_snapshot``, ``offer_demographics``, ``unified_scores`` and ``enriched_offers``. Their files are stored at
    the namespace's location or under ``output``, which no other job should write to. A late-arriving whitelist
    affects the offers of its own month, the previous month and the next two; a late-arriving score affects only its
    own month. If a run is interrupted, every table remains readable and the next run completes the remaining work.
    Use ``rebuild`` to rewrite all dates after a change to the business rules.
    """
    return publish_offers(
        Warehouse(spark, data_dir), Namespace(spark, target, output), as_of, rebuild
    )


def shared_table_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    as_of: date = AS_OF_DATE,
    period: Period = STUDY_PERIOD,
    dry_run: bool = False,
) -> DataFrame:
    """Rebuild any of the ten shared report tables that are stale, and report the reason for each.

    The ``found`` column shows whether a table was missing, built with other parameters, outdated (see
    ``changed_inputs``) or fresh. Scores keep their previous feeds and strictness setting, and the bridge keeps its
    bucket count. ``period`` is the collection study period. If a run is interrupted, the next run completes the
    remaining work. ``dry_run`` reports the status without rebuilding anything.
    """
    return refresh_shared_tables(
        spark, data_dir, TableStore(spark, output), as_of, period, dry_run
    )
