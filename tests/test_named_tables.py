"""Tests for reading raw tables and publishing results by qualified name in the Spark session catalog."""

import uuid
from datetime import date

import pytest

from lendloom import cli
from lendloom.catalog import get_all_jobs
from lendloom.plans.marts import SCORES_TABLE, Marts
from lendloom.sources.definitions import BucketSpec
from lendloom.sources.namespace import Namespace
from lendloom.sources.schemas import SCHEMAS
from lendloom.sources.warehouse import Warehouse
from tests.compare import assert_matches_statement, connect
from tests.probes import count_files_read, physical_plan
from tests.tables import append_to_warehouse, make_df, register_tables, values

JOBS = get_all_jobs()
FIRST, SECOND, THIRD = (date(2025, 1, day) for day in (1, 2, 3))


@pytest.fixture(scope="module")
def named_tables(spark, awkward_dir) -> str:
    return register_tables(spark, awkward_dir)


@pytest.fixture
def namespace(spark, tmp_path) -> Namespace:
    return Namespace(spark, output=str(tmp_path / "bank's marts"))


def replace(namespace, rows, dates=None):
    df = make_df(namespace.spark, "value int, day date", rows)
    namespace.store.publish("days", df, partition_by=["day"], only_dates=dates)


def test_catalog_table_of_any_format_is_cast_to_declared_schema(spark, namespace):
    row = {"business_date": "2025-01-01", "feed": "BAU"}
    untyped_df = make_df(
        spark,
        SCHEMAS["whitelist_history"].replace(" date", " string") + ", extra int",
        [row],
    )
    untyped_df.select(untyped_df.columns[::-1]).write.saveAsTable(
        f"{namespace.name}.whitelist_history", format="orc"
    )
    table = Warehouse(spark, f"catalog:{namespace.name}").whitelists
    assert table.dtypes == make_df(spark, "whitelist_history", []).dtypes
    assert values(table, "business_date", "feed") == [(FIRST, "BAU")]


def test_append_bypassing_the_catalog_invalidates_mart(spark, tmp_path, output):
    def score_row(customer_id: str) -> dict:
        return {"feed": "new_sept", "primary_key": f"{customer_id}|A|2025-09-30"}

    raw = tmp_path / "raw tables"
    source = register_tables(
        spark, append_to_warehouse(raw, propensity_feeds=[score_row("01")])
    )
    JOBS["propensity_score_consolidation"](spark, source, output=output)
    assert Marts(spark, source, output).version(SCORES_TABLE)
    append_to_warehouse(raw, propensity_feeds=[score_row("02")])
    assert values(Marts(spark, source, output).scores(), "customer_id") == ["01", "02"]


def test_fingerprint_always_changes_for_table_without_files(spark, namespace):
    spark.sql(
        f"CREATE VIEW {namespace.name}.risk_scores AS SELECT 1 AS calibrated_score"
    )
    first, second = (
        Warehouse(spark, f"catalog:{namespace.name}").fingerprint("risk_scores")
        for _ in range(2)
    )
    assert first != second


def test_exposed_table_reflects_full_overwrites_and_schema_changes(spark, namespace):
    for df in (
        spark.range(2),
        spark.range(5, 6),
        spark.range(1).selectExpr("'x' AS `order`", "array(id) AS ids"),
    ):
        namespace.store.publish("report", df)
        namespace.expose("report")
        assert values(spark.sql(f"SELECT * FROM {namespace.name}.report")) == values(df)
    assert [
        namespace.store.read_version(version).count()
        for version in namespace.store.history("report")
    ] == [1, 1, 2]


def test_exposed_table_reflects_overwritten_added_and_dropped_partitions(
    spark, namespace
):
    replace(namespace, [(1, FIRST), (2, SECOND), (0, None)])
    namespace.expose("days")
    replace(namespace, [(20, SECOND)], [FIRST, SECOND])
    replace(namespace, [(3, THIRD), (9, None)], [THIRD, None])
    assert values(spark.table(f"{namespace.name}.days")) == [
        (0, None),
        (1, FIRST),
        (2, SECOND),
    ]
    assert values(namespace.expose("days")) == [(3, THIRD), (9, None), (20, SECOND)]
    assert (
        count_files_read(
            spark.sql(f"SELECT * FROM {namespace.name}.days WHERE day = '2025-01-02'")
        )
        == 1
    )


def test_empty_catalog_is_rebuilt_from_store(spark, namespace):
    replace(namespace, [(1, FIRST), (2, SECOND)])
    replace(namespace, [(20, SECOND)], [SECOND])
    namespace.store.publish("ids", spark.range(9), buckets=BucketSpec(3, ["id"]))
    namespace.store.export_csv("sheet", spark.range(1))
    new_namespace = Namespace(spark, output=namespace.store.folder.path)
    new_namespace.expose_all()
    assert {
        table.name
        for table in spark.catalog.listTables(new_namespace.name)
        if not table.isTemporary
    } == {"days", "ids"}
    assert values(spark.table(f"{new_namespace.name}.days")) == [
        (1, FIRST),
        (20, SECOND),
    ]
    assert "Exchange" not in physical_plan(
        spark.sql(f"SELECT id, count(*) FROM {new_namespace.name}.ids GROUP BY id")
    )


def test_expose_does_not_overwrite_table_located_outside_store(
    spark, namespace, tmp_path
):
    spark.range(3).write.saveAsTable(
        f"{namespace.name}.report", path=str(tmp_path / "theirs")
    )
    namespace.store.publish("report", spark.range(1))
    with pytest.raises(ValueError, match="does not point to"):
        namespace.expose("report")
    assert spark.table(f"{namespace.name}.report").count() == 3


def test_cli_reads_and_publishes_catalog_tables(
    spark, awkward_dir, named_tables, output
):
    target = f"marts_{uuid.uuid4().hex}"
    argv = [
        "npl_ratio",
        named_tables,
        "--output",
        output,
        "--expose",
        target,
        "--show",
        "0",
    ]
    cli.run(spark, cli.build_parser().parse_args(argv))
    published = spark.table(f"{target}.npl_ratio")
    assert_matches_statement(
        published.columns, published.collect(), "npl_ratio", connect(awkward_dir)
    )
