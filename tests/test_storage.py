"""Tests for warehouse reads, table publishing, and the shared folder for intermediate results."""

import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lendloom.operators.checks import DataQualityError, require_unique
from lendloom.operators.lineage import materialise, materialise_steps
from lendloom.sources.files import Folder, get_shared_folder
from lendloom.sources.schemas import SCHEMAS
from lendloom.sources.store import TableStore
from lendloom.sources.warehouse import Warehouse
from tests.tables import make_df, values


@pytest.mark.parametrize("name", SCHEMAS)
def test_declared_schema_matches_parquet_files(spark, sample_dir, name):
    stored_df = spark.read.parquet(f"{sample_dir}/{name}.parquet")
    assert Warehouse(spark, sample_dir).table(name).dtypes == stored_df.dtypes


def test_publish_replaces_table_without_deleting_files(spark, store, output):
    store.publish("numbers", spark.range(3))
    first_version_path = store.current("numbers").path
    files_before = set(Path(output).rglob("*"))
    store.publish("numbers", store.read("numbers").filter("id > 0"))
    assert values(store.read("numbers"), "id") == [1, 2]
    assert store.superseded("numbers") == [
        first_version_path,
        f"{first_version_path}.json",
    ]
    assert files_before < set(Path(output).rglob("*"))


def test_failed_check_or_write_preserves_previous_version(spark, store):
    store.publish("numbers", spark.range(2))
    with pytest.raises(DataQualityError):
        store.publish(
            "numbers",
            spark.range(5).selectExpr("0 AS id"),
            check=lambda df: require_unique(df, ["id"]),
        )
    with pytest.raises(PySparkException):
        store.publish("numbers", spark.range(5).selectExpr("1 div (id - 3) AS id"))
    assert values(store.read("numbers"), "id") == [0, 1]
    assert values(store.publish("numbers", spark.range(1)), "id") == [0]


@pytest.mark.parametrize("rows", [[], [("2025-01-31", "007"), ("2025-02-28", None)]])
def test_partitioned_table_round_trip(spark, store, rows):
    expected_df = make_df(spark, "day date, id string", rows)
    store.publish("days", expected_df, partition_by=["day"])
    assert store.read("days").dtypes == expected_df.dtypes
    assert values(store.read("days")) == values(expected_df)


def test_reading_missing_table_raises_file_not_found(store):
    with pytest.raises(FileNotFoundError, match="No table absent"):
        store.read("absent")


def test_csv_export_round_trip(spark, store):
    df = make_df(
        spark, "cut string, label string", [("a", 'say "1,2"'), ("a", "x"), ("b", "y")]
    )
    export_dir = Path(store.export_csv("report", df, split_by="cut"))
    (csv_path,) = (export_dir / "cut=a").glob("*.csv")
    with csv_path.open(newline="") as csv_file:
        assert sorted(row["label"] for row in csv.DictReader(csv_file)) == [
            'say "1,2"',
            "x",
        ]


def test_table_store_defaults_to_shared_folder(spark):
    assert TableStore(spark).folder.path.startswith(
        get_shared_folder(spark).rstrip("/") + "/"
    )


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"


def test_local_session_creates_checkpoint_dir_if_unset():
    state = {}
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: state.get("dir"),
        setCheckpointDir=lambda path: state.update(dir=path),
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert Path(get_shared_folder(session)).is_dir() and get_shared_folder(
        session
    ) == get_shared_folder(session)


def test_warehouse_reads_date_partitioned_table(spark, sample_dir, raw):
    loans_df = Warehouse(spark, sample_dir).loans
    loans_df.write.partitionBy("business_date").parquet(f"{raw}/loan_snapshots.parquet")
    agg_exprs = [count("*"), F.max("business_date"), F.sum("plafond")]
    assert (
        Warehouse(spark, raw).loans.agg(*agg_exprs).collect()
        == loans_df.agg(*agg_exprs).collect()
    )


def test_date_suffixed_tables_are_unioned(spark, raw):
    for suffix, score in [("20250131", 1), ("20250228", 2), ("draft", 3)]:
        make_df(spark, "risk_scores", [{"calibrated_score": score}]).write.parquet(
            f"{raw}/risk_scores_{suffix}.parquet"
        )
    combined_df = Warehouse(spark, raw).dated_copies("risk_scores")
    assert values(combined_df, "base_date", "calibrated_score") == [
        (date(2025, 1, 31), 1),
        (date(2025, 2, 28), 2),
    ]


def test_warehouse_preserves_user_spark_config(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    Warehouse(session, sample_dir)
    assert session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert (
        session.conf.get("spark.sql.adaptive.autoBroadcastJoinThreshold", None) is None
    )
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_materialise_steps_cleans_up_intermediate_tables(spark):
    names_before = set(Folder(spark, get_shared_folder(spark)).names_in(""))
    result_df = materialise_steps(
        spark.range(9), [lambda df: materialise(df).selectExpr("id + 1 AS id")] * 3
    )
    assert values(result_df, "id") == list(range(3, 12))
    assert (
        len(set(Folder(spark, get_shared_folder(spark)).names_in("")) - names_before)
        == 1
    )
