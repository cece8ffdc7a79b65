import hashlib
import math
import re
import zlib

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from lendloom.llm import queries
from tests.compare import assert_matches_statement
from tests.llm.corpora import write_parquet_part
from tests.tables import values


@pytest.mark.parametrize(
    "query",
    [queries.deduplicated_lines, queries.exact_duplicates, queries.filter_order_audit],
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    connection = duckdb.connect()
    for table in ("documents", "labels"):
        connection.execute(
            f"CREATE TABLE {table} AS FROM read_parquet('{sample_dir}/{table}.parquet')"
        )
    result = query(spark, sample_dir)
    assert_matches_statement(
        result.columns, result.collect(), query.__name__, connection
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_lines,
        queries.exact_duplicates,
        queries.source_mix,
        queries.secret_findings,
        queries.document_shards,
    ],
)
def test_query_plan_has_no_python_udfs_or_cross_joins(
    spark, sample_dir, monkeypatch, query
):
    captured_dfs = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **kwargs):
        captured_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    captured_dfs.append(query(spark, sample_dir))
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString() for df in captured_dfs
    )
    assert not re.search("Python|Pandas|Arrow|CartesianProduct|NestedLoopJoin", plans)


def test_digest_columns(spark, raw):
    # The token is a dummy value, not a real secret.
    rows = [(1, None), (2, "é token=" + "0" * 16)]
    write_parquet_part(
        raw / "documents.parquet", {"doc_id": pa.int64(), "text": pa.string()}, rows
    )
    serialised_findings = "assign:2:24,hex:8:24"
    assert values(queries.secret_findings(spark, raw)) == [
        (1, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
        (
            2,
            1,
            0,
            1,
            hashlib.sha256(serialised_findings.encode()).hexdigest(),
            serialised_findings,
        ),
    ]
    eos_only_df = queries.packed_sequences(spark, raw).where("doc_id = 1")
    assert values(eos_only_df, "start", "length", "ids_crc32", "doc_tokens") == [
        (0, 1, zlib.crc32(b"\1\0\0\0"), 1)
    ]


def test_near_duplicate_similarity_thresholds(spark, raw):
    # The second and third texts share 85 and 84 of the first text's 100 shingles, and fewer with each other.
    texts = [
        " ".join(f"w{i}" for i in indices)
        for indices in (range(104), range(89), range(16, 104))
    ]
    write_parquet_part(
        raw / "documents.parquet",
        {"doc_id": pa.int64(), "text": pa.string()},
        enumerate(texts),
    )
    components = queries.near_duplicate_documents(spark, raw)
    assert values(components) == [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 84, 2, True),
    ]

    vectors = [
        [math.cos(angle), math.sin(angle)]
        for angle in (0, math.acos(0.951), -math.acos(0.949))
    ]
    schema = {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    write_parquet_part(raw / "embeddings.parquet", schema, enumerate(vectors))
    assert values(queries.near_duplicate_embeddings(spark, raw)) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]


def test_language_model_holdout_fold_and_source_mix_weights(spark, raw):
    rows = [(doc_id, "one two", "abc"[doc_id % 3]) for doc_id in range(36)]
    write_parquet_part(
        raw / "documents.parquet",
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
        rows,
    )
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in range(36)]
    scores = values(
        queries.language_model_scores(spark, raw), "doc_id", "held_out", "train_tokens"
    )
    assert any(held_out) and scores == [
        (*row, 3 * held_out.count(False)) for row in enumerate(held_out)
    ]

    # The first source is capped at 48 of the 108-word budget; the other two split the remainder 2:1.
    words_by_source = queries.source_mix(spark, raw).groupBy("source").sum("taken")
    assert values(words_by_source) == [("a", 48), ("b", 40), ("c", 20)]
