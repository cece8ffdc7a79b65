"""An interrupted pipeline resumes after its last completed stage, but discards checkpoints if the input changed."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from lendloom.operators.lineage import materialise
from tests.tables import values


@pytest.mark.parametrize(
    ("late_table", "redone"), [(None, [3]), ("documents", [2, 3]), ("labels", [2, 3])]
)
def test_resume_reruns_only_incomplete_or_stale_stages(
    spark, raw, output, store, monkeypatch, late_table, redone
):
    started, failing = [], {3}

    def make_filter_stage(divisor: int):
        def stage(spark, docs, sf_dir):
            started.append(divisor)
            if divisor in failing:
                raise InterruptedError
            return materialise(docs.filter(col("doc_id") % divisor != 0))

        return f"without_{divisor}", stage

    def append_rows(table: str, first_id: int, last_id: int) -> None:
        spark.range(first_id, last_id + 1, 1, 1).toDF("doc_id").write.parquet(
            f"{raw}/{table}.parquet", mode="append"
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_filter_stage(2), make_filter_stage(3)]
    )
    append_rows("documents", 1, 6)
    append_rows("labels", 1, 6)
    with pytest.raises(InterruptedError):
        corpus_pipeline.run_with_checkpoints(spark, str(raw), output)

    started.clear()
    failing.clear()
    if late_table:
        append_rows(late_table, 7, 9)
    expected = [1, 5, 7] if late_table == "documents" else [1, 5]
    assert (
        values(corpus_pipeline.run_with_checkpoints(spark, str(raw), output), "doc_id")
        == expected
    )
    assert started == redone
    assert store.current("without_3").notes["rows"] == len(expected)
