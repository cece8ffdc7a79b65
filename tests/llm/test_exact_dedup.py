import pyarrow as pa
import pytest
from pyspark.sql.functions import length

from lendloom.llm.exact_dedup import deduplicate_incrementally, read_index, sha256
from tests.llm.corpora import EDGE_CASE_TEXTS, row_multiset, write_parquet_part
from tests.tables import values

SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "_metadata": pa.string(),
    "digest": pa.string(),
}
LONG_TEXT = "long " * 400_000


@pytest.mark.parametrize("digest", [sha256, length], ids=["sha256", "colliding"])
def test_duplicate_groups_are_exact_despite_hash_collisions(spark, raw, digest):
    texts = [
        *EDGE_CASE_TEXTS,
        "same",
        "Same",
        "same ",
        "some",
        "same",
        "some",
        LONG_TEXT + "a",
        LONG_TEXT + "b",
        LONG_TEXT + "a",
    ]
    rows = list(enumerate(texts))
    write_parquet_part(raw, SCHEMA, rows[::2])
    decisions = deduplicate_incrementally(
        spark,
        write_parquet_part(raw, SCHEMA, rows[1::2]),
        digest=digest,
        files_per_batch=1,
    )

    groups = [
        [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        for text in texts
    ]
    expected = [
        (doc_id, max(group), len(group), doc_id == max(group))
        for doc_id, group in enumerate(groups)
    ]
    assert values(decisions, "doc_id", "keep_id", "group_size", "kept") == expected


def test_index_persists_across_runs_and_counts_each_file_once(spark, raw, output):
    deduplicate_incrementally(
        spark, write_parquet_part(raw, SCHEMA, [(1, "old"), (8, "kept")]), output
    )
    decisions = deduplicate_incrementally(
        spark, write_parquet_part(raw, SCHEMA, [(3, "kept"), (4, "old")]), output
    )
    assert values(decisions, "doc_id", "keep_id") == [(1, 4), (3, 8), (4, 4), (8, 8)]

    index = read_index(spark, output).select(
        "keeper.doc_id", "keeper.locator.*", "seen"
    )
    entries = [
        (doc_id, file.rpartition("/")[2], position, seen)
        for doc_id, file, position, seen in values(index)
    ]
    assert entries == [(4, "part-001.parquet", 1, 2), (8, "part-000.parquet", 1, 2)]


@pytest.mark.parametrize("digest", [sha256, length], ids=["sha256", "colliding"])
def test_incremental_run_reads_only_new_files_and_files_with_digest_matches(
    spark, tmp_path, output, digest
):
    raw = tmp_path / "raw texts"
    for rows in ([(1, "named")], [(2, "not needed"), (3, "not needed")]):
        write_parquet_part(raw, SCHEMA, rows)
    deduplicate_incrementally(spark, str(raw), output, digest=digest)
    # Corrupt the file so that any attempt to read it fails the test.
    (raw / "part-001.parquet").write_bytes(b"unreadable")

    write_parquet_part(
        raw, SCHEMA, [(4, "other"), (5, "named"), (6, "other"), (7, "new")]
    )
    for _ in range(2):
        decisions = deduplicate_incrementally(spark, str(raw), output, digest=digest)
        assert dict(values(decisions, "doc_id", "keep_id")) == {
            1: 5,
            2: 3,
            3: 3,
            4: 6,
            5: 5,
            6: 6,
            7: 7,
        }


def test_keeps_one_tied_row_and_ranks_null_id_lowest(spark, raw):
    path = write_parquet_part(
        raw, SCHEMA, [(2, "a"), (2, "a"), (None, "a"), (None, "b")]
    )
    decisions = deduplicate_incrementally(spark, f"{path}/part-000.parquet")
    assert set(row_multiset(decisions, "doc_id", "keep_id", "group_size", "kept")) == {
        (2, 2, 3, False),
        (2, 2, 3, True),
        (None, 2, 3, False),
        (None, None, 1, True),
    }


def test_empty_input(spark, raw):
    assert deduplicate_incrementally(
        spark, write_parquet_part(raw, SCHEMA, [])
    ).isEmpty()
