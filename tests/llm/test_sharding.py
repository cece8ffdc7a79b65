import random
import zlib
from collections import Counter, defaultdict
from itertools import groupby

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, lit, xxhash64

from lendloom.llm import queries
from lendloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import CLASHING_NAMES, EDGE_CASE_TEXTS, documents, random_text
from tests.probes import physical_plan
from tests.tables import values


def text_size_bytes(text: str | None) -> int:
    return len((text or "").encode()) + 1


def shard_and_verify(
    spark, rows: list[tuple], num_shards: int, **options
) -> list[list]:
    """Return each shard's texts in slot order, asserting that every row appears once and shard sizes are balanced."""
    assigned = assign_shards(
        documents(spark, rows), num_shards, col("text"), **options
    ).collect()
    assert Counter((row.doc_id, row.payload) for row in assigned) == Counter(rows)
    assert all(row.size == text_size_bytes(row.payload) for row in assigned)
    shards = [
        sorted((row.slot, row.payload) for row in assigned if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert [slot for shard in shards for slot, _ in shard] == [
        slot for shard in shards for slot in range(len(shard))
    ]
    target_size = sum(row.size for row in assigned) / num_shards
    max_row_size = max(row.size for row in assigned)
    shard_sizes = [sum(text_size_bytes(text) for _, text in shard) for shard in shards]
    assert sum(shard_sizes) == pytest.approx(target_size * num_shards)
    assert all(
        abs(size - target_size)
        <= max(options.get("tolerance", 0.01) * target_size, max_row_size)
        for size in shard_sizes
    )
    return [[text for _, text in shard] for shard in shards]


def varied_texts(seed: int, num_texts: int) -> list[str]:
    rng = random.Random(seed)
    return [f"{i} {'é' * int(rng.lognormvariate(3, 1))}" for i in range(num_texts)]


def test_shards_are_contiguous_hash_ranges_and_keep_small_duplicate_groups_together(
    spark,
):
    texts = varied_texts(1, 20_000)
    texts += [text for text in texts[:3000] if len(text) < 50] * 2
    shards = shard_and_verify(spark, list(enumerate(texts)), 7, seed=5)
    sort_keys = dict(
        documents(spark, enumerate(texts))
        .select("text", xxhash64(lit(5), "text"))
        .collect()
    )
    assert [text for shard in shards for text in shard] == sorted(
        texts, key=sort_keys.get
    )
    assert sum(len(set(shard)) for shard in shards) == len(set(texts))


@pytest.mark.parametrize("ids", [range(10_000, 16_000), [None] * 6000])
def test_hot_key_is_split_across_adjacent_shards(spark, ids):
    hot_text = "the same page again " * 3
    shards = shard_and_verify(
        spark,
        [*enumerate(varied_texts(2, 5000)), *[(doc_id, hot_text) for doc_id in ids]],
        8,
    )
    assert sum(hot_text in shard for shard in shards) >= 4
    assert [
        text for text, _ in groupby(text for shard in shards for text in shard)
    ].count(hot_text) == 1


def test_supports_more_shards_than_split_points_per_sample(spark):
    assert all(
        shard_and_verify(
            spark, [(i, f"{i:06}") for i in range(30_000)], 1500, tolerance=0.3
        )
    )


def test_handles_edge_case_rows_and_document_larger_than_shard(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "x"),
        (None, "x"),
        (4, "x"),
        (9, random_text(random.Random(3), 200_000)),
    ]
    assert [] in shard_and_verify(spark, rows, 8, most_rows=1)
    assert len(shard_and_verify(spark, rows, 1)[0]) == len(rows)


def test_assignment_depends_on_seed_but_not_input_partitioning(spark):
    docs_df = documents(spark, enumerate(varied_texts(4, 2000) + ["copy"] * 3000))
    baseline, repartitioned, reseeded = (
        values(assign_shards(df, 4, lit(0), seed=seed), "doc_id", "shard", "slot")
        for df, seed in [
            (docs_df, 0),
            (docs_df.orderBy(desc("doc_id")).repartition(7), 0),
            (docs_df, 1),
        ]
    )
    assert baseline == repartitioned != reseeded


def test_write_shards_writes_full_rows_in_slot_order(spark, tmp_path):
    texts = varied_texts(5, 3000)
    docs_df = documents(spark, enumerate(texts)).withColumns(
        {"shard": lit("x"), "payload": lit(1), "range": lit(2)}
    )
    write_shards(docs_df, str(tmp_path / "shards"), 3)
    written_rows = []
    for shard in range(3):
        rows = pq.read_table(
            sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        ).to_pylist()
        assert [row["slot"] for row in rows] == list(range(len(rows)))
        assert {rows[0][name] for name in CLASHING_NAMES} == {"extra"} and rows[0][
            "range"
        ] == 2
        written_rows += [(row["doc_id"], row["text"]) for row in rows]
    assert sorted(written_rows) == list(enumerate(texts))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 8, lit(0)).isEmpty()


def test_sample_corpus_is_sharded_evenly_with_one_shuffle(spark, large_dir):
    result_df = queries.document_shards(spark, large_dir)
    assert physical_plan(result_df, "simple").count("- Exchange") == 1
    texts = dict(
        zip(
            *pq.read_table(f"{large_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )
    shard_sizes = defaultdict(int)
    for row in result_df.collect():
        text = texts.pop(row.doc_id) or ""
        assert (row.size, row.text_crc32) == (
            text_size_bytes(text),
            zlib.crc32(text.encode()),
        )
        assert (row.law, row.grown_shard) == ("bytes", None)
        shard_sizes[row.shard] += row.size
    assert (
        not texts
        and sorted(shard_sizes) == list(range(8))
        and max(shard_sizes.values()) < 1.1 * min(shard_sizes.values())
    )
