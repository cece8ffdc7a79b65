"""End-to-end pipeline tests on a synthetic corpus, with an invented word as the toxic term."""

import random
from collections import Counter
from itertools import cycle

import pyarrow as pa
import pytest

import corpus_pipeline
from lendloom.llm.tables import read_table
from lendloom.operators.lineage import materialise
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_multiset,
    random_text,
    with_clashing_columns,
    write_parquet_part,
)
from tests.tables import make_df, values

DOCUMENTS_SCHEMA = {
    "doc_id": pa.int64(),
    **dict.fromkeys(["text", "lang", "source"], pa.string()),
    "n_chars": pa.int64(),
}
LABELS_SCHEMA = {"doc_id": pa.int64(), "toxic": pa.int32()}
TOXIC_DOC_IDS = set(range(0, 240, 8))
EXACT_COPY, WITH_PASSAGE, NEAR_COPY, REPEATED_ROW, BOOK = range(300, 305)


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(21)
    texts = {
        doc_id: "\n".join(random_text(rng, 20) for _ in range(4))
        for doc_id in range(240)
    }
    texts |= {doc_id: f"{texts[doc_id]} grubwort" for doc_id in TOXIC_DOC_IDS}
    return texts | {
        EXACT_COPY: texts[1],
        WITH_PASSAGE: f"a line of its own\n{texts[2]}",
        NEAR_COPY: texts[3].replace("\n", " ") + " more",
        REPEATED_ROW: random_text(rng, 30),
        BOOK: f"{random_text(rng, 40)} " * 2000,
        **dict(enumerate(EDGE_CASE_TEXTS, 400)),
    }


@pytest.fixture(scope="module")
def folder(texts, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    rows = [
        *texts.items(),
        (REPEATED_ROW, texts[REPEATED_ROW]),
        (None, "a row without an id"),
    ]
    document_rows = [
        (*row, None, source, len(row[1] or ""))
        for row, source in zip(rows, cycle(["web", "books", None]))
    ]
    write_parquet_part(folder / "documents.parquet", DOCUMENTS_SCHEMA, document_rows)
    write_parquet_part(
        folder / "labels.parquet",
        LABELS_SCHEMA,
        [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(200)],
    )
    return folder


@pytest.fixture(scope="module")
def stages(spark, folder) -> list:
    """Return the input documents followed by the output of each stage."""
    dfs = [with_clashing_columns(read_table(spark, folder, "documents"))]
    for _, stage in corpus_pipeline.STAGES:
        dfs.append(materialise(stage(spark, dfs[-1], str(folder))))
    return dfs


def get_dropped_ids(stages: list, stage_index: int) -> set:
    return {
        doc_id
        for (doc_id,) in row_multiset(stages[stage_index - 1], "doc_id")
        - row_multiset(stages[stage_index], "doc_id")
    }


def test_all_stages_except_last_preserve_schema(stages):
    assert all(df.dtypes == stages[0].dtypes for df in stages[:-1])
    assert set(
        row_multiset(stages[4], "row", "given", "removed", "n_removed", "score")
    ) == {("extra",) * 5}


def test_drops_labelled_and_unlabelled_toxic_documents(stages):
    assert get_dropped_ids(stages, 1) == TOXIC_DOC_IDS


def test_removes_repeated_passages_and_drops_emptied_documents(stages):
    assert get_dropped_ids(stages, 2) == {EXACT_COPY}
    columns = ["doc_id", "text", "n_chars"]
    assert row_multiset(stages[2], *columns) - row_multiset(stages[1], *columns) == {
        (WITH_PASSAGE, "a line of its own", 17): 1
    }


def test_drops_near_duplicates_and_duplicate_rows(stages):
    assert get_dropped_ids(stages, 3) == {NEAR_COPY, REPEATED_ROW}
    assert row_multiset(stages[3], "doc_id")[(REPEATED_ROW,)] == 1


def test_multiline_near_duplicate_keeps_only_its_edited_line(spark):
    rng = random.Random(25)
    lines = [random_text(rng, 20) for _ in range(12)]
    edited = [*lines[:5], f"{lines[5]} more", *lines[6:]]
    docs = make_df(
        spark,
        "doc_id long, text string",
        [(1, "\n".join(lines)), (2, "\n".join(edited))],
    )
    # Line deduplication removes the shared lines first, so the next stage no longer sees a near-duplicate.
    for _, stage in corpus_pipeline.STAGES[1:3]:
        docs = materialise(stage(spark, docs, None))
    assert values(docs) == [(1, "\n".join(lines)), (2, edited[5])]


def test_packs_every_copy_in_the_mix(stages):
    copies = row_multiset(stages[4], "doc_id")
    assert set(copies.values()) == {1, 2}
    assert row_multiset(stages[5].filter("start = 0"), "doc_id") == copies
    packed_copies = Counter()
    for (doc_id, length, doc_tokens), count in row_multiset(
        stages[5], "doc_id", "length", "doc_tokens"
    ).items():
        packed_copies[(doc_id,)] += count * length / doc_tokens
    assert packed_copies == pytest.approx(copies)


def test_full_run_matches_stage_by_stage_output(spark, folder, stages):
    columns = ["doc_id", "start", "length", "ids_crc32"]
    assert row_multiset(
        corpus_pipeline.run(spark, str(folder)), *columns
    ) == row_multiset(stages[-1], *columns)


def test_empty_corpus(spark, raw):
    write_parquet_part(raw / "documents.parquet", DOCUMENTS_SCHEMA, [])
    write_parquet_part(raw / "labels.parquet", LABELS_SCHEMA, [])
    assert corpus_pipeline.run(spark, str(raw)).isEmpty()
