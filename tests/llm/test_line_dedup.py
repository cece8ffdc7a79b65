import random
from collections import Counter

import pytest

from lendloom.llm.line_dedup import remove_repeated_lines
from tests.llm.corpora import EDGE_CASE_TEXTS, row_multiset, documents


def reference_line_dedup(texts: list, width: int) -> Counter:
    seen, result = set(), Counter()
    for doc_id, text in enumerate(texts):
        lines, removed_indices = text.split("\n") if text else [], set()
        for start in range(len(lines) - width + 1):
            window = tuple(lines[start : start + width])
            if window in seen and "".join(window).strip():
                removed_indices.update(range(start, start + width))
            seen.add(window)
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        result[
            doc_id,
            cleaned_text if removed_indices else text,
            len(lines),
            len(removed_indices),
        ] += 1
    return result


@pytest.mark.parametrize("width", [1, 3])
def test_matches_brute_force(spark, width):
    rng = random.Random(1)
    lines = ["a", "b", "ab", "A", "", " ", "é😀"]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(150)
    ] + 2 * EDGE_CASE_TEXTS
    cleaned = remove_repeated_lines(documents(spark, enumerate(texts)), width)
    assert row_multiset(
        cleaned, "doc_id", "text", "n_lines", "n_removed"
    ) == reference_line_dedup(texts, width)


def test_overlapping_windows_merge_and_other_columns_pass_through(spark):
    docs = documents(
        spark, [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny\nb\nc\nd\nz\na\nb")]
    )
    second_doc = remove_repeated_lines(docs).filter("doc_id = 2").first()
    assert second_doc.text == "x\ny\nz\na\nb"
    assert [tuple(span) for span in second_doc.removed] == [(1, 5), (6, 9)]
    assert second_doc.row == second_doc["a.b"] == second_doc.text_hash == "extra"


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_last(spark):
    passage = "a\nb\nc"
    cleaned = remove_repeated_lines(
        documents(spark, [(None, passage), (5, passage), (5, passage), (7, passage)])
    )
    assert row_multiset(cleaned, "doc_id", "text") == {
        (5, passage): 2,
        (7, ""): 1,
        (None, ""): 1,
    }


def test_long_text_with_many_spans(spark):
    text = "\n".join(f"{i}\na\nb\nc" for i in range(30_000))
    cleaned = remove_repeated_lines(documents(spark, [(0, text)]))
    assert row_multiset(
        cleaned, "doc_id", "text", "n_lines", "n_removed"
    ) == reference_line_dedup([text], 3)


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).isEmpty()
