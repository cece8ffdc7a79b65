import random
import re
from collections import Counter
from itertools import permutations

import pytest

from lendloom.llm.filter_audit import audit_filter_orders, flag_documents
from lendloom.llm.packed_outcomes import PackedOutcomes
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, with_clashing_columns
from tests.tables import make_df, values

DOCUMENTS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int, toxic int"


def compute_flags(spark, rows, labels=()):
    docs = with_clashing_columns(
        make_df(spark, DOCUMENTS, rows).repartition(3)
    ).selectExpr("*", "1 AS toxic", "2 AS A")
    return flag_documents(docs, with_clashing_columns(make_df(spark, LABELS, labels)))


def numbered_words(distinct: int, total: int) -> str:
    return " ".join(f"w{i % distinct}" for i in range(total))


def reference_failures(doc_id: int | None, text: str, rows: list[tuple]) -> set[str]:
    words = re.findall(r"[^ \t-\r]+", text)
    checks = {
        "A": len(words) < 200,
        "B": 2 * len(set(words)) < len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(set(text) & set("#$%&*|")),
        "E": any(
            None not in (doc_id, row[0]) and row[0] < doc_id and (row[1] or "") == text
            for row in rows
        ),
    }
    return {name for name, fails in checks.items() if fails}


def reference_audit(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    """Compute the expected audit by applying the filters sequentially in every order."""
    good_ids, toxic_ids = (
        {label[0] for label in labels if label[i] == 1} - {None} for i in (1, 2)
    )
    result = []
    for partition in {lang or "" for *_, lang in rows}:
        partition_rows = [row for row in rows if (row[2] or "") == partition]
        docs = [
            (doc_id, reference_failures(doc_id, text or "", rows))
            for doc_id, text, _ in partition_rows
        ]
        steps, total_removed = [], Counter()
        for order in permutations("ABCDE"):
            remaining = docs
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[1]]
                failing = [failed for _, failed in docs if name in failed]
                removed_by_label = [
                    sum(doc_id in labelled_ids for doc_id in removed)
                    for labelled_ids in (good_ids, toxic_ids)
                ]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failing) - len(removed),
                    failing.count({name}),
                    *removed_by_label,
                )
                steps.append((name, (partition, "".join(order), step, *counts)))
                total_removed[name] += len(removed)
        result += [(*row, total_removed[name]) for name, row in steps]
    return result


def test_audit_matches_brute_force_over_all_filter_orders(spark):
    rng = random.Random(1)
    bodies = [
        numbered_words(*shape) for shape in [(5, 5), (2, 5), (300, 300), (9, 300)]
    ]
    suffixes = ["", "", " #", " " + "X" * 90, " |" + "X" * 90]
    texts = [
        rng.choice(bodies) + rng.choice(suffixes) + rng.choice(["", f"{i}"])
        for i in range(300)
    ]
    texts += [*EDGE_CASE_TEXTS, numbered_words(150_000, 300_000) + "$"]
    rows = [
        (doc_id, text, rng.choice(["en", "de", "", None]))
        for doc_id, text in enumerate(texts)
    ]
    rows += [
        rows[0],
        rows[-2],
        (None, texts[0], "en"),
        (900, numbered_words(201, 201), "nothing fails"),
    ]
    labels = [
        (rng.choice([None, *range(320)]), *rng.choices([0, 1, None], k=2))
        for _ in range(400)
    ]
    assert_same_rows(
        audit_filter_orders(compute_flags(spark, rows, labels)).collect(),
        reference_audit(rows, labels),
    )


def test_filter_boundary_values(spark):
    expected_by_text = {
        numbered_words(100, 200): "",
        numbered_words(100, 199): "A",
        numbered_words(100, 201): "B",
        "A a A a": "AC",
        "XYZ" + "😀" * 97: "A",
        "XYZÉ" + "😀" * 95: "AC",
        "a@b^c": "A",
        "100%": "AD",
    }
    flags = (
        compute_flags(
            spark,
            [(doc_id, text, "en") for doc_id, text in enumerate(expected_by_text)],
        )
        .orderBy("doc_id")
        .collect()
    )
    assert ["".join(name for name in "ABCDE" if row[name]) for row in flags] == list(
        expected_by_text.values()
    )


def test_flags_duplicates_of_a_smaller_id_across_languages(spark):
    rows = [
        (5, "same", "en"),
        (2, "same", "de"),
        (2, "same", "en"),
        (None, "same", "en"),
    ]
    rows += [(7, None, "en"), (8, "", None)]
    assert values(compute_flags(spark, rows).filter("E"), "doc_id") == [5, 8]


def test_max_counts_do_not_overflow_into_next_field():
    outcomes, max_count = PackedOutcomes(5), 2**63 - 1
    counters = outcomes.unpacked(outcomes.total([0b00001, 0], [max_count, 1]))
    assert counters["shapley"][:2] == [120 * max_count, 0] and counters["removed"][
        :2
    ] == [max_count, 0]
    assert counters["kept"][:5] == [1] * 5 and set(counters["redundant"]) == {0}


def test_custom_filters_and_labels(spark):
    rows = [(None, True, True), (None, True, None), (None, None, False)]
    flags = make_df(spark, "part int, x boolean, y boolean", rows)
    assert values(audit_filter_orders(flags, ["x", "y"], [])) == [
        (None, "xy", 1, 1, 2, 0, 1, 3),
        (None, "xy", 2, 1, 0, 1, 0, 1),
        (None, "yx", 1, 2, 1, 0, 0, 1),
        (None, "yx", 2, 1, 1, 1, 1, 3),
    ]
    with pytest.raises(ValueError, match="from 1 to 6"):
        audit_filter_orders(flags, ["x"] * 7, [])


def test_empty_input(spark):
    assert audit_filter_orders(compute_flags(spark, [])).isEmpty()
