import random
from collections import Counter
from itertools import combinations, permutations

import pytest
from pyspark.sql.functions import col, lit

from lendloom.llm.part_enum import PartEnum
from lendloom.llm.spelling import (
    DEFAULT_SIGNATURE_SCHEME,
    generate_candidate_pairs,
    group_variants,
    extract_words,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    with_clashing_columns,
)
from tests.tables import make_df, values


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[j] + (source_char != target_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def reference_variants(counts: dict[str, int]) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if edit_distance(word, other) == 1]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    preferred_forms = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    ]


def occurrences(spark, counts: dict):
    rows = [(word,) for word, count in counts.items() for _ in range(count)]
    return with_clashing_columns(
        make_df(spark, "word string", rows).repartition(3)
    ).withColumn("n", lit(0))


def random_words(seed: int, num_samples: int) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices("aab😀ÿ￮", k=rng.randint(1, 6)))
            for _ in range(num_samples)
        }
    )


@pytest.mark.parametrize(("groups", "parts"), [(1, 4), (1, 7), (2, 3), (3, 1)])
def test_signatures_have_no_false_negatives_and_few_false_positives(
    spark, groups, parts
):
    rng = random.Random(1)
    scheme = PartEnum(2, groups, parts)
    long_words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(50)
    ]
    words_df = make_df(
        spark, "word string", [(word,) for word in random_words(1, 300) + long_words]
    )
    signatures = {
        word: set(word_signatures)
        for word, word_signatures in words_df.select(
            "word", scheme.signatures(col("word"))
        ).collect()
    }
    char_counts = {word: Counter(word) for word in signatures}
    for first, second in combinations(signatures, 2):
        if (char_counts[first] - char_counts[second]).total() + (
            char_counts[second] - char_counts[first]
        ).total() <= 2:
            assert signatures[first] & signatures[second], (first, second)
    assert (
        sum(
            bool(signatures[first] & signatures[second])
            for first, second in combinations(long_words, 2)
        )
        < 100
    )


@pytest.mark.parametrize("largest_bucket", [1, 6, 10_000])
def test_variants_match_brute_force_for_any_bucket_size(spark, largest_bucket):
    rng = random.Random(2)
    counts = {word: rng.choice([1, 1, 2, 3, 4, 8, 20]) for word in random_words(2, 600)}
    result_df = group_variants(
        occurrences(spark, counts),
        min_length=1,
        min_count=1,
        largest_bucket=largest_bucket,
    )
    assert_same_rows(result_df.collect(), reference_variants(counts))


def test_applies_thresholds_breaks_ties_and_resolves_variant_chains(spark):
    chain = {"k" * (5 + step): 3 * 2**step for step in range(7)}
    counts = {
        "colour": 3,
        "color": 6,
        "dolour": 6,
        "colours": 5,
        "colors": 4,
        "oclour": 9,
        "colo": 50,
        "colourx": 2,
    }
    result_df = group_variants(occurrences(spark, {**counts, **chain, None: 9, "": 9}))
    assert values(result_df.filter("word < 'k' OR word > 'l'")) == [
        ("color", None, "color", 6, 2, None),
        ("colors", None, "colors", 4, 2, None),
        ("colour", "color", "color", 3, 3, 6),
        ("colours", None, "colours", 5, 2, None),
        ("dolour", None, "dolour", 6, 1, None),
        ("oclour", None, "oclour", 9, 0, None),
    ]
    assert values(result_df.filter("word LIKE 'k%'"), "root") == ["k" * 11] * 7


def test_anagrams_with_shared_prefix_produce_no_candidate_pairs(spark):
    words_df = make_df(
        spark,
        "word string",
        [("interco" + "".join(suffix),) for suffix in permutations("abcdefg")],
    )
    signatures_df = words_df.withColumns(
        {"n": lit(1), "signatures": DEFAULT_SIGNATURE_SCHEME.signatures(col("word"))}
    )
    assert generate_candidate_pairs(signatures_df).count() == 0


def test_extract_words_tokenises_letter_sequences(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "ÉTÉ×x2y, l'œuf")] * 2]
    words_by_doc = {4: "x", 5: "Ünï code and wide spaces", 6: "two small words"}
    edge_case_words = {
        (doc_id, word)
        for doc_id, words in words_by_doc.items()
        for word in words.split()
    }
    repeated_words = {(None, word): 2 for word in ("ÉtÉ×x", "y", "l", "uf")}
    assert (
        row_multiset(extract_words(documents(spark, rows)), "doc_id", "word")
        == dict.fromkeys(edge_case_words, 1) | repeated_words
    )


def test_handles_very_long_texts_and_words(spark):
    long_word = "ab" * 100_000
    texts = [
        f"{long_word} " * 6 + f"{long_word[:-1]}c " * 3,
        "filler " * 200_000 + "filer " * 3,
    ]
    result_df = group_variants(
        extract_words(documents(spark, enumerate(texts)))
    ).filter("form IS NOT NULL")
    assert values(result_df, "word", "root", "form_n") == [
        (f"{long_word[:-1]}c", long_word, 6),
        ("filer", "filler", 200_000),
    ]


def test_empty_input_returns_no_rows(spark):
    assert group_variants(extract_words(documents(spark, []))).isEmpty()


def test_invalid_parameters_raise_value_error(spark):
    with pytest.raises(ValueError, match="more parts"):
        PartEnum(parts=2)
    with pytest.raises(ValueError, match="circle"):
        group_variants(occurrences(spark, {}), min_ratio=1)
