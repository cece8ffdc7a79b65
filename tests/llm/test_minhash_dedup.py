import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from lendloom.llm import crowds, minhash_dedup
from lendloom.llm.minhash_dedup import (
    banding,
    drop_near_duplicates,
    find_near_duplicates,
)
from lendloom.llm.shingles import OnePermutationHasher
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    random_text,
    reference_connected_components,
    words,
)
from tests.tables import make_df


def reference_near_dedup(texts: list, percent: int) -> Counter:
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in map(words, texts)
    ]
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(
            enumerate(shingle_sets), 2
        )
        if left and 100 * len(left & right) >= percent * len(left | right)
    ]
    roots = reference_connected_components(range(len(texts)), edges)
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), root, root == doc_id)
        for doc_id, root in roots.items()
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split()
    for i in rng.sample(range(len(tokens)), n_edits):
        tokens[i] = f"edit{rng.random()}"
    return " ".join(tokens)


@pytest.fixture(scope="module")
def texts() -> list:
    """Clusters of texts with similarities on both sides of the threshold; one cluster holds a third of all rows."""
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  small\nwords",
        "two small words more",
    ]
    for size in [90] + [12] * 12:
        cluster = [random_text(rng, rng.randint(60, 160))]
        for _ in range(size):
            cluster.append(
                apply_random_edits(rng, rng.choice(cluster), rng.randint(0, 3))
            )
        texts += cluster
    long_text = random_text(rng, 40_000)
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 100),
        long_text[: len(long_text) // 2],
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("percent", "tile_shingles"), [(85, 200_000), (80, 4000)])
def test_components_match_brute_force(spark, texts, percent, tile_shingles):
    result = find_near_duplicates(
        documents(spark, enumerate(texts)), percent / 100, tile_shingles=tile_shingles
    )
    assert row_multiset(
        result, "doc_id", "n_shingles", "component_id", "kept"
    ) == reference_near_dedup(texts, percent)


def make_template_page(template: str, page: int, n_unique_words: int) -> str:
    return " ".join([template, *[f"page{page}word{i}" for i in range(n_unique_words)]])


def test_pruning_candidates_by_shared_shingles_loses_no_edges(spark, texts):
    # The template has 170 shingles, so two pages match if they have at most 30 unique words combined.
    template = random_text(random.Random(16), 174)
    pages = [
        make_template_page(template, page, n_unique)
        for page, n_unique in enumerate([*[45] * 40, *range(40, 3, -1)])
    ]
    result = find_near_duplicates(
        documents(spark, enumerate(pages + texts)), 0.85, few_strays=0
    )
    assert row_multiset(
        result, "doc_id", "n_shingles", "component_id", "kept"
    ) == reference_near_dedup(pages + texts, 85)


@pytest.fixture
def pairs(monkeypatch) -> list[int]:
    """Return a list that records the number of pairwise comparisons assigned to each star."""
    pair_counts = []
    original_in_tiles = minhash_dedup.in_tiles

    def spy_in_tiles(stars, *args):
        side_counts = row_multiset(stars, "star", "is_probe")
        pair_counts.extend(
            side_counts[star, True] * side_counts[star, False]
            for star, is_probe in side_counts
            if is_probe
        )
        return original_in_tiles(stars, *args)

    monkeypatch.setattr(minhash_dedup, "in_tiles", spy_in_tiles)
    return pair_counts


def test_pages_sharing_a_template_avoid_all_pairs_comparison(spark, pairs):
    template = random_text(random.Random(17), 174)
    n_pages = 1500
    pages = [
        make_template_page(template, page, n_unique)
        for page, n_unique in enumerate([*[20] * n_pages, 15, 15])
    ]
    result = find_near_duplicates(documents(spark, enumerate(pages)), 0.85)
    assert row_multiset(result.filter("not kept"), "doc_id", "component_id") == {
        (n_pages + 1, n_pages): 1
    }
    bands, _ = banding(0.85, 1e-4)
    assert sum(pairs) < 3 * bands * n_pages


def make_slot_pages(count: int, options: int, seed: int) -> list[str]:
    """Generate pages from a template with twelve slots, so that no shingle is unique to one page."""
    rng = random.Random(seed)
    template_parts = [
        " ".join(f"part{slot}word{i}" for i in range(16)) for slot in range(12)
    ]
    return [
        " ".join(
            f"{part} slot{slot}option{rng.randrange(options)}"
            for slot, part in enumerate(template_parts)
        )
        for _ in range(count)
    ]


def test_comparisons_scale_roughly_linearly_for_slot_filled_pages(spark, pairs):
    def count_comparisons(n_pages: int) -> int:
        pages = make_slot_pages(n_pages, options=12, seed=18)
        near_duplicate = pages[-1].replace("slot3option", "slot3choice")
        pairs.clear()
        result = find_near_duplicates(
            documents(spark, enumerate([*pages, near_duplicate])), 0.85
        )
        assert (n_pages, n_pages - 1) in row_multiset(
            result.filter("not kept"), "doc_id", "component_id"
        )
        return sum(pairs)

    assert count_comparisons(4000) < 6 * count_comparisons(1000)


@pytest.mark.parametrize("work", [(0, 1), (1, 0)], ids=["prefix buckets", "bands"])
def test_both_oversized_bucket_strategies_match_brute_force(spark, monkeypatch, work):
    cost_estimates = iter(work)
    monkeypatch.setattr(crowds, "work", lambda _: next(cost_estimates))
    pages = make_slot_pages(400, options=4, seed=19)
    result = find_near_duplicates(
        documents(spark, enumerate(pages)), 0.85, few_strays=5
    )
    expected = reference_near_dedup(pages, 85)
    assert 20 < sum(kept for *_, kept in expected) < 480
    assert (
        row_multiset(result, "doc_id", "n_shingles", "component_id", "kept") == expected
    )


def test_similar_pairs_share_a_prefix_bucket_at_any_split_depth(spark, monkeypatch):
    monkeypatch.setattr(crowds, "PLACING_COST", 0)
    monkeypatch.setattr(crowds, "WORTHWHILE_SHARE", 1)
    rng = random.Random(20)
    # Each slot option has 0 to 3 shingles, so the sets vary in size and some contain or equal others.
    slot_sizes = [[rng.randrange(4) for _ in range(5)] for _ in range(300)]
    slot_shingles = [
        {
            100 * slot + 10 * size + i
            for slot, size in enumerate(sizes, 1)
            for i in range(size)
        }
        for sizes in slot_sizes
    ]
    sets = [doc_shingles | set(range(8)) for doc_shingles in slot_shingles]
    rows = [
        (doc_id, doc_id, len(doc_shingles), shingle)
        for doc_id, doc_shingles in enumerate(sets)
        for shingle in doc_shingles
    ]
    shingles = make_df(
        spark, "doc_id long, component_id long, n_shingles long, shingle long", rows
    )
    blocks = crowds.find_shared_blocks(
        shingles.selectExpr("*", "xxhash64(doc_id) AS entry")
    )

    buckets = defaultdict(set)
    for row in crowds.build_prefix_buckets(blocks, 0.8, few_strays=3).collect():
        buckets[row.doc_id].add(row.bucket)
    all_pairs = list(combinations(range(len(sets)), 2))
    similar_pairs = {
        (a, b)
        for a, b in all_pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }
    candidate_pairs = {(a, b) for a, b in all_pairs if buckets[a] & buckets[b]}
    assert (
        len(similar_pairs) > 100
        and similar_pairs <= candidate_pairs
        and len(candidate_pairs) < len(all_pairs) / 10
    )


def test_finds_edge_at_threshold_between_two_leaves_of_a_star(spark, monkeypatch):
    # One band of one row puts all four documents in the same bucket, whose hub is not similar enough to any other.
    monkeypatch.setattr(minhash_dedup, "banding", lambda *_: (1, 1))
    texts = [
        " ".join(f"w{i}" for i in range(size + 4)) for size in (140, 170, 200, 236)
    ]
    result = find_near_duplicates(documents(spark, enumerate(texts)), 0.85)
    assert dict(result.select("doc_id", "component_id").collect()) == {
        0: 0,
        1: 1,
        2: 1,
        3: 3,
    }


def test_keeps_one_row_per_group_and_passes_through_null_ids(spark):
    text = random_text(random.Random(7), 50)
    docs = documents(
        spark, [(1, text), (1, text), (2, text.replace("k", "K")), (None, text)]
    )
    deduplicated = drop_near_duplicates(
        docs.union(documents(spark, [(3, None), (4, None), (4, "other")]))
    )
    assert deduplicated.columns == docs.columns
    assert row_multiset(deduplicated, "doc_id") == {
        (1,): 1,
        (None,): 1,
        (3,): 1,
        (4,): 1,
    }


@pytest.mark.parametrize("size", [5, 60, 3000])
def test_signature_agreement_estimates_jaccard_regardless_of_empty_bins(size):
    rng = np.random.default_rng(8)
    hasher = OnePermutationHasher(32, 8)
    agreement = []
    for union in rng.integers(0, 2**64, (200, size), np.uint64):
        first = np.sort(union[size // 5 :])
        second = np.sort(union[: -size // 5])
        assert set(hasher.signature(first)) <= set(first)
        agreement.append((hasher.signature(first) == hasher.signature(second)).mean())
    assert np.mean(agreement) == pytest.approx(0.6, abs=0.015)


@pytest.mark.parametrize("threshold", [0.3, 0.8, 0.85, 0.99, 1])
def test_banding_meets_false_negative_rate(threshold):
    bands, rows = banding(threshold, 1e-4)
    assert (1 - threshold**rows) ** bands <= 1e-4


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
