import math

import numpy as np
import pytest

from lendloom.llm import embedding_dedup
from lendloom.llm.batches import ship_package_to_executors
from lendloom.llm.embedding_dedup import find_near_duplicates
from lendloom.llm.quantiser import ProductQuantiser, l2_normalise
from lendloom.llm.vector_index import fit_quantiser
from tests.llm.corpora import (
    row_multiset,
    reference_connected_components,
    with_clashing_columns,
)
from tests.tables import make_df, values


def embeddings(spark, rows):
    return with_clashing_columns(
        make_df(spark, "vec_id long, embedding array<float>", list(rows)).repartition(3)
    )


def vectors_at_cosine(
    rng: np.random.Generator, vectors: np.ndarray, cosines: np.ndarray
) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]


def reference_adjacency_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = l2_normalise(vectors)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def test_edges_and_components_match_brute_force_with_skewed_cluster_across_tiles(spark):
    rng = np.random.default_rng(9)
    base_vectors = l2_normalise(rng.normal(size=(400, 30)))
    hot_cluster = vectors_at_cosine(
        rng, base_vectors[[0] * 300], rng.uniform(0.96, 1, 300)
    )
    chain = [
        math.cos(step / 4) * np.eye(30)[0] + math.sin(step / 4) * np.eye(30)[1]
        for step in range(12)
    ]
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, hot_cluster, chain, hot_cluster[:40], 7 * base_vectors[:50]]
        ).astype(np.float32)
    )

    adjacency = reference_adjacency_matrix(vectors)
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, root == vec_id)
        for vec_id, root in roots.items()
    ]
    result = find_near_duplicates(
        embeddings(spark, enumerate(vectors.tolist())), recall=1, tile_vectors=64
    )
    assert values(result) == expected


def test_recall_just_above_threshold_with_index_fitted_on_sample(spark):
    rng = np.random.default_rng(10)
    base_vectors = l2_normalise(rng.normal(size=(3000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            vectors_at_cosine(rng, base_vectors, rng.uniform(0.945, 0.955, 3000)),
        ]
    ).astype(np.float32)
    result = find_near_duplicates(
        embeddings(spark, enumerate(vectors.tolist())), sample_size=1500
    )
    degrees = np.array(values(result, "vec_id", "n_links"))[:, 1]
    true_degrees = reference_adjacency_matrix(vectors).sum(axis=1)
    assert (degrees <= true_degrees).all()
    assert degrees.sum() >= 0.99 * true_degrees.sum() > 2000


def test_asymmetric_distance_error_is_bounded_by_quantisation_error():
    vectors = l2_normalise(np.random.default_rng(11).normal(size=(2000, 20)))
    quantiser = ProductQuantiser.fit(vectors[:1000], 40, spacing=0.3)
    list_ids, distances = quantiser.locate(vectors)
    assert (
        1
        < (distances <= quantiser.sufficient_margin(vectors[1000:], 0.3, 0.99))
        .sum(axis=1)
        .mean()
        < 15
    )
    members = vectors[list_ids == 3]
    codes, errors = quantiser.encode(members, np.full(len(members), 3))
    exact_distances = np.linalg.norm(members[:, None] - vectors, axis=2)
    assert (
        np.abs(quantiser.asymmetric_distances(codes, vectors, 3) - exact_distances)
        <= errors[:, None] + 1e-3
    ).all()


def test_asymmetric_distances_match_reconstructed_vectors_across_inverted_lists():
    vectors = l2_normalise(np.random.default_rng(12).normal(size=(600, 24)))
    quantiser = ProductQuantiser.fit(vectors, 20, spacing=0.3)
    list_ids, _ = quantiser.locate(vectors)
    codes, _ = quantiser.encode(vectors, list_ids)
    residuals = [
        np.concatenate([codebook[i] for codebook, i in zip(quantiser.codebooks, code)])
        for code in codes
    ]
    exact_distances = np.linalg.norm(
        (quantiser.centroids[list_ids] + residuals)[:, None] - vectors[:50], axis=2
    )
    assert np.allclose(
        quantiser.asymmetric_distances(codes, vectors[:50], list_ids),
        exact_distances,
        atol=2e-3,
    )


def test_list_count_scales_with_table_size_up_to_centroid_memory_limit(spark):
    ship_package_to_executors(spark)
    vectors = np.random.default_rng(13).normal(size=(10_000, 14)).tolist()
    rows = [(f"{i:05}", 14, vector) for i, vector in enumerate(vectors)]
    df = make_df(spark, "digest string, length int, vector array<float>", rows)
    # The sample alone supports only 10 inverted lists, while the target for the full table is 100.
    centroids = fit_quantiser(df, 0.3, 1, sample_size=160)[0].centroids
    assert 85 <= len(centroids) <= 100
    assert np.array_equal(
        fit_quantiser(df.repartition(5), 0.3, 1, sample_size=160)[0].centroids,
        centroids,
    )
    capped_quantiser, _ = fit_quantiser(
        df, 0.3, 1, sample_size=160, centroid_bytes=2560
    )
    assert 2000 < capped_quantiser.centroids.nbytes <= 2560


def test_lists_fitted_per_region_keep_full_recall_with_skewed_region(spark):
    rng = np.random.default_rng(14)
    base_vectors = l2_normalise(rng.normal(size=(700, 24)))
    neighbours = vectors_at_cosine(
        rng, base_vectors[[0] * 600 + list(range(500))], rng.uniform(0.94, 1, 1100)
    )
    vectors = rng.permutation(np.vstack([base_vectors, neighbours]).astype(np.float32))
    result = find_near_duplicates(
        embeddings(spark, enumerate(vectors.tolist())), recall=1, sample_size=80
    )
    assert values(result, "vec_id", "n_links") == list(
        enumerate(reference_adjacency_matrix(vectors).sum(axis=1))
    )


def test_only_vectors_with_candidates_are_fetched_for_reranking(spark, monkeypatch):
    rng = np.random.default_rng(15)
    base_vectors = l2_normalise(rng.normal(size=(3000, 64)))
    vectors = np.vstack(
        [base_vectors, vectors_at_cosine(rng, base_vectors[:50], np.full(50, 0.97))]
    ).astype(np.float32)
    original_rerank = embedding_dedup._rerank
    shortlist_sizes = []

    def rerank_spy(index, shortlist, *args):
        shortlist_sizes.append(shortlist.count())
        return original_rerank(index, shortlist, *args)

    monkeypatch.setattr(embedding_dedup, "_rerank", rerank_spy)
    result = find_near_duplicates(
        embeddings(spark, enumerate(vectors.tolist())), recall=1
    )
    assert result.filter("n_links = 1").count() == 100
    assert 100 <= shortlist_sizes[0] < 150


def test_invalid_vectors_are_singletons_and_duplicate_rows_match_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *enumerate(2 * invalid_vectors),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [3e38, 1e30]),
        (22, [1e-44, 0.0]),
    ]
    result = find_near_duplicates(
        embeddings(spark, [*rows, (23, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])])
    )
    singletons = {(vec_id, 0, vec_id, True): 1 for vec_id in [*range(12), 23, None]}
    assert row_multiset(result, *result.columns) == {
        **singletons,
        (20, 3, 20, True): 2,
        (21, 3, 20, False): 1,
        (22, 3, 20, False): 1,
    }


@pytest.mark.parametrize("rows", [[], [(1, [0.5])]])
def test_handles_empty_table_and_single_vector(spark, rows):
    assert values(find_near_duplicates(embeddings(spark, rows))) == [
        (1, 0, 1, True)
    ] * len(rows)
