"""Near-duplicate detection for embeddings using an inverted file index with product quantisation (IVF-PQ).

Identical vectors are deduplicated before indexing. Each vector is assigned to one inverted list and probes nearby
lists. The full vector is shuffled only to its assigned list, and its compact PQ code to the lists it probes. Within
each list, asymmetric distances between codes and member vectors shortlist the vectors that have a candidate match.
The distance threshold is widened by each code's quantisation error, so quantisation adds no false negatives. Only
shortlisted vectors are then fetched for reranking by exact cosine similarity.

Pairs are never shuffled: each tile of a list is reduced to one link count and one edge per vector.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    exists,
    explode,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from lendloom.llm.batches import get_data_and_offsets, ship_package_to_executors
from lendloom.llm.quantiser import ProductQuantiser, split_row_blocks, l2_normalise
from lendloom.llm.tiles import TILE_KEY_COLUMNS, in_tiles
from lendloom.llm.vector_index import (
    MAX_CENTROID_BYTES,
    as_matrix,
    encode_vectors,
    fit_quantiser,
)
from lendloom.operators.components import connected_components
from lendloom.operators.joins import lookup_join, bloom_prefilter
from lendloom.operators.lineage import materialise, materialise_only_result

MAX_TILE_VECTORS = 1500
# PQ codes are smaller than full vectors, so this many codes count as one vector towards the tile size limit.
_CODES_PER_VECTOR = 8


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    *,
    recall: float = 0.999,
    sample_size: int = 30_000,
    centroid_bytes: int = MAX_CENTROID_BYTES,
    tile_vectors: int = MAX_TILE_VECTORS,
) -> DataFrame:
    """Cluster near-duplicate embeddings and flag the rows to keep.

    Return one row per input row with ``vec_id``, ``n_links`` (the number of other rows it is linked to),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether it has that id).

    Two rows are linked if the cosine similarity of their ``embedding`` values, computed in double precision, is at
    least ``threshold``. The quantiser is fitted on samples of ``sample_size`` distinct vectors. The number of
    inverted lists is the square root of the distinct vector count, capped so that the broadcast centroids fit in
    ``centroid_bytes``; beyond that cap, the lists grow longer. Enough lists are probed to achieve ``recall`` for
    pairs exactly at the threshold. A ``recall`` of 1 guarantees that every pair is found.

    Rows are never linked if their id is null or their vector is null, empty, all zeros or contains a null or
    non-finite element. Vectors of different lengths are never linked to each other. Exact duplicate rows are linked,
    and rows with the same id belong to the same component. Other columns are not read. Empty input produces an
    empty result.
    """
    ship_package_to_executors(embeddings.sparkSession)
    rows = _with_digests(embeddings)
    distinct_vectors = materialise(
        rows.dropna(subset=["digest"])
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            any_value("vector").alias("vector"),
        )
        .withColumns({"entry": monotonically_increasing_id(), "length": size("vector")})
    )
    quantiser, margin = fit_quantiser(
        distinct_vectors,
        _cosine_to_distance(threshold),
        recall,
        sample_size,
        centroid_bytes,
    )
    quantiser_bc = embeddings.sparkSession.sparkContext.broadcast(quantiser)

    def find_matches() -> DataFrame:
        index = materialise(
            encode_vectors(distinct_vectors.drop("digest"), quantiser_bc, margin)
        )
        return _rerank(
            index,
            materialise(_find_candidates(index, quantiser_bc, threshold, tile_vectors)),
            threshold,
            tile_vectors,
        )

    matches = materialise_only_result(find_matches)

    link_totals = lookup_join(
        distinct_vectors.drop("vector"),
        matches.groupBy("entry").agg(F.sum("links").alias("links")),
        ["entry"],
    )
    n_links = zeroifnull(col("copies") - 1) + zeroifnull("links")
    row_link_counts = materialise(
        lookup_join(rows, link_totals, ["digest"]).select(
            "vec_id", "node", n_links.alias("n_links")
        )
    )
    edges = matches.select("node", "other").union(
        row_link_counts.select("node", "vec_id").dropna()
    )
    components = connected_components(edges).select(
        col("node").alias("vec_id"), "component"
    )
    component_id = coalesce("component", "vec_id")
    return lookup_join(row_link_counts, components, ["vec_id"]).select(
        "vec_id",
        "n_links",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``vector`` and its 128-bit hash ``digest``, which is null if the id or vector is invalid."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    digest = concat_ws(":", F.hex(xxhash64(vector)), F.hex(xxhash64(lit(1), vector)))
    return embeddings.select(
        col("vec_id").cast("long"),
        vector.alias("vector"),
        when(is_valid, digest).alias("digest"),
    )


def _cosine_to_distance(threshold: float) -> float:
    """Convert cosine similarity to Euclidean distance between unit vectors, with a tolerance for float32 rounding."""
    return min(math.sqrt(2 - 2 * threshold) + 0.01, 2)


def _group_into_tiles(
    rows: DataFrame, weight: Column, tile_vectors: int
) -> GroupedData:
    return in_tiles(rows, ["list", "length"], "entry", weight, tile_vectors).groupBy(
        "list", "length", *TILE_KEY_COLUMNS
    )


def _sort_members_first(tile: pa.Table) -> tuple[pa.Table, int]:
    """Return the tile sorted with members before probes, and the number of members."""
    return tile.sort_by("is_probe"), len(tile) - int(tile["is_probe"].to_numpy().sum())


def _find_candidates(
    index: DataFrame, quantiser_bc: Broadcast, threshold: float, tile_vectors: int
) -> DataFrame:
    """Return each ``entry`` that has a candidate match.

    The ``meetings`` column holds the inverted lists where it has one, and whether it is a probe or a member in each.
    """
    members = index.select("entry", "length", col("home").alias("list"), "vector")
    probes = index.select(
        "entry", "length", explode("lists").alias("list"), "home", "code", "error"
    )
    rows = members.withColumn("is_probe", lit(False)).unionByName(
        probes.withColumn("is_probe", lit(True)), allowMissingColumns=True
    )
    tiles = _group_into_tiles(
        rows, when(col("is_probe"), 1 / _CODES_PER_VECTOR).otherwise(1), tile_vectors
    )
    candidates = tiles.applyInArrow(
        lambda tile: _prefilter_tile(tile, quantiser_bc.value, threshold),
        "entry long, list int, is_probe boolean",
    )
    return candidates.groupBy("entry").agg(
        collect_set(struct("list", "is_probe")).alias("meetings")
    )


def _prefilter_tile(
    tile: pa.Table, quantiser: ProductQuantiser, threshold: float
) -> pa.Table:
    """Filter a tile to rows in a member-probe pair that may meet the threshold, based on approximate PQ distances."""
    tile, n_members = _sort_members_first(tile)
    has_candidate = np.zeros(len(tile), bool)
    if 0 < n_members < len(tile):
        members = tile[:n_members]
        probes = tile[n_members:]
        queries = l2_normalise(as_matrix(members["vector"]))
        member_ids = members["entry"].to_numpy()
        codes = get_data_and_offsets(probes["code"].combine_chunks())[0].reshape(
            len(probes), -1
        )
        probe_ids, assigned_lists, errors = (
            probes[name].to_numpy() for name in ("entry", "home", "error")
        )
        for block in split_row_blocks(len(probes), len(members)):
            distances = quantiser.asymmetric_distances(
                codes[block], queries, assigned_lists[block]
            )
            is_candidate = (
                distances <= _cosine_to_distance(threshold) + errors[block, None]
            ) & (probe_ids[block, None] != member_ids)
            has_candidate[:n_members] |= is_candidate.any(axis=0)
            has_candidate[n_members:][block] = is_candidate.any(axis=1)
    return tile.select(["entry", "list", "is_probe"]).filter(has_candidate)


def _rerank(
    index: DataFrame, shortlist: DataFrame, threshold: float, tile_vectors: int
) -> DataFrame:
    prefiltered_index = bloom_prefilter(
        index.drop("code", "error"), "entry", shortlist.select("entry")
    )
    candidate_vectors = materialise(
        lookup_join(prefiltered_index, shortlist, ["entry"], "inner")
    )
    tiles = _group_into_tiles(
        candidate_vectors.select("*", inline("meetings")).drop("meetings"),
        lit(1),
        tile_vectors,
    )
    return tiles.applyInArrow(
        lambda tile: _find_tile_edges(tile, threshold),
        "entry long, links long, node long, other long",
    )


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector's link count and the smallest node reachable from it (``other``) within the tile."""
    tile, n_members = _sort_members_first(tile)
    entry_ids, node_ids, copy_counts = (
        tile[name].to_numpy() for name in ("entry", "node", "copies")
    )
    edge_index = np.empty((2, 0), np.intp)
    if 0 < n_members < len(tile):
        member_idx, probe_idx = _find_similar_pairs(
            tile[:n_members], tile[n_members:], threshold
        )
        edge_index = np.stack([member_idx, probe_idx + n_members])
    link_counts = np.bincount(
        edge_index.ravel(), copy_counts[edge_index[::-1].ravel()], len(tile)
    ).astype(np.int64)

    labels = node_ids.copy()
    while not np.array_equal(*labels[edge_index]):
        np.minimum.at(labels, edge_index.ravel(), labels[edge_index[::-1].ravel()])
    return pa.table(
        {"entry": entry_ids, "links": link_counts, "node": node_ids, "other": labels}
    ).filter(link_counts > 0)


def _find_similar_pairs(
    members: pa.Table, probes: pa.Table, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of linked member-probe pairs, excluding pairs counted in another inverted list."""
    member_ids = members["entry"].to_numpy()
    probe_ids = probes["entry"].to_numpy()
    similarities = (
        l2_normalise(as_matrix(members["vector"]))
        @ l2_normalise(as_matrix(probes["vector"])).T
    )
    member_idx, probe_idx = np.nonzero(
        (similarities >= threshold) & (member_ids[:, None] != probe_ids)
    )

    # If the member also probes the probe's assigned list, the pair is found twice. Deduplicate by keeping the
    # occurrence where the member has the smaller entry id.
    assigned_lists, assigned_list_idx = np.unique(
        probes["home"].to_numpy(), return_inverse=True
    )
    parent_idx = pc.list_parent_indices(members["lists"]).to_numpy()
    probed_lists = pc.list_flatten(members["lists"]).to_numpy()
    is_assigned_list = np.isin(probed_lists, assigned_lists)
    probed_by_member = np.zeros((len(members), len(assigned_lists)), bool)
    probed_by_member[
        parent_idx[is_assigned_list],
        np.searchsorted(assigned_lists, probed_lists[is_assigned_list]),
    ] = True
    keep_mask = ~probed_by_member[member_idx, assigned_list_idx[probe_idx]] | (
        member_ids[member_idx] < probe_ids[probe_idx]
    )
    return member_idx[keep_mask], probe_idx[keep_mask]
