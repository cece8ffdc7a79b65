"""Near-duplicate detection with MinHash LSH, verifying every edge against the full shingle sets.

1. Compute each document's band keys in one pass. Documents with identical shingle sets share one representative.
2. Within each bucket, compare every document only with the smallest ID (the hub): a star graph, not all pairs.
3. A star misses edges between its leaves (``tips``). So if a bucket still spans several components, documents
   outside the largest one (``strays``) become star centres too. Every pair that shares a bucket is resolved.
4. Pages generated from one template skew a bucket without being near-duplicates, and would all become centres.
   In such buckets, first count each document's shingles that occur in other components. This gives an upper bound
   on its similarity to all of them, and only documents that can still reach the threshold are compared.
5. Pages made entirely of common boilerplate pass that bound. They move from their band buckets to the small buckets
   of ``crowds.build_prefix_buckets``, which are built once for all bands and never separate a similar pair.

Comparisons run in tiles of bounded size and return only the edges that connect two components.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count_if,
    explode,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from lendloom.llm import crowds
from lendloom.llm.batches import (
    split_batches_by_size,
    lengths_to_offsets,
    sum_segments,
    ship_package_to_executors,
)
from lendloom.llm.expressions import text_or_empty
from lendloom.llm.shingles import OnePermutationHasher, iter_shingle_sets
from lendloom.llm.tiles import TILE_KEY_COLUMNS, in_tiles
from lendloom.operators.components import connected_components, build_star_edges
from lendloom.operators.joins import broadcast_if_small, lookup_join
from lendloom.operators.lineage import materialise, materialise_only_result
from lendloom.operators.ranking import first_per_key
from lendloom.operators.reshape import explode_records

SIGNATURE_BINS = 256
MAX_TILE_SHINGLES = 200_000
# Up to this many star centres per bucket, comparing is cheaper than pruning. The edges are the same either way.
MINORITY_COUNT_THRESHOLD = 100


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    *,
    miss_rate: float = 1e-4,
    tile_shingles: int = MAX_TILE_SHINGLES,
    few_strays: int = MINORITY_COUNT_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Words are ASCII-lowercased. Two documents are connected if the Jaccard similarity of their shingle sets is at
    least ``threshold``. A component's ID is its smallest ``doc_id``, which is the document kept. ``miss_rate`` is
    the probability that a pair exactly at the threshold shares no bucket; more similar pairs are missed far less often.

    Texts are never truncated. Null and empty texts, and rows with a null ID, match nothing and are kept. Rows that
    share an ID are treated as one document: each produces an output row, all in the same component. Other columns
    are not read. Empty input returns an empty result.
    """
    ship_package_to_executors(docs.sparkSession)
    docs = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    signatures = materialise(
        _compute_signatures(
            docs, shingle_words, OnePermutationHasher(*banding(threshold, miss_rate))
        )
    )
    eligible = signatures.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    buckets = materialise(
        _find_candidate_buckets(first_per_key(eligible, ["set_digest"], ["doc_id"]))
    )
    candidate_ids = broadcast_if_small(buckets.select("doc_id").distinct())
    texts = materialise(
        lookup_join(docs, candidate_ids, ["doc_id"], "left_semi").distinct()
    )

    def find_verified_edges(stars: DataFrame) -> DataFrame:
        tiles = in_tiles(
            materialise(stars),
            ["star"],
            "doc_id",
            col("n_shingles") + 100,
            tile_shingles,
        )
        grouped = lookup_join(tiles, texts, ["doc_id"], "inner").groupBy(
            "star", *TILE_KEY_COLUMNS
        )
        return grouped.applyInArrow(
            lambda tile: _find_tile_edges(tile, shingle_words, threshold),
            "node long, other long",
        )

    exact_match_edges = build_star_edges(
        eligible.select(col("doc_id").alias("node"), col("set_digest").alias("token"))
    )
    components = connected_components(
        exact_match_edges.union(find_verified_edges(_build_hub_stars(buckets)))
    )
    leaves = (
        buckets.filter(col("doc_id") != col("hub"))
        .drop("hub")
        .withColumn("component_id", col("doc_id"))
    )
    unresolved = materialise(
        crowds.with_minority_counts(_update_component_ids(leaves, components))
    ).withColumns({"shared": col("n_shingles"), "side": col("component_id")})
    if not unresolved.filter(col("strays") > few_strays).isEmpty():
        unresolved = materialise_only_result(
            partial(
                _refine_skewed_buckets,
                unresolved,
                texts,
                shingle_words,
                threshold,
                few_strays,
            )
        )
    merged_components = connected_components(
        find_verified_edges(_build_cross_component_stars(unresolved, threshold))
    )

    labelled = signatures.select(
        "doc_id", "n_shingles", col("doc_id").alias("component_id")
    )
    labelled = _update_component_ids(
        _update_component_ids(labelled, components), merged_components
    )
    return labelled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` keeps, deduplicated by non-null ``doc_id``."""
    decisions = find_near_duplicates(docs, threshold, shingle_words).dropna(
        subset=["doc_id"]
    )
    id_counts = decisions.groupBy("doc_id", "kept").count()
    flagged_ids = broadcast_if_small(
        id_counts.filter(~col("kept") | (col("count") > 1)).drop("count")
    )
    rows = docs.select("doc_id", struct("*").alias("row"))
    deduplicated = lookup_join(rows, flagged_ids, ["doc_id"], "left_anti")
    if not (duplicate_ids := flagged_ids.filter("kept")).isEmpty():
        deduplicated = deduplicated.union(
            first_per_key(
                lookup_join(rows, duplicate_ids, ["doc_id"], "left_semi"),
                ["doc_id"],
                ["row.text"],
            )
        )
    return deduplicated.select("row.*")


def banding(threshold: float, miss_rate: float) -> tuple[int, int]:
    """Return the most selective (bands, rows per band) that meets ``miss_rate`` within ``SIGNATURE_BINS``."""
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("The threshold and the miss rate must lie between 0 and 1.")
    for rows in range(16, 0, -1):
        bands = (
            1
            if threshold == 1
            else math.ceil(math.log(miss_rate) / math.log1p(-(threshold**rows)))
        )
        if bands * rows <= SIGNATURE_BINS:
            break
    return bands, rows


def _compute_signatures(
    docs: DataFrame, shingle_words: int, hasher: OnePermutationHasher
) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            shingle_sets = list(iter_shingle_sets(batch["text"], shingle_words))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                    "set_digest": pa.array(
                        map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "band_keys": pa.array(
                        map(hasher.band_keys, shingle_sets), pa.list_(pa.int64())
                    ),
                }
            )

    return docs.mapInArrow(
        hash_batches,
        "doc_id long, n_shingles long, set_digest binary, band_keys array<long>",
    )


def _find_candidate_buckets(signatures: DataFrame) -> DataFrame:
    """Return the members of all buckets with multiple documents, each with the bucket's smallest ID as ``hub``."""
    members = signatures.select(
        "doc_id", "n_shingles", explode("band_keys").alias("bucket")
    )
    id_ranges = members.groupBy("bucket").agg(
        F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")
    )
    return lookup_join(
        members,
        id_ranges.filter(col("hub") < col("last")).drop("last"),
        ["bucket"],
        "inner",
    )


def _build_hub_stars(buckets: DataFrame) -> DataFrame:
    """Build one star per hub, so documents that collide in several bands are compared only once."""
    is_hub = col("doc_id") == col("hub")
    stars = buckets.select(
        col("hub").alias("star"), "doc_id", "n_shingles", is_hub.alias("is_probe")
    )
    return stars.distinct().withColumn("component_id", col("doc_id"))


def _refine_skewed_buckets(
    tips: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    threshold: float,
    few_strays: int,
) -> DataFrame:
    """For leaves in skewed buckets, count the shingles ``shared`` with such leaves in other components.

    These leaves move to prefix buckets unless their band buckets are cheaper to process. Prefix buckets resolve
    every pair among them, so in the remaining small buckets they all get the same ``side``, null.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            shingle_sets = list(iter_shingle_sets(batch["text"], shingle_words))
            sizes = pa.array(map(len, shingle_sets), pa.int64())
            row_indices = np.repeat(np.arange(len(shingle_sets)), sizes)
            rows = (
                batch.select(["entry", "doc_id", "component_id"])
                .append_column("n_shingles", sizes)
                .take(row_indices)
            )
            yield rows.append_column(
                "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
            )

    skewed_buckets = tips.filter(col("strays") > few_strays)
    small_buckets = tips.filter(col("strays") <= few_strays)
    skewed_docs = broadcast_if_small(
        skewed_buckets.select("doc_id", "component_id").distinct()
    )
    entries = lookup_join(texts, skewed_docs, ["doc_id"], "inner").withColumn(
        "entry", xxhash64("doc_id", "text")
    )
    schema = "entry long, doc_id long, component_id long, n_shingles long, shingle long"
    blocks = crowds.find_shared_blocks(entries.mapInArrow(explode_shingles, schema))
    prefix_buckets = crowds.build_prefix_buckets(
        blocks, threshold, few_strays
    ).withColumn("side", col("component_id"))
    if crowds.work(prefix_buckets) < crowds.work(skewed_buckets):
        flagged = lookup_join(
            small_buckets,
            skewed_docs.select("doc_id", lit(True).alias("in_crowd")),
            ["doc_id"],
        )
        side = when(col("in_crowd").isNull(), col("side"))
        return (
            flagged.withColumn("side", side)
            .drop("in_crowd")
            .unionByName(prefix_buckets)
        )
    # An ID with several texts uses their maximum shared count, which can only loosen the bound.
    with_max_shared = lookup_join(
        skewed_buckets,
        blocks.groupBy("doc_id").agg(F.max("shared").alias("most")),
        ["doc_id"],
        "inner",
    )
    return small_buckets.unionByName(
        with_max_shared.withColumn("shared", least("most", "n_shingles")).drop("most")
    )


def _build_cross_component_stars(tips: DataFrame, threshold: float) -> DataFrame:
    """Build stars covering every pair of leaves in a bucket that differ in ``side`` and could reach the threshold.

    A document has at most ``shared`` shingles in common with any other, and the rest are unique to it. In a matching
    pair, the document with fewer unique shingles is *close*: it would reach the threshold even with twice as many.
    So close leaves outside the bucket's main side are compared with the whole bucket, and the other leaves outside
    it only with the close leaves of the main side.
    """
    min_jaccard = Fraction(str(threshold))
    n_shared = col("shared")
    n_unique = col("n_shingles") - col("shared")
    can_match, is_close = (
        n_shared * min_jaccard.denominator
        >= (n_shared + factor * n_unique) * min_jaccard.numerator
        for factor in (1, 2)
    )
    tips = tips.filter(can_match)

    side_counts = tips.groupBy("bucket", "side").agg(
        count_if(is_close).alias("close"), count_if(~is_close).alias("far")
    )
    main_side = F.max(struct("close", "far", "side"))
    buckets = side_counts.groupBy("bucket").agg(
        main_side["side"].alias("main"),
        (F.sum("close") > main_side["close"]).alias("close_star"),
        ((F.sum("far") > main_side["far"]) & (main_side["close"] > 0)).alias(
            "far_star"
        ),
    )
    needs_close_star = col("close_star")
    needs_far_star = col("far_star")
    is_minority = ~col("side").eqNullSafe(col("main"))
    roles = explode_records(
        [
            {
                "star": col("bucket"),
                "is_probe": True,
                "applies": is_minority & is_close,
            },
            {"star": col("bucket"), "is_probe": False, "applies": needs_close_star},
            {
                "star": bitwise_not("bucket"),
                "is_probe": True,
                "applies": needs_far_star & is_minority & ~is_close,
            },
            {
                "star": bitwise_not("bucket"),
                "is_probe": False,
                "applies": needs_far_star & ~is_minority & is_close,
            },
        ]
    )
    candidates = lookup_join(
        tips, buckets.filter(needs_close_star | needs_far_star), ["bucket"], "inner"
    )
    return (
        candidates.select("doc_id", "n_shingles", "component_id", roles)
        .filter("applies")
        .drop("applies")
    )


def _update_component_ids(rows: DataFrame, components: DataFrame) -> DataFrame:
    id_mapping = components.select(col("node").alias("component_id"), "component")
    joined = lookup_join(rows, id_mapping, ["component_id"])
    return joined.withColumn(
        "component_id", coalesce("component", "component_id")
    ).drop("component")


def _find_tile_edges(tile: pa.Table, shingle_words: int, threshold: float) -> pa.Table:
    """Compare each probe with the members outside its component, merging components as matches are found."""
    min_jaccard = Fraction(str(threshold))
    tile = tile.sort_by("is_probe")
    n_members = len(tile) - int(tile["is_probe"].to_numpy().sum())
    shingle_sets = list(iter_shingle_sets(tile["text"].combine_chunks(), shingle_words))
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = lengths_to_offsets(sizes)
    shingle_ids = (
        pa.array(np.concatenate(shingle_sets))
        .dictionary_encode()
        .indices.to_numpy()
        .astype(np.intp)
    )

    labels = tile["component_id"].to_numpy().copy()
    src_nodes, dst_nodes = [], []
    for probe in range(n_members, len(tile)):
        in_other_component = labels[:n_members] != labels[probe]
        if not (sizes[probe] and in_other_component.any()):
            continue
        in_probe = np.zeros(len(shingle_ids), bool)
        in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = True
        n_shared = sum_segments(
            in_probe[shingle_ids[: offsets[n_members]]], offsets[: n_members + 1]
        )
        is_similar = (
            n_shared * min_jaccard.denominator
            >= (sizes[:n_members] + sizes[probe] - n_shared) * min_jaccard.numerator
        )
        matched_labels = np.unique(labels[:n_members][in_other_component & is_similar])
        src_nodes += matched_labels.tolist()
        dst_nodes += [labels[probe]] * len(matched_labels)
        labels[np.isin(labels, matched_labels)] = labels[probe]
    return pa.table(
        {
            "node": pa.array(src_nodes, pa.int64()),
            "other": pa.array(dst_nodes, pa.int64()),
        }
    )
