"""Build a product-quantised vector index (IVF-PQ) whose number of inverted lists grows with the table.

The driver fits as many centroids as its bounded sample supports. If the table needs more, these define coarse regions,
and executors fit second-level centroids on a sample of each region. Vectors are then assigned to the inverted list of
the nearest centroid across all regions, so region boundaries do not separate nearby vectors any further.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from lendloom.llm.batches import lengths_to_offsets
from lendloom.llm.fitting import sample_by_hash
from lendloom.llm.quantiser import (
    ProductQuantiser,
    fit_centroids,
    find_nearest_centroids,
    split_row_blocks,
    l2_normalise,
)

MAX_CENTROID_BYTES = 64 << 20
_SAMPLES_PER_LIST = 16


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def fit_quantiser(
    vectors: DataFrame,
    radius: float,
    recall: float,
    sample_size: int,
    centroid_bytes: int = MAX_CENTROID_BYTES,
) -> tuple[ProductQuantiser, float]:
    """Fit a quantiser for the most common ``length`` of ``vector`` and return it with the probe margin.

    Rows are identified by ``digest``. The number of inverted lists is about the square root of the row count, capped
    to fit in ``centroid_bytes``. Neither the driver nor any task loads many more than ``sample_size`` vectors.
    """
    num_vectors = vectors.count()
    if not num_vectors:
        return ProductQuantiser.fit(np.ones((1, 1)), 1, radius), 0.0
    sampled_rows = sample_by_hash(
        vectors.select("digest", "length", "vector"), "digest", sample_size, num_vectors
    ).toArrow()
    dim = pc.mode(sampled_rows["length"])[0]["mode"]
    sampled_rows = sampled_rows.filter(pc.equal(sampled_rows["length"], dim)).sort_by(
        "digest"
    )
    sample = l2_normalise(as_matrix(sampled_rows["vector"]))
    holdout, training = np.split(sample, [len(sample) // 5])

    num_lists = max(
        1,
        min(
            math.isqrt(num_vectors),
            centroid_bytes // ProductQuantiser.centroid_bytes(dim.as_py()),
        ),
    )
    centroids = fit_centroids(
        training, max(1, min(num_lists, len(sample) // _SAMPLES_PER_LIST)), radius
    )
    if num_lists * _SAMPLES_PER_LIST > sample_size:
        # The holdout vectors that calibrate the margin have the smallest digests. Exclude them at the second level too.
        is_training = (col("length") == dim.as_py()) & (
            col("digest") >= sampled_rows["digest"][len(holdout)].as_py()
        )
        centroids = _fit_centroids_by_region(
            vectors.filter(is_training),
            centroids,
            training,
            num_lists,
            radius,
            sample_size,
        )
    quantiser = ProductQuantiser.around(centroids, training)
    return quantiser, quantiser.sufficient_margin(holdout, radius, recall)


def _fit_centroids_by_region(
    vectors: DataFrame,
    regions: np.ndarray,
    sample: np.ndarray,
    num_lists: int,
    spacing: float,
    vectors_per_split: int,
) -> np.ndarray:
    """Fit at most ``num_lists`` centroids, allocated to regions by size. Hot regions are salted into several splits."""
    target_sample_size = num_lists * _SAMPLES_PER_LIST
    region_fractions = np.bincount(
        find_nearest_centroids(sample, regions), minlength=len(regions)
    ) / len(sample)
    split_counts = np.maximum(
        np.ceil(region_fractions * target_sample_size / vectors_per_split), 1
    ).astype(np.int64)
    split_offsets = lengths_to_offsets(split_counts)

    def assign_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region_ids = find_nearest_centroids(
                l2_normalise(as_matrix(batch["vector"])), regions
            )
            split_ids = (
                split_offsets[region_ids]
                + batch["salt"].to_numpy() % split_counts[region_ids]
            )
            yield batch.append_column("piece", pa.array(split_ids))

    def fit_split(split: pa.Table) -> pa.Table:
        points = l2_normalise(as_matrix(split.sort_by("salt")["vector"]))
        centroids = fit_centroids(
            points, max(1, round(len(points) / _SAMPLES_PER_LIST)), spacing
        )
        indices = np.arange(len(centroids))
        return pa.table(
            {
                "place": indices,
                "piece": split["piece"][: len(indices)],
                "centroid": list(centroids),
            }
        )

    fitted = (
        vectors.filter(
            pmod(xxhash64(lit("draw"), "digest"), lit(vectors.count()))
            < target_sample_size
        )
        .select(
            xxhash64(lit("salt"), "digest").alias("salt"),
            col("vector").cast("array<double>"),
        )
        .mapInArrow(assign_splits, "salt long, vector array<double>, piece long")
        .groupBy("piece")
        .applyInArrow(fit_split, "place long, piece long, centroid array<float>")
        .orderBy("place", "piece")
        .limit(num_lists)
        .toArrow()
    )
    return as_matrix(fitted["centroid"]) if len(fitted) > len(regions) else regions


def encode_vectors(
    vectors: DataFrame, quantiser: Broadcast, margin: float
) -> DataFrame:
    """Add each vector's assigned list (``home``), the ``lists`` it probes, its PQ ``code`` and quantisation ``error``."""

    def encode_batch(rows: pa.RecordBatch) -> pa.RecordBatch:
        unit_vectors = l2_normalise(as_matrix(rows["vector"]))
        assigned_lists, distances = quantiser.value.locate(unit_vectors)
        is_probed = distances <= margin
        probe_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(is_probed.sum(axis=1)),
            is_probed.nonzero()[1].astype(np.int32),
        )
        codes, errors = quantiser.value.encode(unit_vectors, assigned_lists)
        return (
            rows.append_column("home", pa.array(assigned_lists, pa.int32()))
            .append_column("lists", probe_lists)
            .append_column("code", pa.array(map(bytes, codes), pa.binary()))
            .append_column("error", pa.array(errors, pa.float32()))
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dim in batch["length"].unique():
                rows = batch.filter(pc.equal(batch["length"], dim))
                yield from (
                    encode_batch(rows[block])
                    for block in split_row_blocks(
                        len(rows), len(quantiser.value.centroids)
                    )
                )

    schema = f"{vectors.schema.toDDL()}, home int, lists array<int>, code binary, error float"
    return vectors.mapInArrow(encode_partition, schema)
