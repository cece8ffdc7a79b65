"""IVF-PQ for unit vectors: an inverted file with product-quantised residuals (Jégou, Douze and Schmid, TPAMI 2011)."""

import math
from dataclasses import dataclass

import numpy as np

SUBSPACE_DIMENSIONS = 8
NUM_CODEWORDS = 256
_POINTS_PER_CODEWORD = 24
_CALIBRATION_PAIRS = 4000
_MIN_CALIBRATION_SAMPLES = 200
_BLOCK_ROWS, _BLOCK_CELLS = 2048, 1 << 22


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision. Dividing by the largest component first avoids overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def split_row_blocks(rows: int, columns: int) -> list[slice]:
    """Split a ``rows`` by ``columns`` distance matrix into row slices that each use bounded memory."""
    block_size = max(1, min(_BLOCK_ROWS, _BLOCK_CELLS // columns))
    return [slice(start, start + block_size) for start in range(0, rows, block_size)]


def find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    points = _pad_or_truncate(vectors, centroids.shape[1])
    blocks = split_row_blocks(len(vectors), len(centroids))
    return np.concatenate(
        [
            _squared_distances(points[block], centroids).argmin(axis=1)
            for block in blocks
        ]
    )


def fit_centroids(sample: np.ndarray, num_lists: int, spacing: float) -> np.ndarray:
    """Fit up to ``num_lists`` centroids, seeded at least ``spacing`` apart so that near-duplicates share one seed."""
    points = _pad_or_truncate(sample, _padded_length(sample.shape[1]))
    seeds = points[: 2 * num_lists]
    too_close = np.tril(_squared_distances(seeds, seeds) < spacing**2, -1).any(axis=1)
    return _fit_k_means(points, seeds[~too_close][:num_lists])


@dataclass(frozen=True)
class ProductQuantiser:
    """IVF-PQ model with one coarse centroid per inverted list and one codebook per residual subspace."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_lists: int, spacing: float
    ) -> "ProductQuantiser":
        return cls.around(fit_centroids(sample, num_lists, spacing), sample)

    @classmethod
    def around(cls, centroids: np.ndarray, sample: np.ndarray) -> "ProductQuantiser":
        """Build a quantiser from existing centroids by fitting codebooks to the sample's residuals."""
        points = _pad_or_truncate(
            sample[-NUM_CODEWORDS * _POINTS_PER_CODEWORD :], centroids.shape[1]
        )
        subspaces = np.hsplit(
            points - centroids[find_nearest_centroids(points, centroids)],
            centroids.shape[1] // SUBSPACE_DIMENSIONS,
        )
        return cls(
            centroids,
            np.stack(
                [
                    _fit_k_means(subvectors, subvectors[:NUM_CODEWORDS])
                    for subvectors in subspaces
                ]
            ),
        )

    @staticmethod
    def centroid_bytes(dimensions: int) -> int:
        return _padded_length(dimensions) * np.dtype(np.float32).itemsize

    def locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's assigned list and its distance to the hyperplane between that list and each other."""
        sq_distances = _squared_distances(
            _pad_or_truncate(vectors, self.centroids.shape[1]), self.centroids
        )
        list_ids = sq_distances.argmin(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(
                _squared_distances(self.centroids[list_ids], self.centroids), 1e-6
            )
        )
        return list_ids, (sq_distances - sq_distances.min(axis=1, keepdims=True)) / (
            2 * centroid_distances
        )

    def sufficient_margin(
        self, held_out: np.ndarray, radius: float, recall: float
    ) -> float:
        """Estimate how far past the list boundaries to probe to reach ``recall`` for pairs ``radius`` apart.

        A pair is found if either vector probes the other's list, so half the radius guarantees full recall.
        Nearly all pairs need much less, so the margin is calibrated on synthetic pairs, made by rotating a vector
        towards and away from another. The ``held_out`` vectors must not have been used in fitting, since training
        points are biased away from the boundaries.
        """
        if recall >= 1 or len(held_out) < _MIN_CALIBRATION_SAMPLES:
            return radius / 2
        anchors, targets = held_out[
            np.random.default_rng(0).integers(
                len(held_out), size=(2, _CALIBRATION_PAIRS)
            )
        ]
        tangents = targets - anchors * (targets * anchors).sum(axis=1, keepdims=True)
        tangents /= np.maximum(np.linalg.norm(tangents, axis=1, keepdims=True), 1e-9)
        midpoints = anchors * math.sqrt(1 - radius**2 / 4)
        offsets = tangents * radius / 2

        def compute_margins(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            (left_list_ids, left_margins), (right_list_ids, right_margins) = (
                self.locate(left),
                self.locate(right),
            )
            pair_indices = np.arange(len(left))
            return np.minimum(
                left_margins[pair_indices, right_list_ids],
                right_margins[pair_indices, left_list_ids],
            )

        blocks = split_row_blocks(_CALIBRATION_PAIRS, len(self.centroids))
        margins = [
            compute_margins(
                midpoints[block] + offsets[block], midpoints[block] - offsets[block]
            )
            for block in blocks
        ]
        return float(np.quantile(np.concatenate(margins), recall))

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's PQ code (one byte per residual subspace) and its reconstruction error."""
        distances = map(
            _squared_distances, self._residuals(vectors, list_ids), self.codebooks
        )
        codes, errors = zip(
            *[(table.argmin(axis=1), table.min(axis=1)) for table in distances]
        )
        return np.stack(codes, axis=1).astype(np.uint8), np.sqrt(
            np.maximum(sum(errors), 0)
        )

    def asymmetric_distances(
        self, codes: np.ndarray, queries: np.ndarray, list_ids: np.ndarray | int
    ) -> np.ndarray:
        """Return distances from encoded vectors (rows), assigned to ``list_ids``, to unquantised queries (columns).

        The dot product of a query and an encoded vector takes one lookup for the centroid and one per subspace.
        The subspace lookup tables do not depend on the list, so codes from any number of lists share them.
        """
        points = _pad_or_truncate(queries, self.centroids.shape[1])
        unique_list_ids, inverse = np.unique(
            np.broadcast_to(list_ids, len(codes)), return_inverse=True
        )
        centroids = self.centroids[unique_list_ids]
        decoded = centroids[inverse] + np.hstack(
            [codebook[subcodes] for codebook, subcodes in zip(self.codebooks, codes.T)]
        )
        sq_distances = ((points * points).sum(axis=1) - 2 * centroids @ points.T)[
            inverse
        ]
        sq_distances += (decoded * decoded).sum(axis=1)[:, None]
        for subvectors, codebook, subcodes in zip(
            np.hsplit(-2 * points, len(self.codebooks)), self.codebooks, codes.T
        ):
            sq_distances += (codebook @ subvectors.T)[subcodes]
        return np.sqrt(np.maximum(sq_distances, 0))

    def _residuals(self, vectors: np.ndarray, list_ids: np.ndarray) -> list[np.ndarray]:
        return np.hsplit(
            _pad_or_truncate(vectors, self.centroids.shape[1])
            - self.centroids[list_ids],
            len(self.codebooks),
        )


def _padded_length(dimensions: int) -> int:
    return math.ceil(dimensions / SUBSPACE_DIMENSIONS) * SUBSPACE_DIMENSIONS


def _pad_or_truncate(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``dimensions``. Neither increases distances, so no close pair is lost."""
    truncated = vectors[:, :dimensions].astype(np.float32)
    return np.pad(truncated, ((0, 0), (0, dimensions - truncated.shape[1])))


def _squared_distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    distances = (-2 * rows) @ columns.T
    distances += (rows * rows).sum(axis=1)[:, None]
    distances += (columns * columns).sum(axis=1)
    return distances


def _fit_k_means(
    points: np.ndarray, seeds: np.ndarray, iterations: int = 8
) -> np.ndarray:
    centroids = seeds.copy()
    for _ in range(iterations):
        assignments = find_nearest_centroids(points, centroids)
        counts = np.bincount(assignments, minlength=len(centroids))
        sums = np.stack(
            [np.bincount(assignments, column, len(centroids)) for column in points.T],
            axis=1,
        )
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids
