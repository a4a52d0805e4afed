"""An inverted file index with product-quantised residuals (IVF-PQ; Jégou et al., 2011) for unit vectors."""

import math
from typing import NamedTuple

import numpy as np

_CODEWORDS = 256
_MAX_SUBSPACES = 64
_SUBSPACE_WIDTH = 4
_CODEBOOK_SAMPLE, _ROWS_AT_ONCE = 4096, 256
# For probe calibration: the maximum number of held-out vectors, and their total synthetic neighbours.
HELD_OUT, _PLACED_NEIGHBOURS = 1024, 4096
_KMEANS_ITERATIONS = 6


class Quantiser(NamedTuple):
    """A centroid per inverted list, a codebook per subspace, and the number of lists to probe."""

    centroids: np.ndarray
    codebooks: np.ndarray
    probes: int

    def nearest_lists(self, vectors: np.ndarray) -> np.ndarray:
        """Return the lists to probe for each vector, nearest first. It is stored in the first."""
        distances = -vectors @ normalize_rows(self.centroids).T
        nearest = np.argpartition(distances, self.probes - 1, axis=1)[:, : self.probes]
        order = np.argsort(np.take_along_axis(distances, nearest, axis=1), axis=1)
        return np.take_along_axis(nearest, order, axis=1).astype(np.int32)

    def encode(
        self, vectors: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each residual's code (one byte per subspace) and its quantisation error norm."""
        residuals = _split_into_subspaces(
            vectors - self.centroids[list_ids], len(self.codebooks)
        )
        codes = np.stack(
            [
                _nearest_centroids(part, codebook)
                for part, codebook in zip(residuals, self.codebooks)
            ]
        )
        errors = residuals - np.take_along_axis(
            self.codebooks, codes[:, :, None], axis=1
        )
        return codes.T.astype(np.uint8), np.sqrt(np.square(errors).sum(axis=(0, 2)))

    def estimates(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Estimate cosines of a list's codes (rows) with exact queries (columns) by table lookup."""
        cosines = np.tile(
            (queries @ self.centroids[list_id]).astype(np.float32), (len(codes), 1)
        )
        subvectors = _split_into_subspaces(queries, len(self.codebooks))
        for codebook, part, code in zip(self.codebooks, subvectors, codes.T):
            cosines += (codebook @ part.T).take(code, axis=0)
        return cosines


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length in double precision, avoiding overflow. Zero rows stay zero."""
    vectors = vectors.astype(np.float64)
    tiny = np.finfo(np.float64).smallest_subnormal
    vectors /= np.maximum(np.abs(vectors).max(axis=1, keepdims=True), tiny)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), tiny)


def fit_quantiser(
    sample: np.ndarray, lists: int, threshold: float, recall: float
) -> Quantiser:
    """Fit on shuffled unit vectors, with enough probes to find ``recall`` of all similar pairs.

    Training vectors lie unusually close to the centroids and would underestimate the probe count,
    so it is calibrated on held-out vectors. For a recall of 1, all lists are probed.
    """
    full_sample = sample.astype(np.float32)
    n_held_out = min(HELD_OUT, len(full_sample) // 4)
    sample = full_sample[n_held_out:]
    # After dropping close centroids, one more pass recentres the one left in each near-duplicate cluster.
    centroids = _k_means(
        sample,
        _drop_close_centroids(_k_means(sample, sample[:lists]), threshold),
        passes=1,
    )
    list_ids = _nearest_centroids(sample, normalize_rows(centroids).astype(np.float32))
    n_subspaces = min(math.ceil(sample.shape[1] / _SUBSPACE_WIDTH), _MAX_SUBSPACES)
    residuals = _split_into_subspaces(
        (sample - centroids[list_ids])[:_CODEBOOK_SAMPLE], n_subspaces
    )
    codebooks = np.stack([_k_means(part, part[:_CODEWORDS]) for part in residuals])
    if recall >= 1 or not n_held_out:
        return Quantiser(centroids, codebooks, len(centroids))
    probes = _calibrate_probe_count(
        centroids, full_sample, n_held_out, threshold, recall
    )
    return Quantiser(centroids, codebooks, probes)


def _split_into_subspaces(vectors: np.ndarray, n_subspaces: int) -> np.ndarray:
    padded = np.pad(
        vectors.astype(np.float32), [(0, 0), (0, -vectors.shape[1] % n_subspaces)]
    )
    return np.ascontiguousarray(
        padded.reshape(len(vectors), n_subspaces, -1).swapaxes(0, 1)
    )


def _rank_lists_by_cosine(centroids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return np.argsort(-vectors @ normalize_rows(centroids).T, axis=1)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_sq_norms = np.square(centroids).sum(axis=1) / 2
    chunks = np.array_split(points, math.ceil(len(points) / _ROWS_AT_ONCE))
    return np.concatenate(
        [(chunk @ centroids.T - half_sq_norms).argmax(axis=1) for chunk in chunks]
    )


def _k_means(
    points: np.ndarray, initial_centroids: np.ndarray, passes: int = _KMEANS_ITERATIONS
) -> np.ndarray:
    centroids = initial_centroids.copy()
    for _ in range(passes):
        nearest = _nearest_centroids(points, centroids)
        sums = np.stack(
            [np.bincount(nearest, column, len(centroids)) for column in points.T],
            axis=1,
        )
        sizes = np.bincount(nearest, minlength=len(centroids))
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _drop_close_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop centroids close to earlier ones, as they would split a large near-duplicate cluster."""
    directions = normalize_rows(centroids)
    keep_mask = np.ones(len(centroids), bool)
    for i, direction in enumerate(directions):
        if keep_mask[i]:
            keep_mask[i + 1 :] &= directions[i + 1 :] @ direction < threshold
    return centroids[keep_mask]


def _calibrate_probe_count(
    centroids: np.ndarray,
    sample: np.ndarray,
    n_held_out: int,
    threshold: float,
    recall: float,
) -> int:
    """Return the probe count needed to reach ``recall`` for the first ``n_held_out`` vectors.

    It must hold both for their real neighbours and for synthetic ones exactly at the threshold.
    """
    rng = np.random.default_rng(0)
    queries = sample[:n_held_out]
    anchors = np.resize(queries, (_PLACED_NEIGHBOURS, sample.shape[1]))
    noise = rng.normal(size=anchors.shape)
    orthogonal = normalize_rows(
        noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
    )
    synthetic_neighbours = (
        threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
    )
    # Sample one neighbour per query and weight it by the query's neighbour count.
    sampled_indices, neighbour_counts = np.zeros((2, len(queries)), int)
    for i, query in enumerate(queries):
        neighbours = np.setdiff1d(np.flatnonzero(sample @ query >= threshold), i)
        if len(neighbours):
            sampled_indices[i], neighbour_counts[i] = rng.choice(neighbours), len(
                neighbours
            )

    def min_probes(
        left: np.ndarray, right: np.ndarray, weights: np.ndarray | None
    ) -> int:
        left_lists = _rank_lists_by_cosine(centroids, left)
        right_lists = _rank_lists_by_cosine(centroids, right)
        ranks = (
            (left_lists == right_lists[:, :1]) | (right_lists == left_lists[:, :1])
        ).argmax(axis=1)
        cumulative_hits = np.cumsum(np.bincount(ranks, weights))
        return int(np.searchsorted(cumulative_hits, recall * cumulative_hits[-1])) + 1

    return max(
        min_probes(anchors, synthetic_neighbours, None),
        min_probes(queries, sample[sampled_indices], neighbour_counts),
    )
