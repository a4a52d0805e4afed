"""Exact top-k search by inner product, pruned with segment statistics (Hwang et al., 2012).

Split two vectors into the same segments. Their squared distance is at least the sum, over segments,
of the segment length times the squared differences of the means and of the standard deviations.
The statistics preserve a vector's norm, so this lower bound on the distance gives an upper bound
on the inner product: the inner product of the statistics. Shorter segments give a tighter bound
but cost more to compute.

Each task processes one tile: it holds a block of queries in memory and streams a stripe of
candidates. Pairs are checked from coarse to fine segments and pruned once their bound falls below
the query's current k-th score. Only the remaining pairs are scored exactly.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from fleetlens.llm.arrays import Batches, run_start_mask, concat_ranges
from fleetlens.llm.frames import named
from fleetlens.operators.ranking import top_n_per_group
from fleetlens.session import materialize

# Target number of vector components per query block and per candidate stripe.
BLOCK_COMPONENTS = 1 << 21
STRIPE_COMPONENTS = 1 << 24

_QUERIES_AT_ONCE = 256
_CANDIDATES_AT_ONCE = 512
_COMPONENTS_AT_ONCE = 1 << 17
_SHORTEST_SEGMENT, _REFINEMENT = 2, 4
# Above this fraction of unpruned pairs, one dense matrix product is cheaper than gathering them.
_DENSE_FRACTION = 1 / 16
# Allowance for rounding error in a bound, relative to the product of the two norms.
_BOUND_TOLERANCE = 1e-9


def top_k_search(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    exclude_own_id: bool = True,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product.

    The output columns are ``query_id``, ``rank``, the id column and ``score``. Ranks start at 1,
    and ties go to the smaller id. If there are fewer than ``k`` candidates, all are returned. If
    both tables hold integer vectors, the score is their exact inner product, clamped to the range
    of a long; otherwise it is a double. For cosine similarity, pass unit vectors.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Short or
    empty vectors are zero-padded. Each table is deduplicated by id, keeping the lexicographically
    greatest valid vector. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("At least one result per query must be asked for.")
    input_types = (
        df.schema[vector_column].dataType.elementType for df in (candidates, queries)
    )
    numeric_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in input_types)
        else "double"
    )
    tagged_inputs = (
        _filter_valid_vectors(df, id_column, vector_column, numeric_type).withColumn(
            "is_candidate", lit(flag)
        )
        for df, flag in ((queries, False), (candidates, True))
    )
    vectors = materialize(
        DataFrame.union(*tagged_inputs)
        .groupBy("is_candidate", "id")
        .agg(F.max("vector").alias("vector"))
    )
    is_candidate = col("is_candidate")
    n_candidates, n_queries, width = vectors.agg(
        count_if(is_candidate), count_if(~is_candidate), F.max(size("vector"))
    ).first()
    width = width or 1
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(math.ceil(n_queries * (width + k) / BLOCK_COMPONENTS), 1)
    n_stripes = max(
        math.ceil(n_candidates * width / STRIPE_COMPONENTS),
        math.ceil(parallelism / n_blocks),
    )

    block, stripe = (
        pmod(xxhash64("id"), lit(count)) for count in (n_blocks, n_stripes)
    )
    candidate_tiles = sequence(stripe, lit(n_blocks * n_stripes - 1), lit(n_stripes))
    query_tiles = sequence(block * n_stripes, (block + 1) * n_stripes - 1)
    tiles = when(is_candidate, candidate_tiles).otherwise(query_tiles)
    search = partial(_search_tiles, k, width, exclude_own_id)
    tile_results = (
        vectors.withColumn("tile", explode(tiles.cast("array<int>")))
        .repartitionById(n_blocks * n_stripes, "tile")
        .sortWithinPartitions("tile", "is_candidate")
        .mapInArrow(search, f"query_id long, id long, score {numeric_type}")
    )
    ranked = top_n_per_group(
        tile_results, ["query_id"], [desc("score"), "id"], k, "rank"
    )
    return ranked.select("query_id", "rank", col("id").alias(id_column), "score")


def segment_statistics(vectors: np.ndarray) -> list[np.ndarray]:
    """Return segment means and standard deviations, scaled by sqrt(length), from coarse to fine."""
    levels, length = [], _SHORTEST_SEGMENT
    while not levels or length < vectors.shape[1]:
        padded = np.pad(
            vectors.astype(np.float64), [(0, 0), (0, -vectors.shape[1] % length)]
        )
        segments = padded.reshape(len(vectors), -1, length)
        levels.append(
            np.hstack([segments.mean(axis=2), segments.std(axis=2)]) * math.sqrt(length)
        )
        length *= _REFINEMENT
    return levels[::-1]


class Vectors(NamedTuple):
    """A chunk of vectors with their ids, segment statistics and norms."""

    ids: np.ndarray
    values: np.ndarray
    levels: list[np.ndarray]
    norms: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> "Vectors":
        levels = segment_statistics(values)
        return cls(ids, values, levels, np.linalg.norm(levels[0], axis=1))


def survivors(
    queries: Vectors, candidates: Vectors, min_scores: np.ndarray
) -> np.ndarray:
    """Return a mask of pairs whose upper bound reaches the query's minimum score at every level."""
    min_scores = min_scores - _BOUND_TOLERANCE * queries.norms * candidates.norms.max()
    mask = np.ones((len(queries.ids), len(candidates.ids)), bool)
    for query_stats, candidate_stats in zip(queries.levels, candidates.levels):
        if np.count_nonzero(mask) > _DENSE_FRACTION * mask.size:
            mask &= ~(query_stats @ candidate_stats.T < min_scores[:, None])
        else:
            rows, columns = np.nonzero(mask)
            mask[rows, columns] = ~(
                _pairwise_inner_products(query_stats, candidate_stats, rows, columns)
                < min_scores[rows]
            )
    return mask


class _TopKAccumulator:
    """Track the running top k candidates and the k-th best score for each query in a chunk."""

    def __init__(self, queries: Vectors, k: int):
        self.queries, self.k = queries, k
        self.floors = np.full(len(queries.ids), -np.inf)
        self.rows, self.ids = np.zeros((2, 0), np.int64)
        self.scores = np.zeros(0, queries.values.dtype)

    def meet(self, candidates: Vectors, exclude_own_id: bool) -> None:
        mask = survivors(self.queries, candidates, self.floors)
        if exclude_own_id:
            mask &= self.queries.ids[:, None] != candidates.ids
        rows, columns = np.divmod(np.flatnonzero(mask), mask.shape[1])
        scores = _exact_scores(self.queries, candidates, rows, columns)
        hits = np.flatnonzero(scores >= self.floors[rows])
        if len(hits):
            self._admit(rows[hits], candidates.ids[columns[hits]], scores[hits])

    def result(self) -> pa.RecordBatch:
        columns = {
            "query_id": self.queries.ids[self.rows],
            "id": self.ids,
            "score": self.scores,
        }
        return pa.record_batch(columns)

    def _admit(self, *new_entries: np.ndarray) -> None:
        rows, ids, scores = map(
            np.append, (self.rows, self.ids, self.scores), new_entries
        )
        order = np.lexsort((ids, -scores, rows))
        ranks = concat_ranges(1, np.bincount(rows))
        top_k = order[ranks <= self.k]
        kth = order[ranks == self.k]
        self.rows, self.ids, self.scores = rows[top_k], ids[top_k], scores[top_k]
        self.floors[rows[kth]] = scores[kth]


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str, number: str
) -> DataFrame:
    vector = named(vector_column).cast(f"array<{number}>").alias("vector")
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    typed = df.select(named(id_column).cast("long").alias("id"), vector)
    return typed.filter(col("id").isNotNull() & is_finite)


def _search_tiles(
    k: int, width: int, exclude_own_id: bool, batches: Batches
) -> Batches:
    for _, chunks in groupby(_iter_vector_chunks(batches, width), itemgetter(0)):
        accumulators = []
        for _, is_candidate, vectors in chunks:
            if is_candidate:
                for accumulator in accumulators:
                    accumulator.meet(vectors, exclude_own_id)
            else:
                accumulators.append(_TopKAccumulator(vectors, k))
        yield from (accumulator.result() for accumulator in accumulators)


def _iter_vector_chunks(
    batches: Batches, width: int
) -> Iterator[tuple[int, int, Vectors]]:
    """Split a sorted partition into small chunks, yielding ``(tile, is_candidate, vectors)``."""
    for batch in batches:
        is_candidate = batch["is_candidate"].to_numpy(zero_copy_only=False)
        group_keys = 2 * batch["tile"].to_numpy().astype(np.int64) + is_candidate
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(group_keys)).tolist(), len(batch)]
        ):
            chunk_size = (
                _CANDIDATES_AT_ONCE if is_candidate[start] else _QUERIES_AT_ONCE
            )
            for offset in range(start, end, chunk_size):
                chunk = batch[offset : min(offset + chunk_size, end)]
                components = chunk["vector"].flatten().to_numpy()
                values = np.zeros((len(chunk), width), components.dtype)
                lengths = chunk["vector"].value_lengths().to_numpy()
                values[np.arange(width) < lengths[:, None]] = components
                yield *divmod(int(group_keys[start]), 2), Vectors.of(
                    chunk["id"].to_numpy(), values
                )


def _exact_scores(
    queries: Vectors, candidates: Vectors, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    if queries.values.dtype.kind == "f":
        return _pairwise_inner_products(
            queries.values, candidates.values, rows, columns
        )
    # For integer vectors, use the fastest dtype that represents every partial sum exactly.
    score_bound = queries.norms.max() * candidates.norms.max()
    dtype = (
        np.float32
        if score_bound < 2**23
        else np.int64 if score_bound < 2**62 else object
    )
    scores = _pairwise_inner_products(
        queries.values.astype(dtype), candidates.values.astype(dtype), rows, columns
    )
    return (
        scores.clip(1 - 2**63, 2**63 - 1) if dtype is object else scores
    ).astype(np.int64)


def _pairwise_inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the inner products of the given pairs, in chunks that fit in the CPU cache."""
    products = np.empty(len(rows), left.dtype)
    chunk_size = _COMPONENTS_AT_ONCE // left.shape[1] + 1
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        pairs = left.take(rows[chunk], axis=0), right.take(columns[chunk], axis=0)
        products[chunk] = np.einsum("ij,ij->i", *pairs)
    return products
