"""Near-duplicate detection for embeddings, using a product-quantisation index.

Exact duplicates are removed first. Each distinct vector is encoded and stored in its nearest
inverted list, and probes its few nearest lists as a query. Each list and its queries are split into
tiles of bounded size. A tile estimates cosine similarities from the codes, reranks candidates that
might reach the threshold exactly, and emits link counts and one edge per vector instead of pairs.

Vectors within half the threshold angle of a centroid form that list's *core*, which is stored as a
separate list. Core members are guaranteed to be linked to each other, so they need no comparison,
and only queries close enough to match probe the core. Large near-duplicate clusters therefore take
linear time.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import FloatType

from fleetlens.llm.arrays import (
    Batches,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    from_binary_array,
    to_matrix,
)
from fleetlens.llm.components import (
    connected_components,
    find_local_components,
    with_component,
)
from fleetlens.llm.frames import (
    bounded_sample,
    join_groups,
    lookup,
    apply_per_tile,
    named,
)
from fleetlens.llm.quantiser import HELD_OUT, Quantiser, fit_quantiser, normalize_rows
from fleetlens.session import materialize

# Approximate upper bounds on the number of stored vectors and queries per tile.
STORED_PER_TILE, QUERIES_PER_TILE = 1024, 2048

_TILE_KEY = ["list", "stored_block", "query_block"]
_SAMPLE_PER_LIST, _MIN_SAMPLE = 16, 4096
_ROWS_PER_CHUNK = 1024
# Allows for single-precision rounding error in similarity estimates.
_TOLERANCE = 1e-3


def embedding_near_duplicates(
    embeddings: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    threshold: float = 0.9,
    recall: float = 0.98,
    max_sample: int = 1 << 16,
    max_sample_bytes: int = 128 << 20,
) -> DataFrame:
    """Find near-duplicates and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    Linked vectors have a double-precision cosine similarity of at least ``threshold``. Enough lists
    are probed to find about ``recall`` of the pairs at the threshold, and more of the closer pairs.
    A ``recall`` of 1 probes all lists and finds every link, at a cost quadratic in the row count.
    The index is fitted on a sample limited by ``max_sample`` and ``max_sample_bytes``, but contains
    every vector. ``component_id`` is the smallest id in the connected component; that id is kept.

    Vectors that are null, empty or all zero, contain a null or non-finite element, or have no id
    are never linked. Only vectors of the same dimension are compared. Rows that share an id are
    represented by their greatest valid vector and get the same result. Other columns are ignored.
    """
    is_float32 = embeddings.schema[vector_column].dataType.elementType == FloatType()
    vector = named(vector_column).cast(
        "array<float>" if is_float32 else "array<double>"
    )
    input_df = embeddings.select(
        named(id_column).cast("long").alias("id"), vector.alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    valid_df = input_df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    digest = struct(
        *(xxhash64(lit(half), "vector").alias(half) for half in ("high", "low"))
    )
    vectors = valid_df.groupBy("id").agg(F.max("vector").alias("vector"))
    vectors = materialize(vectors.withColumn("digest", digest))
    by_vector = vectors.groupBy("digest", "vector")
    distinct_df = materialize(
        by_vector.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )

    # Start by linking each vector to its exact duplicates.
    links = distinct_df.select(
        "id", (col("copies") - 1).alias("n_links"), col("id").alias("root")
    )
    for dim, count in (
        distinct_df.groupBy(size("vector")).count().filter("count > 1").collect()
    ):
        same_dim_df = distinct_df.filter(size("vector") == dim)
        n_lists = math.isqrt(count)
        sample_size = min(
            max(n_lists * _SAMPLE_PER_LIST, _MIN_SAMPLE) + HELD_OUT, max_sample
        )
        sample = bounded_sample(
            same_dim_df.select("vector"), lit(8 * dim), sample_size, max_sample_bytes
        )
        unit_vectors = normalize_rows(to_matrix(sample["vector"].combine_chunks()))
        n_lists = min(n_lists, math.ceil(len(unit_vectors) / _SAMPLE_PER_LIST))
        quantiser = fit_quantiser(unit_vectors, n_lists, threshold, recall)
        links = links.union(_search_neighbours(same_dim_df, quantiser, threshold))
    links = materialize(links.filter("n_links > 0"))

    link_counts = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    linked_df = distinct_df.join(link_counts, "id").select(
        "digest", col("id").alias("first"), "n_links"
    )
    members = materialize(
        join_groups(vectors, linked_df, "digest").select("id", "first", "n_links")
    )
    components = connected_components(
        links.select("id", "root").union(members.drop("n_links"))
    )
    all_ids_df = input_df.select("id").join(lookup(members.drop("first")), "id", "left")
    return with_component(all_ids_df, components).select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        col("component").alias("component_id"),
        col("id").eqNullSafe(col("component")).alias("kept"),
    )


def _search_neighbours(
    vectors: DataFrame, quantiser: Quantiser, threshold: float
) -> DataFrame:
    """Return each vector's ``id``, ``n_links`` and local component ``root`` per core or tile."""
    vectors = vectors.select("id", "copies", "vector")
    schema = f"{vectors.schema.toDDL()}, home int, lists array<int>, code binary, error float"
    indexed = materialize(
        vectors.mapInArrow(partial(_encode_vectors, quantiser, threshold), schema)
    )
    core_members = indexed.filter(col("home") >= len(quantiser.centroids))
    cores = core_members.groupBy("home").agg(
        F.sum("copies").alias("size"), F.min("id").alias("root")
    )
    n_links = (col("size") - col("copies")).alias("n_links")
    core_links = join_groups(core_members, cores, "home").select("id", n_links, "root")
    compare = partial(_compare_tile, quantiser, threshold)
    return core_links.union(
        apply_per_tile(_tiles(indexed), _TILE_KEY, compare, core_links.schema.toDDL())
    )


def _tiles(indexed: DataFrame) -> DataFrame:
    is_stored = col("is_stored")
    exploded_lists = posexplode(array_prepend("lists", col("home"))).alias(
        "stop", "list"
    )
    entries = (
        indexed.select("*", exploded_lists)
        .withColumn("is_stored", col("stop") == 0)
        .drop("stop")
    )
    block_counts = entries.groupBy("list").agg(
        ceil(count_if(is_stored) / STORED_PER_TILE).alias("stored_blocks"),
        ceil(count_if(~is_stored) / QUERIES_PER_TILE).alias("query_blocks"),
    )
    tiled_df = join_groups(
        entries, block_counts.filter("stored_blocks * query_blocks > 0"), "list"
    )
    for side, is_on_side in (("stored", is_stored), ("query", ~is_stored)):
        n_blocks = col(f"{side}_blocks")
        hashed_block = array(pmod(xxhash64("id"), n_blocks))
        all_blocks = sequence(lit(0), n_blocks - 1)
        tiled_df = tiled_df.withColumn(
            f"{side}_block",
            explode(when(is_on_side, hashed_block).otherwise(all_blocks)),
        )
    # Query rows do not need their own probe lists or codes.
    tiled_df = tiled_df.withColumns(
        {name: when(is_stored, col(name)) for name in ("lists", "code")}
    )
    return tiled_df.drop("stored_blocks", "query_blocks")


def _encode_vectors(
    quantiser: Quantiser, threshold: float, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Add index columns to each vector. A core's id is its list's id plus the number of lists."""
    unit_centroids = normalize_rows(quantiser.centroids)
    max_angle = math.acos(threshold)
    for input_batch in batches:
        for batch in pa.Table.from_batches([input_batch]).to_batches(_ROWS_PER_CHUNK):
            unit_vectors = normalize_rows(to_matrix(batch["vector"]))
            nearest_lists = quantiser.nearest_lists(unit_vectors)
            codes, errors = quantiser.encode(unit_vectors, nearest_lists[:, 0])
            cosines = np.take_along_axis(
                unit_vectors @ unit_centroids.T, nearest_lists, axis=1
            )
            in_core = cosines[:, 0] >= math.cos(max_angle / 2) + _TOLERANCE
            probes_core = (
                cosines >= math.cos(min(1.5 * max_angle, math.pi)) - _TOLERANCE
            )
            probes_core[:, 0] &= ~in_core
            core_ids = nearest_lists + len(unit_centroids)
            list_ids = np.hstack([nearest_lists, core_ids])
            probe_mask = np.hstack([np.ones_like(probes_core), probes_core])
            index_columns = {
                "home": np.where(in_core, core_ids[:, 0], nearest_lists[:, 0]),
                "lists": to_list_array(
                    list_ids[probe_mask], lengths_to_offsets(probe_mask.sum(axis=1))
                ),
                "code": to_binary_array(
                    codes.ravel(), codes.shape[1] * np.arange(len(batch) + 1)
                ),
                "error": errors,
            }
            yield pa.record_batch(
                dict(zip(batch.schema.names, batch.columns)) | index_columns
            )


def _compare_tile(
    quantiser: Quantiser, threshold: float, tile: pa.RecordBatch
) -> Batches:
    is_stored = tile["is_stored"].to_numpy(zero_copy_only=False)
    stored_idx = np.flatnonzero(is_stored)
    query_idx = np.flatnonzero(~is_stored)
    if not (len(stored_idx) and len(query_idx)):
        return
    unit_vectors = normalize_rows(to_matrix(tile["vector"]))
    entries = tile.take(stored_idx)
    codes = from_binary_array(entries["code"], np.uint8)[0].reshape(len(stored_idx), -1)
    n_lists = len(quantiser.centroids)
    estimates = quantiser.estimates(
        tile["list"][0].as_py() % n_lists, codes, unit_vectors[query_idx]
    )
    # The estimation error is bounded by the norm of the quantisation residual, so no link is lost.
    is_candidate = (
        estimates >= (threshold - _TOLERANCE - entries["error"].to_numpy())[:, None]
    )
    ids = tile["id"].to_numpy()
    is_candidate &= ids[stored_idx, None] != ids[query_idx]
    row_mask = is_candidate.any(axis=1)
    column_mask = is_candidate.any(axis=0)
    stored_idx = stored_idx[row_mask]
    query_idx = query_idx[column_mask]
    is_linked = is_candidate[row_mask][:, column_mask] & (
        unit_vectors[stored_idx] @ unit_vectors[query_idx].T >= threshold
    )

    # Vectors that probe each other's home lists are paired twice; count only the smaller id's list.
    is_probed = np.zeros((len(stored_idx), 2 * n_lists), bool)
    probe_lists = entries["lists"].filter(row_mask)
    is_probed[
        probe_lists.value_parent_indices().to_numpy(), probe_lists.flatten().to_numpy()
    ] = True
    is_linked &= (ids[stored_idx, None] < ids[query_idx]) | ~is_probed[
        :, tile["home"].to_numpy()[query_idx]
    ]
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    link_counts[stored_idx], link_counts[query_idx] = (
        is_linked @ copies[query_idx],
        copies[stored_idx] @ is_linked,
    )
    unique_ids, node_idx = np.unique(ids, return_inverse=True)
    src, dst = np.nonzero(is_linked)
    roots = find_local_components(
        len(unique_ids), node_idx[stored_idx][src], node_idx[query_idx][dst]
    )
    links = {"id": ids, "n_links": link_counts, "root": unique_ids[roots[node_idx]]}
    yield pa.record_batch(links).filter(link_counts > 0)
