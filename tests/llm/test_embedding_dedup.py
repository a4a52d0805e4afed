import math
from collections import Counter

import numpy as np
import pytest

from fleetlens.llm import embedding_dedup, frames
from fleetlens.llm.embedding_dedup import embedding_near_duplicates
from fleetlens.llm.quantiser import fit_quantiser, normalize_rows
from tests.llm.corpus import find_connected_components, table, with_clashing_columns
from tests.support.tables import values

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def vectors_at_cosine(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def search(spark, vectors: np.ndarray) -> np.ndarray:
    result_df = embedding_near_duplicates(
        table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    )
    return np.array(values(result_df, "vec_id", "n_links", "component_id")).T[1:]


def test_high_recall_at_threshold_with_no_false_positives(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.normal(size=(3000, 64)))
    neighbours = vectors_at_cosine(
        base_vectors[:1000], 0.9000001, rng
    ), vectors_at_cosine(base_vectors[2000:], 0.8999999, rng)
    vectors = np.vstack([base_vectors, *neighbours]) * rng.uniform(0.1, 9, (5000, 1))
    (actual, _), expected = search(spark, vectors), brute_force_adjacency(vectors).sum(
        axis=1
    )
    assert (actual <= expected).all()
    assert actual.sum() >= 0.95 * expected.sum() == 1900


@pytest.mark.parametrize(
    ("rows", "width"), [(20_000, 384), (250_000, 64), (1_000_000, 64)]
)
def test_large_index_probes_enough_lists_for_out_of_sample_vectors(rows, width):
    rng = np.random.default_rng(5)
    num_lists = math.isqrt(rows)
    sample, queries = (
        normalize_rows(rng.normal(size=(n, width)))
        for n in (16 * num_lists + 1024, 2000)
    )
    quantiser = fit_quantiser(sample, num_lists, threshold=0.9, recall=0.98)
    query_lists, neighbour_lists = map(
        quantiser.nearest_lists, (queries, vectors_at_cosine(queries, 0.905, rng))
    )
    assert (
        (query_lists == neighbour_lists[:, :1])
        | (neighbour_lists == query_lists[:, :1])
    ).any(axis=1).mean() > 0.96


def test_full_recall_finds_every_link(spark):
    rng = np.random.default_rng(6)
    base_vectors = normalize_rows(rng.normal(size=(1000, 32)))
    vectors = np.vstack([base_vectors, vectors_at_cosine(base_vectors, 0.9000001, rng)])
    result_df = embedding_near_duplicates(
        table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA), recall=1
    )
    expected = brute_force_adjacency(vectors).sum(axis=1)
    assert values(result_df, "vec_id", "n_links") == list(enumerate(expected))


def test_skewed_cluster_is_counted_exactly_across_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "STORED_PER_TILE", 64)
    monkeypatch.setattr(embedding_dedup, "QUERIES_PER_TILE", 128)
    monkeypatch.setattr(frames, "MAX_LOOKUP_ROWS", 1)
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.normal(size=(1000, 30)))
    centres = np.tile(base_vectors[7], (150, 1))
    cluster = np.vstack(
        [
            vectors_at_cosine(centres, cosine, rng)
            for cosine in (0.999, 0.98, 0.97, 0.91)
        ]
    )
    vectors = rng.permutation(
        np.vstack(
            [base_vectors, cluster, cluster[:50], np.tile(base_vectors[9], (99, 1))]
        )
    )
    (link_counts, components), adjacency = search(
        spark, vectors
    ), brute_force_adjacency(vectors)
    assert link_counts.tolist() == adjacency.sum(axis=1).tolist()
    expected = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    assert components.tolist() == list(expected.values())


def test_quantised_estimates_stay_within_error_bounds():
    vectors = normalize_rows(np.random.default_rng(3).normal(size=(3000, 64)))
    quantiser = fit_quantiser(vectors[:2000], lists=20, threshold=0.9, recall=0.98)
    stored = vectors[quantiser.nearest_lists(vectors)[:, 0] == 0]
    codes, error_bounds = quantiser.encode(stored, np.zeros(len(stored), int))
    deviations = np.abs(quantiser.estimates(0, codes, vectors) - stored @ vectors.T)
    assert (deviations <= error_bounds[:, None]).all() and error_bounds.mean() < 0.4
    assert codes.shape[1] == 16 and 1 < quantiser.probes < 10


def test_handles_edge_case_rows(spark):
    # Each row is (id, vector, expected link count, expected component id).
    rows = [
        (1, [1, 2, 3], 3, 1),
        (1, [1, 2, 3], 3, 1),
        (2, [1, 2, 3], 3, 1),
        (3, [1e300, 2e300, 3e300], 3, 1),
        (4, [1e-310, 2e-310, 3e-310], 3, 1),
        (None, [1, 2, 3], 0, None),
        (5, [-1, -2, -3], 0, 5),
        (6, [2], 1, 6),
        (7, [3], 1, 6),
    ]
    invalid_vectors = (
        None,
        [],
        [0, 0, 0],
        [1, None, 3],
        [1, 2, math.nan],
        [1, 2, math.inf],
    )
    rows += [
        (vec_id, vector, 0, vec_id)
        for vec_id, vector in enumerate(2 * invalid_vectors, start=10)
    ]
    result_df = embedding_near_duplicates(
        with_clashing_columns(table(spark, rows, VECTOR_SCHEMA))
    )
    expected = [
        (vec_id, n_links, component, vec_id == component)
        for vec_id, _, n_links, component in rows
    ]
    assert Counter(values(result_df, *result_df.columns)) == Counter(expected)
    assert embedding_near_duplicates(table(spark, [], VECTOR_SCHEMA)).collect() == []


def test_dense_cluster_is_linked_without_pairwise_comparison(spark, monkeypatch):
    captured_tiles = []
    original_tiles = embedding_dedup._tiles
    monkeypatch.setattr(
        embedding_dedup,
        "_tiles",
        lambda df: captured_tiles.append(original_tiles(df)) or captured_tiles[0],
    )
    rng = np.random.default_rng(4)
    base_vectors = normalize_rows(rng.normal(size=(4000, 64)))
    cluster = vectors_at_cosine(np.tile(base_vectors[0], (2000, 1)), 0.99, rng)
    link_counts, components = search(spark, np.vstack([base_vectors, cluster]))
    assert set(link_counts[4000:]) == {2000} and set(components[4000:]) == {0}
    assert captured_tiles[0].filter("is_stored AND id >= 4000").isEmpty()
