"""Check exact top-k search against a brute-force reference."""

import math

import numpy as np
import pytest

from fleetlens.llm import search
from fleetlens.llm.search import Vectors, segment_statistics, survivors, top_k_search
from tests.llm.corpus import table, with_clashing_columns
from tests.support.compare import assert_same_rows
from tests.support.tables import values


def vectors(spark, rows, element_type: str = "long"):
    return table(spark, rows, f"vec_id long, embedding array<{element_type}>")


def brute_force_top_k(candidates, queries, k: int) -> list[dict]:
    results = []
    for query_id, query in queries:
        other_candidates = (row for row in candidates if row[0] != query_id)
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in other_candidates
        )
        for rank, (negated_score, vec_id) in enumerate(scores[:k], 1):
            results.append(
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": vec_id,
                    "score": -negated_score,
                }
            )
    return results


@pytest.mark.parametrize("width", [1, 7, 64, 100])
def test_upper_bounds_hold_and_tighten_from_coarse_to_fine(width):
    points = np.random.default_rng(width).normal(size=(50, width))
    bounds = [level @ level.T for level in segment_statistics(points)] + [
        points @ points.T
    ]
    assert (np.diff(bounds, axis=0) < 1e-9).all()


@pytest.mark.parametrize(("is_smooth", "most"), [(False, 0.6), (True, 0.01)])
def test_pruning_discards_most_pairs_without_false_negatives(is_smooth, most):
    points = np.random.default_rng(0).normal(size=(5000, 64))
    points = points.cumsum(axis=1) if is_smooth else points
    scores = points[:20] @ points.T
    thresholds = np.sort(scores, axis=1)[:, -10]
    ids = np.arange(len(points))
    candidate_mask = survivors(
        Vectors.of(ids[:20], points[:20]), Vectors.of(ids, points), thresholds
    )
    assert (
        candidate_mask[scores >= thresholds[:, None]].all()
        and candidate_mask.mean() < most
    )


@pytest.mark.parametrize(
    ("number", "scale"), [("long", 3), ("long", 10**8), ("double", 50)]
)
def test_tiled_search_matches_brute_force(spark, monkeypatch, number, scale):
    monkeypatch.setattr(search, "BLOCK_COMPONENTS", 1000)
    monkeypatch.setattr(search, "_CANDIDATES_AT_ONCE", 64)
    points = np.random.default_rng(scale).integers(-scale, scale + 1, (1500, 21))
    points[::3] = points[0]
    rows = list(enumerate((points if number == "long" else points / 8).tolist(), -100))
    result_df = top_k_search(
        vectors(spark, rows, number), vectors(spark, rows[::20], number), 7
    )
    assert_same_rows(result_df, brute_force_top_k(rows, rows[::20], 7))


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 1.0]]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (1, [0.0, 9.0]),
        (2, [3.0]),
        (3, []),
        (None, [9.0]),
    ]
    edge_case_df = with_clashing_columns(
        vectors(spark, rows + list(enumerate(invalid_vectors, 4)), "float")
    )
    result_df = top_k_search(
        edge_case_df, edge_case_df.filter("vec_id NOT IN (2, 3)"), 5
    )
    assert values(result_df, "query_id", "rank", "vec_id", "score") == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 0.0),
    ]
    result_df = top_k_search(
        edge_case_df, edge_case_df.filter("vec_id = 1"), 1, exclude_own_id=False
    )
    assert values(result_df, "vec_id", "score") == [(1, 5.0)]
    assert top_k_search(vectors(spark, []), vectors(spark, []), 5).isEmpty()


def test_large_integer_scores_are_exact_within_int64_range(spark):
    rows = [(0, [2**62, 2**62, 1]), (1, [2**40, -(2**40), 7]), (2, [4, 4, 4])]
    result_df = top_k_search(vectors(spark, rows), vectors(spark, rows[:1]), 2)
    assert values(result_df, "rank", "vec_id", "score") == [
        (1, 2, 2**63 - 1),
        (2, 1, 7),
    ]
