import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fleetlens.llm import frames, minhash
from fleetlens.llm.minhash import drop_near_duplicates, find_near_duplicates
from fleetlens.llm.signatures import MinHash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    find_connected_components,
    random_text,
    table,
    split_into_words,
)
from tests.support.tables import values


def shingles(text, width=5) -> set:
    words = split_into_words(text)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(rows) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    pairs = combinations(shingle_sets.items(), 2)
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if a and 5 * len(a & b) >= 4 * len(a | b)
    ]
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), component, doc_id == component)
        for doc_id, component in find_connected_components(shingle_sets, edges).items()
    )


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng.random(), 1)
    return " ".join(words)


@pytest.mark.parametrize("is_cramped", [False, True])
def test_clusters_near_threshold_match_brute_force(spark, monkeypatch, is_cramped):
    if is_cramped:
        monkeypatch.setattr(minhash, "BLOCK_WEIGHT", minhash.BLOCK_WEIGHT // 256)
        monkeypatch.setattr(minhash, "MAX_OPEN_BLOCKS", 8)
        monkeypatch.setattr(frames, "MAX_LOOKUP_ROWS", 1)
    rng = random.Random(1)
    base_text = random_text("base", 150)
    variants = [apply_random_edits(base_text, rng, 3) for _ in range(120)]
    texts = variants + [
        apply_random_edits(rng.choice(variants), rng, n % 5) for n in range(200)
    ]
    edit_chain = [random_text("drift", 100)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], rng, 2))
    texts += edit_chain + [
        random_text("shared", 60) + " " + random_text(n, n % 25) for n in range(100)
    ]
    rows = list(zip(rng.sample(range(10**6), len(texts)), texts))
    result_df = find_near_duplicates(table(spark, rows))
    assert values(result_df, *result_df.columns) == brute_force_clusters(rows)


def test_similarity_threshold_is_inclusive(spark):
    words = random_text(1, 1004).split()
    rows = [
        (1, " ".join(words)),
        (2, "\n".join(words[:804]).upper()),
        (3, " ".join(words[-803:])),
    ]
    assert values(find_near_duplicates(table(spark, rows)), "component_id") == [1, 1, 3]


@pytest.fixture
def tiled(monkeypatch) -> list:
    """Capture the members passed to tiled comparison, with the block size reduced to about 100."""
    monkeypatch.setattr(minhash, "BLOCK_WEIGHT", minhash.BLOCK_WEIGHT // 7)
    captured_members = []
    original_tiles = minhash._tiles
    monkeypatch.setattr(
        minhash,
        "_tiles",
        lambda members_df: captured_members.append(members_df)
        or original_tiles(members_df),
    )
    return captured_members


def test_large_near_duplicate_cluster_skips_tiled_comparison(spark, tiled):
    text = random_text(1, 100)
    result_df = find_near_duplicates(
        table(spark, [(n, f"{text} {n}") for n in range(3000)])
    )
    assert set(values(result_df, "component_id")) == {0}
    assert tiled[0].isEmpty()


def test_sparse_cluster_is_connected_through_its_central_document(spark, tiled):
    # Each copy matches the original, which comes last, but rarely matches another copy.
    rng = random.Random(2)
    original = random_text(1, 200)
    texts = [*(apply_random_edits(original, rng, 3) for _ in range(1500)), original]
    assert set(
        values(find_near_duplicates(table(spark, enumerate(texts))), "component_id")
    ) == {0}
    assert tiled[0].filter("minor_blocks > 1").isEmpty()


def test_documents_sharing_a_template_are_pruned_before_tiling(spark, tiled):
    # Given the template's 200 shingles, two texts match if their unique words total at most 50.
    template = random_text("template", 204)
    unique_word_counts = {n: 45 - n % 26 for n in range(3000)}
    rows = [
        (n, template + "".join(f" {n}-{k}" for k in range(num_words)))
        for n, num_words in unique_word_counts.items()
    ]
    actual = values(find_near_duplicates(table(spark, rows)), "doc_id", "component_id")
    assert actual == [
        (n, 15 if num_words <= 30 else n) for n, num_words in unique_word_counts.items()
    ]
    assert tiled[0].filter("minor_blocks > 1").isEmpty()


def test_signature_match_rate_approximates_jaccard_similarity():
    hasher = MinHash(shingle_words=1)
    texts = [random_text(n, 200).split() for n in range(200)]
    left, right = (
        pa.array(" ".join(words[start : start + 150]) for words in texts)
        for start in (0, 50)
    )
    left, right = (
        hasher.signatures(hasher.shingle_sets(side)) for side in (left, right)
    )
    assert np.count_nonzero(
        left.view("u1") != right.view("u1")
    ) / 48_000 == pytest.approx(0.5, abs=0.02)
    assert (left == right).mean() == pytest.approx(0.5**6, abs=0.007)


def test_handles_edge_case_rows(odd_docs, no_docs):
    result_df = find_near_duplicates(odd_docs)
    expected = [
        (doc_id, len(shingles(text)), 1 if doc_id == 2 else doc_id, doc_id != 2)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter(values(result_df, *result_df.columns)) == Counter(expected)
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert values(deduplicated_df, "doc_id") == [
        None,
        None,
        -7,
        1,
        3,
        4,
        5,
        6,
        8,
        2**63 - 1,
    ]
    assert drop_near_duplicates(no_docs).isEmpty()
