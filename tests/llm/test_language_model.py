import math
import random
from collections import Counter
from itertools import pairwise, product
from zlib import crc32

import numpy as np
import pytest

from fleetlens.llm import hmm, language_model
from fleetlens.llm.arrays import lengths_to_offsets
from fleetlens.llm.hmm import Hmm, expected_counts, log10_likelihoods, reestimate_hmm
from fleetlens.llm.language_model import train_language_model
from fleetlens.llm.queries import document_likelihoods
from tests.llm.corpus import EDGE_CASE_ROWS, table, split_into_words
from tests.support.tables import collect_dicts, read_parquet_rows, values

END_TOKEN = None


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(1)
    model = reestimate_hmm(
        Hmm(*(rng.random(shape) for shape in (3, (3, 3), (4, 3)))), np.zeros(4)
    )
    sequences = [[2], [0, 3, 3, 1, 2], [], [1, 0, 1], [3, 3, 2]]
    likelihoods = []
    counts = Hmm(*map(np.zeros_like, model))
    for sequence in sequences:
        factors_by_path = [
            [
                *((0, state) for state in path[:1]),
                *((1, transition) for transition in pairwise(path)),
            ]
            + [(2, emission) for emission in zip(sequence, path)]
            for path in product(range(3), repeat=len(sequence))
        ]
        path_probabilities = [
            math.prod(model[field][index] for field, index in factors)
            for factors in factors_by_path
        ]
        likelihoods.append(sum(path_probabilities))
        for factors, probability in zip(factors_by_path, path_probabilities):
            for field, index in factors:
                counts[field][index] += probability / likelihoods[-1]
    flattened = np.array(sum(sequences, [])), lengths_to_offsets(
        list(map(len, sequences))
    )
    assert log10_likelihoods(model, *flattened) == pytest.approx(
        np.log10(likelihoods), rel=1e-12
    )
    assert expected_counts(model, *flattened).stacked() == pytest.approx(
        counts.stacked(), rel=1e-5
    )


@pytest.mark.parametrize("span", [1, 7, 1024])
def test_chunked_counts_match_single_pass_counts(monkeypatch, span):
    rng = np.random.default_rng(2)
    sticky_hmm = Hmm(rng.random(5), 1000 * np.eye(5), rng.random((9, 5)))
    model = reestimate_hmm(sticky_hmm, np.zeros(9))
    offsets = lengths_to_offsets([3, 5000, 0, 1024, 1025])
    texts = rng.integers(9, size=offsets[-1]), offsets
    monkeypatch.setattr(hmm, "SPAN", 5000)
    single_pass_counts = expected_counts(model, *texts)
    monkeypatch.setattr(hmm, "SPAN", span)
    monkeypatch.setattr(hmm, "SYMBOLS_AT_ONCE", 2000)
    assert expected_counts(model, *texts).stacked() == pytest.approx(
        single_pass_counts.stacked(), rel=1e-3
    )
    assert [counts.sum() for counts in single_pass_counts] == pytest.approx(
        [4, offsets[-1] - 4, offsets[-1]], 1e-4
    )


def test_unlimited_vocabulary_has_emissions_for_every_word(spark):
    docs_df = table(
        spark,
        [(n, " ".join(2 * [f"w{n}.{k}" for k in range(100)])) for n in range(700)],
    )
    model = train_language_model(
        docs_df, states=1, max_words=None, iterations=1, warm_up_tokens=0
    )
    assert len(model.hmm.emissions) == 70_002
    scores = values(model.score(docs_df), "score")
    assert scores == pytest.approx(700 * [-200 * math.log10(70_000)], rel=0.005)


def test_distributed_training_learns_word_order(spark):
    rng = random.Random(1)
    word_classes = 5 * [("the", "a"), ("dog", "cat", "bird"), ("runs", "sleeps")]
    train_df = table(
        spark, [(n, " ".join(map(rng.choice, word_classes))) for n in range(200)]
    )
    test_df = table(spark, [(1, 5 * "the dog runs "), (2, 5 * "runs dog the ")])

    def train_and_score(iterations):
        model = train_language_model(
            train_df, states=8, iterations=iterations, warm_up_tokens=60
        )
        return dict(values(model.score(test_df), "doc_id", "score"))

    before = train_and_score(0)
    after = train_and_score(4)
    assert before[1] < after[1] and after[2] < after[1] - 10


@pytest.mark.parametrize("max_listed_words", [2, 100])
def test_next_token_probabilities_sum_to_one(spark, monkeypatch, max_listed_words):
    monkeypatch.setattr(language_model, "MAX_LISTED_WORDS", max_listed_words)
    model = train_language_model(
        table(spark, [(1, "a a a a b b b"), (2, "c c d")]), states=1, max_words=1
    )
    scores = values(
        model.score(table(spark, enumerate(["", *"abcd", "unseen"]))), "doc_id", "score"
    )
    (_, end_score), *word_scores = scores
    assert 10**end_score + sum(
        10 ** (score - end_score) for _, score in word_scores
    ) == pytest.approx(1)


def test_sample_counts_are_exact_and_model_beats_unigram_baseline(
    spark, sample_data, monkeypatch
):
    monkeypatch.setattr(language_model, "MAX_LISTED_WORDS", 20_000)
    texts = {
        row["doc_id"]: row["text"]
        for row in read_parquet_rows(sample_data, "documents")
    }
    tokens = {
        doc_id: [*split_into_words(text), END_TOKEN] for doc_id, text in texts.items()
    }
    held_out = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens[doc_id]
    )
    smoothed_total = counts.total() + len(counts) + 1
    rows = collect_dicts(document_likelihoods(spark, sample_data))
    assert sorted(row["doc_id"] for row in rows) == sorted(texts)
    assert {row["train_tokens"] for row in rows} == {counts.total()}
    for row in rows:
        token_counts = [counts[token] for token in tokens[row["doc_id"]]]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row["held_out"] == (row["doc_id"] in held_out)
        assert row["base_score"] == pytest.approx(
            np.log10(np.add(token_counts, 1) / smoothed_total).sum(), 1e-10
        )
    beats_baseline = [
        row["score"] > row["base_score"] for row in rows if row["held_out"]
    ]
    assert np.mean(beats_baseline) > 0.9


def test_handles_edge_case_rows(odd_docs, no_docs):
    model = train_language_model(odd_docs, iterations=1)
    rows = collect_dicts(model.score(odd_docs))
    lengths = [
        (doc_id, len(split_into_words(text)) + 1) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter((row["doc_id"], row["n_known"]) for row in rows) == Counter(lengths)
    assert all(
        -math.inf < row["score"] < 0 and row["number"] == "number" for row in rows
    )
    assert model.score(no_docs).isEmpty()
    untrained_rows = collect_dicts(
        train_language_model(no_docs, iterations=1).score(odd_docs.select("text"))
    )
    assert all(
        row["n_known"] == row["base_score"] == 0 > row["score"] > -math.inf
        for row in untrained_rows
    )
