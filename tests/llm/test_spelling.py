"""Tests for spelling variant detection and its n-gram index. All words are synthetic."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from fleetlens.llm import frames
from fleetlens.llm.grams import GramDictionary, build_gram_dictionary
from fleetlens.llm.spelling import find_spelling_variants, extract_word_occurrences
from tests.llm import plain_versions
from tests.llm.corpus import table, with_clashing_columns
from tests.support.compare import assert_same_rows
from tests.support.tables import values

WORDS = st.text("ab$é", min_size=1, max_size=14)


def make_words_df(spark, counts: dict):
    return table(spark, [(word,) for word in Counter(counts).elements()], "word string")


def count_char_ngrams(words) -> Counter:
    padded_words = [f"^{word}$" for word in words]
    return Counter(
        word[start : start + size]
        for word in padded_words
        for size in range(2, 6)
        for start in range(len(word) - size + 1)
    )


@examples(max_examples=150, deadline=None)
@given(WORDS, st.lists(WORDS, max_size=12), st.integers(0, 3))
def test_grams_affected_by_single_edit_stay_within_bound(
    word, other_words, frequent_above
):
    counts = count_char_ngrams([word, *other_words]).items()
    dictionary = GramDictionary(
        {gram: count for gram, count in counts if count > frequent_above}
    )
    for edit_pos in range(len(word)):
        for letter in ("", *"ab$é"):
            if not (variant := word[:edit_pos] + letter + word[edit_pos + 1 :]):
                continue
            original, edited = (
                dictionary.decompose(w, len(variant)) for w in (word, variant)
            )
            for left, right in ((original, edited), (edited, original)):
                missing = Counter(g for g, _ in left.grams) - Counter(
                    g for g, _ in right.grams
                )
                assert missing.total() <= left.affected
            shifts = {0, len(word) - len(variant)}
            probes = {
                (g, pos - shift)
                for g, pos in original.grams[: original.affected + 1]
                for shift in shifts
            }
            assert probes & set(edited.grams[: edited.affected + 1])


def test_frequent_grams_are_extended_and_capped_dictionary_retains_subgrams(spark):
    words = [f"{first}{second}ation" for first in "bcdfg" for second in "hjklm"]
    dictionary = build_gram_dictionary(
        make_words_df(spark, dict.fromkeys(words, 1)), 5, 1000
    )
    assert dictionary.frequent == {
        g: n for g, n in count_char_ngrams(words).items() if n > 5
    }
    grams = sorted(dictionary.decompose("bhation", 7).grams, key=lambda gram: gram[1])
    assert [gram for gram, _ in grams] == ["^b", "bh", "ha", "atio", "tion", "ion$"]
    capped = build_gram_dictionary(
        make_words_df(spark, dict.fromkeys(words, 1)), 5, 7
    ).frequent
    assert len(capped) == 7 and all(
        g[1:] in capped and g[:-1] in capped for g in capped if len(g) > 2
    )


@pytest.mark.parametrize(("frequent_above", "rows_per_block"), [(3, 2000), (10**6, 15)])
def test_variants_match_reference(spark, monkeypatch, frequent_above, rows_per_block):
    monkeypatch.setattr(frames, "ROWS_PER_BLOCK", rows_per_block)
    rng = random.Random(frequent_above)
    words = ("".join(rng.choices("abé📦", k=rng.randint(1, 9))) for _ in range(3000))
    counts = {word: rng.choice([1, 1, 1, 2, 5, 5, 25, 130]) for word in words}
    variants_df = find_spelling_variants(
        make_words_df(spark, counts),
        min_length=1,
        min_count=1,
        frequent_above=frequent_above,
    )
    expected = plain_versions.spelling_variants(counts)
    assert any(row["form"] not in (None, row["root"]) for row in expected)
    assert_same_rows(variants_df, expected)


def test_handles_ties_thresholds_nulls_and_long_words(spark):
    long_word = "x" * 20_000
    counts = {
        "colour": 25,
        "colouz": 25,
        "colous": 5,
        "color": 99,
        "coloud": 4,
        None: 9,
        "": 9,
    }
    counts |= {long_word: 25, long_word + "y": 5}
    variants_df = find_spelling_variants(
        with_clashing_columns(make_words_df(spark, counts))
    )
    assert values(variants_df, "word", "form", "root", "n_near", "form_n") == [
        ("colour", None, "colour", 2, None),
        ("colous", "colour", "colour", 2, 25),
        ("colouz", None, "colouz", 2, None),
        (long_word, None, long_word, 1, None),
        (long_word + "y", long_word, long_word, 1, 25),
    ]


def test_extracts_words_as_maximal_letter_sequences(spark, odd_docs, no_docs):
    words = values(extract_word_occurrences(odd_docs).filter("doc_id = -7"), "word")
    assert words == ["endoftext", "it", "s", "stanbul", "École"]
    assert extract_word_occurrences(odd_docs).filter("doc_id = 8").count() == 30_000
    assert find_spelling_variants(extract_word_occurrences(no_docs)).isEmpty()
