"""Tests for tokenization, sampling, joins and connected components against plain Python."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from fleetlens.llm import frames
from fleetlens.llm.arrays import iter_key_groups, slice_batches
from fleetlens.llm.components import connected_components, find_local_components
from fleetlens.llm.words import NON_ALPHANUMERIC_ASCII, WHITE_SPACE, split_words
from tests.llm.corpus import find_connected_components, ascii_lowercase_text, table
from tests.support.tables import values

TEXTS = strategies.lists(
    strategies.none() | strategies.text("aAbÉé_1 \t\n\x00\x1c\xa0", max_size=60)
)
TOKEN_PATTERNS = {
    WHITE_SPACE: r"[^\x20\x09-\x0D]+",
    NON_ALPHANUMERIC_ASCII: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}


@pytest.mark.parametrize(
    "separators", TOKEN_PATTERNS, ids=["white space", "punctuation"]
)
@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_hashes_match_iff_words_are_equal(separators, texts):
    texts = [
        *texts,
        "abcdefgh12345678ABCDEFGH abcdefghabcdefgh12345678 abcdefgh12345678abcdefgh",
    ]
    expected = [
        re.findall(TOKEN_PATTERNS[separators], ascii_lowercase_text(text))
        for text in texts
    ]
    words = split_words(pa.array(["skipped", *texts])[1:], separators)
    assert np.diff(words.bounds).tolist() == list(map(len, expected))
    expected_words = sum(expected, [])
    hashes = words.hashes.tolist()
    assert (
        len(set(expected_words))
        == len(set(hashes))
        == len(set(zip(expected_words, hashes)))
    )


def test_slicing_and_grouping_preserve_all_rows():
    arrow_table = pa.table(
        {"key": [1, 1, 1, 2, 3, 3], "text": ["ab", None, "cdefg", "", "h", "i"]}
    )
    groups = iter_key_groups(arrow_table.to_batches(2), "key")
    assert [group["key"].to_pylist() for group in groups] == [[1, 1, 1], [2], [3, 3]]
    assert list(map(len, slice_batches(arrow_table.to_batches(), "text", 4))) == [
        3,
        2,
        1,
    ]


def test_bounded_sample_respects_row_and_byte_limits_for_any_partitioning(spark):
    def sample_ids(num_partitions, max_rows, max_bytes):
        df = spark.range(0, 1000, 1, num_partitions).select(
            (col("id") % 500).alias("id")
        )
        return frames.bounded_sample(df, lit(10), max_rows, max_bytes)["id"].to_pylist()

    assert len(set(sample_ids(1, 20, 1000))) == 20
    assert sample_ids(7, 20, 55) == sample_ids(1, 20, 1000)[:5]
    assert sample_ids(2, 20, 9) == []


@pytest.fixture
def skewed(spark, monkeypatch, settings):
    """Return a DataFrame with a third of its rows on one key, and disable AQE and auto-broadcast."""
    monkeypatch.setattr(frames, "MAX_LOOKUP_ROWS", 1)
    monkeypatch.setattr(frames, "ROWS_PER_SALT", 100)
    settings(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    key = expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 > 0 THEN id % 500 END")
    return spark.range(0, 12_000, 1, 24).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    groups = table(
        spark, [(None, 0), *((n, -n) for n in range(0, 600, 2))], "key long, x long"
    )
    actual = frames.join_groups(skewed, groups, "key", how=how)
    expected = skewed.join(groups, "key", how)
    assert actual.columns == expected.columns
    assert Counter(actual.collect()) == Counter(expected.collect())


def test_hot_key_is_spread_across_partitions(spark, skewed):
    joined = frames.join_groups(skewed, spark.range(500).toDF("key"), "key")
    key_partitions = joined.select("key", spark_partition_id()).collect()
    rows_per_partition = Counter(
        partition_id for key, partition_id in key_partitions if key == 0
    )
    assert (
        rows_per_partition.total() == 4000 and max(rows_per_partition.values()) <= 1000
    )


def test_hot_key_from_single_input_partition_is_spread_across_partitions(spark, skewed):
    df = spark.range(0, 4000, 1, 1).withColumn("key", expr("id div 4000"))
    joined = frames.join_groups(df, spark.range(9).toDF("key"), "key")
    assert max(Counter(joined.select(spark_partition_id()).collect()).values()) <= 1000


@pytest.mark.parametrize("max_lookup_rows", [1, 10**6])
def test_connected_components_of_path_star_and_random_graphs(
    spark, monkeypatch, max_lookup_rows
):
    monkeypatch.setattr(frames, "MAX_LOOKUP_ROWS", max_lookup_rows)
    rng = random.Random(1)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((299, leaf) for leaf in range(100, 299)),
        (500, 500),
    ]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(150)]
    expected = find_connected_components(range(501), edges)
    actual = connected_components(
        table(spark, [*edges, *edges[:9], (7, None)], "a long, b long")
    )
    assert values(actual, "id", "component") == [
        pair for pair in expected.items() if pair[0] != pair[1]
    ]
    assert find_local_components(501, *np.array(edges).T).tolist() == list(
        expected.values()
    )
