from collections import Counter, defaultdict
from itertools import accumulate, groupby
from zlib import crc32

import pytest
from pyspark.sql.functions import xxhash64

from fleetlens.llm.queries import document_shards
from fleetlens.llm.sharding import shard_by_bytes
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, table
from tests.support.tables import collect_dicts, read_parquet_rows, values


def validated_shard_sizes(rows: list[dict]) -> list[int]:
    """Assert that each shard's slots are contiguous and return the shard sizes in bytes."""
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    for shard_rows in shards.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    return [
        sum(row["size"] for row in shards[shard]) for shard in range(max(shards) + 1)
    ]


@pytest.mark.parametrize("part_bytes", [10**9, 5000])
@pytest.mark.parametrize(
    "ids", [range(-3000, 0), 3000 * [None]], ids=["own ids", "no ids"]
)
def test_shard_sizes_are_within_tolerance_with_many_duplicates(spark, ids, part_bytes):
    rows = [(n, "the same") for n in ids] + [
        (n, random_text(n, n % 11)) for n in range(6000)
    ]
    sharded_df = shard_by_bytes(
        table(spark, rows), 8, tolerance=0.002, part_bytes=part_bytes
    )
    sizes = validated_shard_sizes(collect_dicts(sharded_df))
    assert values(sharded_df, "doc_id", "text") == rows
    assert sizes == pytest.approx(8 * [sum(sizes) / 8], rel=0.004)


def test_sharding_shuffles_once_and_is_independent_of_input_partitioning(spark, capsys):
    docs_df = table(spark, [(n, random_text(n % 300, 5)) for n in range(600)])
    sharded_df = shard_by_bytes(docs_df, 5)
    columns = ("doc_id", "shard", "slot")
    sharded_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert values(sharded_df, *columns) == values(
        shard_by_bytes(docs_df.repartition(7), 5), *columns
    )


def test_shard_boundaries_match_prefix_sums_of_sorted_groups(spark):
    docs_df = table(spark, [(n, random_text(n % 700, 1 + n % 7)) for n in range(2100)])
    sharded_df = shard_by_bytes(docs_df, 9, tolerance=0, group_tolerance=0.02)
    rows = collect_dicts(sharded_df.withColumn("hash", xxhash64("text")))
    rows.sort(key=lambda row: row["hash"] % 2**64)
    groups = [list(group) for _, group in groupby(rows, lambda row: row["text"])]
    offsets = [0, *accumulate(sum(row["size"] for row in group) for group in groups)]
    boundaries = [
        min(offsets, key=lambda size: abs(size - n * offsets[-1] / 9))
        for n in range(1, 9)
    ]
    for offset, group in zip(offsets, groups):
        assert {row["shard"] for row in group} == {
            sum(boundary <= offset for boundary in boundaries)
        }


def test_all_edge_case_rows_are_assigned_to_shards(odd_docs, no_docs):
    rows = collect_dicts(shard_by_bytes(odd_docs, 40))
    validated_shard_sizes(rows)
    expected = [
        (doc_id, len((text or "").encode()) + 16) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert Counter((row["doc_id"], row["size"]) for row in rows) == Counter(expected)
    assert {(row["key"], row["a.b"]) for row in rows} == {("key", "a.b")}
    assert list(rows[0]) == odd_docs.columns and {row["shard"] for row in rows} <= set(
        range(40)
    )
    assert shard_by_bytes(no_docs, 40).isEmpty()


def test_sample_shard_sizes_are_within_one_document_of_mean(spark, sample_data):
    rows = collect_dicts(document_shards(spark, sample_data))
    sizes = validated_shard_sizes(rows)
    documents = read_parquet_rows(sample_data, "documents")
    assert sizes == pytest.approx(
        40 * [sum(sizes) / 40], abs=max(row["size"] for row in rows)
    )
    checksums = {row["doc_id"]: crc32(row["text"].encode()) for row in documents}
    assert {row["doc_id"]: row["text_crc32"] for row in rows} == checksums
