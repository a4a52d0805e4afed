"""Test the generic operators against plain Python, using random input with a skewed key."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from fleetlens.operators import joins, slices, snapshots
from fleetlens.operators.constraints import (
    find_check_violations,
    find_foreign_key_violations,
)
from fleetlens.operators.distributions import (
    hash_bucket_occupancy,
    equi_depth_histogram,
)
from fleetlens.operators.graphs import find_chain_heads, transitive_closure
from fleetlens.operators.ranges import join_to_ranges
from fleetlens.operators.ranking import top_contributors, top_n_per_group
from fleetlens.operators.slices import (
    descending,
    with_preceding_max,
    with_lag,
    with_row_number,
)
from fleetlens.operators.updates import update_from
from tests.support.tables import values


def make_df(spark, schema: str, rows: list[tuple]):
    names = [field.split()[0] for field in schema.split(",")]
    columns = {
        name: [row[position] for row in rows] for position, name in enumerate(names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


@pytest.fixture(scope="module")
def scores(spark):
    """Return a skewed DataFrame with many ties and nulls, and each group's ids in rank order."""
    rng = random.Random(3)
    teams = ["hot"] * 30 + [None] * 5 + [f"team{i}" for i in range(15)]
    rows = [
        (rng.choice(teams), rng.choice([None, 0, 0, 0, -4, 9]), n) for n in range(6000)
    ]
    ids_by_team = defaultdict(list)
    for team, _, row_id in sorted(
        rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[2])
    ):
        ids_by_team[team].append(row_id)
    return make_df(spark, "team string, score bigint, id bigint", rows), ids_by_team


@pytest.mark.parametrize("min_slice_rows", [1, 40, 10**9])
def test_window_results_are_independent_of_slice_size(
    scores, monkeypatch, min_slice_rows
):
    monkeypatch.setattr(slices, "MIN_SLICE_ROWS", min_slice_rows)
    df, ids_by_team = scores
    order_by = [*descending("score"), "id"]
    ranked_df = with_row_number(df, ["team"], order_by, "rank")
    assert values(ranked_df, "id", "rank") == sorted(
        (row_id, rank)
        for ids in ids_by_team.values()
        for rank, row_id in enumerate(ids, start=1)
    )
    lagged_df = with_lag(df, ["team"], order_by, "id", "before")
    assert values(lagged_df, "id", "before") == sorted(
        pair for ids in ids_by_team.values() for pair in zip(ids, [None, *ids])
    )
    preceding_max_df = with_preceding_max(df, ["team"], order_by, "id", "greatest")
    assert values(preceding_max_df, "id", "greatest") == sorted(
        pair
        for ids in ids_by_team.values()
        for pair in zip(ids, [None, *accumulate(ids, max)])
    )


def test_slicing_evaluates_input_once(spark, scores, monkeypatch):
    monkeypatch.setattr(slices, "MIN_SLICE_ROWS", 500)
    df = scores[0]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with_row_number(
        df.mapInArrow(count_rows, df.schema), ["team"], ["id"], "rank"
    ).collect()
    assert rows_read.value == df.count()


def test_ranking_spreads_skewed_key_across_partitions(scores, settings, monkeypatch):
    monkeypatch.setattr(slices, "MIN_SLICE_ROWS", 40)
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    df, ids_by_team = scores
    ranked_df = with_row_number(df, ["team"], [*descending("score"), "id"], "rank")
    rows = ranked_df.withColumn("task", spark_partition_id()).collect()
    rows_per_partition = Counter(row.task for row in rows if row.team == "hot")
    assert max(rows_per_partition.values()) < len(ids_by_team["hot"]) / 4


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group_with_and_without_salting(scores, count):
    df, ids_by_team = scores
    top_df = top_n_per_group(df, ["team"], [desc("score"), "id"], count, "rank")
    assert values(top_df, "id", "rank") == sorted(
        (row_id, rank)
        for ids in ids_by_team.values()
        for rank, row_id in enumerate(ids[:count], 1)
    )


def test_top_contributors_stop_at_cumulative_percent_threshold(spark):
    rows = [
        (1, "a", 95),
        (1, "b", 5),
        (2, "b", 47),
        (2, "a", 47),
        (2, "c", 6),
        (3, "a", 0),
    ]
    totals_df = make_df(spark, "g int, k string, m bigint", rows)
    top_df = top_contributors(totals_df, ["g"], "k", "m", "r", percent=95)
    assert values(top_df, "g", "k", "r") == [
        (1, "a", 1),
        (2, "a", 1),
        (2, "b", 2),
        (2, "c", 3),
    ]


@pytest.mark.parametrize("limit", [1, 2])
def test_latest_snapshot_respects_broadcast_key_limit(
    spark, settings, monkeypatch, capsys, limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    rows = [(1, 1, "old"), (1, 2, "a"), (1, 2, "a"), (1, 2, "b"), (2, 1, "c")]
    latest_df = snapshots.latest_snapshot(
        make_df(spark, "s int, t int, v string", rows), "s", "t"
    )
    latest_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (limit == 2)
    assert values(latest_df, "v") == ["a", "b", "c"]


@pytest.mark.parametrize("length", [1, 4, 16, 3000])
def test_find_chain_heads_resolves_chains_and_returns_null_for_cycles(spark, length):
    chain = [(1, node, node - 1) for node in range(1, length + 1)]
    cycle_with_tail = [(2, 0, 1), (2, 1, 2), (2, 2, 0), (2, 3, 0), (2, 4, 3)]
    edges_df = make_df(
        spark, "scope int, node int, parent int", chain + cycle_with_tail
    )
    heads_df = find_chain_heads(edges_df, ["scope"], "node", "parent")
    actual = values(heads_df, "scope", "node", "head", "depth")
    assert actual == [(1, node, 0, node) for _, node, _ in chain] + [
        (2, node, None, None) for node in range(5)
    ]


def test_transitive_closure_matches_breadth_first_search(spark):
    rng = random.Random(5)
    graphs = {
        "chain": [(node, node + 1) for node in range(21)],
        "ring": [(node, (node + 1) % 9) for node in range(9)],
        "dense": [(node, rng.randrange(60)) for node in range(60) for _ in range(3)],
        "random": [(rng.randrange(30), rng.randrange(30)) for _ in range(45)]
        + [(3, 3)],
    }
    expected = []
    for name, edges in graphs.items():
        for root in {src for src, _ in edges}:
            visited, frontier, depth = {root}, {root}, 0
            while frontier := {dst for src, dst in edges if src in frontier} - visited:
                visited, depth = visited | frontier, depth + 1
                expected += [(name, root, dst, depth) for dst in frontier]
    for names in (list(graphs), ["chain"]):
        rows = [(name, *edge) for name in names for edge in graphs[name]]
        df = make_df(spark, "graph string, a int, b int", rows)
        pairs = values(
            transitive_closure(df, ["graph"], "a", "b"), "graph", "a", "b", "depth"
        )
        assert pairs == sorted(pair for pair in expected if pair[0] in names)


def test_range_join_matches_containing_ranges_and_keeps_unmatched_points(spark):
    rng = random.Random(8)
    lengths = [0, 1, 15, 16, 17, 255, 256, 4000, 2**63 - 1]
    ranges = [(1, rng.randrange(5000), rng.choice(lengths), n) for n in range(120)]
    points = [(key, point) for key in (1, 2) for point in range(-3, 6000, 7)]
    joined_df = join_to_ranges(
        make_df(spark, "key int, point bigint", points),
        make_df(spark, "key int, first bigint, length bigint, name int", ranges),
        ["key"],
        "point",
        "first",
        "length",
    )
    assert values(joined_df.dropna(), "key", "point", "name") == sorted(
        (key, point, name)
        for key, point in points
        for range_key, start, length, name in ranges
        if key == range_key and start <= point < start + length
    )
    assert set(values(joined_df, "key", "point")) == set(points)


def test_histogram_counts_value_spanning_multiple_steps_once(spark):
    df = make_df(spark, "v bigint", [(1,), (2,), *[(5,)] * 16, (8,), (9,), (None,)])
    histogram_df = equi_depth_histogram(df, "v", steps=4)
    actual = values(histogram_df, *histogram_df.columns)
    assert actual == [(1, 5, 2, 16), (2, 5, 0, 0), (3, 5, 0, 0), (4, 9, 1, 1)]
    assert equi_depth_histogram(df.filter("v IS NULL"), "v", steps=4).isEmpty()


def test_bucket_occupancy_handles_negative_keys_and_empty_input(spark):
    df = make_df(spark, "key bigint", [(-1,), (3,), (3,), (4,)])
    occupancy_df = hash_bucket_occupancy(df, "key", [4])
    assert values(occupancy_df, "empty_pct", "avg_chain", "max_chain") == [(50, 2, 3)]
    assert values(
        hash_bucket_occupancy(df.limit(0), "key", [4]), "empty_pct", "max_chain"
    ) == [(100, None)]


def test_nulls_do_not_violate_constraints(spark):
    child_df = make_df(spark, "a int, b int", [(1, 1), (1, 2), (1, 2), (None, 2)])
    parent_df = make_df(spark, "a int, b int", [(1, 1), (None, None)])
    assert values(
        find_foreign_key_violations(child_df, parent_df, ["a", "b"]), "a", "b"
    ) == [(1, 2), (1, 2)]
    assert values(find_check_violations(child_df, col("a") < col("b")), "a", "b") == [
        (1, 1)
    ]


def test_update_from_sets_nulls_and_does_not_insert_rows(spark):
    target_df = make_df(
        spark, "v string, id int, w int", [("a", 1, 7), ("b", 2, 8), ("c", 3, 9)]
    )
    updates_df = make_df(
        spark, "id int, v string", [(1, "new"), (2, None), (4, "unmatched")]
    )
    result_df = update_from(target_df, updates_df, ["id"])
    assert result_df.columns == target_df.columns
    assert values(result_df, "id", "v", "w") == [
        (1, "new", 7),
        (2, None, 8),
        (3, "c", 9),
    ]
