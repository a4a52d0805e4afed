"""Check cascading deletes over cyclic foreign keys against a brute-force implementation."""

import random

import pytest
from pyspark.sql.functions import col, when

from fleetlens.integrity.deletes import (
    ForeignKey,
    topologically_sort_components,
    delete_with_dependents,
    get_deleted_keys,
)
from fleetlens.operators import graphs
from tests.support.tables import values

FOREIGN_KEYS = (
    ForeignKey("team", "one", "site", "id"),
    ForeignKey("team", "other", "person", "id"),
    ForeignKey("person", "one", "team", "id"),
    ForeignKey("person", "other", "person", "code"),
    ForeignKey("badge", "one", "person", "id"),
    ForeignKey("badge", "other", "badge", "id"),
)


def brute_force_cascade_delete(tables: dict[str, list[dict]], deleted: set) -> set:
    previous = None
    while previous != deleted:
        previous = set(deleted)
        for fk in FOREIGN_KEYS:
            parent = fk.parent_table
            deleted_parents = (
                row for row in tables[parent] if (parent, row["id"]) in deleted
            )
            parent_keys = {row[fk.parent_column] for row in deleted_parents} - {None}
            deleted |= {
                (fk.table, row["id"])
                for row in tables[fk.table]
                if row[fk.column] in parent_keys
            }
    return deleted


def test_components_are_sorted_parents_first():
    components = topologically_sort_components(["badge"], FOREIGN_KEYS)
    assert components == [("site",), ("person", "team"), ("badge",)]


@pytest.mark.parametrize("passes_without_shortcuts", [1, 16])
def test_cascades_through_self_references_and_cycles(
    spark, monkeypatch, passes_without_shortcuts
):
    monkeypatch.setattr(graphs, "PASSES_WITHOUT_SHORTCUTS", passes_without_shortcuts)
    rng = random.Random(passes_without_shortcuts)

    def make_row(row_id: int) -> dict:
        random_keys = (rng.choice([None, rng.randrange(220)]) for _ in range(3))
        return dict(zip(("code", "one", "other"), random_keys), id=row_id)

    tables = {
        name: [make_row(n) for n in range(200)]
        for name in ("site", "team", "person", "badge")
    }
    schema = "id bigint, code int, one int, other bigint"
    source = {
        name: spark.createDataFrame(rows, schema) for name, rows in tables.items()
    }
    predicates = {"site": col("id") < 40, "person": when(col("id") < 5, True)}
    direct_deletes = {("site", n) for n in range(40)} | {
        ("person", n) for n in range(5)
    }
    deleted = brute_force_cascade_delete(tables, set(direct_deletes))
    results = delete_with_dependents(spark, source, FOREIGN_KEYS, predicates)
    deleted_df = get_deleted_keys(results, dict.fromkeys(tables, "id"))
    assert values(deleted_df, *deleted_df.columns) == sorted(
        (*key, key in direct_deletes) for key in deleted
    )
    for name, result in results.items():
        assert values(result.survivors, "id") == [
            n for n in range(200) if (name, n) not in deleted
        ]


def test_long_chain_converges_quickly_and_unreachable_cycles_are_retained(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "PASSES_WITHOUT_SHORTCUTS", 2)
    calls, materialize = [], graphs.materialize
    monkeypatch.setattr(
        graphs, "materialize", lambda df: calls.append(1) or materialize(df)
    )
    chain_df = spark.range(2000).selectExpr(
        "concat('a:', id) AS name", "concat('a:', id - 1) AS boss"
    )
    cycles_df = spark.createDataFrame(
        [("x", "y"), ("y", "x"), ("z", "z")], chain_df.columns
    )
    foreign_keys = [ForeignKey("staff", "boss", "staff", "name")]
    predicates = {"staff": col("name") == "a:2"}
    results = delete_with_dependents(
        spark, {"staff": chain_df.union(cycles_df)}, foreign_keys, predicates
    )
    assert values(results["staff"].survivors, "name") == ["a:0", "a:1", "x", "y", "z"]
    assert len(calls) < 40
