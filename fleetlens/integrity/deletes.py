"""Cascading deletes over arbitrary foreign key graphs, including cyclic ones.

Tables are grouped into strongly connected *components*, which are processed in topological order,
parents first. A table outside any cycle needs one join per foreign key. Within a cycle, only the
key values are propagated to a fixpoint; full rows are joined once, afterwards.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, split

from fleetlens.operators.graphs import find_reachable_nodes
from fleetlens.session import resolve_output_folder, run_concurrently
from fleetlens.sinks.tables import SnapshotTable
from fleetlens.sources.tables import Source, read_table

_DIRECT, _DELETED = "_direct", "_deleted"


class ForeignKey(NamedTuple):
    table: str
    column: str
    parent_table: str
    parent_column: str


class DeleteResult(NamedTuple):
    """A table's persisted remaining rows, directly deleted rows and cascade-deleted rows."""

    survivors: DataFrame
    targets: DataFrame
    dependents: DataFrame


def delete_with_dependents(
    spark: SparkSession,
    source: Source,
    foreign_keys: Sequence[ForeignKey],
    targets: Mapping[str, Column],
    output: str | None = None,
) -> dict[str, DeleteResult]:
    """Delete the rows matching each table's condition and cascade to all rows that reference them.

    Null keys, orphaned keys and row cycles that no delete reaches do not trigger a delete.
    The source is not modified: each table's remaining rows are written to ``survivors/<table>``.
    """
    folder = resolve_output_folder(spark, output)
    flagged_dfs = {}
    for component in topologically_sort_components([*targets], foreign_keys):
        component_fks = [fk for fk in foreign_keys if fk.table in component]
        for table in component:
            is_target = coalesce(targets.get(table, lit(False)), lit(False))
            flags = dict.fromkeys((_DIRECT, _DELETED), is_target)
            flagged_dfs[table] = read_table(spark, source, table).withColumns(flags)
        for fk in component_fks:
            if fk.parent_table not in component:
                deleted_keys = (
                    flagged_dfs[fk.parent_table]
                    .filter(_DELETED)
                    .select(fk.parent_column)
                    .distinct()
                )
                flagged_dfs[fk.table] = _follow(
                    flagged_dfs[fk.table], fk.column, deleted_keys
                )
        if cyclic_fks := [fk for fk in component_fks if fk.parent_table in component]:
            for fk, deleted_keys in _find_deleted_key_values(
                flagged_dfs, cyclic_fks
            ).items():
                flagged_dfs[fk.table] = _follow(
                    flagged_dfs[fk.table], fk.column, deleted_keys
                )

    def apply_deletes(table: str) -> DeleteResult:
        filters = (f"NOT {_DELETED}", _DIRECT, f"{_DELETED} AND NOT {_DIRECT}")
        remaining_df, *deleted_dfs = (
            flagged_dfs[table].filter(expr).drop(_DIRECT, _DELETED) for expr in filters
        )
        snapshot_df = SnapshotTable(spark, f"{folder}/survivors/{table}").replace(
            remaining_df
        )
        return DeleteResult(snapshot_df, *deleted_dfs)

    return dict(zip(flagged_dfs, run_concurrently(spark, apply_deletes, flagged_dfs)))


def get_deleted_keys(
    results: Mapping[str, DeleteResult], key_columns: Mapping[str, str]
) -> DataFrame:
    """Return ``table_name``, ``row_key`` and ``is_direct`` for the given tables' deleted rows."""
    key_dfs = (
        df.select(lit(table), column, lit(is_direct))
        for table, column in key_columns.items()
        for df, is_direct in zip(results[table][1:], (True, False))
    )
    return reduce(DataFrame.union, key_dfs).toDF("table_name", "row_key", "is_direct")


def topologically_sort_components(
    tables: Sequence[str], foreign_keys: Sequence[ForeignKey]
) -> list[tuple[str, ...]]:
    """Return the strongly connected components of the foreign key graph, parents first."""
    fk_tables = (table for fk in foreign_keys for table in (fk.table, fk.parent_table))
    ancestors_by_table = {table: {table} for table in (*tables, *fk_tables)}
    for fk in foreign_keys:
        ancestors_by_table[fk.table].add(fk.parent_table)
    for intermediate in ancestors_by_table:
        for ancestors in ancestors_by_table.values():
            if intermediate in ancestors:
                ancestors |= ancestors_by_table[intermediate]
    component_by_table = {
        table: tuple(
            sorted(other for other in ancestors if table in ancestors_by_table[other])
        )
        for table, ancestors in ancestors_by_table.items()
    }
    dependencies = {
        component: {component_by_table[other] for other in ancestors_by_table[table]}
        - {component}
        for table, component in component_by_table.items()
    }
    return list(TopologicalSorter(dependencies).static_order())


def _find_deleted_key_values(
    flagged_dfs: Mapping[str, DataFrame], foreign_keys: Sequence[ForeignKey]
) -> dict[ForeignKey, DataFrame]:
    """Return the parent column values of deleted rows for each foreign key in a cycle.

    This is a graph reachability search in which each node is a value of a referenced column. Every
    row adds edges from the values it references to its own values.
    """
    parent_columns = list(dict.fromkeys(fk[2:] for fk in foreign_keys))
    data_types = [
        flagged_dfs[table].schema[column].dataType for table, column in parent_columns
    ]

    def encode_node(index: int, column: str) -> Column:
        value_str = col(column).try_cast(data_types[index]).cast("string")
        return concat(lit(f"{index}:"), value_str)

    seed_dfs = (
        flagged_dfs[table].filter(_DELETED).select(encode_node(index, column))
        for index, (table, column) in enumerate(parent_columns)
    )
    # Prioritise self-referencing keys, since they usually form the longest chains.
    edge_dfs = (
        flagged_dfs[table].select(
            encode_node(parent_columns.index(fk[2:]), fk.column),
            encode_node(index, column),
            lit(int(fk.table != fk.parent_table)),
        )
        for fk in foreign_keys
        for index, (table, column) in enumerate(parent_columns)
        if table == fk.table
    )
    reachable_df = find_reachable_nodes(
        reduce(DataFrame.union, seed_dfs), reduce(DataFrame.union, edge_dfs)
    )
    column_index, key_value = (split("node", ":", 2)[part] for part in (0, 1))
    deleted_key_dfs = [
        reachable_df.filter(column_index == str(index)).select(
            key_value.try_cast(data_type)
        )
        for index, data_type in enumerate(data_types)
    ]
    return {fk: deleted_key_dfs[parent_columns.index(fk[2:])] for fk in foreign_keys}


def _follow(df: DataFrame, column: str, deleted_keys: DataFrame) -> DataFrame:
    """Also flag as deleted the rows whose column is in ``deleted_keys``, which must be distinct."""
    return (
        df.join(deleted_keys.toDF("_gone"), col(column) == col("_gone"), "left")
        .withColumn(_DELETED, col(_DELETED) | col("_gone").isNotNull())
        .drop("_gone")
    )
