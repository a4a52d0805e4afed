"""Cascading delete impact: affected tables from the catalog and affected rows from the data."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, inline, lit

from fleetlens.catalog import OBJECT_KEY, USER_TABLE
from fleetlens.functions.columns import lookup_field, select_struct_fields, unnest
from fleetlens.functions.text import qualified_name
from fleetlens.integrity.deletes import ForeignKey, delete_with_dependents
from fleetlens.operators.graphs import transitive_closure
from fleetlens.sources.tables import Source, read_table

LOG_TABLE_PATTERN = "LOG_%"

_DATABASE_KEY = ("server_id", "database_id")

ORDER_FOREIGN_KEYS = (
    ForeignKey("nation", "n_regionkey", "region", "r_regionkey"),
    ForeignKey("customer", "c_nationkey", "nation", "n_nationkey"),
    ForeignKey("supplier", "s_nationkey", "nation", "n_nationkey"),
    ForeignKey("orders", "o_custkey", "customer", "c_custkey"),
    ForeignKey("lineitem", "l_orderkey", "orders", "o_orderkey"),
    ForeignKey("lineitem", "l_suppkey", "supplier", "s_suppkey"),
)


def cascade_foreign_keys(
    spark: SparkSession, source: Source, parents: str = LOG_TABLE_PATTERN
) -> DataFrame:
    """List the foreign keys that reference log tables and therefore block purging them.

    ``parents`` is a case-insensitive LIKE pattern for the referenced table names.
    """
    return (
        find_referencing_keys(read_table(spark, source, "catalog_objects"), parents)
        .dropna(subset=["child_column", "parent_column"])
        .select(
            *OBJECT_KEY,
            "fk_name",
            "column_id",
            qualified_name().alias("child_table"),
            "child_column",
            qualified_name("parent_schema", "parent_name").alias("parent_table"),
            "parent_column",
        )
    )


def find_referencing_keys(objects_df: DataFrame, parents: str) -> DataFrame:
    """Return one row per column of each foreign key to a user table matching ``parents``."""
    is_parent = (col("type_desc") == USER_TABLE) & col("object_name").ilike(parents)
    parents_df = objects_df.filter(is_parent).select(
        *_DATABASE_KEY,
        col("object_id").alias("referenced_object_id"),
        col("schema_name").alias("parent_schema"),
        col("object_name").alias("parent_name"),
        select_struct_fields("column_defs", "column_id", "column_name").alias(
            "parent_defs"
        ),
    )
    child_column = lookup_field("column_defs", "column_id", "column_id", "column_name")
    parent_column = lookup_field(
        "parent_defs", "column_id", "referenced_column_id", "column_name"
    )
    return (
        objects_df.select("*", inline("foreign_keys"))
        .withColumn("child_column", child_column)
        .join(parents_df, [*_DATABASE_KEY, "referenced_object_id"])
        .withColumn("parent_column", parent_column)
    )


def cascade_table_reach(spark: SparkSession, source: Source) -> DataFrame:
    """For each table, list the tables a delete would affect if all foreign keys cascaded."""
    objects_df = read_table(spark, source, "catalog_objects")
    edges_df = objects_df.select(
        *_DATABASE_KEY,
        col("object_id").alias("reached_object_id"),
        unnest("foreign_keys", root_object_id="referenced_object_id"),
    )
    endpoint_columns = ("root_object_id", "reached_object_id")
    paths_df = transitive_closure(edges_df, _DATABASE_KEY, *endpoint_columns)
    for endpoint in ("root", "reached"):
        table_names_df = objects_df.select(
            *_DATABASE_KEY,
            col("object_id").alias(f"{endpoint}_object_id"),
            qualified_name().alias(f"{endpoint}_table"),
        )
        paths_df = paths_df.join(
            table_names_df, [*_DATABASE_KEY, f"{endpoint}_object_id"]
        )
    return paths_df.select(
        *_DATABASE_KEY, *endpoint_columns, "root_table", "reached_table", "depth"
    )


def cascade_delete_rows(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    region: int | None = None,
) -> DataFrame:
    """Delete a region (default: the lowest key) and its dependent rows from the order schema."""
    if region is None:
        region = (
            read_table(spark, source, "region").agg(F.min("r_regionkey")).first()[0]
        )
    delete_condition = col("r_regionkey") == region
    return cascade_delete(
        spark, source, ORDER_FOREIGN_KEYS, "region", delete_condition, output
    )


def cascade_delete(
    spark: SparkSession,
    source: Source,
    foreign_keys: Sequence[ForeignKey],
    root_table: str,
    delete_condition: Column,
    output: str | None = None,
) -> DataFrame:
    """Delete matching rows of ``root_table`` and all their dependents; return counts per table.

    The source is not modified: each table's remaining rows are written to ``survivors/<table>``.
    """
    results = delete_with_dependents(
        spark, source, foreign_keys, {root_table: delete_condition}, output
    )
    count_dfs = (
        _count_deleted_rows(table, read_table(spark, source, table), result.survivors)
        for table, result in results.items()
    )
    return reduce(DataFrame.union, count_dfs)


def _count_deleted_rows(
    table: str, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    combined_df = before_df.select(lit(False).alias("is_after")).union(
        after_df.select(lit(True))
    )
    rows_before = count_if(~col("is_after"))
    rows_after = count_if("is_after")
    return combined_df.agg(
        lit(table).alias("table_name"),
        rows_before.alias("rows_before"),
        (rows_before - rows_after).alias("rows_deleted"),
        rows_after.alias("rows_after"),
    )
