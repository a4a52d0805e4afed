"""Index inventory, index usage and the optimizer's missing index suggestions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    explode,
    forall,
    greatest,
    inline,
    lit,
    lower,
    sort_array,
    transform,
    when,
)

from fleetlens.catalog import OBJECT_KEY
from fleetlens.functions.columns import lookup_field, select_struct_fields, sum_where
from fleetlens.functions.numbers import KB_PER_PAGE
from fleetlens.operators.slices import descending, with_row_number
from fleetlens.sources.tables import Source, read_table

_READ_COUNTERS = ("user_seeks", "user_scans", "user_lookups")


def index_inventory(
    spark: SparkSession, source: Source, table: str | None = None
) -> DataFrame:
    """List indexes with their key columns, included columns and size, optionally for one table."""

    def format_column_list(included: bool) -> Column:
        def get_column_name(index_column: Column) -> Column:
            column_name = lookup_field(
                "column_defs", "column_id", index_column["column_id"], "column_name"
            )
            return when(index_column["is_included"] == included, column_name)

        names = array_compact(transform(sort_array("index_columns"), get_column_name))
        return when(array_size(names) > 0, array_join(names, ", "))

    def belongs_to_index(allocation: Column) -> Column:
        return allocation["index_id"] == col("index_id")

    used_pages = sum_where(
        select_struct_fields("allocations", "index_id", "used_pages"),
        "used_pages",
        belongs_to_index,
    )
    is_allocated = array_contains("allocations.index_id", col("index_id"))
    indexes = select_struct_fields(
        "index_defs", "index_id", "index_name", "index_type", "index_columns"
    )
    return (
        _load_objects(spark, source, table)
        .select(
            "*", array_size("index_defs.index_id").alias("index_count"), inline(indexes)
        )
        .select(
            *OBJECT_KEY,
            "index_id",
            "schema_name",
            "object_name",
            "index_name",
            "index_type",
            format_column_list(included=False).alias("key_columns"),
            format_column_list(included=True).alias("included_columns"),
            "index_count",
            when(is_allocated, used_pages * KB_PER_PAGE).alias("size_kb"),
        )
    )


def index_usage(
    spark: SparkSession, source: Source, table: str | None = None
) -> DataFrame:
    """Return read and update counts per index; an unread index only costs writes and space."""

    def is_never_read(index: Column) -> Column:
        return greatest(lit(0), *(index[counter] for counter in _READ_COUNTERS)) == 0

    counters = (*_READ_COUNTERS, "user_updates")
    indexes = select_struct_fields("index_defs", "index_id", "index_name", *counters)
    return (
        _load_objects(spark, source, table)
        .withColumn("object_never_read", forall(indexes, is_never_read))
        .withColumn("index", explode(indexes))
        .select(
            *OBJECT_KEY,
            "index.index_id",
            "object_name",
            "index.index_name",
            *(
                coalesce(f"index.{counter}", lit(0)).alias(counter)
                for counter in counters
            ),
            is_never_read(col("index")).alias("never_read"),
            "object_never_read",
        )
    )


def missing_index_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each server's missing index suggestions by estimated query cost savings."""
    return rank_missing_indexes(read_table(spark, source, "catalog_objects"))


def rank_missing_indexes(objects: DataFrame) -> DataFrame:
    """Rank the index suggestions in the given catalog rows within each server."""
    saving_per_use = col("avg_total_user_cost") * (col("avg_user_impact") / 100)
    id_cols = (*OBJECT_KEY, "index_handle", "schema_name", "object_name")
    suggestions = (
        objects.select("*", inline("missing_indexes"))
        .select(
            *id_cols,
            (saving_per_use * (col("user_seeks") + col("user_scans"))).alias(
                "improvement"
            ),
            concat_ws(",", "equality_columns", "inequality_columns").alias(
                "key_columns"
            ),
            "included_columns",
        )
        .filter(col("improvement") > 0)
    )
    order_by = [*descending("improvement"), "database_id", "object_id", "index_handle"]
    return with_row_number(suggestions, ["server_id"], order_by, "index_rank").select(
        *id_cols, "index_rank", "improvement", "key_columns", "included_columns"
    )


def _load_objects(
    spark: SparkSession, source: Source, object_name: str | None
) -> DataFrame:
    objects = read_table(spark, source, "catalog_objects")
    return (
        objects.filter(lower("object_name") == object_name.lower())
        if object_name
        else objects
    )
