"""Sizes, documentation and source text of catalog objects."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, col, explode, lower

from fleetlens.catalog import FIRST_SECONDARY_INDEX_ID, OBJECT_KEY, USER_TABLE
from fleetlens.functions.columns import select_struct_fields, sum_where, unnest
from fleetlens.functions.numbers import PAGES_PER_MB, safe_int_divide
from fleetlens.functions.text import (
    contains_ignore_case,
    count_occurrences,
    qualified_name,
)
from fleetlens.sources.tables import Source, read_table

# Object ids up to this value are reserved for the system; tables prefixed "dt" belong to design tools.
LAST_SYSTEM_OBJECT_ID = 255
DESIGN_TOOL_PREFIX = "dt"


def load_user_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Load the catalog rows of user tables, excluding the server's internal tables."""
    return read_table(spark, source, "catalog_objects").filter(
        col("type_desc") == USER_TABLE
    )


def table_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Return row count and reserved, used and unused space per application table and filegroup."""

    def is_in_filegroup(allocation: Column) -> Column:
        return allocation["filegroup_name"] == col("filegroup_name")

    def is_base_table_in_filegroup(allocation: Column) -> Column:
        return is_in_filegroup(allocation) & (
            allocation["index_id"] < FIRST_SECONDARY_INDEX_ID
        )

    fields = ("filegroup_name", "index_id", "row_count", "total_pages", "used_pages")
    total_pages = sum_where("allocations", "total_pages", is_in_filegroup)
    used_pages = sum_where("allocations", "used_pages", is_in_filegroup)
    return (
        load_user_tables(spark, source)
        .filter(~col("is_ms_shipped") & (col("object_id") > LAST_SYSTEM_OBJECT_ID))
        .filter(~lower("object_name").startswith(DESIGN_TOOL_PREFIX))
        .withColumn("allocations", select_struct_fields("allocations", *fields))
        .withColumn(
            "filegroup_name", explode(array_distinct("allocations.filegroup_name"))
        )
        .select(
            *OBJECT_KEY,
            "filegroup_name",
            "schema_name",
            "object_name",
            sum_where("allocations", "row_count", is_base_table_in_filegroup).alias(
                "row_count"
            ),
            safe_int_divide(total_pages, PAGES_PER_MB).alias("total_mb"),
            safe_int_divide(used_pages, PAGES_PER_MB).alias("used_mb"),
            safe_int_divide(total_pages - used_pages, PAGES_PER_MB).alias("unused_mb"),
        )
    )


def data_dictionary(spark: SparkSession, source: Source) -> DataFrame:
    """List every table column in the fleet with its data type and stored descriptions."""
    columns = unnest(
        "column_defs",
        "column_id",
        "column_name",
        "data_type",
        column_description="description",
    )
    return (
        load_user_tables(spark, source)
        .select("*", columns)
        .select(
            *OBJECT_KEY,
            "column_id",
            qualified_name().alias("table_name"),
            col("description").alias("table_description"),
            "column_name",
            "data_type",
            "column_description",
        )
    )


def routine_search(
    spark: SparkSession, source: Source, keyword: str = "lastname"
) -> DataFrame:
    """Find procedures and functions that contain a keyword, such as a column about to change."""
    object_type = col("type_desc")
    return (
        read_table(spark, source, "catalog_objects")
        .filter(object_type.endswith("PROCEDURE") | object_type.endswith("FUNCTION"))
        .filter(contains_ignore_case("routine_text", keyword))
        .select(
            *OBJECT_KEY,
            "schema_name",
            "object_name",
            object_type,
            count_occurrences("routine_text", keyword).alias("match_count"),
        )
    )
