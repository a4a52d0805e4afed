"""Used and free space of files and databases, as of each server's latest poll."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, rtrim, when

from fleetlens.functions.columns import unnest
from fleetlens.functions.numbers import pages_to_mb, rounded_percent
from fleetlens.sources.inventory import read_databases
from fleetlens.sources.tables import Source, read_table
from fleetlens.storage.polls import FILE_KEY, read_latest_poll

_DATABASE_KEY = ["server_id", "database_id"]
_FILE_TYPES = {"data": "ROWS", "log": "LOG"}


def file_space_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Report total, used and free space per data and log file to show which will need to grow."""
    name_columns = ("database_name", "filegroup_name", "logical_name", "physical_name")
    free_pages = col("size_pages") - col("used_pages")
    return read_latest_poll(
        spark, source, *name_columns, "size_pages", "used_pages"
    ).select(
        *FILE_KEY,
        "database_name",
        coalesce("filegroup_name", lit("LOG")).alias("filegroup_name"),
        rtrim("logical_name").alias("logical_name"),
        rtrim("physical_name").alias("physical_name"),
        pages_to_mb("size_pages").alias("size_mb"),
        pages_to_mb("used_pages").alias("used_mb"),
        pages_to_mb(free_pages).alias("free_mb"),
        rounded_percent(free_pages, "size_pages", 2).alias("free_pct"),
    )


def database_size_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report each database's data and log size, including free and unallocated space.

    Databases that are not online cannot be measured. They are reported with zeros so that they
    are not overlooked.
    """
    page_sums = {
        f"{prefix}_{metric}": F.sum(when(col("file_type") == file_type, col(metric)))
        for prefix, file_type in _FILE_TYPES.items()
        for metric in ("size_pages", "used_pages")
    }
    file_totals_df = (
        read_latest_poll(spark, source, "file_type", "size_pages", "used_pages")
        .groupBy(*_DATABASE_KEY)
        .agg(*(total.alias(name) for name, total in page_sums.items()))
    )
    allocations_df = (
        read_table(spark, source, "catalog_objects")
        .select(*_DATABASE_KEY, unnest("allocations", "total_pages"))
        .groupBy(*_DATABASE_KEY)
        .agg(F.sum("total_pages").alias("allocated_pages"))
    )
    is_online = col("state_desc") == "ONLINE"
    zero_filled_columns = {
        name: coalesce(when(is_online, col(name)), lit(0))
        for name in (*page_sums, "allocated_pages")
    }
    total_mb = pages_to_mb("data_size_pages") + pages_to_mb("log_size_pages")
    unallocated_pages = greatest(
        col("data_size_pages") - col("allocated_pages"), lit(0)
    )
    databases_df = read_databases(spark, source, "state_desc", "recovery_model")
    return (
        databases_df.join(file_totals_df, _DATABASE_KEY, "left")
        .join(allocations_df, _DATABASE_KEY, "left")
        .withColumns(zero_filled_columns)
        .select(
            *databases_df.columns,
            *_space_metrics("data"),
            *_space_metrics("log"),
            total_mb.cast("decimal(20,2)").alias("total_mb"),
            pages_to_mb(unallocated_pages).alias("unallocated_mb"),
        )
    )


def _space_metrics(prefix: str) -> list[Column]:
    size_pages = col(f"{prefix}_size_pages")
    used_pages = col(f"{prefix}_used_pages")
    size_mb = pages_to_mb(size_pages)
    free_mb = pages_to_mb(size_pages - used_pages)
    return [
        size_mb.alias(f"{prefix}_mb"),
        pages_to_mb(used_pages).alias(f"{prefix}_used_mb"),
        free_mb.alias(f"{prefix}_free_mb"),
        # Use the rounded MB values, in hundredths, so the result can be reproduced from the report.
        rounded_percent(free_mb * 100, size_mb * 100, 2).alias(f"{prefix}_free_pct"),
    ]
