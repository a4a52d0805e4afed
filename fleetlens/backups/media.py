"""Reports on backup media files and the calendar periods of each backup."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from fleetlens.backups.history import BACKUP_KEY, FULL, LOG, database_name_key
from fleetlens.defaults import AS_OF
from fleetlens.functions.columns import map_code_to_label, unnest
from fleetlens.functions.times import (
    first_day_of_period,
    last_day_of_year,
    last_second_of_month,
    timestamp_literal,
)
from fleetlens.sources.tables import Source, read_feed, read_table

TYPE_LABELS = {FULL: "Database", LOG: "Log"}


def backup_media_inventory(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """List backup files with encryption and compression status, flagging the last week's."""
    is_recent = col("backup_start_date") >= timestamp_literal(as_of - timedelta(days=7))
    stripes = read_table(spark, source, "backup_sets").select(
        "*", unnest("media", "family_number", "physical_device_name")
    )
    return stripes.select(
        *BACKUP_KEY,
        "family_number",
        "database_name",
        map_code_to_label("backup_type", TYPE_LABELS).alias("type_label"),
        "backup_start_date",
        "backup_size",
        "physical_device_name",
        "key_algorithm",
        "encryptor_type",
        col("key_algorithm").isNotNull().alias("is_encrypted"),
        (col("compressed_backup_size") < col("backup_size")).alias("is_compressed"),
        coalesce(is_recent, lit(False)).alias("in_last_week"),
    ).distinct()


def recent_backup_files(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    days: int = 7,
    database: str | None = None,
) -> DataFrame:
    """List the recent backup files a restore would need, optionally for a single database."""
    predicate = col("backup_start_date") >= timestamp_literal(
        as_of - timedelta(days=days)
    )
    if database is not None:
        predicate &= database_name_key() == database.lower()
    return read_feed(
        spark,
        source,
        "backup_sets",
        "database_name",
        map_code_to_label("backup_type", TYPE_LABELS).alias("type_label"),
        "backup_start_date",
        "backup_finish_date",
        "backup_size",
        unnest("media", "family_number", "physical_device_name"),
        where=predicate,
    )


def calendar_edges(spark: SparkSession, source: Source) -> DataFrame:
    """Return each backup's year and month boundaries, for reporting and retention periods."""
    finish_col = "backup_finish_date"
    return read_feed(spark, source, "backup_sets", finish_col).select(
        *BACKUP_KEY,
        first_day_of_period("year", finish_col).alias("year_first"),
        last_day_of_year(finish_col).alias("year_last"),
        first_day_of_period("month", finish_col).alias("month_first"),
        last_second_of_month(finish_col, -1).alias("previous_month_end"),
        last_second_of_month(finish_col).alias("month_end"),
        last_second_of_month(finish_col, 1).alias("next_month_end"),
    )
