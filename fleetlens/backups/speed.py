"""Backup duration and throughput. Backups saturate I/O, so they also measure storage speed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, month, struct, year

from fleetlens.backups.history import (
    BACKUP_KEY,
    DATABASE,
    DIFFERENTIAL,
    FULL,
    backup_duration,
    load_keyed_backups,
    load_keyed_databases,
)
from fleetlens.defaults import AS_OF
from fleetlens.functions.numbers import BYTES_PER_MB, wide
from fleetlens.functions.times import format_duration_hms, timestamp_literal, shift_time
from fleetlens.operators.slices import descending, with_row_number
from fleetlens.sources.tables import Source, read_feed


def backup_durations(
    spark: SparkSession, source: Source, backup_type: str = DIFFERENTIAL
) -> DataFrame:
    """Rank each existing database's backups of the given type by duration, slowest first."""
    output_cols = ("user_name", "backup_start_date", "backup_finish_date")
    backups = load_keyed_backups(
        spark, source, *output_cols, where=col("backup_type") == backup_type
    )
    durations = backups.withColumn("duration_seconds", backup_duration("second"))
    order_by = [*descending("duration_seconds"), "backup_set_id"]
    ranked = with_row_number(durations, DATABASE, order_by, "duration_rank")
    return ranked.join(load_keyed_databases(spark, source), DATABASE).select(
        *BACKUP_KEY,
        "database_id",
        "database_name",
        *output_cols,
        "duration_seconds",
        "duration_rank",
    )


def backup_duration_summary(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF, months: int = 1
) -> DataFrame:
    """Return mean and max recent backup duration per database and type, to plan backup windows."""
    is_eligible = (
        (
            col("backup_start_date")
            >= shift_time(timestamp_literal(as_of), -months, "month")
        )
        & col("backup_type").isNotNull()
        & col("backup_finish_date").isNotNull()
    )
    seconds = backup_duration("second").alias("seconds")
    slowest = F.min(struct(-col("seconds"), "backup_set_id"))
    summary = (
        load_keyed_backups(spark, source, "backup_type", seconds, where=is_eligible)
        .groupBy(*DATABASE, "backup_type")
        .agg(
            count("*").alias("backups"),
            avg("seconds").alias("avg_seconds"),
            F.max("seconds").alias("max_seconds"),
            slowest["backup_set_id"].alias("slowest_backup_set_id"),
        )
    )
    return summary.join(load_keyed_databases(spark, source), DATABASE).select(
        "server_id",
        "database_id",
        "backup_type",
        "database_name",
        "backups",
        "avg_seconds",
        "max_seconds",
        "slowest_backup_set_id",
        format_duration_hms("max_seconds").alias("max_elapsed"),
    )


def backup_throughput_monthly(
    spark: SparkSession, source: Source, min_bytes: int = 5 * 1024**3
) -> DataFrame:
    """Return monthly full backup throughput (MB/s) per server; a drop suggests a storage problem.

    Only backups above ``min_bytes`` are included, because start-up time dominates smaller ones.
    """
    finish_date = col("backup_finish_date")
    is_eligible = (
        (col("backup_type") == FULL)
        & (col("backup_size") > min_bytes)
        & (backup_duration("second") > 1)
    )
    throughput = (
        wide("backup_size") / wide(backup_duration("second") * BYTES_PER_MB)
    ).alias("speed")
    aggregations = {"avg_mb_per_s": avg, "min_mb_per_s": F.min, "max_mb_per_s": F.max}
    return (
        read_feed(
            spark, source, "backup_sets", finish_date, throughput, where=is_eligible
        )
        .groupBy(
            "server_id",
            year(finish_date).alias("backup_year"),
            month(finish_date).alias("backup_month"),
        )
        .agg(
            count("*").alias("backups"),
            *(
                agg_fn("speed").cast("decimal(15,2)").alias(name)
                for name, agg_fn in aggregations.items()
            ),
        )
    )
