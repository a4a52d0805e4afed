"""Backup coverage, recency and data loss exposure per database."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    arrays_zip,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    lower,
    max_by,
    struct,
    transform,
    upper,
    when,
)

from fleetlens.backups.history import (
    BACKUP_KEY,
    DATABASE,
    DEVICE_CLASSES,
    DIFFERENTIAL,
    FULL,
    LOG,
    VIRTUAL_DEVICE_TYPE,
    backup_duration,
    is_restorable_full,
    load_keyed_backups,
    load_keyed_databases,
    database_name_key,
    needs_backups,
)
from fleetlens.defaults import AS_OF
from fleetlens.functions.columns import map_code_to_label
from fleetlens.functions.numbers import (
    BYTES_PER_MB,
    rounded_percent,
    rounded_ratio,
    safe_int_divide,
)
from fleetlens.functions.text import concat_text
from fleetlens.functions.times import (
    datediff_boundaries,
    format_datetime,
    timestamp_literal,
)
from fleetlens.operators.ranking import top_n_per_group
from fleetlens.operators.slices import with_lag
from fleetlens.session import resolve_output_folder
from fleetlens.sinks.tables import SnapshotTable
from fleetlens.sources.tables import Source, read_table

SYSTEM_DATABASES = ("master", "model", "msdb")
NONE_MISSING_LABEL = "- None -"


def last_backup_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Return each online database's last full, last differential and last two log backups.

    Copy-only full and differential backups are excluded because no later backup depends on them.
    """
    type_col = col("backup_type")
    finish_time = col("backup_finish_date")
    is_in_chain = (type_col == LOG) | (
        type_col.isin(FULL, DIFFERENTIAL) & ~col("is_copy_only")
    )
    backups_df = load_keyed_backups(
        spark,
        source,
        type_col,
        finish_time,
        where=is_in_chain & finish_time.isNotNull(),
    )
    pivot_specs = {
        "last_full": (FULL, 1, "No Full"),
        "last_diff": (DIFFERENTIAL, 1, "No Diff"),
        "last_log": (LOG, 1, "No Log"),
        "second_last_log": (LOG, 2, "No Log"),
    }
    time_aggs, text_cols = [], []
    for name, (backup_type, recency, missing_label) in pivot_specs.items():
        is_match = (type_col == backup_type) & (col("recency") == recency)
        time_aggs.append(F.max(when(is_match, finish_time)).alias(name))
        text_col = coalesce(
            format_datetime(name, "dd/MM/yyyy HH:mm"), lit(missing_label)
        )
        text_cols.append(text_col.alias(f"{name}_text"))
    latest_df = top_n_per_group(
        backups_df, [*DATABASE, type_col], [finish_time.desc()], 2, "recency"
    )
    return (
        load_keyed_databases(spark, source, "state_desc", "recovery_model")
        .filter((col("state_desc") == "ONLINE") & needs_backups())
        .join(latest_df.groupBy(*DATABASE).agg(*time_aggs), DATABASE, "left")
        .select(
            "server_id",
            "database_id",
            "database_name",
            "recovery_model",
            *pivot_specs,
            *text_cols,
        )
    )


def latest_backup_per_type(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each database's latest backup of each type, with historical averages."""
    start_time = col("backup_start_date")
    size = col("backup_size")
    compressed_size = col("compressed_backup_size")
    flag_cols = ("is_copy_only", "has_backup_checksums", "is_damaged")
    first_stripe = array_min(arrays_zip("media.family_number", "media.device_type"))
    encryption = concat_text(
        upper("key_algorithm"), " by ", coalesce("encryptor_type", lit(""))
    )
    details = struct(
        start_time,
        "backup_set_id",
        *flag_cols,
        backup_duration("second").alias("duration_seconds"),
        size,
        compressed_size,
        coalesce(encryption, lit("No")).alias("encryption"),
        first_stripe["device_type"].alias("device_type"),
    )
    is_valid = col("backup_type").isNotNull() & start_time.isNotNull()
    is_recent = col("backup.backup_start_date").between(
        timestamp_literal(as_of - timedelta(days=30)), timestamp_literal(as_of)
    )
    stats_by_type_df = (
        load_keyed_backups(
            spark, source, "backup_type", details.alias("backup"), where=is_valid
        )
        .groupBy(*DATABASE, "backup_type")
        .agg(
            F.max("backup").alias("latest"),
            count_if(is_recent).alias("backups_30d"),
            avg("backup.duration_seconds").alias("avg_duration_seconds"),
            (avg("backup.compressed_backup_size") / BYTES_PER_MB).alias(
                "avg_compressed_mb"
            ),
        )
        .select("*", "latest.*")
    )
    return (
        load_keyed_databases(spark, source, "recovery_model")
        .join(stats_by_type_df, DATABASE, "left")
        .select(
            "server_id",
            "database_id",
            "database_name",
            (col("recovery_model") != "SIMPLE").alias("needs_log_backup"),
            "backup_type",
            "backup_set_id",
            start_time,
            *flag_cols,
            "duration_seconds",
            rounded_percent(size - compressed_size, size, 1).alias("compression_pct"),
            "encryption",
            map_code_to_label("device_type", DEVICE_CLASSES).alias("device_class"),
            "backups_30d",
            "avg_duration_seconds",
            "avg_compressed_mb",
        )
    )


def backup_history_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Return each database's last restorable full backup, its age, and whether its file exists.

    Also writes the report and a per-server list of databases that have no such backup.
    """
    output_dir = resolve_output_folder(spark, output)
    report_df = SnapshotTable(spark, f"{output_dir}/last_full_backups").replace(
        _get_last_full_backups(spark, source, as_of)
    )
    missing_df = _list_missing_per_server(report_df.filter(~col("has_full")), source)
    SnapshotTable(spark, f"{output_dir}/missing_full_backups").replace(missing_df)
    return report_df


def missing_full_backups(spark: SparkSession, source: Source) -> DataFrame:
    """List each server's databases with no restorable full backup, or a single ``- None -`` row."""
    return _list_missing_per_server(find_unprotected_databases(spark, source), source)


def find_unprotected_databases(spark: SparkSession, source: Source) -> DataFrame:
    """Return databases that require a restorable full backup but have none."""
    full_backups_df = read_table(spark, source, "backup_sets").filter(
        is_restorable_full()
    )
    protected_keys_df = full_backups_df.select(
        "server_id", database_name_key()
    ).distinct()
    databases_df = load_keyed_databases(spark, source).filter(needs_backups())
    return databases_df.join(protected_keys_df, DATABASE, "left_anti")


def data_loss_exposure(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    days: int = 14,
    include_open: bool = False,
) -> DataFrame:
    """Return each user database's longest recent gap between backups (worst-case data loss).

    Ties go to the earliest gap. The interval from the last backup to ``as_of`` counts as a gap
    only if ``include_open`` is set.
    """
    backups_df = read_table(spark, source, "backup_sets").filter(
        (col("backup_finish_date") >= timestamp_literal(as_of - timedelta(days=days)))
        & ~database_name_key().isin(*SYSTEM_DATABASES)
    )
    if include_open:
        end_times = array("backup_finish_date", timestamp_literal(as_of))
        backups_df = backups_df.withColumn("backup_finish_date", explode(end_times))
    gap = struct(
        -_minutes_since_previous(),
        col("previous_finish").alias("gap_start"),
        col("backup_finish_date").alias("gap_end"),
    )
    return (
        _get_distinct_finish_times(backups_df)
        .groupBy("server_id", col("name_key").alias("database_name"))
        .agg(F.min(when(col("previous_finish").isNotNull(), gap)).alias("longest"))
        .select(
            "server_id",
            "database_name",
            datediff_boundaries("minute", "longest.gap_start", "longest.gap_end").alias(
                "max_gap_minutes"
            ),
            "longest.gap_start",
            "longest.gap_end",
        )
    )


def backup_gap_detail(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF, days: int = 14
) -> DataFrame:
    """Return recent backups with throughput and time since the database's previous backup."""
    has_database_name = col("database_name").isNotNull()
    is_recent = col("backup_start_date") > timestamp_literal(
        as_of - timedelta(days=days)
    )
    display_cols = ("database_name", "backup_type", "backup_finish_date")
    recent_df = load_keyed_backups(
        spark,
        source,
        *display_cols,
        "backup_start_date",
        "backup_size",
        where=has_database_name & is_recent,
    )
    finish_times_df = _get_distinct_finish_times(
        read_table(spark, source, "backup_sets").filter(has_database_name)
    )
    return recent_df.join(
        finish_times_df, [*DATABASE, "backup_finish_date"], "left"
    ).select(
        *BACKUP_KEY,
        *display_cols,
        _minutes_since_previous().alias("minutes_since_previous"),
        backup_duration("minute").alias("duration_minutes"),
        backup_duration("second").alias("duration_seconds"),
        safe_int_divide(
            "backup_size", backup_duration("second") * BYTES_PER_MB, if_zero=0
        ).alias("mb_per_s"),
    )


def _get_distinct_finish_times(backups_df: DataFrame) -> DataFrame:
    """Deduplicate finish times per database and add a strictly earlier ``previous_finish``."""
    finish_col = "backup_finish_date"
    finish_times_df = (
        backups_df.select("server_id", database_name_key(), finish_col)
        .dropna(subset=finish_col)
        .distinct()
    )
    return with_lag(
        finish_times_df, DATABASE, [finish_col], finish_col, "previous_finish"
    )


def _minutes_since_previous() -> Column:
    return datediff_boundaries("minute", "previous_finish", "backup_finish_date")


def _get_last_full_backups(
    spark: SparkSession, source: Source, as_of: datetime
) -> DataFrame:
    file_stripes = F.filter(
        "media", lambda stripe: stripe["device_type"] != VIRTUAL_DEVICE_TYPE
    )
    details = struct(
        "backup_set_id",
        "user_name",
        "backup_start_date",
        "backup_finish_date",
        "backup_size",
        array_min(file_stripes)["physical_device_name"].alias("backup_location"),
    )
    last_full_df = (
        read_table(spark, source, "backup_sets")
        .filter(is_restorable_full())
        .groupBy("server_id", database_name_key())
        .agg(max_by(details, "backup_set_id").alias("last"))
        .select(*DATABASE, "last.*")
    )
    paths = array_distinct(transform("backup_files", lambda path: lower(path)))
    existing_files_df = read_table(spark, source, "server_inventory").select(
        "server_id", explode(paths).alias("path"), lit(True).alias("is_present")
    )
    with_file_status_df = last_full_df.withColumn(
        "path", lower("backup_location")
    ).join(existing_files_df, ["server_id", "path"], "left")
    has_full = col("backup_set_id").isNotNull()
    return (
        load_keyed_databases(spark, source)
        .filter(needs_backups())
        .join(with_file_status_df, DATABASE, "left")
        .select(
            "server_id",
            "database_id",
            "database_name",
            has_full.alias("has_full"),
            "backup_set_id",
            "user_name",
            "backup_finish_date",
            rounded_ratio("backup_size", BYTES_PER_MB, 2).alias("size_mb"),
            backup_duration("minute").alias("duration_minutes"),
            datediff_boundaries(
                "day", "backup_finish_date", timestamp_literal(as_of)
            ).alias("age_days"),
            "backup_location",
            when(has_full, col("is_present").isNotNull()).alias("file_exists"),
        )
    )


def _list_missing_per_server(missing_df: DataFrame, source: Source) -> DataFrame:
    servers_df = read_table(missing_df.sparkSession, source, "server_inventory")
    return (
        servers_df.select("server_id", "server_name")
        .join(
            missing_df.select("server_id", "database_id", "database_name"),
            "server_id",
            "left",
        )
        .fillna({"database_name": NONE_MISSING_LABEL})
    )
