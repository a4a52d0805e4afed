"""Restore chains for each database and the daily restore test plan."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, greatest, size, when

from fleetlens.backups.history import (
    BACKUP_KEY,
    DATABASE,
    DEVICE_CLASSES,
    DIFFERENTIAL,
    FULL,
    LOG,
    load_keyed_backups,
    load_keyed_databases,
    database_name_key,
)
from fleetlens.defaults import AS_OF
from fleetlens.functions.columns import map_code_to_label
from fleetlens.functions.text import concat_text, concat_sorted_distinct
from fleetlens.functions.times import timestamp_literal
from fleetlens.operators.ranking import latest_per_key
from fleetlens.operators.slices import with_preceding_max, with_row_number
from fleetlens.session import materialize, resolve_output_folder
from fleetlens.sinks.files import sanitize_file_name, write_csv_files
from fleetlens.sources.tables import Source, read_feed, read_table

# Storage types that support unattended restore tests, mapped to their label in plan names.
TESTABLE_STORAGE = {"DISK": "Local", "URL": "Cloud"}

_LSN_COLUMNS = ("first_lsn", "last_lsn", "checkpoint_lsn", "differential_base_lsn")


def restore_chain(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the ordered backups needed to restore each existing database to a point in time.

    A chain consists of the latest undamaged full backup, the latest undamaged differential based
    on it, and the undamaged log backups up to the first gap in log sequence numbers (LSNs).
    Copy-only backups are excluded. ``reaches`` is the chain's recovery point, and ``ends_early``
    flags that later backups exist but cannot be restored because they are damaged, follow a gap,
    or have no LSNs. A database without an undamaged full backup has no chain.
    """
    backup_type, finish_date, last_lsn = map(
        col, ("backup_type", "backup_finish_date", "last_lsn")
    )
    output_cols = ("backup_type", "backup_finish_date", "backup_size")
    is_regular = backup_type.isin(FULL, DIFFERENTIAL, LOG) & ~col(
        "is_copy_only"
    ).eqNullSafe(True)
    is_eligible = is_regular & (finish_date <= timestamp_literal(as_of))
    backups = materialize(
        load_keyed_backups(
            spark, source, *output_cols, "is_damaged", where=is_eligible
        ).join(
            read_feed(spark, source, "backup_lsns", *_LSN_COLUMNS),
            list(BACKUP_KEY),
            "left",
        )
    )
    undamaged = backups.filter(~col("is_damaged").eqNullSafe(True))
    base_backups = materialize(_get_latest_full_and_differential(undamaged))
    steps = materialize(
        base_backups.unionByName(_get_contiguous_log_backups(undamaged, base_backups))
    )

    recovery_points = steps.groupBy(DATABASE).agg(
        F.max(finish_date).alias("reaches"), F.max(last_lsn).alias("lsn")
    )
    latest = backups.groupBy(DATABASE).agg(
        F.max(last_lsn).alias("latest_lsn"),
        F.max(finish_date).alias("latest"),
        F.max(when(last_lsn.isNull(), finish_date)).alias("latest_unnumbered"),
    )
    ends_early = expr(
        "coalesce(latest_lsn > lsn, latest > reaches) OR (latest_unnumbered > reaches) IS TRUE"
    )
    chains = recovery_points.join(latest, DATABASE).join(
        load_keyed_databases(spark, source), DATABASE
    )
    order_by = [backup_type != FULL, backup_type == LOG, last_lsn]
    return (
        with_row_number(steps, DATABASE, order_by, "step")
        .join(chains, DATABASE)
        .select(
            "server_id",
            "database_id",
            "database_name",
            "step",
            "backup_set_id",
            *output_cols,
            "reaches",
            ends_early.alias("ends_early"),
        )
    )


def restore_test_plan_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Export which databases to test-restore from disk and which from the cloud, per server.

    Databases are grouped by the storage type of their latest full backup. Each plan is written to
    ``restore_plans_<date>`` as a CSV file named after its ``plan_name``. A rerun overwrites that
    date's plans.
    """
    storage = col("storage")
    plan_name = concat_text(
        col("server_name"),
        ".RestorePlan.",
        map_code_to_label(storage, TESTABLE_STORAGE),
        f".{as_of:%Y%m%d}.csv",
    ).alias("plan_name")
    # Each collected list comes from one server's inventory row, so that row bounds its size.
    plans = materialize(
        _get_latest_full_storage(spark, source)
        .filter(storage.isin(*TESTABLE_STORAGE))
        .join(load_keyed_databases(spark, source), DATABASE)
        .groupBy("server_id", storage)
        .agg(
            concat_sorted_distinct("database_name", ",").alias("database_list"),
            size(collect_set("database_name")).cast("bigint").alias("database_count"),
        )
        .join(read_table(spark, source, "server_inventory"), "server_id")
        .select("server_id", storage, "database_list", "database_count", plan_name)
    )
    folder = f"{resolve_output_folder(spark, output)}/restore_plans_{as_of:%Y%m%d}"
    write_csv_files(plans, folder, sanitize_file_name("plan_name"))
    return plans


def _get_latest_full_and_differential(backups: DataFrame) -> DataFrame:
    """Return each database's latest full backup and the latest differential based on it."""
    backup_type = col("backup_type")
    order_by = ["backup_finish_date", "backup_set_id"]
    full_backups = latest_per_key(
        backups.filter(backup_type == FULL), DATABASE, order_by
    )
    base_lsns = full_backups.select(
        *DATABASE, col("checkpoint_lsn").alias("differential_base_lsn")
    )
    differentials = backups.filter(backup_type == DIFFERENTIAL).join(
        base_lsns, base_lsns.columns, "left_semi"
    )
    return full_backups.unionByName(latest_per_key(differentials, DATABASE, order_by))


def _get_contiguous_log_backups(
    backups: DataFrame, base_backups: DataFrame
) -> DataFrame:
    """Return the log backups that each advance the LSN past the base backups, up to the first gap."""
    first_lsn = col("first_lsn")
    last_lsn = col("last_lsn")
    start_lsns = base_backups.groupBy(DATABASE).agg(F.max(last_lsn).alias("start"))
    logs = backups.filter((col("backup_type") == LOG) & first_lsn.isNotNull()).join(
        start_lsns, DATABASE
    )
    order_by = [first_lsn, -last_lsn, "backup_set_id"]
    logs = with_preceding_max(
        logs.filter(last_lsn > col("start")), DATABASE, order_by, last_lsn, "before"
    )
    restored_lsn = greatest("start", "before")
    gaps = (
        logs.filter(first_lsn > restored_lsn)
        .groupBy(DATABASE)
        .agg(F.min(first_lsn).alias("gap"))
    )
    is_before_gap = col("gap").isNull() | (first_lsn < col("gap"))
    required_logs = (
        logs.filter(last_lsn > restored_lsn)
        .join(gaps, DATABASE, "left")
        .filter(is_before_gap)
    )
    return required_logs.select(backups.columns)


def _get_latest_full_storage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the storage type per stripe of each database's latest full backup, including ties."""
    start_col = "backup_start_date"
    full_backups = (
        read_table(spark, source, "backup_sets")
        .filter(col("backup_type") == FULL)
        .select("server_id", database_name_key(), start_col, "media.device_type")
    )
    latest = full_backups.groupBy(*DATABASE).agg(F.max(start_col).alias(start_col))
    return (
        full_backups.join(latest, [*DATABASE, start_col], "left_semi")
        .withColumn("device", explode("device_type"))
        .select(*DATABASE, map_code_to_label("device", DEVICE_CLASSES).alias("storage"))
    )
