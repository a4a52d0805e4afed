"""Shared codes, join keys and helpers for backup reports.

Backups reference their database only by name, with inconsistent casing, and their records remain
after the database is dropped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exists, lower

from fleetlens.functions.times import datediff_boundaries
from fleetlens.sources.inventory import read_databases
from fleetlens.sources.tables import Source, read_feed

BACKUP_KEY = ("server_id", "backup_set_id")
DATABASE = ["server_id", "name_key"]

# Server codes for backup types and backup device types.
FULL, DIFFERENTIAL, LOG = "D", "I", "L"
DEVICE_CLASSES = {2: "DISK", 102: "DISK", 5: "TAPE", 105: "TAPE", 9: "URL"}
VIRTUAL_DEVICE_TYPE = 7


def database_name_key() -> Column:
    """Return the lowercased ``database_name``, used to join backups to databases."""
    return lower("database_name").alias("name_key")


def load_keyed_backups(
    spark: SparkSession, source: Source, *columns: Column | str, where: Column
) -> DataFrame:
    """Load deduplicated backups with the :data:`DATABASE` join columns."""
    return read_feed(
        spark, source, "backup_sets", database_name_key(), *columns, where=where
    )


def load_keyed_databases(
    spark: SparkSession, source: Source, *fields: str
) -> DataFrame:
    """Load existing databases with the :data:`DATABASE` join columns."""
    return read_databases(spark, source, *fields).select("*", database_name_key())


def backup_duration(unit: str) -> Column:
    """Return the backup duration in the given unit."""
    return datediff_boundaries(unit, "backup_start_date", "backup_finish_date")


def needs_backups() -> Column:
    """Exclude ``tempdb``, which is recreated at every startup and cannot be backed up."""
    return col("database_name") != "tempdb"


def is_restorable_full() -> Column:
    """Match full backups with a backup file; virtual devices belong to external snapshot tools."""
    has_file = exists(
        "media.device_type", lambda device_type: device_type != VIRTUAL_DEVICE_TYPE
    )
    return (col("backup_type") == FULL) & has_file
