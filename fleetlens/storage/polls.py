"""Utilities for reading file polls."""

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators.snapshots import latest_snapshot
from fleetlens.sources.tables import Source, read_table

FILE_KEY = ("server_id", "database_id", "file_id")


def read_latest_poll(spark: SparkSession, source: Source, *columns: str) -> DataFrame:
    """Read the given columns from each server's latest poll, with one row per file."""
    polls_df = read_table(spark, source, "file_polls")
    return latest_snapshot(polls_df.select(*FILE_KEY, "captured_at", *columns))
