"""Event history table maintenance: incremental appends, retention and compaction."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, sha2

from fleetlens.defaults import AS_OF
from fleetlens.functions.times import timestamp_literal
from fleetlens.session import resolve_output_folder
from fleetlens.sinks.history import HistoryTable
from fleetlens.sources.schemas import SCHEMAS
from fleetlens.sources.tables import Source, read_table, require_declared_columns
from fleetlens.streaming.cells import CELL, PARTITION_SCHEMA, DAY, server_day_partition

_EVENT_HISTORY_SCHEMA = (
    f"{SCHEMAS['event_records']}, cleared boolean, {PARTITION_SCHEMA}"
)


class EventHistory(HistoryTable):
    """Event records partitioned by collection date; ``cleared`` flags removed payloads."""

    def __init__(self, spark: SparkSession, output: str):
        path = f"{output}/event_history"
        super().__init__(
            spark, path, _EVENT_HISTORY_SCHEMA, ["record_id"], CELL, "record_id"
        )

    def append(self, batch_df: DataFrame) -> None:
        """Insert new records, deduplicating each against its own date partition, however old."""
        staged_df = batch_df.withColumns(
            dict(zip(CELL, server_day_partition("collected_at")), cleared=lit(False))
        )
        self.insert_matched(
            self.match(staged_df.select(self.schema.names), *self.schema.names)
        )

    def purge(self, cutoff: datetime) -> None:
        """Delete records collected before ``cutoff``."""
        self.delete(_is_older_than(cutoff))

    def clear_dumps(self, cutoff: datetime) -> None:
        """Null out ring buffer payloads older than ``cutoff``; these dumps are large and overlap."""
        is_dump = (col("target_name") == "ring_buffer") & col("payload").isNotNull()
        self.update(
            is_dump & _is_older_than(cutoff), {"payload": None, "cleared": True}
        )


def event_history_upkeep(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: datetime = AS_OF,
    keep_days: float = 5,
    keep_dump_days: float = 1,
) -> DataFrame:
    """Append a batch to ``event_history``, purge expired records and dumps, and compact small files.

    Each step is atomic and rewrites only the affected files.
    Returns the stored records with the size and SHA-256 digest of their payloads.
    """
    require_declared_columns(spark, source, "event_records")
    history = EventHistory(spark, resolve_output_folder(spark, output))
    history.append(read_table(spark, source, "event_records"))
    history.purge(as_of - timedelta(days=keep_days))
    history.clear_dumps(as_of - timedelta(days=keep_dump_days))
    history.merge_small_files()
    stored_df = history.read().drop(*CELL)
    return stored_df.select(
        *stored_df.drop("payload").columns,
        octet_length("payload").cast("bigint").alias("byte_count"),
        sha2("payload", 256).alias("sha256"),
    )


def _is_older_than(cutoff: datetime) -> Column:
    """Match records before ``cutoff``. The redundant date predicate enables partition pruning."""
    return (col("collected_at") < timestamp_literal(cutoff)) & (
        col(DAY) <= timestamp_literal(cutoff).cast("date")
    )
