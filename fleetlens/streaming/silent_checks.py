"""Streaming detection of checks that have stopped reporting.

A check's latest reading sets its deadline. Stream time is the latest event time across the fleet,
so a deadline can expire without any new row for that check. Deadlines are derived from the stored
latest readings rather than from state store timers, whose watermark would drop late readings.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from fleetlens.alerts import CHECK_KEY
from fleetlens.defaults import AS_OF
from fleetlens.functions.times import timestamp_literal, shift_time
from fleetlens.operators.ranking import latest_per_key
from fleetlens.operators.slices import with_lag
from fleetlens.session import materialize, resolve_output_folder
from fleetlens.sinks.tables import RevisionedTable, distinct_partitions
from fleetlens.sources.inventory import read_inventory_list
from fleetlens.sources.tables import Source
from fleetlens.streaming.cells import CELL, server_day_partition
from fleetlens.streaming.runner import read_stream, run_stream
from fleetlens.streaming.timeline import Timeline

_READING_SCHEMA = (
    "server_id bigint, check_id bigint, logged_at timestamp_ntz, before timestamp_ntz"
)
# ``since`` is ``last_seen_at`` as a string (empty if null), so that the key is never null.
_SILENCE_SCHEMA = """
    server_id bigint, check_id bigint, last_seen_at timestamp_ntz, check_name string,
    frequency_minutes int, due_at timestamp_ntz, resumed_at timestamp_ntz, since string,
    withdrawn boolean
"""


def stream_silent_checks(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: datetime = AS_OF,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Record in ``silences`` every enabled check that stays silent for longer than its frequency.

    A silence is reported by the first micro-batch that advances stream time past its ``due_at``.
    Checks that have never reported are flagged in the first batch. The next reading sets
    ``resumed_at``. A late reading, however old, shortens, splits or retracts the silence it is in.

    Readings after ``as_of`` are ignored. Without ``every``, stream time advances to ``as_of`` once
    all files have been read; with ``every``, pass an ``as_of`` in the future.
    """
    folder = resolve_output_folder(spark, output)
    monitor = _SilentCheckMonitor(spark, source, folder)
    log_df = read_stream(spark, source, "monitor_log", files_per_batch)
    readings = log_df.filter(
        (col("origin") == "check") & (col("logged_at") <= timestamp_literal(as_of))
    )
    readings = readings.select(
        "server_id", col("ref_no").alias("check_id"), "logged_at"
    ).dropna()
    run_stream(readings, monitor.add, f"{folder}/checkpoints/silences", every)
    if every is None:
        monitor.report(
            monitor.overdue(monitor.readings.newest(), timestamp_literal(as_of))
        )
    return monitor.silences.read().drop("since")


class _SilentCheckMonitor:
    """Track silences. Readings of disabled checks are stored too, in case they are enabled later."""

    def __init__(self, spark: SparkSession, source: Source, folder: str):
        self.spark, self.source = spark, source
        self.readings = Timeline(
            spark, f"{folder}/seen", _READING_SCHEMA, CHECK_KEY, ["logged_at"]
        )
        self.silences = RevisionedTable(
            spark,
            f"{folder}/silences",
            _SILENCE_SCHEMA,
            [*CHECK_KEY, "since"],
            server_day_partition("last_seen_at"),
        )

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Evaluate the gaps before and after each new reading, then all pending deadlines."""
        if (stored_df := self.readings.to_redo(batch_df, batch_id)) is None:
            return
        gap_endpoints = explode(array_compact(array("before", "logged_at")))
        reading_times = (
            batch_df.withColumn("is_new", lit(True))
            .union(stored_df.select(*CHECK_KEY, gap_endpoints, lit(False)))
            .groupBy(*batch_df.columns)
            .agg(F.max("is_new").alias("is_new"))
        )
        gaps = materialize(
            with_lag(
                reading_times,
                CHECK_KEY,
                ["logged_at"],
                struct("logged_at", "is_new"),
                "earlier",
            )
            .filter(col("is_new") | col("earlier.is_new"))
            .select(*batch_df.columns, col("earlier.logged_at").alias("before"))
        )
        self.readings.store(gaps, batch_id)

        latest_df = self.readings.newest().unionByName(gaps)
        if (stream_time := latest_df.agg(F.max("logged_at")).first()[0]) is not None:
            column_renames = {"before": "last_seen_at", "logged_at": "resumed_at"}
            closed_gaps = self._watched(
                gaps.withColumnsRenamed(column_renames), "inner"
            )
            is_silence = coalesce(col("resumed_at") > col("due_at"), lit(False))
            closed_gaps = closed_gaps.withColumn("withdrawn", ~is_silence)
            self.report(
                closed_gaps.unionByName(
                    self.overdue(latest_df, timestamp_literal(stream_time))
                )
            )
        self.readings.finish(gaps, batch_id)

    def overdue(self, readings: DataFrame, stream_time: Column) -> DataFrame:
        """Return open silences for checks that are past their deadline or have never reported."""
        last_seen_df = readings.groupBy(CHECK_KEY).agg(
            F.max("logged_at").alias("last_seen_at")
        )
        deadlines_df = self._watched(last_seen_df, "right")
        return deadlines_df.filter(
            isnull("last_seen_at") | (col("due_at") < stream_time)
        ).withColumns(
            {"resumed_at": lit(None).cast("timestamp_ntz"), "withdrawn": lit(False)}
        )

    def report(self, updates_df: DataFrame) -> None:
        """Upsert only the silences that differ from the stored state, so the write is idempotent."""
        table = self.silences
        since = coalesce(col("last_seen_at").cast("string"), lit(""))
        updates_df = materialize(updates_df.withColumn("since", since))
        partitions = distinct_partitions(
            updates_df.select(server_day_partition("last_seen_at")), *CELL
        )
        stored_df = latest_per_key(
            table.revisions(partitions), table.key, ["revision"]
        ).drop("revision")
        state = when(~col("withdrawn"), struct("due_at", "resumed_at"))
        stored_state_df = stored_df.select(*table.key, state.alias("stood"))
        joined_df = updates_df.join(stored_state_df, table.key, "left")
        stored_state = col("stood")
        changes = materialize(
            joined_df.filter(~state.eqNullSafe(stored_state)).select(stored_df.columns)
        )
        if not changes.isEmpty():
            table.revise(changes, table.next_revision())

    def _watched(self, df: DataFrame, how: str) -> DataFrame:
        fields = ("check_id", "check_name", "frequency_minutes", "enabled")
        checks = read_inventory_list(self.spark, self.source, "checks", *fields)
        active_checks = checks.filter(
            col("enabled") & (col("frequency_minutes") > 0)
        ).drop("enabled")
        due_at = shift_time("last_seen_at", "frequency_minutes", "minute")
        return df.join(active_checks, CHECK_KEY, how).withColumn("due_at", due_at)
