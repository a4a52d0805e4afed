"""Fleet health summary with one row per server."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from fleetlens.agent.runs import FAILED, OUTCOME_STEP_ID, ran_since
from fleetlens.backups.coverage import find_unprotected_databases
from fleetlens.defaults import AS_OF
from fleetlens.functions.numbers import safe_int_divide
from fleetlens.operators.snapshots import latest_snapshot
from fleetlens.sessions import SESSION_KEY
from fleetlens.sessions.contention import is_blocked
from fleetlens.sources.tables import Source, read_feed, read_table
from fleetlens.waits.reports import read_latest_waits


def fleet_health_summary(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Report top wait, blocking, failed jobs, missing backups and worst read latency per server."""
    summary = read_table(spark, source, "server_inventory").select(
        "server_id", "server_name"
    )
    for metric_df in (
        _top_wait(spark, source),
        _count_per_server(
            _currently_blocked_sessions(spark, source), "blocked_sessions"
        ),
        _count_per_server(_recent_failed_runs(spark, source, as_of), "failed_runs"),
        _count_per_server(
            find_unprotected_databases(spark, source), "unprotected_databases"
        ),
        _worst_read_latency(spark, source),
    ):
        summary = summary.join(metric_df, "server_id", "left")
    return summary.fillna(
        0, ["blocked_sessions", "failed_runs", "unprotected_databases"]
    )


def _count_per_server(df: DataFrame, count_column: str) -> DataFrame:
    return df.groupBy("server_id").agg(count("*").alias(count_column))


def _top_wait(spark: SparkSession, source: Source) -> DataFrame:
    longest_wait = F.min(struct(-col("wait_time_ms"), "wait_type"))
    waits = read_latest_waits(spark, source).filter(col("waiting_tasks_count") > 0)
    return waits.groupBy("server_id").agg(
        longest_wait["wait_type"].alias("top_wait_type")
    )


def _currently_blocked_sessions(spark: SparkSession, source: Source) -> DataFrame:
    sessions = read_table(spark, source, "session_samples").select(
        *SESSION_KEY, "blocking_session_id"
    )
    return latest_snapshot(sessions).filter(is_blocked())


def _recent_failed_runs(
    spark: SparkSession, source: Source, as_of: datetime
) -> DataFrame:
    has_failed = (col("step_id") == OUTCOME_STEP_ID) & (col("run_status") == FAILED)
    return read_feed(
        spark, source, "job_history", where=has_failed & ran_since(as_of, days=1)
    )


def _worst_read_latency(spark: SparkSession, source: Source) -> DataFrame:
    latency = safe_int_divide("io_stall_read_ms", "num_of_reads").alias("latency")
    latest_max_latency = F.max(struct("captured_at", latency))["latency"]
    polls = read_table(spark, source, "file_polls")
    return polls.groupBy("server_id").agg(
        latest_max_latency.alias("worst_read_latency_ms")
    )
