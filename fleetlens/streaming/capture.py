"""Filter streaming events and route them to one partition per capture session."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, lit, when

from fleetlens.defaults import WATCHED_DATABASE_ID
from fleetlens.events.documents import (
    REQUEST_EVENTS,
    WAIT_EVENTS,
    event_time,
    parse_file_events,
    filter_file_records,
    number,
)
from fleetlens.events.failures import RESULT_ABORTED, LAST_INFORMATIONAL_SEVERITY
from fleetlens.events.page_splits import LAST_UNTRACKED_DATABASE_ID
from fleetlens.session import resolve_output_folder
from fleetlens.sinks.history import HistoryTable
from fleetlens.sources.tables import Source
from fleetlens.streaming.cells import CELL, PARTITION_SCHEMA, server_day_partition
from fleetlens.streaming.runner import read_stream, run_stream

UNREADABLE = "unreadable"

_CAPTURE_SCHEMA = f"""
    session_name string, record_id bigint, server_id bigint, record_name string,
    event_time timestamp_ntz, duration bigint, payload string, {PARTITION_SCHEMA}
"""


def capture_session_filters(
    database_id: int, slow_threshold_us: int
) -> dict[str, Column]:
    """Return the event filter for each capture session, keyed by session name."""
    event_name = col("record_name")
    in_database = number("action", "database_id") == database_id
    is_error = number("data", "severity") > LAST_INFORMATIONAL_SEVERITY
    is_tracked = number("data", "database_id") > LAST_UNTRACKED_DATABASE_ID
    return {
        "errors": (event_name == "error_reported") & is_error & in_database,
        "timeouts": (event_name == "rpc_completed")
        & (number("data", "result") == RESULT_ABORTED),
        "deadlocks": event_name == "xml_deadlock_report",
        "slow_calls": event_name.isin(*REQUEST_EVENTS)
        & (number("data", "duration") > slow_threshold_us),
        "page_splits": (event_name == "page_split") & is_tracked,
        "waits": event_name.isin(*WAIT_EVENTS, *REQUEST_EVENTS) & in_database,
    }


def stream_event_capture(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database_id: int = WATCHED_DATABASE_ID,
    slower_than_us: int = 5_000,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Route events to sessions for errors, timeouts, deadlocks, slow calls, page splits and waits.

    Each session's events are written with their full payload to ``captures/session_name=<name>``.
    Unparseable records are quarantined in ``captures/session_name=unreadable``. Each record is
    deduplicated against the files in its day partition that cover nearby record IDs, so it is
    stored once no matter how late it arrives.
    """
    output_dir = resolve_output_folder(spark, output)
    key_columns = ["session_name", "record_id"]
    partition_columns = ["session_name", *CELL]
    captures_table = HistoryTable(
        spark,
        f"{output_dir}/captures",
        _CAPTURE_SCHEMA,
        key_columns,
        partition_columns,
        "record_id",
    )
    session_filters = capture_session_filters(database_id, slower_than_us)
    matched_sessions = array_compact(
        array(*(when(condition, name) for name, condition in session_filters.items()))
    )
    session_names = when(col("event").isNull(), lit([UNREADABLE])).otherwise(
        matched_sessions
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        captured_df = parse_file_events(batch_df).select(
            explode(session_names).alias("session_name"),
            "record_id",
            "server_id",
            "record_name",
            event_time().alias("event_time"),
            number("data", "duration").alias("duration"),
            "payload",
            *server_day_partition("collected_at"),
        )
        captures_table.insert_missing(captured_df.distinct())

    record_stream = read_stream(spark, source, "event_records", files_per_batch)
    run_stream(
        filter_file_records(record_stream),
        process_batch,
        f"{output_dir}/checkpoints/captures",
        every,
    )
    valid_df = captures_table.read().filter(col("session_name") != UNREADABLE)
    return valid_df.select(
        *key_columns, "server_id", "record_name", "event_time", "duration"
    )
