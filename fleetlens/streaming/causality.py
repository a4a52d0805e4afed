"""Correlate wait events with the requests they delayed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence

from fleetlens.defaults import WATCHED_DATABASE_ID
from fleetlens.events.activities import (
    ACTIVITY_KEY,
    MAX_REQUEST_DURATION,
    join_all_requests,
)
from fleetlens.events.documents import (
    REQUEST_EVENTS,
    WAIT_EVENTS,
    activity_id,
    data_field_label,
    event_time,
    parse_file_events,
    filter_file_records,
    number,
)
from fleetlens.functions.columns import evaluate_once
from fleetlens.functions.times import shift_time, time_bucket
from fleetlens.session import materialize, resolve_output_folder
from fleetlens.sinks.history import HistoryTable
from fleetlens.sources.tables import Source
from fleetlens.streaming.cells import CELL, PARTITION_SCHEMA, DAY, server_day_partition
from fleetlens.streaming.runner import read_stream, run_stream

_EVENT_SCHEMA = f"""
    record_id bigint, server_id bigint, record_name string, activity_id string,
    event_time timestamp_ntz, wait_type string, duration bigint, {PARTITION_SCHEMA}
"""
_PAIR_SCHEMA = f"""
    wait_record_id bigint, request_record_id bigint, server_id bigint, activity_id string,
    wait_time timestamp_ntz, request_time timestamp_ntz, wait_type string, wait_ms bigint,
    request_us bigint, {PARTITION_SCHEMA}
"""


def stream_wait_causality(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database_id: int = WATCHED_DATABASE_ID,
    longest_request: timedelta = MAX_REQUEST_DURATION,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Join waits to requests from the same activity and append the pairs to ``request_waits``.

    A request is logged on completion, so its waits precede it by up to ``longest_request``. Both
    sides of the join are stored in ``activity_events``, so either can arrive arbitrarily late.
    """
    output_dir = resolve_output_folder(spark, output)
    pair_key = ["wait_record_id", "request_record_id"]
    event_second = time_bucket("second", "event_time")
    wait_second = time_bucket("second", "wait_time")
    events_table = HistoryTable(
        spark,
        f"{output_dir}/activity_events",
        _EVENT_SCHEMA,
        ["record_id"],
        CELL,
        event_second,
    )
    pairs_table = HistoryTable(
        spark, f"{output_dir}/request_waits", _PAIR_SCHEMA, pair_key, CELL, wait_second
    )
    margin_seconds = int(longest_request.total_seconds())
    lookup_dates = sequence(
        *(
            shift_time("event_time", offset).cast("date")
            for offset in (-margin_seconds, margin_seconds)
        )
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        incoming_df = materialize(_extract_activity_events(batch_df, database_id))
        events_table.insert_missing(incoming_df)
        candidates_df = events_table.near(
            incoming_df.withColumn(DAY, explode(lookup_dates)), margin=margin_seconds
        )
        pairs_table.insert_missing(
            _join_waits_to_requests(
                candidates_df.join(incoming_df, ACTIVITY_KEY, "left_semi"),
                longest_request,
            )
        )

    record_stream = read_stream(spark, source, "event_records", files_per_batch)
    checkpoint_path = f"{output_dir}/checkpoints/request_waits"
    run_stream(
        filter_file_records(record_stream, WAIT_EVENTS + REQUEST_EVENTS),
        process_batch,
        checkpoint_path,
        every,
    )
    return pairs_table.read().drop(*CELL)


def _extract_activity_events(records_df: DataFrame, database_id: int) -> DataFrame:
    event_fields = evaluate_once(
        activity_id=activity_id(),
        event_time=event_time(),
        wait_type=data_field_label("wait_type"),
        duration=number("data", "duration"),
    )
    return (
        parse_file_events(records_df)
        .filter(number("action", "database_id") == database_id)
        .select("record_id", "server_id", "record_name", event_fields)
        .dropna(subset=["activity_id", "event_time"])
        .distinct()
        .select("*", *server_day_partition("event_time"))
    )


def _join_waits_to_requests(
    events_df: DataFrame, max_request_duration: timedelta
) -> DataFrame:
    return join_all_requests(events_df, max_request_duration, "duration").select(
        col("record_id").alias("wait_record_id"),
        col("request.record_id").alias("request_record_id"),
        *ACTIVITY_KEY,
        col("event_time").alias("wait_time"),
        col("request.event_time").alias("request_time"),
        "wait_type",
        col("duration").alias("wait_ms"),
        col("request.duration").alias("request_us"),
        *CELL,
    )
