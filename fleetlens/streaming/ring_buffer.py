"""Maintain a bounded, always-readable table of each server's latest events."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from fleetlens.events.documents import (
    REQUEST_EVENTS,
    event_time,
    parse_file_events,
    filter_file_records,
)
from fleetlens.functions.columns import evaluate_once
from fleetlens.operators.ranking import top_n_per_group
from fleetlens.session import materialize, resolve_output_folder
from fleetlens.sinks.tables import PartitionedSnapshot
from fleetlens.sources.tables import Source
from fleetlens.streaming.cells import (
    SERVER_GROUP,
    server_group,
    server_group_partitions,
)
from fleetlens.streaming.runner import read_stream, run_stream

BUFFERED_EVENTS = (*REQUEST_EVENTS, "sql_batch_starting", "sql_statement_completed")
BUFFER_SCHEMA = """
    server_id bigint, buffer_rank int, record_id bigint, record_name string,
    event_time timestamp_ntz
"""


def stream_ring_buffer(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    capacity: int = 3000,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Keep each server's latest calls and statements, by event time, in the ``ring_buffer`` table.

    The merge is idempotent, so replaying a micro-batch is safe. There is no lateness cutoff: an
    event is dropped only if it ranks outside the latest ``capacity`` events. Each micro-batch
    rewrites only the server group partitions for which it has events.
    """
    output_dir = resolve_output_folder(spark, output)
    buffer_table = PartitionedSnapshot(
        spark, f"{output_dir}/ring_buffer", BUFFER_SCHEMA, SERVER_GROUP
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        time_column = evaluate_once(event_time=event_time())
        events_df = parse_file_events(batch_df).select(
            "server_id", "record_id", "record_name", time_column
        )
        events_df = events_df.dropna(subset="event_time")
        if buffer_table.exists():
            events_df = materialize(events_df)
            events_df = events_df.unionByName(
                buffer_table.read(server_group_partitions(events_df)).drop(
                    "buffer_rank"
                )
            )
        buffer_table.replace(
            get_latest_events(events_df, capacity).select("*", server_group())
        )

    record_stream = read_stream(spark, source, "event_records", files_per_batch)
    run_stream(
        filter_file_records(record_stream, BUFFERED_EVENTS),
        process_batch,
        f"{output_dir}/checkpoints/ring_buffer",
        every,
    )
    return buffer_table.read()


def get_latest_events(events_df: DataFrame, capacity: int) -> DataFrame:
    """Return each server's latest ``capacity`` distinct events, ranked in ``buffer_rank``."""
    sort_order = [desc("event_time"), desc("record_id")]
    latest_df = top_n_per_group(
        events_df.distinct(), ["server_id"], sort_order, capacity, "buffer_rank"
    )
    return latest_df.select(
        "server_id", "buffer_rank", *events_df.drop("server_id").columns
    )
