"""Streaming conversion of cumulative wait counters to deltas."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    lit,
    struct,
    try_divide,
)

from fleetlens.operators.slices import with_lag
from fleetlens.operators.snapshots import change
from fleetlens.session import materialize, resolve_output_folder
from fleetlens.sources.tables import Source
from fleetlens.streaming.runner import read_stream, run_stream
from fleetlens.streaming.timeline import Timeline
from fleetlens.waits.reports import WAIT_COUNTER_COLUMNS

_COUNTER_KEY = ["server_id", "wait_type"]
_READING_COLUMNS = ("captured_at", *WAIT_COUNTER_COLUMNS)
_READING_SCHEMA = """
    captured_at timestamp_ntz, waiting_tasks_count bigint, wait_time_ms bigint,
    signal_wait_time_ms bigint
"""
_STORED_SCHEMA = f"""
    server_id bigint, wait_type string, {_READING_SCHEMA}, before struct<{_READING_SCHEMA}>,
    waits bigint, wait_ms bigint, signal_ms bigint, withdrawn boolean
"""
_DELTA_TO_COUNTER = dict(zip(("waits", "wait_ms", "signal_ms"), WAIT_COUNTER_COLUMNS))


def stream_wait_deltas(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Write the deltas between consecutive readings of each wait type to the ``wait_deltas`` table.

    A reading that is unchanged, or lower after a counter reset, produces no row but is the baseline
    for the next delta. A late reading splits the interval that contains it.
    """
    folder = resolve_output_folder(spark, output)
    timeline = Timeline(
        spark, f"{folder}/wait_deltas", _STORED_SCHEMA, _COUNTER_KEY, ["captured_at"]
    )
    samples = read_stream(spark, source, "wait_samples", files_per_batch)
    checkpoint = f"{folder}/checkpoints/wait_deltas"
    run_stream(
        samples.select(*_COUNTER_KEY, *_READING_COLUMNS),
        partial(_add, timeline),
        checkpoint,
        every,
    )
    return timeline.rows.read().select(
        *_COUNTER_KEY,
        "captured_at",
        col("before.captured_at").alias("previous_at"),
        *_DELTA_TO_COUNTER,
        try_divide("wait_ms", "waits").alias("avg_ms_per_wait"),
    )


def _add(timeline: Timeline, arrived: DataFrame, batch_id: int) -> None:
    """Recompute and upsert the intervals that start or end at a reading in this micro-batch."""
    if (stored_df := timeline.to_redo(arrived, batch_id)) is None:
        return
    interval_endpoints = array_compact(array("before", struct(*_READING_COLUMNS)))
    stored_readings = stored_df.select(*_COUNTER_KEY, inline(interval_endpoints))
    readings = (
        arrived.withColumn("is_new", lit(True))
        .union(stored_readings.withColumn("is_new", lit(False)))
        .groupBy(*arrived.columns)
        .agg(F.max("is_new").alias("is_new"))
    )
    has_increased = (
        col("before").isNotNull() & (col("waits") > 0) & (col("wait_ms") > 0)
    )
    intervals = materialize(
        with_lag(
            readings,
            _COUNTER_KEY,
            ["captured_at"],
            struct(*_READING_COLUMNS, "is_new"),
            "earlier",
        )
        .filter(col("is_new") | col("earlier.is_new"))
        .select(
            *arrived.columns,
            col("earlier").dropFields("is_new").alias("before"),
            *(
                change(counter).alias(name)
                for name, counter in _DELTA_TO_COUNTER.items()
            ),
        )
        .withColumn("withdrawn", ~has_increased)
    )
    timeline.store(intervals, batch_id)
    timeline.finish(intervals, batch_id)
