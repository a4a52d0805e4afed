"""Detect sustained high CPU usage rather than isolated spikes."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from fleetlens.defaults import HIGH_CPU_PCT
from fleetlens.functions.times import timestamp_literal, shift_time, time_bucket
from fleetlens.logs.findings import cpu_readings
from fleetlens.session import materialize, resolve_output_folder
from fleetlens.sinks.history import HistoryTable
from fleetlens.sinks.tables import RevisionedTable
from fleetlens.sources.tables import Source
from fleetlens.streaming.cells import CELL, PARTITION_SCHEMA, server_day_partition
from fleetlens.streaming.runner import read_stream, run_stream

_WINDOW_KEY = ["server_id", "window_start"]
_READING_SCHEMA = f"""
    line_id bigint, server_id bigint, window_start timestamp_ntz, cpu_pct double, {PARTITION_SCHEMA}
"""
_WINDOW_SCHEMA = """
    server_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, readings bigint,
    avg_cpu double, max_cpu double, withdrawn boolean
"""


def stream_cpu_threshold(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    above_pct: float = HIGH_CPU_PCT,
    window_minutes: int = 5,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Write windows in which a server's average CPU exceeds ``above_pct`` to ``high_cpu_windows``.

    A window is flagged as soon as it exceeds the threshold, without waiting for late data.
    Readings are stored in ``cpu_readings``, so a reading can revise or withdraw its window no
    matter how late it arrives.
    """
    output_dir = resolve_output_folder(spark, output)
    partition_columns = server_day_partition("window_start")
    window_start_minute = time_bucket("minute", "window_start")
    readings_table = HistoryTable(
        spark,
        f"{output_dir}/cpu_readings",
        _READING_SCHEMA,
        ["line_id"],
        CELL,
        window_start_minute,
    )
    high_cpu_table = RevisionedTable(
        spark,
        f"{output_dir}/high_cpu_windows",
        _WINDOW_SCHEMA,
        _WINDOW_KEY,
        partition_columns,
    )
    minute = time_bucket("minute", "logged_at")
    window_start = shift_time(
        timestamp_literal(datetime.min), (minute - minute % window_minutes) * 60
    )
    aggregations = (
        count("*").alias("readings"),
        avg("cpu_pct").alias("avg_cpu"),
        F.max("cpu_pct").alias("max_cpu"),
    )
    derived_columns = {
        "window_end": shift_time("window_start", window_minutes, "minute"),
        # Round so that floating-point summation order cannot push the average over the threshold.
        "withdrawn": F.round("avg_cpu", 9) <= above_pct,
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windowed_df = batch_df.withColumn("window_start", window_start).drop(
            "logged_at"
        )
        incoming_df = materialize(
            windowed_df.distinct().select("*", *partition_columns)
        )
        readings_table.insert_missing(incoming_df)
        affected_df = readings_table.near(incoming_df).join(
            incoming_df, _WINDOW_KEY, "left_semi"
        )
        high_cpu_table.revise(
            affected_df.groupBy(_WINDOW_KEY)
            .agg(*aggregations)
            .withColumns(derived_columns),
            batch_id,
        )

    log_stream = read_stream(spark, source, "monitor_log", files_per_batch)
    run_stream(
        cpu_readings(log_stream),
        process_batch,
        f"{output_dir}/checkpoints/high_cpu_windows",
        every,
    )
    return high_cpu_table.read()
