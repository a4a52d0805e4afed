"""Database file I/O latency, computed from counters that are cumulative since server startup."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, substring

from fleetlens.functions.numbers import (
    BYTES_PER_KB,
    safe_divide,
    pages_to_mb,
    rounded_ratio,
    safe_int_divide,
)
from fleetlens.operators.slices import descending, with_row_number
from fleetlens.operators.snapshots import (
    reset_aware_deltas,
    snapshot_periods,
    with_previous_snapshot,
)
from fleetlens.sources.tables import Source, read_feed
from fleetlens.storage.polls import FILE_KEY, read_latest_poll

_OPERATION_COLUMNS = {"read": "num_of_reads", "write": "num_of_writes"}
_STALL_MS_COLUMNS = {"read": "io_stall_read_ms", "write": "io_stall_write_ms"}
_BYTES_COLUMNS = {"read": "num_of_bytes_read", "write": "num_of_bytes_written"}
IO_COUNTER_COLUMNS = (
    *_OPERATION_COLUMNS.values(),
    *_STALL_MS_COLUMNS.values(),
    *_BYTES_COLUMNS.values(),
)


def file_io_latency(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each file's average latency, transfer size and throughput since server startup."""
    uptime_seconds = safe_int_divide("sample_ms", 1000)
    throughput_columns = (
        safe_divide(col(counter) / BYTES_PER_KB, uptime_seconds, 0).alias(
            f"{direction}_kb_per_s"
        )
        for direction, counter in _BYTES_COLUMNS.items()
    )
    files_df = read_latest_poll(
        spark,
        source,
        "database_name",
        "physical_name",
        "sample_ms",
        *IO_COUNTER_COLUMNS,
    )
    return files_df.select(
        *FILE_KEY,
        "database_name",
        _drive(),
        _avg_per_operation(_STALL_MS_COLUMNS, "read").alias("read_latency_ms"),
        _avg_per_operation(_STALL_MS_COLUMNS, "write").alias("write_latency_ms"),
        _avg_per_operation(_STALL_MS_COLUMNS).alias("latency_ms"),
        _avg_per_operation(_BYTES_COLUMNS, "read").alias("bytes_per_read"),
        _avg_per_operation(_BYTES_COLUMNS, "write").alias("bytes_per_write"),
        _avg_per_operation(_BYTES_COLUMNS).alias("bytes_per_transfer"),
        *throughput_columns,
    )


def io_latency_period_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report file latency between consecutive polls, exposing spikes that lifetime averages hide.

    Deltas use a zero baseline for new files and for files whose counters reset on reopening.
    """
    attribute_columns = ("database_name", "file_type")
    polls_df = read_feed(
        spark, source, "file_polls", *attribute_columns, _drive(), *IO_COUNTER_COLUMNS
    )
    return (
        with_previous_snapshot(
            polls_df,
            snapshot_periods(polls_df),
            ["database_id", "file_id"],
            IO_COUNTER_COLUMNS,
        )
        .withColumns(reset_aware_deltas(IO_COUNTER_COLUMNS))
        .select(
            *FILE_KEY,
            "period_start",
            col("captured_at").alias("period_end"),
            *attribute_columns,
            "drive",
            col("num_of_reads").alias("read_count"),
            col("num_of_writes").alias("write_count"),
            _avg_per_operation(_STALL_MS_COLUMNS, "read").alias("read_latency_ms"),
            _avg_per_operation(_STALL_MS_COLUMNS, "write").alias("write_latency_ms"),
            _avg_per_operation(_BYTES_COLUMNS, "read").alias("bytes_per_read"),
            _avg_per_operation(_BYTES_COLUMNS, "write").alias("bytes_per_write"),
        )
    )


def file_io_stalls(
    spark: SparkSession,
    source: Source,
    min_reads: int = 10_000,
    min_writes: int = 1_000,
) -> DataFrame:
    """Rank each server's busy files by average read stall time."""

    def avg_stall_ms(direction: str | None = None) -> Column:
        operation_count = _counter_value(_OPERATION_COLUMNS, direction)
        return rounded_ratio(
            _counter_value(_STALL_MS_COLUMNS, direction), operation_count + 1, places=1
        )

    counter_columns = (*_OPERATION_COLUMNS.values(), *_STALL_MS_COLUMNS.values())
    busy_files_df = (
        read_latest_poll(spark, source, "physical_name", "size_pages", *counter_columns)
        .filter((col("num_of_reads") > min_reads) & (col("num_of_writes") > min_writes))
        .withColumn("avg_read_stall_ms", avg_stall_ms("read"))
    )
    sort_order = [*descending("avg_read_stall_ms"), "database_id", "file_id"]
    return with_row_number(
        busy_files_df, ["server_id"], sort_order, "stall_rank"
    ).select(
        *FILE_KEY,
        "physical_name",
        "stall_rank",
        "avg_read_stall_ms",
        avg_stall_ms("write").alias("avg_write_stall_ms"),
        avg_stall_ms().alias("avg_io_stall_ms"),
        pages_to_mb("size_pages").alias("size_mb"),
        _counter_value(_STALL_MS_COLUMNS).alias("io_stall_ms"),
        _counter_value(_OPERATION_COLUMNS).alias("total_io"),
    )


def _drive() -> Column:
    return substring("physical_name", 1, 2).alias("drive")


def _counter_value(counters: dict[str, str], direction: str | None = None) -> Column:
    """Return the read or write counter, or their sum if ``direction`` is None."""
    if direction is None:
        return col(counters["read"]) + col(counters["write"])
    return col(counters[direction])


def _avg_per_operation(
    counters: dict[str, str], direction: str | None = None
) -> Column:
    return safe_int_divide(
        _counter_value(counters, direction),
        _counter_value(_OPERATION_COLUMNS, direction),
        if_zero=0,
    )
