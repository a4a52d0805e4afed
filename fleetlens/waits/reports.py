"""Reports on wait samples. A sample is all of a server's rows with the same ``captured_at``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, coalesce, col, explode, lit

from fleetlens.functions.numbers import (
    rounded_percent,
    rounded_ratio,
    safe_int_divide,
    wide,
)
from fleetlens.functions.times import format_duration_coarse, shift_time
from fleetlens.operators.ranking import top_contributors, with_cumulative_totals
from fleetlens.operators.snapshots import (
    change,
    latest_snapshot,
    snapshot_periods,
    with_previous_snapshot,
)
from fleetlens.sources.tables import Source, read_feed, read_table

WAIT_COUNTER_COLUMNS = ("waiting_tasks_count", "wait_time_ms", "signal_wait_time_ms")

# This background task is always waiting, so its wait time is the time since the last counter reset.
CLOCK_WAIT_TYPE = "SQLTRACE_INCREMENTAL_FLUSH_SLEEP"


def wait_top_contributors(
    spark: SparkSession, source: Source, percent: int = 95
) -> DataFrame:
    """Return the wait types that account for most of each server's cumulative wait time.

    These are the best candidates for tuning. Types are included in descending order of wait time
    until they reach ``percent`` of the total in the server's latest sample.
    """
    waits = read_latest_waits(spark, source).filter(col("waiting_tasks_count") > 0)
    top_waits = top_contributors(
        waits, ["server_id"], "wait_type", "wait_time_ms", "wait_rank", percent
    )
    return top_waits.select("server_id", "wait_type", "wait_rank", *_wait_metrics())


def wait_period_report(
    spark: SparkSession, source: Source, percent: int = 95
) -> DataFrame:
    """Return the wait types that account for most of the wait time between consecutive samples.

    A type is included only if both its count and its time increased, which excludes reset counters.
    A type that first appears in the later sample uses a baseline of zero.
    """
    readings = read_feed(spark, source, "wait_samples", *WAIT_COUNTER_COLUMNS)
    # Join the ignore lists to the periods to avoid an extra shuffle of the readings.
    periods = snapshot_periods(readings).join(
        _read_ignorable_waits(spark, source), "server_id", "left"
    )
    is_ignorable = array_contains("ignorable_waits", col("wait_type")).eqNullSafe(True)
    is_new_or_increased = col("earlier").isNull() | (change("waiting_tasks_count") > 0)
    deltas = (
        with_previous_snapshot(readings, periods, ["wait_type"], WAIT_COUNTER_COLUMNS)
        .filter(is_new_or_increased & (change("wait_time_ms") > 0) & ~is_ignorable)
        .withColumns({counter: change(counter) for counter in WAIT_COUNTER_COLUMNS})
        .withColumnRenamed("captured_at", "period_end")
    )
    period_key = ["server_id", "period_end"]
    top_waits = top_contributors(
        deltas, period_key, "wait_type", "wait_time_ms", "wait_rank", percent
    )
    return top_waits.select(
        "server_id", "period_start", "period_end", "wait_type", *_wait_metrics()
    )


def largest_waits(spark: SparkSession, source: Source, top: int = 25) -> DataFrame:
    """Return each server's top waits with their share of total wait time and average duration."""
    waits = read_latest_waits(spark, source)
    avg_wait_ms = rounded_ratio("wait_time_ms", "waiting_tasks_count", 1)
    return (
        with_cumulative_totals(
            waits, ["server_id"], "wait_type", "wait_time_ms", "wait_rank"
        )
        .filter(col("wait_rank") <= top)
        .select(
            "server_id",
            "wait_rank",
            "wait_type",
            col("captured_at").alias("sample_time"),
            "wait_time_ms",
            "waiting_tasks_count",
            rounded_percent("wait_time_ms", "group_total", 1).alias("pct_wait_time"),
            coalesce(avg_wait_ms, lit(0)).alias("avg_wait_ms"),
        )
    )


def wait_counters_cleared(spark: SparkSession, source: Source) -> DataFrame:
    """Return when each sample's counters were last cleared and the time span they cover."""
    is_clock_wait = col("wait_type") == CLOCK_WAIT_TYPE
    return read_feed(
        spark, source, "wait_samples", "wait_time_ms", where=is_clock_wait
    ).select(
        "server_id",
        "captured_at",
        "wait_time_ms",
        shift_time("captured_at", -safe_int_divide("wait_time_ms", 1000)).alias(
            "cleared_at"
        ),
        format_duration_coarse("wait_time_ms").alias("since_cleared"),
    )


def drop_ignorable_waits(waits: DataFrame, source: Source) -> DataFrame:
    """Drop the benign background waits listed in each server's inventory."""
    ignorable_waits = _read_ignorable_waits(waits.sparkSession, source).select(
        "server_id", explode("ignorable_waits").alias("wait_type")
    )
    return waits.join(ignorable_waits, ["server_id", "wait_type"], "left_anti")


def read_latest_waits(spark: SparkSession, source: Source) -> DataFrame:
    """Read each server's latest sample, excluding ignorable waits."""
    samples = read_table(spark, source, "wait_samples").drop("max_wait_time_ms")
    return drop_ignorable_waits(latest_snapshot(samples), source)


def _read_ignorable_waits(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "server_inventory").select(
        "server_id", "ignorable_waits"
    )


def _wait_metrics() -> list[Column]:
    """Build the wait metric columns, with total and average times in seconds.

    Signal time is spent queueing for a CPU; the remainder is spent waiting for the resource.
    """
    total_ms = col("wait_time_ms")
    signal_ms = col("signal_wait_time_ms")
    durations = {
        "wait_s": total_ms,
        "signal_s": signal_ms,
        "resource_s": total_ms - signal_ms,
    }
    avg_divisor = wide("waiting_tasks_count") * 1000
    return [
        *(rounded_ratio(ms, 1000, 2).alias(name) for name, ms in durations.items()),
        col("waiting_tasks_count").alias("wait_count"),
        rounded_percent(total_ms, "group_total", 2, digits=5).alias("pct"),
        *(
            rounded_ratio(ms, avg_divisor, 4).alias(f"avg_{name}")
            for name, ms in durations.items()
        ),
    ]
