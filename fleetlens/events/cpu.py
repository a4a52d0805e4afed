"""CPU history from the records that each server's scheduler monitor writes once a minute."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    get,
    lit,
    min_by,
    try_subtract,
)

from fleetlens.functions.columns import evaluate_once
from fleetlens.functions.times import shift_time
from fleetlens.functions.xml import parse_document
from fleetlens.operators.ranking import top_n_per_group
from fleetlens.sources.tables import Source, read_table

SCHEDULER_RING_BUFFER = "RING_BUFFER_SCHEDULER_MONITOR"

_RECORD_SCHEMA = """
    _id string, _time string,
    SchedulerMonitorEvent struct<
        SystemHealth array<struct<ProcessUtilization array<string>, SystemIdle array<string>>>>
"""


def cpu_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return per-minute CPU usage, split into the database process, other processes and idle.

    Record times are ticks since startup and are converted to timestamps using the tick count at
    collection. Successive ring buffer reads overlap, so the first occurrence of a record is kept.
    """
    system_health = get("record.SchedulerMonitorEvent.SystemHealth", 0)
    samples = (
        read_table(spark, source, "event_records")
        .filter(col("target_name") == "os_ring_buffer")
        .filter(col("record_name") == SCHEDULER_RING_BUFFER)
        .select(
            "*",
            evaluate_once(record=parse_document("payload", "Record", _RECORD_SCHEMA)),
        )
        .filter(system_health.isNotNull())
        .withColumns(
            {
                "sample_no": col("record._id").try_cast("bigint"),
                "sample_ticks": col("record._time").try_cast("bigint"),
            }
        )
        .dropna(subset=["sample_no", "sample_ticks"])
    )

    def first_by_record_id(value: Column, name: str) -> Column:
        return min_by(value, "record_id").alias(name)

    offset_ms = try_subtract("sample_ticks", "ms_ticks")
    other_pct = try_subtract(try_subtract(lit(100), "process_pct"), "idle_pct")
    return (
        samples.groupBy("server_id", "sample_no", "sample_ticks")
        .agg(
            first_by_record_id(
                shift_time("collected_at", offset_ms, "millisecond"), "event_time"
            ),
            first_by_record_id(
                get(system_health["ProcessUtilization"], 0).try_cast("int"),
                "process_pct",
            ),
            first_by_record_id(
                get(system_health["SystemIdle"], 0).try_cast("int"), "idle_pct"
            ),
        )
        .withColumn("other_pct", other_pct)
    )


def cpu_horizon_stats(
    spark: SparkSession,
    source: Source,
    horizons: Sequence[int] = (10, 30, 60, 120, 240),
) -> DataFrame:
    """Aggregate each server's CPU usage over its latest N samples, for each N in ``horizons``.

    Comparing short and long horizons distinguishes a spike from sustained load.
    """
    newest_first = [desc("sample_no"), desc("sample_ticks")]
    return (
        top_n_per_group(
            cpu_history(spark, source),
            ["server_id"],
            newest_first,
            max(horizons),
            "recency",
        )
        .withColumn("horizon", explode(lit(sorted(set(horizons)))))
        .filter(col("recency") <= col("horizon"))
        .groupBy("server_id", "horizon")
        .agg(
            count("*").alias("samples"),
            avg("process_pct").alias("avg_cpu"),
            F.min("process_pct").alias("min_cpu"),
            F.max("process_pct").alias("max_cpu"),
        )
    )
