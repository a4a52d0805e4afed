"""Reports on hourly Query Store runtime statistics per query and plan.

The table has no unique key. Identical rows represent different executions, so they are never
deduplicated.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lower,
    max_by,
    min_by,
    struct,
)

from fleetlens.defaults import AS_OF
from fleetlens.functions.numbers import percent
from fleetlens.functions.text import contains_ignore_case
from fleetlens.functions.times import timestamp_literal
from fleetlens.operators.slices import descending, with_row_number
from fleetlens.session import resolve_output_folder
from fleetlens.sinks.tables import SnapshotTable
from fleetlens.sources.tables import Source, read_table

QUERY_KEY = ("server_id", "database_id", "query_id")
PLAN_KEY = [*QUERY_KEY, "plan_id"]
NORMAL_EXECUTION = 0

_AVERAGE_COLUMNS = ("avg_duration", "avg_cpu_time", "avg_logical_io_reads")

# 2^13 HyperLogLog registers give a standard error of about 1%; small counts are nearly exact.
_SKETCH_BITS = 13


def query_store_intervals(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    hours: int = 1,
    routine: str | None = None,
) -> DataFrame:
    """Return recent intervals of queries that completed normally, for one or all stored routines."""
    object_name = col("object_name")
    time_columns = ("interval_start", "last_execution_time")
    return (
        read_table(spark, source, "query_store_stats")
        .filter(
            object_name.isNotNull()
            if routine is None
            else lower(object_name) == routine.lower()
        )
        .filter(col("execution_type") == NORMAL_EXECUTION)
        .filter(
            col("last_execution_time")
            > timestamp_literal(as_of - timedelta(hours=hours))
        )
        .select(
            *PLAN_KEY,
            object_name,
            *time_columns,
            "count_executions",
            *_AVERAGE_COLUMNS,
            "query_sql_text",
        )
    )


def query_store_summary(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    as_of: datetime = AS_OF,
    hours: int = 1,
    routine: str | None = None,
) -> DataFrame:
    """Summarise recent cost per plan for queries in stored routines, to compare a query's plans.

    The ``avg_`` columns are unweighted means over intervals; the ``weighted_`` columns are weighted
    by execution count. The underlying intervals are written to ``query_store_intervals``.
    """
    table = SnapshotTable(
        spark, f"{resolve_output_folder(spark, output)}/query_store_intervals"
    )
    intervals = table.replace(
        query_store_intervals(spark, source, as_of, hours, routine)
    )
    execution_count = col("count_executions")
    return intervals.groupBy(*PLAN_KEY, "object_name").agg(
        F.sum(execution_count).alias("executions"),
        *(avg(column).alias(column) for column in _AVERAGE_COLUMNS),
        *(
            (F.sum(col(column) * execution_count) / F.sum(execution_count)).alias(
                column.replace("avg", "weighted")
            )
            for column in _AVERAGE_COLUMNS
        ),
        F.min("query_sql_text").alias("query_sql_text"),
    )


def query_store_waits(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each database's plans by total wait time, with a breakdown by wait category."""
    category_waits = (
        read_table(spark, source, "query_store_stats")
        .select(*PLAN_KEY, inline("wait_stats"))
        .groupBy(*PLAN_KEY, "wait_category")
        .agg(F.sum("total_wait_ms").alias("wait_ms"))
    )
    plan_waits = category_waits.groupBy(*PLAN_KEY).agg(
        F.sum("wait_ms").alias("plan_wait_ms")
    )
    order_by = [*descending("plan_wait_ms"), "query_id", "plan_id"]
    ranked_plans = with_row_number(
        plan_waits, ["server_id", "database_id"], order_by, "plan_rank"
    )
    category_pct = percent("wait_ms", "plan_wait_ms").alias("category_pct")
    return category_waits.join(ranked_plans, PLAN_KEY).select(
        *category_waits.columns, "plan_wait_ms", category_pct, "plan_rank"
    )


def plan_regressions(
    spark: SparkSession, source: Source, min_slowdown: float = 1.5
) -> DataFrame:
    """Find queries whose current plan takes over ``min_slowdown`` times as long as their best plan.

    ``lost_seconds`` is the time that forcing the best plan would have saved so far.
    """
    execution_count = col("count_executions")
    plan_stats = struct("plan_id", "duration", "executions")
    current_duration = col("current.duration")
    best_duration = col("best.duration")
    return (
        read_table(spark, source, "query_store_stats")
        .filter(col("execution_type") == NORMAL_EXECUTION)
        .groupBy(*PLAN_KEY)
        .agg(
            (
                F.sum(col("avg_duration") * execution_count) / F.sum(execution_count)
            ).alias("duration"),
            F.sum(execution_count).alias("executions"),
            F.max("last_execution_time").alias("last_used"),
        )
        .groupBy(*QUERY_KEY)
        .agg(
            max_by(plan_stats, struct("last_used", "plan_id")).alias("current"),
            min_by(plan_stats, struct("duration", "plan_id")).alias("best"),
        )
        .filter(current_duration > best_duration * min_slowdown)
        .select(
            *QUERY_KEY,
            col("current.plan_id").alias("current_plan_id"),
            col("best.plan_id").alias("best_plan_id"),
            current_duration.alias("current_duration"),
            best_duration.alias("best_duration"),
            (
                (current_duration - best_duration) * col("current.executions") / 1e6
            ).alias("lost_seconds"),
        )
    )


def query_store_search(
    spark: SparkSession, source: Source, fragment: str = "member"
) -> DataFrame:
    """Find queries whose text contains ``fragment``, such as a table with lock contention."""
    return (
        read_table(spark, source, "query_store_stats")
        .filter(contains_ignore_case("query_sql_text", fragment))
        .groupBy(*QUERY_KEY, "query_sql_text")
        .agg(
            F.sum("count_executions").alias("executions"),
            F.max("last_execution_time").alias("last_execution_time"),
        )
    )


def plan_count_estimate(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct plans and servers for each query across the fleet.

    Mergeable HyperLogLog sketches keep this to one small shuffle, even for heavily skewed queries.
    """
    approx_counts = (
        hll_sketch_estimate(hll_sketch_agg(column, _SKETCH_BITS)).alias(name)
        for name, column in (
            ("approx_plans", "query_plan_hash"),
            ("approx_servers", "server_id"),
        )
    )
    return (
        read_table(spark, source, "query_store_stats")
        .groupBy("query_hash")
        .agg(F.sum("count_executions").alias("executions"), *approx_counts)
    )
