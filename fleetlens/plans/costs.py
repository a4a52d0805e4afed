"""Resource cost rankings for cached statements."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit

from fleetlens.defaults import AS_OF, FIRST_USER_DATABASE_ID, RESOURCE_DATABASE_ID
from fleetlens.functions.numbers import (
    BYTES_PER_MB,
    rounded_percent,
    safe_int_divide,
    wide,
)
from fleetlens.functions.text import (
    contains_ignore_case,
    contains_in_order,
    statement_text,
)
from fleetlens.functions.times import datediff_boundaries, timestamp_literal
from fleetlens.operators.ranking import top_n_per_group, with_cumulative_totals
from fleetlens.plans.cache import (
    HASH_COLUMNS,
    PLAN_KEY,
    explode_statements,
    with_batch_text,
    with_plan_xml,
)
from fleetlens.sources.inventory import with_database_name
from fleetlens.sources.tables import Source, read_table

RANKING_METRICS = (
    "total_worker_time",
    "total_logical_reads",
    "total_physical_reads",
    "total_logical_writes",
)

_TIME_METRICS = ("worker_time", "elapsed_time")
_IO_METRICS = ("logical_reads", "physical_reads", "logical_writes")
_TIE_BREAK_COLUMNS = ("plan_handle", "start_offset")


def query_leaderboards(
    spark: SparkSession,
    source: Source,
    as_of: datetime = AS_OF,
    top: int = 20,
    boards: Sequence[str] = RANKING_METRICS,
    with_plan: bool = False,
) -> DataFrame:
    """Rank each server's top statements by CPU, memory, read and write pressure in one scan."""
    detail_columns = ("query_plan_hash", "creation_time", "execution_count")
    time_columns = (f"total_{metric}" for metric in _TIME_METRICS)
    age = {
        unit: datediff_boundaries(unit, "creation_time", timestamp_literal(as_of))
        for unit in ("second", "minute")
    }
    top_statements = (
        rank_statements(
            read_table(spark, source, "cached_plans"),
            boards,
            top,
            *detail_columns,
            *time_columns,
        )
        .transform(with_database_name, source)
        .transform(with_batch_text, source)
        .select(
            "server_id",
            "board",
            "board_rank",
            *_TIE_BREAK_COLUMNS,
            "database_name",
            "sql_text",
            "query_plan_hash",
            "total",
            "execution_count",
            safe_int_divide("total", "execution_count").alias("avg_per_execution"),
            safe_int_divide("total_worker_time", "execution_count").alias(
                "avg_worker_time"
            ),
            safe_int_divide("total_elapsed_time", "execution_count").alias(
                "avg_elapsed_time"
            ),
            age["minute"].alias("age_minutes"),
            safe_int_divide("execution_count", age["second"]).alias("calls_per_second"),
            safe_int_divide("total", age["minute"]).alias("total_per_minute"),
        )
    )
    return with_plan_xml(top_statements, source) if with_plan else top_statements


def rank_statements(
    plans: DataFrame, boards: Sequence[str], top: int, *fields: str
) -> DataFrame:
    """Return the top statements per server and metric, with ``board``, ``total`` and ``board_rank``."""
    id_columns = ("start_offset", *fields)
    unpivoted = explode_statements(
        plans, *dict.fromkeys((*id_columns, *boards))
    ).unpivot([*PLAN_KEY, "database_id", *id_columns], list(boards), "board", "total")
    order_by = [desc("total"), *_TIE_BREAK_COLUMNS]
    return top_n_per_group(
        unpivoted, ["server_id", "board"], order_by, top, "board_rank"
    )


def statement_cost_shares(
    spark: SparkSession, source: Source, top: int = 20, with_plan: bool = False
) -> DataFrame:
    """Return each server's top statements by CPU time, with their share of six server cost totals."""
    top_statements = compute_cost_shares(read_table(spark, source, "cached_plans"), top)
    return with_plan_xml(top_statements, source) if with_plan else top_statements


def compute_cost_shares(plans: DataFrame, top: int) -> DataFrame:
    """Compute :func:`statement_cost_shares` from a DataFrame of cached plans."""
    metrics = (*_TIME_METRICS, "clr_time", *_IO_METRICS)
    detail_columns = ("execution_count", "plan_version")
    fields = (
        "start_offset",
        "end_offset",
        *detail_columns,
        *(f"total_{metric}" for metric in metrics),
    )
    statements = explode_statements(
        plans.select(*PLAN_KEY, "database_id", "query_stats"), *fields
    )
    server_totals = statements.groupBy("server_id").agg(
        *(
            greatest(F.sum(wide(f"total_{metric}")), lit(1)).alias(metric)
            for metric in metrics
        )
    )
    pct_columns = (
        rounded_percent(f"total_{metric}", metric, 4, digits=7).alias(f"{metric}_pct")
        for metric in metrics
    )
    return (
        top_n_per_group(
            statements,
            ["server_id"],
            [desc("total_worker_time"), *_TIE_BREAK_COLUMNS],
            top,
            "cpu_rank",
        )
        .join(server_totals, "server_id")
        .join(plans.select(*PLAN_KEY, "sql_text"), PLAN_KEY)
        .select(
            "server_id",
            "cpu_rank",
            *_TIE_BREAK_COLUMNS,
            "database_id",
            statement_text().alias("statement_text"),
            "total_worker_time",
            *detail_columns,
            *pct_columns,
        )
    )


def cpu_by_database(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each server's user databases by the CPU time of their cached statements."""
    database_id = col("database_id")
    cpu_totals = (
        explode_statements(
            read_table(spark, source, "cached_plans"), "total_worker_time"
        )
        .filter(
            (database_id >= FIRST_USER_DATABASE_ID)
            & (database_id != RESOURCE_DATABASE_ID)
        )
        .groupBy("server_id", database_id)
        .agg(F.sum("total_worker_time").alias("cpu_time"))
    )
    cpu_pct = rounded_percent("cpu_time", "group_total", 2, digits=5).alias("cpu_pct")
    return (
        with_cumulative_totals(
            cpu_totals, ["server_id"], "database_id", "cpu_time", "cpu_rank"
        )
        .transform(with_database_name, source)
        .select(
            "server_id", database_id, "database_name", "cpu_rank", "cpu_time", cpu_pct
        )
    )


def query_profile(
    spark: SparkSession,
    source: Source,
    pattern: Sequence[str] = ("member", "lastname"),
    exclude: str = "dm_exec",
) -> DataFrame:
    """Aggregate total and average costs per query and plan for batches that match a pattern.

    A batch matches if it contains the substrings in ``pattern`` in order. ``exclude`` filters out
    monitoring queries that match only because they searched for the same pattern.
    """
    total_columns = [f"total_{metric}" for metric in (*_TIME_METRICS, *_IO_METRICS)]
    plans = read_table(spark, source, "cached_plans").filter(
        contains_in_order("sql_text", pattern)
        & ~contains_ignore_case("sql_text", exclude)
    )
    executions = F.sum("execution_count")
    return (
        explode_statements(
            plans,
            "start_offset",
            "end_offset",
            *HASH_COLUMNS,
            "execution_count",
            *total_columns,
        )
        .groupBy("server_id", "objtype", *HASH_COLUMNS)
        .agg(
            executions.alias("executions"),
            *(F.sum(column).alias(column) for column in total_columns),
            *(
                safe_int_divide(F.sum(column), executions).alias(
                    column.replace("total", "avg")
                )
                for column in total_columns
            ),
            (F.sum("size_in_bytes") / BYTES_PER_MB).alias("cache_mb"),
            F.min(statement_text()).alias("example_statement"),
            F.min("plan_handle").alias("example_plan_handle"),
        )
    )
