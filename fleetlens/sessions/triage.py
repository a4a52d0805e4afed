"""Active session report for initial triage of a slow server."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_size,
    bitwise_not,
    coalesce,
    col,
    lit,
    struct,
    transform,
)

from fleetlens.functions.columns import select_struct_fields
from fleetlens.plans.cache import PLAN_KEY, lookup_cached_plans
from fleetlens.sessions import SAMPLE_KEY, SESSION_KEY
from fleetlens.sources.tables import Source, read_feed

_DETAIL_COLUMNS = (
    "login_name",
    "host_name",
    "database_id",
    "request_status",
    "cpu_time_ms",
    "blocking_session_id",
)


def active_session_triage(spark: SparkSession, source: Source) -> DataFrame:
    """Return active user sessions with their longest wait, batch text and plan.

    A session is active if it is running a request, blocking another session or holding an open
    transaction. Idle blockers are included because they are usually the head of a blocking chain.
    Sessions whose plan was evicted from the cache are kept, with null text and plan.
    """
    blocker_id = col("blocking_session_id")
    is_blocked = (blocker_id > 0) & (blocker_id != col("session_id"))
    blockers = (
        read_feed(spark, source, "session_samples", blocker_id, where=is_blocked)
        .groupBy(*SAMPLE_KEY, blocker_id.alias("session_id"))
        .count()
    )
    metrics = (
        _array_size_or_zero(array_distinct("open_trans.transaction_id")).alias(
            "open_transactions"
        ),
        _array_size_or_zero(col("lock_requests.request_mode")).alias("lock_count"),
        _longest_wait().alias("wait"),
    )
    columns = (*_DETAIL_COLUMNS, "plan_handle", *metrics)
    user_sessions = read_feed(
        spark, source, "session_samples", *columns, where=col("is_user_process")
    )
    blocked_count = coalesce("count", lit(0))
    is_running = col("request_status").isNotNull()
    is_active = is_running | (col("open_transactions") > 0) | (blocked_count > 0)
    active_sessions = user_sessions.join(blockers, list(SESSION_KEY), "left").filter(
        is_active
    )
    return active_sessions.join(
        lookup_cached_plans(user_sessions, source, "sql_text", "query_plan"),
        PLAN_KEY,
        "left",
    ).select(
        *SESSION_KEY,
        *_DETAIL_COLUMNS,
        blocked_count.alias("blocked_sessions"),
        "open_transactions",
        "lock_count",
        "wait.wait_type",
        "wait.wait_duration_ms",
        col("sql_text").alias("batch_text"),
        col("query_plan").alias("plan_xml"),
    )


def _array_size_or_zero(array_col: Column) -> Column:
    return coalesce(array_size(array_col), lit(0))


def _longest_wait() -> Column:
    """Return the longest task wait, breaking ties by lowest ``exec_context_id``.

    A null duration is treated as the shortest.
    """

    def to_sort_key(task: Column) -> Column:
        return struct(
            task["wait_duration_ms"].alias("wait_duration_ms"),
            bitwise_not(task["exec_context_id"]).alias("precedence"),
            task["wait_type"].alias("wait_type"),
        )

    tasks = select_struct_fields(
        "tasks", "exec_context_id", "wait_type", "wait_duration_ms"
    )
    waiting_tasks = F.filter(tasks, lambda task: task["wait_type"].isNotNull())
    return array_max(transform(waiting_tasks, to_sort_key))
