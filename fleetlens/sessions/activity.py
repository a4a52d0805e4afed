"""Requests, transactions, connections and schedulers in each session sample."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    count_if,
    desc,
    greatest,
    inline,
    lit,
    lower,
    row_number,
)

from fleetlens.functions.columns import decode_flags, map_code_to_label, unnest
from fleetlens.functions.numbers import percent
from fleetlens.functions.text import statement_text
from fleetlens.functions.times import datediff_boundaries
from fleetlens.plans.cache import with_batch_text, with_plan_xml
from fleetlens.sessions import SAMPLE_KEY, SESSION_KEY
from fleetlens.sources.inventory import with_database_name
from fleetlens.sources.tables import Source, read_feed

# Flags in a session's SET options bitmask, least significant bit first.
SET_OPTIONS = (
    "DISABLE_DEF_CNST_CHK",
    "IMPLICIT_TRANSACTIONS",
    "CURSOR_CLOSE_ON_COMMIT",
    "ANSI_WARNINGS",
    "ANSI_PADDING",
    "ANSI_NULLS",
    "ARITHABORT",
    "ARITHIGNORE",
    "QUOTED_IDENTIFIER",
    "NOCOUNT",
    "ANSI_NULL_DFLT_ON",
    "ANSI_NULL_DFLT_OFF",
    "CONCAT_NULL_YIELDS_NULL",
    "NUMERIC_ROUNDABORT",
    "XACT_ABORT",
)

# Labels for SQL Server's transaction type and state codes.
TRANSACTION_TYPES = {
    1: "Read/Write Transaction",
    2: "Read-Only Transaction",
    3: "System Transaction",
    4: "Distributed Transaction",
}
TRANSACTION_STATES = {
    0: "Initializing",
    1: "Initialized, not started",
    2: "Active",
    3: "Ended",
    4: "Distributed commit started",
    5: "Prepared, awaiting resolution",
    6: "Committed",
    7: "Rolling back",
    8: "Rolled back",
}

# Schedulers with this id or higher are internal and do not run user requests.
FIRST_HIDDEN_SCHEDULER = 255


def running_requests(
    spark: SparkSession, source: Source, with_plan: bool = False
) -> DataFrame:
    """Rank each sample's requests by CPU time and include the statement each was running."""
    cpu_window = Window.partitionBy(*SAMPLE_KEY).orderBy(
        desc("cpu_time_ms"), "session_id"
    )
    ranked_requests = _requests_with_statement(
        spark, source, "cpu_time_ms", "request_status"
    ).select(
        *SESSION_KEY,
        row_number().over(cpu_window).alias("cpu_rank"),
        "cpu_time_ms",
        "request_status",
        "plan_handle",
        "statement_text",
    )
    return with_plan_xml(ranked_requests, source) if with_plan else ranked_requests


def open_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Return running statements with an open transaction, which prevents transaction log reuse."""
    return (
        _requests_with_statement(spark, source, "login_name", "host_name", "open_trans")
        .select("*", inline("open_trans"))
        .transform(with_database_name, source)
        .select(
            *SESSION_KEY,
            "transaction_id",
            "database_id",
            "database_name",
            "login_name",
            "host_name",
            datediff_boundaries("second", "begin_time", "captured_at").alias(
                "open_seconds"
            ),
            "log_record_count",
            map_code_to_label("transaction_type", TRANSACTION_TYPES, "Unknown").alias(
                "type_label"
            ),
            "transaction_state",
            map_code_to_label("transaction_state", TRANSACTION_STATES, "Unknown").alias(
                "state_label"
            ),
            "statement_text",
        )
    )


def connection_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count connections per database and login in each sample, to assess connection pooling."""
    login = lower("login_name").alias("login_name")
    has_database = col("database_id") > 0
    return (
        read_feed(
            spark, source, "session_samples", "database_id", login, where=has_database
        )
        .groupBy(*SAMPLE_KEY, "database_id", "login_name")
        .agg(count("*").alias("connections"))
        .transform(with_database_name, source)
        .select(
            *SAMPLE_KEY, "database_id", "login_name", "database_name", "connections"
        )
    )


def scheduler_load(spark: SparkSession, source: Source) -> DataFrame:
    """Count tasks per user scheduler and sample. Queued runnable tasks indicate CPU pressure."""
    tasks = unnest("tasks", "exec_context_id", "scheduler_id", "task_state")
    state_counts = (
        count_if(col("task_state") == state).alias(f"{state.lower()}_tasks")
        for state in ("RUNNABLE", "RUNNING", "SUSPENDED")
    )
    return (
        read_feed(spark, source, "session_samples", tasks)
        .filter(col("scheduler_id") < FIRST_HIDDEN_SCHEDULER)
        .groupBy(*SAMPLE_KEY, "scheduler_id")
        .agg(count("*").alias("current_tasks"), *state_counts)
    )


def session_set_options(spark: SparkSession, source: Source) -> DataFrame:
    """Decode each session's SET options. Sessions with different options cannot share plans."""
    options = decode_flags("set_options", SET_OPTIONS)
    return read_feed(spark, source, "session_samples", "set_options").withColumns(
        {"option_names": array_join(options, ","), "option_count": array_size(options)}
    )


def operator_progress(spark: SparkSession, source: Source) -> DataFrame:
    """Return the progress of each plan operator in a running request, such as an index build."""
    thread_profiles = unnest(
        "node_profiles",
        "node_id",
        "thread_id",
        "operator_name",
        "row_count",
        "estimate_row_count",
    )
    estimated_rows = F.sum(greatest("estimate_row_count", lit(1)))
    return (
        read_feed(spark, source, "session_samples", thread_profiles)
        .groupBy(*SESSION_KEY, "node_id", "operator_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("estimate_row_count").alias("estimate_row_count"),
            percent(F.sum("row_count"), estimated_rows).alias("percent_complete"),
        )
    )


def _requests_with_statement(
    spark: SparkSession, source: Source, *columns: str
) -> DataFrame:
    """Return running requests whose plan is still cached, with their statement text."""
    statement_columns = ("plan_handle", "start_offset", "end_offset")
    is_running = col("request_status").isNotNull()
    requests = read_feed(
        spark, source, "session_samples", *statement_columns, *columns, where=is_running
    )
    return with_batch_text(requests, source).withColumn(
        "statement_text", statement_text()
    )
