"""Completed statements captured in event files and ring buffers. Durations are in microseconds."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    lower,
    percentile_approx,
    rtrim,
    when,
)

from fleetlens.defaults import AS_OF, WATCHED_DATABASE_ID
from fleetlens.events.documents import (
    STATEMENT_EVENTS,
    event_attribute,
    explode_dump_events,
    event_time,
    parse_file_events,
    number,
    filter_ring_buffer_dumps,
    text,
)
from fleetlens.functions.columns import evaluate_once
from fleetlens.functions.hashes import hash_to_hex, signed_hash, clear_sign_bit
from fleetlens.functions.times import local_time, timestamp_literal
from fleetlens.plans.cache import explode_statements
from fleetlens.session import resolve_output_folder
from fleetlens.sinks.rejects import set_aside
from fleetlens.sources.tables import Source, read_table

BASELINE_SESSION = "query_baseline"

# Sent by connection pools before they reuse a connection.
CONNECTION_RESET_STATEMENT = "exec sp_reset_connection"

# Numeric data fields of a completed statement, in slow query log column order.
STATEMENT_METRICS = (
    "source_database_id",
    "object_id",
    "object_type",
    "duration",
    "cpu_time",
    "page_server_reads",
    "physical_reads",
    "logical_reads",
    "writes",
    "spills",
    "row_count",
    "last_row_count",
    "nest_level",
    "line_number",
)


def slow_query_log(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database_id: int = WATCHED_DATABASE_ID,
    slower_than_us: int = 15_000_000,
    event_files: str | None = None,
) -> DataFrame:
    """Return a database's slow statements from the event files, with one column per field.

    ``event_files`` is an optional glob pattern to read instead of the full source table. Malformed
    records are quarantined in ``unreadable_statement_events``.
    """
    event_source = source if event_files is None else {"event_records": event_files}
    columns = [
        event_attribute("name").alias("event_name"),
        event_attribute("package").alias("event_package"),
        event_time().alias("event_time"),
        *(number("data", name).alias(name) for name in STATEMENT_METRICS),
        number("data", "offset").alias("offset_start"),
        number("data", "offset_end").alias("offset_end"),
        *(text("data", name).alias(name) for name in ("object_name", "statement")),
        text("action", "sql_text").alias("sql_text"),
        number("action", "session_id").alias("session_id"),
        *(
            text("action", name).alias(name)
            for name in ("client_hostname", "client_app_name")
        ),
    ]
    return _extract_events(
        parse_file_events(
            read_table(spark, event_source, "event_records"), STATEMENT_EVENTS
        ),
        ["record_id", "server_id"],
        _is_slow(database_id, slower_than_us),
        columns,
        f"{resolve_output_folder(spark, output)}/unreadable_statement_events",
    )


def query_baseline_capture(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database_id: int = WATCHED_DATABASE_ID,
    slower_than_us: int = 10_000,
) -> DataFrame:
    """Extract a database's user queries from ring buffer dumps as a baseline for comparison.

    Hashes are formatted as hex to match the plan cache. Malformed dumps are quarantined in
    ``unreadable_baseline_dumps``.
    """
    hashes = {
        name: signed_hash(text("action", name))
        for name in ("query_hash", "query_plan_hash")
    }
    is_user_query = (text("action", "is_system") == "false") & (
        hashes["query_hash"] != 0
    )
    metric_fields = (
        "cpu_time",
        "logical_reads",
        "physical_reads",
        "writes",
        "row_count",
    )
    columns = [
        event_attribute("name").alias("event_name"),
        event_time().alias("event_time"),
        (number("data", "duration") / 1000).alias("duration_ms"),
        *(hash_to_hex(value).alias(name) for name, value in hashes.items()),
        *(text("action", name).alias(name) for name in ("sql_text", "client_app_name")),
        number("action", "session_id").alias("session_id"),
        *(text("data", name).alias(name) for name in ("object_name", "statement")),
        *(number("data", name).alias(name) for name in metric_fields),
    ]
    return _extract_events(
        _load_baseline_events(spark, source),
        ["record_id", "event_no", "server_id"],
        _is_slow(database_id, slower_than_us) & is_user_query,
        columns,
        f"{resolve_output_folder(spark, output)}/unreadable_baseline_dumps",
    )


def ring_buffer_window(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF, hours: int = 4
) -> DataFrame:
    """Return ring buffer statements from the ``hours`` before ``as_of``, with server local time.

    Event timestamps are in UTC, but users report incidents in local time.
    """
    key_columns = ("record_id", "event_no", "server_id")
    time_zones = read_table(spark, source, "server_inventory").select(
        "server_id", "time_zone"
    )
    return (
        _load_baseline_events(spark, source)
        .select("*", evaluate_once(event_time=event_time()))
        .filter(
            col("event_time").between(
                timestamp_literal(as_of - timedelta(hours=hours)),
                timestamp_literal(as_of),
            )
        )
        .select(
            *key_columns,
            "event_time",
            evaluate_once(
                event_name=event_attribute("name"), statement=text("data", "statement")
            ),
        )
        .filter(lower(rtrim("statement")) != CONNECTION_RESET_STATEMENT)
        .distinct()
        .join(time_zones, "server_id", "left")
        .withColumn("local_time", local_time("event_time", "time_zone"))
        .select(*key_columns, "event_name", "event_time", "local_time", "statement")
    )


def event_plan_match(spark: SparkSession, source: Source) -> DataFrame:
    """Count the cached statements and executions for each plan hash in the statement events."""
    event_counts = (
        parse_file_events(read_table(spark, source, "event_records"), STATEMENT_EVENTS)
        .select("*", evaluate_once(unsigned_hash=text("action", "query_plan_hash")))
        .select("*", evaluate_once(signed_hash=signed_hash("unsigned_hash")))
        .filter(col("signed_hash") != 0)
        .groupBy("server_id", "signed_hash")
        .agg(count_distinct("record_id").alias("event_count"))
        .withColumn("bits", clear_sign_bit("signed_hash"))
    )
    cache_stats = (
        explode_statements(
            read_table(spark, source, "cached_plans"),
            "query_plan_hash",
            "execution_count",
        )
        .groupBy("server_id", clear_sign_bit("query_plan_hash").alias("bits"))
        .agg(
            count("*").alias("statements"), F.sum("execution_count").alias("executions")
        )
    )
    return event_counts.join(cache_stats, ["server_id", "bits"], "left").select(
        "server_id",
        "signed_hash",
        hash_to_hex("signed_hash").alias("hash_hex"),
        "event_count",
        coalesce("statements", lit(0)).alias("cached_statements"),
        coalesce("executions", lit(0)).alias("cached_executions"),
    )


def statement_duration_percentiles(
    spark: SparkSession, source: Source, accuracy: int = 1000
) -> DataFrame:
    """Compute the p50, p95, p99 and maximum duration of each query across the fleet.

    Percentiles are approximated with mergeable sketches; the relative rank error is at most
    ``1 / accuracy``.
    """
    quantiles = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
    fields = evaluate_once(
        query_hash=text("action", "query_hash"), duration=number("data", "duration")
    )
    percentiles = percentile_approx("duration", list(quantiles.values()), accuracy)
    return (
        parse_file_events(read_table(spark, source, "event_records"), STATEMENT_EVENTS)
        .select("record_id", fields)
        .filter((col("query_hash") != "0") & col("duration").isNotNull())
        .distinct()
        .groupBy("query_hash")
        .agg(
            count("*").alias("executions"),
            F.max("duration").alias("max_us"),
            *(percentiles[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )


def _load_baseline_events(spark: SparkSession, source: Source) -> DataFrame:
    records = read_table(spark, source, "event_records")
    return explode_dump_events(filter_ring_buffer_dumps(records, BASELINE_SESSION))


def _is_slow(database_id: int, slower_than_us: int) -> Column:
    is_slow = number("data", "duration") > slower_than_us
    return is_slow & (number("action", "database_id") == database_id)


def _extract_events(
    events: DataFrame,
    key_columns: Sequence[str],
    condition: Column,
    columns: Sequence[Column],
    quarantine_path: str,
) -> DataFrame:
    """Select ``columns`` from distinct events matching ``condition``; quarantine malformed ones."""
    is_unreadable = col("event").isNull()
    reject_payload = when(is_unreadable, col("payload")).alias("payload")
    candidates = (
        events.filter(is_unreadable | condition)
        .select(*key_columns, "event", reject_payload)
        .distinct()
    )
    valid_events = set_aside(
        candidates,
        is_unreadable,
        ["record_id", "server_id", "payload"],
        quarantine_path,
    )
    return valid_events.select(*key_columns, *columns)
