"""Reports on server errors and client timeouts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from fleetlens.defaults import WATCHED_DATABASE_ID
from fleetlens.events.activities import (
    ACTIVITY_KEY,
    MAX_REQUEST_DURATION,
    join_first_request,
)
from fleetlens.events.documents import (
    ANY_KIND_PATTERN,
    REQUEST_EVENTS,
    WAIT_EVENTS,
    activity_id,
    data_field_label,
    event_time,
    parse_file_events,
    number,
    text,
)
from fleetlens.functions.columns import evaluate_once, map_code_to_label
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.session import materialize, resolve_output_folder
from fleetlens.sinks.rejects import set_aside
from fleetlens.sinks.tables import SnapshotTable
from fleetlens.sources.tables import Source, read_table

ERROR_EVENT = "error_reported"

# Messages up to this severity are informational. RESULT_ABORTED marks a client-aborted call.
LAST_INFORMATIONAL_SEVERITY = 10
RESULT_ABORTED = 2


def error_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Count the errors returned to each database's clients, which applications often swallow."""
    group_keys = ("server_id", "database_id", "error_number", "severity")
    fields = evaluate_once(
        database_id=number("action", "database_id"),
        error_number=number("data", "error_number"),
        severity=number("data", "severity"),
        message=text("data", "message"),
        event_time=event_time(),
    )
    return (
        parse_file_events(read_table(spark, source, "event_records"), [ERROR_EVENT])
        .select("record_id", "server_id", fields)
        .filter(col("severity") > LAST_INFORMATIONAL_SEVERITY)
        .distinct()
        .groupBy(*group_keys)
        .agg(
            count("*").alias("errors"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.min("message").alias("example_message"),
        )
    )


def error_event_log(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    database_id: int = WATCHED_DATABASE_ID,
    above_severity: int = LAST_INFORMATIONAL_SEVERITY,
    longest_request: timedelta = MAX_REQUEST_DURATION,
) -> DataFrame:
    """Return each error in a database with its message, client and the failed call's SQL text.

    The result is also written to the ``error_log`` table, along with each error's full payload.
    Malformed error and call records are quarantined in ``unreadable_error_events``.
    """
    record_name = col("record_name")
    is_unreadable = col("event").isNull()
    is_severe = number(ANY_KIND_PATTERN, "severity") > above_severity
    matches_filter = is_severe & (
        number(ANY_KIND_PATTERN, "database_id") == database_id
    )
    details = struct(
        *(
            number(ANY_KIND_PATTERN, field).alias(field)
            for field in ("error_number", "severity")
        ),
        text(ANY_KIND_PATTERN, "message").alias("message"),
        number(ANY_KIND_PATTERN, "session_id").alias("session_id"),
        *(
            text(ANY_KIND_PATTERN, field).alias(field)
            for field in ("client_app_name", "client_hostname")
        ),
    )
    sql_text_by_event = dict(
        zip(
            REQUEST_EVENTS,
            (text(ANY_KIND_PATTERN, "statement"), text(ANY_KIND_PATTERN, "batch_text")),
        )
    )
    records = read_table(spark, source, "event_records")
    common_columns = (
        "record_id",
        "server_id",
        "record_name",
        is_unreadable.alias("is_unreadable"),
        "activity_id",
        event_time().alias("event_time"),
    )
    errors = materialize(
        parse_file_events(records, [ERROR_EVENT])
        .filter(is_unreadable | matches_filter)
        .withColumn("activity_id", activity_id())
        .select(*common_columns, details.alias("details"), "payload")
    )
    # Few calls fail, so filter out the rest before extracting or shuffling their SQL text.
    failed_activities = (
        errors.select(*ACTIVITY_KEY, lit(True).alias("has_failed")).dropna().distinct()
    )
    calls = (
        parse_file_events(records, REQUEST_EVENTS)
        .select("*", evaluate_once(activity_id=activity_id()))
        .filter(is_unreadable | col("activity_id").isNotNull())
        .withColumn("payload", when(is_unreadable, col("payload")))
        .join(broadcast_if_small(failed_activities), ACTIVITY_KEY, "left")
        .filter(is_unreadable | col("has_failed"))
        .select(
            *common_columns,
            map_code_to_label(record_name, sql_text_by_event).alias("sql_text"),
            "payload",
        )
    )
    events = errors.unionByName(calls, allowMissingColumns=True)
    output_folder = resolve_output_folder(spark, output)
    valid_events = set_aside(
        events.distinct(),
        col("is_unreadable"),
        ["record_id", "server_id", "record_name", "payload"],
        f"{output_folder}/unreadable_error_events",
    )
    error_log = join_first_request(valid_events, longest_request, "sql_text").select(
        "record_id",
        "server_id",
        "event_time",
        "details.*",
        col("request.record_id").alias("call_record_id"),
        "request.sql_text",
        "payload",
    )
    return (
        SnapshotTable(spark, f"{output_folder}/error_log")
        .replace(error_log)
        .drop("payload")
    )


def timed_out_calls(spark: SparkSession, source: Source) -> DataFrame:
    """Return procedure calls aborted by the client, the only server-side sign of a timeout."""
    return (
        parse_file_events(read_table(spark, source, "event_records"), ["rpc_completed"])
        .filter(number("data", "result") == RESULT_ABORTED)
        .select(
            "record_id",
            "server_id",
            event_time().alias("event_time"),
            activity_id().alias("activity_id"),
            *(
                number("action", name).alias(name)
                for name in ("database_id", "session_id")
            ),
            *(
                text("action", name).alias(name)
                for name in ("client_app_name", "client_hostname")
            ),
            *(text("data", name).alias(name) for name in ("object_name", "statement")),
            *(number("data", name).alias(name) for name in ("duration", "cpu_time")),
        )
        .distinct()
    )


def timeout_waits(
    spark: SparkSession,
    source: Source,
    longest_request: timedelta = MAX_REQUEST_DURATION,
) -> DataFrame:
    """Aggregate the waits of timed-out calls by procedure and wait type.

    Each wait is attributed to the first call with the same activity id that ends at or after it,
    so a reused id does not attribute waits to an earlier or later call.
    """
    record_name = col("record_name")
    is_timeout = (record_name == "rpc_completed") & (
        number("data", "result") == RESULT_ABORTED
    )
    procedure = struct(
        number("action", "database_id").alias("database_id"),
        text("data", "object_name").alias("object_name"),
    )
    wait = struct(
        data_field_label("wait_type").alias("wait_type"),
        number("data", "duration").alias("ms"),
    )
    fields = evaluate_once(
        activity_id=activity_id(),
        event_time=event_time(),
        procedure=when(is_timeout, procedure),
        wait=when(record_name.isin(*WAIT_EVENTS), wait),
    )
    events = parse_file_events(
        read_table(spark, source, "event_records"), WAIT_EVENTS + REQUEST_EVENTS
    )
    projected_events = events.select("record_id", "server_id", "record_name", fields)
    joinable_events = projected_events.dropna(
        subset=["activity_id", "event_time"]
    ).distinct()
    return (
        join_first_request(joinable_events, longest_request, "procedure")
        .filter(col("request.procedure").isNotNull())
        .select("server_id", "request.record_id", "request.procedure.*", "wait.*")
        .groupBy("server_id", "database_id", "object_name", "wait_type")
        .agg(
            count_distinct("record_id").alias("calls"),
            count("*").alias("waits"),
            F.sum("ms").alias("wait_ms"),
        )
    )
