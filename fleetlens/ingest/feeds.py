"""Ingestion of all telemetry feeds, with row counts for auditing."""

from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnull,
    lit,
    struct,
    try_make_timestamp_ntz,
    when,
    xxhash64,
)

from fleetlens.events.documents import COMPACT_EVENT_PATTERN
from fleetlens.functions.numbers import safe_int_divide
from fleetlens.functions.times import time_bucket
from fleetlens.operators.xml_trees import is_well_formed
from fleetlens.session import materialize, resolve_output_folder, run_concurrently
from fleetlens.sinks.history import HistoryTable
from fleetlens.sinks.run_log import COUNT_FIELDS, FAILED, LOADED, RunLog, utc_now
from fleetlens.sinks.tables import AppendTable
from fleetlens.sources.schemas import FEED_KEYS, SCHEMAS
from fleetlens.sources.tables import (
    Source,
    resolve_table,
    get_error_message,
    read_table,
    require_declared_columns,
)
from fleetlens.streaming.cells import (
    CELL,
    PARTITION_SCHEMA,
    SERVER_GROUP,
    server_day_partition,
    server_group,
)

# All feeds are partitioned by server group; large feeds are also partitioned by this column's date.
DATE_PARTITION_SOURCE_COLUMNS = {
    "event_records": "collected_at",
    "wait_samples": "captured_at",
    "session_samples": "captured_at",
}


def feed_load_run_log(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load every feed and return its counts of read, duplicate, rejected and valid rows.

    Valid rows go to ``feeds/<name>``; rejected rows are quarantined in ``set_aside/<name>`` with a
    ``reason``. Each feed adds a ``run_log`` entry when it finishes. An unreadable feed writes no
    data and does not stop the others. Full rows are scanned once and counted in the same pass;
    only the key and partitioning columns are read beforehand.
    """
    folder = resolve_output_folder(spark, output)
    log = RunLog(spark, f"{folder}/run_log")
    run_concurrently(spark, partial(_load_feed, source, folder, log), FEED_KEYS)
    entries_df = log.this_run().withColumnRenamed("step", "feed_name")
    return entries_df.select("feed_name", "status", *COUNT_FIELDS, "error_message")


def read_stored_feeds(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """Return the stored rows of every feed, for use as a report source."""
    return {
        feed: _get_feed_table(spark, output, feed).read().drop(*CELL)
        for feed in FEED_KEYS
    }


def _load_feed(source: Source, folder: str, log: RunLog, feed: str) -> None:
    spark = log.spark
    key_columns = FEED_KEYS[feed]
    started_at = utc_now()
    path = None
    try:
        path = (
            location
            if isinstance(location := resolve_table(source, feed), str)
            else None
        )
        require_declared_columns(spark, source, feed)
        table = _get_feed_table(spark, folder, feed)
        validated_df, counts = _deduplicate_and_validate(
            read_table(spark, source, feed), feed, table
        )
    except (KeyError, ValueError, PySparkException, Py4JJavaError) as error:
        log.note(
            feed, FAILED, started_at, path=path, error_message=get_error_message(error)
        )
        return
    try:
        table.insert_matched(validated_df.filter(isnull("reason")))
        if counts["rows_set_aside"]:
            rejected_df = validated_df.dropna(subset="reason").drop("is_stored", *CELL)
            quarantine_table = AppendTable(
                spark, f"{folder}/set_aside/{feed}", rejected_df.schema, key_columns
            )
            quarantine_table.insert_missing(rejected_df)
    except Exception as error:
        log.note(
            feed, FAILED, started_at, path=path, error_message=get_error_message(error)
        )
        raise
    log.note(feed, LOADED, started_at, path=path, **counts)


def _deduplicate_and_validate(
    source_df: DataFrame, feed: str, table: HistoryTable
) -> tuple[DataFrame, dict[str, int]]:
    """Deduplicate by key, match against the table, and add a rejection ``reason`` column.

    Returns the rows and their counts. All counts are observed after the shuffle so that retried
    tasks are not double-counted.
    """
    partition_exprs = (
        server_day_partition(DATE_PARTITION_SOURCE_COLUMNS[feed])
        if feed in DATE_PARTITION_SOURCE_COLUMNS
        else [server_group()]
    )
    staged_df = source_df.withColumns(
        dict(zip(table.partition, partition_exprs))
    ).select(table.schema.names)
    counted_df = staged_df.withColumn("copies", lit(1))
    if _has_cross_partition_keys(staged_df, feed, table.partition):
        first_row = first(struct(*staged_df.columns)).alias("row")
        deduplicated_df = staged_df.groupBy(table.key).agg(
            first_row, count("*").alias("copies")
        )
        counted_df = deduplicated_df.select("row.*", "copies")
    validated_df = table.match(counted_df, copies=F.sum("copies")).withColumn(
        "reason", _reason(feed)
    )
    read_count = F.sum("copies")
    distinct_count = count("*")
    rejected_count = count("reason")
    metrics = zip(
        COUNT_FIELDS,
        (
            read_count,
            read_count - distinct_count,
            rejected_count,
            distinct_count - rejected_count,
        ),
    )
    observation = Observation()
    result_df = materialize(
        validated_df.observe(
            observation, *(value.alias(name) for name, value in metrics)
        )
    )
    # When a plan turns out to be empty, Spark prunes all its operators, including the observation.
    return result_df.drop("copies"), (
        dict.fromkeys(COUNT_FIELDS, 0) if result_df.isEmpty() else observation.get
    )


def _has_cross_partition_keys(
    df: DataFrame, feed: str, partition_columns: list[str]
) -> bool:
    """Check whether rows with the same key fall into different server or date partitions."""
    key_columns = FEED_KEYS[feed]
    partition_hash = xxhash64(*partition_columns)
    if {"server_id", DATE_PARTITION_SOURCE_COLUMNS.get(feed, "server_id")} <= set(
        key_columns
    ):
        return False
    keys_df = df.groupBy(*key_columns).agg(
        (F.min(partition_hash) < F.max(partition_hash)).alias("is_scattered")
    )
    return not keys_df.filter("is_scattered").isEmpty()


def _reason(feed: str) -> Column:
    """Return the rejection reason for a row, or null if the row is valid."""
    if feed == "event_records":
        # Validate the common layout with a regex in the JVM; only other payloads need real parsing.
        payload = col("payload")
        xml_to_parse = when(
            payload.rlike(rf"\A{COMPACT_EVENT_PATTERN}\z"), "<event/>"
        ).otherwise(payload)
        return when(payload.isNull(), "no payload").when(
            ~is_well_formed(xml_to_parse), "malformed"
        )
    if feed == "backup_sets":
        start = col("backup_start_date")
        finish = col("backup_finish_date")
        return (
            when(isnull("database_name"), "no database name")
            .when(start.isNull(), "no start time")
            .when(finish.isNull(), "no finish time")
            .when(finish < start, "finished before it started")
        )
    if feed == "job_history":
        packed_date, zero = col("run_date"), lit(0)
        date_parts = (
            safe_int_divide(packed_date, 10_000),
            safe_int_divide(packed_date, 100) % 100,
            packed_date % 100,
        )
        midnight = try_make_timestamp_ntz(*date_parts, zero, zero, zero)
        return when(
            midnight.isNull() | ~packed_date.between(10**7, 10**8 - 1),
            "run date is no date",
        )
    if feed == "monitor_log":
        return when(coalesce("message", lit("")) == "", "no message")
    return lit(None).cast("string")


def _get_feed_table(spark: SparkSession, folder: str, feed: str) -> HistoryTable:
    key_columns = FEED_KEYS[feed]
    partition_columns = CELL
    partition_schema = PARTITION_SCHEMA
    if feed not in DATE_PARTITION_SOURCE_COLUMNS:
        partition_columns = [SERVER_GROUP]
        partition_schema = f"{SERVER_GROUP} bigint"
    position = (
        time_bucket("second", "captured_at")
        if "captured_at" in key_columns
        else key_columns[-1]
    )
    schema = f"{SCHEMAS[feed]}, {partition_schema}"
    return HistoryTable(
        spark,
        f"{folder}/feeds/{feed}",
        schema,
        key_columns,
        partition_columns,
        position,
    )
