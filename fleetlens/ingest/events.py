"""Ingestion of raw XML event files into the table used by the event reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    from_xml,
    greatest,
    isnull,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    struct,
    substring_index,
    when,
    xxhash64,
)

from fleetlens.functions.columns import evaluate_once
from fleetlens.functions.text import regexp_extract_or_null, concat_text
from fleetlens.functions.times import parse_utc_time
from fleetlens.session import resolve_output_folder
from fleetlens.sinks.history import HistoryTable
from fleetlens.sinks.tables import AppendTable
from fleetlens.sources.event_files import (
    DOCUMENT_FORMAT,
    LINES_FORMAT,
    read_event_fragments,
)
from fleetlens.sources.files import (
    MISSING_SERVER_ID_ERROR,
    path_partition_value,
    server_id_from_path,
    unreadable_files_df,
)
from fleetlens.sources.schemas import SCHEMAS
from fleetlens.streaming.cells import CELL, PARTITION_SCHEMA, server_day_partition

MALFORMED_EVENT_REASON = "Not a well-formed event"

_ATTRIBUTES = ("name", "package", "timestamp")
_EVENT_TABLE_SCHEMA = f"""
    {SCHEMAS["event_records"]}, file_date date, event_package string, event_time timestamp_ntz,
    {PARTITION_SCHEMA}
"""
_CHUNK_SCHEMA = (
    "path string, offset bigint, byte_count bigint, error string, text string"
)


def get_event_table(spark: SparkSession, output: str) -> HistoryTable:
    """Return the event table. Reports use ``{"event_records": get_event_table(...).read()}``."""
    key_columns = ["server_id", "record_id"]
    return HistoryTable(
        spark,
        f"{output}/event_records",
        _EVENT_TABLE_SCHEMA,
        key_columns,
        CELL,
        "server_id",
    )


def event_file_ingest(
    spark: SparkSession, source: str, output: str | None = None, documents: bool = False
) -> DataFrame:
    """Load every well-formed event from the XML files that match a glob pattern.

    Paths must include the server (``server_id=7``) and may include a date (``file_date=2024-03-10``).
    Events start and end on line boundaries, unless the files are exported ``documents``. Each is
    stored unchanged and identified by its file and offset, so identical events are all retained
    and reloading an appended file inserts only its new events.

    Invalid fragments and unreadable files are quarantined in ``unreadable_pieces``.
    """
    folder = resolve_output_folder(spark, output)
    file_format = DOCUMENT_FORMAT if documents else LINES_FORMAT
    fragments_df, read_errors = read_event_fragments(spark, str(source), file_format)
    error = when(~col("is_sound"), MALFORMED_EVENT_REASON).when(
        isnull("server_id"), MISSING_SERVER_ID_ERROR
    )
    validated_df = fragments_df.select("*", server_id_from_path()).withColumn(
        "error", error
    )

    table = get_event_table(spark, folder)
    table.insert_missing(_to_event_records(validated_df.filter(isnull("error"))))
    file_errors_df = unreadable_files_df(spark, read_errors).withColumn(
        "offset", lit(0)
    )
    rejected_df = validated_df.dropna(subset="error").unionByName(
        file_errors_df, allowMissingColumns=True
    )
    byte_count = (
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("byte_count")
    )
    key_columns = ["path", "offset", "byte_count", "error"]
    quarantine_table = AppendTable(
        spark, f"{folder}/unreadable_pieces", _CHUNK_SCHEMA, key_columns
    )
    quarantine_table.insert_missing(
        rejected_df.select("path", "offset", byte_count, "error", "text")
    )
    return table.read().select(
        "server_id",
        "file_date",
        nullif("record_name", lit("")).alias("event_name"),
        "event_package",
        "event_time",
        col("payload").alias("event_xml"),
    )


def _to_event_records(events_df: DataFrame) -> DataFrame:
    file_date = regexp_extract_or_null(
        path_partition_value("file_date"), r"\A(\d{4}-\d\d-\d\d)"
    ).try_cast("date")
    name, package, timestamp = (
        nullif(f"tag._{attribute}", lit("")) for attribute in _ATTRIBUTES
    )
    return (
        events_df.select(
            "*",
            file_date.alias("file_date"),
            evaluate_once(tag=_parse_start_tag("text")),
        )
        .withColumn("event_time", parse_utc_time(timestamp))
        .select(
            xxhash64("path", "offset", "text").alias("record_id"),
            "server_id",
            greatest(file_date.cast("timestamp_ntz"), "event_time").alias(
                "collected_at"
            ),
            lit("event_file").alias("target_name"),
            coalesce(name, lit("")).alias("record_name"),
            lit(None).cast("bigint").alias("ms_ticks"),
            col("text").alias("payload"),
            "file_date",
            package.alias("event_package"),
            "event_time",
            *server_day_partition("file_date"),
        )
    )


def _parse_start_tag(xml_column: str) -> Column:
    """Extract a well-formed event's attributes by regex, using ``from_xml`` for nonstandard tags."""
    fast_path_pattern = r"\A<event" + "".join(
        f' {name}="([\\w:.+-]*)"' for name in _ATTRIBUTES
    )
    prefix = substring_index(xml_column, ">", 1)
    attribute_values = (
        regexp_extract(prefix, fast_path_pattern, group).alias(f"_{name}")
        for group, name in enumerate(_ATTRIBUTES, start=1)
    )
    start_tag = regexp_extract(xml_column, r"""\A<(?:[^>/"']++|"[^"]*"|'[^']*')*+""", 0)
    schema = ", ".join(f"_{name} string" for name in _ATTRIBUTES)
    parsed = from_xml(
        concat_text(start_tag, "/>"), schema, {"ignoreSurroundingSpaces": "false"}
    )
    return when(prefix.rlike(fast_path_pattern), struct(*attribute_values)).otherwise(
        parsed
    )
