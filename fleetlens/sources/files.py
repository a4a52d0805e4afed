"""Readers that load raw files copied from servers into the feed schemas.

Files are stored in one ``server_id=<n>`` folder per server. Pass a result to any report through a
source mapping, such as ``{"monitor_log": read_error_logs(spark, folder)}``, or write it to a table
with the jobs in :mod:`fleetlens.ingest`. Large files are split across multiple tasks.

Raw files have no record ids, so ids are hashed from each record's content and position in its file.
No text is silently dropped: it is parsed, reported as unreadable, or fails the job.
"""

import codecs
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    is_valid_utf8,
    isnull,
    lit,
    make_valid_utf8,
    nullif,
    raise_error,
    regexp_extract,
    regexp_replace,
    sequence,
    try_url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from fleetlens.functions.columns import evaluate_once
from fleetlens.functions.text import (
    regexp_extract_or_null,
    path_basename,
    contains_ignore_case,
    concat_text,
)
from fleetlens.session import register_pickle_by_value
from fleetlens.sources.entries import EntryReadResult, EntryLayout, read_entries
from fleetlens.sources.event_files import DOCUMENT_FORMAT, read_event_fragments
from fleetlens.sources.schemas import SCHEMAS

register_pickle_by_value(__name__)

UNREADABLE_FILE = "unreadable_file"
MISSING_SERVER_ID_ERROR = "The path has no folder server_id=<number>"
NOT_UTF8_ERROR = "The file does not begin with UTF-8 text"


class LogFormat(NamedTuple):
    """Log file format. ``prefix`` captures the timestamp and process that precede each message.

    ``is_native`` marks files as written by the server: UTF-16 or UTF-8, with Windows line endings.
    """

    origin: str
    prefix: str
    opening: bytes
    is_native: bool = False


_TIMESTAMP_PATTERN = (
    r"\d{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01]) (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
)
_LOG_PREFIX = rf"({_TIMESTAMP_PATTERN}\.\d{{3}}) (\S+) "
_TRACE_PREFIX = rf"({_TIMESTAMP_PATTERN}\.\d{{3}})(),"
# In UTF-16 of either byte order, a zero byte follows a line feed and each ASCII character after it.
_UTF16_DATE_PATTERN = rb"(?:\0\d){4}(?:\0-\0\d\0\d){2}\0 "

ERROR_LOG = LogFormat("errorlog", _LOG_PREFIX, _LOG_PREFIX.encode())
TRACE = LogFormat("trace", _TRACE_PREFIX, _TRACE_PREFIX.encode())
NATIVE_ERROR_LOG = LogFormat(
    "errorlog",
    rf"({_TIMESTAMP_PATTERN}\.\d+) (\S*) *",
    rb"%s\.\d+ |%s" % (_TIMESTAMP_PATTERN.encode(), _UTF16_DATE_PATTERN),
    True,
)
NATIVE_TRACE = LogFormat("trace", "([^,]*)(),?", rb"[^\0\n]*(?:\n|\Z)|\0[ -~]\0", True)


def read_event_exports(
    spark: SparkSession, folder: str, names: str = "*.xml"
) -> DataFrame:
    """Read UTF-8 XML exports of event files as ``event_records``, one row per ``<event>``.

    A truncated event reaches the reports as an unreadable record and does not affect adjacent
    events. Identical events within a file get distinct ids, while events repeated across
    overlapping exports share an id and are counted once.
    """
    fragments = read_event_fragments(
        spark, str(folder), DOCUMENT_FORMAT, names
    ).or_fail()
    encoding_error = raise_error(
        concat_text(col("path"), " is UTF-16; export it as UTF-8.")
    )
    payload = when(col("text").contains("\0".join("<event")), encoding_error).otherwise(
        col("text")
    )
    collected_at = regexp_extract_or_null(
        "payload", r'\A[^>]*\stimestamp="([^"]*)'
    ).try_cast("timestamp_ntz")
    return (
        fragments.groupBy("path", payload.alias("payload"))
        .count()
        .withColumn("occurrence", explode(sequence(lit(1), "count")))
        .select(
            xxhash64(server_id_from_path(), "payload", "occurrence").alias("record_id"),
            server_id_from_path(),
            collected_at.alias("collected_at"),
            lit("event_file").alias("target_name"),
            regexp_extract("payload", r'\A[^>]*?\sname="([^"]*)', 1).alias(
                "record_name"
            ),
            lit(None).cast("bigint").alias("ms_ticks"),
            "payload",
        )
    )


def read_error_logs(
    spark: SparkSession, folder: str, skip_unreadable: bool = False
) -> DataFrame:
    """Read ``ERRORLOG``, ``ERRORLOG.1``, etc. as ``monitor_log`` rows with origin ``errorlog``.

    An entry is a line with a timestamp, process and message, plus any continuation lines without a
    timestamp. Files are UTF-16 or UTF-8 and may be compressed. With ``skip_unreadable``, a corrupt
    or missing file produces a row with origin ``unreadable_file`` instead of raising an error.
    """
    return _to_monitor_log(
        read_log(spark, str(folder), NATIVE_ERROR_LOG, "ERRORLOG*"), skip_unreadable
    )


def read_trace_exports(
    spark: SparkSession,
    folder: str,
    names: str = "log*.csv",
    skip_unreadable: bool = False,
) -> DataFrame:
    """Read CSV exports of all trace rollover files as ``monitor_log`` rows with origin ``trace``.

    Each line holds the event's start time, followed by the five fields of a trace record. Files are
    handled as in :func:`read_error_logs`.
    """
    return _to_monitor_log(
        read_log(spark, str(folder), NATIVE_TRACE, names), skip_unreadable
    )


def read_log(
    spark: SparkSession,
    pattern: str,
    log_format: LogFormat,
    names: str = "*",
    search: str | None = None,
) -> EntryReadResult:
    """Read log entries with the ``monitor_log`` columns plus ``file_label`` and ``file_offset``.

    The label is the archive number for an error log and the file name for a trace. A path segment
    ``file_label=<percent-encoded text>`` takes precedence. If an entry's timestamp cannot be parsed,
    it is null and the whole entry becomes the message. ``search`` keeps only messages containing
    that text, ignoring case; nearly all others are filtered out in the task that reads them.
    """

    def may_match(entry: Column) -> Column:
        text = entry.cast("string")
        # Prefilter on the first line only: native line endings could break a multiline match.
        return contains_ignore_case(
            text, (search or "").partition("\n")[0]
        ) | text.contains("\0")

    layout = EntryLayout(log_format.opening)
    entry_filter = may_match if search else Column.isNotNull
    entries, unreadable = read_entries(spark, pattern, layout, names, entry_filter)
    rejection_reason = _rejection_reason(log_format)
    unreadable |= dict(
        entries.select("path", rejection_reason.alias("error"))
        .dropna()
        .distinct()
        .collect()
    )
    if log_format.is_native:
        text = arrow_udf(_decode_native_entries, "string")("entry", "offset")
    else:
        text = regexp_replace(make_valid_utf8(col("entry").cast("string")), r"\n\z", "")
    prefix = rf"\A{log_format.prefix}"
    logged_at = regexp_extract_or_null("text", prefix).try_cast("timestamp_ntz")
    message = when(isnull("logged_at"), col("text"))
    message = nullif(message.otherwise(regexp_replace("text", prefix, "")), lit(""))

    label = col("file_label")
    default_label = path_basename("path")
    if log_format.origin == ERROR_LOG.origin:
        default_label = coalesce(
            regexp_extract_or_null(default_label, r"\.([0-9]+)(?:\.\p{Alpha}\w*)?\z"),
            lit("0"),
        )
        topic = nullif(regexp_extract_or_null("text", prefix, 2), lit("-"))
        ref_no = label.try_cast("bigint")
    else:
        topic, ref_no = label, lit(None).cast("bigint")
    rows = (
        entries.filter(rejection_reason.isNull())
        .select(
            server_id_from_path(),
            lit(log_format.origin).alias("origin"),
            coalesce(
                try_url_decode(path_partition_value("file_label")), default_label
            ).alias("file_label"),
            col("offset").alias("file_offset"),
            evaluate_once(text=text),
        )
        .filter(col("text") != "")
        .withColumn("logged_at", logged_at)
        .select(
            xxhash64("server_id", "origin", label, "file_offset", "text").alias(
                "line_id"
            ),
            "server_id",
            "logged_at",
            "origin",
            topic.alias("topic"),
            ref_no.alias("ref_no"),
            message.alias("message"),
            label,
            "file_offset",
        )
    )
    return EntryReadResult(
        rows.filter(contains_ignore_case("message", search)) if search else rows,
        unreadable,
    )


def path_partition_value(name: str) -> Column:
    """Extract the value of the last ``<name>=<value>`` segment of ``path``, or null if absent."""
    pattern = f"(?s).*/{name}=([^/]*)"
    return when(col("path").contains(f"/{name}="), regexp_extract("path", pattern, 1))


def server_id_from_path() -> Column:
    return path_partition_value("server_id").try_cast("bigint").alias("server_id")


def unreadable_files_df(spark: SparkSession, errors: dict[str, str]) -> DataFrame:
    """Build a DataFrame with the ``path`` and ``error`` of each file that a reader skipped."""
    schema = pa.schema({"path": pa.string(), "error": pa.string()})
    return spark.createDataFrame(
        pa.table([list(errors), list(errors.values())], schema=schema)
    )


def _rejection_reason(log_format: LogFormat) -> Column:
    """Return the reason an entry is rejected, or null if it is usable.

    A file in an unexpected encoding is read as a single preamble entry that is not valid text.
    """
    reason = when(server_id_from_path().isNull(), MISSING_SERVER_ID_ERROR)
    text = col("entry").cast("string")
    if log_format.is_native:
        return reason
    is_preamble = (col("offset") == 0) & ~text.rlike(rf"\A{log_format.prefix}")
    return reason.when(
        is_preamble & (text.contains("\0") | ~is_valid_utf8(text)), NOT_UTF8_ERROR
    )


def _to_monitor_log(entries: EntryReadResult, skip_unreadable: bool) -> DataFrame:
    error_rows = unreadable_files_df(
        entries.rows.sparkSession, entries.unreadable
    ).select(
        xxhash64("path").alias("line_id"),
        server_id_from_path(),
        lit(UNREADABLE_FILE).alias("origin"),
        path_basename("path").alias("topic"),
        col("error").alias("message"),
    )
    rows = entries.rows if skip_unreadable else entries.or_fail()
    log_rows = rows.select(StructType.fromDDL(SCHEMAS["monitor_log"]).names)
    return log_rows.unionByName(error_rows, allowMissingColumns=True)


def _decode_native_entries(entries: pa.Array, offsets: pa.Array) -> pa.Array:
    return pa.array(
        map(_decode_native_entry, entries.to_pylist(), offsets.to_pylist()), pa.string()
    )


def _decode_native_entry(entry: bytes, offset: int) -> str:
    """Detect an entry's encoding, decode it and normalize its line endings.

    UTF-16LE text is split between the two bytes of a line feed, so entries after the first have
    odd offsets.
    """
    if entry.startswith(b"\0") and offset % 2:
        entry, encoding = entry[1:], "utf-16-le"
    elif entry.startswith((b"\0", codecs.BOM_UTF16_BE)):
        encoding = "utf-16-be"
    elif entry.startswith(codecs.BOM_UTF16_LE) or entry[1:2] == b"\0":
        encoding = "utf-16-le"
    else:
        encoding = "utf-8"
    if encoding == "utf-16-le":
        entry += bytes(len(entry) % 2)
    text = entry.decode(encoding, "replace").removeprefix("\ufeff")
    return text.replace("\r\n", "\n").rstrip("\n")
