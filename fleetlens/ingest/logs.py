"""Ingestion of raw error log archives and rollover trace files for the log reports."""

from collections.abc import Sequence
from functools import reduce
from posixpath import join

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fleetlens.session import resolve_output_folder, run_concurrently
from fleetlens.sinks.history import HistoryTable
from fleetlens.sinks.tables import AppendTable
from fleetlens.sources import files
from fleetlens.sources.entries import EntryReadResult, for_many_files
from fleetlens.sources.schemas import SCHEMAS
from fleetlens.streaming.cells import SERVER_GROUP, server_group

_PLAIN_FORMATS = files.ERROR_LOG, files.TRACE
_NATIVE_FORMATS = files.NATIVE_ERROR_LOG, files.NATIVE_TRACE
_LOG_TABLE_SCHEMA = f"{SCHEMAS['monitor_log']}, file_label string, file_offset bigint, {SERVER_GROUP} bigint"


def get_log_table(spark: SparkSession, output: str) -> HistoryTable:
    """Return the log entry table. Reports use ``{"monitor_log": get_log_table(...).read()}``."""
    key_columns = ["server_id", "line_id"]
    partition_columns = ["origin", SERVER_GROUP]
    return HistoryTable(
        spark,
        f"{output}/monitor_log",
        _LOG_TABLE_SCHEMA,
        key_columns,
        partition_columns,
        "server_id",
    )


def raw_log_ingest(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    error_logs: Sequence[str] = ("*/ERRORLOG*",),
    traces: Sequence[str] = ("*/log*.csv*",),
    search: str | None = None,
    native: bool = False,
) -> DataFrame:
    """Load error logs and traces, keeping each multiline message as a single entry.

    Glob patterns are absolute or relative to the ``source`` folder. Paths must include the server
    (``server_id=7``). By default, files are UTF-8 with millisecond timestamps and are read verbatim.
    Set ``native`` for files as the server writes them, including UTF-16 and padded process names.
    ``search`` keeps only entries whose message contains the given substring, ignoring case.

    Unreadable files and patterns with no matches are recorded in ``unreadable_files``.
    """
    if not error_logs and not traces:
        raise ValueError("Give at least one pattern of error logs or traces.")
    formats = _NATIVE_FORMATS if native else _PLAIN_FORMATS

    def read_entries(read_spec: tuple[str, files.LogFormat]) -> EntryReadResult:
        pattern, log_format = read_spec
        path = pattern if ":/" in pattern else join(str(source), pattern)
        return files.read_log(spark, path, log_format, search=search)

    read_specs = [
        (pattern, log_format)
        for patterns, log_format in zip((error_logs, traces), formats)
        for pattern in patterns
    ]
    # The readers share a session, so its config must stay in effect until all of them finish.
    with for_many_files(spark):
        results = run_concurrently(spark, read_entries, read_specs)
    entries_df = reduce(DataFrame.union, (result.rows for result in results)).select(
        "*", server_group()
    )
    may_overlap = len(error_logs) > 1 or len(traces) > 1
    folder = resolve_output_folder(spark, output)
    table = get_log_table(spark, folder)
    table.insert_missing(entries_df.distinct() if may_overlap else entries_df)

    read_errors = {
        path: error for result in results for path, error in result.unreadable.items()
    }
    errors_df = files.unreadable_files_df(spark, read_errors)
    error_table = AppendTable(
        spark, f"{folder}/unreadable_files", errors_df.schema, errors_df.columns
    )
    error_table.insert_missing(errors_df)
    process = when(col("origin") == files.ERROR_LOG.origin, col("topic")).alias(
        "process"
    )
    return table.read().select(
        "server_id",
        "origin",
        "file_label",
        "file_offset",
        "logged_at",
        process,
        "message",
    )
