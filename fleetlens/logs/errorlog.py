"""Reports on server error logs. Archive 0 is the current log; higher numbers are older."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, regexp_extract, when

from fleetlens.functions.text import contains_ignore_case
from fleetlens.operators.ranking import top_n_per_group
from fleetlens.sinks.run_log import FAILED, RunLog, utc_now
from fleetlens.sources.tables import (
    Source,
    resolve_table,
    read_table,
    find_skipped_files,
)

# Matches a recovery progress line, capturing database name, percent complete and seconds remaining.
RECOVERY_LINE_PATTERN = (
    r"\ARecovery of database '([^']*)' \([0-9]{1,9}\) is ([0-9]{1,9})% complete "
    r"\(approximately ([0-9]{1,9}) seconds remain\)"
)


def cluster_node_history(
    spark: SparkSession, source: Source, archives: int = 5, output: str | None = None
) -> DataFrame:
    """Return the cluster node names in each server's latest logs; a change indicates a failover.

    Because logs rotate, missing or corrupt files are skipped. Spark logs a warning for each, and if
    ``output`` is set, each is also recorded with its error in the ``run_log`` under that path.
    """
    log = read_table(
        spark, source, "monitor_log", ignoreMissingFiles=True, ignoreCorruptFiles=True
    )
    if output is not None and isinstance(resolve_table(source, "monitor_log"), str):
        run_log = RunLog(spark, f"{output}/run_log")
        started_at = utc_now()
        for path, error in find_skipped_files(log).items():
            run_log.note(
                "monitor_log", FAILED, started_at, path=path, error_message=error
            )
    node_pattern = r"\A[^']*'([^']*)'"
    node_name = when(
        col("message").rlike(node_pattern), regexp_extract("message", node_pattern, 1)
    )
    return (
        _filter_errorlog_lines(log, archives)
        .filter(contains_ignore_case("message", "NETBIOS"))
        .select(
            "line_id",
            "server_id",
            col("ref_no").alias("archive_no"),
            "logged_at",
            node_name.alias("node_name"),
            "message",
        )
        .distinct()
    )


def recovery_progress(spark: SparkSession, source: Source, lines: int = 5) -> DataFrame:
    """Return the latest progress lines for each recovering database, with the time remaining."""

    def extract_group(group: int) -> Column:
        return regexp_extract("message", RECOVERY_LINE_PATTERN, group)

    database_keys = ["server_id", "database_name"]
    progress = (
        _filter_errorlog_lines(read_table(spark, source, "monitor_log"), archives=1)
        .filter(col("message").rlike(RECOVERY_LINE_PATTERN))
        .select(
            "server_id",
            extract_group(1).alias("database_name"),
            "line_id",
            "logged_at",
            extract_group(2).cast("int").alias("percent_complete"),
            (extract_group(3).cast("int") / 60).alias("minutes_remaining"),
        )
        .distinct()
    )
    newest_first = [desc("logged_at"), desc("line_id")]
    return top_n_per_group(
        progress, database_keys, newest_first, lines, "line_rank"
    ).select(*database_keys, "line_rank", *progress.drop(*database_keys).columns)


def _filter_errorlog_lines(log: DataFrame, archives: int) -> DataFrame:
    return log.filter(
        (col("origin") == "errorlog") & col("ref_no").between(0, archives - 1)
    )
