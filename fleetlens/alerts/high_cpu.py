"""Alert reports for servers with high CPU usage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_number

from fleetlens.catalog.indexes import rank_missing_indexes
from fleetlens.defaults import HIGH_CPU_PCT
from fleetlens.functions.text import concat_text, qualified_name
from fleetlens.logs.findings import cpu_readings
from fleetlens.plans.costs import compute_cost_shares
from fleetlens.session import materialize, resolve_output_folder
from fleetlens.sinks.pages import Section, write_pages
from fleetlens.sinks.tables import AppendTable
from fleetlens.sources.tables import Source, read_table


def high_cpu_alert_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    above_pct: float = HIGH_CPU_PCT,
    top: int = 20,
) -> DataFrame:
    """Write an HTML report for each high-CPU server and queue a notification with its path.

    Each report in ``cpu_reports`` lists the server's most expensive statements, which are also
    returned, and its missing indexes. Notifications in ``cpu_outbox`` are keyed by server and
    latest high reading time, so reruns add no duplicates but a new spike adds a row.
    """
    output_dir = resolve_output_folder(spark, output)
    notifications_df = materialize(
        cpu_readings(read_table(spark, source, "monitor_log"))
        .filter(col("cpu_pct") > above_pct)
        .groupBy("server_id")
        .agg(
            F.max("logged_at").alias("last_high_at"),
            F.max("cpu_pct").alias("peak_cpu_pct"),
        )
        .withColumns(
            {
                "title": concat_text("High CPU on server ", col("server_id")),
                "file_name": _file_name(),
                "report_path": concat_text(f"{output_dir}/cpu_reports/", _file_name()),
            }
        )
    )

    def read_for_alerted_servers(table_name: str) -> DataFrame:
        return read_table(spark, source, table_name).join(
            notifications_df, "server_id", "left_semi"
        )

    top_statements_df = materialize(
        compute_cost_shares(read_for_alerted_servers("cached_plans"), top)
    )
    missing_indexes_df = rank_missing_indexes(
        read_for_alerted_servers("catalog_objects")
    )
    sections = [
        _build_statement_section(top_statements_df),
        _build_index_section(missing_indexes_df),
    ]
    write_pages(notifications_df, sections, f"{output_dir}/cpu_reports")
    dedup_key = ["server_id", "last_high_at"]
    AppendTable(
        spark, f"{output_dir}/cpu_outbox", notifications_df.schema, key=dedup_key
    ).insert_missing(notifications_df)
    return top_statements_df


def _file_name() -> Column:
    return concat_text("server_", col("server_id"), ".html").alias("file_name")


def _build_statement_section(statements_df: DataFrame) -> Section:
    columns_by_header = {
        "Rank": "cpu_rank",
        "Statement": "statement_text",
        "Database id": "database_id",
        "Plan handle": "plan_handle",
        "Offset": "start_offset",
        "CPU time": "total_worker_time",
        "Executions": "execution_count",
        "Plan version": "plan_version",
        "CPU %": "worker_time_pct",
        "Elapsed %": "elapsed_time_pct",
        "CLR %": "clr_time_pct",
        "Logical reads %": "logical_reads_pct",
        "Physical reads %": "physical_reads_pct",
        "Logical writes %": "logical_writes_pct",
    }
    return Section(
        "Costliest statements",
        statements_df.select("*", _file_name()),
        "cpu_rank",
        columns_by_header,
    )


def _build_index_section(indexes_df: DataFrame) -> Section:
    columns_by_header = {
        "Rank": "index_rank",
        "Improvement": format_number("improvement", 2),
        "Database id": "database_id",
        "Table": qualified_name(),
        "Key columns": "key_columns",
        "Included columns": "included_columns",
    }
    return Section(
        "Missing indexes",
        indexes_df.select("*", _file_name()),
        "index_rank",
        columns_by_header,
    )
