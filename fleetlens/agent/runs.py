"""Job history. Dates, times and durations are encoded as yyyymmdd and hhmmss integers."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lower, max_by, struct

from fleetlens.defaults import AS_OF
from fleetlens.functions.columns import map_code_to_label
from fleetlens.functions.times import (
    format_duration_dhms,
    timestamp_literal,
    shift_time,
    format_with_style,
    unpack_datetime,
    unpack_seconds,
)
from fleetlens.sources.inventory import read_inventory_list
from fleetlens.sources.tables import Source, read_feed, read_table

JOB_KEY = ["server_id", "job_id"]

# Step id and name of the history row that summarizes an entire job run.
OUTCOME_STEP_ID = 0
OUTCOME_STEP_NAME = "(Job outcome)"

# Run status labels (failed, succeeded, retry, cancelled) used in the morning check report.
FAILED = 0
STATUS_LABELS = {FAILED: "Falha", 1: "Sucesso", 2: "Tentar Novamente", 3: "Cancelado"}

_RUN_COLUMNS = ("run_status", "run_date", "run_time", "run_duration")


def job_runs(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF, days: int = 7
) -> DataFrame:
    """Return runs started in the last ``days`` days, with start and end times to spot overlaps."""
    start_time = started_at()
    duration_seconds = unpack_seconds("run_duration")
    run_filter = (
        (col("step_name") == OUTCOME_STEP_NAME)
        & ran_since(as_of, days)
        & start_time.between(
            timestamp_literal(as_of - timedelta(days=days)), timestamp_literal(as_of)
        )
    )
    return (
        read_feed(
            spark, source, "job_history", "job_id", *_RUN_COLUMNS, where=run_filter
        )
        .join(read_inventory_list(spark, source, "jobs", "job_id", "job_name"), JOB_KEY)
        .select(
            "server_id",
            "instance_id",
            "job_name",
            "run_status",
            start_time.alias("start_time"),
            shift_time(start_time, duration_seconds).alias("end_time"),
            duration_seconds.alias("duration_seconds"),
            format_duration_dhms(duration_seconds).alias("duration_text"),
        )
    )


def morning_job_check(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest status of each enabled job that has run since yesterday."""
    latest_runs_df = (
        read_table(spark, source, "job_history")
        .groupBy(*JOB_KEY)
        .agg(max_by(struct(*_RUN_COLUMNS, "message"), "instance_id").alias("latest"))
        .select(*JOB_KEY, "latest.*")
        .filter(ran_since(as_of, days=1))
    )
    jobs_df = read_inventory_list(
        spark, source, "jobs", "job_id", "job_name", "enabled"
    ).filter("enabled")
    return jobs_df.join(latest_runs_df, JOB_KEY).select(
        *JOB_KEY,
        "job_name",
        "run_status",
        map_code_to_label("run_status", STATUS_LABELS).alias("status_label"),
        started_at().alias("last_run"),
        unpack_seconds("run_duration").alias("duration_seconds"),
        "message",
    )


def job_step_details(
    spark: SparkSession, source: Source, job_id: str | None = None
) -> DataFrame:
    """Return run counts, failure counts and durations per step, for one job or all jobs."""
    step_filter = col("step_id") != OUTCOME_STEP_ID
    if job_id is not None:
        step_filter &= lower("job_id") == job_id.lower()
    duration_seconds = unpack_seconds("run_duration")
    step_cols = ("step_id", "step_name")
    step_stats_df = (
        read_feed(
            spark,
            source,
            "job_history",
            "job_id",
            *step_cols,
            *_RUN_COLUMNS,
            where=step_filter,
        )
        .groupBy(*JOB_KEY, *step_cols)
        .agg(
            count("*").alias("runs"),
            count_if(col("run_status") == FAILED).alias("failures"),
            avg(duration_seconds).alias("avg_seconds"),
            F.max(duration_seconds).alias("max_seconds"),
            F.max(started_at()).alias("last_run"),
        )
    )
    return read_inventory_list(spark, source, "jobs", "job_id", "job_name").join(
        step_stats_df, JOB_KEY
    )


def started_at() -> Column:
    """Return the start timestamp of the run or step in a history row."""
    return unpack_datetime("run_date", "run_time")


def ran_since(as_of: datetime, days: int) -> Column:
    """Match history rows dated on or after the calendar day ``days`` days before ``as_of``."""
    return col("run_date") >= format_with_style(
        timestamp_literal(as_of - timedelta(days=days)), 112
    ).cast("int")
