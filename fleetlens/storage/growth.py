"""Database file growth history and forecasts."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    datediff,
    from_csv,
    lit,
    regr_slope,
    struct,
    when,
)

from fleetlens.defaults import AS_OF
from fleetlens.functions.columns import evaluate_once
from fleetlens.functions.numbers import (
    PAGES_PER_MB,
    percent,
    pages_to_mb,
    safe_int_divide,
)
from fleetlens.functions.times import SECONDS_PER_UNIT, timestamp_literal
from fleetlens.operators.slices import with_lag
from fleetlens.session import resolve_output_folder
from fleetlens.sinks.files import CSV_DIALECT
from fleetlens.sinks.rejects import set_aside
from fleetlens.sources.tables import Source, read_feed
from fleetlens.storage.polls import FILE_KEY

# Trace event classes, in order: data file autogrow, log file autogrow, data file autoshrink and
# log file autoshrink.
RESIZE_EVENT_CLASSES = (92, 93, 94, 95)

_TRACE_RECORD_SCHEMA = """
    event_class string, database_name string, logical_name string, microseconds string,
    pages string, misshapen string
"""


def file_growth_view(
    spark: SparkSession, source: Source, view: str = "file_growth"
) -> DataFrame:
    """Create a temporary view of each file's growth between consecutive polls."""
    name_columns = ("database_name", "logical_name", "physical_name")
    polls_df = read_feed(
        spark, source, "file_polls", *name_columns, "size_pages", "used_pages"
    )
    poll_struct = struct("captured_at", *name_columns, "size_pages", "used_pages")
    old_size = col("earlier.size_pages")
    new_size = col("size_pages")
    free_pages = old_size - col("earlier.used_pages")
    growth_df = (
        with_lag(polls_df, FILE_KEY, ["captured_at"], poll_struct, "earlier")
        .filter(col("earlier").isNotNull())
        .select(
            *FILE_KEY,
            col("earlier.captured_at").alias("poll_date"),
            *(f"earlier.{name}" for name in name_columns),
            (old_size / PAGES_PER_MB).alias("previous_mb"),
            (new_size / PAGES_PER_MB).alias("new_mb"),
            ((new_size - old_size) / PAGES_PER_MB).alias("growth_mb"),
            (new_size > old_size).alias("is_growth"),
            datediff("captured_at", "earlier.captured_at").alias("period_days"),
            (free_pages / PAGES_PER_MB).alias("free_mb"),
            percent(free_pages, old_size).alias("free_pct"),
        )
    )
    growth_df.createOrReplaceTempView(view)
    return spark.table(view)


def file_growth_forecast(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF, days_ahead: int = 30
) -> DataFrame:
    """Forecast each data file's used space ``days_ahead`` days out using linear regression."""
    used_mb = col("used_pages") / PAGES_PER_MB
    # Measure days relative to the forecast date so that the intercept is the forecast.
    time_offset = col("captured_at") - timestamp_literal(
        as_of + timedelta(days=days_ahead)
    )
    day_offset = (
        time_offset.cast("decimal(19,6)").cast("double") / SECONDS_PER_UNIT["day"]
    )
    is_constant = F.min("used_pages") == F.max("used_pages")
    slope = when(is_constant, 0.0).otherwise(regr_slope(used_mb, day_offset))
    is_measured_data_file = (col("file_type") == "ROWS") & col("used_pages").isNotNull()
    return (
        read_feed(
            spark, source, "file_polls", "used_pages", where=is_measured_data_file
        )
        .groupBy(*FILE_KEY)
        .agg(
            count("*").alias("polls"),
            slope.alias("mb_per_day"),
            (avg(used_mb) - slope * avg(day_offset)).alias("forecast_mb"),
        )
        .filter(col("polls") >= 2)
    )


def autogrowth_trace_report(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Report autogrow and autoshrink events, which block sessions, from the rollover trace files.

    Records without a timestamp and five correctly typed CSV fields are quarantined in
    ``bad_trace_records``.
    """
    csv_options = {**CSV_DIALECT, "columnNameOfCorruptRecord": "misshapen"}
    parsed_record = evaluate_once(
        record=from_csv("message", _TRACE_RECORD_SCHEMA, csv_options)
    )
    is_valid = (
        coalesce(col("message") != "", lit(False))
        & col("logged_at").isNotNull()
        & col("misshapen").isNull()
        & _is_integer_or_empty("event_class")
        & _is_integer_or_empty("microseconds")
        & _is_integer_or_empty("pages")
    )
    event_class = col("event_class").try_cast("int")
    log_columns = ("server_id", "logged_at", "topic", "message")
    records_df = (
        read_feed(
            spark, source, "monitor_log", *log_columns, where=col("origin") == "trace"
        )
        .select("*", parsed_record)
        .select("line_id", *log_columns, "record.*")
        .filter(~is_valid | event_class.isin(*RESIZE_EVENT_CLASSES))
    )
    quarantine_path = f"{resolve_output_folder(spark, output)}/bad_trace_records"
    return set_aside(
        records_df, ~is_valid, ["line_id", *log_columns], quarantine_path
    ).select(
        "line_id",
        "server_id",
        event_class.alias("event_class"),
        "database_name",
        "logical_name",
        col("logged_at").alias("start_time"),
        safe_int_divide(col("microseconds").try_cast("bigint"), 1000).alias(
            "duration_ms"
        ),
        pages_to_mb(col("pages").try_cast("bigint"), digits=19).alias("change_mb"),
    )


def _is_integer_or_empty(column_name: str) -> Column:
    value = col(column_name)
    return value.isNull() | (
        value.rlike(r"\A[+-]?[0-9]+\z") & value.try_cast("bigint").isNotNull()
    )
