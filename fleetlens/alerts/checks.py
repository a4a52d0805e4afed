"""Evaluate check readings against thresholds such as ``>60`` or ``<= 0.5``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when

from fleetlens.alerts import CHECK_KEY
from fleetlens.functions.text import (
    PLAIN_NUMBER_PATTERN,
    regexp_extract_or_null,
    plain_number,
)
from fleetlens.sources.inventory import read_inventory_list
from fleetlens.sources.tables import Source, read_table

OK = "OK"
WARNING = "WARNING"
CRITICAL = "CRITICAL"

_THRESHOLD_PATTERN = rf"\A *(<>|<=|>=|<|>|=) *({PLAIN_NUMBER_PATTERN}) *\z"


def check_evaluation(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate all readings of enabled checks; non-numeric readings get a null status."""
    return (
        evaluate_readings(
            read_table(spark, source, "monitor_log"), source, "check_name"
        )
        .select("line_id", *CHECK_KEY, "check_name", "logged_at", "reading", "status")
        .distinct()
    )


def evaluate_readings(
    log_df: DataFrame, source: Source, *check_fields: str
) -> DataFrame:
    """Return the log rows of enabled checks, with ``reading`` and ``status`` columns."""
    threshold_cols = ("threshold_critical", "threshold_warning")
    fields = ("check_id", "enabled", *threshold_cols, *check_fields)
    checks_df = (
        read_inventory_list(log_df.sparkSession, source, "checks", *fields)
        .filter("enabled")
        .withColumns(
            {col_name: _parse_threshold(col_name) for col_name in threshold_cols}
        )
    )
    status = (
        when(_is_threshold_met("threshold_critical"), CRITICAL)
        .when(_is_threshold_met("threshold_warning"), WARNING)
        .when(col("reading").isNotNull(), OK)
    )
    readings_df = log_df.filter(col("origin") == "check").select(
        "line_id",
        "server_id",
        col("ref_no").alias("check_id"),
        "logged_at",
        plain_number("message").alias("reading"),
    )
    return readings_df.join(checks_df, CHECK_KEY).select(
        *readings_df.columns, *check_fields, status.alias("status")
    )


def _parse_threshold(threshold_col: str) -> Column:
    """Parse a threshold into its operator and limit, once per check rather than per reading."""
    return struct(
        regexp_extract_or_null(threshold_col, _THRESHOLD_PATTERN, 1).alias("signs"),
        regexp_extract_or_null(threshold_col, _THRESHOLD_PATTERN, 2)
        .try_cast("double")
        .alias("limit"),
    )


def _is_threshold_met(threshold_col: str) -> Column:
    """Check if the operator contains the comparison result; ``<>`` matches ``<`` or ``>``."""
    reading = col("reading")
    limit = col(f"{threshold_col}.limit")
    comparison = (
        when(reading < limit, "<")
        .when(reading == limit, "=")
        .when(reading > limit, ">")
    )
    return col(f"{threshold_col}.signs").contains(comparison)
