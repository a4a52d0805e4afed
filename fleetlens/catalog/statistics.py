"""Optimizer statistics and the underlying value distributions."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    datediff,
    lit,
    lower,
    when,
)

from fleetlens.catalog import OBJECT_KEY
from fleetlens.defaults import AS_OF
from fleetlens.functions.columns import evaluate_once, lookup_field, unnest
from fleetlens.functions.numbers import rounded_percent, safe_int_divide
from fleetlens.functions.text import regexp_extract_or_null
from fleetlens.functions.times import timestamp_literal
from fleetlens.operators.distributions import (
    hash_bucket_occupancy,
    equi_depth_histogram,
)
from fleetlens.sources.tables import Source, read_table

# The server auto-updates a statistic after this many modifications, plus 20% of the row count if
# the table has at least this many rows.
AUTO_UPDATE_MIN_CHANGES = 500

# A hash index is too full below this percentage of empty buckets, and slow above this average
# chain length.
MIN_EMPTY_BUCKET_PCT = 10
MAX_AVG_CHAIN_LENGTH = 10

_STATISTIC_FIELDS = ("stats_id", "stats_name", "column_id", "last_updated", "row_count")


def stale_statistics(
    spark: SparkSession, source: Source, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each statistic's age and whether its table has changed enough to make it stale."""
    row_count = col("row_count")
    change_count = col("modification_counter")
    modified_pct = when(change_count == 0, 0).otherwise(
        rounded_percent(change_count, row_count, 1, digits=24)
    )
    index_name = lookup_field("index_defs", "index_id", "stats_id", "index_name")
    return load_application_statistics(spark, source).select(
        *OBJECT_KEY,
        "stats_id",
        "object_name",
        "stats_name",
        _lookup_column_name().alias("column_name"),
        coalesce(index_name, lit("System Or User Statistic")).alias("index_name"),
        datediff(timestamp_literal(as_of), "last_updated").alias("days_since_update"),
        row_count,
        change_count,
        modified_pct.alias("modified_pct"),
        "update_threshold",
        "is_stale",
    )


def load_application_statistics(spark: SparkSession, source: Source) -> DataFrame:
    """Load non-system statistics with their object's columns, ``update_threshold`` and ``is_stale``."""
    row_count = col("row_count")
    change_count = col("modification_counter")
    extra_changes = when(
        row_count >= AUTO_UPDATE_MIN_CHANGES, safe_int_divide(row_count, 5)
    ).otherwise(0)
    threshold = AUTO_UPDATE_MIN_CHANGES + extra_changes
    return (
        read_table(spark, source, "catalog_objects")
        .filter(~col("is_ms_shipped"))
        .select("*", unnest("stat_defs", *_STATISTIC_FIELDS, "modification_counter"))
        .withColumns(
            {"update_threshold": threshold, "is_stale": change_count >= threshold}
        )
    )


def histogram_range_rows(
    spark: SparkSession,
    source: Source,
    column: str = "OrderDate",
    first: date = date(2023, 1, 1),
    last: date = date(2023, 6, 6),
) -> DataFrame:
    """Estimate the row count between two dates from a date column's stored histograms.

    This is the optimizer's cardinality estimate, for comparison with the actual row count.
    """

    def is_in_range(step: Column) -> Column:
        high_key = regexp_extract_or_null(
            step["range_high_key"], r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})\z"
        )
        return high_key.try_cast("date").between(first, last)

    def add_step_rows(acc: Column, step: Column) -> Column:
        return acc + (step["range_rows"] + step["equal_rows"])

    return (
        read_table(spark, source, "catalog_objects")
        .select("*", unnest("stat_defs", *_STATISTIC_FIELDS, "histogram_steps"))
        .filter(lower(_lookup_column_name()) == column.lower())
        .select("*", evaluate_once(matches=F.filter("histogram_steps", is_in_range)))
        .filter(array_size("matches") > 0)
        .select(
            *OBJECT_KEY,
            "stats_id",
            "stats_name",
            "row_count",
            "last_updated",
            array_size("histogram_steps").alias("step_count"),
            array_size("matches").alias("matching_steps"),
            aggregate("matches", lit(0.0), add_step_rows).alias("estimated_rows"),
        )
    )


def column_histogram(
    spark: SparkSession,
    source: Source,
    table: str = "orders",
    column: str = "o_orderdate",
    steps: int = 100,
) -> DataFrame:
    """Build an approximately equi-depth statistics histogram from a column's data."""
    return equi_depth_histogram(read_table(spark, source, table), column, steps)


def hash_bucket_health(
    spark: SparkSession,
    source: Source,
    table: str = "query_store_stats",
    key: str = "query_hash",
    bucket_counts: Sequence[int] = (64, 1024, 16384, 262144),
) -> DataFrame:
    """Evaluate candidate bucket counts for a hash index on a key before building the index.

    Long chains combined with many empty buckets indicate duplicate keys, which changing the
    bucket count cannot fix.
    """
    empty_pct = col("empty_pct")
    has_duplicates = (empty_pct > MIN_EMPTY_BUCKET_PCT) & (
        col("avg_chain") > MAX_AVG_CHAIN_LENGTH
    )
    verdict = (
        when(empty_pct < MIN_EMPTY_BUCKET_PCT, "too few buckets")
        .when(has_duplicates, "too many duplicates")
        .otherwise("ok")
    )
    occupancy = hash_bucket_occupancy(
        read_table(spark, source, table), key, bucket_counts
    )
    return occupancy.withColumn("verdict", verdict)


def _lookup_column_name() -> Column:
    return lookup_field("column_defs", "column_id", "column_id", "column_name")
