"""Operators for periodic snapshots of cumulative counters.

A snapshot is the set of rows from one source, such as a server, with the same capture time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, when

from fleetlens.operators.joins import broadcast_if_small
from fleetlens.operators.slices import with_lag


def latest_snapshot(
    readings: DataFrame, source_col: str = "server_id", time_col: str = "captured_at"
) -> DataFrame:
    """Return the deduplicated rows of each source's latest snapshot."""
    latest_times = broadcast_if_small(
        readings.groupBy(source_col).agg(F.max(time_col).alias(time_col))
    )
    return readings.join(latest_times, [source_col, time_col], "left_semi").distinct()


def snapshot_periods(
    readings: DataFrame, source_col: str = "server_id", time_col: str = "captured_at"
) -> DataFrame:
    """Return each snapshot after a source's first, with the previous time as ``period_start``."""
    snapshots = readings.select(source_col, time_col).distinct()
    periods = with_lag(snapshots, [source_col], [time_col], time_col, "period_start")
    return periods.dropna(subset="period_start")


def with_previous_snapshot(
    readings: DataFrame,
    periods: DataFrame,
    key_cols: Sequence[str],
    counters: Sequence[str],
    source_col: str = "server_id",
    time_col: str = "captured_at",
) -> DataFrame:
    """Join each reading to the period that ends at its capture time and add ``earlier``.

    ``earlier`` is a struct of the key's counters at the start of the period, or null if the key
    was missing from that snapshot. ``readings`` must already be deduplicated.
    """
    is_consecutive = col("earlier")[time_col] == col("period_start")
    return (
        with_lag(
            readings,
            [source_col, *key_cols],
            [time_col],
            struct(time_col, *counters),
            "earlier",
        )
        .join(periods, [source_col, time_col])
        .withColumn("earlier", when(is_consecutive, col("earlier")))
    )


def change(counter: str) -> Column:
    """Return a counter's delta from its value in ``earlier``, treating a missing value as zero."""
    return col(counter) - coalesce(f"earlier.{counter}", lit(0))


def reset_aware_deltas(counters: Sequence[str]) -> dict[str, Column]:
    """Return each counter's delta. If any counter decreased, treat all of them as reset to zero."""
    was_reset = least(lit(0), *map(change, counters)) < 0
    return {
        name: when(was_reset, col(name)).otherwise(change(name)) for name in counters
    }
