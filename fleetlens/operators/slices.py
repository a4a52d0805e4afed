"""Skew-tolerant window functions for groups that may be too large for one task.

A window sends all rows of a group to one task, and a single server may account for a third of a
table. These operators therefore materialize their input and count the rows per group. Small groups
use a regular window. Large groups are range-partitioned into slices by sort order; each slice is
processed independently and then combined with a single carry value from the preceding slices.

``order_by`` is a list of ascending sort keys that together must be unique within a group.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lag,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from fleetlens.functions.columns import ColumnLike, as_column
from fleetlens.session import materialize, get_shuffle_partition_count

# The target slice size is the larger of MIN_SLICE_ROWS and the total row count / MAX_SLICES. Only
# groups above that size are sliced, so there are also fewer than MAX_SLICES such groups.
MAX_SLICES = 4096
MIN_SLICE_ROWS = 250_000
# Maximum number of slices per shuffle partition; more would only add overhead.
SLICES_PER_TASK = 8

_SLICE_KEY = ["_group", "_slice"]


def descending(number: ColumnLike) -> list[Column]:
    """Return ascending sort keys that put a numeric column in descending order, nulls last."""
    number = as_column(number)
    return [number.isNull(), -number]


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[ColumnLike], name: str
) -> DataFrame:
    """Add a column with the 1-based row number within each group."""

    def apply_sliced(sliced: DataFrame) -> DataFrame:
        running_count = F.sum(count("*")).over(_cross_slice_window())
        with_carry = _join_slice_aggregates(sliced, running_count - F.max("_place"))
        return with_carry.withColumn(name, (col("_place") + col("_carry")).cast("int"))

    return _apply_by_group_size(
        df, group_by, order_by, name, row_number().over, apply_sliced
    )


def with_lag(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnLike],
    value: ColumnLike,
    name: str,
) -> DataFrame:
    """Add a column with ``value`` from the group's previous row, or null for the first row."""

    def apply_sliced(sliced: DataFrame) -> DataFrame:
        with_carry = _join_slice_aggregates(
            sliced, lag(max_by(value, "_place")).over(_cross_slice_window())
        )
        is_first = row_number().over(_within_slice_window()) == 1
        local_lag = lag(value).over(_within_slice_window())
        return with_carry.withColumn(
            name, when(is_first, col("_carry")).otherwise(local_lag)
        )

    return _apply_by_group_size(
        df, group_by, order_by, name, lag(value).over, apply_sliced
    )


def with_preceding_max(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnLike],
    value: ColumnLike,
    name: str,
) -> DataFrame:
    """Add a column with the maximum ``value`` over the group's preceding rows, or null if none."""

    def preceding_max(column: ColumnLike, window: WindowSpec) -> Column:
        return F.max(column).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def apply_sliced(sliced: DataFrame) -> DataFrame:
        with_carry = _join_slice_aggregates(
            sliced, preceding_max(F.max(value), _cross_slice_window())
        )
        return with_carry.withColumn(
            name, greatest("_carry", preceding_max(value, _within_slice_window()))
        )

    return _apply_by_group_size(
        df,
        group_by,
        order_by,
        name,
        lambda window: preceding_max(value, window),
        apply_sliced,
    )


def _apply_by_group_size(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[ColumnLike],
    name: str,
    window_fn: Callable[[WindowSpec], Column],
    apply_sliced: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    materialized = materialize(df).withColumn("_group", struct(*group_by))
    window_expr = window_fn(Window.partitionBy(*group_by).orderBy(*order_by)).alias(
        name
    )
    total_rows = materialized.count()
    slice_size = max(MIN_SLICE_ROWS, math.ceil(total_rows / MAX_SLICES))
    large_group_rows = 0
    if total_rows > slice_size:
        large_groups = materialize(
            materialized.groupBy("_group").count().filter(col("count") > slice_size)
        )
        large_group_rows = large_groups.agg(F.sum("count")).first()[0]
    if not large_group_rows:
        return materialized.select(*df.columns, window_expr)
    slice_limit = SLICES_PER_TASK * get_shuffle_partition_count(df.sparkSession)
    num_slices = min(math.ceil(large_group_rows / slice_size), slice_limit)
    # Checkpoint to freeze the sampled range boundaries, so retried tasks see the same slices.
    sliced = materialize(
        materialized.join(broadcast(large_groups), "_group", "left_semi")
        .repartitionByRange(num_slices, *group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    unsliced = materialized.join(broadcast(large_groups), "_group", "left_anti").select(
        *df.columns, window_expr
    )
    return unsliced.union(apply_sliced(sliced).select(unsliced.columns))


def _join_slice_aggregates(sliced: DataFrame, agg_expr: Column) -> DataFrame:
    """Broadcast join a per-slice aggregate (fewer than 2 * MAX_SLICES rows) as ``_carry``."""
    return sliced.join(
        broadcast(sliced.groupBy(_SLICE_KEY).agg(agg_expr.alias("_carry"))), _SLICE_KEY
    )


def _cross_slice_window() -> WindowSpec:
    return Window.partitionBy("_group").orderBy("_slice")


def _within_slice_window() -> WindowSpec:
    return Window.partitionBy(_SLICE_KEY).orderBy("_place")
