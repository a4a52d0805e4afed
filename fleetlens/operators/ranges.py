"""Point-in-interval range joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    length,
    lit,
    sequence,
    struct,
    try_add,
)


def join_to_ranges(
    points: DataFrame,
    ranges: DataFrame,
    on: Sequence[str],
    point_col: str,
    start_col: str,
    length_col: str,
) -> DataFrame:
    """Left join points to ranges with the same key where ``start <= point < start + length``.

    An unmatched point produces at least one row with null range columns, and a matched point may
    produce some too. Aggregate per point to choose among its ranges.

    A naive join would compare every point with every range of the same key. Instead, each range is
    binned in a grid whose cell width (1, 16, 256, ...) is close to its length, so it overlaps at
    most 17 cells. Each point then probes one cell in every grid used by its key. The result is an
    equi-join that spreads a hot key across cells, however much the range lengths vary.
    """

    def cell_index(position: Column) -> Column:
        return call_function("shiftright", position, col("_cell_bits"))

    def cell_key(index: Column) -> Column:
        return struct(*on, "_cell_bits", index.alias("cell"))

    range_end = coalesce(try_add(start_col, col(length_col) - 1), lit(2**63 - 1))
    sized_ranges = ranges.filter(col(length_col) > 0).withColumn(
        "_cell_bits", 4 * (length(F.hex(length_col)) - 1)
    )
    binned_ranges = (
        sized_ranges.withColumn(
            "_cell",
            explode(sequence(cell_index(col(start_col)), cell_index(range_end))),
        )
        .withColumn("_filed_at", cell_key(col("_cell")))
        .drop(*on, "_cell_bits", "_cell")
    )
    is_in_range = col(point_col).between(col(start_col), range_end)
    return (
        points.join(sized_ranges.select(*on, "_cell_bits").distinct(), list(on), "left")
        .join(
            binned_ranges,
            (cell_key(cell_index(col(point_col))) == col("_filed_at")) & is_in_range,
            "left",
        )
        .drop("_cell_bits", "_filed_at")
    )
