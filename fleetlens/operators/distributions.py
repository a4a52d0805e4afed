"""Value distribution statistics for a single column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    explode,
    lead,
    least,
    lit,
    max_by,
    percentile_approx,
    pmod,
    posexplode,
    sequence,
    when,
)

from fleetlens.functions.numbers import safe_int_divide
from fleetlens.session import materialize


def equi_depth_histogram(
    df: DataFrame, column: str, steps: int, accuracy: int = 10_000
) -> DataFrame:
    """Build a histogram of a numeric or temporal column with ``steps`` steps of similar row count.

    Each step's upper bound, ``range_high_key``, is a column value with a relative rank error of at
    most ``1 / accuracy``. ``equal_rows`` counts rows equal to that bound and ``range_rows`` counts
    rows strictly between it and the previous bound; both are exact. A value that spans several
    steps is counted only in the first.
    """
    values = df.select(col(column).alias("value")).dropna()
    quantiles = [step / steps for step in range(1, steps + 1)]
    # The quantile sketch depends on merge order, so materialize its single row to keep it stable.
    sketch = materialize(values.agg(percentile_approx("value", quantiles, accuracy)))
    num_bounds_below = array_size(
        F.filter("bounds", lambda bound: bound < col("value"))
    )
    non_empty_steps = (
        values.groupBy("value")
        .count()
        .withColumn("bounds", sketch.scalar())
        .groupBy(least(num_bounds_below + 1, lit(steps)).alias("step"))
        .agg(
            F.max("value").alias("range_high_key"),
            max_by("count", "value").alias("equal_rows"),
            F.sum("count").alias("all_rows"),
        )
    )
    # The unpartitioned window is safe because it sorts at most ``steps`` rows.
    next_step = lead("step", default=steps + 1).over(Window.orderBy("step"))

    def zero_if_repeated(count: Column) -> Column:
        return when(col("repeat") == 0, count).otherwise(0)

    return (
        non_empty_steps.withColumn("covered", sequence("step", next_step - 1))
        .drop("step")
        .select("*", posexplode("covered").alias("repeat", "step"))
        .select(
            "step",
            "range_high_key",
            zero_if_repeated(col("all_rows") - col("equal_rows")).alias("range_rows"),
            zero_if_repeated(col("equal_rows")).alias("equal_rows"),
        )
    )


def hash_bucket_occupancy(
    df: DataFrame, key_col: str, bucket_counts: Sequence[int]
) -> DataFrame:
    """Simulate hash table occupancy for an integer key at several bucket counts in a single scan.

    Returns one row per ``bucket_count`` with ``empty_buckets``, ``empty_pct``, and the average and
    maximum chain length of the non-empty buckets (``avg_chain``, ``max_chain``).
    """
    sizes = explode(lit(sorted(set(bucket_counts))).cast("array<bigint>")).alias(
        "bucket_count"
    )
    chain_lengths = (
        df.select(key_col, sizes)
        .groupBy("bucket_count", pmod(key_col, "bucket_count"))
        .agg(F.count("*").alias("chain"))
        .select("bucket_count", "chain")
    )
    placeholder_rows = df.sparkSession.range(1, numPartitions=1).select(sizes)
    empty_buckets = col("bucket_count") - F.count("chain")
    return (
        chain_lengths.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("bucket_count")
        .agg(
            empty_buckets.alias("empty_buckets"),
            safe_int_divide(100 * empty_buckets, "bucket_count")
            .cast("int")
            .alias("empty_pct"),
            avg("chain").alias("avg_chain"),
            F.max("chain").alias("max_chain"),
        )
    )
