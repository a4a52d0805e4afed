"""Ranking and top-N selection within groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, xxhash64

from fleetlens.functions.columns import ColumnLike
from fleetlens.functions.numbers import wide
from fleetlens.session import get_shuffle_partition_count


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[ColumnLike],
    order_by: Sequence[ColumnLike],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``n`` rows of each group and add their 1-based rank as ``rank_col``.

    A skewed group is never sent to a single task in full. Up to ``windowGroupLimitThreshold``,
    Spark limits each group before the shuffle; for larger ``n``, a first pass limits salted
    subgroups.
    """

    def keep_top_n(
        candidates: DataFrame, partition_by: Sequence[ColumnLike]
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
        return candidates.withColumn(rank_col, rank).filter(col(rank_col) <= n)

    spark = df.sparkSession
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(xxhash64(*df.columns), lit(get_shuffle_partition_count(spark)))
        df = keep_top_n(df, [*group_by, salt])
    return keep_top_n(df, group_by)


def latest_per_key(
    df: DataFrame, key_cols: Sequence[ColumnLike], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to one row per key, keeping the latest according to the ``order_by`` columns."""
    descending_order = [desc(name) for name in order_by]
    return top_n_per_group(df, key_cols, descending_order, 1, "_recency").drop(
        "_recency"
    )


def with_cumulative_totals(
    totals: DataFrame,
    group_by: Sequence[str],
    key_col: str,
    measure: str,
    rank_col: str,
) -> DataFrame:
    """Rank each group's keys by ``measure`` and add ``group_total`` and ``total_before``.

    Each group is a single window partition, so ``totals`` must be pre-aggregated to one row per
    key, and the keys must have bounded cardinality, such as wait types or database ids.
    """
    rank_window = Window.partitionBy(*group_by).orderBy(desc(measure), key_col)
    running_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return totals.withColumns(
        {
            rank_col: row_number().over(rank_window),
            "total_before": F.sum(wide(measure)).over(running_window) - col(measure),
            "group_total": F.sum(wide(measure)).over(group_window),
        }
    )


def top_contributors(
    totals: DataFrame,
    group_by: Sequence[str],
    key_col: str,
    measure: str,
    rank_col: str,
    percent: int,
) -> DataFrame:
    """Keep the fewest top-ranked keys that together reach ``percent`` of their group's total."""
    ranked = with_cumulative_totals(totals, group_by, key_col, measure, rank_col)
    return ranked.filter(col("total_before") * 100 < col("group_total") * percent)
