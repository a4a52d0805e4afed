"""DataFrame equivalents of SQL UPDATE statements. Each returns the full updated table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, when


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Set columns to literals or expressions in the rows that match ``condition``."""
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def update_from(
    target: DataFrame, updates: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Overwrite rows matched on ``key_cols`` with the values from ``updates``, including nulls.

    ``updates`` must have at most one row per key. Updates without a matching row are ignored.
    """
    update_cols = [name for name in updates.columns if name not in key_cols]
    joined = target.join(
        updates.select(*key_cols, struct(*update_cols).alias("_new")),
        list(key_cols),
        "left",
    )
    values = {name: col("_new")[name] for name in update_cols}
    return update_where(joined, col("_new").isNotNull(), values).select(*target.columns)
