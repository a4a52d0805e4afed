"""Foreign key and check constraint validation with SQL null semantics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from fleetlens.operators.joins import broadcast_if_small


def find_foreign_key_violations(
    child: DataFrame, parent: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return the child rows whose key is missing from ``parent``. Keys containing a null are valid.

    Orphaned keys are computed first. If they are few enough to broadcast, full rows are never
    shuffled.
    """
    key_cols = list(key_cols)
    orphaned_keys = (
        child.select(*key_cols)
        .dropna()
        .distinct()
        .join(parent.select(*key_cols), key_cols, "left_anti")
    )
    return child.join(broadcast_if_small(orphaned_keys), key_cols, "left_semi").select(
        *child.columns
    )


def find_check_violations(df: DataFrame, condition: Column) -> DataFrame:
    """Return the rows where ``condition`` is false. A null result is not a violation."""
    return df.filter(~condition)
