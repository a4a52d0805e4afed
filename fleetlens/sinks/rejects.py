"""Quarantine tables for malformed input records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from fleetlens.session import materialize
from fleetlens.sinks.tables import SnapshotTable


def set_aside(
    df: DataFrame, is_reject: Column, columns: Sequence[str], path: str
) -> DataFrame:
    """Write ``columns`` of the rejected rows to the table at ``path`` and return the valid rows.

    ``df`` is materialized first, so the input is read and parsed only once for both outputs.
    """
    df = materialize(df)
    SnapshotTable(df.sparkSession, path).replace(df.filter(is_reject).select(*columns))
    return df.filter(~is_reject)
