"""Table-backed state for order-dependent stream processing with out-of-order data.

A state store would have to hold every row that a late row might still precede, in a single value
per key, and drop anything that arrives after the watermark. A timeline stores the rows in a table
instead, each with a ``before`` column holding the state it needed from the preceding rows.
Processing can resume from any stored row, so a batch recomputes a key only from its earliest new
row onward, no key has to fit in memory, and there is no limit on lateness.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fleetlens.operators.ranking import latest_per_key
from fleetlens.session import materialize
from fleetlens.sinks.tables import (
    PartitionedSnapshot,
    RevisionedTable,
    distinct_partitions,
)
from fleetlens.streaming.cells import (
    CELL,
    DAY,
    SERVER_GROUP,
    server_day_partition,
    server_group,
    server_group_partitions,
)


class Timeline:
    """Rows ordered per ``key``. ``order_by`` must start with a timestamp and be unique per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        order_by: Sequence[str],
    ):
        self.key, self.order = list(key), list(order_by)
        self.rows = RevisionedTable(
            spark,
            f"{path}/rows",
            schema,
            [*key, *order_by],
            server_day_partition(order_by[0]),
        )
        snapshot_schema = f"{schema}, revision bigint"
        self._newest = PartitionedSnapshot(
            spark, f"{path}/newest", snapshot_schema, SERVER_GROUP
        )

    def newest(self) -> DataFrame:
        """Return the latest row per key, as of the last committed batch."""
        return self._newest.read().drop("revision")

    def to_redo(self, batch_df: DataFrame, batch_id: int) -> DataFrame | None:
        """Return the stored rows to recompute for each key in the batch.

        These are the rows from the key's earliest new event time onward, and always its latest row.
        Processing resumes from the ``before`` value of the first of them. On-time rows need only
        the latest row; a late row reads its server group's partitions from its own day onward.
        Returns None if Spark is replaying a batch that was already committed.
        """
        if not self._newest.exists():
            return self.newest()
        event_time = col(self.order[0])
        start_time = col("_start")
        starts_df = materialize(
            batch_df.groupBy(self.key).agg(F.min(event_time).alias("_start"))
        )
        latest_df = materialize(
            self._newest.read(server_group_partitions(starts_df)).join(
                starts_df, self.key
            )
        )
        if not latest_df.filter(col("revision") >= batch_id).isEmpty():
            return None
        late_by_group = (
            latest_df.filter(event_time >= start_time)
            .select(server_day_partition(start_time))
            .groupBy(SERVER_GROUP)
        )
        first_partitions = distinct_partitions(
            late_by_group.agg(F.min(DAY).alias(DAY)), *CELL
        )
        first_day_by_group = dict(name.split("/") for name in first_partitions)
        partitions = [
            f"{group}/{day}"
            for group, day in (name.split("/") for name in self.rows.partitions())
            if group in first_day_by_group and day >= first_day_by_group[group]
        ]
        committed_df = self.rows.revisions(partitions).filter(
            col("revision") < batch_id
        )
        candidates = (
            committed_df.join(starts_df, self.key)
            .filter(event_time >= start_time)
            .unionByName(latest_df)
        )
        return latest_per_key(candidates, self.rows.key, ["revision"]).drop(
            "revision", "_start"
        )

    def store(self, df: DataFrame, batch_id: int) -> None:
        self.rows.revise(df, batch_id)

    def finish(self, df: DataFrame, batch_id: int) -> None:
        """Update the latest row per key. This commits the batch, so it must be the last step."""
        df = df.withColumn("revision", lit(batch_id).cast("bigint"))
        if self._newest.exists():
            df = df.unionByName(self._newest.read(server_group_partitions(df)))
        latest_df = latest_per_key(df, self.key, [*self.order, "revision"])
        self._newest.replace(latest_df.select("*", server_group()))
