"""Throttle alerts so that flapping checks do not flood recipients."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct

from fleetlens.alerts import BINDING_KEY
from fleetlens.alerts.checks import OK, evaluate_readings
from fleetlens.functions.columns import unnest
from fleetlens.operators.slices import with_lag
from fleetlens.session import register_pickle_by_value
from fleetlens.sources.tables import Source, read_table

register_pickle_by_value(__name__)

DEFAULT_HOURLY_LIMIT = 60
READING_SORT_COLUMNS = ("logged_at", "line_id")
ALERT_COLUMNS = (*BINDING_KEY, "line_id", "logged_at", "status", "reason")
THROTTLE_STATE_SCHEMA = "status string, sent array<bigint>"

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE


class ThrottlePolicy(NamedTuple):
    """Trigger and rate limit settings for one check-action binding."""

    every_failure: bool
    on_recovery: bool
    repeat_minutes: int | None
    hourly_limit: int


class Throttle(NamedTuple):
    """Throttle state of one check-action binding, carried between readings.

    ``sent`` holds the microsecond timestamps of the last alert and any in the hour before it.
    """

    status: str = OK
    sent: Sequence[int] = ()

    def admit(
        self, event_time: int, status: str, policy: ThrottlePolicy
    ) -> tuple[str | None, "Throttle"]:
        """Return the alert reason for a reading (None if no alert is sent) and the new state."""
        if reason := self._reason(event_time, status, policy):
            recent_alert_times = [
                sent_at
                for sent_at in self.sent
                if event_time - sent_at < _MICROS_PER_HOUR
            ]
            if len(recent_alert_times) < policy.hourly_limit:
                return reason, Throttle(status, [*recent_alert_times, event_time])
        return None, Throttle(status, self.sent)

    def _reason(
        self, event_time: int, status: str, policy: ThrottlePolicy
    ) -> str | None:
        if status == OK:
            return "recovery" if policy.on_recovery and self.status != OK else None
        if status != self.status:
            return "change"
        if policy.every_failure:
            return "failure"
        if policy.repeat_minutes is None or not self.sent:
            return None
        return (
            "repeat"
            if event_time - self.sent[-1] >= policy.repeat_minutes * _MICROS_PER_MINUTE
            else None
        )


def throttled_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Replay stored check readings and return the alerts that the alert stream would emit."""
    readings_df = join_readings_to_actions(
        read_table(spark, source, "monitor_log"), source
    )
    # Skip OK readings that follow an OK reading: they are the majority and never change the state.
    candidates_df = with_lag(
        readings_df, BINDING_KEY, READING_SORT_COLUMNS, "status", "status_before"
    ).filter((col("status") != OK) | (col("status_before") != OK))
    return (
        with_alert_reasons(candidates_df)
        .filter(col("reason").isNotNull())
        .select(*ALERT_COLUMNS)
    )


def join_readings_to_actions(log_df: DataFrame, source: Source) -> DataFrame:
    """Return one row per evaluated reading and bound action, with the action's throttle policy."""
    return (
        evaluate_readings(log_df, source, "actions")
        .filter(col("status").isNotNull())
        .select("*", unnest("actions", "action_id", *ThrottlePolicy._fields))
        .select(*BINDING_KEY, *READING_SORT_COLUMNS, "status", *ThrottlePolicy._fields)
        .fillna({"hourly_limit": DEFAULT_HOURLY_LIMIT})
        .distinct()
    )


def with_alert_reasons(
    readings_df: DataFrame, initial_state_df: DataFrame | None = None
) -> DataFrame:
    """Add each reading's alert ``reason``, if any, and its prior throttle state, ``before``.

    ``initial_state_df`` supplies the state of previously seen bindings in its ``before`` column.
    Each alert depends on earlier alerts, so a binding's readings must be processed in order.
    Spark sorts them within partitions, and they are processed in one pass with bounded state.
    """
    default_state = struct(
        lit(OK).alias("status"), array().cast("array<bigint>").alias("sent")
    )
    input_df = readings_df.withColumns(
        {"before": default_state, "reason": lit(None).cast("string")}
    )
    if initial_state_df is not None:
        input_df = input_df.unionByName(initial_state_df, allowMissingColumns=True)
    return (
        input_df.repartition(*BINDING_KEY)
        .sortWithinPartitions(*BINDING_KEY, *READING_SORT_COLUMNS)
        .mapInArrow(_throttle_partition, input_df.schema)
        .filter(col("line_id").isNotNull())
    )


def _throttle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply throttling to a sorted partition.

    A row with a null timestamp sorts first within its binding and only supplies the initial state.
    """
    current_key, state = None, Throttle()
    for batch in batches:
        rows = zip(
            zip(*(_to_python_list(batch[name]) for name in BINDING_KEY)),
            _to_python_list(batch["logged_at"].cast(pa.int64())),
            _to_python_list(batch["status"]),
            map(
                ThrottlePolicy,
                *(_to_python_list(batch[name]) for name in ThrottlePolicy._fields),
            ),
        )
        computed_columns = {"before": [], "reason": []}
        for row_index, (binding_key, event_time, status, policy) in enumerate(rows):
            if binding_key != current_key:
                current_key = binding_key
                state = Throttle(**batch["before"][row_index].as_py())
            computed_columns["before"].append(state)
            reason = None
            if event_time is not None:
                reason, state = state.admit(event_time, status, policy)
            computed_columns["reason"].append(reason)
        columns = {
            name: computed_columns.get(name, batch[name]) for name in batch.schema.names
        }
        yield pa.record_batch(columns, schema=batch.schema)


def _to_python_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list.

    NumPy is much faster but casts integers to floats if there are nulls, so it is skipped then.
    """
    if column.null_count:
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()
