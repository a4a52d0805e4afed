"""Generate throttled alerts from a stream of check readings."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct

from fleetlens.alerts import BINDING_KEY
from fleetlens.alerts.throttling import (
    ALERT_COLUMNS,
    READING_SORT_COLUMNS,
    THROTTLE_STATE_SCHEMA,
    join_readings_to_actions,
    with_alert_reasons,
)
from fleetlens.session import materialize, resolve_output_folder
from fleetlens.sinks.tables import RevisionedTable
from fleetlens.sources.tables import Source
from fleetlens.streaming.cells import server_day_partition
from fleetlens.streaming.runner import read_stream, run_stream
from fleetlens.streaming.timeline import Timeline

_ALERT_SCHEMA = """
    server_id bigint, check_id bigint, action_id bigint, line_id bigint, logged_at timestamp_ntz,
    status string, reason string
"""
_READING_SCHEMA = f"""
    {_ALERT_SCHEMA}, every_failure boolean, on_recovery boolean, repeat_minutes int,
    hourly_limit int, before struct<{THROTTLE_STATE_SCHEMA}>, earlier_reason string
"""


def stream_alert_outbox(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Append alerts to ``alert_outbox`` on a status change, failure, repeat interval or recovery.

    Alerts are time-sensitive, so each is written in the same micro-batch as its reading without
    waiting for late data. A late reading is inserted in event-time order and subsequent readings
    are re-evaluated. Each affected alert gets a new row with a higher ``revision``, marked
    ``withdrawn`` if it should not have been sent. Returns the non-withdrawn alerts, which always
    match the result of a batch run.
    """
    output_dir = resolve_output_folder(spark, output)
    timeline = Timeline(
        spark,
        f"{output_dir}/check_readings",
        _READING_SCHEMA,
        BINDING_KEY,
        READING_SORT_COLUMNS,
    )
    outbox = RevisionedTable(
        spark,
        f"{output_dir}/alert_outbox",
        f"{_ALERT_SCHEMA}, withdrawn boolean",
        key=["line_id", "action_id"],
        partition=server_day_partition("logged_at"),
    )
    log_stream = read_stream(spark, source, "monitor_log", files_per_batch)
    # Filter the stream itself: filters applied inside foreachBatch are not pushed down to the scan.
    check_stream = log_stream.filter(col("origin") == "check")
    process_batch = partial(_add, source, timeline, outbox)
    run_stream(
        check_stream, process_batch, f"{output_dir}/checkpoints/alert_outbox", every
    )
    return outbox.read()


def _add(
    source: Source,
    timeline: Timeline,
    outbox: RevisionedTable,
    lines: DataFrame,
    batch_id: int,
) -> None:
    """Evaluate the batch's readings and any later stored ones, and write changes to the outbox."""
    incoming_df = materialize(join_readings_to_actions(lines, source))
    if (stored_df := timeline.to_redo(incoming_df, batch_id)) is None:
        return
    stored_df = stored_df.withColumn("earlier_reason", col("reason"))
    new_readings_df = incoming_df.join(stored_df, outbox.key, "left_anti")
    readings_df = stored_df.drop("reason", "before").unionByName(
        new_readings_df, allowMissingColumns=True
    )
    initial_state = min_by("before", struct(*READING_SORT_COLUMNS)).alias("before")
    throttle_state_df = stored_df.groupBy(*BINDING_KEY).agg(initial_state)
    evaluated_df = materialize(with_alert_reasons(readings_df, throttle_state_df))
    timeline.store(evaluated_df, batch_id)

    reason = col("reason")
    changed_df = evaluated_df.filter(~reason.eqNullSafe(col("earlier_reason")))
    outbox.revise(
        changed_df.select(*ALERT_COLUMNS, reason.isNull().alias("withdrawn")), batch_id
    )
    timeline.finish(evaluated_df, batch_id)
