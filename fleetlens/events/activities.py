"""Correlate events with the requests they belong to.

All events in a request share its ``activity_id``, and the request is logged on completion. Clients
may reuse an id many times, so every key includes a time bucket (``period``) to avoid skew. An
event's request ends in the same bucket as the event or in the next one.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, desc, explode, last, struct, when

from fleetlens.events.documents import REQUEST_EVENTS
from fleetlens.functions.numbers import safe_int_divide
from fleetlens.functions.times import shift_time, time_bucket

MAX_REQUEST_DURATION = timedelta(hours=1)
ACTIVITY_KEY = ["server_id", "activity_id"]


def is_request() -> Column:
    return col("record_name").isin(*REQUEST_EVENTS)


def join_first_request(
    events: DataFrame, max_duration: timedelta, *fields: str
) -> DataFrame:
    """Join each non-request event to the first request that ends within ``max_duration`` of it.

    The ``request`` struct holds ``record_id``, ``event_time`` and the given fields. It is null if
    no request matches.
    """
    is_joinable = col("activity_id").isNotNull() & col("event_time").isNotNull()
    null_key_salt = when(~is_joinable, col("record_id"))
    latest_first_window = (
        Window.partitionBy(*ACTIVITY_KEY, "period", null_key_salt)
        .orderBy(desc("event_time"), is_request().desc(), desc("record_id"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    next_request = last(
        when(is_request(), _request_struct(fields)), ignorenulls=True
    ).over(latest_first_window)
    return (
        _explode_time_buckets(events.filter(is_joinable | ~is_request()), max_duration)
        .withColumn("request", next_request)
        .filter(~is_request())
        .select(
            *events.columns,
            when(_is_in_request_window(max_duration), col("request")).alias("request")
        )
    )


def join_all_requests(
    events: DataFrame, max_duration: timedelta, *fields: str
) -> DataFrame:
    """Like :func:`join_first_request`, with one row per request ending within ``max_duration``."""
    join_keys = [*ACTIVITY_KEY, "period"]
    requests = _explode_time_buckets(events.filter(is_request()), max_duration).select(
        *join_keys, _request_struct(fields)
    )
    joined = _explode_time_buckets(events.filter(~is_request()), max_duration).join(
        requests, join_keys
    )
    return joined.filter(_is_in_request_window(max_duration)).drop("period")


def _request_struct(fields: tuple[str, ...]) -> Column:
    return struct("record_id", "event_time", *fields).alias("request")


def _explode_time_buckets(events: DataFrame, max_duration: timedelta) -> DataFrame:
    bucket = safe_int_divide(
        time_bucket("second", "event_time"), int(max_duration.total_seconds())
    )
    buckets = when(is_request(), array(bucket, bucket - 1)).otherwise(array(bucket))
    return events.withColumn("period", explode(buckets))


def _is_in_request_window(max_duration: timedelta) -> Column:
    request_end = col("request.event_time")
    return col("event_time").between(
        shift_time(request_end, -int(max_duration.total_seconds())), request_end
    )
