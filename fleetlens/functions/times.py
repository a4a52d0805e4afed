"""Date and time expressions.

All exported timestamps are timezone-naive UTC. Nothing here depends on the session time zone:
functions such as ``date_trunc`` and ``timestampdiff`` convert through it and would be off by an
hour across daylight saving time transitions.
"""

from datetime import datetime
from functools import cache

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    convert_timezone,
    expr,
    find_in_set,
    format_string,
    get_json_object,
    lit,
    make_date,
    replace,
    struct,
    substring,
    to_json,
    trunc,
    try_add,
    try_make_timestamp_ntz,
    try_multiply,
    unix_micros,
    when,
)

from fleetlens.functions.columns import ColumnLike, Operand, as_column
from fleetlens.functions.numbers import safe_int_divide

SECONDS_PER_UNIT = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}

# T-SQL CONVERT style codes mapped to Spark datetime patterns.
DATETIME_STYLES = {
    8: "HH:mm:ss",
    100: "MMM dd yyyy hh:mma",
    101: "MM/dd/yyyy",
    102: "yyyy.MM.dd",
    103: "dd/MM/yyyy",
    112: "yyyyMMdd",
    113: "dd MMM yyyy HH:mm:ss:SSS",
    120: "yyyy-MM-dd HH:mm:ss",
    121: "yyyy-MM-dd HH:mm:ss.SSS",
    127: "yyyy-MM-dd'T'HH:mm:ss.SSS",
}

_UNIX_EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, converting timezone-aware values to UTC first."""
    if value.tzinfo is not None:
        value = (value - value.utcoffset()).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def time_bucket(unit: str, timestamp: ColumnLike) -> Column:
    """Return the index of the second, minute, hour or day that contains ``timestamp``."""
    seconds = (as_column(timestamp) - timestamp_literal(datetime.min)).cast("bigint")
    return (
        seconds
        if unit == "second"
        else safe_int_divide(seconds, SECONDS_PER_UNIT[unit])
    )


def datediff_boundaries(unit: str, start: ColumnLike, end: ColumnLike) -> Column:
    """Count the unit boundaries crossed from ``start`` to ``end``, matching T-SQL DATEDIFF.

    For example, 10:00:59 to 10:01:01 counts as one minute.
    """
    return time_bucket(unit, end) - time_bucket(unit, start)


def shift_time(timestamp: ColumnLike, amount: Operand, unit: str = "second") -> Column:
    """Add ``amount`` units (microseconds up to months) to ``timestamp``; null on overflow."""
    return try_add(
        timestamp, try_multiply(expr(f"INTERVAL 1 {unit}"), as_column(amount))
    )


def truncate_to_second(timestamp: ColumnLike) -> Column:
    """Drop the fractional seconds from ``timestamp``."""
    return shift_time(timestamp_literal(datetime.min), time_bucket("second", timestamp))


def to_utc_ntz(instant: ColumnLike) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return shift_time(
        timestamp_literal(_UNIX_EPOCH), unix_micros(instant), "microsecond"
    )


def parse_utc_time(text: ColumnLike) -> Column:
    """Parse an ISO timestamp to naive UTC, assuming UTC if it has no offset; null if invalid."""
    text = as_column(text)
    converted = to_utc_ntz(text.try_cast("timestamp_ltz"))
    has_offset = substring(text, -6, 6).rlike(r"[+-]\d\d:\d\d")
    return when(has_offset, converted).otherwise(text.try_cast("timestamp_ntz"))


def local_time(timestamp: ColumnLike, zone: ColumnLike) -> Column:
    """Convert a UTC timestamp to a named time zone; unchanged if the zone is null or unknown."""
    zone = as_column(zone)
    target_zone = when(
        find_in_set(zone, lit(_get_supported_zones())) > 0, zone
    ).otherwise("UTC")
    return convert_timezone(lit("UTC"), target_zone, timestamp)


@cache
def _get_supported_zones() -> str:
    """Return the zone IDs Spark supports, comma-separated. Any other zone would fail the job."""
    zone_ids_df = SparkSession.active().sql(
        "SELECT reflect('java.time.ZoneId', 'getAvailableZoneIds')"
    )
    return zone_ids_df.first()[0].strip("[]").replace(" ", "")


def _split_packed_digits(packed: ColumnLike) -> tuple[Column, Column, Column]:
    """Split yyyymmdd or hhmmss into its leading digits and its last two pairs of digits."""
    packed = as_column(packed)
    return (
        safe_int_divide(packed, 10_000),
        safe_int_divide(packed, 100) % 100,
        packed % 100,
    )


def unpack_datetime(yyyymmdd: ColumnLike, hhmmss: ColumnLike) -> Column:
    """Build a timestamp from packed date and time integers; null if they are invalid."""
    year, month, day = _split_packed_digits(yyyymmdd)
    hour, minute, second = _split_packed_digits(hhmmss)
    timestamp = try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return when(year.between(1, 9999) & (second < 60), timestamp)


def unpack_seconds(hhmmss: ColumnLike) -> Column:
    """Convert a packed duration to seconds. The hours may exceed 99."""
    hours, minutes, seconds = _split_packed_digits(hhmmss)
    return hours * 3600 + minutes * 60 + seconds


def unpack_clock(hhmmss: ColumnLike) -> Column:
    """Format a packed time of day as ``HH:MM``."""
    hours, minutes, _ = _split_packed_digits(hhmmss)
    return format_string("%02d:%02d", hours, minutes)


def format_with_style(timestamp: ColumnLike, style: int) -> Column:
    """Format ``timestamp`` using a style code from :data:`DATETIME_STYLES`."""
    text = format_datetime(timestamp, DATETIME_STYLES[style])
    # Style 100 pads the day and hour with a space, which Spark patterns do not support.
    return replace(text, lit(" 0"), lit("  ")) if style == 100 else text


def format_datetime(timestamp: ColumnLike, pattern: str) -> Column:
    """Format ``timestamp`` via ``to_json``, since only Spark's writers bypass the time zone."""
    json_string = to_json(
        struct(as_column(timestamp).alias("text")), {"timestampNTZFormat": pattern}
    )
    return get_json_object(json_string, "$.text")


def format_duration_dhms(seconds: ColumnLike) -> Column:
    """Format a duration like ``1d 02:03:04``; null if it is negative."""
    seconds = as_column(seconds)
    days, hours, minutes = (
        safe_int_divide(seconds, unit_seconds) for unit_seconds in (86400, 3600, 60)
    )
    text = format_string(
        "%dd %02d:%02d:%02d", days, hours % 24, minutes % 60, seconds % 60
    )
    return when(seconds >= 0, text)


def format_duration_hms(seconds: ColumnLike) -> Column:
    """Format a duration like ``26 hs 3 mins 4 secs``; null if it is negative."""
    seconds = as_column(seconds)
    hours = safe_int_divide(seconds, 3600)
    minutes = safe_int_divide(seconds, 60)
    text = format_string("%d hs %d mins %d secs", hours, minutes % 60, seconds % 60)
    return when(seconds >= 0, text)


def format_duration_coarse(milliseconds: ColumnLike) -> Column:
    """Format a duration in a single unit chosen by magnitude, such as ``3 hours``."""
    ms = as_column(milliseconds)

    def format_in_unit(unit: str) -> Column:
        return format_string(
            f"%d {unit}s", safe_int_divide(ms, 1000 * SECONDS_PER_UNIT[unit])
        )

    case_expr = when(ms < 1000, format_string("%d ms", ms))
    for unit in ("day", "hour", "minute"):
        case_expr = case_expr.when(
            ms > 1000 * SECONDS_PER_UNIT[unit], format_in_unit(unit)
        )
    return case_expr.when(ms.isNotNull(), format_in_unit("second"))


def first_day_of_period(unit: str, timestamp: ColumnLike) -> Column:
    """Return the first day of the ``year`` or ``month`` that contains ``timestamp``."""
    return trunc(as_column(timestamp).cast("date"), unit)


def last_day_of_year(timestamp: ColumnLike) -> Column:
    """Return December 31 of the year that contains ``timestamp``."""
    return make_date(F.year(timestamp), lit(12), lit(31))


def last_second_of_month(timestamp: ColumnLike, months_ahead: int = 0) -> Column:
    """Return 23:59:59 on the last day of the month of ``timestamp``, offset by ``months_ahead``."""
    next_month_start = add_months(
        first_day_of_period("month", timestamp), months_ahead + 1
    )
    return shift_time(next_month_start.cast("timestamp_ntz"), -1)
