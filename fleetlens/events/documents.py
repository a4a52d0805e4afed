"""Extract fields from event XML.

Events are by far the largest input, and a report needs only two or three of an event's thirty
fields. Nearly all events arrive in one compact layout::

    <event name=".." package=".." timestamp=".."><data name=".."><value>..</value></data>...</event>

Validating this layout with a regular expression is several times faster than parsing it with
``from_xml``. All other payloads fall back to ``from_xml`` and are re-serialized in the compact
layout unless they are malformed. The ``event`` column therefore holds either compact XML or null,
and the field functions below extract values from it with regular expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    when,
)

from fleetlens.functions.columns import evaluate_once, bind_once
from fleetlens.functions.text import (
    regexp_extract_or_null,
    escape_markup,
    unescape_markup,
)
from fleetlens.functions.times import parse_utc_time
from fleetlens.functions.xml import parse_document, build_text_pattern
from fleetlens.sources.tables import repartition_small_scan

STATEMENT_EVENTS = ("sp_statement_completed", "sql_statement_completed")
REQUEST_EVENTS = ("rpc_completed", "sql_batch_completed")
WAIT_EVENTS = ("wait_completed", "wait_info_external")

# Pass as ``kind`` to match the first field with a given name, whether data or action.
ANY_KIND_PATTERN = "(?:data|action)"

_ATTRIBUTES = ("name", "package", "timestamp")
_FIELD_KINDS = ("data", "action")

_FIELD_ARRAY_TYPE = (
    "array<struct<_name string, value array<string>, text array<string>>>"
)
_EVENT_SCHEMA = f"_name string, _package string, _timestamp string, data {_FIELD_ARRAY_TYPE}, action {_FIELD_ARRAY_TYPE}"

# Compact layout patterns. CDATA is accepted only if nothing in it could start a tag or an entity.
_ESCAPED_TEXT_PATTERN = build_text_pattern("<>&", unless="&(?:amp|lt|gt|quot);")
_CDATA_TEXT_PATTERN = build_text_pattern(
    "<&]", unless=r"<(?![/!]|\p{Alpha})|&(?![algq\]])|\](?!\]>)"
)
_TEXT_PATTERN = rf"{_ESCAPED_TEXT_PATTERN}(?:<!\[CDATA\[{_CDATA_TEXT_PATTERN}\]\]>{_ESCAPED_TEXT_PATTERN})*+"
_COMPACT_FIELD_PATTERN = (
    r'<(?<kind>data|action) name="\w+"(?: package="\w+")?>(?:<type name="\w+" package="\w+" ?/>)?'
    rf"<value(?:>{_TEXT_PATTERN}</value>| ?/>)(?:<text>{_TEXT_PATTERN}</text>)?</\k<kind>>"
)
COMPACT_EVENT_PATTERN = (
    r'<event name="\w+" package="\w+"(?: timestamp="[0123456789TZ:.-]+")?>'
    f"(?:{_COMPACT_FIELD_PATTERN})*+</event>"
)
_COMPACT_DUMP_PATTERN = (
    r'<RingBufferTarget(?: (?<once>\p{Alpha}+)="\w*"(?![^>]* \k<once>=))*+>'
    f"(?:{COMPACT_EVENT_PATTERN})*+</RingBufferTarget>"
)


def filter_file_records(
    records: DataFrame, event_names: Sequence[str] | None = None
) -> DataFrame:
    """Return the event file records, optionally filtered to ``event_names``."""
    records = records.filter(col("target_name") == "event_file")
    return (
        records
        if event_names is None
        else records.filter(col("record_name").isin(*event_names))
    )


def parse_file_events(
    records: DataFrame, event_names: Sequence[str] | None = None
) -> DataFrame:
    """Return event file records with an ``event`` column, optionally filtered to ``event_names``.

    Duplicates are not removed here, because it is cheaper to deduplicate after dropping the payload.
    """
    payload = col("payload")
    normalized_xml = bind_once(
        parse_document(payload, "event", _EVENT_SCHEMA), _to_compact_xml
    )
    event = when(payload.rlike(rf"\A{COMPACT_EVENT_PATTERN}\z"), payload).otherwise(
        normalized_xml
    )
    return repartition_small_scan(filter_file_records(records, event_names)).select(
        "*", evaluate_once(event=event)
    )


def filter_ring_buffer_dumps(records: DataFrame, session_name: str) -> DataFrame:
    """Return the records that hold a full ring buffer dump of the given event session."""
    dumps = records.filter(col("target_name") == "ring_buffer")
    return dumps.filter(col("record_name") == session_name)


def explode_dump_events(dumps: DataFrame) -> DataFrame:
    """Explode each dump into one row per ``event``, with its 1-based position in ``event_no``.

    A malformed dump yields a single row with a null ``event``. Only those rows keep the payload.
    """
    payload = col("payload")
    split_events = F.filter(
        split(payload, "</event>"), lambda fragment: fragment.contains("<event")
    )
    parsed_dump = parse_document(
        payload, "RingBufferTarget", f"event array<struct<{_EVENT_SCHEMA}>>"
    )

    def serialize_events(dump: Column) -> Column:
        null_placeholder = array(lit(None))
        return when(dump.isNull(), null_placeholder).otherwise(
            transform(dump["event"], _to_compact_xml)
        )

    is_compact = payload.rlike(rf"\A{_COMPACT_DUMP_PATTERN}\z")
    events = when(is_compact, split_events).otherwise(
        bind_once(parsed_dump, serialize_events)
    )
    return (
        repartition_small_scan(dumps)
        .select("*", evaluate_once(events=events))
        .withColumn("payload", when(get("events", 0).isNull(), payload))
        .select(*dumps.columns, posexplode("events").alias("event_no", "event"))
        .withColumn("event_no", col("event_no") + 1)
    )


def event_attribute(name: str) -> Column:
    """Extract the event's ``name``, ``package`` or ``timestamp`` attribute."""
    return unescape_markup(_raw_attribute(name))


def event_time() -> Column:
    """Extract the event timestamp in UTC."""
    return parse_utc_time(_raw_attribute("timestamp"))


def text(kind: str, name: str) -> Column:
    """Extract the first ``data`` or ``action`` value with this name; null if missing or empty."""
    return _decode_value(_raw_value(kind, name))


def number(kind: str, name: str) -> Column:
    """Like :func:`text`, but cast to ``bigint``; null if the value is not an integer."""
    return _strip_cdata_markers(_raw_value(kind, name)).try_cast("bigint")


def data_field_label(name: str) -> Column:
    """Extract the text label of an enumerated data field, such as the wait type."""
    pattern = f'<data name="{name}"(?s).*?(?:<text>(.*?)</text>|</data>)'
    return _decode_value(regexp_extract("event", pattern, 1))


def activity_id() -> Column:
    """Extract the GUID shared by all events in a request, without its sequence number suffix."""
    return regexp_extract_or_null(
        text("action", "attach_activity_id"), r"(?s)\A(.{36})"
    )


def _raw_attribute(name: str) -> Column:
    return regexp_extract_or_null("event", f'<event[^>]*? {name}="([^"]*)')


def _raw_value(kind: str, name: str) -> Column:
    pattern = f'<{kind} name="{name}"(?s).*?<value(?:>(.*?)</value>)?'
    return regexp_extract("event", pattern, 1)


def _strip_cdata_markers(raw: Column) -> Column:
    return nullif(regexp_replace(raw, r"(?s)<!\[CDATA\[(.*?)\]\]>", "$1"), lit(""))


def _decode_value(raw: Column) -> Column:
    return unescape_markup(_strip_cdata_markers(raw))


def _to_compact_xml(event: Column) -> Column:
    """Serialize a parsed event in the compact layout."""

    def escape_and_wrap(prefix: str, value: Column, suffix: str) -> Column:
        return concat(lit(prefix), escape_markup(value), lit(suffix))

    def serialize_fields(kind: str) -> Column:
        return transform(
            event[kind],
            lambda field: concat_ws(
                "",
                escape_and_wrap(
                    f'<{kind} name="', coalesce(field["_name"], lit("")), '">'
                ),
                escape_and_wrap(
                    "<value>", coalesce(get(field["value"], 0), lit("")), "</value>"
                ),
                escape_and_wrap("<text>", get(field["text"], 0), "</text>"),
                lit(f"</{kind}>"),
            ),
        )

    attributes = (
        escape_and_wrap(f' {name}="', event[f"_{name}"], '"') for name in _ATTRIBUTES
    )
    fragments = (
        lit("<event"),
        *attributes,
        lit(">"),
        *map(serialize_fields, _FIELD_KINDS),
        lit("</event>"),
    )
    return when(event.isNotNull(), concat_ws("", *fragments))
