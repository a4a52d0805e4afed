"""Builders for synthetic event records."""

from tests.support.tables import parse_time


def event_xml(
    name: str, time: str, data: dict | None = None, actions: dict | None = None
) -> str:
    """Build the XML for an event. Values are not escaped, so they can contain markup."""
    fields = "".join(
        f'<{kind} name="{field}"><value>{value}</value></{kind}>'
        for kind, entries in (("data", data), ("action", actions))
        for field, value in (entries or {}).items()
    )
    return f'<event name="{name}" package="p" timestamp="{parse_time(time).isoformat()}Z">{fields}</event>'


def make_event_record(
    record_id: int, name: str, payload: str | None, target: str = "event_file"
) -> dict:
    return {
        "record_id": record_id,
        "server_id": 1,
        "collected_at": parse_time("12:00"),
        "target_name": target,
        "record_name": name,
        "payload": payload,
    }


def make_ring_buffer_record(record_id: int, session: str, *events: str) -> dict:
    payload = f'<RingBufferTarget truncated="0">{"".join(events)}</RingBufferTarget>'
    return make_event_record(record_id, session, payload, "ring_buffer")
