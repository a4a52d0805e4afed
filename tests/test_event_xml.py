"""Tests for event XML edge cases. All payloads are synthetic; many are deliberately malformed."""

import random
from xml.sax.saxutils import escape

from fleetlens.events import documents
from fleetlens.events.cpu import SCHEDULER_RING_BUFFER, cpu_history
from fleetlens.events.deadlocks import (
    deadlock_graph_table,
    deadlock_hotspots,
    deadlock_participants,
)
from fleetlens.events.failures import error_event_log, timeout_waits
from fleetlens.events.page_splits import page_split_hotspots
from fleetlens.events.statements import query_baseline_capture, slow_query_log
from fleetlens.sinks.tables import SnapshotTable
from tests.support import dom
from tests.support.events import make_ring_buffer_record, event_xml, make_event_record
from tests.support.tables import parse_time, values

FRAGMENTS = (
    *(
        "a",
        " ",
        "\n",
        "\r",
        "\t",
        "é",
        "📦",
        "\x02",
        "\uffff",
        '"',
        "'",
        ">",
        "<",
        "&",
        "]",
        "]]>",
    ),
    *(
        "&amp;",
        "&lt;",
        "&apos;",
        "&#65;",
        "&nbsp;",
        "amp;",
        "<![CDATA[",
        "<![CDATA[&]]>",
    ),
    *(
        "<![CDATA[<> &amp;]]>",
        "<![CDATA[</value>]]>",
        "<![CDATA[]]>",
        "<!-- x -->",
        "<?pi?>",
    ),
    '<![CDATA[<data name="after"><value>9</value></event>]]>',
)


def random_events(count: int) -> list[str]:
    rng = random.Random(11)
    texts = ("".join(rng.choices(FRAGMENTS, k=rng.randrange(5))) for _ in range(count))
    return [event_xml("e", "10:00", {"statement": text, "after": 1}) for text in texts]


def read_fields(events_df):
    statement = documents.text("data", "statement")
    after = documents.number("data", "after")
    fields_df = events_df.dropna(subset="event").withColumns(
        {"statement": statement, "after": after}
    )
    return values(fields_df, "record_id", "statement", "after")


def test_extracted_fields_match_dom_parser(source):
    payloads = random_events(3000)
    expected = [
        (record_id, dom.Event(root).text("data", "statement"), 1)
        for record_id, payload in enumerate(payloads)
        if (root := dom.parse(payload))
    ]
    source.add(
        "event_records",
        *(make_event_record(n, "e", payload) for n, payload in enumerate(payloads)),
    )
    source.add(
        "event_records",
        *(
            make_ring_buffer_record(n, "ring", payload)
            for n, payload in enumerate(payloads)
        ),
    )
    dumps_df = documents.filter_ring_buffer_dumps(source["event_records"], "ring")
    assert read_fields(documents.parse_file_events(source["event_records"])) == expected
    assert read_fields(documents.explode_dump_events(dumps_df)) == expected


def test_payload_must_be_exactly_one_complete_event(source):
    xml = event_xml("e", "10:00", {"statement": "x&amp;" * 200_000, "after": 1})
    valid = [xml, f'<?xml version="1.0"?>\n{xml}\n', f"{xml}<!-- end -->"]
    malformed = [None, "", xml[:-1], xml + "x", xml + xml, xml + "<other/>", "x" + xml]
    source.add(
        "event_records",
        *(make_event_record(n, "e", text) for n, text in enumerate(valid + malformed)),
    )
    actual = read_fields(documents.parse_file_events(source["event_records"]))
    assert actual == [(record_id, "x&" * 200_000, 1) for record_id in range(len(valid))]


def test_slow_query_log_applies_parameters_and_quarantines_malformed_events(
    spark, source, tmp_path
):
    name = "sp_statement_completed"
    slow, fast = (
        event_xml(name, "10:00", {"duration": d}, {"database_id": 8}) for d in (11, 10)
    )
    payloads = [slow, fast, slow[:50], None]
    source.add(
        "event_records",
        *[make_event_record(n, name, text) for n, text in enumerate(payloads)] * 2,
    )
    source["event_records"].write.parquet(f"{tmp_path}/in/day1")
    spark.range(1).write.parquet(f"{tmp_path}/in/other")
    log_df = slow_query_log(
        spark,
        {},
        tmp_path,
        database_id=8,
        slower_than_us=10,
        event_files=f"{tmp_path}/in/day*",
    )
    assert values(log_df, "record_id", "duration") == [(0, 11)]
    quarantine_df = SnapshotTable(
        spark, f"{tmp_path}/unreadable_statement_events"
    ).read()
    assert values(quarantine_df, "record_id", "payload") == [(2, slow[:50]), (3, None)]


def test_malformed_dump_yields_no_events_and_is_quarantined(spark, source, tmp_path):
    actions = {"database_id": 5, "is_system": "false", "query_hash": 2**64 - 1}
    slow, fast = (
        event_xml("e", "10:00", {"duration": d}, actions) for d in (10_001, 10_000)
    )
    malformed = make_ring_buffer_record(3, "query_baseline", slow, slow[:-3])
    source.add(
        "event_records",
        make_ring_buffer_record(1, "query_baseline", fast, slow),
        make_ring_buffer_record(2, "query_baseline"),
    )
    source.add("event_records", malformed)
    baseline_df = query_baseline_capture(spark, source, tmp_path)
    assert values(baseline_df, "record_id", "event_no", "query_hash") == [
        (1, 2, "0x" + "F" * 16)
    ]
    quarantine_df = SnapshotTable(spark, f"{tmp_path}/unreadable_baseline_dumps").read()
    assert values(quarantine_df, "record_id", "payload") == [(3, malformed["payload"])]


def test_deadlock_table_parses_all_layouts_and_overwrites_previous_run(
    spark, source, tmp_path
):
    victim_xml = '<victim-list><victimProcess id="p2"/>'
    tail_xml = (
        '<process-list><process id="p2">a &lt; b</process><process id="p1"/></process-list>'
        "<resource-list><keylock><owner/></keylock><pagelock/></resource-list></deadlock>"
    )
    graph = f"<deadlock>{victim_xml}</victim-list>{tail_xml}"
    reports = {
        "01:00": graph,
        "02:00": escape(graph),
        "03:00": escape(f"<deadlock-list>{victim_xml}{tail_xml}</deadlock-list>"),
        "04:00": escape(f"<deadlock-list><victim-list/>{tail_xml}</deadlock-list>"),
        "05:00": escape(graph[:-5]),
        "06:00": "",
    }
    events = [
        event_xml("xml_deadlock_report", t, {"xml_report": r})
        for t, r in reports.items()
    ]
    source.add("event_records", make_ring_buffer_record(1, "system_health", events[0]))
    deadlock_graph_table(spark, source, tmp_path)
    source.add(
        "event_records",
        make_ring_buffer_record(2, "system_health", *events),
        make_ring_buffer_record(3, "system_health", "<"),
    )
    deadlock_graph_table(spark, source, tmp_path)
    deadlocks_df = SnapshotTable(spark, f"{tmp_path}/deadlocks").read()
    assert values(
        deadlocks_df, "event_time", "victim_id", "process_ids", "resource_count"
    ) == [
        (parse_time(f"0{hour}:00"), "p2" if hour < 4 else None, "p2,p1", 2)
        for hour in (1, 2, 3, 4)
    ]
    assert {dom.parse(xml).tagName for xml in values(deadlocks_df, "graph_xml")} == {
        "deadlock"
    }
    quarantine_df = SnapshotTable(spark, f"{tmp_path}/unreadable_deadlocks").read()
    assert values(quarantine_df, "record_id") == [2, 2, 3]


def test_deadlocks_are_deduplicated_across_sources(spark, source, tmp_path):
    name = "xml_deadlock_report"
    graph = (
        '<deadlock><victim-list><victimProcess id="p2"/></victim-list><process-list>'
        '<process id="p2" spid="52"><inputbuf> a &lt; b</inputbuf></process>'
        '<process id="p1" spid="x"/></process-list><resource-list><keylock objectname="t">'
        '<owner-list><owner id="p1"/></owner-list><waiter-list><waiter id="p2"/></waiter-list>'
        "</keylock></resource-list></deadlock>"
    )
    events = [
        event_xml(name, f"0{hour}:00", {"xml_report": graph}) for hour in (1, 2, 3)
    ]
    escaped = event_xml(name, "02:00", {"xml_report": escape(graph)})
    file_records = (
        make_event_record(n, name, payload)
        for n, payload in enumerate([escaped, events[2], "<"])
    )
    source.add(
        "event_records",
        make_ring_buffer_record(9, "system_health", *events[:2]),
        *file_records,
    )
    assert values(deadlock_hotspots(spark, source), "object_name", "deadlocks") == [
        ("t", 3)
    ]
    for _ in range(2):
        result_df = deadlock_participants(spark, source, tmp_path)
    assert values(
        result_df, "session_id", "is_victim", "input_text", "waits_on", "blocked_by"
    ) == (3 * [(None, False, None, None, None)] + 3 * [(52, True, " a < b", "t", "p1")])
    assert SnapshotTable(spark, f"{tmp_path}/deadlock_graphs").read().count() == 3
    assert (
        SnapshotTable(spark, f"{tmp_path}/unreadable_deadlock_graphs").read().count()
        == 1
    )


def test_event_with_reused_activity_id_joins_only_to_its_own_call(
    spark, source, tmp_path
):
    events = [
        (
            "rpc_completed",
            "2024-03-04 10:00",
            {"result": 2, "object_name": "last week"},
        ),
        ("wait_completed", "09:00", {"duration": 1}),
        ("sql_batch_completed", "09:01", {"batch_text": "fine"}),
        ("wait_completed", "09:30", {"duration": 100}),
        ("error_reported", "10:00", {"severity": 16}),
        (
            "rpc_completed",
            "10:00",
            {"result": 2, "object_name": "own", "statement": "EXEC own"},
        ),
        ("rpc_completed", "10:00", {"result": 2, "object_name": "tied"}),
        ("error_reported", "10:01", {"severity": 11}),
        ("rpc_completed", "11:02", {"result": 2, "object_name": "too late"}),
    ]
    actions = {"database_id": 5, "attach_activity_id": "A" * 36}
    for record_id, (name, time, data) in enumerate(events):
        source.add(
            "event_records",
            make_event_record(record_id, name, event_xml(name, time, data, actions)),
        )
    source.add("event_records", make_event_record(99, "error_reported", "<event"))
    waits = values(timeout_waits(spark, source), "object_name", "calls", "wait_ms")
    assert waits == [("own", 1, 100)]
    errors = values(error_event_log(spark, source, tmp_path), "record_id", "sql_text")
    assert errors == [(4, "EXEC own"), (7, None)]
    assert all(values(SnapshotTable(spark, f"{tmp_path}/error_log").read(), "payload"))
    assert (
        SnapshotTable(spark, f"{tmp_path}/unreadable_error_events").read().count() == 1
    )


def test_parses_doctype_and_utc_offset(spark, source):
    payload = "<!DOCTYPE event>" + event_xml("e", "10:00").replace('Z"', '+02:00"')
    source.add("event_records", make_event_record(1, "e", payload))
    events_df = documents.parse_file_events(source["event_records"])
    assert values(events_df.withColumn("time", documents.event_time()), "time") == [
        parse_time("08:00")
    ]


def test_cpu_history_keeps_first_record_per_sample(spark, source):
    def make_cpu_record(record_id, sample_no, health_xml, ticks):
        event = f"<SchedulerMonitorEvent>{health_xml}</SchedulerMonitorEvent>"
        xml = f'<Record id="{sample_no}" time="1000">{event}</Record>'
        return {
            **make_event_record(
                record_id, SCHEDULER_RING_BUFFER, xml, "os_ring_buffer"
            ),
            "ms_ticks": ticks,
        }

    metrics_xml = (
        "<ProcessUtilization>70</ProcessUtilization><SystemIdle>31</SystemIdle>"
    )
    source.add(
        "event_records",
        make_cpu_record(9, 1, "<SystemHealth/>", 5000),
        make_cpu_record(2, 1, f"<SystemHealth>{metrics_xml}</SystemHealth>", 61_000),
        make_cpu_record(3, 2, "<SystemHealth/>", None),
        make_cpu_record(4, 3, "<NonYieldBegin/>", 1000),
        make_cpu_record(5, "x", "<SystemHealth/>", 1000),
    )
    history = values(cpu_history(spark, source), "sample_no", "event_time", "other_pct")
    assert history == [(1, parse_time("11:59"), -1), (2, None, None)]


def test_page_split_is_attributed_to_lowest_matching_object_id(spark, source):
    source.add("server_inventory", dbs=[{"database_id": 6, "database_name": "shop"}])
    for object_id, first_page, pages in ((20, 0, 1000), (10, 500, 2)):
        extent = {
            "index_id": 1,
            "file_id": 1,
            "first_page": first_page,
            "total_pages": pages,
        }
        source.add(
            "catalog_objects", database_id=6, object_id=object_id, allocations=[extent]
        )
    for record_id, page_id in enumerate([0, 499, 500, 501, 501, 502, 999, 1000]):
        xml = event_xml(
            "page_split", "10:00", {"database_id": 6, "file_id": 1, "page_id": page_id}
        )
        source.add("event_records", make_event_record(record_id, "page_split", xml))
    hotspots = values(
        page_split_hotspots(spark, source), "object_id", "splits", "split_pages"
    )
    assert hotspots == [(None, 2, 2), (10, 3, 2), (20, 3, 3)]
