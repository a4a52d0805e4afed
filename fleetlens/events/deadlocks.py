"""Deadlock graphs from event files and ``system_health`` ring buffer dumps."""

import re
from collections.abc import Iterable, Iterator
from xml.etree.ElementTree import Element, tostring

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode, lit, xpath

from fleetlens.events.documents import filter_file_records, filter_ring_buffer_dumps
from fleetlens.functions.times import parse_utc_time
from fleetlens.operators.xml_trees import parse_tree, shred_xml
from fleetlens.session import resolve_output_folder, register_pickle_by_value
from fleetlens.sinks.rejects import set_aside
from fleetlens.sinks.tables import SnapshotTable
from fleetlens.sources.tables import Source, read_table

register_pickle_by_value(__name__)

HEALTH_SESSION = "system_health"
DEADLOCK_EVENT = "xml_deadlock_report"
DEADLOCK_KEY = ("server_id", "event_time", "victim_id", "process_ids", "resource_count")

_GRAPH_SCHEMA = """
    timestamp string, victim_id string, process_ids string, resource_count int, graph_xml string,
    problem string, evidence string
"""
_PARTICIPANT_SCHEMA = """
    process_ids string, process_id string, session_id string, is_victim boolean, lock_mode string,
    input_text string, waits_on string, blocked_by string
"""


def deadlock_graph_table(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Rebuild the ``deadlocks`` table: one row per deadlock with its victim, processes and graph.

    Only ``system_health`` dumps are read. Malformed dumps and graphs are quarantined in
    ``unreadable_deadlocks``.
    """
    output_folder = resolve_output_folder(spark, output)
    dumps = filter_ring_buffer_dumps(
        read_table(spark, source, "event_records"), HEALTH_SESSION
    )
    graphs = _quarantine_invalid_graphs(
        _extract_graphs(dumps), f"{output_folder}/unreadable_deadlocks"
    )
    return SnapshotTable(spark, f"{output_folder}/deadlocks").replace(
        _deduplicate_graphs(graphs)
    )


def deadlock_participants(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return each deadlocked process with its SQL text, wait resources, blockers and victim flag.

    Graphs from event files and ``system_health`` dumps are deduplicated and written to
    ``deadlock_graphs``. Malformed payloads and graphs are quarantined in
    ``unreadable_deadlock_graphs``.
    """
    output_folder = resolve_output_folder(spark, output)
    graphs = _quarantine_invalid_graphs(
        _load_graphs(spark, source), f"{output_folder}/unreadable_deadlock_graphs"
    )
    SnapshotTable(spark, f"{output_folder}/deadlock_graphs").replace(
        _deduplicate_graphs(graphs)
    )
    distinct_graphs = graphs.select("server_id", "event_time", "graph_xml").distinct()
    processes = shred_xml(
        distinct_graphs, "graph_xml", _parse_participants, _PARTICIPANT_SCHEMA
    )
    return processes.withColumn(
        "session_id", col("session_id").try_cast("bigint")
    ).distinct()


def deadlock_hotspots(spark: SparkSession, source: Source) -> DataFrame:
    """Count deadlocks per server and table involved.

    Each deadlock is counted once, even if it appears in both event files and ring buffer dumps.
    """
    graphs = _load_graphs(spark, source).filter(col("problem").isNull())
    object_names = xpath("graph_xml", lit("/deadlock/resource-list/*/@objectname"))
    return (
        _deduplicate_graphs(graphs)
        .withColumn("object_name", explode(array_distinct(object_names)))
        .groupBy("server_id", "object_name")
        .agg(
            count("*").alias("deadlocks"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )


def _load_graphs(spark: SparkSession, source: Source) -> DataFrame:
    records = read_table(spark, source, "event_records")
    dumps = filter_ring_buffer_dumps(records, HEALTH_SESSION)
    return _extract_graphs(dumps.union(filter_file_records(records, [DEADLOCK_EVENT])))


def _extract_graphs(records: DataFrame) -> DataFrame:
    graphs = shred_xml(
        records.select("record_id", "server_id", "payload"),
        "payload",
        _parse_graphs,
        _GRAPH_SCHEMA,
    )
    return graphs.withColumn("event_time", parse_utc_time("timestamp"))


def _quarantine_invalid_graphs(graphs: DataFrame, quarantine_path: str) -> DataFrame:
    reject_columns = ["record_id", "server_id", "timestamp", "problem", "evidence"]
    return set_aside(
        graphs.distinct(), col("problem").isNotNull(), reject_columns, quarantine_path
    )


def _deduplicate_graphs(graphs: DataFrame) -> DataFrame:
    """Keep one graph per deadlock, since successive ring buffer dumps repeat the same events."""
    return graphs.groupBy(*DEADLOCK_KEY).agg(F.min("graph_xml").alias("graph_xml"))


def _parse_graphs(payload: str | None) -> Iterator[dict]:
    root = parse_tree(payload)
    if root is None:
        yield {"problem": "unreadable dump", "evidence": payload}
        return
    dump_events = root.findall(f"event[@name='{DEADLOCK_EVENT}']")
    for event in [root] if root.tag == "event" else dump_events:
        base_row = {"timestamp": event.get("timestamp")}
        deadlocks = _find_deadlock_elements(event)
        if not deadlocks:
            yield {
                **base_row,
                "problem": "unreadable graph",
                "evidence": _serialize_element(event),
            }
        for deadlock in deadlocks:
            victim = deadlock.find(".//victimProcess")
            processes = deadlock.iterfind(".//process[@id]")
            yield {
                **base_row,
                "victim_id": None if victim is None else victim.get("id"),
                "process_ids": ",".join(process.get("id") for process in processes),
                "resource_count": len(deadlock.findall("resource-list/*")),
                "graph_xml": _serialize_element(deadlock),
            }


def _parse_participants(graph: str) -> Iterator[dict]:
    deadlock = parse_tree(graph)
    processes = deadlock.findall("process-list/process")
    victim_ids = _distinct_attribute_values(deadlock.iter("victimProcess"), "id")
    for process in processes:
        process_id = process.get("id")
        resources = deadlock.iterfind("resource-list/*")
        wait_resources = [
            resource
            for resource in resources
            if process_id in _distinct_attribute_values(resource.iter("waiter"), "id")
        ]
        owners = (
            owner for resource in wait_resources for owner in resource.iter("owner")
        )
        string_fields = {
            "process_ids": ",".join(_distinct_attribute_values(processes, "id")),
            "process_id": process_id,
            "session_id": process.get("spid"),
            "lock_mode": process.get("lockMode"),
            "input_text": process.findtext("inputbuf"),
            "waits_on": ",".join(
                _distinct_attribute_values(wait_resources, "objectname")
            ),
            "blocked_by": ",".join(_distinct_attribute_values(owners, "id")),
        }
        yield {"is_victim": process_id in victim_ids} | {
            name: value or None for name, value in string_fields.items()
        }


def _distinct_attribute_values(
    elements: Iterable[Element], attribute: str
) -> list[str]:
    return sorted({element.get(attribute) for element in elements} - {None, ""})


def _find_deadlock_elements(event: Element) -> list[Element]:
    """Return the ``deadlock`` elements in an event.

    Newer servers embed the graph as XML elements, older ones as escaped text.
    """
    report = event.find("data[@name='xml_report']")
    graph = None if report is None else report.find("value")
    if graph is not None and len(graph) == 0:
        graph = parse_tree(_repair_graph_xml(graph.text or ""))
    return [] if graph is None else list(graph.iter("deadlock"))


def _repair_graph_xml(graph: str) -> str:
    """Insert the ``<deadlock>`` and ``</victim-list>`` tags that early server builds omit."""
    if re.search(r"<deadlock[\s/>]", graph):
        return graph
    with_start_tag = re.sub("<victim-list/?>", "<deadlock><victim-list>", graph)
    return with_start_tag.replace("<process-list>", "</victim-list><process-list>")


def _serialize_element(element: Element) -> str:
    element.tail = None
    # Escape carriage returns, which XML parsers would otherwise normalize to line feeds.
    return tostring(element, encoding="unicode").replace("\r", "&#13;")
