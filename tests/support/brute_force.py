"""Row-by-row reference implementations of reports with no SQL equivalent. Each takes an export folder."""

import re
from collections import Counter, defaultdict
from datetime import UTC, timedelta
from functools import cache
from hashlib import sha1
from zoneinfo import ZoneInfo, available_timezones

from fleetlens.alerts import checks
from fleetlens.registry import load_equivalent_sql
from tests.support.compare import run_sql
from tests.support.dom import (
    Event,
    attribute,
    children,
    content,
    descendants,
    first,
    parse_integer,
    parse,
)
from tests.support.tables import parse_time, read_parquet_rows

STATEMENT_EVENTS = ("sp_statement_completed", "sql_statement_completed")
REQUEST_EVENTS = ("rpc_completed", "sql_batch_completed")
WAIT_EVENTS = ("wait_completed", "wait_info_external")


@cache
def _parse_payloads(folder, target):
    records_by_id = {
        row["record_id"]: row for row in read_parquet_rows(folder, "event_records")
    }
    target_rows = (
        row for _, row in sorted(records_by_id.items()) if row["target_name"] == target
    )
    return [(row, root) for row in target_rows if (root := parse(row["payload"]))]


def file_events(folder, event_names=None):
    for record, root in _parse_payloads(folder, "event_file"):
        if event_names is None or record["record_name"] in event_names:
            yield record, Event(root)


def _ring_buffer_events(folder, session):
    for record, root in _parse_payloads(folder, "ring_buffer"):
        if record["record_name"] == session:
            for event_no, element in enumerate(children(root, "event"), start=1):
                event_key = {"record_id": record["record_id"], "event_no": event_no}
                yield {**event_key, "server_id": record["server_id"]}, Event(element)


@cache
def _parse_plans(folder):
    plans = read_parquet_rows(folder, "cached_plans")
    return [(plan, root) for plan in plans if (root := parse(plan["query_plan"]))]


def _select_fields(row, names):
    return {name: row[name] for name in names.split()}


def _format_hex(number):
    return None if number is None else f"0x{number:016X}"


def slow_query_log(folder):
    numeric_fields = """source_database_id object_id object_type duration cpu_time page_server_reads
        physical_reads logical_reads writes spills row_count last_row_count nest_level
        line_number"""
    for record, event in file_events(folder, STATEMENT_EVENTS):
        is_slow = (event.number("data", "duration") or 0) > 15_000_000
        if is_slow and event.number("action", "database_id") == 5:
            yield {
                **_select_fields(record, "record_id server_id"),
                "event_name": event.name,
                "event_package": attribute(event.element, "package"),
                "event_time": event.time,
                **{name: event.number("data", name) for name in numeric_fields.split()},
                "offset_start": event.number("data", "offset"),
                "offset_end": event.number("data", "offset_end"),
                "object_name": event.text("data", "object_name"),
                "statement": event.text("data", "statement"),
                "sql_text": event.text("action", "sql_text"),
                "session_id": event.number("action", "session_id"),
                "client_hostname": event.text("action", "client_hostname"),
                "client_app_name": event.text("action", "client_app_name"),
            }


def query_baseline_capture(folder):
    numeric_fields = "cpu_time logical_reads physical_reads writes row_count"
    for event_key, event in _ring_buffer_events(folder, "query_baseline"):
        if (
            event.number("action", "database_id") == 5
            and event.text("action", "is_system") == "false"
            and event.number("action", "query_hash")
            and (event.number("data", "duration") or 0) > 10_000
        ):
            yield {
                **event_key,
                "event_name": event.name,
                "event_time": event.time,
                "duration_ms": event.number("data", "duration") / 1000,
                "query_hash": _format_hex(event.number("action", "query_hash")),
                "query_plan_hash": _format_hex(
                    event.number("action", "query_plan_hash")
                ),
                "sql_text": event.text("action", "sql_text"),
                "client_app_name": event.text("action", "client_app_name"),
                "session_id": event.number("action", "session_id"),
                "object_name": event.text("data", "object_name"),
                "statement": event.text("data", "statement"),
                **{name: event.number("data", name) for name in numeric_fields.split()},
            }


def ring_buffer_window(folder):
    valid_zones = available_timezones()
    zones = {
        server["server_id"]: ZoneInfo(server["time_zone"])
        for server in read_parquet_rows(folder, "server_inventory")
        if server["time_zone"] in valid_zones
    }
    for event_key, event in _ring_buffer_events(folder, "query_baseline"):
        statement = event.text("data", "statement")
        is_workload = (
            statement and statement.rstrip(" ").lower() != "exec sp_reset_connection"
        )
        if (
            is_workload
            and event.time
            and parse_time("08:00") <= event.time <= parse_time("12:00")
        ):
            local_time = event.time.replace(tzinfo=UTC).astimezone(
                zones.get(event_key["server_id"], UTC)
            )
            yield {
                **event_key,
                "event_name": event.name,
                "event_time": event.time,
                "local_time": local_time.replace(tzinfo=None),
                "statement": statement,
            }


def event_plan_match(folder):
    event_counts = Counter(
        (record["server_id"], event.number("action", "query_plan_hash"))
        for record, event in file_events(folder, STATEMENT_EVENTS)
    )
    plans = read_parquet_rows(folder, "cached_plans")
    for (server_id, unsigned_hash), count in event_counts.items():
        if unsigned_hash:
            executions = [
                entry["execution_count"]
                for plan in plans
                if plan["server_id"] == server_id
                for entry in plan["query_stats"] or []
                if entry["query_plan_hash"] % 2**63 == unsigned_hash % 2**63
            ]
            yield {
                "server_id": server_id,
                "signed_hash": int.from_bytes(unsigned_hash.to_bytes(8), signed=True),
                "hash_hex": _format_hex(unsigned_hash),
                "event_count": count,
                "cached_statements": len(executions),
                "cached_executions": sum(executions),
            }


def error_summary(folder):
    groups = defaultdict(list)
    for record, event in file_events(folder, ["error_reported"]):
        if (event.number("data", "severity") or 0) > 10:
            codes = (
                event.number("data", name) for name in ("error_number", "severity")
            )
            groups[
                record["server_id"], event.number("action", "database_id"), *codes
            ].append(event)
    for key, events in groups.items():
        event_times = [event.time for event in events if event.time]
        messages = filter(None, (event.text("data", "message") for event in events))
        yield {
            **dict(zip(("server_id", "database_id", "error_number", "severity"), key)),
            "errors": len(events),
            "first_seen": min(event_times, default=None),
            "last_seen": max(event_times, default=None),
            "example_message": min(messages, default=None),
        }


def timed_out_calls(folder):
    for record, event in file_events(folder, ["rpc_completed"]):
        if event.number("data", "result") == 2:
            yield {
                **_select_fields(record, "record_id server_id"),
                "event_time": event.time,
                "activity_id": event.activity(),
                **{n: event.number("action", n) for n in ("database_id", "session_id")},
                **{
                    n: event.text("action", n)
                    for n in ("client_app_name", "client_hostname")
                },
                **{n: event.text("data", n) for n in ("object_name", "statement")},
                **{n: event.number("data", n) for n in ("duration", "cpu_time")},
            }


def _load_requests(folder):
    requests = defaultdict(list)
    for record, event in file_events(folder, REQUEST_EVENTS):
        if event.activity() and event.time:
            requests[record["server_id"], event.activity()].append((record, event))
    return requests


def _find_matching_request(requests, record, event):
    candidates = [
        (request.time, request_record["record_id"], request_record, request)
        for request_record, request in requests[record["server_id"], event.activity()]
        if event.time and event.time <= request.time <= event.time + timedelta(hours=1)
    ]
    return min(candidates)[2:] if candidates else ({}, None)


def error_event_log(folder):
    def get_field(event, name):
        fields = (
            f for f in children(event.element, "*") if attribute(f, "name") == name
        )
        return content(first(children(next(fields, None), "value")))

    requests = _load_requests(folder)
    text_fields = dict(zip(REQUEST_EVENTS, ("statement", "batch_text")))
    for record, error in file_events(folder, ["error_reported"]):
        severity, database_id = (
            parse_integer(get_field(error, n)) for n in ("severity", "database_id")
        )
        if (severity or 0) > 10 and database_id == 5:
            call, event = _find_matching_request(requests, record, error)
            yield {
                **_select_fields(record, "record_id server_id"),
                "event_time": error.time,
                "error_number": parse_integer(get_field(error, "error_number")),
                "severity": severity,
                "message": get_field(error, "message"),
                "session_id": parse_integer(get_field(error, "session_id")),
                **{
                    name: get_field(error, name)
                    for name in ("client_app_name", "client_hostname")
                },
                "call_record_id": call.get("record_id"),
                "sql_text": event
                and get_field(event, text_fields[call["record_name"]]),
            }


def timeout_waits(folder):
    key_columns = ("server_id", "database_id", "object_name", "wait_type")
    requests = _load_requests(folder)
    timeouts = {c["record_id"]: c for c in timed_out_calls(folder)}
    groups = defaultdict(list)
    call_ids = defaultdict(set)
    for record, wait in file_events(folder, WAIT_EVENTS):
        if call := timeouts.get(
            _find_matching_request(requests, record, wait)[0].get("record_id")
        ):
            key = (
                *map(call.get, key_columns[:3]),
                wait.text("data", "wait_type", "text"),
            )
            groups[key].append(wait)
            call_ids[key].add(call["record_id"])
    for key, waits in groups.items():
        durations = [
            ms for wait in waits if (ms := wait.number("data", "duration")) is not None
        ]
        yield {
            **dict(zip(key_columns, key)),
            "calls": len(call_ids[key]),
            "waits": len(waits),
            "wait_ms": sum(durations) if durations else None,
        }


def page_split_hotspots(folder):
    database_names = {
        (server["server_id"], database["database_id"]): database["database_name"]
        for server in read_parquet_rows(folder, "server_inventory")
        for database in server["dbs"]
        if database["database_id"] > 5
    }
    objects = read_parquet_rows(folder, "catalog_objects")
    split_pages = defaultdict(list)
    for record, event in file_events(folder, ["page_split"]):
        db_key = (record["server_id"], event.number("data", "database_id"))
        file_id, page = event.number("data", "file_id"), event.number("data", "page_id")
        if db_key in database_names and None not in (file_id, page):
            owners = [
                (table["object_id"], allocation["index_id"], table["object_name"])
                for table in objects
                if (table["server_id"], table["database_id"]) == db_key
                and min(file_id, page) > 0
                for allocation in table["allocations"] or []
                if allocation["file_id"] == file_id
                if 0 <= page - allocation["first_page"] < allocation["total_pages"]
            ]
            split_pages[db_key, file_id, min(owners, default=(None,) * 3)].append(page)
    for (
        db_key,
        file_id,
        (object_id, index_id, object_name),
    ), pages in split_pages.items():
        yield {
            "server_id": db_key[0],
            "database_id": db_key[1],
            "file_id": file_id,
            "object_id": object_id,
            "index_id": index_id,
            "database_name": database_names[db_key],
            "object_name": object_name,
            "splits": len(pages),
            "split_pages": len(set(pages)),
        }


def _deadlock_graphs(folder, with_event_files):
    file_reports = (
        file_events(folder, ["xml_deadlock_report"]) if with_event_files else []
    )
    for source, event in (*_ring_buffer_events(folder, "system_health"), *file_reports):
        report_node = (
            event.part("data", "xml_report")
            if event.name == "xml_deadlock_report"
            else None
        )
        if not children(report_node, "*"):
            text = content(report_node) or ""
            if "<deadlock>" not in text:
                text = text.replace("<victim-list/>", "<victim-list>")
                text = text.replace("<victim-list>", "<deadlock><victim-list>")
                text = text.replace("<process-list>", "</victim-list><process-list>")
            report_node = parse(text) and parse(text).parentNode
        for deadlock in descendants(report_node, "deadlock"):
            yield {"server_id": source["server_id"], "event_time": event.time}, deadlock


def _distinct_deadlocks(folder, with_event_files=False):
    unique_deadlocks = {}
    for event_key, deadlock in _deadlock_graphs(folder, with_event_files):
        processes = descendants(deadlock, "process")
        row = {
            **event_key,
            "victim_id": attribute(first(descendants(deadlock, "victimProcess")), "id"),
            "process_ids": ",".join(attribute(process, "id") for process in processes),
            "resource_count": len(children(deadlock, "resource-list", "*")),
        }
        unique_deadlocks[tuple(row.values())] = (row, deadlock)
    return unique_deadlocks.values()


def deadlock_participants(folder):
    def get_distinct_attrs(elements, name="id"):
        return sorted(filter(None, {attribute(element, name) for element in elements}))

    unique_rows = {}
    for event_key, deadlock in _deadlock_graphs(folder, with_event_files=True):
        processes = children(deadlock, "process-list", "process")
        for process in processes:
            process_id, resources = attribute(process, "id"), children(
                deadlock, "resource-list", "*"
            )
            awaited = [
                r
                for r in resources
                if process_id in get_distinct_attrs(descendants(r, "waiter"))
            ]
            owners = [
                owner
                for resource in awaited
                for owner in descendants(resource, "owner")
            ]
            row = {
                **event_key,
                "process_ids": ",".join(get_distinct_attrs(processes)) or None,
                "process_id": process_id,
                "session_id": parse_integer(attribute(process, "spid")),
                "is_victim": process_id
                in get_distinct_attrs(descendants(deadlock, "victimProcess")),
                "lock_mode": attribute(process, "lockMode") or None,
                "input_text": content(first(children(process, "inputbuf"))),
                "waits_on": ",".join(get_distinct_attrs(awaited, "objectname")) or None,
                "blocked_by": ",".join(get_distinct_attrs(owners)) or None,
            }
            unique_rows[tuple(row.values())] = row
    return unique_rows.values()


def deadlock_graph_table(folder):
    return [row for row, _ in _distinct_deadlocks(folder)]


def deadlock_hotspots(folder):
    times_by_object = defaultdict(list)
    for row, deadlock in _distinct_deadlocks(folder, with_event_files=True):
        resources = children(deadlock, "resource-list", "*")
        for name in {attribute(resource, "objectname") for resource in resources} - {
            None
        }:
            times_by_object[row["server_id"], name].append(row["event_time"])
    for (server_id, name), event_times in times_by_object.items():
        yield {
            "server_id": server_id,
            "object_name": name,
            "deadlocks": len(event_times),
            "first_seen": min(filter(None, event_times), default=None),
            "last_seen": max(filter(None, event_times), default=None),
        }


def cpu_history(folder):
    seen = set()
    for record, root in _parse_payloads(folder, "os_ring_buffer"):
        health = first(children(root, "SchedulerMonitorEvent", "SystemHealth"))
        sample_no = parse_integer(attribute(root, "id"))
        ticks = parse_integer(attribute(root, "time"))
        sample_key = (record["server_id"], sample_no, ticks)
        if health is None or None in sample_key or sample_key in seen:
            continue
        seen.add(sample_key)
        process_pct, idle_pct = (
            parse_integer(content(first(children(health, name))))
            for name in ("ProcessUtilization", "SystemIdle")
        )
        event_time = None
        if record["ms_ticks"] is not None:
            event_time = record["collected_at"] - timedelta(
                milliseconds=record["ms_ticks"] - ticks
            )
        yield {
            **dict(zip(("server_id", "sample_no", "sample_ticks"), sample_key)),
            "event_time": event_time,
            "process_pct": process_pct,
            "idle_pct": idle_pct,
            "other_pct": (
                None
                if None in (process_pct, idle_pct)
                else 100 - process_pct - idle_pct
            ),
        }


def cpu_horizon_stats(folder):
    by_server = defaultdict(list)
    for row in sorted(
        cpu_history(folder), key=lambda r: (-r["sample_no"], -r["sample_ticks"])
    ):
        by_server[row["server_id"]].append(row["process_pct"])
    for server_id, newest_first in by_server.items():
        for horizon in (10, 30, 60, 120, 240):
            valid_samples = [cpu for cpu in newest_first[:horizon] if cpu is not None]
            yield {
                "server_id": server_id,
                "horizon": horizon,
                "samples": len(newest_first[:horizon]),
                "avg_cpu": (
                    sum(valid_samples) / len(valid_samples) if valid_samples else None
                ),
                "min_cpu": min(valid_samples, default=None),
                "max_cpu": max(valid_samples, default=None),
            }


def _scan_count(root):
    logical_ops = (
        attribute(operator, "LogicalOp") or ""
        for operator in descendants(root, "RelOp")
    )
    return sum(
        bool(re.fullmatch("(Index|Clustered Index|Table) Scan", op))
        for op in logical_ops
    )


def _statements(root, *path):
    return children(root, "BatchSequence", "Batch", "Statements", *path)


def plan_features(folder):
    missing_index_path = (
        "StmtSimple",
        "QueryPlan",
        "MissingIndexes",
        "MissingIndexGroup",
    )
    for plan, root in _parse_plans(folder):
        flags = [
            parse_integer(attribute(op, "Parallel")) or 0
            for op in descendants(root, "RelOp")
        ]
        databases = [
            attribute(c, "Database") for c in descendants(root, "ColumnReference")
        ]
        yield {
            **_select_fields(plan, "server_id plan_handle objtype usecounts"),
            "is_parallel": plan["cacheobjtype"] == "Compiled Plan"
            and max(flags, default=0) > 0,
            "has_missing_index": bool(_statements(root, *missing_index_path)),
            "scan_count": _scan_count(root),
            "database_list": ";".join(
                sorted({name.lower() for name in databases if name})
            )
            or None,
        }


def scanning_statements(folder):
    metrics = (
        "execution_count total_worker_time total_logical_reads total_physical_reads"
    )
    for plan, root in _parse_plans(folder):
        if scans := _scan_count(root):
            for entry in plan["query_stats"] or []:
                plan_key = _select_fields(plan, "server_id plan_handle")
                yield {
                    **plan_key,
                    "scan_count": scans,
                    **_select_fields(entry, f"start_offset {metrics}"),
                }


def implicit_conversions(folder):
    for plan, root in _parse_plans(folder):
        conversions = descendants(root, "PlanAffectingConvert")
        warnings = [
            node for node in conversions if node.parentNode.localName == "Warnings"
        ]
        for entry in plan["query_stats"] or []:
            for warning_no, warning in enumerate(warnings, start=1):
                issue, expression = (
                    attribute(warning, n) for n in ("ConvertIssue", "Expression")
                )
                yield {
                    **_select_fields(plan, "server_id plan_handle"),
                    "start_offset": entry["start_offset"],
                    "warning_no": warning_no,
                    **_select_fields(entry, "query_hash query_plan_hash"),
                    "convert_issue": issue and issue[:250],
                    "expression": expression and expression[:250],
                }


def key_lookups(folder):
    def format_columns(references):
        return (
            ", ".join(sorted({attribute(column, "Column") for column in references}))
            or None
        )

    for plan, root in _parse_plans(folder):
        lookups = [
            (statement, scan)
            for statement in _statements(root, "*")
            for scan in descendants(statement, "IndexScan")
            if plan["query_stats"] and attribute(scan, "Lookup") == "1"
            if attribute(first(children(scan, "Object")), "Schema")
            not in (None, "[sys]")
        ]
        for lookup_no, (statement, scan) in enumerate(lookups, start=1):
            target = first(children(scan, "Object"))
            outputs = children(scan.parentNode, "OutputList", "ColumnReference")
            seeks = children(scan, "SeekPredicates", "SeekPredicateNew")
            predicate = first(children(scan, "Predicate", "ScalarOperator"))
            yield {
                **_select_fields(plan, "server_id plan_handle"),
                "lookup_no": lookup_no,
                "usecounts": plan["usecounts"],
                "statement_text": attribute(statement, "StatementText"),
                "physical_op": attribute(scan.parentNode, "PhysicalOp"),
                **{
                    f"{level.lower()}_name": attribute(target, level)
                    for level in ("Database", "Schema", "Table", "Index")
                },
                "output_columns": format_columns(outputs),
                "seek_columns": format_columns(
                    c for s in seeks for c in descendants(s, "ColumnReference")
                ),
                "predicate": attribute(predicate, "ScalarString"),
            }


def plan_operator_review(folder):
    def iter_ancestors(node):
        while (node := node.parentNode).localName:
            yield node

    def get_row_estimate(operator):
        text = attribute(operator, "EstimateRows") or ""
        return (
            float(text)
            if re.fullmatch(r"[\d.]+(e[+-]?\d+)?", text, re.IGNORECASE)
            else None
        )

    def classify_operator(operator, name):
        flags = [attribute(scan, "Lookup") for scan in children(operator, "IndexScan")]
        categories = [
            k.lower() for k in ("Lookup", "Spool", "Sort", "Hash") if k in name
        ]
        if "1" in flags or categories:
            return "lookup" if "1" in flags else categories[0]
        if name == "Nested Loops" and attribute(operator, "Parallel") != "1":
            return "serial_loops"
        return (
            "scan"
            if name in ("Index Scan", "Clustered Index Scan", "Table Scan")
            else None
        )

    for plan, root in _parse_plans(folder):
        op_numbers = {op: n for n, op in enumerate(descendants(root, "RelOp"), start=1)}
        parents = {
            op: next((a for a in iter_ancestors(op) if a in op_numbers), None)
            for op in op_numbers
        }
        findings = []
        for operator, operator_no in op_numbers.items():
            input_estimates = [
                get_row_estimate(op) for op in op_numbers if parents[op] is operator
            ]
            input_estimates = [
                estimate for estimate in input_estimates if estimate is not None
            ]
            statements = (
                a for a in iter_ancestors(operator) if a.hasAttribute("StatementText")
            )
            row = {
                **_select_fields(plan, "server_id plan_handle"),
                "operator_no": operator_no,
                "parent_operator_no": op_numbers.get(parents[operator]),
                "finding": classify_operator(
                    operator, attribute(operator, "PhysicalOp") or ""
                ),
                "physical_op": attribute(operator, "PhysicalOp"),
                "estimate_rows": get_row_estimate(operator),
                "input_rows": sum(input_estimates) if input_estimates else None,
                "review_rank": None,
                "usecounts": plan["usecounts"],
                "statement_text": attribute(next(statements, None), "StatementText"),
            }
            max_rows = max(
                {row["estimate_rows"], row["input_rows"]} - {None}, default=-1
            )
            findings += [(-max_rows, operator_no, row)] if row["finding"] else []
        for rank, (_, _, row) in enumerate(sorted(findings), start=1):
            yield row | {"review_rank": rank}


def plan_file_export(folder):
    metrics = "total_worker_time total_logical_reads total_physical_reads total_logical_writes"
    plans = read_parquet_rows(folder, "cached_plans")
    rankings = defaultdict(list)
    ranks_by_plan = {}
    for plan in plans:
        for entry in plan["query_stats"] or []:
            for metric in metrics.split():
                sort_key = (-entry[metric], plan["plan_handle"], entry["start_offset"])
                rankings[plan["server_id"], metric].append(sort_key)
    for (server_id, _), ranking in rankings.items():
        for rank, (_, handle, offset) in enumerate(sorted(ranking)[:20], start=1):
            ranks_by_plan.setdefault((server_id, handle), []).append((rank, offset))
    for plan in plans:
        if statement_ranks := ranks_by_plan.get(
            (plan["server_id"], plan["plan_handle"])
        ):
            xml = parse(plan["query_plan"]) and plan["query_plan"]
            failure_status = "missing" if plan["query_plan"] is None else "malformed"
            digest = sha1(plan["plan_handle"].encode()).hexdigest()
            yield {
                **_select_fields(plan, "server_id plan_handle object_name"),
                "costly_statements": len({offset for _, offset in statement_ranks}),
                "best_rank": min(statement_ranks)[0],
                "export_status": "written" if xml else failure_status,
                "file_name": xml and f"{plan['server_id']}-{digest}.sqlplan",
                "byte_count": xml and len(xml.encode()),
                "plan_xml": xml,
            }


def stream_event_capture(folder):
    for record, event in file_events(folder):
        name = record["record_name"]
        duration = event.number("data", "duration")
        is_monitored_db = event.number("action", "database_id") == 5
        severity = event.number("data", "severity") or 0
        session_matches = {
            "errors": name == "error_reported" and severity > 10 and is_monitored_db,
            "timeouts": name == "rpc_completed" and event.number("data", "result") == 2,
            "deadlocks": name == "xml_deadlock_report",
            "slow_calls": name in REQUEST_EVENTS and (duration or 0) > 5000,
            "page_splits": name == "page_split"
            and (event.number("data", "database_id") or 0) > 5,
            "waits": name in WAIT_EVENTS + REQUEST_EVENTS and is_monitored_db,
        }
        for session in filter(session_matches.get, session_matches):
            record_fields = _select_fields(record, "record_id server_id record_name")
            timing = {"event_time": event.time, "duration": duration}
            yield {"session_name": session, **record_fields, **timing}


def stream_ring_buffer(folder, capacity=3000):
    by_server = defaultdict(list)
    for record, event in file_events(
        folder, (*REQUEST_EVENTS, "sql_statement_completed")
    ):
        if event.time:
            entry = (event.time, record["record_id"], record["record_name"])
            by_server[record["server_id"]].append(entry)
    for server_id, entries in by_server.items():
        for rank, (time, record_id, name) in enumerate(
            sorted(entries)[::-1][:capacity], start=1
        ):
            buffer_key = {"server_id": server_id, "buffer_rank": rank}
            yield {
                **buffer_key,
                "record_id": record_id,
                "record_name": name,
                "event_time": time,
            }


def stream_wait_causality(folder):
    def group_by_activity(event_names):
        grouped = defaultdict(list)
        for record, event in file_events(folder, event_names):
            activity_id = event.activity()
            if (
                event.time
                and activity_id
                and event.number("action", "database_id") == 5
            ):
                grouped[record["server_id"], activity_id].append(
                    (record["record_id"], event)
                )
        return grouped

    requests = group_by_activity(REQUEST_EVENTS)
    for (server_id, activity_id), waits in group_by_activity(WAIT_EVENTS).items():
        for wait_id, wait in waits:
            for request_id, request in requests[server_id, activity_id]:
                if timedelta(0) <= request.time - wait.time <= timedelta(hours=1):
                    yield {
                        "wait_record_id": wait_id,
                        "request_record_id": request_id,
                        "server_id": server_id,
                        "activity_id": activity_id,
                        "wait_time": wait.time,
                        "request_time": request.time,
                        "wait_type": wait.text("data", "wait_type", "text"),
                        "wait_ms": wait.number("data", "duration"),
                        "request_us": request.number("data", "duration"),
                    }


def throttled_alerts(folder):
    readings = defaultdict(list)
    for row in run_sql(load_equivalent_sql(checks.check_evaluation), folder):
        if row["status"]:
            reading = (row["logged_at"], row["line_id"], row["status"])
            readings[row["server_id"], row["check_id"]].append(reading)
    for server in read_parquet_rows(folder, "server_inventory"):
        for check in server["checks"] or []:
            check_key = {
                "server_id": server["server_id"],
                "check_id": check["check_id"],
            }
            for action in check["actions"] or []:
                for alert in _sent_alerts(
                    sorted(readings[tuple(check_key.values())]), action
                ):
                    yield {**check_key, "action_id": action["action_id"], **alert}


def _sent_alerts(readings, action):
    sent_times = []
    limit = 60 if action["hourly_limit"] is None else action["hourly_limit"]
    period = action["repeat_minutes"]
    for prev_status, (time, line_id, status) in zip(
        ["OK", *(r[2] for r in readings)], readings
    ):
        is_failing = status != "OK"
        is_repeat_due = (
            sent_times
            and period is not None
            and time - sent_times[-1] >= timedelta(minutes=period)
        )
        reasons = {
            "change": is_failing and status != prev_status,
            "failure": is_failing and action["every_failure"],
            "repeat": is_failing and is_repeat_due,
            "recovery": not is_failing
            and prev_status != "OK"
            and action["on_recovery"],
        }
        reason = next(filter(reasons.get, reasons), None)
        if (
            reason
            and sum(time - sent_at < timedelta(hours=1) for sent_at in sent_times)
            < limit
        ):
            sent_times.append(time)
            yield {
                "line_id": line_id,
                "logged_at": time,
                "status": status,
                "reason": reason,
            }


stream_alert_outbox = throttled_alerts
