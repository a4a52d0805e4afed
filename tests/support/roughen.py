"""Generate a synthetic, fuzzed copy of the sample exports.

The data stays within what an export may contain, but edge cases occur much more often.
"""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fleetlens.sources.schemas import FEED_KEYS, SCHEMAS

_NULLABLE_COLUMNS = {
    "server_inventory": """time_zone settings setting_value counters ignorable_waits backup_files
        jobs owner_name description schedules checks base_object_type threshold_warning
        threshold_critical frequency_minutes user_modified actions repeat_minutes hourly_limit
        template_id mail_items subject recipients sent_status""",
    "event_records": "ms_ticks payload",
    "session_samples": """host_name set_options request_status blocking_session_id last_wait_type
        cpu_time_ms dop plan_handle start_offset end_offset tasks scheduler_id task_state wait_type
        wait_duration_ms resource_description resource_address lock_requests entity_id open_trans
        node_profiles""",
    "backup_sets": """database_name backup_type backup_start_date backup_finish_date backup_size
        compressed_backup_size is_copy_only user_name key_algorithm encryptor_type media
        device_type physical_device_name""",
    "backup_lsns": "first_lsn last_lsn checkpoint_lsn differential_base_lsn",
    "file_polls": "filegroup_name used_pages",
    "cached_plans": "database_id object_name sql_text query_plan query_stats",
    "query_store_stats": "object_name query_sql_text wait_stats",
    "job_history": "message",
    "catalog_objects": """description routine_text column_defs foreign_keys index_defs index_name
        user_lookups index_columns allocations cached_pages sample_kb row_sample_kb page_sample_kb
        stat_defs last_updated histogram_steps range_high_key missing_indexes equality_columns
        inequality_columns included_columns""",
    "security_principals": "sid authentication_type is_disabled member_of perms schema_name",
    "monitor_log": "topic ref_no message",
    "pages": "html",
    "documents": "text",
    "customer": "c_nationkey",
    "supplier": "s_nationkey",
    "orders": "o_custkey o_orderdate",
    "lineitem": "l_suppkey",
}
_COUNTER_COLUMN_PATTERN = re.compile(
    r"total_.*|num_of_.*|io_stall_.*|.*_pages|.*_size|.*sample_kb|.*_ms|leaf_.*|.*row_count"
    r"|waiting_tasks_count|size_in_bytes|cntr_value|modification_counter|run_duration"
)
_EDGE_CASE_STRINGS = {
    "time_zone": ["Mars/Olympus", ""],
    "message": [
        "",
        " 61 ",
        "1e2",
        "7.",
        "61.5 %",
        "+70%",
        "%",
        "NETBIOS 'one",
        '92,"",x,-1500,3',
    ],
    "threshold_warning": ["<> 3", " = 0 ", "=>1", ">=-1.5", ">", "5"],
    "range_high_key": ["2023-02-30", "2023-3-01", "2023-06-06", " 2023-02-01"],
    "resource_description": ["2:", "2:1:1", "2:1:511234", "2:1:x", "a=b="],
    "html": [""],
    "text": ["", "İstanbul KELVIN Ünï"],
}
_XML_MUTATIONS = [
    ("><", ">\n  <"),
    ('="', ' = "'),
    ("<value>", '<type name="any" package="any" /><value>'),
    ("<value>EXEC", "<value><![CDATA[a]]>EXEC"),
    ("<value>web-shop<", "<value><![CDATA[a <> b & [c]]]><"),
    ("<value>web-shop<", '<value><![CDATA[&amp; <action name="session_id">]]><'),
    ("<value>5<", "<value><![CDATA[5]]><"),
    ("&amp;", "&#38;"),
    ("&gt;", ">"),
    ("&amp;", "&"),
    ("'", "&apos;"),
    ("\n", "\r\n"),
    ("<action ", '<action package="any" '),
    ("</event>", "<!-- note --></event>"),
    ("</event>", "</event>tail"),
    ("</data>", '</data><data name="duration"><value>99999999</value></data>'),
    (
        '<data name="duration">',
        '<data name="duration"><value/></data><data name="duration">',
    ),
    ("</data>", "</action>"),
    ("SELECT", "\x01"),
]


def write_fuzzed_copy(sample_dir: Path, output_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    for name in (*sorted({*SCHEMAS, *_NULLABLE_COLUMNS, "region", "nation"}), "part"):
        table = pq.read_table(sample_dir / f"{name}.parquet")
        rows = table.to_pylist()
        if name in FEED_KEYS:
            rows = list(
                {tuple(row[c] for c in FEED_KEYS[name]): row for row in rows}.values()
            )
        nullable = set(_NULLABLE_COLUMNS.get(name, "").split())
        rows = _fuzz_value(name, rows, nullable, rng)
        if name in FEED_KEYS or name in ("query_store_stats", "lineitem"):
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )


def _fuzz_value(name: str, value, nullable: set[str], rng: random.Random):
    if value is None or (name in nullable and rng.random() < 0.05):
        return None
    if isinstance(value, dict):
        return {
            field: _fuzz_value(field, value[field], nullable, rng) for field in value
        }
    if isinstance(value, list):
        return [
            _fuzz_value("", item, nullable, rng)
            for item in value
            if rng.random() > 0.05
        ]
    if rng.random() > 0.1:
        return value
    if _COUNTER_COLUMN_PATTERN.fullmatch(name):
        return rng.choice([0, 1, 16, 1000])
    if name in ("payload", "query_plan"):
        return value.replace(*rng.choice(_XML_MUTATIONS))
    if name.startswith("backup_") and name.endswith("_date"):
        return value.replace(hour=2, minute=30, second=0, microsecond=0)
    if name == "run_time":
        return rng.choice([0, 60, 235959, 240000])
    return rng.choice(_EDGE_CASE_STRINGS.get(name, [value]))
