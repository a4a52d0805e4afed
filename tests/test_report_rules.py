"""Test the boundary conditions of individual reports on synthetic rows with known results."""

from decimal import Decimal

import pytest

from fleetlens.alerts.checks import check_evaluation
from fleetlens.backups.coverage import backup_gap_detail, last_backup_matrix
from fleetlens.backups.restore import restore_chain
from fleetlens.catalog.compression import OPERATION_COUNTERS, compression_advice
from fleetlens.catalog.indexes import index_inventory
from fleetlens.servers.configuration import configuration_drift, host_sizing_advice
from fleetlens.sessions.contention import (
    blocking_chains,
    lock_wait_details,
    tempdb_contention,
)
from fleetlens.storage.growth import file_growth_forecast
from fleetlens.storage.latency import IO_COUNTER_COLUMNS, io_latency_period_report
from fleetlens.storage.space import database_size_report
from fleetlens.waits.reports import wait_period_report
from tests.support.tables import parse_time, values

SHOP = {"database_id": 5, "database_name": "Shop", "state_desc": "ONLINE"}


def add_backups(source, *backups: tuple) -> None:
    """Add Shop database backups from (type, finish time[, copy-only]) tuples, with ids from 1."""
    source.add("server_inventory", dbs=[SHOP])
    for backup_id, (backup_type, finish, *copy_only) in enumerate(backups, start=1):
        times = {
            "backup_start_date": parse_time("00:00"),
            "backup_finish_date": parse_time(finish),
        }
        flags = {"backup_type": backup_type, "is_copy_only": bool(copy_only)}
        source.add(
            "backup_sets",
            backup_set_id=backup_id,
            database_name="SHOP",
            **times,
            **flags,
        )


def test_wait_deltas_skip_resets_and_use_zero_baseline_for_reappearing_types(
    spark, source
):
    samples = {
        "01:00": {"steady": (1, 1000), "reset": (9, 9000), "away": (1, 1000)},
        "02:00": {"steady": (2, 3000), "reset": (1, 1000), "uncounted": (0, 4000)},
        "03:00": {"steady": (2, 9000), "reset": (2, 2000), "away": (2, 5000)},
    }
    for time, readings in samples.items():
        for wait_type, (count, ms) in readings.items():
            counters = {
                "waiting_tasks_count": count,
                "wait_time_ms": ms,
                "signal_wait_time_ms": 0,
            }
            source.add(
                "wait_samples",
                counters,
                counters,
                captured_at=parse_time(time),
                wait_type=wait_type,
            )
    report_df = wait_period_report(spark, source)
    assert values(report_df, "period_end", "wait_type", "wait_s", "avg_wait_s") == [
        (parse_time("02:00"), "steady", 2, 2),
        (parse_time("02:00"), "uncounted", 4, None),
        (parse_time("03:00"), "away", 5, Decimal("2.5")),
        (parse_time("03:00"), "reset", 1, 1),
    ]


def test_decrease_in_one_io_counter_resets_all_counters_for_file(spark, source):
    for time, value, bytes_written in (
        ("01:00", 10, 10),
        ("02:00", 30, 9),
        ("03:00", 35, 9),
    ):
        counters = {
            **dict.fromkeys(IO_COUNTER_COLUMNS, value),
            "num_of_bytes_written": bytes_written,
        }
        source.add(
            "file_polls",
            counters,
            captured_at=parse_time(time),
            database_id=5,
            file_id=1,
        )
    report_df = io_latency_period_report(spark, source)
    assert values(report_df, "period_end", "read_count") == [
        (parse_time("02:00"), 30),
        (parse_time("03:00"), 5),
    ]


def test_growth_forecast_handles_constant_usage_and_does_not_clamp_negatives(
    spark, source
):
    for file_id, used_pages in (
        (1, [777, 777, 777]),
        (2, [384, 256, 128]),
        (3, [5, None, None]),
    ):
        for day, pages in zip(("08", "09", "10"), used_pages):
            poll = {
                "captured_at": parse_time(f"2024-03-{day} 12:00"),
                "used_pages": pages,
            }
            source.add("file_polls", poll, file_id=file_id, file_type="ROWS")
    forecasts = values(
        file_growth_forecast(spark, source), "file_id", "mb_per_day", "forecast_mb"
    )
    assert forecasts == [(1, 0.0, 777 / 128), (2, -1.0, -29.0)]


def test_blocking_chains_end_at_missing_orphaned_or_self_blockers(spark, source):
    blockers = {1: 99, 2: 1, 3: 3, 4: 3, 5: -2, 6: 5, 7: 8, 8: 7, 9: 8}
    sessions = [
        {"session_id": spid, "blocking_session_id": blocker}
        for spid, blocker in blockers.items()
    ]
    source.add("session_samples", *sessions, *sessions, captured_at=parse_time("01:00"))
    source.add(
        "session_samples",
        session_id=99,
        blocking_session_id=2,
        captured_at=parse_time("02:00"),
    )
    columns = ("session_id", "leader_session_id", "depth", "leader_blocks", "in_cycle")
    assert values(blocking_chains(spark, source), *columns) == [
        (1, 99, 1, 2, False),
        (2, 99, 2, 2, False),
        (4, 3, 1, 1, False),
        (6, 5, 1, 1, False),
        *((spid, None, None, None, True) for spid in (7, 8, 9)),
        (99, 2, 1, 1, False),
    ]


def test_tempdb_contention_classifies_allocation_pages_by_interval(spark, source):
    page_types = {
        1: "PFS",
        8089: "PFS",
        2: "GAM",
        511234: "GAM",
        511235: "SGAM",
        8088: "Not",
        0: "Not",
    }
    tasks = [
        {"wait_type": "PAGELATCH_UP", "resource_description": f"2:1:{page}"}
        for page in page_types
    ]
    source.add("session_samples", tasks=tasks)
    actual = values(tempdb_contention(spark, source), "page_no", "page_kind")
    assert {page: label.split()[1] for page, label in actual} == page_types


def test_lock_entity_id_resolves_to_object_before_partition(spark, source):
    locks = [
        {"lock_owner_address": str(n), "database_id": 5, "entity_id": n}
        for n in range(7, 11)
    ]
    tasks = [{"resource_address": address} for address in ("7", "8", "8", "9")]
    source.add("session_samples", lock_requests=locks, tasks=tasks, database_id=1)
    partitions = [
        {"index_id": index, "hobt_id": 7, "allocation_unit_id": 8} for index in (3, 2)
    ]
    source.add(
        "catalog_objects",
        database_id=5,
        object_id=1,
        object_name="one",
        allocations=partitions,
    )
    source.add("catalog_objects", database_id=5, object_id=7, object_name="seven")
    actual = values(
        lock_wait_details(spark, source), "entity_id", "object_name", "index_id"
    )
    assert actual == [(7, "seven", None), (8, "one", 2), (9, None, None)]


def test_tied_log_backups_count_separately_and_share_previous_backup(spark, source):
    add_backups(
        source, ("D", "01:00"), ("D", "01:10", "copy"), ("L", "02:30"), ("L", "02:30")
    )
    columns = ("last_full_text", "last_diff_text", "second_last_log_text")
    matrix = values(last_backup_matrix(spark, source), *columns)
    assert matrix == [("10/03/2024 01:00", "No Diff", "10/03/2024 02:30")]
    gaps = values(
        backup_gap_detail(spark, source), "backup_set_id", "minutes_since_previous"
    )
    assert gaps == [(1, None), (2, 10), (3, 80), (4, 80)]


def add_backup_chain(source, damaged=(), unnumbered=()) -> None:
    """Add hourly Shop backups, defined as (type, first LSN, last LSN, differential base LSN)."""
    lsn_offset = 9 * 10**18
    backups = [
        ("L", 0, 10, 0),
        ("D", 14, 15, 0),
        ("L", 10, 20, 0),
        ("D", 24, 25, 0),
        ("L", 20, 30, 0),
        ("I", 34, 35, 24),
        ("L", 30, 40, 0),
        ("L", 40, 40, 0),
        ("L", 40, 50, 0),
    ]
    source.add("server_inventory", dbs=[SHOP])
    for backup_id, (backup_type, first_lsn, last_lsn, base_lsn) in enumerate(
        backups, start=1
    ):
        backup = {
            "backup_type": backup_type,
            "backup_finish_date": parse_time(f"0{backup_id}:00"),
        }
        backup |= {"database_name": "SHOP", "is_damaged": backup_id in damaged}
        lsns = {
            "first_lsn": first_lsn,
            "last_lsn": last_lsn,
            "checkpoint_lsn": first_lsn,
        }
        lsns = {
            name: lsn_offset + lsn
            for name, lsn in {**lsns, "differential_base_lsn": base_lsn}.items()
        }
        source.add("backup_sets", backup, backup_set_id=backup_id)
        source.add(
            "backup_lsns",
            {} if backup_id in unnumbered else lsns,
            backup_set_id=backup_id,
        )


def test_restore_chain_selects_backups_for_point_in_time(spark, source):
    add_backup_chain(source)
    copy_only = {"backup_set_id": 99, "backup_type": "D", "is_copy_only": True}
    source.add(
        "backup_sets",
        copy_only,
        database_name="shop",
        backup_finish_date=parse_time("06:30"),
    )
    for target_time, backup_ids in (
        ("01:30", []),
        ("03:00", [2, 3]),
        ("07:00", [4, 6, 7]),
    ):
        chain = values(
            restore_chain(spark, source, parse_time(target_time)),
            "step",
            "backup_set_id",
        )
        assert chain == list(enumerate(backup_ids, start=1))


@pytest.mark.parametrize(
    ("faults", "steps", "ends_early"),
    [
        ({}, [4, 6, 7, 9], False),
        ({"damaged": [4]}, [2, 3, 5, 7, 9], False),
        ({"damaged": [6]}, [4, 5, 7, 9], False),
        ({"damaged": [5, 8]}, [4, 6, 7, 9], False),
        ({"damaged": [7]}, [4, 6], True),
        ({"damaged": [9]}, [4, 6, 7], True),
        ({"unnumbered": [9]}, [4, 6, 7], True),
        ({"damaged": [2, 4]}, [], None),
    ],
)
def test_restore_chain_includes_only_restorable_backups(
    spark, source, faults, steps, ends_early
):
    add_backup_chain(source, **faults)
    chain = values(
        restore_chain(spark, source), "step", "backup_set_id", "reaches", "ends_early"
    )
    assert chain == [
        (n, backup_id, parse_time(f"0{steps[-1]}:00"), ends_early)
        for n, backup_id in enumerate(steps, 1)
    ]


def test_unallocated_space_is_rounded_only_after_subtracting(spark, source):
    source.add("server_inventory", dbs=[SHOP])
    poll = {
        "captured_at": parse_time("09:00"),
        "file_id": 1,
        "file_type": "ROWS",
        "size_pages": 3,
    }
    source.add("file_polls", poll, database_id=5)
    source.add("catalog_objects", database_id=5, allocations=[{"total_pages": 2}])
    sizes = values(database_size_report(spark, source), "data_mb", "unallocated_mb")
    assert sizes == [(Decimal("0.02"), Decimal("0.01"))]


def test_compression_advice_at_threshold_boundaries(spark, source):
    # (scans, updates, page-compressed KB) -> advice. Row compression reduces 100 KB to 80 KB.
    cases = {
        (75, 25, 50): None,
        (100, 0, 100): None,
        (100, 0, 79): "Page",
        (80, 20, 10): "Row",
        (81, 19, 71): "Row",
        (81, 19, 70): "Page",
    }
    defaults = {
        **dict.fromkeys(OPERATION_COUNTERS, 0),
        "sample_kb": 100,
        "row_sample_kb": 80,
    }
    partitions = [
        {**defaults, "index_id": 1, "partition_number": i, "used_pages": 100}
        | dict(zip(("range_scan_count", "leaf_update_count", "page_sample_kb"), case))
        for i, case in enumerate(cases)
    ]
    source.add("catalog_objects", type_desc="USER_TABLE", allocations=partitions)
    actual = dict(
        values(compression_advice(spark, source), "partition_number", "advice")
    )
    assert [actual.get(i) for i in range(len(cases))] == list(cases.values())


def test_index_inventory_filters_by_table_and_orders_columns_by_position(spark, source):
    index_columns = [
        {"index_column_id": position, "column_id": column_id, "is_included": False}
        for position, column_id in ((3, 1), (1, 2), (2, 99))
    ]
    source.add(
        "catalog_objects",
        {"object_name": "Wanted"},
        {"object_name": "Other"},
        column_defs=[
            {"column_id": 1, "column_name": "a"},
            {"column_id": 2, "column_name": "b"},
        ],
        index_defs=[{"index_id": 1, "index_columns": index_columns}],
    )
    result_df = index_inventory(spark, source, table="WANTED")
    assert values(result_df, "key_columns", "included_columns", "size_kb") == [
        ("b, a", None, None)
    ]


def test_check_evaluation_supports_all_threshold_operators(spark, source):
    matches = {
        ">1": [2],
        " >= 1 ": [1, 2],
        "<1": [0],
        "<=1": [0, 1],
        "=1.0": [1],
        "<>1": [0, 2],
    }
    thresholds = [*matches, "=>1", "1", ">x", None]
    checks = [
        {
            "check_id": check_id,
            "check_name": expr,
            "threshold_warning": expr,
            "enabled": True,
        }
        for check_id, expr in enumerate(thresholds)
    ]
    source.add("server_inventory", checks=checks)
    for check_id in range(len(checks)):
        source.add(
            "monitor_log",
            *({"message": n} for n in "012"),
            origin="check",
            ref_no=check_id,
        )
    warnings_df = check_evaluation(spark, source).filter("status = 'WARNING'")
    expected = sorted((expr, reading) for expr in matches for reading in matches[expr])
    assert values(warnings_df, "check_name", "reading") == expected


def test_sizing_advice_for_small_and_large_hosts(spark, source):
    # (cores, NUMA nodes, memory GB) -> (GB reserved for the OS, MAXDOP).
    hosts = {
        (4, 1, 4): (1, 0),
        (5, 1, 16): (4, 2),
        (16, 2, 32): (6, 6),
        (64, 1, 128): (18, 8),
    }
    for server_id, (cores, nodes, memory_gb) in enumerate(hosts):
        host = {
            "cpu_count": cores,
            "numa_nodes": nodes,
            "physical_memory_kb": memory_gb * 1024**2,
        }
        source.add("server_inventory", host, server_id=server_id)
    assert values(host_sizing_advice(spark, source), "os_gb", "maxdop") == list(
        hosts.values()
    )


def test_configuration_drift_excludes_nulls_from_most_common_value(spark, source):
    for server_id, value in enumerate([None, None, "b", "B"]):
        settings = [{"setting_name": "SQLArg0", "setting_value": value}]
        source.add("server_inventory", server_id=server_id, settings=settings)
    drift = values(
        configuration_drift(spark, source), "server_id", "usual_value", "differs"
    )
    assert drift == [(0, "B", True), (1, "B", True), (2, "B", True), (3, "B", False)]
