"""Tests for batch job outputs and idempotency. Inputs are synthetic."""

import csv
import json
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetlens.agent.runs import morning_job_check
from fleetlens.alerts.high_cpu import high_cpu_alert_report
from fleetlens.alerts.rules import alert_action_binding, alert_threshold_update
from fleetlens.backups.coverage import (
    backup_history_report,
    data_loss_exposure,
    missing_full_backups,
)
from fleetlens.backups.restore import restore_test_plan_export
from fleetlens.blobs.transfer import get_blob_table, export_blobs, import_blobs
from fleetlens.catalog.compression import compression_advice, compression_candidates
from fleetlens.integrity.cascades import ORDER_FOREIGN_KEYS, cascade_delete_rows
from fleetlens.integrity.revalidation import constraint_revalidation
from fleetlens.logs.errorlog import cluster_node_history, recovery_progress
from fleetlens.plans.query_store import query_store_intervals, query_store_summary
from fleetlens.registry import load_equivalent_sql
from fleetlens.security.logins import login_recovery_export, orphan_user_repair
from fleetlens.sinks.tables import AppendTable, SnapshotTable
from fleetlens.sources.tables import read_table
from fleetlens.storage.growth import autogrowth_trace_report, file_growth_view
from fleetlens.waits.history import WaitHistory, wait_sampling_job
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import parse_time, collect_dicts, values


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that reads a job's output table from the test's temporary directory."""
    return lambda name: SnapshotTable(spark, f"{tmp_path}/{name}").read()


def test_wait_sampling_handles_overlapping_and_interrupted_runs(
    spark, sample_data, tmp_path, monkeypatch
):
    samples_df = read_table(spark, sample_data, "wait_samples")
    partial_source = {
        "wait_samples": samples_df.filter(F.hash("captured_at", "wait_type") > 0),
        "server_inventory": read_table(spark, sample_data, "server_inventory"),
    }
    wait_sampling_job(spark, partial_source, tmp_path)

    original_insert = AppendTable.insert_missing

    def insert_then_interrupt(table, df):
        original_insert(table, df)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(AppendTable, "insert_missing", insert_then_interrupt)
        wait_sampling_job(spark, sample_data, tmp_path)

    report_df = wait_sampling_job(spark, sample_data, tmp_path)
    assert_same_rows(
        report_df, run_sql(load_equivalent_sql(wait_sampling_job), sample_data)
    )
    history = WaitHistory(spark, str(tmp_path))
    reading_keys = values(history.readings.read(), *history.readings.key)
    assert len(reading_keys) == len(set(reading_keys)) < samples_df.distinct().count()
    batch_keys = set(values(samples_df, "server_id", "captured_at"))
    assert values(history.batches.read(), "server_id", "captured_at") == sorted(
        batch_keys
    )
    assert (tmp_path / "wait_history" / "capture_date=2024-03-10").is_dir()


def test_missing_column_fails_load_before_any_write(spark, sample_data, tmp_path):
    samples_df = read_table(spark, sample_data, "wait_samples")
    samples_df.drop("wait_time_ms").write.parquet(f"{tmp_path}/wait_samples.parquet")
    with pytest.raises(ValueError, match="wait_time_ms"):
        wait_sampling_job(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("job", [alert_action_binding, alert_threshold_update])
def test_alert_rule_updates_are_idempotent(spark, sample_data, tmp_path, job):
    job(spark, sample_data, tmp_path)
    assert_same_rows(
        job(spark, sample_data, tmp_path),
        run_sql(load_equivalent_sql(job), sample_data),
    )


def test_writes_one_cpu_report_and_notification_per_spike(spark, source, tmp_path):
    def add_reading(server_id, time, message):
        finding = {"origin": "finding", "topic": "CPU Utilization"}
        source.add(
            "monitor_log",
            finding,
            server_id=server_id,
            logged_at=parse_time(time),
            message=message,
        )

    def read_html_tables(file_name):
        page = ElementTree.parse(tmp_path / "cpu_reports" / file_name)
        return [
            [[cell.text for cell in row][:2] for row in t[1:]]
            for t in page.iter("table")
        ]

    for reading in ((1, "10:00", "61%"), (1, "11:00", "99 %"), (2, "10:00", "70%")):
        add_reading(*reading)
    add_reading(3, "10:00", "60%")
    for handle, text, cpu_time in (("a", None, 5), ("b", 'x < "y" & </td>', 9)):
        stats = {"start_offset": 0, "end_offset": -1, "total_worker_time": cpu_time}
        source.add(
            "cached_plans", plan_handle=handle, sql_text=text, query_stats=[stats]
        )
    usage = {"avg_user_impact": 100.0, "user_seeks": 1, "user_scans": 0}
    suggestions = [
        {"index_handle": n, "avg_total_user_cost": n, **usage} for n in (0, 1, 12, 3)
    ]
    source.add("catalog_objects", missing_indexes=suggestions)

    high_cpu_alert_report(spark, source, tmp_path, top=1)
    add_reading(2, "11:30", "80%")
    high_cpu_alert_report(spark, source, tmp_path)

    assert read_html_tables("server_1.html") == [
        [["1", 'x < "y" & </td>'], ["2", None]],
        [["1", "12.00"], ["2", "3.00"], ["3", "1.00"]],
    ]
    assert read_html_tables("server_2.html") == [[], []]
    assert len(list((tmp_path / "cpu_reports").iterdir())) == 2
    assert values(
        spark.read.parquet(f"{tmp_path}/cpu_outbox"), "file_name", "last_high_at"
    ) == [
        ("server_1.html", parse_time("11:00")),
        ("server_2.html", parse_time("10:00")),
        ("server_2.html", parse_time("11:30")),
    ]


def test_restore_plan_rerun_overwrites_same_day_export(spark, source, tmp_path):
    names = ["Métricas", "Reports,Old"]
    source.add(
        "server_inventory",
        server_name=r"A\B",
        dbs=[{"database_name": n} for n in names],
    )
    for start, device_type in (("01:00", 2), ("02:00", 9)):
        backups = ({"database_name": name.upper()} for name in names)
        full_backup = {"backup_type": "D", "media": [{"device_type": device_type}]}
        source.add(
            "backup_sets", *backups, backup_start_date=parse_time(start), **full_backup
        )
        restore_test_plan_export(
            spark, source, tmp_path, as_of=parse_time("2025-01-02 03:00")
        )
    rows = [
        row
        for path in (tmp_path / "restore_plans_20250102").iterdir()
        for row in csv.DictReader(path.read_text(encoding="utf-8").splitlines())
    ]
    assert [(row["plan_name"], row["database_list"]) for row in rows] == [
        (r"A\B.RestorePlan.Cloud.20250102.csv", "Métricas,Reports,Old")
    ]


def test_orphan_repair_updates_only_orphans_and_is_idempotent(
    spark, sample_data, tmp_path, stored
):
    key_cols = ("server_id", "database_id", "principal_id")
    before_df = read_table(spark, sample_data, "security_principals")
    repairs_df = orphan_user_repair(spark, sample_data, tmp_path)
    after_df = stored("repaired_principals")
    assert values(after_df.exceptAll(before_df), *key_cols, "sid") == values(
        repairs_df, *key_cols, "new_sid"
    )
    assert after_df.count() == before_df.count()
    assert orphan_user_repair(
        spark, {"security_principals": after_df}, tmp_path
    ).isEmpty()
    assert after_df.exceptAll(stored("repaired_principals")).isEmpty()


def test_exports_single_login(spark, source, tmp_path, stored):
    logins = (
        {"principal_id": n, "principal_name": name}
        for n, name in enumerate(["App", "etl"])
    )
    source.add("security_principals", *logins, database_id=0, principal_type="S")
    login_recovery_export(spark, source, tmp_path, login="APP")
    assert values(stored("logins"), "login_name", "connect_state") == [
        ("App", "REVOKE")
    ]


def test_quarantines_malformed_trace_records(spark, source, tmp_path, stored):
    valid = ['92,"a,""b""", f ,,-3', "20,a,f,1,1"]
    invalid = [
        None,
        "",
        "92,a,f,1",
        "92,a,f,1,1,",
        "92,a,f,1,1x",
        " 92,a,f,1,1",
        "20,a,f,1.0,1",
    ]
    lines = [
        {"line_id": line_id, "message": text}
        for line_id, text in enumerate(valid + invalid)
    ]
    source.add(
        "monitor_log", *lines, *lines, origin="trace", logged_at=parse_time("10:00")
    )
    report_df = autogrowth_trace_report(spark, source, tmp_path)
    actual = values(report_df, "database_name", "logical_name", "duration_ms")
    assert actual == [('a,"b"', " f ", None)]
    assert values(stored("bad_trace_records"), "line_id", "message") == list(
        enumerate(invalid, 2)
    )


def test_log_search_skips_corrupt_file(spark, sample_data, tmp_path):
    table_dir = tmp_path / "monitor_log.parquet"
    read_table(spark, sample_data, "monitor_log").write.parquet(str(table_dir))
    (table_dir / "broken.parquet").write_text("not Parquet")
    expected = run_sql(load_equivalent_sql(cluster_node_history), sample_data)
    assert_same_rows(cluster_node_history(spark, tmp_path), expected)
    with pytest.raises(Exception, match="broken.parquet"):
        recovery_progress(spark, tmp_path).collect()


def test_constraint_violations_are_quarantined_as_full_rows(
    spark, source, tmp_path, stored
):
    empty_backup = {"backup_set_id": 1, "backup_size": 0, "user_name": "etl"}
    source.add("backup_sets", empty_backup, empty_backup, {"backup_set_id": 2})
    report_df = constraint_revalidation(spark, source, tmp_path)
    assert values(
        report_df, "constraint_name", "checked_rows", "violating_rows", "is_trusted"
    ) == [
        ("ck_backup_order", 3, 0, True),
        ("ck_backup_size", 3, 2, False),
    ]
    quarantined = values(stored("quarantine"), "constraint_name", "row")
    assert [(name, json.loads(row)) for name, row in quarantined] == [
        ("ck_backup_size", {"server_id": 1, **empty_backup})
    ] * 2


def test_cascade_delete_preserves_referential_integrity(
    spark, sample_data, tmp_path, stored
):
    cascade_delete_rows(spark, sample_data, tmp_path, region=3)
    assert values(stored("survivors/region"), "r_regionkey") == [0, 1, 2, 4]
    lineitem_df = stored("survivors/lineitem")
    assert lineitem_df.schema == read_table(spark, sample_data, "lineitem").schema
    for fk in ORDER_FOREIGN_KEYS:
        parent_keys = values(stored(f"survivors/{fk.parent_table}"), fk.parent_column)
        assert set(values(stored(f"survivors/{fk.table}"), fk.column)) <= set(
            parent_keys
        )


def test_blob_export_import_round_trip(spark, tmp_path):
    schema = "blob_id bigint, content binary"
    export_dir = tmp_path / "files"
    blobs = [
        (1, bytes(range(256))),
        (2, b""),
        (3, None),
        (-4, b"minus"),
        (9, b"unmatched"),
    ]
    manifest_df = export_blobs(
        spark.createDataFrame(blobs, schema), "blob_id", "content", str(export_dir)
    )
    assert values(manifest_df, "blob_id", "byte_count") == [
        (-4, 5),
        (1, 256),
        (2, 0),
        (9, 9),
    ]
    (export_dir / "01.bin").write_bytes(b"another spelling")
    table = get_blob_table(spark, f"{tmp_path}/blobs")
    staging = SnapshotTable(spark, f"{tmp_path}/new")
    table.insert_missing(
        spark.createDataFrame([(n, b"old") for n in (-4, 1, 2, 3)], schema)
    )
    for _ in range(2):
        result_df = import_blobs(str(export_dir), table, staging, include_empty=True)
        assert values(result_df.filter(~col("replaced")), "blob_id") == [3]
        assert values(table.read(), "blob_id", "content") == [
            blobs[3],
            blobs[0],
            blobs[1],
            (3, b"old"),
        ]


def test_file_growth_is_registered_as_view(spark, sample_data):
    file_growth_view(spark, sample_data, view="growth")
    totals_df = spark.sql(
        "SELECT server_id, sum(growth_mb) AS mb FROM growth GROUP BY server_id"
    )
    net_growth_sql = """
        SELECT server_id, sum(pages) / 128 AS mb
        FROM (
            SELECT server_id,
                   arg_max(size_pages, captured_at) - arg_min(size_pages, captured_at) AS pages
            FROM file_polls GROUP BY server_id, database_id, file_id
        )
        GROUP BY server_id
    """
    assert_same_rows(totals_df, run_sql(net_growth_sql, sample_data))


def test_reports_respect_as_of_timestamp(spark, source):
    source.add("server_inventory", jobs=[{"job_id": "j", "enabled": True}])
    source.add(
        "job_history", job_id="j", instance_id=1, run_date=20241231, run_status=0
    )
    assert values(
        morning_job_check(spark, source, parse_time("2025-01-01 23:59")), "job_id"
    ) == ["j"]
    assert morning_job_check(spark, source, parse_time("2025-01-02 00:00")).isEmpty()

    backups = ({"backup_finish_date": parse_time(time)} for time in ("01:00", "03:00"))
    source.add("backup_sets", *backups, database_name="Shop")
    for include_open, expected_minutes in ((False, 120), (True, 180)):
        (row,) = collect_dicts(
            data_loss_exposure(
                spark, source, parse_time("06:00"), include_open=include_open
            )
        )
        assert row["max_gap_minutes"] == expected_minutes
