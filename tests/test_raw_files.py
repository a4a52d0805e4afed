"""Test reports that read raw files copied from servers. All file contents are synthetic."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from fleetlens.events.statements import slow_query_log
from fleetlens.logs.errorlog import cluster_node_history
from fleetlens.sinks.tables import SnapshotTable
from fleetlens.sources.files import (
    read_error_logs,
    read_event_exports,
    read_trace_exports,
)
from fleetlens.storage.growth import autogrowth_trace_report
from tests.support.events import event_xml
from tests.support.tables import parse_time, values


def write_server_files(folder, files: dict[str, str], encoding: str = "utf-8"):
    partition_dir = folder / "raw" / "server_id=7"
    partition_dir.mkdir(parents=True)
    for name, content in files.items():
        (partition_dir / name).write_text(content, encoding=encoding)
    return partition_dir.parent


def test_corrupt_error_log_archive_raises_unless_skipped(spark, tmp_path):
    line = "2024-03-0{0} 08:00:00.25 Server      The NETBIOS name of the node is 'N{0}'.\r\n"
    files = {
        "ERRORLOG": "\ufeff" + line.format(9) + "\tNETBIOS in a continuation\n",
        "ERRORLOG.1.gz": "not an archive",
        "ERRORLOG.3": line.format(3),
        "ERRORLOG.5": line.format(1),
    }
    folder = write_server_files(tmp_path, files)
    with pytest.raises(OSError, match="ERRORLOG.1.gz cannot be read"):
        read_error_logs(spark, folder).collect()
    log_df = read_error_logs(spark, folder, skip_unreadable=True)
    assert values(log_df.filter("origin = 'unreadable_file'"), "topic") == [
        "ERRORLOG.1.gz"
    ]
    result_df = cluster_node_history(spark, {"monitor_log": log_df})
    assert values(result_df, "server_id", "archive_no", "node_name", "logged_at") == [
        (7, 0, "N9", parse_time("2024-03-09 08:00:00.25")),
        (7, 3, "N3", parse_time("2024-03-03 08:00:00.25")),
    ]


@pytest.mark.parametrize("encoding", ["utf-8", "utf-16", "utf-16-le", "utf-16-be"])
def test_read_error_logs_preserves_all_lines(spark, tmp_path, encoding):
    line = "2024-03-10 08:00:00.25 spid5s      Échec\r\n"
    files = {"ERRORLOG": "banner\r\n" + 3 * line + "\tdetails\r\n"}
    log_df = read_error_logs(spark, write_server_files(tmp_path, files, encoding))
    assert values(log_df, "message") == ["banner", "Échec", "Échec", "Échec\n\tdetails"]
    assert len(set(values(log_df, "line_id"))) == 4


def test_trace_record_with_invalid_timestamp_is_quarantined(spark, tmp_path):
    log_df = read_trace_exports(
        spark, write_server_files(tmp_path, {"log.csv": "noon,92,a,f,1,1\n"})
    )
    assert autogrowth_trace_report(
        spark, {"monitor_log": log_df}, tmp_path / "out"
    ).isEmpty()
    quarantined_df = SnapshotTable(spark, f"{tmp_path}/out/bad_trace_records").read()
    assert values(quarantined_df, "message") == ["noon,92,a,f,1,1"]


def test_read_event_exports_keeps_duplicates_within_file_and_rejects_utf16(
    spark, tmp_path
):
    files = {"a.xml": 2 * event_xml("page_split", "10:00")}
    events_df = read_event_exports(
        spark, write_server_files(tmp_path / "narrow", files)
    )
    assert len(set(values(events_df, "record_id"))) == 2
    with pytest.raises(PySparkException, match="is UTF-16"):
        read_event_exports(
            spark, write_server_files(tmp_path / "wide", files, "utf-16")
        ).collect()


def test_read_trace_exports_combines_rollover_files(spark, tmp_path):
    files = {
        "log_1.csv": 'start,class,db,file,us,pages\n2024-03-01 10:00:00,92,"a,b",f,2500,128\n',
        "log_2.csv": "2024-03-02 10:00:00,95,c,,999,1\n2024-03-02 11:00:00,20,c,f,1,1\n",
    }
    log_df = read_trace_exports(spark, write_server_files(tmp_path, files))
    result_df = autogrowth_trace_report(spark, {"monitor_log": log_df})
    assert values(
        result_df, "database_name", "logical_name", "duration_ms", "change_mb"
    ) == [
        ("a,b", "f", 2, Decimal("1.00")),
        ("c", None, 0, Decimal("0.01")),
    ]


def test_truncated_event_is_quarantined_without_affecting_others(spark, tmp_path):
    first, truncated, last = (
        event_xml(
            "sql_statement_completed", "10:00", {"duration": micros}, {"database_id": 5}
        )
        for micros in (16_000_000, 17_000_000, 18_000_000)
    )
    export = f'<?xml version="1.0"?>\n<events>\n{first}\n{truncated[:-20]}\n{last}\n</events>\n'
    events_df = read_event_exports(
        spark, write_server_files(tmp_path, {"a.xml": export, "b.xml": first})
    )
    result_df = slow_query_log(spark, {"event_records": events_df}, tmp_path / "out")
    assert values(result_df, "server_id", "duration") == [
        (7, 16_000_000),
        (7, 18_000_000),
    ]
    assert (
        SnapshotTable(spark, f"{tmp_path}/out/unreadable_statement_events")
        .read()
        .count()
        == 1
    )
