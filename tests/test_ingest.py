"""Tests for raw file and feed ingestion. Inputs are synthetic and often deliberately malformed."""

import gzip
import random
import shutil
from datetime import date, datetime
from itertools import accumulate
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetlens.events.statements import slow_query_log
from fleetlens.ingest.events import event_file_ingest, get_event_table
from fleetlens.ingest.feeds import feed_load_run_log, read_stored_feeds
from fleetlens.ingest.logs import get_log_table, raw_log_ingest
from fleetlens.logs.errorlog import cluster_node_history
from fleetlens.sinks.run_log import COUNT_FIELDS, RunLog
from fleetlens.sources import entries
from fleetlens.sources.event_files import DOCUMENT_FORMAT, read_event_fragments
from fleetlens.sources.files import ERROR_LOG, read_error_logs, read_log
from fleetlens.sources.schemas import FEED_KEYS
from fleetlens.sources.tables import read_table
from fleetlens.storage.growth import autogrowth_trace_report
from fleetlens.streaming.runner import read_stream, run_stream
from tests.support.events import event_xml, make_event_record
from tests.support.tables import parse_time, read_parquet_rows, values

PLAIN_EVENT = event_xml(
    "sql_statement_completed", "10:00", {"duration": 16_000_000}, {"database_id": 5}
)
CDATA_EVENT = event_xml(
    "q", "10:01", {"statement": "<![CDATA[SELECT '<event name=\"x\"/>' < 2]]>"}
)
VALID_EVENTS = [
    PLAIN_EVENT,
    CDATA_EVENT,
    "<event\n  package='é'\tname='a&amp;b'\n  timestamp='2024-03-10T10:00:00+02:00'\n/>",
    '<event name="" timestamp="noon">\r\n<data name="a"><value>a\nb</value></data>\n</event >',
    event_xml(
        "starts", "10:02", {"text": "<![CDATA[a\n<event name='open'>\n<event ]]>"}
    ),
    event_xml(
        "whole",
        "10:03",
        {"text": f"<![CDATA[</event>\n{PLAIN_EVENT}\n{PLAIN_EVENT}\n]]>"},
    ),
    event_xml(
        "nesting", "10:04", {"inner": f"\n{CDATA_EVENT}\n<event>\n<event/>\n</event>\n"}
    ),
    f"<event><!--\n{PLAIN_EVENT}\n--></event>",
]
MALFORMED_EVENTS = [
    "<eve",
    "junk",
    f"{PLAIN_EVENT} junk",
    "<event>&x;</event>",
    "<events/>",
    "<event><a></event>",
]

MESSAGES = [
    "plain",
    "  padded \r",
    "two\n\n\tlines é📦\n",
    "quotes\n2024-03-10 08:00:00.12 not an entry\n2024-13-10 08:00:00.123 nor this",
    "",
    3000 * "long ",
    "plain",
]
LOG_LINES = [
    f"2024-03-10 08:00:00.123 spid5 {message}\n".encode() for message in MESSAGES
]


def write_raw_files(base_dir, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        path = base_dir / "raw" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return f"{base_dir}/raw"


def join_lines(payloads: list[str]) -> str:
    return "".join(f"{payload}\n" for payload in payloads)


def is_well_formed(xml: str | None) -> bool:
    try:
        return ElementTree.fromstring(xml or "") is not None
    except ElementTree.ParseError:
        return False


@pytest.fixture
def split_every(settings):
    def set_split_size(size: int) -> None:
        settings(
            {
                "spark.sql.files.maxPartitionBytes": size,
                "spark.sql.files.maxPartitionNum": 8,
            }
        )

    return set_split_size


@pytest.mark.parametrize("split_bytes", [61, 1000, 1 << 20])
def test_truncated_event_does_not_affect_adjacent_events(
    spark, tmp_path, split_every, split_bytes
):
    rng = random.Random(split_bytes)
    truncated = [CDATA_EVENT[:length] for length in range(len(CDATA_EVENT))]
    valid = [rng.choice(VALID_EVENTS) for _ in range(250)]
    payloads = rng.sample(
        all_events := valid + truncated + MALFORMED_EVENTS, len(all_events)
    )
    split_every(split_bytes)
    raw_dir = write_raw_files(tmp_path, {"a": join_lines(payloads)})
    fragments_df = read_event_fragments(spark, raw_dir).or_fail()
    assert values(fragments_df.filter("is_sound"), "text") == sorted(valid)
    texts = (text for _, text in values(fragments_df, "offset", "text"))
    assert "".join("".join(texts).split()) == "".join("".join(payloads).split())


def test_reads_single_line_document_across_splits(spark, tmp_path, split_every):
    truncated = PLAIN_EVENT.removesuffix("</event>")
    xml = "".join(['\ufeff<?xml version="1.0"?><events>', *3 * VALID_EVENTS, truncated])
    split_every(100)
    fragments_df = read_event_fragments(
        spark, write_raw_files(tmp_path, {"a": xml}), DOCUMENT_FORMAT
    ).or_fail()
    assert values(fragments_df.filter("is_sound"), "text") == sorted(3 * VALID_EVENTS)
    assert fragments_df.filter("NOT is_sound").count() == 1


def test_event_ingest_is_incremental_and_queryable_by_reports(spark, tmp_path, mounted):
    first_path = "server_id=7/file_date=2024-03-09/a.xml"
    files = {
        first_path: join_lines([*VALID_EVENTS[2:4], PLAIN_EVENT[:70], PLAIN_EVENT]),
        "server_id=8/b.xml.gz": gzip.compress(
            join_lines([PLAIN_EVENT, PLAIN_EVENT]).encode()
        ),
        "server_id=8/cut.xml.gz": gzip.compress(join_lines(VALID_EVENTS).encode())[
            :-30
        ],
        "elsewhere/c.xml": PLAIN_EVENT,
    }
    write_raw_files(tmp_path, files)
    event_file_ingest(spark, f"{mounted}/raw/*", f"{mounted}/out")
    write_raw_files(tmp_path, {first_path: files[first_path] + CDATA_EVENT})
    loaded_df = event_file_ingest(spark, f"{mounted}/raw/*", f"{mounted}/out")
    day = date(2024, 3, 9)
    plain_fields = ("sql_statement_completed", "p", parse_time("10:00"), PLAIN_EVENT)
    assert values(loaded_df, *loaded_df.columns) == [
        (7, day, None, None, None, VALID_EVENTS[3]),
        (7, day, "a&b", "é", parse_time("08:00"), VALID_EVENTS[2]),
        (7, day, "q", "p", parse_time("10:01"), CDATA_EVENT),
        (7, day, *plain_fields),
        *2 * [(8, None, *plain_fields)],
    ]
    rejects = values(
        spark.read.parquet(f"{tmp_path}/out/unreadable_pieces"), "path", "text"
    )
    actual = [(path.rpartition("/")[2], text) for path, text in rejects]
    assert actual == [
        ("c.xml", PLAIN_EVENT),
        ("a.xml", PLAIN_EVENT[:70]),
        ("cut.xml.gz", None),
    ]
    source = {"event_records": get_event_table(spark, f"{mounted}/out").read()}
    assert values(slow_query_log(spark, source), "server_id") == [7, 8, 8]


def test_event_structure_is_validated_once(spark, tmp_path, plans):
    raw_dir = write_raw_files(
        tmp_path,
        {"server_id=1/a.xml": join_lines([PLAIN_EVENT, "junk", VALID_EVENTS[2]])},
    )
    loaded_df = event_file_ingest(spark, raw_dir, tmp_path / "out")
    assert plans.leading_to(loaded_df).count("(?<kind>data|action)") == 1
    assert values(loaded_df, "event_xml") == sorted([PLAIN_EVENT, VALID_EVENTS[2]])


@pytest.mark.parametrize("split_bytes", [7, 40, 1 << 20])
def test_split_size_does_not_affect_entries_or_offsets(
    spark, tmp_path, split_every, split_bytes
):
    content = b"".join(LOG_LINES)
    files = {
        "1": content,
        "2": b"\xef\xbb\xbf" + content[:-1],
        "3.gz": gzip.compress(content),
        "4": b"",
    }
    raw_dir = write_raw_files(
        tmp_path, {f"server_id=1/ERRORLOG.{n}": data for n, data in files.items()}
    )
    split_every(split_bytes)
    log_df = read_log(spark, raw_dir, ERROR_LOG).or_fail()
    assert values(log_df, "ref_no", "file_offset", "message") == [
        (archive, offset, message or None)
        for archive, start_offset in ((1, 0), (2, 3), (3, 0))
        for offset, message in zip(
            accumulate(map(len, LOG_LINES), initial=start_offset), MESSAGES
        )
    ]


@pytest.mark.parametrize("encoding", ["utf-16", "utf-16-be"])
def test_reads_utf16_log_across_splits(spark, tmp_path, split_every, encoding):
    # Both non-ASCII characters contain a line feed byte (0x0A) when encoded as UTF-16.
    text = "".join(
        f"2024-03-10 08:00:00.25 spid5s   {n} 上\r\n\tਊ\r\n" for n in range(9)
    )
    split_every(33)
    raw_dir = write_raw_files(tmp_path, {"server_id=1/ERRORLOG": text.encode(encoding)})
    log_df = read_error_logs(spark, raw_dir)
    assert values(log_df, "message") == [f"{n} 上\n\tਊ" for n in range(9)]


def test_rejects_oversized_file_without_entry_boundaries(
    spark, tmp_path, split_every, monkeypatch
):
    monkeypatch.setattr(entries, "MAX_ENTRY_BYTES", 100)
    split_every(64)
    result = read_log(
        spark, write_raw_files(tmp_path, {"server_id=1/a": 50 * "line\n"}), ERROR_LOG
    )
    assert result.rows.isEmpty() and list(result.unreadable.values()) == [
        "An entry has 250 bytes"
    ]


def test_small_files_share_tasks_without_broadcasting_paths(spark, tmp_path, plans):
    files = {
        f"server_id={server_id}/ERRORLOG": b"".join(LOG_LINES[:3])
        for server_id in range(600)
    }
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    sc.setLocalProperty("spark.jobGroup.id", "small files")
    try:
        log_df = read_log(spark, write_raw_files(tmp_path, files), ERROR_LOG).or_fail()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("small files"))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) <= 4 * sc.defaultParallelism
    assert "Broadcast" not in plans.leading_to(log_df)
    assert log_df.count() == 3 * len(files) and spark.conf.getAll == original_conf


def test_split_read_handles_special_names_and_deleted_files(
    spark, tmp_path, split_every, monkeypatch
):
    names = ["a[1]", "b{c,d}", "e*?", "f g%20é", "h\\i", "gone"]
    raw_dir = write_raw_files(
        tmp_path, {f"server_id=1/{name}": 2 * LOG_LINES[0] for name in names}
    )
    original_read_lines = entries._lines

    def delete_file_then_read(*args):
        (tmp_path / "raw/server_id=1/gone").unlink(missing_ok=True)
        return original_read_lines(*args)

    monkeypatch.setattr(entries, "_lines", delete_file_then_read)
    split_every(50)
    result = entries.read_entries(
        spark, raw_dir, entries.EntryLayout(ERROR_LOG.opening)
    )
    actual_names = [path.rpartition("/")[2] for path in values(result.rows, "path")]
    assert actual_names == sorted(2 * names[:-1])
    assert [path.rpartition("/")[2] for path in result.unreadable] == ["gone"]


def test_log_ingest_is_idempotent_and_skips_unreadable_files(spark, tmp_path):
    files = {
        "server_id=7/ERRORLOG": "2024-03-09 08:00:00.250 - The node is 'N1'\nby NetBIOS\n",
        "server_id=7/ERRORLOG.1": b"".join(LOG_LINES),
        "server_id=7/ERRORLOG.2.gz": "not an archive",
        "server_id=7/ERRORLOG.3": LOG_LINES[0],
        "server_id=7/.ERRORLOG.3.crc": b"crc\0\0\0\2\0oops",
        "server_id=7/ERRORLOG.4": LOG_LINES[0].decode().encode("utf-16"),
        "server_id=7/log_1.csv": 2 * "2024-03-01 10:00:00.000,92,db,f,2500,128\n",
        "elsewhere/ERRORLOG": LOG_LINES[0],
    }
    raw_dir = write_raw_files(tmp_path, files)
    output_dir = str(tmp_path / "out")
    traces = ["*/log*.csv", f"{raw_dir}/*/*.csv", "gone/*"]
    matches_df = raw_log_ingest(
        spark, raw_dir, output_dir, traces=traces, search="NETbios"
    )
    assert values(matches_df, "file_label", "process") == [("0", None)]
    assert raw_log_ingest(spark, raw_dir, output_dir, traces=traces).count() == 3 + len(
        MESSAGES
    )
    errors = dict(spark.read.parquet(f"{output_dir}/unreadable_files").collect())
    errors_by_file = {
        path.partition("/raw/")[2]: error for path, error in errors.items()
    }
    assert "Checksum" in errors_by_file.pop("server_id=7/ERRORLOG.3")
    assert "UTF-8" in errors_by_file.pop("server_id=7/ERRORLOG.4")
    assert sorted(errors_by_file) == [
        "elsewhere/ERRORLOG",
        "gone/*",
        "server_id=7/ERRORLOG.2.gz",
    ]
    source = {"monitor_log": get_log_table(spark, output_dir).read()}
    assert values(cluster_node_history(spark, source), "node_name") == ["N1"]
    assert values(autogrowth_trace_report(spark, source), "duration_ms") == [2, 2]


def is_unusable_row(feed: str, row: dict) -> bool:
    if feed == "backup_sets":
        start = row["backup_start_date"]
        finish = row["backup_finish_date"]
        return None in (row["database_name"], start, finish) or finish < start
    if feed == "job_history":
        run_date = str(row["run_date"])
        try:
            return f"{datetime.strptime(run_date, '%Y%m%d'):%Y%m%d}" != run_date
        except ValueError:
            return True
    if feed == "event_records":
        return not is_well_formed(row["payload"])
    return feed == "monitor_log" and not row["message"]


def test_feed_counts_match_python_reference(spark, rough_data, tmp_path, plans):
    expected = []
    for feed, key_cols in sorted(FEED_KEYS.items()):
        rows = read_parquet_rows(rough_data, feed)
        deduped = {tuple(map(row.get, key_cols)): row for row in rows}.values()
        num_invalid = sum(is_unusable_row(feed, row) for row in deduped)
        counts = (
            len(rows),
            len(rows) - len(deduped),
            num_invalid,
            len(deduped) - num_invalid,
        )
        expected.append((feed, "loaded", *counts))
    result_df = feed_load_run_log(spark, rough_data, tmp_path)
    assert plans.leading_to(result_df).count(f"{rough_data}/backup_sets.parquet]") == 1
    for run_df in (result_df, feed_load_run_log(spark, rough_data, tmp_path)):
        assert values(run_df, "feed_name", "status", *COUNT_FIELDS) == expected
    stored_feeds = read_stored_feeds(spark, tmp_path)
    for feed, *_, num_invalid, num_valid in expected:
        assert stored_feeds[feed].count() == num_valid
        assert (
            not num_invalid
            or len(pq.read_table(tmp_path / "set_aside" / feed)["reason"])
            == num_invalid
        )
    runs_df = (
        RunLog(spark, f"{tmp_path}/run_log").all_runs().filter("started_at <= ended_at")
    )
    assert values(runs_df.groupBy("run_id").count(), "count") == [8, 8]


def test_feed_load_shuffles_rows_once(spark, source, tmp_path, settings, plans):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for record_id in (1, 1, 2):
        source.add(
            "event_records", make_event_record(record_id, "system_health", "<a/>")
        )
    feeds = {"event_records": read_table(spark, source, "event_records")}
    for num_loads in (1, 2):
        feed_load_run_log(spark, feeds, tmp_path)
        assert plans.shuffles_of("payload") == num_loads
    assert values(read_stored_feeds(spark, tmp_path)["event_records"], "record_id") == [
        1,
        2,
    ]


def test_deduplicates_keys_across_dates(spark, source, tmp_path):
    for record_id, day in ((1, "08"), (1, "08"), (1, "09"), (2, "09")):
        row = make_event_record(record_id, "system_health", "<a/>")
        source.add(
            "event_records", {**row, "collected_at": parse_time(f"2024-03-{day}")}
        )
    feeds = {"event_records": read_table(spark, source, "event_records")}
    loaded_df = feed_load_run_log(spark, feeds, tmp_path).filter("status = 'loaded'")
    assert values(loaded_df, *COUNT_FIELDS) == [(4, 2, 0, 2)]
    assert values(read_stored_feeds(spark, tmp_path)["event_records"], "record_id") == [
        1,
        2,
    ]


def test_unreadable_feed_does_not_block_other_feeds(spark, sample_data, tmp_path):
    shutil.copy(sample_data / "backup_lsns.parquet", tmp_path)
    shutil.copy(sample_data / "backup_lsns.parquet", tmp_path / "job_history.parquet")
    (tmp_path / "file_polls.parquet").write_text("not Parquet")
    result_df = feed_load_run_log(spark, tmp_path, tmp_path / "out")
    assert values(result_df.filter("status = 'loaded'"), "feed_name") == ["backup_lsns"]
    failed_df = (
        RunLog(spark, f"{tmp_path}/out/run_log").all_runs().filter("rows_read IS NULL")
    )
    errors = dict(values(failed_df, "path", "error_message"))
    assert len(errors) == 7 and all(errors.values())
    assert "lacks the column" in errors[f"{tmp_path}/job_history.parquet"]


def test_report_logs_skipped_corrupt_files(spark, sample_data, tmp_path):
    (table_dir := tmp_path / "monitor_log.parquet").mkdir()
    log_table = pq.read_table(sample_data / table_dir.name)
    pq.write_table(log_table, table_dir / "whole one.parquet")
    pq.write_table(log_table[:0], table_dir / "empty.parquet")
    valid_bytes = (table_dir / "whole one.parquet").read_bytes()
    (table_dir / "no footer.parquet").write_bytes(valid_bytes[:-100])
    (table_dir / "bad pages.parquet").write_bytes(
        valid_bytes[:4] + bytes(1000) + valid_bytes[1004:]
    )
    assert not cluster_node_history(spark, tmp_path, output=str(tmp_path)).isEmpty()
    errors_df = (
        RunLog(spark, f"{tmp_path}/run_log").all_runs().dropna(subset="error_message")
    )
    skipped_files = [path.rpartition("/")[2] for path in values(errors_df, "path")]
    assert skipped_files == ["bad pages.parquet", "no footer.parquet"]


def test_logs_stream_batches_and_failure(spark, sample_data, tmp_path):
    def fail_on_second_batch(batch_df, batch_id: int) -> None:
        assert batch_df.count() and batch_id == 0, "made to fail"

    (table_dir := tmp_path / "job_history.parquet").mkdir()
    for name in "ab":
        pq.write_table(
            pq.read_table(sample_data / table_dir.name)[:5], table_dir / name
        )
    log = RunLog(spark, f"{tmp_path}/log")
    stream_df = read_stream(spark, tmp_path, "job_history", 1)
    with pytest.raises(StreamingQueryException), log.following_streams():
        run_stream(stream_df, fail_on_second_batch, f"{tmp_path}/checkpoint")
    failure, batch = values(log.this_run(), "status", "rows_read", "error_message")
    assert batch == ("loaded", 5, None) and "made to fail" in failure[2]
