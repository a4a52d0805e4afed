"""Test that streaming jobs match batch results despite out-of-order data, restarts and replays."""

import random
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from time import monotonic, sleep

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from fleetlens.registry import REPORTS, load_equivalent_sql
from fleetlens.sinks import tables
from fleetlens.streaming.alert_outbox import stream_alert_outbox
from fleetlens.streaming.capture import stream_event_capture
from fleetlens.streaming.causality import stream_wait_causality
from fleetlens.streaming.cells import SERVERS_PER_GROUP
from fleetlens.streaming.cpu_threshold import stream_cpu_threshold
from fleetlens.streaming.ring_buffer import stream_ring_buffer
from fleetlens.streaming.silent_checks import stream_silent_checks
from fleetlens.streaming.timeline import Timeline
from fleetlens.streaming.wait_deltas import stream_wait_deltas
from tests.support import brute_force
from tests.support.compare import assert_same_rows, run_sql
from tests.support.events import event_xml, make_event_record
from tests.support.tables import make_arrow_table, parse_time, collect_dicts, values

FEED_BY_JOB = {
    "stream_alert_outbox": "monitor_log",
    "stream_cpu_threshold": "monitor_log",
    "stream_event_capture": "event_records",
    "stream_ring_buffer": "event_records",
    "stream_silent_checks": "monitor_log",
    "stream_wait_causality": "event_records",
    "stream_wait_deltas": "wait_samples",
}

# These jobs write several tables per micro-batch, so a failure is also injected between writes.
TIMELINE_JOBS = ("stream_alert_outbox", "stream_silent_checks", "stream_wait_deltas")


class StreamHarness:
    """Manage the source and output directories of a streaming job under test."""

    def __init__(self, folder):
        self.source = folder / "source"
        self.output = folder / "output"

    def deliver(self, table: str, rows: pa.Table | list[dict]) -> None:
        table_dir = self.source / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        rows = rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows)
        pq.write_table(rows, table_dir / "_incoming")
        (table_dir / "_incoming").rename(
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
        )

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash after writing batch output."""
        commits = self.output.glob("checkpoints/*/commits/[0-9]*")
        latest = max(
            (path for path in commits if path.name.isdigit()), key=lambda p: int(p.name)
        )
        latest.with_name(f".{latest.name}.crc").unlink(missing_ok=True)
        latest.unlink()


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamHarness(tmp_path)


@pytest.mark.parametrize("name", FEED_BY_JOB)
def test_stream_matches_batch_with_out_of_order_input_and_crashes(
    spark, rough_data, inbox, monkeypatch, name
):
    monkeypatch.setattr(tables, "REVISIONS_PER_COMPACTION", 1)
    job, feed = REPORTS[name], FEED_BY_JOB[name]
    rows = pq.read_table(rough_data / f"{feed}.parquet")
    shuffled_indices = random.Random(2).sample(range(len(rows)), len(rows))
    inbox.deliver(
        "server_inventory", pq.read_table(rough_data / "server_inventory.parquet")
    )
    inbox.deliver(feed, rows.take(shuffled_indices[0::3]))
    inbox.deliver(feed, rows.take(shuffled_indices[1::3]))
    job(spark, inbox.source, inbox.output, files_per_batch=1)
    inbox.forget_last_commit()
    inbox.deliver(feed, rows.take(shuffled_indices[2::3] + shuffled_indices[:200]))
    if name in TIMELINE_JOBS:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="finish"
        ):
            patch.delattr(Timeline, "finish")
            job(spark, inbox.source, inbox.output, files_per_batch=1)
    result_df = job(spark, inbox.source, inbox.output, files_per_batch=1)
    sql = load_equivalent_sql(job)
    expected = (
        run_sql(sql, rough_data)
        if sql
        else list(getattr(brute_force, name)(rough_data))
    )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("name", FEED_BY_JOB)
def test_empty_source_returns_empty_result(spark, inbox, name):
    inbox.deliver("server_inventory", [])
    (inbox.source / f"{FEED_BY_JOB[name]}.parquet").mkdir()
    assert REPORTS[name](spark, inbox.source, inbox.output).isEmpty()


def test_stream_with_trigger_interval_runs_until_stopped(spark, inbox):
    def wait_for_batch(batch_id: int) -> None:
        deadline = monotonic() + 120
        while not (
            inbox.output / f"checkpoints/ring_buffer/commits/{batch_id}"
        ).exists():
            assert monotonic() < deadline and not future.done()
            sleep(0.1)

    payload = event_xml("rpc_completed", "10:00")
    inbox.deliver("event_records", [make_event_record(1, "rpc_completed", payload)])
    with ThreadPoolExecutor() as pool:
        interval = timedelta(seconds=0.5)
        future = pool.submit(
            stream_ring_buffer, spark, inbox.source, inbox.output, every=interval
        )
        try:
            wait_for_batch(0)
            inbox.deliver(
                "event_records", [make_event_record(2, "rpc_completed", payload)]
            )
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert values(future.result(), "record_id") == [1, 2]


def make_row_pair(
    feed: str, days: int, server_id: int = 1, hours: int = 0
) -> list[dict]:
    """Build two related rows, offset from the base timestamp by `days` and `hours`.

    For `monitor_log`, build one pair of findings and one pair of check readings.
    """
    rows = []
    for second, name in enumerate(("wait_completed", "rpc_completed")):
        timestamp = parse_time("10:00") + timedelta(days, second, hours=hours)
        seq_num = 2 * (days + hours + 1000) + second
        row_id = 10_000 * server_id + seq_num
        actions = {"database_id": 5, "attach_activity_id": f"{days:036}-{second}"}
        event = make_event_record(
            row_id, name, event_xml(name, timestamp.isoformat(), {}, actions)
        )
        counters = dict.fromkeys(("waiting_tasks_count", "wait_time_ms"), seq_num)
        line = {"logged_at": timestamp, "topic": "CPU Utilization", "ref_no": 1}
        rows += {
            "event_records": [{**event, "collected_at": timestamp}],
            "wait_samples": [{"captured_at": timestamp, "wait_type": "W", **counters}],
            "monitor_log": [
                {
                    **line,
                    "line_id": row_id,
                    "origin": "finding",
                    "message": f"9{second}%",
                },
                {**line, "line_id": -row_id, "origin": "check", "message": str(second)},
            ],
        }[feed]
    return [{**row, "server_id": server_id} for row in rows]


def deliver_checks(inbox: StreamHarness, *server_ids: int) -> None:
    action = {"action_id": 1, "every_failure": False, "on_recovery": True}
    check = {
        "check_id": 1,
        "enabled": True,
        "threshold_critical": ">0",
        "frequency_minutes": 5,
    }
    checks = [{**check, "actions": [action]}, {**check, "check_id": 2}]
    inbox.deliver(
        "server_inventory", [{"server_id": n, "checks": checks} for n in server_ids]
    )


@pytest.mark.parametrize("name", FEED_BY_JOB)
def test_keeps_rows_arriving_a_year_late_or_after_future_dated_rows(
    spark, inbox, tmp_path, name
):
    job, feed = REPORTS[name], FEED_BY_JOB[name]
    deliver_checks(inbox, 1, 2)
    late_rows = make_row_pair(feed, -365)
    future_rows = make_row_pair(feed, 365)
    on_time_rows = make_row_pair(feed, 0) + make_row_pair(feed, 0, server_id=2)
    for batch in (
        late_rows[:1] + future_rows,
        on_time_rows,
        late_rows + future_rows[:1],
    ):
        inbox.deliver(feed, batch)
        result_df = job(spark, inbox.source, inbox.output)
    single_run_rows = collect_dicts(job(spark, inbox.source, tmp_path / "at_once"))
    assert len(single_run_rows) >= 4
    assert_same_rows(result_df, single_run_rows)


@pytest.fixture
def files(spark, monkeypatch) -> dict[int, set[str]]:
    """Record the stored Parquet files that each micro-batch reads, keyed by batch ID."""
    files_by_batch = defaultdict(set)
    original_parquet = DataFrameReader.parquet

    def parquet_spy(reader, *paths):
        df = original_parquet(reader, *paths)
        if batch_id := spark.sparkContext.getLocalProperty("streaming.sql.batchId"):
            files_by_batch[int(batch_id)].update(df.inputFiles())
        return df

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    return files_by_batch


# Exclude stream_silent_checks: it tracks event time and expired deadlines across all servers.
@pytest.mark.parametrize(
    "name", [name for name in FEED_BY_JOB if name != "stream_silent_checks"]
)
def test_micro_batch_prunes_history_and_other_server_groups(spark, inbox, files, name):
    job = REPORTS[name]
    feed = FEED_BY_JOB[name]
    other_server_id = 7 * SERVERS_PER_GROUP
    deliver_checks(inbox, 1, other_server_id)
    for day in range(7):
        inbox.deliver(
            feed, make_row_pair(feed, day) + make_row_pair(feed, day, other_server_id)
        )
        sleep(0.01)
    inbox.deliver(feed, make_row_pair(feed, 1)[:2])
    job(spark, inbox.source, inbox.output, files_per_batch=1)
    assert len(files[6]) <= len(files[2])
    assert files[7] and not any("server_group=7" in path for path in files[7])


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_event_capture", "captures"),
        ("stream_cpu_threshold", "cpu_readings"),
        ("stream_wait_causality", "activity_events"),
    ],
)
def test_micro_batch_prunes_earlier_hours_of_same_day(spark, inbox, files, name, table):
    for hours in range(0, 10, 2):
        inbox.deliver(
            FEED_BY_JOB[name], make_row_pair(FEED_BY_JOB[name], 0, hours=hours)
        )
        sleep(0.01)
    REPORTS[name](spark, inbox.source, inbox.output, files_per_batch=1)
    assert sum(f"/{table}/" in path for path in files[4]) == 1


def test_silent_check_is_detected_via_other_servers_and_corrected_by_late_readings(
    spark, inbox
):
    checks = [{"check_id": 1, "enabled": True, "frequency_minutes": 10}]
    other_server_id = 7 * SERVERS_PER_GROUP
    inbox.deliver(
        "server_inventory",
        [{"server_id": n, "checks": checks} for n in (1, other_server_id)],
    )

    def ingest_and_get_gaps(*readings: tuple[int, str], as_of: str) -> list:
        lines = [
            {"server_id": n, "logged_at": parse_time(time)} for n, time in readings
        ]
        inbox.deliver(
            "monitor_log", [{"origin": "check", "ref_no": 1, **line} for line in lines]
        )
        gaps_df = stream_silent_checks(
            spark, inbox.source, inbox.output, parse_time(as_of)
        )
        gaps = values(gaps_df.filter("server_id = 1"), "last_seen_at", "resumed_at")
        return [tuple(time and f"{time:%H:%M}" for time in gap) for gap in gaps]

    assert ingest_and_get_gaps((other_server_id, "09:55"), as_of="09:55") == [
        (None, None)
    ]
    assert (
        ingest_and_get_gaps((1, "10:00"), (other_server_id, "10:10"), as_of="10:10")
        == []
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.delattr(Timeline, "finish")
        ingest_and_get_gaps((other_server_id, "10:11"), as_of="10:11")
    log_path = f"{inbox.output}/silences"
    assert (
        spark.read.parquet(log_path)
        .filter("server_id = 1 AND due_at IS NOT NULL")
        .count()
        == 1
    )
    assert ingest_and_get_gaps((1, "10:30"), as_of="10:35") == [("10:00", "10:30")]
    assert ingest_and_get_gaps((1, "10:10"), (1, "10:10"), as_of="10:35") == [
        ("10:10", "10:30")
    ]
    assert ingest_and_get_gaps((1, "10:20"), as_of="10:41") == [("10:30", None)]
    log_df = spark.read.parquet(log_path).drop("revision")
    assert log_df.count() == log_df.distinct().count()


def test_sessions_and_malformed_records_are_written_to_separate_partitions(
    spark, inbox
):
    timeout_xml = event_xml("rpc_completed", "10:00", {"result": 2, "duration": 5001})
    payloads = [timeout_xml, timeout_xml[:60]]
    inbox.deliver(
        "event_records",
        [make_event_record(n, "rpc_completed", p) for n, p in enumerate(payloads)],
    )
    stream_event_capture(spark, inbox.source, inbox.output)
    partition_dirs = (inbox.output / "captures").glob("session_name=*")
    assert {
        path.name: pq.read_table(path)["payload"].to_pylist() for path in partition_dirs
    } == {
        "session_name=slow_calls": [timeout_xml],
        "session_name=timeouts": [timeout_xml],
        "session_name=unreadable": [timeout_xml[:60]],
    }


def test_late_event_does_not_evict_newer_event_from_ring_buffer(spark, inbox):
    batches = [
        ({1: "10:00", 2: "11:00", 3: "11:00"}, [3, 2]),
        ({4: "09:00", 5: "11:30"}, [5, 3]),
    ]
    for times_by_id, expected_ids in batches:
        name = "rpc_completed"
        events = [
            make_event_record(record_id, name, event_xml(name, time))
            for record_id, time in times_by_id.items()
        ]
        inbox.deliver("event_records", events)
        buffer_df = stream_ring_buffer(spark, inbox.source, inbox.output, capacity=2)
        assert values(buffer_df, "buffer_rank", "record_id") == list(
            enumerate(expected_ids, start=1)
        )


def test_waits_join_to_request_within_preceding_hour_inclusive(spark, inbox):
    def make_event(record_id, name, time, activity_id="A" * 36):
        actions = {"database_id": 5, "attach_activity_id": f"{activity_id}-{record_id}"}
        return make_event_record(record_id, name, event_xml(name, time, {}, actions))

    times = ["01:29:59.999", "01:30", "02:00", "02:30", "02:30:00.001"]
    waits = [
        make_event(record_id, "wait_completed", time)
        for record_id, time in enumerate(times)
    ]
    short_id_events = [
        make_event(7, "wait_completed", "02:00", "B"),
        make_event(8, "rpc_completed", "02:30", "B"),
    ]
    inbox.deliver(
        "event_records",
        [make_event(9, "rpc_completed", "02:30"), *waits, *short_id_events],
    )
    pairs_df = stream_wait_causality(spark, inbox.source, inbox.output)
    assert values(pairs_df, "wait_record_id", "request_record_id") == [
        (1, 9),
        (2, 9),
        (3, 9),
    ]


def test_late_reading_retracts_flagged_window(spark, inbox):
    finding = {"server_id": 1, "origin": "finding", "topic": "CPU Utilization"}
    batches = [
        ({"02:04:59": "70%", "02:05": "60%"}, [parse_time("02:00")]),
        ({"02:00": "50%", "02:09": "61%"}, [parse_time("02:05")]),
    ]
    for batch_id, (readings, expected_starts) in enumerate(batches):
        lines = [
            {
                **finding,
                "line_id": 10 * batch_id + n,
                "logged_at": parse_time(time),
                "message": message,
            }
            for n, (time, message) in enumerate(readings.items())
        ]
        inbox.deliver("monitor_log", lines)
        windows_df = stream_cpu_threshold(spark, inbox.source, inbox.output)
        assert values(windows_df, "window_start") == expected_starts


def test_late_counter_sample_splits_enclosing_interval(spark, inbox):
    counter_cols = ("waiting_tasks_count", "wait_time_ms", "signal_wait_time_ms")
    for hours in ([1, 5, 7], [8], [4]):
        readings = [
            {"server_id": 1, "wait_type": "W", "captured_at": parse_time(f"0{hour}:00")}
            | dict.fromkeys(counter_cols, hour)
            for hour in hours
        ]
        inbox.deliver("wait_samples", readings)
        deltas_df = stream_wait_deltas(spark, inbox.source, inbox.output)
    delta_rows = values(deltas_df, "previous_at", "captured_at", "waits")
    intervals = [(start.hour, end.hour, waits) for start, end, waits in delta_rows]
    assert intervals == [(1, 4, 3), (4, 5, 1), (5, 7, 2), (7, 8, 1)]


def test_alerts_are_rate_limited_across_batches_and_corrected_by_late_readings(
    spark, inbox
):
    policy = {
        "every_failure": False,
        "on_recovery": True,
        "repeat_minutes": 20,
        "hourly_limit": 2,
    }
    check = {"check_id": 1, "enabled": True, "threshold_critical": ">0"}
    checks = [{**check, "actions": [{"action_id": 1, **policy}]}]
    inbox.deliver("server_inventory", [{"server_id": 1, "checks": checks}])

    def ingest_and_get_alerts(readings_by_minute: dict[int, int]) -> list:
        """Ingest readings keyed by minute (also used as the line ID) and return current alerts."""
        lines = [
            {"line_id": minute, "server_id": 1, "origin": "check", "ref_no": 1}
            | {
                "logged_at": parse_time("00:00") + timedelta(minutes=minute),
                "message": str(reading),
            }
            for minute, reading in readings_by_minute.items()
        ]
        inbox.deliver("monitor_log", lines)
        alerts_df = stream_alert_outbox(spark, inbox.source, inbox.output)
        return values(alerts_df, "line_id", "reason")

    initial_alerts = [(0, "change"), (20, "repeat")]
    assert ingest_and_get_alerts({0: 1, 19: 1, 20: 1, 40: 1}) == initial_alerts
    assert ingest_and_get_alerts({59: 1, 61: 1}) == [*initial_alerts, (61, "repeat")]
    assert ingest_and_get_alerts({60: 0, 20: 1}) == [*initial_alerts, (60, "recovery")]
    assert ingest_and_get_alerts({5: 0}) == [
        (0, "change"),
        (5, "recovery"),
        (60, "recovery"),
    ]
    outbox_df = spark.read.parquet(f"{inbox.output}/alert_outbox")
    assert values(outbox_df.filter("withdrawn"), "line_id", "revision") == [
        (20, 3),
        (61, 2),
    ]
    assert values(outbox_df.filter("NOT withdrawn"), "line_id") == [0, 5, 20, 60, 61]


def test_readings_with_same_timestamp_are_ordered_by_line_id_across_batches(
    spark, inbox
):
    deliver_checks(inbox, 1)
    reading = {
        "server_id": 1,
        "origin": "check",
        "ref_no": 1,
        "logged_at": parse_time("10:00"),
    }
    for messages in ({2: "1", 3: "0"}, {1: "1"}):
        lines = [
            {**reading, "line_id": n, "message": message}
            for n, message in messages.items()
        ]
        inbox.deliver("monitor_log", lines)
        alerts_df = stream_alert_outbox(spark, inbox.source, inbox.output)
    assert values(alerts_df, "line_id", "reason") == [(1, "change"), (3, "recovery")]
