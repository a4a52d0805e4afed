"""Tests for HistoryTable file pruning, small-file compaction and copy-on-write updates."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, expr, lit, when

from fleetlens.folders import HadoopFolder
from fleetlens.ingest.upkeep import EventHistory, event_history_upkeep
from fleetlens.sinks import history
from fleetlens.sinks.history import HistoryTable
from fleetlens.sources.tables import read_table
from tests.support.events import make_event_record
from tests.support.tables import parse_time, values


@pytest.fixture
def reopened(spark, mounted):
    schema = "id bigint, note string, thousands bigint"
    return lambda: HistoryTable(
        spark, f"{mounted}/my table", schema, ["id"], ["thousands"], "id"
    )


@pytest.fixture
def rows(spark):
    def make_rows(*ids: int):
        ids_df = spark.range(0, 1, 1, 1).select(explode(lit([*ids])).alias("id"))
        return ids_df.selectExpr(
            "bigint(id) AS id", "'new' AS note", "id div 1000 AS thousands"
        )

    return make_rows


def test_files_scanned_per_append_stay_bounded(spark, tmp_path, reopened, rows):
    table, files_scanned = reopened(), {}
    for batch_id in range(1, 51):
        # Every batch spans the partition's key range, so no file can be pruned.
        batch_df = rows(batch_id, 999 - batch_id)
        if batch_id in (5, 50):
            files_scanned[batch_id] = len(table.near(batch_df).inputFiles())
        table.insert_missing(batch_df)
    assert files_scanned == {5: 4, 50: 4}
    table = reopened()
    table.insert_missing(rows(1, 998, 500))
    expected = [*range(1, 51), 500, *range(949, 999)]
    assert values(reopened().read(), "id") == expected
    assert values(spark.read.parquet(f"{tmp_path}/my table"), "id") == expected


def test_prunes_files_outside_key_range(reopened, rows):
    table = reopened()
    for start_id in (10, 20, 30):
        table.insert_missing(rows(start_id, start_id + 5, 1000 + start_id))
    assert values(table.near(rows(22, 26)), "id") == [20, 25]
    assert values(table.near(rows(26), margin=4), "id") == [20, 25, 30, 35]
    assert table.near(rows(40, 2020)).inputFiles() == []


def test_changes_rewrite_only_affected_files_and_are_idempotent(spark, reopened, rows):
    table = reopened()
    table.insert_missing(rows(1, 2, 1001, 2001, 3001, 4001))
    files_before = set(table.files())

    def apply_changes() -> set:
        table.delete(when(col("id") < 2000, col("id") % 2 == 1))
        table.update(col("id") == 2001, {"note": None})
        updates = [(3001, "other"), (4001, "new"), (9, "unmatched")]
        table.update_from(spark.createDataFrame(updates, "id bigint, note string"))
        return set(reopened().files())

    files_after = apply_changes()
    assert [file.partition for file in files_before & files_after] == ["thousands=4"]
    assert apply_changes() == files_after
    actual = values(table.read(), "id", "note")
    assert actual == [(2, "new"), (2001, None), (3001, "other"), (4001, "new")]
    with pytest.raises(ValueError, match="cannot be set: id"):
        table.update(lit(True), {"id": 1})


def test_failed_update_or_delete_leaves_table_unchanged(reopened, rows, monkeypatch):
    table = reopened()
    table.insert_missing(rows(1, 2, 1001))
    with pytest.raises(PySparkException):
        table.update(lit(True), {"note": expr("if(id < 9, 'x', raise_error('lost'))")})
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(HadoopFolder, "write_note")
        table.delete(col("id") != 2)
    assert values(reopened().read(), "id", "note") == [
        (1, "new"),
        (2, "new"),
        (1001, "new"),
    ]
    reopened().delete(col("id") != 2)
    assert values(reopened().read(), "id") == [2]


def test_retried_append_does_not_duplicate_rows(
    spark, tmp_path, reopened, rows, monkeypatch
):
    reopened().insert_missing(rows(1))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(HadoopFolder, "write_note")
        reopened().insert_missing(rows(2, 1002))
    assert values(reopened().read(), "id") == [1]
    reopened().insert_missing(rows(2, 3, 1002))
    for actual_df in (reopened().read(), spark.read.parquet(f"{tmp_path}/my table")):
        assert values(actual_df, "id") == [1, 2, 3, 1002]


def test_rejects_concurrent_writer(reopened, rows):
    reopened().insert_missing(rows(1, 2))
    first_writer = reopened()
    second_writer = reopened()
    first_writer.delete(col("id") == 1)
    with pytest.raises(FileExistsError):
        second_writer.delete(col("id") == 2)


def test_compaction_respects_target_size_and_key_order(reopened, rows, monkeypatch):
    table = reopened()
    for row_id in (4, 1, 3, 2):
        table.insert_missing(rows(row_id))
    monkeypatch.setattr(history, "TARGET_FILE_BYTES", int(2.5 * table.files()[0].size))
    table.merge_small_files()
    assert sorted((file.lowest, file.highest) for file in reopened().files()) == [
        (1, 2),
        (3, 4),
    ]


def test_retention_purges_payloads_and_ignores_late_duplicates(spark, source, tmp_path):
    timestamps = {
        1: "2023-03-01",
        2: "2024-03-09 11:59",
        3: "2024-03-09 12:00",
        4: "2024-03-08",
    }
    for record_id, time in timestamps.items():
        dump = make_event_record(
            record_id,
            "system_health",
            None if record_id == 4 else "<a/>",
            "ring_buffer",
        )
        source.add("event_records", {**dump, "collected_at": parse_time(time)})
    files_per_run = []
    for _ in range(2):
        retained_df = event_history_upkeep(spark, source, tmp_path, keep_days=400)
        actual = values(retained_df, "record_id", "cleared", "byte_count")
        assert actual == [
            (1, True, None),
            (2, True, None),
            (3, False, 4),
            (4, False, None),
        ]
        files_per_run.append(EventHistory(spark, tmp_path).files())
    assert files_per_run[0] == files_per_run[1]
    assert values(event_history_upkeep(spark, source, tmp_path), "record_id") == [
        2,
        3,
        4,
    ]


@pytest.mark.parametrize("rows_per_slice", [8, 1000])
def test_append_shuffles_payloads_once(
    spark, source, tmp_path, settings, plans, monkeypatch, rows_per_slice
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(history, "ROWS_PER_SLICE", rows_per_slice)
    for n in 2 * list(range(40)):
        source.add("event_records", make_event_record(n, "system_health", f"<a{n}/>"))
    records_df = read_table(spark, source, "event_records")
    table = EventHistory(spark, tmp_path)
    table.append(records_df.filter("record_id < 30"))
    assert (len(table.files()) > 1) == (rows_per_slice < 60)
    table.append(records_df.filter("record_id >= 20"))
    assert plans.shuffles_of("payload") == 2
    assert values(table.read(), "record_id", "payload") == [
        (n, f"<a{n}/>") for n in range(40)
    ]
