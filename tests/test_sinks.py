"""Test table and file sinks with failed writes, retries, and unusual or unsafe file names."""

import csv
import hashlib
import shutil
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException, PythonException
from pyspark.sql.functions import (
    array,
    col,
    expr,
    floor,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from fleetlens.folders import HadoopFolder
from fleetlens.registry import REPORTS
from fleetlens.session import (
    CHECKPOINT_SETTING,
    resolve_output_folder,
    get_shared_folder,
)
from fleetlens.sinks import tables
from fleetlens.sinks.files import sanitize_file_name, write_csv_files, write_files
from fleetlens.sinks.tables import (
    AppendTable,
    PartitionedSnapshot,
    RevisionedTable,
    SnapshotTable,
)
from tests.support.tables import values

REVISIONED_SCHEMA = "id int, value int, withdrawn boolean"


def make_revisioned_table(spark, folder) -> RevisionedTable:
    return RevisionedTable(
        spark, str(folder), REVISIONED_SCHEMA, ["id"], [expr("id div 10").alias("tens")]
    )


def make_revision_df(spark, value: int, *ids: int):
    rows = (
        struct(lit(n), lit(value), lit(False)).cast(f"struct<{REVISIONED_SCHEMA}>")
        for n in ids
    )
    return spark.range(0, 1, 1, 1).select(inline(array(*rows)))


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "table"))
    assert not table.exists()
    table.replace(spark.range(3))
    failing_df = spark.range(8).select(
        when(col("id") < 7, "id").otherwise(raise_error("lost"))
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert values(table.read(), "id") == [0, 1, 2]
    table.replace(table.read().filter("id > 0"))
    assert values(table.read(), "id") == [1, 2]


def test_retention_deletes_only_versions_from_current_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "OWN_VERSIONS_KEPT", 2)
    SnapshotTable(spark, str(tmp_path)).replace(spark.range(1))
    table = SnapshotTable(spark, str(tmp_path))
    for _ in range(3):
        table.replace(table.read())
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "v000001",
        "v000003",
        "v000004",
    ]


def test_insert_missing_skips_existing_keys_and_ignores_uncommitted_files(
    spark, tmp_path
):
    folder = tmp_path / "table"
    table = AppendTable(
        spark, str(folder), "id bigint, tens bigint", key=["id"], partition=["tens"]
    )

    def make_batch(*bounds):
        return spark.range(*bounds).withColumn("tens", floor(col("id") / 10))

    table.insert_missing(make_batch(15))
    shutil.copytree(
        folder / "tens=1", folder / "_temporary/0/task_1_0001_m_000000/tens=1"
    )
    table.insert_missing(make_batch(12, 25))
    table.insert_missing(make_batch(0))
    assert values(table.read(), "id") == list(range(25))


def test_partition_overwrite_is_atomic_and_preserves_other_partitions(
    spark, tmp_path, monkeypatch
):
    def make_batch(*ids):
        return spark.createDataFrame([(n, n // 10) for n in ids], "id bigint, tens int")

    def open_table():
        return PartitionedSnapshot(spark, str(tmp_path), "id bigint", "tens")

    monkeypatch.setattr(tables, "OWN_VERSIONS_KEPT", 2)
    open_table().replace(make_batch(1, 11))
    table = open_table()
    for row_id in (22, 2, 3, 4, 5):
        table.replace(make_batch(row_id))
    with pytest.raises(PySparkException):
        table.replace(
            make_batch(6, 16).filter(
                when(col("id") < 9, True).otherwise(raise_error("x"))
            )
        )
    assert values(open_table().read(), "id") == [5, 11, 22]
    assert values(table.read(["tens=1", "tens=7"]), "id") == [11]
    assert len(list(tmp_path.glob("data-*/_SUCCESS"))) == 4


def test_revise_upserts_and_deletes_rows_idempotently(spark, tmp_path):
    schema = "id int, value string, withdrawn boolean"
    initial_df = spark.createDataFrame(
        [(1, "a", False), (2, "b", False), (3, "c", False)], schema
    )
    updates_df = spark.createDataFrame([(1, None, False), (2, "b", True)], schema)
    table = RevisionedTable(spark, str(tmp_path / "table"), schema, ["id"])
    for batch_id, batch_df in ((0, initial_df), (1, updates_df), (1, updates_df)):
        table.revise(batch_df, batch_id)
    assert values(table.read(), "id", "value") == [(1, None), (3, "c")]
    assert table.revisions().count() == 5


def test_compaction_bounds_number_of_files_read_as_revisions_accumulate(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "REVISIONS_PER_COMPACTION", 15)
    table = make_revisioned_table(spark, tmp_path)
    expected = {}
    file_counts = []
    for batch_id in range(50):
        ids = batch_id % 7, 10 + batch_id
        table.revise(make_revision_df(spark, batch_id, *ids), batch_id)
        expected |= dict.fromkeys(ids, batch_id)
        if batch_id in (4, 49):
            table = make_revisioned_table(spark, tmp_path)
            file_counts.append(len(table.revisions(["tens=0"]).inputFiles()))
    assert file_counts == [5, 6]
    assert values(table.read(), "id", "value") == sorted(expected.items())
    assert spark.read.parquet(str(tmp_path)).count() == 100


def test_compaction_failure_before_commit_marker_loses_no_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "REVISIONS_PER_COMPACTION", 2)
    table = make_revisioned_table(spark, tmp_path)
    table.revise(make_revision_df(spark, 0, 1, 11, 12), 0)
    table.revise(
        make_revision_df(spark, 1, 1, 12).withColumn("withdrawn", col("id") == 12), 1
    )
    with monkeypatch.context() as patch, pytest.raises(AttributeError, match="create"):
        patch.delattr(HadoopFolder, "create")
        table.revise(make_revision_df(spark, 2, 2), 2)
    table = make_revisioned_table(spark, tmp_path)
    assert values(table.read(), "id", "value") == [(1, 1), (11, 0)]
    table.revise(make_revision_df(spark, 2, 2), 2)
    assert values(table.read(), "id", "value") == [(1, 1), (2, 2), (11, 0)]


def test_write_files_concatenates_parts_in_order_and_preserves_bytes(spark, tmp_path):
    folder = tmp_path / "with space"
    parts = [("a.gz", 2, b"\x00\xff"), ("a.gz", 1, b"\r\n"), ("empty", 1, b"")]
    df = spark.createDataFrame(parts, "file_name string, part int, content binary")
    write_files(df.withColumn("content", lit("longer, older content")), str(folder))
    manifest_df = write_files(df, str(folder), "part")
    written = {path.name: path.read_bytes() for path in folder.iterdir()}
    assert written == {"a.gz": b"\r\n\x00\xff", "empty": b""}
    assert values(manifest_df, *manifest_df.columns) == sorted(
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in written.items()
    )


def test_write_files_preserves_bytes_through_hadoop_file_system(
    spark, tmp_path, mounted
):
    contents = {
        "all bytes": [bytes(range(256))],
        "deep/er/lines.txt": [f"line {n}\n".encode() for n in range(5000)],
        "zero last": [b"no such byte", b"", b"\0\0in\0between", b"\xff\0"],
        "one": [b"\n"],
        "empty": [b""],
    }
    parts = [
        (name, *part) for name, chunks in contents.items() for part in enumerate(chunks)
    ]
    df = spark.createDataFrame(
        parts[::-1], "file_name string, part int, content binary"
    )
    write_files(
        df.filter("part = 0").withColumn("content", lit("older content")), mounted
    )
    manifest_df = write_files(df, mounted, "part")
    for name, size, digest in manifest_df.collect():
        data = (tmp_path / name).read_bytes()
        assert data == b"".join(contents.pop(name))
        assert (size, digest) == (len(data), hashlib.sha256(data).hexdigest())
    assert not contents and not list(tmp_path.glob("*.part"))


@pytest.mark.parametrize(
    ("name", "written"),
    [
        ("blob_export", "*.bin"),
        ("high_cpu_alert_report", "*.html"),
        ("login_recreation_script", "*.sql"),
        ("plan_file_export", "*.sqlplan"),
        ("restore_test_plan_export", "*.csv"),
    ],
)
def test_job_output_matches_on_local_and_mounted_paths(
    spark, sample_data, tmp_path, mounted, name, written
):
    def read_files(folder):
        return {
            path.name: path.read_bytes() for path in (tmp_path / folder).rglob(written)
        }

    REPORTS[name](spark, sample_data, f"{tmp_path}/plain")
    REPORTS[name](spark, sample_data, f"{mounted}/mounted")
    assert read_files("mounted") == read_files("plain") != {}


def test_write_files_prevents_path_traversal(spark, tmp_path):
    df = spark.createDataFrame(
        [("../outside", "x")], "file_name string, content string"
    )
    with pytest.raises(PythonException, match="not the name of a file"):
        write_files(df, str(tmp_path / "inside"))
    write_files(
        df.withColumn("file_name", sanitize_file_name("file_name")),
        str(tmp_path / "inside"),
    )
    assert [path.name for path in tmp_path.iterdir()] == ["inside"]


def test_write_csv_files_round_trips_and_clears_stale_rows(spark, tmp_path):
    def write_rows(*rows):
        df = spark.createDataFrame(rows, "name string, note string")
        write_csv_files(df, str(tmp_path), col("name"))

    notes = [' a,"b" \\', "Métricas,倉庫", "two\nlines"]
    write_rows(("old plan é.csv", "stale"), ("new.csv", "stale"))
    write_rows(*(("new.csv", note) for note in notes))
    actual = {}
    for path in tmp_path.iterdir():
        with path.open(encoding="utf-8", newline="") as stream:
            actual[path.name] = sorted(row["note"] for row in csv.DictReader(stream))
    assert actual == {"old plan é.csv": [], "new.csv": notes}


def test_output_folder_defaults_to_unique_path_in_shared_folder(spark):
    first = resolve_output_folder(spark, None)
    second = resolve_output_folder(spark, None)
    assert first.startswith(spark.conf.get(CHECKPOINT_SETTING)) and first != second


@pytest.mark.parametrize("master", ["yarn", "spark://head:7077"])
def test_shared_folder_must_be_configured_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
