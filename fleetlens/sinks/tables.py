"""Parquet tables with idempotent writes. Each supports only one writer at a time."""

import secrets
from collections import deque
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.types import StructType

from fleetlens.folders import HadoopFolder
from fleetlens.operators.ranking import latest_per_key
from fleetlens.session import materialize

OWN_VERSIONS_KEPT = 10
REVISIONS_PER_COMPACTION = 25

# Spark ignores a folder with this name when reading the parent folder.
_COMPACTED = "_compacted"
_MANIFEST_SCHEMA = pa.schema({"partition": pa.string(), "folder": pa.string()})


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table that is overwritten atomically.

    Each write goes to a new ``v000001``-style folder, and reads use the latest committed version.
    Readers never see a partial write, and a new version can be computed from the previous one.

    To keep a stream from accumulating one version per batch, an instance retains only the last few
    versions it wrote. Versions from earlier runs are left to the storage retention policy.
    """

    spark: SparkSession
    path: str
    _written: list[str] = field(default_factory=list, init=False, repr=False)

    def exists(self) -> bool:
        return self._current_version() is not None

    def read(self) -> DataFrame:
        version = self._current_version()
        if version is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return self.spark.read.parquet(f"{self.path}/{version}")

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return a DataFrame that reads the new version."""
        next_version = (
            max((int(version[1:]) for version in self._versions()), default=0) + 1
        )
        version_path = f"{self.path}/v{next_version:06d}"
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        ).parquet(version_path)
        self._written.append(version_path)
        if len(self._written) > OWN_VERSIONS_KEPT:
            HadoopFolder(self.spark, self._written.pop(0)).remove()
        return self.spark.read.schema(df.schema).parquet(version_path)

    def _versions(self) -> list[str]:
        names = HadoopFolder(self.spark, self.path).names("v[0-9]*")
        return sorted(names, key=lambda version: int(version[1:]), reverse=True)

    def _current_version(self) -> str | None:
        folder = HadoopFolder(self.spark, self.path)
        return next(
            (name for name in self._versions() if folder.holds(f"{name}/_SUCCESS")),
            None,
        )


class PartitionedSnapshot:
    """A table with atomic dynamic partition overwrite.

    Each write goes to a new folder, and a manifest maps each partition to its current folder. The
    ``partition`` columns must be derivable from the other columns and are not read back. An
    instance deletes a folder it wrote once none of its last few manifests references it.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str, *partition: str
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition
        self._manifest = SnapshotTable(spark, f"{path}/manifest")
        self._current = (
            dict(self._manifest.read().collect()) if self._manifest.exists() else {}
        )
        self._written = set()
        self._recent = deque(maxlen=OWN_VERSIONS_KEPT)

    def exists(self) -> bool:
        return bool(self._current)

    def partitions(self) -> set[str]:
        return set(self._current)

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` as given by :func:`distinct_partitions`."""
        selected_partitions = self._current.keys() & (
            self._current if partitions is None else partitions
        )
        folders = [
            f"{self.path}/{self._current[name]}/{name}"
            for name in sorted(selected_partitions)
        ]
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        version = f"data-{secrets.token_hex(8)}"
        version_path = f"{self.path}/{version}"
        partition_cols = list(self.partition)
        df.hint("rebalance", *partition_cols).write.parquet(
            version_path, partitionBy=partition_cols
        )
        written_partitions = _list_written_partitions(
            HadoopFolder(self.spark, version_path), partition_cols
        )
        partition_versions = self._current | dict.fromkeys(written_partitions, version)
        entries = pa.table(
            [list(partition_versions), list(partition_versions.values())],
            schema=_MANIFEST_SCHEMA,
        )
        self._manifest.replace(self.spark.createDataFrame(entries).coalesce(1))
        self._current = partition_versions
        self._written.add(version)
        self._recent.append(set(partition_versions.values()))
        for stale_version in self._written.difference(*self._recent):
            HadoopFolder(self.spark, f"{self.path}/{stale_version}").remove()
            self._written.remove(stale_version)


@dataclass(frozen=True)
class AppendTable:
    """An append-only Parquet table with unique keys.

    Every append adds files. For frequent appends, use :class:`.HistoryTable`, which adds compaction
    and data skipping. The ``partition`` columns must be determined by the key and hold numbers,
    dates or path-safe strings.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    key: Sequence[str]
    partition: Sequence[str] = ()

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` without listing the other folders."""
        table_dir = HadoopFolder(self.spark, self.path)
        if partitions is None:
            folders = [self.path] if table_dir.exists() else []
        else:
            folders = [
                f"{self.path}/{name}" for name in partitions if table_dir.holds(name)
            ]
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )

    def insert_missing(self, df: DataFrame) -> None:
        """Append rows whose key is not yet in their partition. ``df`` must have one row per key."""
        if HadoopFolder(self.spark, self.path).exists():
            df = materialize(df)
            existing_df = self.read(
                distinct_partitions(df, *self.partition) if self.partition else None
            )
            df = df.join(existing_df, list(self.key), "left_anti")
        if self.partition:
            df = df.hint("rebalance", *self.partition)
        append_parquet(df, self.path, self.partition)


class RevisionedTable:
    """A merge-on-read table for streaming upserts: each micro-batch appends one ``revision``.

    Every few revisions, the modified partitions are compacted into a snapshot with one row per key.
    Reads combine that snapshot with later revisions, so their cost does not grow with the number
    of batches, and partitions unchanged since compaction are read without a shuffle.

    The ``partition`` expressions must give the same values for all revisions of a key. An instance
    sees the table as of when it was opened, plus its own writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition: Sequence[Column] = (),
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self._partition = partition
        empty_df = empty_dataframe(spark, f"{schema}, revision bigint")
        self._levels = empty_df.select(*partition).columns
        self._log = AppendTable(
            spark, path, empty_df.select("*", *partition).schema, key, self._levels
        )

        # The marker is written after the snapshot and read before it, so no revision is skipped.
        compaction_markers = HadoopFolder(spark, f"{path}/{_COMPACTED}").names(
            "before=*"
        )
        self._first = max(map(_parse_partition_number, compaction_markers), default=0)
        self._settled = PartitionedSnapshot(
            spark, f"{path}/{_COMPACTED}", empty_df.schema, *self._levels
        )
        self._recent = {
            revision: self._partitions_of(revision)
            for revision in HadoopFolder(spark, path).names("revision=*")
            if _parse_partition_number(revision) >= self._first
        }

    def revise(self, df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch as a revision. A replay after a failure adds only missing rows."""
        revision = f"revision={batch_id}"
        if (
            revision not in self._recent
            and len(self._recent) >= REVISIONS_PER_COMPACTION
        ):
            self._settled.replace(self._merged().select("*", *self._partition))
            HadoopFolder(
                self.spark, f"{self.path}/{_COMPACTED}/before={batch_id}"
            ).create()
            self._recent = {}
        revision_table = replace(self._log, path=f"{self.path}/{revision}")
        revision_table.insert_missing(df.select("*", *self._partition))
        self._recent[revision] = self._partitions_of(revision)

    def next_revision(self) -> int:
        """Return the next revision number for a non-streaming write. Do not mix with batch IDs."""
        return (
            max(map(_parse_partition_number, self._recent), default=self._first - 1) + 1
        )

    def partitions(self) -> set[str]:
        return self._settled.partitions() | self._touched()

    def revisions(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Return the compacted rows and all later revisions, optionally only for ``partitions``."""
        selected_partitions = (
            self.partitions() if partitions is None else set(partitions)
        )
        folders = (
            f"{revision}/{name}"
            for revision, names in self._recent.items()
            for name in sorted(names & selected_partitions)
        )
        return self._together(selected_partitions, folders)

    def read(self) -> DataFrame:
        """Return the latest revision of each key, excluding tombstones (``withdrawn`` rows)."""
        unchanged_df = self._settled.read(self._settled.partitions() - self._touched())
        latest_df = unchanged_df.unionByName(self._merged())
        return latest_df.filter(~col("withdrawn")).drop("withdrawn", "revision")

    def _merged(self) -> DataFrame:
        """Return the latest revision of each key in the partitions modified since compaction."""
        return latest_per_key(
            self._together(self._touched(), self._recent), self.key, ["revision"]
        )

    def _together(self, partitions: set[str], log_folders: Iterable[str]) -> DataFrame:
        log_df = self._log.read(log_folders).drop(*self._levels)
        return self._settled.read(partitions).unionByName(log_df)

    def _touched(self) -> set[str]:
        return set().union(*self._recent.values())

    def _partitions_of(self, revision: str) -> set[str]:
        return set(
            _list_written_partitions(
                HadoopFolder(self.spark, f"{self.path}/{revision}"), self._levels
            )
        )


def append_parquet(
    df: DataFrame, path: str, partition: Sequence[str] = (), codec: str | None = None
) -> None:
    """Append Parquet files to ``path`` without committing files staged by a killed write."""
    attempt_id = secrets.randbelow(2**31)
    writer = df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )
    writer.parquet(path, partitionBy=list(partition), compression=codec)


def partition_path(partition_cols: Sequence[str]) -> Column:
    """Build a row's Hive-style partition path, such as ``server_group=0/day=2024-03-10``."""
    return concat_ws("/", *(concat_ws("=", lit(name), name) for name in partition_cols))


def distinct_partitions(df: DataFrame, *partition_cols: str) -> list[str]:
    """Return the distinct partition paths of the rows in ``df``."""
    paths_df = (
        df.select(*partition_cols).distinct().select(partition_path(partition_cols))
    )
    return [path for (path,) in paths_df.collect()]


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    return spark.createDataFrame([], schema).filter(lit(False))


def _list_written_partitions(
    folder: HadoopFolder, partition_cols: Sequence[str]
) -> list[str]:
    """List the partition paths under ``folder``, or ``[""]`` if it is unpartitioned."""
    return (
        folder.names("/".join(f"{name}=*" for name in partition_cols))
        if partition_cols
        else [""]
    )


def _parse_partition_number(folder_name: str) -> int:
    return int(folder_name.partition("=")[2])
