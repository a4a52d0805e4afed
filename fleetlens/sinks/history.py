"""A large Parquet table with frequent appends and occasional updates and deletes.

Data files are immutable. A journal (transaction log) tracks the active files and the min and max
position, such as a timestamp, in each. This allows skipping files that cannot overlap a batch, and
atomically replacing files with compacted or updated ones.
"""

import json
import secrets
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from posixpath import dirname
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    pmod,
    rank,
    row_number,
    sha2,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StructType

from fleetlens.folders import HadoopFolder
from fleetlens.functions.columns import ColumnLike, as_column
from fleetlens.functions.text import to_lossless_string
from fleetlens.operators.updates import update_from, update_where
from fleetlens.session import materialize, get_shuffle_partition_count
from fleetlens.sinks.tables import append_parquet, empty_dataframe, partition_path

# Target file size for compaction. Files below half this size count as small.
TARGET_FILE_BYTES = 128 << 20
# Tiered compaction: merge once a partition has this many small files with the same merge count.
# File count and write amplification then both grow logarithmically with the number of appends.
# Files from the same write count as one.
FILES_PER_MERGE = 6
# Maximum number of files compacted per job, which bounds the size of the broadcast file list.
MAX_FILES_PER_JOB = 10_000
# Checkpoint the full file listing every this many commits, so older entries need not be read.
CHANGES_PER_LISTING = 50
# Partitions with more incoming rows than this are salted, so that tasks can sort in memory.
ROWS_PER_SLICE = 200_000

# Spark ignores folders with these names when reading the parent folder.
_JOURNAL, _REWRITTEN = "_journal", "_rewritten/"
_FILE, _LOAD, _SLICE = "_file", "load", "_slice"
# Telemetry is repetitive and compresses far better with this codec than with Spark's default.
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_CODEC = "zstd"


class StoredFile(NamedTuple):
    """Data file metadata. ``name`` is relative to the table; ``merges`` is the compaction level."""

    name: str
    partition: str
    size: int
    lowest: int
    highest: int
    merges: int


class PartitionExtent(NamedTuple):
    """Min position, max position and row count for a set of rows in one partition."""

    lowest: int
    highest: int
    rows: int


class HistoryTable:
    """A table with unique keys and atomic commits.

    The ``partition`` columns must hold numbers, dates or path-safe strings, and ``position`` is an
    integer that generally increases as rows arrive. Both must be equal across duplicates of a row.
    Only one writer at a time is supported. An instance sees the table as of when it was opened,
    plus its own writes.

    Appended files are stored in the partition folders, so a plain Parquet read returns each row
    exactly once as long as none has been updated or deleted. Files are never physically deleted;
    :meth:`files` lists those that a retention policy must keep.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition: Sequence[str] = (),
        position: ColumnLike | int = 0,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.partition = list(partition)
        self._position = coalesce(as_column(position).cast("bigint"), lit(0))
        self._journal = HadoopFolder(spark, f"{path}/{_JOURNAL}")
        self._version, self._files = self._replay()
        self._may_have_strays = True

    def files(self) -> list[StoredFile]:
        return list(self._files.values())

    def read(self) -> DataFrame:
        return self._scan(self._files).drop(_FILE)

    def near(self, df: DataFrame, margin: int = 0) -> DataFrame:
        """Read stored rows in the partitions of ``df`` within ``margin`` of its position range.

        Pruning is per file, so the result may also include rows outside that range.
        """
        return self._scan(self._overlapping(self._extents(df), margin)).drop(_FILE)

    def insert_missing(self, df: DataFrame) -> None:
        """Append rows with new keys and compact if needed. ``df`` must have one row per key."""
        self._adopt_strays()
        df, extents = df.select(self.schema.names), None
        if self._files:
            df = materialize(df)
            if not (extents := self._extents(df)):
                return
            df = df.join(self._scan(self._overlapping(extents)), self.key, "left_anti")
        self._append(df.hint("rebalance", *self.partition), extents)

    def match(
        self, batch_df: DataFrame, *dedup_cols: str, **aggregates: Column
    ) -> DataFrame:
        """Deduplicate a batch and add ``is_stored``, which flags keys already in the table.

        Duplicates have the same key and ``dedup_cols``. The ``aggregates`` are computed over each
        key's incoming rows and must ignore nulls. A single shuffle co-locates duplicates with
        stored keys and partitions the rows for :meth:`insert_matched`. It is sized by a separate
        scan of only the partition and position columns, so ``batch_df`` must be deterministic.
        """
        self._adopt_strays()
        if self._files and not batch_df.inputFiles():
            # Unlike a fixed list of files, a live source may change between scans.
            batch_df = materialize(batch_df)
        extents = self._extents(batch_df)
        lookup_cols = list(dict.fromkeys([*self.partition, *self.key]))
        stored_keys_df = (
            self._scan(self._overlapping(extents))
            .select(lookup_cols)
            .dropna(subset=self.key)
        )
        combined_df = batch_df.withColumn("_old", lit(False)).unionByName(
            stored_keys_df.withColumn("_old", lit(True)), allowMissingColumns=True
        )
        shuffled_df, shuffle_cols = self._dealt(combined_df, extents)
        ordered_window = Window.partitionBy(*shuffle_cols, *self.key).orderBy(
            "_old", *dedup_cols
        )
        full_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        aggregates["is_stored"] = F.max("_old")
        window_cols = {name: agg.over(full_window) for name, agg in aggregates.items()}
        window_cols["_repeat"] = rank().over(ordered_window) < row_number().over(
            ordered_window
        )
        deduped_df = shuffled_df.withColumns(window_cols).filter(
            "NOT (_old OR _repeat)"
        )
        return deduped_df.drop("_old", "_repeat", _SLICE)

    def insert_matched(self, df: DataFrame) -> None:
        """Append the new rows from a :meth:`match` result computed since the last commit."""
        self._append(df.filter(~col("is_stored")).select(self.schema.names), None)

    def merge_small_files(self) -> None:
        """Compact all small files in each partition now, e.g. once a day stops receiving data."""
        self._adopt_strays()
        self._merge(self._small_files(lambda file: file.partition))

    def delete(self, condition: Column) -> None:
        """Delete rows matching ``condition``, rewriting only the files that contain them."""
        is_retained = ~coalesce(condition, lit(False))
        self._correct(
            lambda df: df.filter(condition), lambda df: df.filter(is_retained)
        )

    def update(self, condition: Column, values: Mapping[str, object]) -> None:
        """Set columns in rows matching ``condition``, rewriting only the files that change."""
        self._require_free(values)
        differences = [~col(name).eqNullSafe(value) for name, value in values.items()]
        needs_update = condition & reduce(lambda acc, x: acc | x, differences)
        self._correct(
            lambda df: df.filter(needs_update),
            lambda df: update_where(df, condition, values),
        )

    def update_from(self, updates_df: DataFrame) -> None:
        """Update rows by key from ``updates_df``, rewriting only the files that change."""
        value_cols = [name for name in updates_df.columns if name not in self.key]
        self._require_free(value_cols)
        # Values may be large, so compare their hashes to find the files that change.
        row_hash = sha2(to_lossless_string(*value_cols), 256)
        new_hashes_df = updates_df.select(*self.key, row_hash.alias("_new"))

        def find_changed_rows(df: DataFrame) -> DataFrame:
            joined_df = df.select(_FILE, *self.key, row_hash.alias("_old")).join(
                new_hashes_df, self.key
            )
            return joined_df.filter("_old != _new")

        self._correct(
            find_changed_rows, lambda df: update_from(df, updates_df, self.key)
        )

    def _dealt(
        self, df: DataFrame, extents: dict[str, PartitionExtent]
    ) -> tuple[DataFrame, list[str]]:
        """Shuffle by table partition, salting large partitions by key hash.

        Returns the shuffled DataFrame and the list of partition and salt columns.
        """
        shuffle_cols = list(self.partition)
        salt_counts = {
            name: -(-extent.rows // ROWS_PER_SLICE) for name, extent in extents.items()
        }
        if skewed := {name: count for name, count in salt_counts.items() if count > 1}:
            salt_table = pa.table(
                {"_partition": list(skewed), _SLICE: list(skewed.values())}
            )
            df = (
                df.withColumn("_partition", partition_path(self.partition))
                .join(
                    broadcast(self.spark.createDataFrame(salt_table)),
                    "_partition",
                    "left",
                )
                .withColumn(_SLICE, pmod(xxhash64(*self.key), col(_SLICE)))
                .drop("_partition")
            )
            shuffle_cols.append(_SLICE)
        # Hashing spreads salt buckets unevenly, so size the average task at half capacity.
        min_tasks = (
            2 * sum(extent.rows for extent in extents.values()) // ROWS_PER_SLICE
        )
        num_tasks = max(
            min_tasks,
            min(get_shuffle_partition_count(self.spark), 2 * sum(salt_counts.values())),
            2,
        )
        return df.repartition(num_tasks, *shuffle_cols or self.key), shuffle_cols

    def _append(self, df: DataFrame, partitions: Iterable[str] | None) -> None:
        self._may_have_strays = True
        self._write(df, "", self._version + 1)
        self._commit([], self._described("", self._version + 1, partitions))
        self._may_have_strays = False
        tiers = self._small_files(lambda file: (file.partition, file.merges))
        self._merge(
            tier
            for tier in tiers
            if len({dirname(file.name) for file in tier}) >= FILES_PER_MERGE
        )

    def _require_free(self, columns: Iterable[str]) -> None:
        if immutable_cols := {*self.key, *self.partition}.intersection(columns):
            raise ValueError(
                f"Key and partition columns cannot be set: {', '.join(sorted(immutable_cols))}"
            )

    def _correct(
        self,
        affected: Callable[[DataFrame], DataFrame],
        change: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._adopt_strays()
        affected_files = (
            affected(self._scan(self._files)).select(_FILE).distinct().collect()
        )
        if file_names := [name for (name,) in affected_files]:
            self._swap(file_names, change(self._scan(file_names)), merges=0)

    def _small_files(
        self, group_key: Callable[[StoredFile], object]
    ) -> Iterable[list[StoredFile]]:
        groups = defaultdict(list)
        for file in self._files.values():
            if file.size < TARGET_FILE_BYTES // 2:
                groups[group_key(file)].append(file)
        return groups.values()

    def _merge(self, groups: Iterable[list[StoredFile]]) -> None:
        """Compact files in position order, one task per bin, to keep min/max ranges narrow."""
        bins = (
            file_bin
            for files in groups
            for file_bin in _batch_by_weight(
                sorted(files, key=lambda file: file.lowest),
                _file_weight,
                TARGET_FILE_BYTES,
            )
            if len(file_bin) > 1
        )
        for job_bins in list(_batch_by_weight(bins, len, MAX_FILES_PER_JOB)):
            bin_ids, files = zip(
                *((i, file) for i, file_bin in enumerate(job_bins) for file in file_bin)
            )
            file_names = [file.name for file in files]
            bin_table = pa.table(
                {_FILE: file_names, "_lot": pa.array(bin_ids, pa.int32())}
            )
            df = self._scan(file_names).join(
                broadcast(self.spark.createDataFrame(bin_table)), _FILE
            )
            compacted_df = df.repartitionById(len(job_bins), "_lot")
            self._swap(file_names, compacted_df, max(file.merges for file in files) + 1)

    def _swap(self, file_names: list[str], df: DataFrame, merges: int) -> None:
        """Atomically replace the given files with ``df``.

        Each attempt uses a random load ID, so the output of a failed attempt is never committed.
        """
        load_id = secrets.randbelow(2**63)
        partitions = {self._files[name].partition for name in file_names}
        self._write(df.select(self.schema.names), _REWRITTEN, load_id)
        self._commit(
            file_names, self._described(_REWRITTEN, load_id, partitions, merges)
        )

    def _adopt_strays(self) -> None:
        """Commit orphan files from an interrupted append, as plain Parquet reads see them."""
        if self._may_have_strays:
            self._commit([], self._described("", self._version + 1, None))
            self._may_have_strays = False

    def _extents(self, df: DataFrame) -> dict[str, PartitionExtent]:
        aggregates = F.min(self._position), F.max(self._position), F.count("*")
        agg_cols = (
            agg.alias(name) for agg, name in zip(aggregates, PartitionExtent._fields)
        )
        stats_df = df.groupBy(self.partition).agg(*agg_cols).dropna(subset="lowest")
        extents_df = stats_df.select(
            partition_path(self.partition), *PartitionExtent._fields
        )
        return {
            name: PartitionExtent(*extent) for name, *extent in extents_df.collect()
        }

    def _overlapping(
        self, extents: dict[str, PartitionExtent], margin: int = 0
    ) -> Iterator[str]:
        for file in self._files.values():
            if extent := extents.get(file.partition):
                if (
                    max(file.lowest - extent.highest, extent.lowest - file.highest)
                    <= margin
                ):
                    yield file.name

    def _scan(self, relative_paths: Iterable[str], *extra_cols: Column) -> DataFrame:
        """Read the given files or folders, adding a column with each row's source file."""
        paths_by_prefix, dfs = defaultdict(list), []
        for name in relative_paths:
            paths_by_prefix[_REWRITTEN if name.startswith(_REWRITTEN) else ""].append(
                f"{self.path}/{name}"
            )
        for prefix, paths in paths_by_prefix.items():
            reader = self.spark.read.schema(self.schema).option(
                "basePath", f"{self.path}/{prefix}"
            )
            path_suffix = substring_index(
                "_metadata.file_path", "/", -len(self.partition) - 2
            )
            file_col = concat(lit(prefix), path_suffix).alias(_FILE)
            dfs.append(
                reader.parquet(*paths).select(*self.schema.names, file_col, *extra_cols)
            )
        if not dfs:
            return empty_dataframe(self.spark, self.schema).withColumn(_FILE, lit(""))
        return reduce(DataFrame.union, dfs)

    def _write(self, df: DataFrame, prefix: str, load_id: int) -> None:
        load_df = df.withColumn(_LOAD, lit(load_id))
        codec = self.spark.conf.get(_CODEC_SETTING, _CODEC)
        append_parquet(
            load_df, f"{self.path}/{prefix}", [*self.partition, _LOAD], codec
        )

    def _described(
        self,
        prefix: str,
        load_id: int,
        partitions: Iterable[str] | None,
        merges: int = 0,
    ) -> list[StoredFile]:
        """Collect metadata for a load's files, listing only ``partitions`` if they are given."""
        table_dir = HadoopFolder(self.spark, self.path)
        partition_globs = [f"{name}=*" for name in self.partition]
        folders = [
            name
            for partition in partitions or ["/".join(partition_globs)]
            for name in table_dir.names(
                prefix + f"{partition}/{_LOAD}={load_id}".lstrip("/")
            )
        ]
        if not folders:
            return []
        df = self._scan(folders, col("_metadata.file_size").alias("_size"))
        stats_df = df.groupBy(_FILE, "_size").agg(
            F.min(self._position), F.max(self._position)
        )
        return [
            StoredFile(
                name,
                "/".join(name.removeprefix(prefix).split("/")[:-2]),
                *stats,
                merges,
            )
            for name, *stats in stats_df.collect()
        ]

    def _commit(self, removed: list[str], added: list[StoredFile]) -> None:
        if not removed and not added:
            return
        version = self._version + 1
        files = _apply_file_changes(dict(self._files), removed, added)
        if version % CHANGES_PER_LISTING == 0:
            entry = {"is_listing": True, "removed": [], "added": list(files.values())}
        else:
            entry = {"is_listing": version == 1, "removed": removed, "added": added}
        self._journal.write_note(f"{version}.json", json.dumps(entry))
        self._version, self._files = version, files

    def _replay(self) -> tuple[int, dict[str, StoredFile]]:
        versions = (
            int(name.removesuffix(".json")) for name in self._journal.names("*.json")
        )
        latest_version = max(versions, default=0)
        entries = []
        files = {}
        while len(entries) < latest_version and not (
            entries and entries[-1]["is_listing"]
        ):
            entries.append(
                json.loads(
                    self._journal.read_note(f"{latest_version - len(entries)}.json")
                )
            )
        for entry in reversed(entries):
            _apply_file_changes(
                files, entry["removed"], map(StoredFile._make, entry["added"])
            )
        return latest_version, files


def _apply_file_changes(
    files: dict[str, StoredFile], removed: Iterable[str], added: Iterable[StoredFile]
) -> dict[str, StoredFile]:
    for name in removed:
        del files[name]
    files.update((file.name, file) for file in added)
    return files


def _file_weight(file: StoredFile) -> int:
    """Return the file's size for bin packing, with a minimum so that any bin fits in one job."""
    return max(file.size, TARGET_FILE_BYTES // MAX_FILES_PER_JOB + 1)


def _batch_by_weight(
    items: Iterable, weight_fn: Callable[..., int], max_weight: int
) -> Iterator[list]:
    """Group consecutive items into batches with a total weight of up to ``max_weight``."""
    batch, batch_weight = [], 0
    for item in items:
        if batch and batch_weight + weight_fn(item) > max_weight:
            yield batch
            batch, batch_weight = [], 0
        batch.append(item)
        batch_weight += weight_fn(item)
    if batch:
        yield batch
