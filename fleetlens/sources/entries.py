"""Parallel reader for text files whose entries span multiple lines.

Spark lists and reads the files, so any file system configured in the session is supported. A small
file is read whole and parsed by a single task. Spark's text reader splits the others into byte
ranges, and each task groups the lines of its range into entries. The first and last entries of a
range may be incomplete, so the task emits them as a head and a tail, along with its byte count.
Only these boundary fragments are shuffled: a window over the ranges of a file merges them and
computes each range's offset. The result therefore does not depend on where the file was split.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    inline,
    isnull,
    least,
    length,
    lit,
    sort_array,
    struct,
    substring,
    substring_index,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlens.folders import HadoopFolder, get_read_error
from fleetlens.functions.columns import map_code_to_label
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Maps compressed file extensions to Arrow codec names.
CODECS = {"gz": "gzip", "bz2": "bz2", "zst": "zstd", "lz4": "lz4"}
# Spark cannot store a larger value. A file with a larger entry is most likely in another format.
MAX_ENTRY_BYTES = 1 << 30
# Files up to this size are read whole, unless spark.sql.files.maxPartitionBytes is lower.
MAX_WHOLE_FILE_BYTES = 4 << 20

# Spark's text reader silently strips the UTF-8 byte order mark (BOM).
_BOM_BYTES = 3
_INFLATED_AT_ONCE = 1 << 22
_ENTRIES_AT_ONCE = 4096
_OPEN_COST_BYTES = 32 << 10
_LISTING_TASKS_PER_CORE = 4
_NOTHING_READ = "Nothing could be read"
_SHORTFALL = "%d bytes were read instead of %d"
# Data that Spark skips under these options is detected by checking byte counts.
_TOLERANT_READ_OPTIONS = dict(
    recursiveFileLookup=True, ignoreMissingFiles=True, ignoreCorruptFiles=True
)

# Each row is either an ``entry`` at a ``position`` within its range, or a summary of that range.
_SPLIT_SCHEMA = pa.schema(
    dict.fromkeys(("file", "range", "position"), pa.int64())
    | dict.fromkeys(("entry", "head", "tail"), pa.binary())
    | {"size": pa.int64(), "error": pa.string()}
)
# Each row is either an ``entry`` of a file that was read whole, or a summary with the file's ``size``.
_WHOLE_FILE_SCHEMA = pa.schema(
    dict(path=pa.string(), offset=pa.int64(), entry=pa.binary(), size=pa.int64())
)

Batches = Iterator[pa.RecordBatch]


class EntryLayout(NamedTuple):
    """Entry boundary rule: an entry starts after each ``separator`` followed by the regex ``opening``."""

    opening: bytes
    separator: str = "\n"


class EntryReadResult(NamedTuple):
    """Parsed ``rows`` (``path``, ``offset``, ``entry``) and the error for each ``unreadable`` path."""

    rows: DataFrame
    unreadable: dict[str, str]

    def or_fail(self) -> DataFrame:
        for path, error in self.unreadable.items():
            raise OSError(f"{path} cannot be read: {error}")
        return self.rows


@contextmanager
def for_many_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily size tasks by data volume and core count, without overriding user settings.

    By default, Spark launches a task for each folder it lists and for every 32 files it reads,
    however small, and each task sends several kilobytes back to the driver.
    """
    listing_parallelism = (
        _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    settings = {
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_parallelism,
    }
    unset_keys = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def read_entries(
    spark: SparkSession,
    pattern: str,
    layout: EntryLayout,
    names: str = "*",
    is_wanted: Callable[[Column], Column] = Column.isNotNull,
    **traits: Column,
) -> EntryReadResult:
    """Read entries from the files that match a glob pattern or are under matching folders.

    An entry is raw bytes, including all its separators. Any content before a file's first opening
    is also an entry. The reading task applies the ``is_wanted`` filter and computes ``traits``:
    extra columns derived from ``entry`` that are expensive to recompute.

    Each file is read completely or not at all. A file that is missing, truncated or modified during
    the read is reported as unreadable, as is a pattern with no matches. Compressed files are not
    splittable and must be under 2 GB. As usual in Spark, names starting with ``.`` or ``_`` are
    ignored.
    """

    def filter_and_enrich(df: DataFrame) -> DataFrame:
        return df.where(isnull("entry") | is_wanted(col("entry"))).withColumns(traits)

    with for_many_files(spark):
        try:
            files = spark.read.load(
                pattern, "binaryFile", pathGlobFilter=names, **_TOLERANT_READ_OPTIONS
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            empty_df = spark.createDataFrame(
                [], "path string, offset bigint, entry binary"
            )
            return EntryReadResult(
                filter_and_enrich(empty_df.where(lit(False))),
                {pattern: "No such file or folder"},
            )
        is_small = _codec_from_extension().isNull() & (
            col("_metadata.file_size") <= _whole_file_size_limit(spark)
        )
        rows, errors = _read_small_files(
            files.where(is_small), layout, filter_and_enrich
        )
        if not (large_files := files.where(~is_small)).isEmpty():
            large_file_rows, large_file_errors = _read_large_files(
                large_files, layout, filter_and_enrich
            )
            rows, errors = rows.union(large_file_rows), errors.union(large_file_errors)
        # Safe to collect: this is a subset of the paths the driver has already listed.
        failures = errors.dropna(subset="error").distinct().collect()
    return EntryReadResult(
        rows, {path: get_read_error(spark, path) or error for path, error in failures}
    )


def _codec_from_extension() -> Column:
    return map_code_to_label(substring_index("_metadata.file_name", ".", -1), CODECS)


def _whole_file_size_limit(spark: SparkSession) -> int:
    max_partition_size = spark.conf.get("spark.sql.files.maxPartitionBytes").lower()
    number, unit = re.search(r"(\d+)([kmgtp]?)", max_partition_size).groups()
    return min(MAX_WHOLE_FILE_BYTES, int(number) * 1024 ** ["", *"kmgtp"].index(unit))


def _read_small_files(
    files: DataFrame,
    layout: EntryLayout,
    filter_and_enrich: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the entries of small files and the ``error``, if any, for each ``path``."""
    contents = files.select("path", "content")
    schema = from_arrow_schema(_WHOLE_FILE_SCHEMA)
    parsed = materialize(
        filter_and_enrich(
            contents.mapInArrow(partial(_parse_whole_files, layout), schema)
        )
    )
    read_sizes = parsed.where(isnull("entry")).select("path", "size")
    listed_files = files.select("path", col("_metadata.file_size").alias("length"))
    bytes_read = col("size")
    file_length = col("length")
    error = when(bytes_read.isNull(), _NOTHING_READ)
    error = error.when(
        bytes_read != file_length, format_string(_SHORTFALL, bytes_read, file_length)
    )
    # Use a sort-merge join: a broadcast would send every path through the driver again.
    errors = listed_files.join(read_sizes.hint("merge"), "path", "left").select(
        "path", error.alias("error")
    )
    return parsed.dropna(subset="entry").drop("size"), errors


def _read_large_files(
    files: DataFrame,
    layout: EntryLayout,
    filter_and_enrich: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the entries of large or compressed files and the ``error``, if any, for each ``path``."""
    file_id = xxhash64("_metadata.file_path").alias("file")
    codec = _codec_from_extension()
    file_length = when(codec.isNull(), col("length")).alias("length")
    listed_files = materialize(files.select(file_id, "path", file_length))
    compressed_files = files.where(codec.isNotNull()).select(
        file_id, codec.alias("codec"), "content"
    )
    schema = from_arrow_schema(_SPLIT_SCHEMA)
    is_summary = col("entry").isNull()
    parsed = compressed_files.mapInArrow(
        partial(_parse_compressed_files, layout), schema
    )
    uncompressed_paths = [
        path
        for (path,) in listed_files.dropna(subset="length").select("path").collect()
    ]
    if (
        lines := _lines(files.sparkSession, uncompressed_paths, layout.separator)
    ) is not None:
        range_lines = lines.select(
            file_id,
            col("_metadata.file_block_start").alias("range"),
            col("value").cast("binary"),
        )
        parsed = parsed.union(
            range_lines.mapInArrow(partial(_parse_ranges, layout), schema)
        )
    parsed = materialize(filter_and_enrich(parsed))
    ranges = materialize(
        _add_range_offsets(
            listed_files.join(parsed.where(is_summary), "file", "left"), layout
        )
    )

    valid_ranges = ranges.where(col("error").isNull())
    range_starts = broadcast_if_small(
        valid_ranges.select("file", "range", "path", "start")
    )
    inner_entries = parsed.where(~is_summary).join(range_starts, ["file", "range"])
    inner_entries = inner_entries.withColumn("offset", col("start") + col("position"))
    boundary_entries = filter_and_enrich(_merge_boundary_entries(valid_ranges))
    return inner_entries.select(boundary_entries.columns).union(
        boundary_entries
    ), ranges.select("path", "error")


def _lines(spark: SparkSession, paths: list[str], separator: str) -> DataFrame | None:
    """Read the lines of the files that still exist, or return None if there are no such files."""
    if not paths:
        return None
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    try:
        return spark.read.load(
            escaped_paths, "text", lineSep=separator, **_TOLERANT_READ_OPTIONS
        )
    except AnalysisException:
        existing_paths = [path for path in paths if HadoopFolder(spark, path).exists()]
        if existing_paths == paths:
            raise
        return _lines(spark, existing_paths, separator)


def _add_range_offsets(ranges: DataFrame, layout: EntryLayout) -> DataFrame:
    """Add each range's offsets, and a file-level ``error`` for a size mismatch or oversized entry."""
    file_window = Window.partitionBy("file")
    preceding_window = file_window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    bytes_read = coalesce(F.sum("size").over(file_window), lit(0))
    file_length = col("length")
    # A separator was appended to every line, including a final line that had none.
    size_diff = bytes_read - file_length
    separator_length = len(layout.separator)
    has_bom = size_diff.isin(-_BOM_BYTES, separator_length - _BOM_BYTES)
    mismatch_message = format_string(_SHORTFALL, bytes_read, file_length)
    error = when(isnull("size"), _NOTHING_READ)
    error = error.when(
        ~has_bom & ~size_diff.isin(0, separator_length), mismatch_message
    )
    bom_length = when(has_bom, _BOM_BYTES).otherwise(0)
    with_offsets = ranges.withColumns(
        {
            "error": coalesce(F.max("error").over(file_window), error),
            "mark": bom_length,
            "start": bom_length
            + coalesce(F.sum("size").over(preceding_window), lit(0)),
        }
    ).withColumn("tail_offset", col("start") + col("size") - length("tail"))
    with_offsets = with_offsets.withColumn(
        "head_offset", coalesce(F.max("tail_offset").over(preceding_window), "mark")
    )
    max_entry_size = F.max(col("start") + length("head") - col("head_offset")).over(
        file_window
    )
    oversize_error = when(
        max_entry_size > MAX_ENTRY_BYTES,
        format_string("An entry has %d bytes", max_entry_size),
    )
    return with_offsets.withColumn("error", coalesce("error", oversize_error))


def _merge_boundary_entries(ranges: DataFrame) -> DataFrame:
    """Rebuild boundary entries by concatenating each range's tail with the heads that continue it."""
    boundary_parts = (
        struct(col(f"{side}_offset").alias("offset"), col(side).alias("part"))
        for side in ("head", "tail")
    )
    sorted_parts = sort_array(collect_list(struct("range", "part")))["part"]
    entry = aggregate(sorted_parts, lit(b""), lambda acc, part: concat(acc, part))
    clamped_length = least(col("length") - col("offset"), length("entry")).cast("int")
    return (
        ranges.select("path", "length", "range", inline(array(*boundary_parts)))
        .where(length("part") > 0)
        .groupBy("path", "length", "offset")
        .agg(entry.alias("entry"))
        .select(
            "path", "offset", substring("entry", lit(1), clamped_length).alias("entry")
        )
    )


def _compile_boundary_pattern(layout: EntryLayout) -> re.Pattern[bytes]:
    """Compile a regex matching each separator that precedes the start of an entry."""
    return re.compile(
        rb"%s(?!\Z)(?=%s)" % (re.escape(layout.separator.encode()), layout.opening)
    )


def _parse_whole_files(layout: EntryLayout, batches: Batches) -> Batches:
    separator = layout.separator.encode()
    boundary = _compile_boundary_pattern(layout)

    def parse_file(path: str, text: bytes) -> Iterator[tuple]:
        # Match Spark's text reader: skip the BOM and treat the last line as terminated.
        bom_length = _BOM_BYTES if text.startswith(BOM_UTF8) else 0
        if bom_length < len(text):
            terminated_text = text if text.endswith(separator) else text + separator
            starts = (match.end() for match in boundary.finditer(terminated_text))
            for start, end in pairwise([bom_length, *starts, len(text)]):
                yield path, start, text[start:end], None
            yield path, None, None, len(text)

    for batch in batches:
        files = (
            (path.as_py(), content.as_py()) for path, content in zip(*batch.columns)
        )
        rows = (row for file in files for row in parse_file(*file))
        while chunk := list(islice(rows, _ENTRIES_AT_ONCE)):
            yield pa.record_batch(
                dict(zip(_WHOLE_FILE_SCHEMA.names, zip(*chunk))), _WHOLE_FILE_SCHEMA
            )


def _parse_ranges(layout: EntryLayout, batches: Batches) -> Batches:
    def iter_blocks() -> Iterator[tuple[dict, bytes]]:
        for batch in batches:
            runs = pc.run_end_encode(batch["file"]), pc.run_end_encode(batch["range"])
            split_points = sorted(
                {0}.union(*(run.run_ends.to_pylist() for run in runs))
            )
            for start, end in pairwise(split_points):
                key = {name: batch[name][start].as_py() for name in ("file", "range")}
                lines = batch["value"][start:end].to_pylist()
                yield key, layout.separator.encode().join([*lines, b""])

    for key, group in groupby(iter_blocks(), itemgetter(0)):
        yield from _split_range(layout, key, map(itemgetter(1), group))


def _parse_compressed_files(layout: EntryLayout, batches: Batches) -> Batches:
    def decompress_blocks(content: pa.Buffer, codec: str) -> Iterator[bytes]:
        stream = pa.CompressedInputStream(pa.BufferReader(content), codec)
        remainder = b""
        while chunk := stream.read(_INFLATED_AT_ONCE):
            lines, separator, remainder = (remainder + chunk).rpartition(
                layout.separator.encode()
            )
            yield lines + separator
        yield remainder

    for batch in batches:
        for file_id, codec, content in zip(*batch.columns):
            key = {"file": file_id.as_py(), "range": 0}
            try:
                yield from _split_range(
                    layout, key, decompress_blocks(content.as_buffer(), codec.as_py())
                )
            except OSError as error:
                yield pa.RecordBatch.from_pylist(
                    [{**key, "error": str(error)}], _SPLIT_SCHEMA
                )


def _split_range(layout: EntryLayout, key: dict, blocks: Iterable[bytes]) -> Batches:
    """Yield a range's complete entries, then its summary row, from consecutive line-aligned blocks."""
    separator = layout.separator.encode()
    boundary = _compile_boundary_pattern(layout)
    head, buffer, position = None, bytearray(), 0
    for block in blocks:
        starts = [
            len(buffer) + match.start()
            for match in boundary.finditer(separator + block)
        ]
        buffer += block
        if not starts:
            continue
        if head is None:
            head = bytes(buffer[: starts[0]])
        else:
            starts.insert(0, 0)
        columns = {
            name: [key.get(name)] * (len(starts) - 1) for name in _SPLIT_SCHEMA.names
        }
        columns["position"] = [position + start for start in starts[:-1]]
        columns["entry"] = [buffer[start:end] for start, end in pairwise(starts)]
        yield pa.record_batch(columns, _SPLIT_SCHEMA)
        position += starts[-1]
        del buffer[: starts[-1]]
    boundary_parts = (
        {"head": buffer} if head is None else {"head": head, "tail": buffer}
    )
    yield pa.RecordBatch.from_pylist(
        [{**key, **boundary_parts, "size": position + len(buffer)}], _SPLIT_SCHEMA
    )
