"""Write files with explicit names from the executors.

Each file is written to a hidden temporary path and then renamed, overwriting any existing file. A
failed or retried task therefore never leaves a partial file at the final path.

Python tasks can only open local paths directly. On any other file system, the data goes through
Spark's text writer, which has the session's mount tables, endpoints and credentials. The driver
then renames the files, as it does in any job commit.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha1,
    struct,
    to_csv,
)

from fleetlens.folders import HadoopFolder, resolve_arrow_filesystem
from fleetlens.functions.columns import ColumnLike
from fleetlens.functions.text import path_basename
from fleetlens.session import (
    materialize,
    register_pickle_by_value,
    run_concurrently,
    get_shuffle_partition_count,
)

register_pickle_by_value(__name__)

# RFC 4180 quoting, with leading and trailing whitespace preserved.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_MANIFEST_SCHEMA = (
    "file_name string, byte_count bigint, sha256 string, last_byte binary"
)
_MANIFEST_BATCH_SIZE = 1000

Batches = Iterator[pa.RecordBatch]
Files = Iterator[tuple[str, Iterable[bytes]]]


def sanitize_file_name(name: ColumnLike) -> Column:
    """Replace characters that would allow path traversal or hide the file from Spark.

    Use this for file names derived from data.
    """
    return regexp_replace(name, r"[/\\:\p{Cntrl}]|\A[._]", "-")


def write_files(chunks_df: DataFrame, folder: str, *order_by: ColumnLike) -> DataFrame:
    """Write one file per ``file_name``, concatenating its rows' ``content`` in the given order.

    Names may include subfolders but must stay inside ``folder``. Text is written as UTF-8, and each
    file's chunks are streamed. Returns a manifest with the ``file_name``, ``byte_count`` and
    ``sha256`` of each file written.
    """
    output_dir = HadoopFolder(chunks_df.sparkSession, folder)
    output_dir.create()
    sorted_df = _partition_by_file(chunks_df, *order_by).select(
        "file_name", col("content").cast("binary")
    )
    if not output_dir.is_local():
        return _write_with_text_writer(sorted_df, folder).drop("last_byte")
    write_fn = partial(_write_partition, output_dir.qualified())
    return materialize(
        sorted_df.mapInArrow(write_fn, _MANIFEST_SCHEMA).drop("last_byte")
    )


def write_csv_files(df: DataFrame, folder: str, file_name: Column) -> DataFrame:
    """Overwrite the folder's ``.csv`` files with ``df``, routing each row by ``file_name``.

    Every file has a header. Files from earlier runs that receive no rows are truncated to just the
    header. Returns the manifest.
    """
    csv_line = to_csv(struct(*df.columns), CSV_DIALECT)
    lines_df = df.select(file_name.alias("file_name"), csv_line.alias("line"))
    existing_df = list_existing_files(df.sparkSession, folder, "*.csv")
    names_df = lines_df.select("file_name").union(existing_df).distinct()
    headers_df = names_df.withColumns(
        {"line": lit(",".join(df.columns)), "is_row": lit(False)}
    )
    all_lines_df = headers_df.union(lines_df.withColumn("is_row", lit(True)))
    chunks_df = all_lines_df.withColumn("content", concat("line", lit("\n")))
    return write_files(chunks_df, folder, "is_row", "line")


def list_existing_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the ``file_name`` of each non-empty file in the folder that matches ``pattern``."""
    HadoopFolder(spark, folder).create()
    files_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    return files_df.select(path_basename("path").alias("file_name"))


def _partition_by_file(chunks_df: DataFrame, *order_by: ColumnLike) -> DataFrame:
    # Cost scales with the number of files, so a small shuffle must not be coalesced into one task.
    shuffled_df = chunks_df.repartition(
        get_shuffle_partition_count(chunks_df.sparkSession), "file_name"
    )
    return shuffled_df.sortWithinPartitions("file_name", *order_by)


def _write_with_text_writer(chunks_df: DataFrame, folder: str) -> DataFrame:
    """Write files through Spark's text writer and return the manifest.

    The writer appends a line separator to every row, so each file's last byte is used as its
    separator to keep the content unchanged.
    """
    spark = chunks_df.sparkSession
    staging_name = f".{uuid.uuid4().hex}.part"
    chunks_df = materialize(
        chunks_df.withColumn("place", monotonically_increasing_id())
    )
    manifest_df = materialize(
        chunks_df.mapInArrow(
            lambda batches: _build_manifest_batches(_files(batches)), _MANIFEST_SCHEMA
        )
    )
    output_dir = HadoopFolder(spark, folder)
    staging_key = sha1("file_name").alias("draft")

    def stage_files(last_byte: bytes) -> None:
        matching_df = chunks_df.join(
            manifest_df.filter(col("last_byte") == last_byte), "file_name", "left_semi"
        )
        lines_df = _partition_by_file(matching_df, "place").mapInArrow(
            partial(_split_on_separator, last_byte),
            "file_name string, number bigint, line binary",
        )
        sorted_df = lines_df.select(staging_key, "number", "line").sortWithinPartitions(
            "draft", "number"
        )
        writer = sorted_df.select(
            "draft", col("line").cast("string")
        ).write.partitionBy("draft")
        writer.option("encoding", "ISO-8859-1").text(
            f"{folder}/{staging_name}/{last_byte.hex()}",
            "none",
            last_byte.decode("latin-1"),
        )

    def commit_file(name: str, last_byte: bytes, name_hash: str) -> None:
        if last_byte:
            (staged_path,) = output_dir.names(
                f"{staging_name}/{last_byte.hex()}/draft={name_hash}/part-*"
            )
        else:
            output_dir.write_note(staged_path := f"{staging_name}/{name_hash}", "")
        if "/" in name:
            HadoopFolder(spark, f"{folder}/{name.rpartition('/')[0]}").create()
        output_dir.move(staged_path, name)

    staging_dir = HadoopFolder(spark, f"{folder}/{staging_name}")
    staging_dir.create()
    try:
        last_bytes = (
            manifest_df.filter("byte_count > 0")
            .select("last_byte")
            .distinct()
            .collect()
        )
        run_concurrently(
            spark, stage_files, [bytes(last_byte) for (last_byte,) in last_bytes]
        )
        files = manifest_df.select(
            "file_name", "last_byte", staging_key
        ).toLocalIterator()
        with ThreadPoolExecutor() as pool:
            while batch := list(islice(files, _MANIFEST_BATCH_SIZE)):
                list(pool.map(commit_file, *zip(*batch)))
    finally:
        staging_dir.remove()
    return manifest_df


def _split_on_separator(last_byte: bytes, batches: Batches) -> Batches:
    """Split each chunk at its last ``last_byte``, dropping that byte for the writer to add back.

    Any remainder, or a whole chunk without that byte, is buffered and prepended to the next row.
    """
    buffer, line_number = bytearray(), 0
    for batch in batches:
        lines = []
        for name, chunk in zip(
            batch["file_name"].to_pylist(), batch["content"].to_pylist()
        ):
            line, separator, remainder = chunk.rpartition(last_byte)
            if separator:
                lines.append(
                    {
                        "file_name": name,
                        "number": line_number,
                        "line": bytes(buffer + line),
                    }
                )
                buffer, line_number = bytearray(), line_number + 1
            buffer += remainder
        if lines:
            yield pa.RecordBatch.from_pylist(lines)


def _write_partition(folder: str, batches: Batches) -> Batches:
    fs, base_path = resolve_arrow_filesystem(folder)

    def write_chunks(name: str, chunks: Iterable[bytes]) -> Iterator[bytes]:
        temp_path = f"{base_path}/.{uuid.uuid4().hex}.part"
        path = f"{base_path}/{name}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)
                yield chunk
        fs.create_dir(path.rpartition("/")[0])
        fs.move(temp_path, path)

    return _build_manifest_batches(
        (name, write_chunks(name, chunks)) for name, chunks in _files(batches)
    )


def _files(batches: Batches) -> Files:
    def iter_runs() -> Iterator[tuple[str, bytes]]:
        for batch in batches:
            names = batch["file_name"]
            chunks = batch["content"]
            for start, end in pairwise(
                [0, *pc.run_end_encode(names).run_ends.to_pylist()]
            ):
                yield names[start].as_py(), b"".join(chunks[start:end].to_pylist())

    for name, file_runs in groupby(iter_runs(), itemgetter(0)):
        if {"", ".", ".."}.intersection(name.split("/")):
            raise ValueError(f"{name!r} is not the name of a file inside the folder")
        yield name, map(itemgetter(1), file_runs)


def _build_manifest_batches(files: Files) -> Batches:
    def build_entry(name: str, chunks: Iterable[bytes]) -> dict:
        digest, size, last_byte = hashlib.sha256(), 0, b""
        for chunk in chunks:
            digest.update(chunk)
            size = size + len(chunk)
            last_byte = chunk[-1:] or last_byte
        stats = {
            "byte_count": size,
            "sha256": digest.hexdigest(),
            "last_byte": last_byte,
        }
        return {"file_name": name, **stats}

    entries = (build_entry(*file) for file in files)
    while batch := list(islice(entries, _MANIFEST_BATCH_SIZE)):
        yield pa.RecordBatch.from_pylist(batch)
