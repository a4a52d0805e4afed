"""Write web archives (WARC 1.1, one gzip member per record) and read them in byte-range splits.

For each split, the reader scans for the gzip magic bytes and validates each candidate by
decompressing it and parsing its headers. From the first valid member on, it reads every record that
starts within the split. This lets many tasks read one large archive in parallel without an index.

Tasks seek within files through Arrow. The session's mount tables are resolved, but the underlying
storage must be accessible to Arrow with the executors' own credentials.
"""

import base64
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    least,
    length,
    lit,
    sequence,
    sha1,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlens.folders import HadoopFolder, resolve_arrow_filesystem
from fleetlens.llm.arrays import Batches, slice_batches
from fleetlens.llm.frames import join_groups, lookup, named, salted_join
from fleetlens.session import materialize
from fleetlens.sources.tables import repartition_small_scan

WARC_SUFFIX = ".warc.gz"
RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_GZIP_MAGIC, _GZIP_FORMAT = b"\x1f\x8b\x08", 31
_BLANK_LINE = b"\r\n\r\n"
# The WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Maximum number of uncompressed bytes that deflate can store between block headers.
_MAX_STORED_BLOCK_BYTES = 0xFFFF
_CHUNK_BYTES, _BUFFER_BYTES = 1 << 13, 1 << 22


class DamagedArchive(ValueError):
    """Raised when the bytes at an offset are not a gzip member containing exactly one record."""


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    *,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    min_revisit_bytes: int = 1000,
    level: int = 4,
) -> DataFrame:
    """Write one WARC record per row and return each file's ``path`` and ``records`` count.

    ``folder`` must not already contain archives. Text is written in full as UTF-8, and null as an
    empty payload. Identical payloads of at least ``min_revisit_bytes`` are deduplicated: rows with
    the largest id become response records and the rest become revisit records; null ids sort lowest.
    A null id or URL is omitted from the record, and whitespace in URLs is percent-encoded.

    Empty input writes no files. Each file is written under a temporary name and renamed when
    complete, so failed or repeated task attempts are safe.
    """
    target = HadoopFolder(pages.sparkSession, folder)
    if target.names(f"*{WARC_SUFFIX}"):
        raise FileExistsError(f"{folder} already holds archives")
    target.create()
    payload = coalesce(named(payload_column).cast("binary"), lit(b""))
    rows = repartition_small_scan(
        pages.select(
            named(id_column).cast("long").alias("page_id"),
            named(url_column).cast("string").alias("url"),
            payload.alias("payload"),
        )
    ).withColumn("digest", sha1("payload"))
    by_digest = rows.where(length("payload") >= min_revisit_bytes).groupBy("digest")
    digest_stats = by_digest.agg(
        F.max("page_id").alias("response"), F.count("*").alias("count")
    )
    with_response_id = join_groups(
        rows, digest_stats.where("count > 1").drop("count"), "digest", how="left"
    )
    write = partial(
        _write_partition, target.resolved(), f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}", level
    )
    return materialize(with_response_id.mapInArrow(write, "path string, records long"))


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = 8 << 20
) -> DataFrame:
    """Read the folder's ``.warc.gz`` files into one row per record, with ``RECORD_SCHEMA``.

    The size and digest (hex SHA-1) are computed from the payload. Revisit records have no payload
    and report the size and digest of the payload they refer to. A corrupt archive fails the job.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", f"*{WARC_SUFFIX}")
    files = reader.load(HadoopFolder(spark, folder).resolved())
    starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = files.where("length > 0").select(
        "path", "length", explode(starts).alias("start")
    )
    splits = splits.withColumn("end", least(col("start") + split_bytes, "length"))
    num_splits, total_bytes = splits.agg(
        F.count("*"), F.sum(col("end") - col("start"))
    ).first()
    parallelism = spark.sparkContext.defaultParallelism
    num_partitions = max(
        min(num_splits, parallelism),
        math.ceil((total_bytes or 1) / max(split_bytes, _BUFFER_BYTES)),
    )
    return splits.repartition(num_partitions).mapInArrow(
        _read_splits, from_arrow_schema(RECORD_SCHEMA)
    )


def restore_payloads(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from a response with the same digest, or null if none exists."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = materialize(records.where(is_revisit).drop("payload"))
    revisit_digests = lookup(revisits.select("payload_digest").distinct())
    responses = records.where("record_type = 'response'").select(
        "payload_digest", "payload"
    )
    payloads = responses.join(revisit_digests, "payload_digest", "left_semi").distinct()
    restored = salted_join(
        revisits, materialize(payloads), "payload_digest", how="left"
    )
    return records.where(~is_revisit).unionByName(restored)


def _write_partition(folder: str, date: str, level: int, batches: Batches) -> Batches:
    rows = (
        row for batch in slice_batches(batches, "payload") for row in batch.to_pylist()
    )
    if (first_row := next(rows, None)) is None:
        return
    fs, base_path = resolve_arrow_filesystem(folder)
    temp_path = f"{base_path}/.{uuid.uuid4().hex}.part"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        for count, row in enumerate(chain([first_row], rows), 1):
            stream.write(
                zlib.compress(_serialize_record(date, **row), level, _GZIP_FORMAT)
            )
    filename = f"pages-{TaskContext.get().partitionId():06}{WARC_SUFFIX}"
    fs.move(temp_path, f"{base_path}/{filename}")
    yield pa.record_batch({"path": [f"{folder}/{filename}"], "records": [count]})


def _serialize_record(
    date: str,
    digest: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    response: int | None,
) -> bytes:
    def make_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page}:{digest}:{date}').urn}>"

    is_revisit = response is not None and response != page_id
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers["WARC-Profile"] = _REVISIT_PROFILE
        headers["WARC-Refers-To"] = make_record_id(response)
        headers["Refers-To-Page-ID"] = response
    return _serialize_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_message(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(_BLANK_LINE)
    pairs = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in pairs}, body


class _GzipMemberReader:
    """Buffered reader for the gzip members of an open file."""

    def __init__(self, path: str, file: pa.NativeFile):
        self.path = path
        self.file = file
        self.size = file.size()
        self._start, self._buffer = 0, b""

    def owned(
        self, start: int, end: int
    ) -> Iterator[tuple[int, dict[str, str], bytes]]:
        """Yield the offset, headers and content block of each record starting in ``[start, end)``."""
        offset = self._first_member(start, end) if start else 0
        if offset is None:
            return
        while offset < end:
            headers, block, next_offset = self._member(offset)
            yield offset, headers, block
            offset = next_offset
        # Validate past the split end: the next task would skip corruption there as a false match.
        self._follow(offset)

    def _first_member(self, start: int, end: int) -> int | None:
        for offset in range(start, end, _CHUNK_BYTES - len(_GZIP_MAGIC) + 1):
            for match in re.finditer(_GZIP_MAGIC, self._chunk(offset)):
                if (candidate := offset + match.start()) >= end:
                    break
                try:
                    self._follow(candidate)
                except DamagedArchive:
                    continue
                return candidate
        return None

    def _follow(self, offset: int) -> None:
        """Validate consecutive members far enough to rule out an archive embedded in a payload."""
        lookahead_end = min(offset + _MAX_STORED_BLOCK_BYTES + 1, self.size)
        while offset < lookahead_end:
            _, _, offset = self._member(offset)

    def _member(self, offset: int) -> tuple[dict[str, str], bytes, int]:
        decompressor = zlib.decompressobj(_GZIP_FORMAT)
        record = bytearray()
        position = offset
        try:
            while (
                not decompressor.eof
                and position < self.size
                and b"WARC/".startswith(record[:5])
            ):
                chunk = self._chunk(position)
                record += decompressor.decompress(chunk)
                position += len(chunk)
        except zlib.error as error:
            raise DamagedArchive(
                f"{self.path} has no gzip member at {offset}"
            ) from error
        headers, body = _parse_message(bytes(record))
        block = body.removesuffix(_BLANK_LINE)
        is_complete = decompressor.eof and headers.get("content-length") == str(
            len(block)
        )
        if not (is_complete and record.startswith(b"WARC/")):
            raise DamagedArchive(
                f"{self.path} has no member with one record at {offset}"
            )
        return headers, block, position - len(decompressor.unused_data)

    def _chunk(self, offset: int) -> bytes:
        end = min(offset + _CHUNK_BYTES, self.size)
        if offset < self._start or end > self._start + len(self._buffer):
            self._buffer = self.file.read_at(
                min(_BUFFER_BYTES, self.size - offset), offset
            )
            self._start = offset
        return self._buffer[offset - self._start : end - self._start]


def _read_splits(batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        fs, path = resolve_arrow_filesystem(split["path"])
        with fs.open_input_file(path) as file:
            reader = _GzipMemberReader(split["path"], file)
            for offset, headers, block in reader.owned(split["start"], split["end"]):
                rows.append(
                    {
                        "path": reader.path,
                        "offset": offset,
                        **_parse_record(headers, block),
                    }
                )
                buffered_bytes += len(block) + len(reader.path)
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _parse_record(headers: dict[str, str], block: bytes) -> dict:
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = _parse_message(block) if is_http else ({}, block)
    if headers.get("warc-type") == "revisit":
        payload = None
        size = _parse_int(http_headers.get("content-length"))
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:")
        digest = (
            base64.b32decode(digest).hex()
            if re.fullmatch("[A-Z2-7]{32}", digest)
            else digest
        )
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "page_id": _parse_int(headers.get("page-id")),
        "refers_to": _parse_int(headers.get("refers-to-page-id")),
        "payload_bytes": size,
        "payload_digest": digest or None,
        "payload": payload,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
