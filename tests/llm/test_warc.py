import gzip
import hashlib
import random
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import PythonException

from fleetlens.llm import frames
from fleetlens.llm.warc import read_archives, restore_payloads, write_archives
from tests.llm.corpus import EDGE_CASE_ROWS, random_text, table, with_clashing_columns
from tests.support.tables import values

PAGES = "page_id long, url string, html string"
NOON = datetime(2024, 3, 10, 12)


def make_gzip_member(block: bytes, level: int = 6) -> bytes:
    """Build a gzipped WARC record as a third-party tool might write it."""
    header = f"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level)


@pytest.mark.parametrize("max_lookup_rows", [1, 10**6])
def test_large_duplicates_become_revisits_of_last_page(
    spark, tmp_path, monkeypatch, max_lookup_rows
):
    monkeypatch.setattr(frames, "MAX_LOOKUP_ROWS", max_lookup_rows)
    large = 500 * "é"
    other_large = random_text(1, 400)
    small = 999 * "e"
    pages = {
        None: large,
        1: large,
        2: small,
        3: small,
        4: other_large,
        5: other_large,
        9: large,
    }
    write_archives(
        table(spark, [(n, "u", html) for n, html in pages.items()], PAGES),
        str(tmp_path),
        NOON,
    )
    records_df = read_archives(spark, str(tmp_path))
    revisits = values(
        records_df.filter("record_type = 'revisit'"), "page_id", "refers_to", "payload"
    )
    assert revisits == [(None, 9, None), (1, 9, None), (4, 5, None)]
    assert values(
        restore_payloads(records_df),
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
    ) == [
        (n, payload, len(payload), hashlib.sha1(payload).hexdigest())
        for n, payload in zip(pages, map(str.encode, pages.values()))
    ]
    warc_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert (warc_bytes.count(b"WARC/1.1\r\n"), warc_bytes.count(large.encode())) == (
        7,
        1,
    )


@pytest.mark.parametrize("split_bytes", [1, 997, 70_000, 10**9])
def test_reads_each_record_once_for_any_split_size(spark, tmp_path, split_bytes):
    rng = random.Random(1)
    # At compression level 0, an archive nested in a payload looks like members of the outer archive.
    nested = b"".join(
        make_gzip_member(rng.randbytes(90))
        for _ in range(2 if split_bytes == 1 else 900)
    )
    blocks = [b"", b"\x1f\x8b\x08 only magic", nested, b"\r\n\r\nWARC/1.0\r\n", nested]
    (tmp_path / "a b.warc.gz").write_bytes(
        b"".join(make_gzip_member(block, level=0) for block in blocks)
    )
    actual = values(
        read_archives(spark, str(tmp_path), split_bytes), "offset", "payload"
    )
    assert [payload for _, payload in actual] == blocks


@pytest.mark.parametrize("place", [3, 2000, -3])
def test_corrupt_archive_raises(spark, tmp_path, place):
    # One byte of the archive is corrupted on purpose.
    archive = bytearray(
        b"".join(make_gzip_member(random_text(n, 50).encode()) for n in range(20))
    )
    archive[place] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(archive)
    with pytest.raises(PythonException, match="DamagedArchive"):
        read_archives(spark, str(tmp_path), 300).collect()


def test_edge_case_rows_round_trip(spark, tmp_path):
    urls = {1: "http://a.example/é b\r\nWARC-Type: revisit", 5: ""}
    rows = [(n, urls.get(n), text) for n, text in EDGE_CASE_ROWS]
    pages_df = with_clashing_columns(table(spark, rows, PAGES))
    assert sum(
        values(write_archives(pages_df, f"{tmp_path}/odd", NOON), "records")
    ) == len(rows)
    actual = values(
        read_archives(spark, f"{tmp_path}/odd", 5000), "page_id", "url", "payload"
    )
    urls[1] = "http://a.example/é%20b%0D%0AWARC-Type:%20revisit"
    assert Counter(actual) == Counter(
        (n, urls.get(n), (text or "").encode()) for n, text in EDGE_CASE_ROWS
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, f"{tmp_path}/odd", NOON)
    write_archives(table(spark, [], PAGES), f"{tmp_path}/none", NOON)
    assert read_archives(spark, f"{tmp_path}/none").collect() == []


def test_archives_round_trip_on_mounted_filesystem(spark, mounted):
    write_archives(
        table(spark, [(1, "http://example.org/", "page")], PAGES), mounted, NOON
    )
    assert values(read_archives(spark, mounted), "page_id", "payload") == [(1, b"page")]
