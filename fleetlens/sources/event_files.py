"""Extract well-formed events from raw XML files in which any event may be truncated at any point.

Sequential parsing does not work: after a truncation inside CDATA, a parser would treat subsequent
events as text. Instead, each file is split at every possible event start, and each fragment is
validated independently by the task that holds it. This also splits a valid event that quotes or
nests other events, leaving its outer fragments invalid, like those of a malformed event. Invalid
fragments are rare, and only they are shuffled to match opening and closing tags. The fragments in
each matched span are then merged and validated again.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    collect_list,
    explode,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    sequence,
    shiftright,
    sort_array,
    struct,
)

from fleetlens.events.documents import COMPACT_EVENT_PATTERN
from fleetlens.operators.joins import broadcast_if_small
from fleetlens.operators.xml_trees import find_first_error_offset, shred_xml
from fleetlens.session import materialize, register_pickle_by_value
from fleetlens.sources.entries import (
    Batches,
    EntryReadResult,
    EntryLayout,
    read_entries,
)

register_pickle_by_value(__name__)


class EventFileFormat(NamedTuple):
    """Event file layout, with regexes for an event's ``start`` and what must follow it (``finish``)."""

    layout: EntryLayout
    start: bytes
    finish: bytes


_START_TAG = rb"<event(?=[\s/>])"
# Events that start and end at line boundaries, as appended by a collector.
LINES_FORMAT = EventFileFormat(
    EntryLayout(rb"[ \t]*" + _START_TAG),
    rb"(?m)^[ \t]*" + _START_TAG,
    rb"[ \t\r]*(?:\n|\Z)",
)
# Events at any position, as in a single XML document exported by a viewer.
DOCUMENT_FORMAT = EventFileFormat(EntryLayout(b"", "</event>"), _START_TAG, b"")

_XML_WHITESPACE = " \t\r\n"
# Markup surrounding a document's events: the XML declaration and the root element's tags.
_XML_WRAPPER_PATTERN = r"\A\s*(?:<\?xml\s[^>]*>\s*)?(?:</?(?!event\b)\w+[^<>]*>\s*)?\z"
# Opening and closing delimiters of the sections in which tags are treated as plain text.
_UNPARSED_SECTION_DELIMITERS = {b"<![CDATA[": b"]]>", b"<!--": b"-->", b"<?": b"?>"}
_MARKUP_TOKEN_PATTERN = re.compile(
    b"|".join(
        map(
            re.escape,
            [*_UNPARSED_SECTION_DELIMITERS, *_UNPARSED_SECTION_DELIMITERS.values()],
        )
    )
    + rb"|%s(?![^<>]*/>)|</event\s*>" % _START_TAG
)
_BLOCK_BITS = 16


def read_event_fragments(
    spark: SparkSession,
    pattern: str,
    arrangement: EventFileFormat = LINES_FORMAT,
    names: str = "*",
) -> EntryReadResult:
    """Read all text in the matching UTF-8 files as ``path``, ``offset``, ``text`` and ``is_sound``.

    ``is_sound`` is true when ``text`` is a single well-formed ``event`` element, unmodified and of
    any length. A quoted or nested event stays part of its enclosing event. Files are read with
    :func:`.read_entries`.
    """
    text = col("entry").cast("string")
    # Fast path: events in the common compact layout are validated by regex and skip the XML parser.
    is_compact = text.rlike(
        rf"\A[{_XML_WHITESPACE}]*{COMPACT_EVENT_PATTERN}[{_XML_WHITESPACE}]*\z"
    ) & is_valid_utf8(text)
    entries, unreadable = read_entries(
        spark, pattern, arrangement.layout, names, is_sound=is_compact
    )
    unvalidated_entries = entries.filter(~col("is_sound")).drop("is_sound")
    parsed_fragments = materialize(
        _validate_entries(unvalidated_entries, partial(_split_fragments, arrangement))
    )
    fragments = entries.filter("is_sound").unionByName(parsed_fragments)

    invalid_fragments = parsed_fragments.filter(~col("is_sound")).repartition("path")
    spans = invalid_fragments.sortWithinPartitions("path", "offset").mapInArrow(
        _find_spans_per_file, "file string, first bigint, last bigint"
    )
    block_ids = sequence(
        *(shiftright(bound, _BLOCK_BITS) for bound in ("first", "last"))
    )
    spans = broadcast_if_small(spans.withColumn("block", explode(block_ids)))
    if not spans.isEmpty():
        fragments = _merge_span_fragments(fragments, spans, arrangement)

    is_ignorable = text.rlike(
        _XML_WRAPPER_PATTERN if arrangement == DOCUMENT_FORMAT else r"\A\s*\z"
    )
    trimmed_text = make_valid_utf8(btrim(text, lit(_XML_WHITESPACE))).alias("text")
    rows = fragments.filter(~is_ignorable).select(
        "path", "offset", trimmed_text, "is_sound"
    )
    return EntryReadResult(rows, unreadable)


def _merge_span_fragments(
    fragments: DataFrame, spans: DataFrame, arrangement: EventFileFormat
) -> DataFrame:
    """Merge and revalidate the fragments of each span, using a range join binned by file block."""
    offset = col("offset")
    is_in_span = (
        (col("path") == col("file"))
        & (shiftright(offset, _BLOCK_BITS) == col("block"))
        & offset.between(col("first"), col("last"))
    )
    sorted_entries = sort_array(collect_list(struct("offset", "entry")))["entry"]
    merged_entry = (
        array_join(sorted_entries.cast("array<string>"), "")
        .cast("binary")
        .alias("entry")
    )
    merged = (
        fragments.join(spans, is_in_span).groupBy("path", "first").agg(merged_entry)
    )
    revalidated = _validate_entries(
        merged.withColumnRenamed("first", "offset"),
        partial(_parse_merged_span, arrangement),
    )
    return fragments.join(spans, is_in_span, "left_anti").unionByName(
        materialize(revalidated)
    )


def _validate_entries(entries: DataFrame, split_fn: partial) -> DataFrame:
    fragments = shred_xml(
        entries, "entry", split_fn, "start bigint, entry binary, is_sound boolean"
    )
    return fragments.withColumn("offset", col("offset") + col("start")).drop("start")


def _split_fragments(arrangement: EventFileFormat, text: bytes) -> Iterator[dict]:
    starts = {match.start() for match in re.finditer(arrangement.start, text)}
    for start, end in pairwise(sorted({0, *starts, len(text)})):
        event_end = start + _valid_event_length(arrangement, text[start:end])
        for fragment_start, fragment_end, is_valid in (
            (start, event_end, True),
            (event_end, end, False),
        ):
            if fragment_start < fragment_end:
                yield {
                    "start": fragment_start,
                    "entry": text[fragment_start:fragment_end],
                    "is_sound": is_valid,
                }


def _parse_merged_span(arrangement: EventFileFormat, text: bytes) -> Iterator[dict]:
    """Yield the span's leading event if it is well-formed, then the fragments of the remainder."""
    if length := _valid_event_length(arrangement, text):
        yield {"start": 0, "entry": text[:length], "is_sound": True}
    for fragment in _split_fragments(arrangement, text[length:]):
        yield fragment | {"start": length + fragment["start"]}


def _valid_event_length(arrangement: EventFileFormat, text: bytes) -> int:
    """Return the byte length of the well-formed event at the start of ``text``, or 0 if none."""
    if not re.match(arrangement.start, text):
        return 0
    end_tags = re.finditer(rb"</event\s*>|/>", text[: find_first_error_offset(text)])
    end = max((match.end() for match in end_tags), default=0)
    terminator = re.compile(arrangement.finish).match(text, end)
    return (
        terminator.end()
        if terminator and find_first_error_offset(text[:end]) is None
        else 0
    )


def _find_spans_per_file(batches: Batches) -> Batches:
    rows = (row for batch in batches for row in batch.to_pylist())
    for path, fragments in groupby(rows, itemgetter("path")):
        if spans := _find_event_spans(map(itemgetter("offset", "entry"), fragments)):
            first_offsets, last_offsets = zip(*spans)
            yield pa.record_batch(
                {
                    "file": [path] * len(spans),
                    "first": first_offsets,
                    "last": last_offsets,
                }
            )


def _find_event_spans(
    invalid_fragments: Iterable[tuple[int, bytes]],
) -> list[tuple[int, int]]:
    """Return the offsets of the outermost fragment pairs that open and close the same event.

    Each closing token is matched with the nearest opening token, so anything left open by a
    truncation stays unmatched and is harmless. Only offsets are held in memory.
    """
    open_events, open_sections, spans = [], {}, []
    for offset, text in invalid_fragments:
        for match in _MARKUP_TOKEN_PATTERN.finditer(text):
            token = match[0]
            position = (offset, match.start())
            innermost_section = max(open_sections.values(), default=(-1, 0))
            is_ignored = not open_events or innermost_section > open_events[-1]
            if token in open_sections:
                section_start = open_sections[token]
                open_sections = {
                    delimiter: start
                    for delimiter, start in open_sections.items()
                    if start < section_start
                }
                while open_events and open_events[-1] > section_start:
                    open_events.pop()
            elif token == b"<event":
                # An open unparsed section may have been truncated, unless it began in this fragment.
                if innermost_section[0] != offset:
                    open_events.append(position)
            elif token in _UNPARSED_SECTION_DELIMITERS and not is_ignored:
                open_sections[_UNPARSED_SECTION_DELIMITERS[token]] = position
            elif (
                token.startswith(b"</")
                and not is_ignored
                and (first_offset := open_events.pop()[0]) < offset
            ):
                while spans and spans[-1][1] >= first_offset:
                    spans.pop()
                spans.append((first_offset, offset))
    return spans
