"""A positional inverted index over a corpus, with phrase and proximity search.

The index is partitioned by document, as in search engines: each row of its Parquet table is a
*segment* holding the posting lists for a few megabytes of text. Building it requires no shuffle,
and even the most frequent word's posting list is bounded by the segment size. Words are runs of
ASCII letters, digits and any non-ASCII characters, with A to Z lower-cased.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import product
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    inline,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from fleetlens.llm.arrays import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    run_start_mask,
    split_by_weight,
    slice_batches,
    element_row_indices,
    concat_ranges,
    release_memory,
)
from fleetlens.llm.frames import as_text, document_key, id_and_text_columns, named
from fleetlens.llm.words import NON_ALPHANUMERIC_ASCII, split_words
from fleetlens.session import materialize, resolve_output_folder
from fleetlens.sources.tables import repartition_small_scan

SEGMENT_BYTES = 4 << 20
# Queries are broadcast in blocks of about this size, with one index scan per block. Each task
# processes a block in smaller chunks to keep its working arrays small.
QUERY_BLOCK_BYTES = 32 << 20
QUERY_LOT_BYTES = 2 << 20
# A task checks about this many candidate positions at a time, however frequent the rarest words are.
CANDIDATES_AT_ONCE = 1 << 20

_POSTING_DTYPES = {"terms": np.uint64, "frequencies": np.uint32, "positions": np.uint32}
# By default, Parquet checks the row group size only every hundred rows.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


class _QueryWindows(NamedTuple):
    """Query phrases stored as ranges of ``terms``, which are indices into ``vocabulary``."""

    vocabulary: np.ndarray
    terms: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray


@dataclass(frozen=True)
class PositionalIndex:
    segments: DataFrame

    def documents(self) -> DataFrame:
        """Return the ``document`` key, including its ``id``, and ``n_words`` for every indexed row."""
        return self.segments.select(inline(arrays_zip("document", "n_words")))

    def search(
        self,
        items: DataFrame,
        *,
        window: int | None = None,
        slop: int = 0,
        id_column: str = "item_id",
        text_column: str = "text",
    ) -> DataFrame:
        """Return matches as ``document``, ``item_id`` and the word span [``start``, ``end``).

        Each sliding window of ``window`` words in an item is searched for. If the item is shorter
        or ``window`` is not set, the whole item is one phrase. With ``slop``, each word may be up
        to that many positions from its expected offset from the first word, but must follow the
        previous word. Overlapping or adjacent matches of the same item are merged. Null items and
        items without words match nothing. Duplicate rows count as one item; different texts with
        the same id, including a null id, are separate items.
        """
        items = items.select(
            named(id_column).alias("item_id"), as_text(text_column)
        ).distinct()
        total_bytes = items.agg(
            F.sum(coalesce(octet_length("text"), lit(0)) + 16)
        ).first()[0]
        n_blocks = math.ceil((total_bytes or 1) / QUERY_BLOCK_BYTES)
        key_dfs = self.documents().select("document"), items.select("item_id")
        schema = ", ".join(
            [*(df.schema.toDDL() for df in key_dfs), "start long, end long"]
        )
        results = []
        for block in range(n_blocks):
            queries = items.where(
                pmod(xxhash64("item_id", "text"), n_blocks) == block
            ).toArrow()
            broadcast_queries = items.sparkSession.sparkContext.broadcast(
                queries.combine_chunks()
            )
            search = partial(_search_segments, broadcast_queries, window, slop)
            results.append(materialize(self.segments.mapInArrow(search, schema)))
            broadcast_queries.unpersist()
        return reduce(DataFrame.union, results)


def build_index(
    docs: DataFrame,
    output: str | None = None,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> PositionalIndex:
    """Index every word of every row and write the postings to ``output``, which must not exist.

    Texts are never truncated, and a null or empty text has no words. Every row is a document,
    whether its id is unique, duplicated or null. Other columns are ignored.
    """
    key, (_, text) = document_key(id_column, text_column), id_and_text_columns(
        id_column, text_column
    )
    texts = repartition_small_scan(docs.select(key.alias("document"), text))
    key_type = texts.schema["document"].dataType.simpleString()
    postings_ddl = ", ".join(f"{name} binary" for name in _POSTING_DTYPES)
    folder = resolve_output_folder(docs.sparkSession, output)
    segments = texts.mapInArrow(
        _build_segments,
        f"document array<{key_type}>, n_words array<long>, {postings_ddl}",
    )
    segments.write.options(**_LARGE_ROW_PARQUET_OPTIONS).parquet(folder)
    return open_index(docs.sparkSession, folder)


def open_index(spark: SparkSession, folder: str) -> PositionalIndex:
    return PositionalIndex(spark.read.parquet(folder))


def _build_segments(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", SEGMENT_BYTES):
        term_ids, terms, n_words = _rank_words(batch)
        postings = np.sort(term_ids << 32 | np.arange(len(term_ids)))
        doc_columns = {"document": batch["document"], "n_words": pa.array(n_words)}
        segment = {
            k: pa.ListArray.from_arrays([0, len(batch)], v)
            for k, v in doc_columns.items()
        }
        for (name, dtype), values in zip(
            _POSTING_DTYPES.items(), (terms, np.bincount(term_ids), postings)
        ):
            segment[name] = to_binary_array(values.astype(dtype), [0, len(values)])
        yield pa.record_batch(segment)
        del term_ids, postings, values, segment
    release_memory()


def _rank_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's term id, the sorted terms those ids index, and each text's word count."""
    hashes, counts = [], []
    # Tokenizing uses many times the text's size in memory, so process the segment in chunks.
    for chunk in slice_batches([batch], "text"):
        words = split_words(chunk["text"], NON_ALPHANUMERIC_ASCII)
        hashes.append(words.hashes)
        counts.append(np.diff(words.bounds))
    return *pd.factorize(np.concatenate(hashes), sort=True), np.concatenate(counts)


def _search_segments(
    items: Broadcast, window: int | None, slop: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    chunks = slice_batches(items.value.to_batches(), "text", QUERY_LOT_BYTES)
    queries = [
        (chunk["item_id"], _build_query_windows(chunk["text"], window))
        for chunk in chunks
    ]
    for batch in batches:
        for row, (item_ids, windows) in product(range(len(batch)), queries):
            posting_arrays = (
                np.frombuffer(batch[k][row].as_buffer(), dtype)
                for k, dtype in _POSTING_DTYPES.items()
            )
            doc_offsets = lengths_to_offsets(batch["n_words"][row].values.to_numpy())
            spans = np.empty((3, 0), np.int64)
            for matches in _find_matches(windows, *posting_arrays, doc_offsets, slop):
                spans = _merged(*np.hstack([spans, matches]), doc_offsets)
            item, start, end = spans
            doc_idx = np.searchsorted(doc_offsets, start, "right") - 1
            yield pa.record_batch(
                {
                    "document": batch["document"][row].values.take(doc_idx),
                    "item_id": item_ids.take(item),
                    "start": start - doc_offsets[doc_idx],
                    "end": end - doc_offsets[doc_idx],
                }
            )


def _build_query_windows(texts: pa.Array, window: int | None) -> _QueryWindows:
    words = split_words(texts, NON_ALPHANUMERIC_ASCII)
    n_words = np.diff(words.bounds)
    lengths = n_words if window is None else np.minimum(n_words, window)
    n_windows = np.where(n_words > 0, n_words - lengths + 1, 0)
    item_idx = element_row_indices(n_windows)
    window_starts = concat_ranges(words.bounds[:-1], n_windows)
    return _QueryWindows(
        *np.unique(words.hashes, return_inverse=True),
        window_starts,
        lengths[item_idx],
        item_idx,
    )


def _find_matches(
    windows: _QueryWindows,
    terms: np.ndarray,
    frequencies: np.ndarray,
    positions: np.ndarray,
    doc_offsets: np.ndarray,
    slop: int,
) -> Iterator[np.ndarray]:
    """Yield stacked item, start and end arrays for a segment's matches, in chunks of bounded size."""
    term_ids = np.searchsorted(terms, windows.vocabulary)
    is_missing = np.searchsorted(terms, windows.vocabulary, "right") == term_ids
    term_ids, missing_cumsum = term_ids[windows.terms], lengths_to_offsets(
        is_missing[windows.terms]
    )
    has_all_terms = (
        missing_cumsum[windows.firsts + windows.lengths]
        == missing_cumsum[windows.firsts]
    )
    window_starts, lengths, items = (values[has_all_terms] for values in windows[2:])
    if not len(window_starts):
        return
    # One sorted array of (term, position) keys lets a single binary search probe all posting lists.
    postings = np.append(
        element_row_indices(frequencies) << 32 | positions, np.iinfo(np.int64).max
    )

    def next_position(word: np.ndarray, min_position: np.ndarray) -> np.ndarray:
        """Return each word's next position, or a value far past the segment end if there is none."""
        term_key = term_ids[word] << 32
        return (
            postings[np.searchsorted(postings, term_key + np.maximum(min_position, 0))]
            - term_key
        )

    words = concat_ranges(window_starts, lengths)
    offsets = lengths_to_offsets(lengths)[:-1]
    by_rarity = words[
        np.lexsort([frequencies[term_ids[words]], element_row_indices(lengths)])
    ]
    rarest = by_rarity[offsets]
    shifts = np.arange(-slop, slop + 1)
    list_sizes = frequencies[term_ids[rarest]].astype(np.int64)
    list_starts = lengths_to_offsets(frequencies)
    for low, high in split_by_weight(list_sizes * len(shifts), CANDIDATES_AT_ONCE):
        window_idx = low + element_row_indices(list_sizes[low:high])
        anchors = positions[
            concat_ranges(list_starts[term_ids[rarest[low:high]]], list_sizes[low:high])
        ]
        start = (
            (anchors - (rarest - window_starts)[window_idx])[:, None] + shifts
        ).ravel()
        window_idx = np.repeat(window_idx, len(shifts))[start >= 0]
        start = start[start >= 0]
        max_length = lengths[low:high].max()
        for i in range(1, max_length):
            word = by_rarity[
                offsets[window_idx] + np.minimum(i, lengths[window_idx] - 1)
            ]
            expected = start + word - window_starts[window_idx]
            within_slop = next_position(word, expected - slop) <= expected + slop
            window_idx = window_idx[within_slop]
            start = start[within_slop]
        last = start + lengths[window_idx] - 1
        if slop:
            # Every word is within slop of its expected position; now check the word order.
            last = start - 1
            in_order = next_position(window_starts[window_idx], start) == start
            for i in range(max_length):
                is_active = in_order & (i < lengths[window_idx])
                word = window_starts[window_idx] + np.minimum(
                    i, lengths[window_idx] - 1
                )
                position = next_position(word, np.maximum(last + 1, start + i - slop))
                in_order &= ~is_active | (position <= start + i + slop)
                last = np.where(is_active & in_order, position, last)
            window_idx = window_idx[in_order]
            start = start[in_order]
            last = last[in_order]
        in_same_doc = last < doc_offsets[np.searchsorted(doc_offsets, start, "right")]
        yield np.stack([items[window_idx], start, last + 1])[:, in_same_doc]


def _merged(
    item: np.ndarray, start: np.ndarray, end: np.ndarray, doc_offsets: np.ndarray
) -> np.ndarray:
    """Merge overlapping or adjacent spans of the same item within a document."""
    order = np.lexsort([start, item])
    item = item[order]
    start = start[order]
    end = end[order]
    running_max_end = np.maximum.accumulate(item << 32 | end) - (item << 32)
    is_first = run_start_mask(item) | run_start_mask(
        np.searchsorted(doc_offsets, start, "right")
    )
    is_first[1:] |= start[1:] > running_max_end[:-1]
    return np.stack(
        [item[is_first], start[is_first], running_max_end[np.roll(is_first, -1)]]
    )
