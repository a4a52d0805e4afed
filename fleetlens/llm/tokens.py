"""Turning documents into pieces of token ids that fit a training sequence."""

import os
from collections.abc import Iterable, Iterator
from itertools import chain, islice
from pathlib import Path
from string import ascii_letters, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from tokenizers import Tokenizer, pre_tokenizers

from fleetlens.llm.arrays import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    split_by_weight,
    from_binary_array,
    slice_batches,
    element_row_indices,
    concat_ranges,
    release_memory,
)
from fleetlens.llm.frames import nest_rows_with_separate_text, unnest_rows
from fleetlens.sources.tables import repartition_small_scan

_PIECE_COLUMNS = {"piece": "int", "start": "long", "length": "long", "ids": "binary"}
# The more text shares a dictionary, the more of its words are repeats.
_SLICES_PER_DICTIONARY = 18
_BYTES_PER_ENCODE_CALL = 1 << 12
# Encoding takes many times the memory of its text, so a dictionary is encoded in lots of this size.
_BATCH_BYTES = 1 << 18

# Kinds of bytes. A pair is the first of two bytes that are never white space.
_SPACE, _PAIR, _VISIBLE, _LETTER, _STOP = range(1, 6)
_SPLIT_PUNCTUATION = ".,"
_CLASS_BY_BYTE = {
    **dict.fromkeys(b" \t\r\n", _SPACE),
    **dict.fromkeys(range(0xC3, 0xE0), _PAIR),
    **dict.fromkeys(range(ord("!"), ord("~") + 1), _VISIBLE),
    **dict.fromkeys(ascii_letters.encode(), _LETTER),
    **dict.fromkeys(_SPLIT_PUNCTUATION.encode(), _STOP),
}
_BYTE_CLASS_TABLE = bytes(_CLASS_BY_BYTE.get(byte, 0) for byte in range(256))
_INNER_CHUNK_PATTERN = r"(?s)\A[ \t\r\n].*[!-~\x{C0}-\x{7FF}]\z"


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str | os.PathLike,
    max_tokens: int,
    *,
    end_id: int,
    text_column: str = "text",
) -> DataFrame:
    """Replace each row's text by its pieces: ``piece``, ``start``, ``length`` and ``ids``.

    A document is the ids of its whole text, none if that is null, and then ``end_id``. Only a
    document of more than ``max_tokens`` is cut, and only its first piece may then be shorter than
    that. ``ids`` holds little-endian unsigned 32-bit numbers. Repeated rows give repeated pieces.
    The tokenizer's file is read here and travels with the tasks.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = nest_rows_with_separate_text(docs, text_column)
    texts = texts.withColumn("text", make_valid_utf8(coalesce("text", lit(""))))

    def tokenize(batches: Batches) -> Iterator[pa.RecordBatch]:
        # A task has one core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for rows, ids, bounds in _encode_slices(
            definition, slice_batches(batches, "text")
        ):
            ended = np.insert(ids, bounds[1:], end_id)
            yield _split_into_pieces(rows, ended, np.diff(bounds) + 1, max_tokens)
        release_memory()

    own = (f"{name} {kind}" for name, kind in _PIECE_COLUMNS.items())
    cut = repartition_small_scan(texts).mapInArrow(
        tokenize, ", ".join([texts.select("row").schema.toDDL(), *own])
    )
    return unnest_rows(cut, {name: col(name) for name in _PIECE_COLUMNS}).drop(
        text_column
    )


def _encode_slices(
    definition: str, slices: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The rows of each slice, with the ids of their texts and the bounds of those."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    widths, rows = _token_byte_lengths(tokenizer), []

    def next_texts() -> Iterator[pa.Array]:
        for part in islice(slices, _SLICES_PER_DICTIONARY):
            # Unless they are copied, the rows keep all the text of their batch in memory.
            rows.append(part["row"].take(np.arange(len(part))))
            yield part["text"]

    while True:
        release_memory()
        if widths is None:
            encoded = (_encode(tokenizer, texts) for texts in next_texts())
        else:
            encoded = _encode_by_word(tokenizer, widths, next_texts())
        for number, (ids, bounds) in enumerate(encoded):
            yield rows[number], ids, bounds
        if len(rows) < _SLICES_PER_DICTIONARY:
            return
        rows.clear()


def _split_into_pieces(
    rows: pa.Array, ids: np.ndarray, totals: np.ndarray, max_tokens: int
) -> pa.RecordBatch:
    counts = -(-totals // max_tokens)
    row = element_row_indices(counts)
    piece = concat_ranges(0, counts)
    end = totals[row] - max_tokens * (counts[row] - 1 - piece)
    start = np.maximum(end - max_tokens, 0)
    columns = (
        piece.astype(np.int32),
        start,
        end - start,
        to_binary_array(ids, lengths_to_offsets(end - start)),
    )
    return pa.record_batch([rows.take(row), *columns], ["row", *_PIECE_COLUMNS])


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    encoded = [
        np.array(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"
        )
        for text in texts.to_pylist()
    ]
    return np.concatenate([np.empty(0, "<u4"), *encoded]), lengths_to_offsets(
        list(map(len, encoded))
    )


def _token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray | None:
    """The bytes of text behind each id, if the tokenizer can be applied one word at a time."""
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder()
    if (
        tokenizer.normalizer is not None
        or not isinstance(splitter, pre_tokenizers.ByteLevel)
        or splitter.add_prefix_space
        or not splitter.use_regex
        or any(
            token.lstrip or token.rstrip or token.single_word
            for token in added.values()
        )
        or any(
            set(token.content) & set(whitespace + _SPLIT_PUNCTUATION)
            for token in added.values()
        )
    ):
        return None
    plain = ((number, len(token)) for token, number in tokenizer.get_vocab().items())
    special = ((number, len(token.content.encode())) for number, token in added.items())
    widths = dict(chain(plain, special))
    return np.bincount(list(widths), list(widths.values())).astype(np.int64)


def _encode_by_word(
    tokenizer: Tokenizer, widths: np.ndarray, parts: Iterable[pa.Array]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each part, the same as :func:`_encode`; but each distinct chunk is encoded only once.

    A part is reduced to the numbers of its chunks as it arrives, and its text is let go.
    """
    coded = []
    # Building a dictionary takes far more memory than keeping it does.
    for chunks, text_bounds in map(_split_into_chunks, parts):
        coded.append((chunks.dictionary_encode(), text_bounds))
        pa.default_memory_pool().release_unused()
    if not coded:
        return
    release_memory()
    shared = pa.concat_arrays(
        [chunks.dictionary for chunks, _ in coded]
    ).dictionary_encode()
    release_memory()
    distinct = shared.dictionary.cast(pa.string())
    lots = (
        distinct[a:b]
        for a, b in split_by_weight(pc.binary_length(distinct).to_numpy(), _BATCH_BYTES)
    )
    found = [_encode_chunks(tokenizer, widths, lot) for lot in lots]
    encoded = pa.chunked_array(found, pa.binary()).combine_chunks()
    first = 0
    for chunks, text_bounds in coded:
        own = encoded.take(shared.indices.slice(first, len(chunks.dictionary)))
        ids, bounds = from_binary_array(own.take(chunks.indices), "<u4")
        yield ids, bounds[text_bounds]
        first += len(chunks.dictionary)


def _split_into_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts where the tokenizer always splits, so that the chunks can be encoded in any order.

    It does so before white space after a visible character, and before a stop after a letter.
    """
    data, text_bounds = from_binary_array(texts, np.uint8)
    kinds = np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
    is_cut = np.zeros(len(data) + 1, bool)
    is_cut[1:-1] = kinds[:-1] >= _VISIBLE
    is_cut[2:-1] |= kinds[:-2] == _PAIR
    is_cut[1:-1] &= kinds[1:] == _SPACE
    is_cut[1:-1] |= (kinds[:-1] == _LETTER) & (kinds[1:] == _STOP)
    is_cut[text_bounds] = True
    places = np.flatnonzero(is_cut)
    return to_binary_array(data, places), np.searchsorted(places, text_bounds)


def _encode_chunks(
    tokenizer: Tokenizer, widths: np.ndarray, chunks: pa.Array
) -> pa.Array:
    """Chunks from white space to a visible character stay apart when many are encoded together."""
    is_inner = pc.match_substring_regex(chunks, _INNER_CHUNK_PATTERN).to_numpy(
        zero_copy_only=False
    )
    inner, inner_bounds = from_binary_array(chunks.filter(is_inner), np.uint8)
    call_starts = [
        start
        for start, _ in split_by_weight(np.diff(inner_bounds), _BYTES_PER_ENCODE_CALL)
    ]
    calls = to_binary_array(inner, inner_bounds[[*call_starts, -1]]).cast(pa.string())
    inner_ids, _ = _encode(tokenizer, calls)
    inner_id_bounds = np.searchsorted(
        lengths_to_offsets(widths[inner_ids]), inner_bounds
    )
    outer_ids, outer_id_bounds = _encode(tokenizer, chunks.filter(~is_inner))
    all_bounds = np.append(inner_id_bounds[:-1], outer_id_bounds + len(inner_ids))
    encoded = to_binary_array(np.concatenate([inner_ids, outer_ids]), all_bounds)
    return encoded.take(np.argsort(np.argsort(~is_inner, kind="stable")))
