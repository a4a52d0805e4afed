"""Vectorized word splitting and hashing for batches of text.

Words are represented by 64-bit hashes. Expect about three collisions in ten billion distinct words.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlens.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    from_binary_array,
    mix64,
    concat_ranges,
    row_sums,
)

# Sets of word separator bytes. Each includes the newline, which is appended to every text.
WHITE_SPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC_ASCII = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The hashed words of a batch in order, with their byte offsets in the :func:`joined` texts."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray


def joined(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate the texts as newline-terminated UTF-8 and return the bytes and text offsets."""
    empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    filled = texts.cast(pa.large_binary()).fill_null(empty)
    data, offsets = from_binary_array(
        pc.binary_join_element_wise(filled, empty, newline), np.uint8
    )
    return data.tobytes(), offsets


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = True
) -> Words:
    """Split texts on separator bytes and hash each word. ``fold_case`` lowercases ASCII only."""
    data, text_offsets = joined(texts)
    if fold_case:
        data = data.lower()
    word_mask = data.translate(bytes(code not in separators for code in range(256)))
    boundaries = np.flatnonzero(np.diff(np.frombuffer(word_mask, bool), prepend=False))
    starts, ends = boundaries[::2], boundaries[1::2]
    return Words(
        _hash_words(data, starts, ends - starts),
        np.searchsorted(starts, text_offsets),
        starts,
    )


def sliding_uint64_view(data: bytes) -> np.ndarray:
    """Return the eight bytes at each offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def _hash_words(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    windows = sliding_uint64_view(data)
    hashes = mix64(
        windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_indices] - 1) // 8
    word_index = np.repeat(long_indices, extra_chunk_counts)
    byte_offset = 8 * concat_ranges(1, extra_chunk_counts)
    chunks = (
        windows[starts[word_index] + byte_offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_index] - byte_offset, 8)]
    )
    hashes[long_indices] += row_sums(
        mix64(chunks + byte_offset.view(np.uint64) * GOLDEN_RATIO_64),
        lengths_to_offsets(extra_chunk_counts),
    )
    return mix64(hashes)
