"""Group the spelling variants in a corpus by canonical form.

Words at edit distance 1 are found with an inverted index of variable-length grams. Each posting
list holds the words of one length that have a given gram at a given position. If one edit can
affect ``a`` grams of a word, every neighbor still has one of its ``a + 1`` rarest grams, so only
those posting lists are joined (prefix filtering). A pair is a candidate if each word lacks at most
``a`` of the other's grams and at most one of its letters; candidates are then verified character by
character. Long posting lists are joined in blocks.
"""

import zlib
from collections.abc import Iterator
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    inline,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetlens.llm.arrays import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    slice_batches,
    element_row_indices,
    concat_ranges,
    row_sums,
)
from fleetlens.llm.frames import id_and_text_columns, block_join, named, stored
from fleetlens.llm.grams import GramDictionary, build_gram_dictionary
from fleetlens.llm.words import joined
from fleetlens.operators.graphs import find_chain_heads
from fleetlens.session import materialize
from fleetlens.sources.tables import repartition_small_scan

# ASCII letters plus the Latin-1 range that contains the accented letters.
LATIN_LETTERS = ascii_letters + "".join(map(chr, range(0xC0, 0x100)))
MIN_WORD_LENGTH = 6

_POSTING_COLUMNS = ("word", "n", "affected", "grams", "letters")
_INDEX_ENTRY_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        "n": pa.int64(),
        "length": pa.int32(),
        "affected": pa.int32(),
        "grams": pa.int64(),
        "letters": pa.int64(),
        "rarest": pa.list_(pa.struct({"gram": pa.int64(), "start": pa.int32()})),
    }
)


def extract_word_occurrences(
    docs: DataFrame,
    letters: str = LATIN_LETTERS,
    *,
    min_length: int = 1,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the document id and ``word`` for each maximal run of at least ``min_length`` letters.

    Texts are not truncated, and only ASCII letters are lowercased. ``letters`` may contain any code
    point below U+0800. Null or empty texts produce no rows, and duplicate input rows produce
    duplicate output. Other columns are ignored.
    """
    letter_start_table = np.zeros((256, 256), bool)
    for letter in letters:
        letter_start_table[tuple(letter.encode().lower())] = True

    def extract_words(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            text, offsets = joined(batch["text"])
            data = np.frombuffer(text.lower(), np.uint8)
            is_letter = np.append(letter_start_table[data[:-1], data[1:]], False)
            is_letter[1:] |= is_letter[:-1] & (data[:-1] >= 0x80)
            starts, ends = (
                np.flatnonzero(np.diff(is_letter, prepend=False)).reshape(-1, 2).T
            )
            words = to_binary_array(
                data[is_letter], lengths_to_offsets(ends - starts)
            ).cast(pa.string())
            ids = batch["id"].take(
                element_row_indices(np.diff(np.searchsorted(starts, offsets)))
            )
            occurrences = pa.record_batch([ids, words], ["id", "word"])
            yield occurrences.filter(
                pc.greater_equal(pc.utf8_length(words), min_length)
            )

    texts = repartition_small_scan(
        docs.select(*id_and_text_columns(id_column, text_column))
    )
    return texts.mapInArrow(extract_words, "id long, word string").toDF(
        id_column, "word"
    )


def find_spelling_variants(
    occurrences: DataFrame,
    *,
    word_column: str = "word",
    min_length: int = MIN_WORD_LENGTH,
    min_count: int = 5,
    dominance: float = 5,
    frequent_above: int = 200,
    max_grams: int = 200_000,
) -> DataFrame:
    """Return ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each distinct word.

    Only words with at least ``min_length`` code points and ``min_count`` occurrences (``n``) are
    included. Two words are neighbors if they differ by one inserted, deleted or substituted code
    point. A word's canonical ``form`` is its most frequent neighbor (the lexicographically smallest
    on a tie), provided that neighbor is at least ``dominance`` times as frequent as the word.
    ``root`` is the end of the chain of canonical forms; a word without a form is its own root.

    Every input row counts as an occurrence, including duplicates. Null and empty words are dropped,
    words are compared in full regardless of length, and other columns are ignored.
    ``frequent_above`` and ``max_grams`` tune the gram dictionary and do not affect the result.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be more common than its variants; dominance must exceed 1."
        )
    words = materialize(
        occurrences.select(named(word_column).cast("string").alias("word"))
        .where(F.length("word") >= max(min_length, 1))
        .groupBy("word")
        .agg(count("*").alias("n"))
        .where(col("n") >= min_count)
    )
    pairs = find_one_edit_pairs(
        words, build_gram_dictionary(words, frequent_above, max_grams)
    )
    with_forms = stored(_with_canonical_forms(words, pairs, dominance))
    variants = with_forms.where(col("form").isNotNull()).select("word", "form")
    roots = find_chain_heads(variants, [], "word", "form").select("word", "head")
    return with_forms.join(roots, "word", "left").select(
        "word", "form", coalesce("head", "word").alias("root"), "n", "n_near", "form_n"
    )


def find_one_edit_pairs(words: DataFrame, dictionary: GramDictionary) -> DataFrame:
    """Return all word pairs at edit distance 1: ``one_word``, ``one_n``, ``other_word``, ``other_n``.

    A word has at most two neighbors per position and letter of the alphabet.
    """
    postings = materialize(
        _build_index_entries(repartition_small_scan(words), dictionary)
    ).select("*", inline("rarest"))
    length_diff = F.length("word") - col("length")
    start = col("start")

    def select_join_side(df: DataFrame, side: str) -> DataFrame:
        fields = (col(name).alias(f"{side}_{name}") for name in _POSTING_COLUMNS)
        return df.select(xxhash64("length", "gram", "start").alias("list"), *fields)

    def count_missing_bits(side: str, other_side: str, mask: str) -> Column:
        return bit_count(
            col(f"{side}_{mask}").bitwiseAND(bitwise_not(f"{other_side}_{mask}"))
        )

    is_one_edit = arrow_udf(_is_one_substitution_or_deletion, "boolean")
    # Grams after the deleted letter shift left by one, so probe both positions for the longer word.
    probes = postings.withColumn("start", explode(sequence(start - length_diff, start)))
    indexed = postings.where(length_diff == 0)
    pairs = block_join(
        select_join_side(probes, "one"), select_join_side(indexed, "other"), "list"
    )
    for sides in (("one", "other"), ("other", "one")):
        pairs = pairs.where(
            count_missing_bits(*sides, "grams") <= col(f"{sides[0]}_affected")
        )
        pairs = pairs.where(count_missing_bits(*sides, "letters") <= 1)
    left = col("one_word")
    right = col("other_word")
    candidates = pairs.where((left < right) | (F.length(left) > F.length(right)))
    return (
        candidates.select(left, "one_n", right, "other_n")
        .where(is_one_edit(left, right))
        .distinct()
    )


def _is_one_substitution_or_deletion(words: pa.Array, others: pa.Array) -> pa.Array:
    """Check whether substituting or deleting one code point turns each word into its counterpart.

    This holds if the right-aligned words match after their first mismatch.
    """
    (word_chars, word_offsets), (other_chars, other_offsets) = _code_points(
        words
    ), _code_points(others)
    lengths = np.diff(other_offsets)
    prefix_mismatch = (
        word_chars.take(concat_ranges(word_offsets[:-1], lengths), mode="clip")
        != other_chars
    )
    suffix_mismatch = (
        word_chars.take(concat_ranges(word_offsets[1:] - lengths, lengths), mode="clip")
        != other_chars
    )
    mismatch_cumsum = lengths_to_offsets(prefix_mismatch)
    is_after_edit = mismatch_cumsum[:-1] > np.repeat(
        mismatch_cumsum[other_offsets[:-1]], lengths
    )
    length_diff = np.diff(word_offsets) - lengths
    is_after_edit |= prefix_mismatch & np.repeat(length_diff == 1, lengths)
    return pa.array(
        ~row_sums(suffix_mismatch & is_after_edit, other_offsets)
        & (length_diff >= 0)
        & (length_diff <= 1)
    )


def _code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    text = from_binary_array(words, np.uint8)[0].tobytes().decode()
    lengths = pc.utf8_length(words).to_numpy()
    return np.frombuffer(text.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        lengths
    )


def _build_index_entries(words: DataFrame, dictionary: GramDictionary) -> DataFrame:
    """Build two index entries per word, to match words of equal ``length`` and one letter shorter.

    Each entry holds the word's rarest grams, plus bitmasks of its ``grams`` and ``letters``.
    """
    broadcast_grams = words.sparkSession.sparkContext.broadcast(dictionary.frequent)

    def generate_entries(
        gram_dictionary: GramDictionary, word: str, n: int
    ) -> Iterator[tuple]:
        letter_mask = sum({1 << ord(letter) % 63 for letter in word})
        for length in range(max(len(word) - 1, 1), len(word) + 1):
            grams, max_affected = gram_dictionary.decompose(word, length)
            hashed_grams = [(zlib.crc32(gram.encode()), start) for gram, start in grams]
            gram_mask = sum({1 << gram_hash % 63 for gram_hash, _ in hashed_grams})
            yield word, n, length, max_affected, gram_mask, letter_mask, hashed_grams[
                : max_affected + 1
            ]

    def index_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        gram_dictionary = GramDictionary(broadcast_grams.value)
        for batch in slice_batches(batches, "word", 1 << 16):
            word_counts = zip(batch["word"].to_pylist(), batch["n"].to_pylist())
            entries = [
                entry
                for word, n in word_counts
                for entry in generate_entries(gram_dictionary, word, n)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(entries, pa.struct(_INDEX_ENTRY_SCHEMA))
            )

    return words.mapInArrow(index_partition, from_arrow_schema(_INDEX_ENTRY_SCHEMA))


def _with_canonical_forms(
    words: DataFrame, pairs: DataFrame, dominance: float
) -> DataFrame:
    def build_edge(side: str, neighbor_side: str) -> Column:
        neighbor = struct(
            (-col(f"{neighbor_side}_n")).alias("rarity"),
            col(f"{neighbor_side}_word").alias("word"),
        )
        word_fields = (col(f"{side}_{name}").alias(name) for name in ("word", "n"))
        return struct(*word_fields, neighbor.alias("rival"))

    edges = pairs.select(
        inline(array(build_edge("one", "other"), build_edge("other", "one")))
    )
    best_count = -col("best.rarity")
    is_dominant = best_count >= dominance * col("n")
    return (
        edges.unionByName(words, allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(count("rival").alias("n_near"), F.min("rival").alias("best"))
        .withColumn("form", when(is_dominant, col("best.word")))
        .withColumn("form_n", when(is_dominant, best_count))
        .drop("best")
    )
