"""Deduplication of repeated runs of lines using winnowing (Schleimer et al., 2003) over line hashes.

A *window* is a minimal run of lines that meets the size threshold for removal. Its fingerprint is
its minimum line hash, so two occurrences of any such run are guaranteed to share a fingerprint.
Only fingerprint positions are joined. Each matched position is a *seed*, which is extended backwards
and forwards along its document's line hashes. Extensions are grouped by hash rather than compared
pairwise, so the cost of a very common line is linear in its number of occurrences. Extensions of
neighbouring fingerprints overlap and together cover the whole repeated run.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from fleetlens.llm.arrays import (
    GOLDEN_RATIO_64,
    Batches,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    from_binary_array,
    slice_batches,
    mix64,
    element_row_indices,
    concat_ranges,
    row_sums,
)
from fleetlens.llm.frames import (
    nest_rows,
    document_key,
    id_and_text_columns,
    join_groups,
    join_sparse_details,
    lookup,
    unnest_rows,
)
from fleetlens.llm.words import joined, split_words
from fleetlens.session import materialize
from fleetlens.sources.tables import repartition_small_scan

# A non-blank line: hash, word count, line number, and end line number including trailing blank lines.
_LINE_DTYPE = np.dtype(
    [("hash", "u8"), ("words", "i4"), ("number", "i4"), ("end", "i4")]
)


class _LineBatch(NamedTuple):
    """The lines of a batch of texts, each line's text index, and the minimum run size thresholds."""

    lines: np.ndarray
    texts: np.ndarray
    min_lines: int
    min_words: int

    def steps(self) -> range:
        """Return the possible line offsets within a window."""
        return range(min(self.min_lines, self.min_words))

    def windows(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return first and last line indices of windows starting at ``starts`` or ending at ``ends``."""
        n_lines = len(self.lines)
        word_offsets = lengths_to_offsets(self.lines["words"])
        last_by_words = (
            np.searchsorted(word_offsets, word_offsets[starts] + self.min_words) - 1
        )
        first_by_words = (
            np.searchsorted(
                word_offsets, word_offsets[ends + 1] - self.min_words, "right"
            )
            - 1
        )
        first = np.concatenate(
            [starts, np.maximum(first_by_words, ends - self.min_lines + 1)]
        )
        last = np.concatenate(
            [np.minimum(last_by_words, starts + self.min_lines - 1), ends]
        )
        window_keys = np.sort((first * n_lines + last)[(first >= 0) & (last < n_lines)])
        first, last = np.divmod(
            window_keys[run_start_mask(window_keys)], max(n_lines, 1)
        )
        in_same_text = self.texts[first] == self.texts[last]
        return first[in_same_text], last[in_same_text]


def remove_repeated_lines(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_lines: int = 3,
    min_words: int = 50,
) -> DataFrame:
    """Remove duplicate runs of lines and list their line numbers in ``removed_lines``.

    A run qualifies if it has at least ``min_lines`` lines or ``min_words`` words, so a long
    paragraph qualifies on its own but a short heading does not. Lines are split on line feeds,
    numbered from 0, and compared by their words. Blank lines are not compared; those following a
    removed line are removed with it. Texts are searched in full, regardless of length.

    The first occurrence in the document with the smallest id is kept. Null ids sort last, and
    different texts with the same id are ordered by hash. Rows with the same id and text are treated
    as one document and get the same result. Every row is returned: a null text stays null, and a
    fully duplicated text becomes empty.
    """
    deduplicated = _deduplicate_lines(
        docs, id_column, text_column, min_lines, min_words
    )
    line_numbers = sort_array(array_distinct(coalesce("removed", array())))
    return unnest_rows(
        deduplicated, {text_column: col("text"), "removed_lines": line_numbers}
    )


def drop_repeated_lines(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    length_column: str = "n_chars",
    min_lines: int = 3,
    min_words: int = 50,
) -> DataFrame:
    """Like :func:`remove_repeated_lines`, but keep the input columns and drop emptied documents.

    A row is dropped if lines were removed from it and no words remain. If ``length_column`` exists,
    it is recomputed for the rows that changed.
    """
    deduplicated = _deduplicate_lines(
        docs, id_column, text_column, min_lines, min_words
    )
    text = col("text")
    is_unchanged = col("removed").isNull()
    updated_columns = {text_column: text}
    if length_column in docs.columns:
        length = F.length(text).cast(docs.schema[length_column].dataType)
        updated_columns[length_column] = when(
            is_unchanged, col("row")[length_column]
        ).otherwise(length)
    return unnest_rows(
        deduplicated.filter(is_unchanged | text.rlike(r"\S")), updated_columns
    )


def find_original_texts(
    docs: DataFrame,
    originals: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id and text of each original that has a shortened version in ``docs``.

    A shortened version has the same id and keeps only some of the original's lines. Rows with a
    null id or text never match. Only line hashes are shuffled.
    """
    doc_id, text = id_and_text_columns(id_column, text_column)
    doc_key = document_key(id_column, text_column).alias("document")
    line_hashes = transform(split(text, "\n"), lambda line: F.hash(line))
    remaining_lines = docs.select(doc_id, line_hashes.alias("left")).dropna().distinct()
    original_lines = (
        originals.select(doc_id, doc_key, line_hashes.alias("lines"))
        .dropna()
        .distinct()
    )
    is_shortened = (size("left") < size("lines")) & (
        size(array_except("left", "lines")) == 0
    )
    shortened_keys = lookup(
        original_lines.join(remaining_lines, "id")
        .filter(is_shortened)
        .select("document")
        .distinct()
    )
    texts = originals.select(doc_key, doc_id, text).join(
        shortened_keys, "document", "left_semi"
    )
    return texts.select("id", "text").toDF(id_column, text_column)


def _deduplicate_lines(
    docs: DataFrame, id_column: str, text_column: str, min_lines: int, min_words: int
) -> DataFrame:
    """Return each nested row with its deduplicated ``text`` and ``removed`` line numbers, if any."""
    if min_lines < 1 or min_words < 1:
        raise ValueError("min_lines and min_words must be at least 1")
    doc_key, (_, text) = document_key(id_column, text_column), id_and_text_columns(
        id_column, text_column
    )
    texts = repartition_small_scan(docs.select(doc_key.alias("document"), text))
    key_ddl = texts.select("document").schema.toDDL()
    thresholds = (min_lines, min_words)
    schema = f"{key_ddl}, lines binary, fingerprint array<long>, position array<int>"
    winnowed = materialize(texts.mapInArrow(partial(_winnow, *thresholds), schema))
    schema = f"{key_ddl}, extension long, first int, last int"
    extensions = materialize(
        _match_fingerprints(winnowed).mapInArrow(
            partial(_extend_seeds, *thresholds), schema
        )
    )

    line_numbers = flatten(collect_set(sequence("first", "last")))
    deletions = (
        _find_duplicate_runs(extensions)
        .groupBy("document")
        .agg(line_numbers.alias("removed"))
    )
    docs_with_deletions = join_sparse_details(
        nest_rows(docs, document=doc_key), deletions, "document"
    )
    original_text = col("row")[text_column].cast("string")
    removed = col("removed")
    deduplicated_text = when(removed.isNull(), original_text).otherwise(
        _remove_lines(original_text, removed)
    )
    return docs_with_deletions.withColumn("text", deduplicated_text)


def _match_fingerprints(winnowed: DataFrame) -> DataFrame:
    """Return the ``lines`` and match positions (``seeds``) of documents with a repeated fingerprint."""
    positions = winnowed.select(
        "document", inline(arrays_zip("fingerprint", "position"))
    )
    repeated_fingerprints = (
        positions.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    matches = join_groups(
        positions, repeated_fingerprints, "fingerprint", how="left_semi"
    )
    seeds = matches.groupBy("document").agg(collect_set("position").alias("seeds"))
    return seeds.join(
        winnowed.groupBy("document").agg(F.first("lines").alias("lines")), "document"
    )


def _find_duplicate_runs(extensions: DataFrame) -> DataFrame:
    """Return ``document``, ``first`` and ``last`` line of each duplicate of an earlier extension."""
    location = struct("document", "first", "last")
    aggregations = F.min(location).alias("origin"), count("*").alias("count")
    groups = extensions.groupBy("extension").agg(*aggregations)
    first_occurrences = groups.filter("count > 1").drop("count")
    duplicates = join_groups(extensions, first_occurrences, "extension").filter(
        location != col("origin")
    )
    # If a run overlaps its own first occurrence, trim it so that the first occurrence stays intact.
    first_removable_line = when(
        col("document") == col("origin.document"), col("origin.last") + 1
    )
    return duplicates.select(
        "document", greatest("first", first_removable_line).alias("first"), "last"
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from the text, in time linear in its length."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split once rather than once per line.
    return transform(array(split(text, "\n")), join_remaining_lines)[0]


def _winnow(
    min_lines: int, min_words: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each text's lines with the position and hash of every window's rightmost minimum."""
    for batch in slice_batches(batches, "text"):
        line_batch = _LineBatch(*_lines(batch["text"]), min_lines, min_words)
        hashes = line_batch.lines["hash"].view(np.int64)
        line_indices = np.arange(len(line_batch.lines))
        first, last = line_batch.windows(line_indices, line_indices)
        min_indices = first
        for step in line_batch.steps():
            candidates = np.minimum(first + step, last)
            min_indices = np.where(
                hashes[candidates] <= hashes[min_indices], candidates, min_indices
            )
        selected = np.flatnonzero(np.bincount(min_indices))
        text_offsets = np.searchsorted(line_batch.texts, np.arange(len(batch) + 1))
        positions = selected - text_offsets[line_batch.texts[selected]]
        fingerprint_offsets = selected.searchsorted(text_offsets)
        yield pa.record_batch(
            {
                "document": batch["document"],
                "lines": to_binary_array(
                    line_batch.lines.view(np.uint8), text_offsets * _LINE_DTYPE.itemsize
                ),
                "fingerprint": to_list_array(hashes[selected], fingerprint_offsets),
                "position": to_list_array(
                    positions.astype(np.int32), fingerprint_offsets
                ),
            }
        )


def _extend_seeds(
    min_lines: int, min_words: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Hash the windows grown forwards from each offset before a seed, and backwards from each after."""
    for batch in slice_batches(batches, "lines"):
        lines, offsets = from_binary_array(batch["lines"], _LINE_DTYPE)
        line_batch, seed_lists = (
            _LineBatch(
                lines, element_row_indices(np.diff(offsets)), min_lines, min_words
            ),
            batch["seeds"],
        )
        seeds = (
            seed_lists.flatten().to_numpy()
            + offsets[element_row_indices(seed_lists.value_lengths().to_numpy())]
        )
        starts, ends = (
            np.add.outer(seeds, direction * np.array(line_batch.steps()))
            for direction in (-1, 1)
        )
        first, last = line_batch.windows(starts[starts >= 0], ends[ends < len(lines)])
        extension_hashes = np.zeros(len(first), np.uint64)
        for step in line_batch.steps():
            next_hashes = (
                mix64(extension_hashes) + lines["hash"][np.minimum(first + step, last)]
            )
            extension_hashes = np.where(
                first + step <= last, next_hashes, extension_hashes
            )
        yield pa.record_batch(
            {
                "document": batch["document"].take(line_batch.texts[first]),
                "extension": extension_hashes.view(np.int64),
                "first": lines["number"][first],
                "last": lines["end"][last],
            }
        )


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, (data, text_offsets) = split_words(texts, fold_case=False), joined(texts)
    line_ends = np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))
    word_offsets = np.append(0, np.searchsorted(words.starts, line_ends))
    words_per_line = np.diff(word_offsets)
    lines_per_text = np.diff(np.searchsorted(line_ends, text_offsets))
    hashes = row_sums(
        mix64(
            words.hashes
            + concat_ranges(0, words_per_line).view(np.uint64) * GOLDEN_RATIO_64
        ),
        word_offsets,
    )
    non_blank = np.flatnonzero(words_per_line)
    text_indices = element_row_indices(lines_per_text)[non_blank]
    line_numbers = concat_ranges(0, lines_per_text)[non_blank]
    next_line_numbers = np.minimum(
        line_numbers + np.diff(non_blank, append=len(words_per_line)),
        lines_per_text[text_indices],
    )
    fields = (
        hashes[non_blank],
        words_per_line[non_blank],
        line_numbers,
        next_line_numbers - 1,
    )
    return np.asarray(np.rec.fromarrays(fields, _LINE_DTYPE)), text_indices
