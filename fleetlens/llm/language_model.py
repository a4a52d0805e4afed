"""Text scoring with a hidden Markov language model trained by Baum-Welch.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and one end-of-text token appended. The
hidden states emit the most frequent words, the end-of-text token, and one shared symbol for all
other words. That symbol's probability is split among those words by their add-one smoothed counts,
with one extra count reserved for unseen words. The model is therefore a proper distribution over
the same outcomes as the add-one unigram baseline.

The full word counts stay in a distributed table. Tasks receive only a bounded list of top words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    length,
    log10,
    monotonically_increasing_id,
)

from fleetlens.llm.arrays import (
    Batches,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    run_start_mask,
    from_binary_array,
    slice_batches,
    row_sums,
)
from fleetlens.llm.frames import (
    bounded_sample,
    salted_join,
    nest_rows_with_separate_text,
    unnest_rows,
)
from fleetlens.llm.hmm import (
    Hmm,
    expected_counts,
    log10_likelihoods,
    reestimate_hmm,
    split_into_spans,
    unstack_hmm,
)
from fleetlens.llm.words import split_words
from fleetlens.session import materialize
from fleetlens.sources.tables import repartition_small_scan

# Size limit of the in-memory word count lookup sent to tasks, raised if more words need their own
# emissions. Counts of unlisted words are fetched with a join.
MAX_LISTED_WORDS = 1 << 19

END, OTHER_WORD, FIRST_WORD = range(3)
_MAX_BUFFERED_WORDS = 1 << 22
_COUNTS_PER_ROW = 1 << 10
_WARM_UP_PASSES, _WARM_UP_SPAN = 20, 512


class Vocabulary(NamedTuple):
    """Training token statistics: the full count table, top words by descending count, and totals."""

    table: DataFrame
    words: np.ndarray
    counts: np.ndarray
    ends: int
    tokens: int
    distinct: int


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    hmm: Hmm

    def score(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Score each full text and replace the text column with the results; null counts as empty.

        ``score`` is the exact log10 probability under the HMM and ``base_score`` under the add-one
        unigram baseline. ``n_tokens`` is the token count and ``n_known`` the number of tokens seen
        in training. Every row, including duplicates, is scored independently and keeps its other
        columns.
        """
        vocabulary, hmm = self.vocabulary, self.hmm
        n_emitted_words = len(hmm.emissions) - FIRST_WORD
        texts = nest_rows_with_separate_text(docs, text_column)
        encoded = _encode_texts(
            repartition_small_scan(texts),
            vocabulary,
            n_emitted_words,
            texts.select("row").schema.toDDL(),
        )

        def score_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "symbols", 4 << 20):
                symbols, offsets = from_binary_array(
                    batch["symbols"], _symbol_dtype(len(hmm.emissions))
                )
                new_columns = {
                    "n_tokens": np.diff(offsets),
                    "n_other": row_sums(symbols == OTHER_WORD, offsets, np.int64),
                    "likelihood": log10_likelihoods(hmm, symbols, offsets),
                }
                passthrough = {
                    name: batch[name]
                    for name in batch.schema.names
                    if name != "symbols"
                }
                yield pa.record_batch(passthrough | new_columns)

        score_ddl = "n_tokens long, n_other long, likelihood double"
        scored = encoded.mapInArrow(
            score_batches, f"{encoded.drop('symbols').schema.toDDL()}, {score_ddl}"
        )
        scored = materialize(scored.withColumn("number", monotonically_increasing_id()))
        unlisted_words = scored.select("number", explode("unlisted").alias("word"))
        unlisted_stats = (
            salted_join(unlisted_words, vocabulary.table, "word")
            .groupBy("number")
            .agg(
                count("*").alias("n_found"),
                F.sum(log10(col("count") + 1)).alias("log_found"),
            )
        )
        joined = (
            scored.drop("unlisted")
            .join(unlisted_stats, "number", "left")
            .fillna(0, unlisted_stats.columns[1:])
        )

        smoothed_total = vocabulary.tokens + vocabulary.distinct + 1
        emitted_total = int(vocabulary.counts[:n_emitted_words].sum()) + n_emitted_words
        other_total = (
            smoothed_total - emitted_total - vocabulary.ends - bool(vocabulary.ends)
        )
        other_log_prob = col("log_other") - col("n_other") * np.log10(other_total)
        unigram_log_prob = col("log_listed") - col("n_tokens") * np.log10(
            smoothed_total
        )
        output_columns = {
            "n_tokens": col("n_tokens"),
            "n_known": col("n_listed") + col("n_found"),
            "base_score": unigram_log_prob + col("log_found"),
            "score": col("likelihood") + other_log_prob + col("log_found"),
        }
        return unnest_rows(joined, output_columns).drop(text_column)


def train_language_model(
    docs: DataFrame,
    text_column: str = "text",
    *,
    states: int = 16,
    max_words: int | None = 30_000,
    iterations: int = 3,
    warm_up_tokens: int = 200_000,
    seed: int = 0,
) -> LanguageModel:
    """Build the vocabulary and run ``iterations`` Baum-Welch passes over the full corpus.

    Texts are never truncated. Of the words seen more than once, the ``max_words`` most frequent
    (all if None) get their own emissions, each costing 500 bytes per task. The remaining words
    share one emission and are weighted by their exact counts. Only the initialization uses a
    sample, of at most ``warm_up_tokens`` tokens. A null text counts as one end-of-text token,
    duplicate rows are all counted, and an empty input yields a model with an empty vocabulary.
    """
    if max_words is not None and max_words < 0:
        raise ValueError("max_words must not be negative")
    texts = repartition_small_scan(
        nest_rows_with_separate_text(docs, text_column).drop("row")
    )
    max_listed = np.inf if max_words is None else max(max_words, MAX_LISTED_WORDS)
    vocabulary = _build_vocabulary(texts, max_listed)
    n_emitted_words = int(np.count_nonzero(vocabulary.counts[:max_words] > 1))
    sequences = materialize(
        _encode_texts(texts, vocabulary, n_emitted_words).select("symbols")
    )

    emitted_counts = vocabulary.counts[:n_emitted_words]
    smoothed_counts = (
        np.array(
            [
                vocabulary.ends,
                vocabulary.tokens - vocabulary.ends - emitted_counts.sum(),
                *emitted_counts,
            ]
        )
        + 1.0
    )
    prior = smoothed_counts / smoothed_counts.sum() * len(smoothed_counts) / states
    hmm = _initialize_hmm(sequences, prior, states, warm_up_tokens, seed)
    for _ in range(iterations):
        hmm = reestimate_hmm(_corpus_expected_counts(sequences, hmm), prior)
    return LanguageModel(vocabulary, hmm)


def _build_vocabulary(texts: DataFrame, max_listed: float) -> Vocabulary:
    partial_counts = texts.mapInArrow(
        _count_words_in_partition, "word long, count long"
    )
    word_counts = materialize(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    # Safe to collect: N tokens produce fewer than sqrt(2N) distinct count values.
    histogram = word_counts.groupBy("count").agg(count("*").alias("words")).toArrow()
    counts, words_per_count = (
        c.to_numpy() for c in histogram.sort_by([("count", "descending")])
    )
    count_cutoff = int(counts[np.cumsum(words_per_count) > max_listed].max(initial=0))
    top_words = word_counts.where(col("count") > count_cutoff).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    n_texts = texts.count()
    totals = int(counts @ words_per_count) + n_texts, int(words_per_count.sum()) + bool(
        n_texts
    )
    return Vocabulary(
        word_counts,
        top_words["word"].to_numpy(),
        top_words["count"].to_numpy(),
        n_texts,
        *totals,
    )


def _count_words_in_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
    def count_words(chunks: list[np.ndarray]) -> pa.RecordBatch:
        words = np.concatenate(chunks).view(np.int64)
        words.sort()
        starts = np.flatnonzero(run_start_mask(words))
        return pa.record_batch(
            {"word": words[starts], "count": np.diff(starts, append=len(words))}
        )

    buffer = []
    for batch in slice_batches(batches, "text"):
        buffer.append(split_words(batch["text"]).hashes)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_WORDS:
            yield count_words(buffer)
            buffer = []
    if buffer:
        yield count_words(buffer)


def _encode_texts(
    texts: DataFrame,
    vocabulary: Vocabulary,
    n_emitted_words: int,
    *passthrough_ddl: str,
) -> DataFrame:
    """Encode each text as ``symbols``, with totals for listed tokens and hashes of unlisted words."""
    listed_words = vocabulary.words
    n_end_tokens = vocabulary.ends
    symbol_dtype = _symbol_dtype(FIRST_WORD + n_emitted_words)
    # Unlisted words get rank -1, which indexes the trailing zero.
    log_counts = np.append(np.log10(vocabulary.counts + 1), 0)

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        word_index = pd.Index(listed_words)
        for batch in slice_batches(batches, "text"):
            hashes, offsets, _ = split_words(batch["text"])
            ranks = word_index.get_indexer(hashes.view(np.int64))
            lengths = np.diff(offsets)
            is_other = (ranks < 0) | (ranks >= n_emitted_words)
            word_log_counts = log_counts[ranks]
            word_symbols = np.where(is_other, OTHER_WORD, ranks + FIRST_WORD).astype(
                symbol_dtype
            )
            n_unlisted = row_sums(ranks < 0, offsets, np.int64)
            new_columns = {
                "symbols": to_binary_array(
                    np.insert(word_symbols, offsets[1:], END),
                    lengths_to_offsets(lengths + 1),
                ),
                "n_listed": lengths - n_unlisted + bool(n_end_tokens),
                "log_listed": row_sums(word_log_counts, offsets)
                + np.log10(n_end_tokens + 1),
                "log_other": row_sums(word_log_counts * is_other, offsets),
                "unlisted": to_list_array(
                    hashes[ranks < 0].view(np.int64), lengths_to_offsets(n_unlisted)
                ),
            }
            passthrough = {
                name: batch[name] for name in batch.schema.names if name != "text"
            }
            yield pa.record_batch(passthrough | new_columns)

    encoded_ddl = "symbols binary, n_listed long, log_listed double, log_other double, unlisted array<long>"
    return texts.mapInArrow(encode_batches, ", ".join([*passthrough_ddl, encoded_ddl]))


def _symbol_dtype(symbols: int) -> type:
    return np.uint16 if symbols <= 1 << 16 else np.uint32


def _initialize_hmm(
    sequences: DataFrame, prior: np.ndarray, states: int, max_tokens: int, seed: int
) -> Hmm:
    """Break symmetry between states by training on short spans of a sample, where passes are cheap."""
    dtype = np.dtype(_symbol_dtype(len(prior)))
    max_texts = max(max_tokens // 10, 1)
    max_bytes = max_tokens * dtype.itemsize
    sample = bounded_sample(sequences, length("symbols"), max_texts, max_bytes)
    symbols, offsets = from_binary_array(sample["symbols"].combine_chunks(), dtype)
    spans = symbols, split_into_spans(offsets, _WARM_UP_SPAN)
    noise = np.random.default_rng(seed).exponential(10, (len(prior), states))
    hmm = reestimate_hmm(
        Hmm(np.ones(states), 10 * np.eye(states), noise * prior[:, None]), prior
    )
    for _ in range(_WARM_UP_PASSES):
        hmm = reestimate_hmm(expected_counts(hmm, *spans), prior)
    return hmm


def _corpus_expected_counts(sequences: DataFrame, hmm: Hmm) -> Hmm:
    """Sum expected counts within each partition, then merge them across partitions by block."""
    shape = hmm.stacked().shape
    n_blocks = -(-shape[0] * shape[1] // _COUNTS_PER_ROW)

    def to_record_batch(totals: np.ndarray) -> pa.RecordBatch:
        nonzero_blocks = np.flatnonzero(totals.any(axis=1))
        counts = to_binary_array(
            totals[nonzero_blocks].ravel(),
            _COUNTS_PER_ROW * np.arange(len(nonzero_blocks) + 1),
        )
        return pa.record_batch({"block": nonzero_blocks, "counts": counts})

    def sum_blocks(batches: Batches) -> np.ndarray:
        totals = np.zeros((n_blocks, _COUNTS_PER_ROW))
        for batch in batches:
            counts = from_binary_array(batch["counts"], np.float32)[0].reshape(
                -1, _COUNTS_PER_ROW
            )
            for block, row in zip(batch["block"].to_numpy(), counts):
                totals[block] += row
        return totals

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_blocks * _COUNTS_PER_ROW)
        for batch in slice_batches(batches, "symbols", 4 << 20):
            encoded_texts = from_binary_array(
                batch["symbols"], _symbol_dtype(len(hmm.emissions))
            )
            counts = expected_counts(hmm, *encoded_texts).stacked()
            totals[: counts.size] += counts.ravel()
        yield to_record_batch(totals.reshape(n_blocks, -1).astype(np.float32))

    def merge_counts(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield to_record_batch(sum_blocks(batches).astype(np.float32))

    schema = "block long, counts binary"
    block_counts = (
        sequences.mapInArrow(count_partition, schema)
        .repartition("block")
        .mapInArrow(merge_counts, schema)
    )
    return unstack_hmm(
        np.resize(sum_blocks(block_counts.toArrow().to_batches()), shape)
    )
