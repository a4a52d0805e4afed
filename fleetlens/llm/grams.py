"""Variable-length character grams for words (VGRAM; Li, Wang and Yang, 2007).

A gram is extended while it is frequent, so common prefixes and suffixes get long grams and posting
lists stay short. A single edit only affects nearby grams. An upper bound on that number is computed
for each word, and any word within edit distance one shares all of its remaining grams.
"""

from collections import Counter
from collections.abc import Mapping
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, length

from fleetlens.llm.arrays import Batches, slice_batches
from fleetlens.sources.tables import repartition_small_scan

SHORTEST_GRAM, LONGEST_GRAM = 2, 6


class GramDecomposition(NamedTuple):
    """A word's (gram, position) pairs, rarest first, and the most grams one edit can affect."""

    grams: list[tuple[str, int]]
    affected: int


class GramDictionary:
    """Frequent grams and their counts. Every substring of a frequent gram is also frequent."""

    def __init__(self, frequent: Mapping[str, int]):
        self.frequent = dict(frequent)
        self._endings = {gram[1:] for gram in frequent}

    def decompose(self, word: str, shorter_length: int) -> GramDecomposition:
        """Split a word into grams for comparisons where the shorter word has ``shorter_length``.

        Grams are capped at half of that word's padded length, so no edit affects both the first
        and the last gram.
        """
        padded, frequent = _marked(word), self.frequent
        max_length = min(LONGEST_GRAM, shorter_length // 2 + 1)
        min_length = min(SHORTEST_GRAM, max_length)
        grams = []
        affected_deltas = [0] * (len(padded) + 1)
        prev_end = 0
        for start in range(len(padded) - min_length + 1):
            end = max(start + min_length, prev_end)
            max_end = min(start + max_length, len(padded))
            while end < max_end and padded[start:end] in frequent:
                end += 1
            if end > prev_end:
                gram, prev_end = padded[start:end], end
                grams.append((frequent.get(gram, 0), -len(gram), gram, start))
                # An edit just before a gram can create a longer gram that subsumes it.
                may_be_subsumed = (
                    start > 0 and len(gram) < max_length and gram[:-1] in self._endings
                )
                affected_deltas[start - may_be_subsumed] += 1
                affected_deltas[end] -= 1
        return GramDecomposition(
            [entry[2:] for entry in sorted(grams)], max(accumulate(affected_deltas))
        )


def build_gram_dictionary(
    words: DataFrame, frequency_threshold: int, max_grams: int
) -> GramDictionary:
    """Count the grams in the ``word`` column and keep the ``max_grams`` most frequent.

    Only grams with a count above ``frequency_threshold`` are eligible. Both limits affect only the
    length of the index's posting lists, never the search results.
    """

    def count_grams(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "word", 1 << 18):
            counts = Counter(
                padded[start : start + size]
                for padded in map(_marked, batch["word"].to_pylist())
                for size in range(SHORTEST_GRAM, LONGEST_GRAM)
                for start in range(len(padded) - size + 1)
            )
            yield pa.record_batch(
                {"gram": list(counts), "count": list(counts.values())}
            )

    partial_counts = repartition_small_scan(words.select("word")).mapInArrow(
        count_grams, "gram string, count long"
    )
    total_counts = partial_counts.groupBy("gram").agg(F.sum("count").alias("count"))
    frequent_df = total_counts.filter(col("count") > frequency_threshold)
    # Substrings are at least as frequent and sort first, so a kept gram's substrings are kept too.
    sorted_df = frequent_df.orderBy(desc("count"), length("gram"), "gram")
    return GramDictionary(dict(sorted_df.limit(max_grams).collect()))


def _marked(word: str) -> str:
    """Pad a word with start and end markers. The word may safely contain these characters."""
    return f"^{word}$"
