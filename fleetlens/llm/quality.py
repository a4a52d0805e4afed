"""A quality classifier on averaged subword embeddings (Joulin et al., 2016).

Every word and character n-gram of a text is hashed to a row of a learned embedding table. The mean
embedding is fed to a softmax layer. Training runs stochastic gradient descent on a bounded sample
of the labelled rows; scoring is a single pass over all texts, without a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, octet_length, xxhash64

from fleetlens.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    slice_batches,
    row_sums,
)
from fleetlens.llm.frames import bounded_sample, id_and_text_columns, named
from fleetlens.llm.words import sliding_uint64_view, joined, split_words
from fleetlens.session import materialize

MAX_EXAMPLES = 6_000
BUCKET_BITS = 19
# N-grams are taken over UTF-8 bytes and span words, so they capture case, spacing and symbols.
NGRAM_SIZES = (2, 3, 4)

# Special buckets: a word that repeats the previous one, the end-of-text marker (which has more
# relative weight in shorter texts), and an n-gram that would run past the end of the text.
_REPEAT, _END, _PADDING = range(3)
# A word feature has the same weight as all the n-grams of an average-length word combined.
_WORD_WEIGHT = 6 * len(NGRAM_SIZES)
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class QualityModel:
    """An embedding per hash bucket, and a softmax layer with one column each for labels 0 and 1."""

    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for each text, without truncating long texts.

        Null is scored as the empty string, and identical texts always get the same score.
        """
        # The layer is linear, so apply it once to the embedding table instead of to every mean.
        margins = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        intercept = float(self.bias[1] - self.bias[0])

        def predict_proba(texts: pa.Array) -> np.ndarray:
            margin_sum, weight_sum = np.zeros((2, len(texts)))
            for buckets, bounds, weight in _extract_features(texts):
                margin_sum += weight * row_sums(
                    margins.take(buckets), bounds, np.float64
                )
                weight_sum += weight * np.diff(bounds)
            return 0.5 + 0.5 * np.tanh((margin_sum / weight_sum + intercept) / 2)

        @arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            batches = slice_batches(
                [pa.record_batch({"text": texts})], "text", _SLICE_BYTES
            )
            return pa.array(
                np.concatenate(
                    [[], *(predict_proba(batch["text"]) for batch in batches)]
                )
            )

        return quality((named(text) if isinstance(text, str) else text).cast("string"))


def sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "label",
    max_labels: int = MAX_EXAMPLES,
) -> DataFrame:
    """Sample a labels table and join it to the documents, returning ``text`` and ``label``.

    At most ``max_labels`` labels are sampled by hash before the join, so the texts are read once
    and the corpus is never shuffled, however much of it is labelled. Labels other than 0 or 1, or
    with no matching document, are dropped before sampling. Rows are deduplicated, and a label
    applies to every text with the same id.
    """
    doc_id, text = id_and_text_columns(id_column, text_column)
    label = named(label_column).cast("double")
    valid_labels = (
        labels.filter(label.isin(0, 1)).select(doc_id, label.alias("label")).distinct()
    )
    matched_labels = valid_labels.join(
        docs.select(doc_id).distinct(), "id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(xxhash64("id"), "label").limit(max_labels)
    examples = docs.select(doc_id, text).join(broadcast(sampled_labels), "id")
    return materialize(examples.select("text", "label").distinct())


def train_quality_model(
    labelled: DataFrame,
    *,
    text_column: str = "text",
    label_column: str = "label",
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = 24 << 20,
    dimensions: int = 8,
    epochs: int = 5,
    min_steps: int = 10_000,
    learning_rate: float = 0.2,
    seed: int = 0,
) -> QualityModel:
    """Train the classifier on rows labelled 0 or 1; other labels, including null, are ignored.

    Examples are deduplicated and sampled by hash, up to ``max_examples`` untruncated texts and
    ``max_bytes`` in total. A small sample is trained for more than ``epochs`` epochs, up to
    ``min_steps`` updates. With no examples, the model scores every text 0.5.
    """
    text = named(text_column).cast("string")
    label = named(label_column).cast("double")
    examples = labelled.filter(label.isin(0, 1)).select(
        text.alias("text"), label.alias("label")
    )
    sample = bounded_sample(examples, octet_length("text"), max_examples, max_bytes)
    bags = _pack_feature_bags(sample)
    labels = sample["label"].to_numpy().astype(int)
    doc_freq = np.zeros(1 << BUCKET_BITS, np.int32)
    for buckets, _ in bags:
        doc_freq[buckets] += 1

    rng = np.random.default_rng(seed)
    vectors = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
    output = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    n_epochs = max(epochs, min_steps // max(len(bags), 1)) if bags else 0
    order = [example for _ in range(n_epochs) for example in rng.permutation(len(bags))]
    for step, example in enumerate(order):
        (buckets, weights), rate = bags[example], learning_rate * (
            1 - step / len(order)
        )
        weights = weights.astype(np.float32)
        # Divide by the squared weight norm so the mean moves equally far for short and long texts.
        step_size = rate / (weights @ weights)
        # Half the time, drop the features unique to this example to simulate an unseen text.
        if rng.random() < 0.5:
            weights = weights * (doc_freq[buckets] > 1)
        embeddings = vectors.take(buckets, axis=0)
        mean = weights @ embeddings
        logits = mean @ output + bias
        exp_logits = np.exp(logits - logits.max())
        error = exp_logits / exp_logits.sum()
        error[labels[example]] -= 1
        vectors[buckets] = embeddings - np.outer(step_size * weights, output @ error)
        output -= rate * np.outer(mean, error) / (1 + mean @ mean)
        bias -= rate * error
    return QualityModel(vectors, output, bias)


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield the hash buckets, per-text offsets and feature weight for each feature type."""
    shift = np.uint64(64 - BUCKET_BITS)
    words = split_words(texts, fold_case=False)
    is_run_start = np.append(run_start_mask(words.hashes), True)
    is_run_start[words.bounds] = True
    buckets = np.where(
        is_run_start[:-1], (words.hashes >> shift).view(np.int64), _REPEAT
    )
    yield buckets, words.bounds, _WORD_WEIGHT
    yield np.full(len(texts), _END), np.arange(len(texts) + 1), _WORD_WEIGHT

    data, bounds = joined(texts)
    byte_windows = sliding_uint64_view(data).copy()
    for size in NGRAM_SIZES:
        ngrams = byte_windows & np.uint64((1 << 8 * size) - 1)
        ngrams *= GOLDEN_RATIO_64
        ngrams >>= shift
        for offset_from_end in range(1, size):
            ngrams[np.maximum(bounds[1:] - offset_from_end, bounds[:-1])] = _PADDING
        yield ngrams.view(np.int64), bounds, 1


def _pack_feature_bags(sample: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return all feature bags as views into two buffers, whose unwritten parts use no memory."""
    capacity = (len(NGRAM_SIZES) + 1) * sample.nbytes
    all_buckets = np.empty(capacity, np.int32)
    all_weights = np.empty(capacity, np.float16)
    bags, span = [], slice(0, 0)
    for batch in slice_batches(sample.to_batches(), "text", _SLICE_BYTES):
        for buckets, weights in _iter_feature_bags(batch["text"]):
            span = slice(span.stop, span.stop + len(buckets))
            all_buckets[span], all_weights[span] = buckets, weights
            bags.append((all_buckets[span], all_weights[span]))
    return bags


def _iter_feature_bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's distinct buckets and their normalised weights in the mean embedding."""
    features = list(_extract_features(texts))
    for i in range(len(texts)):
        parts = [buckets[bounds[i] : bounds[i + 1]] for buckets, bounds, _ in features]
        weights = np.repeat(
            [weight for _, _, weight in features], [len(part) for part in parts]
        )
        distinct, inverse = np.unique(
            np.concatenate(parts).astype(np.int32), return_inverse=True
        )
        yield distinct, (np.bincount(inverse, weights) / weights.sum()).astype(
            np.float32
        )
