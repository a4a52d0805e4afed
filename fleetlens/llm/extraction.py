"""Main-text extraction from web pages, using a conditional random field over the DOM tree.

Each node has one of three states: frame (page layout), content, or furniture (boilerplate such as
menus and comments). A pairwise potential uses a child's features to model how likely its state is
to differ from its parent's. Each text block adds evidence in proportion to its share of the page's
text, so that no number of comments can outweigh the cues on their ancestors. Upward and downward
sum-product passes give exact marginals, and text with a content probability above 0.5 is extracted.

Training only needs pages and their main texts. These determine the leaf states, and the inner node
states are marginalised out. There are no other hard constraints: labels can override any cue.
"""

from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8, octet_length

from fleetlens.llm.arrays import slice_batches
from fleetlens.llm.cues import INLINE, TEXT
from fleetlens.llm.dom import Forest, parse_pages
from fleetlens.llm.frames import bounded_sample, named
from fleetlens.llm.node_features import compute_node_features
from fleetlens.sources.tables import repartition_small_scan

IS_FRAME, IS_CONTENT, IS_FURNITURE = range(3)
LOG_ZERO = -1e9

# Weight columns: the log odds of frame -> boilerplate (SHED), of frame -> content given that it is
# not boilerplate (ENTER) and of content -> boilerplate (INTRUDE), then the text score (EVIDENCE).
SHED, ENTER, INTRUDE, EVIDENCE = range(4)
# The prior treats everything inside the article, or else inside the densest prose, as content.
PRIOR_WEIGHTS = {
    ("any", SHED): -6.0,
    ("any", ENTER): -4.0,
    ("in_landmark", ENTER): 8.0,
    ("in_core", ENTER): 8.0,
    ("any", INTRUDE): -6.0,
}
_MAX_STEP_SIZE = 3.0


class _Evidence(NamedTuple):
    """Per-node model inputs: features, share of the page's text, and a redundant-wrapper flag."""

    names: list[str]
    features: np.ndarray
    shares: np.ndarray
    is_wrapper: np.ndarray

    @classmethod
    def of(cls, forest: Forest) -> "_Evidence":
        features = compute_node_features(forest)
        subtree_chars = forest.below(forest.chars)
        matrix = np.stack(list(features.values()), axis=1, dtype=float)
        # Treat a chain of identical nested elements as a single decision, regardless of its depth.
        matches_parent = (matrix == matrix[forest.parents]).all(axis=1) & (
            subtree_chars == subtree_chars[forest.parents]
        )
        is_wrapper = matches_parent & (forest.parents != forest.parents[forest.parents])
        shares = forest.chars / np.maximum(forest.on_page(forest.chars), 1)
        return cls(list(features), matrix, shares, is_wrapper)

    def potentials(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the unary and pairwise (parent, child) log potentials of each node."""
        scores = (self.features @ weights).T
        log_p_false = -np.logaddexp(0, scores)
        log_p_true = scores + log_p_false
        pairwise = np.full((len(self.shares), 3, 3), LOG_ZERO)
        pairwise[:, IS_FRAME, IS_FRAME] = log_p_false[SHED] + log_p_false[ENTER]
        pairwise[:, IS_FRAME, IS_CONTENT] = log_p_false[SHED] + log_p_true[ENTER]
        pairwise[:, IS_FRAME, IS_FURNITURE] = log_p_true[SHED]
        pairwise[:, IS_CONTENT, IS_CONTENT] = log_p_false[INTRUDE]
        pairwise[:, IS_CONTENT, IS_FURNITURE] = log_p_true[INTRUDE]
        pairwise[:, IS_FURNITURE, IS_FURNITURE] = 0
        pairwise[self.is_wrapper] = LOG_ZERO * (1 - np.eye(3))
        return np.outer(scores[EVIDENCE] * self.shares, np.eye(3)[IS_CONTENT]), pairwise


@dataclass(frozen=True)
class ContentModel:
    """CRF parameters, with one row of ``weights`` per node feature."""

    weights: np.ndarray

    def content_marginals(self, forest: Forest) -> np.ndarray:
        unary, pairwise = _Evidence.of(forest).potentials(self.weights)
        return sum_product(forest, _clamp_root_potentials(forest, unary), pairwise)[0][
            :, IS_CONTENT
        ]


def extract_main_text(
    pages: DataFrame,
    model: ContentModel,
    *,
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Add a column with the main text of each full page, one block per line in document order.

    Character references are decoded, and whitespace within a block, including line breaks, is
    collapsed to one space. Malformed HTML is parsed on a best-effort basis, with no length or depth
    limit. Null pages and pages without content produce an empty string. Rows are processed
    independently and are not deduplicated.
    """

    @arrow_udf("string")
    def main_text(markup: pa.Array) -> pa.Array:
        texts = []
        for batch in slice_batches([pa.record_batch({"html": markup})], "html"):
            forest = parse_pages(batch["html"].to_pylist())
            texts += forest.joined(model.content_marginals(forest) > 0.5)
        return pa.array(texts, pa.string())

    html = make_valid_utf8(named(html_column).cast("string"))
    return repartition_small_scan(pages).withColumn(text_column, main_text(html))


def train_content_model(
    labelled: DataFrame,
    *,
    html_column: str = "html",
    text_column: str = "text",
    max_pages: int = 1000,
    max_bytes: int = 32 << 20,
    steps: int = 25,
    prior_strength: float = 0.1,
) -> ContentModel:
    """Maximise the likelihood of the main texts in a hash-based sample of up to ``max_pages``.

    :func:`.generate_example_pages` provides labelled pages, which you can extend with your own.
    Rows with a null page or text are ignored. If no rows remain, the prior weights are returned.
    """
    html, text = (
        make_valid_utf8(named(c).cast("string")) for c in (html_column, text_column)
    )
    examples = labelled.select(html.alias("html"), text.alias("text")).dropna()
    size_bytes = octet_length("html") + octet_length("text")
    sample = bounded_sample(examples, size_bytes, max_pages, max_bytes)
    forest = parse_pages(sample["html"].to_pylist())
    return _fit_model(
        forest,
        _build_label_potentials(forest, sample["text"].to_pylist()),
        steps,
        prior_strength,
    )


def sum_product(
    forest: Forest, unary: np.ndarray, pairwise: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node marginals and the pairwise marginals (parent in rows, child in columns)."""
    upward = unary.copy()
    pair_marginals = np.zeros_like(pairwise)
    for level in forest.levels[:0:-1]:
        pair_marginals[level], message = _softmax_with_log_sum(
            pairwise[level] + upward[level, None, :]
        )
        np.add.at(upward, forest.parents[level], message)
    marginals = np.empty_like(upward)
    marginals[forest.levels[0]], _ = _softmax_with_log_sum(upward[forest.levels[0]])
    for level in forest.levels[1:]:
        pair_marginals[level] *= marginals[forest.parents[level], :, None]
        marginals[level] = pair_marginals[level].sum(axis=1)
    return marginals, pair_marginals


def _fit_model(
    forest: Forest, label_potentials: np.ndarray, steps: int, prior_strength: float
) -> ContentModel:
    """Fit weights by per-column Newton steps on label-clamped minus unclamped expectations."""
    evidence = _Evidence.of(forest)
    features = evidence.features
    prior = np.zeros((len(evidence.names), 4))
    for (name, column), weight in PRIOR_WEIGHTS.items():
        prior[evidence.names.index(name), column] = weight
    weights = prior.copy()
    for _ in range(steps):
        unary, pairwise = evidence.potentials(weights)
        unary = _clamp_root_potentials(forest, unary)
        probs = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        (successes, trials), (unclamped_successes, unclamped_trials) = (
            _expected_choice_counts(
                evidence, sum_product(forest, potentials, pairwise)[1]
            )
            for potentials in (unary + label_potentials, unary)
        )
        residuals = (
            successes - unclamped_successes - (trials - unclamped_trials) * probs
        )
        curvature = np.maximum(trials * probs * (1 - probs), np.abs(residuals) / 2)
        curvature[:, EVIDENCE] = evidence.shares
        gradient = features.T @ residuals + prior_strength * (prior - weights)
        for column, column_curvature in enumerate(curvature.T):
            hessian = (
                features.T * column_curvature
            ) @ features + prior_strength * np.eye(len(prior))
            step = np.linalg.solve(hessian, gradient[:, column])
            weights[:, column] += step / max(np.abs(step).max() / _MAX_STEP_SIZE, 1)
    return ContentModel(weights)


def _expected_choice_counts(
    evidence: _Evidence, pair_marginals: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the expected successes and trials of each binary choice, by node and weight column."""
    non_wrapper_marginals = pair_marginals * ~evidence.is_wrapper[:, None, None]
    from_frame = non_wrapper_marginals[:, IS_FRAME]
    from_content = non_wrapper_marginals[:, IS_CONTENT]
    content_shares = evidence.shares * pair_marginals[:, :, IS_CONTENT].sum(axis=1)
    successes = (
        from_frame[:, IS_FURNITURE],
        from_frame[:, IS_CONTENT],
        from_content[:, IS_FURNITURE],
        content_shares,
    )
    non_boilerplate = from_frame[:, IS_FRAME] + from_frame[:, IS_CONTENT]
    trials = (
        from_frame.sum(axis=1),
        non_boilerplate,
        from_content.sum(axis=1),
        evidence.shares,
    )
    return np.stack(successes, axis=1), np.stack(trials, axis=1)


def _build_label_potentials(forest: Forest, texts: list[str]) -> np.ndarray:
    """Build potentials that clamp a leaf to content if its block matches a line of the main text.

    A block that does not match in full is retried without its inline asides.
    """
    label_lines = [set(text.split("\n")) for text in texts]
    page_ids = forest.pages()
    potentials = np.zeros((len(page_ids), 3))
    is_inline = forest.has(INLINE)
    potentials[forest.has(TEXT), IS_CONTENT] = LOG_ZERO
    for _, block in groupby(
        np.flatnonzero(forest.has(TEXT)).tolist(), forest.blocks.__getitem__
    ):
        block_nodes = list(block)
        for nodes in (
            block_nodes,
            [node for node in block_nodes if not is_inline[node]],
        ):
            if nodes and forest.line(nodes) in label_lines[page_ids[block_nodes[0]]]:
                potentials[nodes] = LOG_ZERO * (np.arange(3) != IS_CONTENT)
                break
    return potentials


def _clamp_root_potentials(forest: Forest, potentials: np.ndarray) -> np.ndarray:
    """Clamp each page's root, which is not an HTML element, to the frame state in place."""
    potentials[forest.levels[0]] = LOG_ZERO * (np.arange(3) != IS_FRAME)
    return potentials


def _softmax_with_log_sum(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the softmax and the log-sum-exp along the last axis."""
    max_logit = logits.max(axis=-1, keepdims=True)
    scaled = np.exp(logits - max_logit)
    total = scaled.sum(axis=-1, keepdims=True)
    return scaled / total, (max_logit + np.log(total))[..., 0]
