"""The forward-backward algorithm for hidden Markov models, vectorised across sequences."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from fleetlens.llm.arrays import (
    lengths_to_offsets,
    split_by_weight,
    element_row_indices,
    concat_ranges,
    row_sums,
)

# Long sequences are split into spans of this length and batched. This does not affect the results.
SPAN = 2048
# Approximate number of symbols whose state distributions are held in memory for the backward pass.
SYMBOLS_AT_ONCE = 1 << 18


class Hmm(NamedTuple):
    """HMM probabilities or expected counts, with one column per hidden state.

    ``transitions`` has one row per source state and ``emissions`` has one row per symbol.
    """

    initial: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def stacked(self) -> np.ndarray:
        return np.vstack(self)


def unstack_hmm(matrix: np.ndarray) -> Hmm:
    n_states = matrix.shape[1]
    return Hmm(matrix[0], matrix[1 : n_states + 1], matrix[n_states + 1 :])


def log10_likelihoods(
    model: Hmm, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each sequence's exact log10 likelihood, rescaling at every step to avoid underflow."""
    order, steps = _time_major_order(offsets)
    scales = np.empty(len(symbols))
    for step, _, scale in _forward(
        model, symbols[order], steps, model.initial[None, :]
    ):
        scales[order[step]] = scale
    return row_sums(np.log10(scales), offsets)


def expected_counts(model: Hmm, symbols: np.ndarray, offsets: np.ndarray) -> Hmm:
    """Compute the expected initial-state, transition and emission counts (the Baum-Welch E-step).

    Each span is given the forward vector before it and the backward vector after it, so the counts
    match a single pass over each full sequence without memory growing with the sequence length.
    """
    model = Hmm(*(param.astype(np.float32, copy=False) for param in model))
    span_offsets = split_into_spans(offsets, SPAN)
    before, after = _span_boundary_vectors(
        model, symbols, span_offsets, np.diff(span_offsets.searchsorted(offsets))
    )
    totals = Hmm(*(np.zeros(param.shape) for param in model))
    for start, end in split_by_weight(np.diff(span_offsets), SYMBOLS_AT_ONCE):
        batch = (
            symbols[span_offsets[start] : span_offsets[end]],
            span_offsets[start : end + 1] - span_offsets[start],
        )
        _accumulate_counts(totals, model, *batch, before[start:end], after[start:end])
    return totals


def split_into_spans(offsets: np.ndarray, length: int) -> np.ndarray:
    """Split each sequence into spans of at most ``length`` symbols and return the span offsets."""
    span_counts = -(-np.diff(offsets) // length)
    return np.append(
        offsets[element_row_indices(span_counts)]
        + length * concat_ranges(0, span_counts),
        offsets[-1],
    )


def _span_boundary_vectors(
    model: Hmm, symbols: np.ndarray, span_offsets: np.ndarray, span_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward vector before each span and the backward vector after it.

    The forward vector is zero for the first span of a sequence.
    """
    shape = len(span_offsets) - 1, len(model.initial)
    before = np.zeros(shape, np.float32)
    after = np.ones(shape, np.float32)
    chained_spans = np.flatnonzero(np.repeat(span_counts > 1, span_counts))
    transfers = _transfer_matrices(
        model, symbols, span_offsets[chained_spans], span_offsets[chained_spans + 1]
    )
    transfer_by_span = dict(zip(chained_spans, transfers))
    continuation_spans = np.flatnonzero(concat_ranges(0, span_counts))
    for span in continuation_spans:
        state_prior = (
            before[span - 1] @ model.transitions
            if before[span - 1].any()
            else model.initial
        )
        forward = state_prior @ transfer_by_span[span - 1]
        before[span] = forward / forward.sum()
    for span in reversed(continuation_spans):
        backward = model.transitions @ transfer_by_span[span] @ after[span]
        after[span - 1] = backward / backward.max()
    return before, after


def _transfer_matrices(
    model: Hmm, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return each span's probability for every (first, last) state pair, up to a scale factor."""
    longest_first = np.argsort(starts - ends, kind="stable")
    n_states = len(model.initial)
    starts, active_counts = starts[longest_first], _active_sequence_counts(
        ends - starts
    )
    matrices = (
        np.eye(n_states, dtype=np.float32) * model.emissions[symbols[starts], None, :]
    )
    for step, n_active in enumerate(active_counts[1:].tolist(), start=1):
        propagated = matrices[:n_active] @ model.transitions
        emission_probs = model.emissions.take(symbols[starts[:n_active] + step], axis=0)
        emission_probs /= np.einsum("ij,ij->i", propagated[:, 0], emission_probs)[
            :, None
        ]
        np.multiply(propagated, emission_probs[:, None, :], out=matrices[:n_active])
    return matrices[np.argsort(longest_first)].astype(np.float64)


def _accumulate_counts(
    totals: Hmm,
    model: Hmm,
    symbols: np.ndarray,
    offsets: np.ndarray,
    before: np.ndarray,
    after: np.ndarray,
) -> None:
    longest_first = np.argsort(-np.diff(offsets), kind="stable")
    before = before[longest_first]
    after = after[longest_first]
    order, steps = _time_major_order(offsets)
    symbols = symbols[order].astype(np.intp)
    n_states = len(model.initial)
    forward_probs = np.empty((len(symbols), n_states), np.float32)
    scales = np.empty((len(symbols), 1), np.float32)
    is_first_span = ~before.any(axis=1)
    state_prior = before @ model.transitions + np.outer(is_first_span, model.initial)
    for step, forward, scale in _forward(model, symbols, steps, state_prior):
        forward_probs[step], scales[step, 0] = forward, scale

    state_posteriors = np.empty((n_states, len(symbols)), np.float32)
    transitions = np.zeros((n_states, n_states))
    next_message = np.empty((0, n_states), np.float32)
    for step in map(slice, steps[-2::-1], steps[::-1]):
        forward = forward_probs[step]
        transitions += forward[: len(next_message)].T @ next_message
        backward = np.empty_like(forward)
        ending_spans = slice(len(next_message), len(forward))
        np.matmul(next_message, model.transitions.T, out=backward[: len(next_message)])
        if len(next_message) < len(forward):
            weights = forward[ending_spans] * after[ending_spans]
            backward[ending_spans] = after[ending_spans] / weights.sum(
                axis=1, keepdims=True
            )
        state_posteriors[:, step] = (forward * backward).T
        next_message = model.emissions.take(symbols[step], axis=0)
        next_message *= backward
        next_message /= scales[step]
    for counts, weights in zip(totals.emissions.T, state_posteriors):
        counts += np.bincount(symbols, weights, len(counts))
    totals.initial[:] += state_posteriors[:, np.flatnonzero(is_first_span)].sum(
        axis=1, dtype=float
    )
    totals.transitions[:] += (transitions + before.T @ next_message) * model.transitions


def reestimate_hmm(counts: Hmm, symbol_prior: np.ndarray) -> Hmm:
    """Normalise counts into probabilities, smoothed so that no sequence has zero probability."""
    initial = counts.initial + 0.1
    transitions = counts.transitions + 0.1
    emissions = counts.emissions + symbol_prior[:, None]
    return Hmm(
        initial / initial.sum(),
        transitions / transitions.sum(axis=1, keepdims=True),
        emissions / emissions.sum(axis=0),
    )


def _time_major_order(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order symbols by time step, longest sequence first, so active sequences form a prefix."""
    lengths = np.diff(offsets)
    active_counts = _active_sequence_counts(lengths)
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    return starts[concat_ranges(0, active_counts)] + element_row_indices(
        active_counts
    ), lengths_to_offsets(active_counts)


def _active_sequence_counts(lengths: np.ndarray) -> np.ndarray:
    """Count the sequences that have a symbol at each time step."""
    return len(lengths) - np.cumsum(np.bincount(lengths))[:-1]


def _forward(
    model: Hmm, symbols: np.ndarray, steps: np.ndarray, state_prior: np.ndarray
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each step's slice, filtered state distribution and conditional symbol probability."""
    ones = np.ones_like(model.initial)
    for step in map(slice, steps, steps[1:]):
        forward = model.emissions.take(symbols[step], axis=0)
        forward *= state_prior[: len(forward)]
        scale = forward @ ones
        forward /= scale[:, None]
        yield step, forward, scale
        state_prior = forward @ model.transitions
