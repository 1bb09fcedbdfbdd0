"""Scaled forward-backward algorithm for hidden Markov models (Rabiner, 1989), vectorised across sequences."""

from typing import NamedTuple

import numpy as np

from kinetrace.llm.batches import lengths_to_offsets, offsets_to_parent_indices


class HmmParameters(NamedTuple):
    """Initial state, transition (one row per state) and emission (one column per state) probabilities."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray


class _Steps(NamedTuple):
    """Sequences packed in time-major order, longest first, so each recursion step is one matrix multiplication."""

    symbols: np.ndarray
    sequence: np.ndarray
    edges: list[int]

    @classmethod
    def of(cls, symbols: np.ndarray, offsets: np.ndarray) -> "_Steps":
        lengths = np.diff(offsets)
        longest_first = np.argsort(-lengths, kind="stable")
        step_offsets = lengths_to_offsets(
            len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        )
        time_steps = offsets_to_parent_indices(step_offsets)
        sequence_ids = longest_first[
            np.arange(len(time_steps)) - step_offsets[time_steps]
        ]
        return cls(
            symbols[offsets[sequence_ids] + time_steps].astype(np.intp),
            sequence_ids,
            step_offsets.tolist(),
        )


def log10_likelihoods(
    model: HmmParameters, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the exact log10 likelihood of each non-empty sequence, keeping only one step's states in memory."""
    steps = _Steps.of(symbols, offsets)
    return np.bincount(steps.sequence, np.log10(_forward(model, steps)))


def expectation_step(
    model: HmmParameters, symbols: np.ndarray, offsets: np.ndarray
) -> tuple[HmmParameters, float]:
    """Return the expected start, transition and emission counts and total log10 likelihood of non-empty sequences."""
    steps = _Steps.of(symbols, offsets)
    step_offsets = steps.edges
    n_states = len(model.start)
    posterior = np.empty((len(symbols), n_states))
    scales = _forward(model, steps, posterior)
    transitions = np.zeros((n_states, n_states))
    backward = np.ones((step_offsets[1], n_states))
    for t in range(len(step_offsets) - 2, 0, -1):
        step_slice = slice(step_offsets[t], step_offsets[t + 1])
        n_active = step_offsets[t + 1] - step_offsets[t]
        evidence = model.emission.take(steps.symbols[step_slice], axis=0)
        evidence *= backward[:n_active]
        evidence /= scales[step_slice, None]
        prev_posterior = posterior[step_offsets[t - 1] : step_offsets[t - 1] + n_active]
        transitions += prev_posterior.T @ evidence
        np.matmul(evidence, model.transition.T, out=backward[:n_active])
        prev_posterior *= backward[:n_active]
    emissions = [
        np.bincount(steps.symbols, column, len(model.emission))
        for column in posterior.T
    ]
    counts = HmmParameters(
        posterior[: step_offsets[1]].sum(axis=0),
        transitions * model.transition,
        np.column_stack(emissions),
    )
    return counts, np.log10(scales).sum()


def _forward(
    model: HmmParameters, steps: _Steps, forward_out: np.ndarray | None = None
) -> np.ndarray:
    """Return each symbol's probability given its prefix. Write the scaled forward variables to ``forward_out`` if set."""
    scales = np.empty(len(steps.symbols))
    ones = np.ones(len(model.start))
    predicted = model.start[None, :]
    for start, end in zip(steps.edges, steps.edges[1:]):
        forward = model.emission.take(steps.symbols[start:end], axis=0)
        forward *= predicted[: end - start]
        scales[start:end] = scale = forward @ ones
        forward /= scale[:, None]
        if forward_out is not None:
            forward_out[start:end] = forward
        predicted = forward @ model.transition
    return scales
