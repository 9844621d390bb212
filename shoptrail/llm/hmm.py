"""A hidden Markov model over integer symbols, with the scaled forward algorithm and Baum-Welch expected counts.

The recursions follow Rabiner, "A Tutorial on Hidden Markov Models" (1989). They are vectorized across all
sequences in a batch, sorted longest first, so that each time step is one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shoptrail.llm.ragged import concat_ranges

# Training splits sequences into chunks of this length, since its memory use grows with length. Scoring does not.
CHUNK_LENGTH = 256
_CHUNKS_PER_BATCH = 1024

# Initialize with sticky transitions to break symmetry. The states then specialize within a few iterations, first on
# features that persist through a passage, such as its language. With random transitions this would take dozens.
_STATE_EXIT_PROBABILITY = 0.01


@dataclass(frozen=True)
class HiddenMarkovModel:
    """An HMM defined by the probabilities ``start[state]``, ``transition[from, to]`` and ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def initial(
        cls, symbol_mass: np.ndarray, n_states: int, seed: int = 0
    ) -> HiddenMarkovModel:
        """Initialize a model with emission probabilities proportional to ``symbol_mass``, perturbed by random noise."""
        transition = (1 - _STATE_EXIT_PROBABILITY) * np.eye(
            n_states
        ) + _STATE_EXIT_PROBABILITY / n_states
        noise = np.random.default_rng(seed).lognormal(size=(len(symbol_mass), n_states))
        return cls(
            np.full(n_states, 1 / n_states),
            transition,
            _normalize(symbol_mass[:, None] * noise, axis=0),
        )

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, symbol_mass: np.ndarray
    ) -> HiddenMarkovModel:
        """Run the M-step. Each row is smoothed with one pseudocount, split by state occupancy, to avoid zeros."""
        n_states = counts.shape[1]
        probs = _normalize(
            counts + _normalize(counts[1 + n_states :].sum(axis=0) + 1, axis=0), axis=1
        )
        return cls(
            probs[0],
            probs[1 : 1 + n_states],
            _normalize(symbol_mass[:, None] * probs[1 + n_states :], axis=0),
        )

    def expected_counts(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Run the E-step. Return one row of start counts, one transition row per state and one emission row per symbol."""
        chunk_counts = -(-np.diff(bounds) // CHUNK_LENGTH)
        starts = np.repeat(bounds[:-1], chunk_counts) + CHUNK_LENGTH * concat_ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        chunk_bounds = np.r_[starts, bounds[-1]]
        batch_offsets = range(0, len(starts), _CHUNKS_PER_BATCH)
        return sum(
            self._forward_backward(
                symbols, chunk_bounds[offset : offset + _CHUNKS_PER_BATCH + 1]
            )
            for offset in batch_offsets
        )

    def log10_likelihoods(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return the log10 likelihood of each full sequence, marginalized over all state paths."""
        log_likelihoods = np.zeros(len(bounds) - 1)
        for active_indexes, _, _, scale in self._forward(symbols, bounds, np.float64):
            log_likelihoods[active_indexes] += np.log10(scale)
        return log_likelihoods

    def _forward_backward(self, symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        steps = list(self._forward(symbols, bounds, np.float32))
        transition = self.transition.astype(np.float32)
        transition_sums = np.zeros_like(self.transition)
        weighted_backward = np.zeros((len(self.start), 0), np.float32)
        for _, observations, forward, scale in reversed(steps):
            n_continuing = weighted_backward.shape[1]
            transition_sums += forward[:, :n_continuing] @ weighted_backward.T
            backward = np.ones_like(forward)
            backward[:, :n_continuing] = transition @ weighted_backward
            weighted_backward = (
                backward * self._emitted(observations, np.float32) / scale
            )
            forward *= backward
        observations = np.concatenate([step[1] for step in steps]).astype(np.intp)
        posteriors = np.concatenate([step[2] for step in steps], axis=1)
        emission_counts = [
            np.bincount(observations, posterior, len(self.emission))
            for posterior in posteriors
        ]
        return np.vstack(
            [
                steps[0][2].sum(axis=1),
                transition_sums * self.transition,
                np.transpose(emission_counts),
            ]
        )

    def _forward(
        self, symbols: np.ndarray, bounds: np.ndarray, dtype: type
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the active sequences' indexes, observations, state probabilities and scaling factors per time step."""
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        starts = bounds[order]
        transposed_transition = self.transition.T.astype(dtype)
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        predicted = np.repeat(self.start.astype(dtype)[:, None], len(lengths), axis=1)
        for position, n_active in enumerate(active_counts.tolist()):
            observations = symbols[starts[:n_active] + position]
            forward = predicted[:, :n_active] * self._emitted(observations, dtype)
            scale = forward.sum(axis=0)
            forward /= scale
            predicted = transposed_transition @ forward
            yield order[:n_active], observations, forward, scale

    def _emitted(self, symbols: np.ndarray, dtype: type) -> np.ndarray:
        return self.emission.take(symbols, axis=0).T.astype(dtype, order="C")


def _normalize(weights: np.ndarray, axis: int) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)
