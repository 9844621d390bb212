"""A generative label model that combines noisy, correlated labeling functions (LFs) into a label probability.

Within each class, the dependencies form a tree: an LF depends on the class and on at most one other LF
(Friedman et al., "Bayesian Network Classifiers", 1997). This avoids double-counting LFs that fire together.
The class is latent for most rows, so the probability tables are fitted by expectation maximization (EM).
Unnecessary edges would explain away the agreement that identifies the class, so the edge count is selected by BIC.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from shoptrail.llm.regression import softmax

Edges = list[tuple[int, int]]

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-5
_PRIOR_ROWS = 4.0


@dataclass(frozen=True)
class LabelModel:
    """Tree-augmented naive Bayes model. ``pairs[class, i, a, j, b]`` is P(LF i votes a, LF j votes b | class)."""

    class_shares: np.ndarray
    pairs: np.ndarray
    edges: Edges

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        row_counts: np.ndarray,
        labels: np.ndarray,
        prior_rates: np.ndarray,
    ) -> LabelModel:
        """Fit on ``votes[pattern, lf]`` (1 = fired), given each pattern's row count and label (NaN if unlabeled).

        ``prior_rates[class, lf]`` is the expected firing rate of each LF. It prevents label switching,
        and otherwise carries the weight of only a few rows.
        """
        one_hot = np.stack([1.0 - votes, votes], axis=2).reshape(
            len(votes), 2 * votes.shape[1]
        )
        prior_marginals = np.stack([1 - prior_rates, prior_rates], axis=2)
        prior = np.einsum("cia,cjb->ciajb", prior_marginals, prior_marginals)
        for lf in range(votes.shape[1]):
            prior[:, lf, :, lf, :] = prior_marginals[:, lf, :, None] * np.eye(2)
        initial_model = cls(np.array([0.9, 0.1]), prior, [])

        def run_em_step(model: LabelModel, edges: Edges) -> LabelModel:
            positive_probs = np.where(np.isnan(labels), model.posterior(votes), labels)
            weights = np.stack([1 - positive_probs, positive_probs]) * row_counts
            class_counts = weights.sum(axis=1) + _PRIOR_ROWS
            pair_counts = ((weights[:, None] * one_hot.T) @ one_hot).reshape(
                prior.shape
            ) + _PRIOR_ROWS * prior
            return cls(
                class_counts / class_counts.sum(),
                pair_counts / class_counts.reshape(2, 1, 1, 1, 1),
                edges,
            )

        def run_em(edges: Edges) -> LabelModel:
            model = initial_model
            for _ in range(_MAX_ITERATIONS):
                previous, model = model, run_em_step(model, edges)
                if np.abs(model.pairs - previous.pairs).max() < _CONVERGENCE_TOLERANCE:
                    break
            return model

        def compute_bic_score(model: LabelModel) -> float:
            log_joint = np.where(
                [labels == 1, labels == 0], -np.inf, model._log_joint(votes)
            )
            return row_counts @ np.logaddexp(*log_joint) - len(model.edges) * np.log(
                row_counts.sum() + _PRIOR_ROWS
            )

        tree = _build_dependency_tree(run_em_step(initial_model, []))
        return max(
            (run_em(tree[:edge_count]) for edge_count in range(len(tree) + 1)),
            key=compute_bic_score,
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        return softmax(self._log_joint(votes).T)[:, 1]

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability of label 1 given that it fires."""
        fire_probs = self.class_shares[:, None] * _marginals(self.pairs)[:, :, 1]
        return fire_probs[1] / fire_probs.sum(axis=0)

    @property
    def correlations(self) -> dict[tuple[int, int], float]:
        """The within-class correlation of each pair of LFs connected in the dependency tree."""
        rates = _marginals(self.pairs)[:, :, 1]
        class_covariances = (
            self.pairs[:, :, 1, :, 1] - rates[:, :, None] * rates[:, None, :]
        )
        covariance = np.tensordot(self.class_shares, class_covariances, 1)
        return {
            (i, j): covariance[i, j] / np.sqrt(covariance[i, i] * covariance[j, j])
            for i, j in self.edges
        }

    def _log_joint(self, votes: np.ndarray) -> np.ndarray:
        log_probs = np.log(_marginals(self.pairs))[:, np.arange(votes.shape[1]), votes]
        log_joint = np.log(self.class_shares)[:, None] + log_probs.sum(axis=2)
        for i, j in self.edges:
            log_joint += (
                np.log(self.pairs[:, i, votes[:, i], j, votes[:, j]])
                - log_probs[:, :, i]
                - log_probs[:, :, j]
            )
        return log_joint


def _marginals(pairs: np.ndarray) -> np.ndarray:
    return np.einsum("ciaia->cia", pairs)


def _build_dependency_tree(model: LabelModel) -> Edges:
    """Return the maximum spanning tree over class-conditional mutual information, strongest edge first."""
    marginals = _marginals(model.pairs)
    lift = np.where(
        model.pairs > 0,
        model.pairs / np.einsum("cia,cjb->ciajb", marginals, marginals),
        1,
    )
    mutual_info = np.einsum(
        "c,ciajb->ij", model.class_shares, model.pairs * np.log(lift)
    )
    components = np.arange(len(mutual_info))
    edges = []
    for i, j in sorted(
        combinations(range(len(components)), 2), key=lambda pair: -mutual_info[pair]
    ):
        if components[i] != components[j]:
            components[components == components[j]] = components[i]
            edges.append((i, j))
    return edges
