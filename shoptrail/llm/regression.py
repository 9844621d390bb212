"""Logistic regression on sparse binary features, for training sets of bounded size."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

from shoptrail.llm.ragged import lengths_to_offsets, offsets_to_row_ids

_STEPS = 300
_STEP_SIZE = 1.0


@dataclass(frozen=True)
class SparseRows:
    """Sparse binary matrix in COO format with ``count`` rows: row ``rows[i]`` has feature ``features[i]``."""

    count: int
    rows: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, feature_lists: Sequence[Sequence[int]]) -> SparseRows:
        row_ids = offsets_to_row_ids(
            lengths_to_offsets(np.fromiter(map(len, feature_lists), np.int64))
        )
        return cls(
            len(feature_lists),
            row_ids,
            np.fromiter(chain.from_iterable(feature_lists), np.int64),
        )


@dataclass(frozen=True)
class LinearClassifier:
    """Linear model with ``weights[feature, class]`` and a ``bias`` per class."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, examples: SparseRows, targets: np.ndarray, l1_penalties: np.ndarray
    ) -> LinearClassifier:
        """Minimize cross-entropy against ``targets[row, class]``, which may be soft labels, using AdaGrad.

        A per-feature L1 penalty is added to the loss summed over all rows. Redundant or uninformative features
        therefore keep a weight of 0, so long texts do not accumulate spurious evidence.
        """
        num_features = len(l1_penalties)
        parameters = np.zeros((num_features + 1, targets.shape[1]))
        squared_grad_sum = np.full_like(parameters, 1e-12)
        model = cls(parameters[:-1], parameters[-1])
        model.bias[:] = np.log(targets.sum(axis=0) + 0.5)
        for _ in range(_STEPS):
            errors = softmax(model.logits(examples)) - targets
            gradient = np.vstack(
                [
                    _sum_by_group(
                        examples.features, errors[examples.rows], num_features
                    ),
                    errors.sum(axis=0),
                ]
            )
            squared_grad_sum += gradient**2
            step_sizes = _STEP_SIZE / np.sqrt(squared_grad_sum)
            parameters -= step_sizes * gradient
            shrinkage = l1_penalties[:, None] * step_sizes[:-1]
            parameters[:-1] -= np.clip(model.weights, -shrinkage, shrinkage)
        return model

    def logits(self, examples: SparseRows) -> np.ndarray:
        return self.bias + _sum_by_group(
            examples.rows, self.weights[examples.features], examples.count
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _sum_by_group(
    group_ids: np.ndarray, values: np.ndarray, num_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, num_groups) for column in values.T]
    )
