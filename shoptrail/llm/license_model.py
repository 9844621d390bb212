"""Train the licence scan's paragraph classifier on synthetic notices generated from templates."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np

from shoptrail.llm.license_texts import (
    FAMILIES,
    NOTICE_FORMATS,
    HARD_NEGATIVES,
    NOTICE_PREFIXES,
    OTHER_LICENSES,
)
from shoptrail.llm.regression import LinearClassifier, SparseRows, softmax

NO_LICENSE, UNKNOWN = "none", "unknown"
CLASSES = (NO_LICENSE, UNKNOWN, *FAMILIES)

_AUGMENTED_VARIANTS = 2
_DROPOUT = 0.15
_HELD_OUT_EVERY = 5
_PENALTY = 0.02
_TEMPERATURES = np.geomspace(0.5, 4, 25)


class Example(NamedTuple):
    label: str
    text: str


def templates() -> list[Example]:
    """Return the names and standard passages used to confirm a predicted licence family."""
    return [
        Example(label, text)
        for label, family in FAMILIES.items()
        for text in (*family.names, *family.passages)
    ]


def training_examples() -> Iterator[Example]:
    for label, family in FAMILIES.items():
        yield from (
            Example(label, fmt.format(name))
            for name in family.names
            for fmt in NOTICE_FORMATS
        )
        prefixes = (*NOTICE_PREFIXES, "Copyright the authors. All rights reserved.")
        yield from (
            Example(label, f"{prefix} {passage}")
            for passage in family.passages
            for prefix in prefixes
        )
    yield from (
        Example(UNKNOWN, fmt.format(name))
        for name in OTHER_LICENSES
        for fmt in NOTICE_FORMATS[2:]
    )
    yield from (
        Example(NO_LICENSE, f"{prefix} {text}")
        for text in HARD_NEGATIVES
        for prefix in NOTICE_PREFIXES
    )


def fit_classifier(
    labels: Sequence[str], features: Sequence[Sequence[int]], feature_count: int
) -> LinearClassifier:
    """Fit on the examples and their feature-dropout variants, holding out a fifth of the variants for calibration.

    Temperature scaling (Guo et al., "On Calibration of Modern Neural Networks", 2017) calibrates the
    probabilities, so that a threshold can assign low-confidence notices to the unknown class.
    """
    rng = np.random.default_rng(0)
    augmented = [
        [f for f in row if rng.random() >= _DROPOUT]
        for _ in range(_AUGMENTED_VARIANTS)
        for row in features
    ]
    rows = [*features, *augmented]
    targets = np.eye(len(CLASSES))[
        [CLASSES.index(label) for label in labels] * (1 + _AUGMENTED_VARIANTS)
    ]
    is_held_out = (np.arange(len(rows)) >= len(features)) & (
        rng.integers(_HELD_OUT_EVERY, size=len(rows)) == 0
    )
    training, held_out = (
        SparseRows.of(list(compress(rows, mask)))
        for mask in (~is_held_out, is_held_out)
    )

    model = LinearClassifier.fit(
        training, targets[~is_held_out], np.full(feature_count, _PENALTY)
    )
    logits = model.logits(held_out)
    is_true_class = targets[is_held_out] == 1
    temperature = max(
        _TEMPERATURES, key=lambda t: np.log(softmax(logits / t)[is_true_class]).sum()
    )
    return LinearClassifier(model.weights / temperature, model.bias / temperature)
