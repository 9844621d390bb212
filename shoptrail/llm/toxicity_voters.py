"""Voters (labelling functions) for toxic text. Each one fires or abstains, and none is reliable on its own."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shoptrail.llm.terms import TermCounts, Terms

# Common abusive English words, by category.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons moronic stupid dumb imbecile cretin dimwit halfwit brainless",
    "contempt": "loser losers pathetic worthless clown clowns jerk freak lowlife coward weirdo",
    "disgust": "scum scumbag trash filth vermin disgusting repulsive vile subhuman degenerate",
    "profanity": "fuck fucking fucker shit bullshit bitch asshole bastard dickhead prick wanker",
}

# RE2 patterns for abusive language.
PATTERNS = {
    "threat": r"(?i)\b(?:i(?:'ll| will) (?:kill|hurt|destroy) you|kill yourself|(?:go|hope you) die|drop dead)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|i hate you|you suck|nobody (?:likes|wants) you)\b",
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a (?:complete|total))\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)",
    "shouting": r"(?:\b[A-Z]{3,}[!?]* +){4}",
    "exclamations": r"[!?]{3}",
}

# Thresholds for terms mined from labelled rows: (minimum toxic rows containing the term, minimum precision).
# Each grade produces one word lexicon and one stem lexicon.
MINED_GRADES = ((6, 0.9), (4, 0.8), (3, 0.99))


@dataclass(frozen=True)
class FixedVoters:
    """One voter per lexicon (space-separated, case-insensitive words) and one per regex pattern."""

    lexicons: Mapping[str, str] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    def votes(self, texts: pa.Array, terms: Terms) -> np.ndarray:
        vocabulary, membership = self._lexicon_table
        doc_terms = terms.among(vocabulary)
        regex_votes = [
            pc.match_substring_regex(texts, pattern)
            for pattern in self.patterns.values()
        ]
        return np.column_stack(
            [
                _any_by_row(membership[doc_terms.features], doc_terms.rows, len(texts)),
                *regex_votes,
            ]
        )

    @property
    def expected_rates(self) -> list[tuple[float, float]]:
        """Prior firing rates of each voter on (clean, toxic) text."""
        return [(0.002, 0.25)] * len(self.lexicons) + [(0.01, 0.05)] * len(
            self.patterns
        )

    @cached_property
    def _lexicon_table(self) -> tuple[pd.Index, np.ndarray]:
        lexicons = [
            Terms(pa.array([words])).by_word[:, 0] for words in self.lexicons.values()
        ]
        vocabulary = pd.Index(
            [term for lexicon in lexicons for term in lexicon], np.int64
        ).unique()
        membership = np.array([vocabulary.isin(lexicon) for lexicon in lexicons], bool)
        return vocabulary, membership.reshape(len(lexicons), len(vocabulary)).T


@dataclass(frozen=True)
class MinedVoters:
    """Word and stem lexicons mined from a labelled sample to cover corpus-specific languages and slang."""

    counts: TermCounts

    def votes(self, terms: Terms, labels: np.ndarray | None = None) -> np.ndarray:
        """Return the vote matrix, with leave-one-out counts for rows used in mining (non-NaN in ``labels``).

        This prevents target leakage: spurious terms would otherwise look perfect on the rows they were mined from.
        """
        doc_terms = terms.among(self.counts.terms)
        doc_freqs, positives = (
            self.counts.texts[doc_terms.features],
            self.counts.positives[doc_terms.features],
        )
        if labels is not None:
            row_labels = labels[doc_terms.rows]
            doc_freqs, positives = doc_freqs - ~np.isnan(
                row_labels
            ), positives - np.nan_to_num(row_labels)
        is_stem = self.counts.terms.to_numpy()[doc_terms.features] % 2 == 1
        grades = [
            (positives >= support) & (positives >= precision * doc_freqs)
            for support, precision in MINED_GRADES
        ]
        best_grade = np.select(grades, range(len(grades)), -1)
        membership = [
            (best_grade == grade) & mask
            for grade in range(len(grades))
            for mask in (~is_stem, is_stem)
        ]
        return _any_by_row(np.column_stack(membership), doc_terms.rows, doc_terms.count)

    @property
    def expected_rates(self) -> list[tuple[float, float]]:
        """Prior firing rates. Each extra supporting row makes a spurious toxic-only term about a third as likely."""
        return [
            (3.0**-support, 0.25)
            for support, _ in MINED_GRADES
            for _ in ("words", "stems")
        ]


def _any_by_row(flags: np.ndarray, rows: np.ndarray, num_rows: int) -> np.ndarray:
    votes = np.zeros((num_rows, flags.shape[1]), np.int64)
    np.maximum.at(votes, rows, flags)
    return votes
