"""Test hashed terms against a reference implementation that uses unhashed words and stems."""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shoptrail.llm.terms import Terms
from tests.llm.corpora import many_examples

words = st.builds(
    str.__add__, st.sampled_from(["a", "abab", "ababab"]), st.text("ab", max_size=4)
)


def reference_terms(text):
    distinct_words = set(text.split())
    stem_counts = Counter(
        word[:size]
        for word in distinct_words
        for size in (5, 6, 7, 8)
        if len(word) > size
    )
    return [
        *distinct_words,
        *(f"{stem}-" for stem in stem_counts),
        *(f"{stem}+" for stem, count in stem_counts.items() if count > 1),
    ]


def build_posting_lists(doc_term_pairs):
    postings = defaultdict(list)
    for doc_index, term in doc_term_pairs:
        postings[term].append(doc_index)
    return sorted(postings.values())


@many_examples
@given(st.lists(st.lists(words, max_size=8).map(" ".join), min_size=1, max_size=6))
def test_hashed_and_unhashed_terms_have_same_posting_lists(texts):
    terms = Terms(pa.array(texts))
    doc_terms = terms.among(terms.all())
    expected = (
        (doc_index, term)
        for doc_index, text in enumerate(texts)
        for term in reference_terms(text)
    )
    assert build_posting_lists(
        zip(doc_terms.rows, doc_terms.features)
    ) == build_posting_lists(expected)
