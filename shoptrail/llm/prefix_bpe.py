"""Compute the exact BPE token count of every prefix of a word by dynamic programming.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair re-encodes to itself
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). So of all tokens that end at a given byte, exactly
one is compatible with the last token of the preceding prefix, and ``count[i] = count[i - len(token)] + 1``.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable

import regex

from shoptrail.llm.tokenizer_files import load_tokenizer

# Byte-level vocabularies map these bytes to the same code points, and all other bytes to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = dict(
    enumerate((byte for byte in range(256) if byte not in _VISIBLE_BYTES), start=0x100)
)

# Matches text where Python and the tokenizer agree on case and character classes, regardless of Unicode version.
_is_latin = regex.compile("[\n -~\xa1-\xff]*").fullmatch
_split_graphemes = regex.compile(r"\X").findall

_NO_TOKEN = -1
_MAX_STATES = 200_000


class PrefixCounter:
    """Prefix token counter for byte-level BPE with an end-of-word suffix, NFC normalization and lowercasing."""

    def __init__(self, definition: str):
        settings = json.loads(definition)
        require_word_end_bpe(settings)
        tokenizer = load_tokenizer(definition)
        self.special_strings = [token["content"] for token in settings["added_tokens"]]
        self._normalize = tokenizer.normalizer.normalize_str
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._pieces = regex.compile(
            settings["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        )
        self._specials = regex.compile(
            f"({'|'.join(map(regex.escape, self.special_strings)) or '(?!)'})"
        )
        self._piece_counts = _Recurrence(_MergeTable(settings["model"])).counts

    def counts(self, text: str) -> list[int]:
        """Return the token counts of ``text[:1]``, ``text[:2]`` and so on.

        Special tokens are atomic, as are letters with combining accents that normalization composes: a
        prefix that ends inside such a unit gets the count at the end of the unit.
        """
        if not self._specials.search(text):
            return self._ordinary_counts(text)
        counts: list[int] = []
        for index, part in enumerate(self._specials.split(text)):
            total = counts[-1] if counts else 0
            counts += [
                total + count
                for count in (
                    [1] * len(part) if index % 2 else self._ordinary_counts(part)
                )
            ]
        return counts

    def _ordinary_counts(self, text: str) -> list[int]:
        if _is_latin(text):
            normalized = text.lower()
            return self._normal_counts(
                normalized,
                [piece.span() for piece in self._pieces.finditer(normalized)],
            )
        normalized = self._normalize(text)
        counts = self._normal_counts(
            normalized, [span for _, span in self._pre_tokenize(normalized)]
        )
        if normalized == text.lower() and len(normalized) == len(text):
            return counts
        aligned_counts, offset, previous = [], 0, ""
        for grapheme in _split_graphemes(text):
            normalized_grapheme = self._normalize(grapheme)
            offset += len(normalized_grapheme) - (
                previous.endswith(" ") and normalized_grapheme.startswith(" ")
            )
            aligned_counts += [counts[min(offset, len(counts)) - 1]] * len(grapheme)
            previous = normalized_grapheme
        return aligned_counts

    def _normal_counts(
        self, normalized: str, pieces: Iterable[tuple[int, int]]
    ) -> list[int]:
        counts, total = [], 0
        for start, end in pieces:
            piece = normalized[start:end]
            counts += [total] * (start - len(counts))
            counts += self._piece_counts(piece, total)
            if len(piece) == 3 and piece[0] == "'" and piece[1].isalpha():
                # Without its last letter, a contraction such as 're pre-tokenizes into two single-byte pieces.
                counts[-2] = total + 2
            total = counts[-1]
        return counts + [total] * (len(normalized) - len(counts))


def require_word_end_bpe(settings: dict) -> None:
    """Raise ``ValueError`` if the tokenizer pipeline is not supported by :class:`PrefixCounter`."""
    steps = (settings["normalizer"] or {}).get("normalizers", [])
    steps = (
        steps
        + (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
        + [settings["model"]]
    )
    expected = ["NFC", "Replace", "Lowercase", "Split", "ByteLevel", "BPE"]
    if [step["type"] for step in steps] != expected or not settings["model"][
        "end_of_word_suffix"
    ]:
        raise ValueError(
            f"prefix counts need a tokenizer with word ends and the steps {', '.join(expected)}"
        )


class _MergeTable:
    """Bytes-to-token lookups and merge ranks for a BPE vocabulary."""

    def __init__(self, model: dict):
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self._ranks: dict[tuple[int, int], int] = {}
        self._made = {
            token_id: (-1, token_id, token_id)
            for token, token_id in vocab.items()
            if token[1:] in ("", suffix)
        }
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left, right = vocab[first], vocab[second]
            if (
                left in self._made
                and right in self._made
                and self.stay_apart(left, right)
            ):
                self._ranks[left, right] = rank
                self._made[vocab[first + second]] = (rank, left, right)
        self.inner: dict[bytes, int] = {}
        self.final: dict[bytes, int] = {}
        for token, token_id in vocab.items():
            if token_id in self._made:
                token_bytes = (
                    token.removesuffix(suffix)
                    .translate(_CHAR_TO_BYTE)
                    .encode("latin-1")
                )
                (self.final if token.endswith(suffix) else self.inner)[
                    token_bytes
                ] = token_id
        self.beginnings = {
            token_bytes[:end]
            for token_bytes in (*self.inner, *self.final)
            for end in range(len(token_bytes))
        }

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether no merge crosses the boundary between two tokens, by undoing their merges in reverse order."""
        next_rank = math.inf
        while self._ranks.get((left, right), math.inf) >= next_rank:
            (left_rank, _, left_end), (right_rank, right_start, _) = (
                self._made[left],
                self._made[right],
            )
            if left_rank > right_rank:
                next_rank, left = left_rank, left_end
            elif right_rank >= 0:
                # Equal-rank merges apply left to right, so a merge across the boundary would win a tie.
                next_rank, right = right_rank + 1, right_start
            else:
                return True
        return False


class _Recurrence:
    """Dynamic program over the bytes of one pre-tokenized piece.

    A transition depends only on its state: the trailing bytes that can still extend to a token, and the last tokens
    of the prefixes that end within them. Words share a small set of states, so transitions are memoized.
    """

    def __init__(self, merges: _MergeTable):
        self._merges = merges
        self._forget()

    def counts(self, piece: str, before: int) -> list[int]:
        """Return ``before`` plus the token count of each character prefix of ``piece``, encoded as a whole piece."""
        if len(self._states) > _MAX_STATES:
            self._forget()
        state = 0
        transitions = self._steps
        inner_counts = [before]
        final_counts = []
        for byte in piece.encode():
            state, inner_length, final_length = transitions.get(
                state + byte
            ) or self._step(state, byte)
            if 0x80 <= byte < 0xC0:
                final_counts.pop()
            final_counts.append(inner_counts[-final_length] + 1)
            inner_counts.append(inner_counts[-inner_length] + 1)
        return final_counts

    def _forget(self) -> None:
        """Reset the caches. State ids are multiples of 256, so ``state + byte`` is a unique transition key."""
        self._states: list[tuple[bytes, tuple[int, ...]]] = [(b"", (_NO_TOKEN,))]
        self._numbers: dict[tuple[bytes, tuple[int, ...]], int] = {}
        self._steps: dict[int, tuple[int, int, int]] = {}

    def _step(self, state: int, byte: int) -> tuple[int, int, int]:
        tail, last_tokens = self._states[state // 256]
        tail += bytes([byte])
        token_id, inner_length = self._last_token(self._merges.inner, tail, last_tokens)
        _, final_length = self._last_token(self._merges.final, tail, last_tokens)
        tail_start = next(
            start
            for start in range(len(tail) + 1)
            if tail[start:] in self._merges.beginnings
        )
        next_state = (tail[tail_start:], (*last_tokens, token_id)[tail_start:])
        if next_state not in self._numbers:
            self._numbers[next_state] = 256 * len(self._states)
            self._states.append(next_state)
        transition = self._steps[state + byte] = (
            self._numbers[next_state],
            inner_length,
            final_length,
        )
        return transition

    def _last_token(
        self, tokens: dict[bytes, int], tail: bytes, last_tokens: tuple[int, ...]
    ) -> tuple[int, int]:
        for start, previous_id in enumerate(last_tokens):
            token_id = tokens.get(tail[start:])
            if token_id is not None and (
                previous_id == _NO_TOKEN
                or self._merges.stay_apart(previous_id, token_id)
            ):
                return token_id, len(tail) - start
        raise ValueError(f"the vocabulary cannot spell {tail!r}")
