"""Pre-tokenize texts into words as specified by a tokenizer file.

The file's own normalizer and pre-tokenizer are used to preserve their Unicode handling. Calling them is slow,
so texts are first split into short, frequently repeated segments at guaranteed pre-token boundaries.
"""

from __future__ import annotations

import json
import re
from string import ascii_letters

import numpy as np
from tokenizers import Tokenizer

_LATIN_LETTERS = ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PUNCTUATION = ".,;:!?"
# Covers the leading UTF-8 bytes of all Unicode whitespace characters.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_ASCII_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))


class PreTokenizer:
    """Runs the tokenizer stages that precede the model. Each fast path is enabled only if a probe validates it."""

    def __init__(self, spec: dict) -> None:
        empty_model_spec = spec | {
            "model": spec["model"] | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(empty_model_spec))
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        if not self._splits("ab", " cd") or any(" " in text for text in self._special):
            raise ValueError(
                "the tokenizer has words or special tokens that reach across spaces"
            )
        longest_first = sorted(self._special, key=len, reverse=True)
        self._at_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._marks = [
            ord(char)
            for char in _PUNCTUATION
            if self._splits("ab", char) and char not in "".join(self._special)
        ]

        prefix = "".join(self._words(" a"))
        self._spelling = {
            ord(char): "".join(self._words(f" a{char}"))[len(prefix) :]
            for char in _LATIN_LETTERS
        }
        self._spelling[ord(" ")] = prefix[:-1]
        probe = f" {_LATIN_LETTERS}{_LATIN_LETTERS[::-1]}"
        use_fast_path = self._words(probe) == [probe.translate(self._spelling)]
        use_fast_path &= not any(map(str.isalpha, self._special))
        self._is_plain_word = re.compile(
            f" [{_LATIN_LETTERS}]+" if use_fast_path else "(?!)"
        ).fullmatch

    def cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the sorted byte offsets of text boundaries, spaces before words and punctuation after words."""
        is_boundary = np.zeros(len(data) + 1, bool)
        space_offsets = np.flatnonzero(data[:-1] == 0x20)
        punct_offsets = np.flatnonzero(np.isin(data[1:], self._marks, kind="sort")) + 1
        is_boundary[space_offsets[~_MAY_BE_SPACE[data[space_offsets + 1]]]] = True
        is_boundary[punct_offsets[_IS_ASCII_LETTER[data[punct_offsets - 1]]]] = True
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def parts(self, segment: str) -> list[str | int]:
        """Split a segment into words (as strings) and special tokens (as ids)."""
        if self._is_plain_word(segment):
            return [segment.translate(self._spelling)]
        parts = []
        for i, text in enumerate(self._at_special.split(segment)):
            parts += [self._special[text]] if i % 2 else self._words(text)
        return parts

    def _words(self, text: str) -> list[str]:
        return [word for word, _ in self._pre_tokenize(self._normalize(text))]

    def _splits(self, left: str, right: str) -> bool:
        return self._words(left + right) == self._words(left) + self._words(right)
