"""Batch byte-pair encoding (BPE) by depth-first traversal of a trie of the words.

Dropping the last token of an encoding gives the encoding of the remaining prefix. One state per prefix,
the last token of its encoding, therefore describes all encodings, and words with a common prefix share those states.
The last token is the only token that ends at that position and is compatible with the state where it starts; two tokens
are compatible if their concatenation encodes to exactly those two. See Berglund and van der Merwe, "Formalizing BPE
Tokenization" (2023).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence

MAX_CACHED_PAIRS = 250_000
# Words rarely share longer prefixes. To save memory, longer words are attached to their node at this depth.
TRIE_DEPTH = 64
_START = -1
_WORD_END = -2


class MergeTrie:
    """BPE encoder built from ``(left, right, merged)`` token id triples, listed in merge order.

    Every token must come from a single merge of earlier tokens, as in any trained merge table. Merges that
    are unreachable because earlier ones always take precedence are skipped.
    """

    def __init__(self, merges: Iterable[Sequence[int]]) -> None:
        self._joined: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        self._rank: dict[int, int] = {}
        self._width: dict[int, int] = {}
        seen, unreachable = set(), set()
        for rank, (left, right, merged) in enumerate(merges):
            if merged in seen:
                raise ValueError(
                    f"merge {rank} makes a token that an earlier merge made or used"
                )
            seen.update((left, right, merged))
            if (
                left in unreachable
                or right in unreachable
                or not self._stay_apart(left, right)
            ):
                unreachable.add(merged)
                continue
            self._joined[left, right], self._parts[merged], self._rank[merged] = (
                merged,
                (left, right),
                rank,
            )
            self._width[merged] = self._width.get(left, 1) + self._width.get(right, 1)
        self._options: dict[int, dict[int, tuple | None]] = defaultdict(dict)

    def encode(self, words: Sequence[Sequence[int]]) -> list[list[int]]:
        """Return the token ids of each word. Words are given as sequences of base symbol ids."""
        root: dict = {}
        for word_index, word in enumerate(words):
            node = root
            for symbol in word[:TRIE_DEPTH]:
                if symbol not in node:
                    node[symbol] = {}
                node = node[symbol]
            node[_WORD_END] = (*node.get(_WORD_END, ()), word_index)
        if sum(map(len, self._options.values())) > MAX_CACHED_PAIRS:
            self._options.clear()

        # The last token of each prefix on the current path and that token's start offset, indexed by prefix length.
        last_tokens = [_START] * (max(map(len, words), default=0) + 1)
        token_starts = list(last_tokens)
        cache = self._options
        encodings = [[] for _ in words]

        def extend_prefix(length: int, token: int) -> None:
            """Compute the state of the prefix extended by one symbol, trying that symbol first, then longer tokens."""
            start, candidates = length, ()
            while True:
                try:
                    longer_tokens = cache[token][last_tokens[start]]
                except KeyError:
                    longer_tokens = cache[token][last_tokens[start]] = (
                        self._longer_tokens(last_tokens[start], token)
                    )
                if longer_tokens is None:
                    last_tokens[length + 1], token_starts[length + 1] = token, start
                    return
                candidates = longer_tokens + candidates
                (token, width), candidates = candidates[0], candidates[1:]
                start = length + 1 - width

        def finish_word(length: int, word_index: int) -> None:
            for symbol in words[word_index][TRIE_DEPTH:]:
                extend_prefix(length, symbol)
                length += 1
            tokens = encodings[word_index]
            while length:
                tokens.append(last_tokens[length])
                length = token_starts[length]
            tokens.reverse()

        def visit(node: dict, length: int) -> None:
            for symbol in node:
                if symbol == _WORD_END:
                    for word_index in node[symbol]:
                        finish_word(length, word_index)
                else:
                    extend_prefix(length, symbol)
                    visit(node[symbol], length + 1)

        visit(root, 0)
        return encodings

    def _longer_tokens(
        self, left: int, token: int
    ) -> tuple[tuple[int, int], ...] | None:
        """Return ``None`` if the two tokens are compatible, otherwise the ``(token, width)`` candidates to try instead.

        Every longer token that can end here merges a suffix token of the preceding state with a shorter candidate.
        """
        if self._stay_apart(left, token):
            return None
        suffixes = [left]
        while suffixes[-1] in self._parts:
            suffixes.append(self._parts[suffixes[-1]][1])
        candidates = (
            self._joined.get((suffix, token)) for suffix in reversed(suffixes)
        )
        return tuple(
            (merged, self._width[merged]) for merged in candidates if merged is not None
        )

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no cross-boundary merge takes precedence, by undoing both tokens' merges in reverse order."""
        rank_limit = math.inf
        while True:
            boundary_merge = self._joined.get((left, right))
            if boundary_merge is not None and self._rank[boundary_merge] < rank_limit:
                return False
            left_rank = self._rank.get(left, -1)
            right_rank = self._rank.get(right, -1)
            if left_rank > right_rank:
                rank_limit, left = left_rank, self._parts[left][1]
            elif right_rank >= 0:
                rank_limit = right_rank + 1
                right = self._parts[right][0]
            else:
                return True
