"""Keyed permutations of bounded integers, and format-preserving permutations of strings.

Based on Black and Rogaway, "Ciphers with Arbitrary Finite Domains" (CT-RSA 2002): a Feistel network over the
smallest square that contains the domain, with cycle walking until the result falls inside the domain.
"""

from __future__ import annotations

import hashlib
import hmac
import math
from collections.abc import Sequence

FEISTEL_ROUNDS = 10


class Permutation:
    """Maps each value to its successor in a secret cyclic order, or to its predecessor if ``backward``.

    The Feistel network defines the order. Unlike direct encryption, stepping through it has no fixed points
    in a domain of two or more values. Each ``tweak`` gives an independent order.
    """

    def __init__(self, key: bytes, backward: bool = False) -> None:
        if not key:
            raise ValueError("the key is empty")
        self._key = key
        self._step = -1 if backward else 1

    def number(self, value: int, size: int, tweak: str) -> int:
        """Permute an integer in the range 0 to ``size`` - 1."""
        subkey = hmac.digest(self._key, f"{tweak}/{size:x}".encode(), "sha256")
        position = _feistel(subkey, value, size, inverse=False)
        return _feistel(subkey, (position + self._step) % size, size, inverse=True)

    def characters(self, text: str, alphabets: Sequence[str], tweak: str) -> str:
        """Permute all characters jointly, each within its alphabet. Characters in no alphabet are unchanged."""
        positions = [
            (i, alphabet)
            for i, char in enumerate(text)
            for alphabet in alphabets
            if char in alphabet
        ]
        value, size = 0, 1
        for i, alphabet in positions:
            value = value * len(alphabet) + alphabet.index(text[i])
            size = size * len(alphabet)
        value = self.number(value, size, tweak)
        chars = list(text)
        for i, alphabet in reversed(positions):
            value, digit = divmod(value, len(alphabet))
            chars[i] = alphabet[digit]
        return "".join(chars)


def _feistel(subkey: bytes, value: int, size: int, inverse: bool) -> int:
    modulus = math.isqrt(size - 1) + 1
    num_bytes = modulus.bit_length() // 8 + 1

    def round_function(round_index: int, half: int) -> int:
        digest = hashlib.shake_256(
            subkey + bytes([round_index]) + half.to_bytes(num_bytes, "big")
        ).digest(num_bytes + 16)
        return int.from_bytes(digest, "big")

    while True:
        left, right = divmod(value, modulus)
        for round_index in range(FEISTEL_ROUNDS):
            if inverse:
                left, right = (
                    right - round_function(FEISTEL_ROUNDS - 1 - round_index, left)
                ) % modulus, left
            else:
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
        value = left * modulus + right
        if value < size:
            return value
