"""Tokenise a batch of texts into words and compute their 64-bit hashes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
The letters A to Z are lowercased before hashing. Two different words collide with probability 2^-64.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallylake.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    sum_runs,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class Words(NamedTuple):
    """Each word's hash and byte range in the concatenated texts; ``offsets`` delimits the words of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split the texts into words and hash each word; a null text yields no words."""
    data, byte_offsets = flatten_bytes(texts)
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 0x04)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    lowercased = data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(0x20)
    return Words(
        _hash_spans(lowercased, starts, ends - starts),
        starts,
        ends,
        np.searchsorted(starts, byte_offsets),
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span in 8-byte chunks; most words fit in a single chunk."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, tail_counts)
    offsets = 8 * concat_ranges(1, tail_counts)
    tail_chunks = (
        chunks[starts[span_ids] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
    )
    tail_hashes = mix64(
        mix64(tail_chunks) + offsets.astype(np.uint64) * GOLDEN_RATIO_64
    )
    hashes[long_spans] += sum_runs(
        tail_hashes, lengths_to_offsets(tail_counts), np.uint64
    )
    return mix64(hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles, and the offsets of each text's set.

    A text with fewer than ``width`` words yields one shingle of all its words; a text without words yields none.
    """
    words = split_words(texts)
    word_counts = np.diff(words.offsets)
    # Zero-pad each text so that a short text's only shingle does not include words from the next text.
    padded_offsets = lengths_to_offsets(word_counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for position in range(width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded[position : position + len(window_hashes)]

    sizes = np.where(word_counts > 0, np.maximum(word_counts - width + 1, 1), 0)
    shingles = mix64(window_hashes[concat_ranges(padded_offsets[:-1], sizes)])
    offsets = lengths_to_offsets(sizes)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return shingles[is_first_occurrence[:-1]], lengths_to_offsets(
        sum_runs(is_first_occurrence[:-1], offsets)
    )
