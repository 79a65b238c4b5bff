from __future__ import annotations

import numpy as np
import pytest

from tallylake.llm.keys import KeyIndex, sort_hashes


@pytest.mark.parametrize("size", [0, 1, 5_000])
def test_key_index_finds_only_indexed_keys(size):
    keys = np.random.default_rng(0).integers(1, 1 << 64, size + 5_000, np.uint64)
    positions = KeyIndex(keys[:size]).find(np.append(keys, np.uint64(0)))
    assert positions.tolist() == [*range(size), *[-1] * 5_001]


def test_sort_is_stable_for_hashes_differing_only_in_low_bits():
    hashes = np.array([5, 1 << 63, 4, 5, (1 << 63) + 1, 4, 1 << 63], np.uint64)
    order, sorted_hashes = sort_hashes(hashes)
    assert order.tolist() == [2, 5, 0, 3, 1, 6, 4] and sorted_hashes.tolist() == sorted(
        hashes.tolist()
    )
