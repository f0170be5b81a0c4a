import numpy as np
import pytest

from reeltally.llm.seeding import _unpack, in_packs
from reeltally.llm.words import _FIRST, mix, sliding_hashes


def test_buffered_slices_are_merged_into_one_pack_per_bucket():
    seeds = np.arange(4000).reshape(4, 1000)
    parts = [(part[0] % 50, part) for part in np.split(seeds, 20, axis=1)]
    packs = [
        (bucket, _unpack(pack, 4))
        for batch in in_packs(parts, 400)
        for bucket, pack in zip(*batch)
    ]
    assert len(packs) == 3 * 50 and all(
        (pack[0] % 50 == bucket).all() for bucket, pack in packs
    )
    assert sorted(np.hstack([pack for _, pack in packs]).T.tolist()) == seeds.T.tolist()


@pytest.mark.parametrize("width", [1, 4, 7, 50, 60, 61])
def test_rolling_hashes_match_polynomial_hash_of_each_window(width):
    words = np.random.default_rng(1).integers(0, 2**32, 60).astype("<u4")
    windows = [words[start : start + width].tolist() for start in range(61 - width)]
    sums = [
        sum(word * int(_FIRST) ** power for power, word in enumerate(window[::-1]))
        % 2**64
        for window in windows
    ]
    assert (
        sliding_hashes(words, width).tolist() == mix(np.array(sums, np.uint64)).tolist()
    )
