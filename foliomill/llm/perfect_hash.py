"""A minimal perfect hash function for one block of 64-bit keys.

Each level is a bit array. A key is assigned to the first level where it does not collide with
another unassigned key, and its index is the rank of its bit (the number of set bits before it).
This takes about 3.3 bits per key and 1.6 probes per lookup (Limasset et al., "Fast and scalable
minimal perfect hashing for massive key sets", 2017).
"""

import numpy as np

from foliomill.llm.shingles import GOLDEN_GAMMA, mix64

_WORD_DTYPE = np.dtype("<u8")
_BITS_PER_KEY = 2


class PerfectHash:
    """Maps the ``n`` keys it was built from to unique indices from 0 to ``n - 1``."""

    def __init__(self, data: bytes):
        """Load ``data`` as 64-bit words: the level count, each level's size, then the bit arrays."""
        self.data = data
        words = np.frombuffer(data, _WORD_DTYPE)
        self._level_bits = words[1 : 1 + words[0]].tolist()
        self._words = words[1 + words[0] :]
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._set_before = popcounts.cumsum() - popcounts

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        keys = np.unique(keys)
        levels = []
        while len(keys):
            n_bits = -(-_BITS_PER_KEY * len(keys) // 64) * 64
            positions = _bit_positions(keys, len(levels), n_bits).astype(np.int64)
            levels.append(np.bincount(positions, minlength=n_bits) == 1)
            keys = keys[~levels[-1][positions]]
        header = np.array([len(levels), *map(len, levels)], _WORD_DTYPE)
        return cls(
            b"".join(
                [header, *(np.packbits(bits, bitorder="little") for bits in levels)]
            )
        )

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key. An unknown key maps to -1 or to another key's index."""
        indices = np.full(len(keys), -1)
        unresolved, level_offset = np.arange(len(keys)), 0
        for level, n_bits in enumerate(self._level_bits):
            word_index, bit_index = np.divmod(
                _bit_positions(keys[unresolved], level, n_bits) + level_offset, 64
            )
            words = self._words[word_index]
            is_set = (words >> bit_index) & 1 == 1
            ranks = self._set_before[word_index] + np.bitwise_count(
                words & ((1 << bit_index) - 1)
            )
            indices[unresolved[is_set]] = ranks[is_set]
            unresolved = unresolved[~is_set]
            level_offset = level_offset + n_bits
            if not len(unresolved):
                break
        return indices


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    return mix64(keys.view(np.uint64) + (level + 1) * GOLDEN_GAMMA % 2**64) % n_bits
