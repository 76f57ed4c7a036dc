"""Word tokenization, shingling (word n-grams) and 64-bit hashing.

Words are split on ASCII whitespace, and only the letters A-Z are lowercased.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

# The increment and the two multipliers of the SplitMix64 generator. All are odd.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
SPLITMIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * SPLITMIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * SPLITMIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def words(text: str) -> list[bytes]:
    return text.encode().lower().split()


def hash_words(text: str) -> np.ndarray:
    tokens = words(text)
    return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))


class RollingHasher:
    """Polynomial rolling hash that uses prefix sums to hash any word span in constant time."""

    def __init__(self, word_hashes: np.ndarray, base: int = GOLDEN_GAMMA):
        self._sums = np.zeros(len(word_hashes) + 1, np.uint64)
        np.cumsum(word_hashes * _powers(base, len(word_hashes)), out=self._sums[1:])
        self._rewind = _powers(pow(base, -1, 1 << 64), len(word_hashes))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64((self._sums[ends] - self._sums[starts]) * self._rewind[starts])

    def sliding(self, width: int) -> np.ndarray:
        """Return the hash of each sliding window of ``width`` words, in order."""
        window_sums = self._sums[width:] - self._sums[:-width]
        return mix64(window_sums * self._rewind[: len(window_sums)])


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


def shingle_set(text: str, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct shingles of ``width`` words.

    A text with fewer words yields a single shingle, and a text with no words yields an empty set.
    """
    tokens = words(text)
    return set(zip(*(tokens[shift:] for shift in range(min(width, len(tokens))))))


def hash_shingles(text: str, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of the shingles defined by :func:`shingle_set`."""
    word_hashes = shingle_hashes = hash_words(text)
    for shift in range(1, min(width, len(word_hashes))):
        shingle_hashes = shingle_hashes[:-1] * GOLDEN_GAMMA + word_hashes[shift:]
    shingle_hashes = np.sort(mix64(shingle_hashes))
    return np.concatenate(
        [
            shingle_hashes[:1],
            shingle_hashes[1:][shingle_hashes[1:] != shingle_hashes[:-1]],
        ]
    )
