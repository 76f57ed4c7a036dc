r"""Vectorized pre-tokenization of text batches for byte-level BPE.

The output matches GPT-2's split pattern,

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

but is computed with array operations on character classes. This is several times faster than regex
matching, and only the distinct pre-tokens are converted to Python objects.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

_CHAR_CLASS_PATTERN = regex.compile(r"(\s)|(\p{L})|(\p{N})|(.)")
_WHITESPACE_CLASS = 1
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class PreTokens:
    """Dictionary-encoded pre-tokens for a batch of texts.

    ``words`` holds the distinct pre-tokens and ``occurrences`` holds indices into ``words``. The
    pre-tokens of text ``i`` are ``occurrences[bounds[i]:bounds[i + 1]]``.
    """

    def __init__(self, texts: Sequence[str]):
        joined = "".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        starts = _starts(np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_offsets)
        data = joined.encode()
        is_first_byte = np.append(np.frombuffer(data, np.uint8) >> 6 != 0b10, True)
        byte_offsets = np.flatnonzero(is_first_byte)[starts].astype(np.int32)
        pretokens = pa.StringArray.from_buffers(
            len(starts) - 1, *map(pa.py_buffer, (byte_offsets, data))
        )
        encoded = pretokens.dictionary_encode()
        self.words: list[str] = encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        self.occurrences: np.ndarray = encoded.indices.to_numpy()
        self.bounds: np.ndarray = np.searchsorted(starts, text_offsets)


def concat_binary_segments(values: pa.Array, offsets: Sequence[int]) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive offsets."""
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values), b""
    )


def _starts(code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return each pre-token's start offset in code points, followed by the final end offset."""
    classes = _classify_chars(code_points)
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[text_offsets] = True
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]

    # The last whitespace character before a word is its own pre-token, unless it is a plain space,
    # which becomes the word's prefix.
    is_space = classes == _WHITESPACE_CLASS
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
    is_start[last_spaces] = True
    is_start[last_spaces + 1] = code_points[last_spaces] != ord(" ")

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for shift, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + shift]]
            matches = matches[code_points[matches + shift] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return np.flatnonzero(is_start)


def _classify_chars(code_points: np.ndarray) -> np.ndarray:
    alphabet = [*range(128), *np.unique(code_points[code_points >= 128]).tolist()]
    class_lookup = np.zeros(alphabet[-1] + 1, np.uint8)
    class_lookup[alphabet] = [
        _CHAR_CLASS_PATTERN.match(chr(code)).lastindex for code in alphabet
    ]
    return class_lookup.take(code_points)
