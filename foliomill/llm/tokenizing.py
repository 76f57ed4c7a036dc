"""Encode text as token IDs using a vocabulary file from the ``tokenizers`` library.

Token IDs are packed into binary values as little-endian uint32. Spark can shuffle and hash these
without unpacking them, and ``numpy.frombuffer(ids, TOKEN_ID_DTYPE)`` reads them without copying.
"""

import json
import os
import struct
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from foliomill.llm.pretokens import PreTokens, concat_binary_segments

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 600_000

# The character that represents a space in a byte-level vocabulary.
_SPACE_BYTE = "Ġ"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder, name)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TextEncoder:
    """Encodes texts and appends ``end_id`` to each. Special tokens are treated as plain text.

    The vocabulary file is read once at construction and serialized to tasks with the encoder.
    Byte-level vocabularies encode each pre-token independently, so tasks cache the result for each
    distinct pre-token, which is several times faster. Other vocabularies encode whole texts.
    """

    def __init__(self, path: str | Path, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end = pack_ids([end_id])
        self._by_word = _is_plain_byte_level(json.loads(self._definition))
        self._known: dict[str, bytes] = {}
        vocab = Tokenizer.from_str(self._definition).get_vocab()
        self._after_space = np.array(
            [vocab[token] for token in vocab if token[0] == _SPACE_BYTE]
        )
        self.max_id = max(end_id, *vocab.values())

    def __call__(self, texts: list[str]) -> list[bytes]:
        if not self._by_word:
            return [ids + self._end for ids in self._encode(texts)]
        cache = self._known
        if len(cache) > MAX_CACHED_WORDS:
            cache.clear()
        pretokens = PreTokens(texts)
        encoded_words = list(map(cache.get, pretokens.words))
        for cache_misses in batched(
            [word for word, ids in zip(pretokens.words, encoded_words) if not ids], 1024
        ):
            self._learn(cache_misses)
        encoded_words = [
            ids or cache[word] for word, ids in zip(pretokens.words, encoded_words)
        ]
        ids = pa.array(encoded_words, pa.binary()).take(pretokens.occurrences)
        return [
            packed + self._end
            for packed in concat_binary_segments(ids, pretokens.bounds).to_pylist()
        ]

    def _learn(self, words: Sequence[str]) -> None:
        """Encode ``words`` and cache their token IDs.

        Space-prefixed words are encoded as a single text, then split at the space-prefixed tokens.
        """
        space_prefixed = [
            word for word in words if word[0] == " " and not word.isspace()
        ]
        (packed,) = self._encode(["".join(space_prefixed)])
        word_starts = np.flatnonzero(
            np.isin(np.frombuffer(packed, TOKEN_ID_DTYPE), self._after_space)
        )
        byte_ranges = pairwise(
            [*(word_starts * TOKEN_ID_DTYPE.itemsize).tolist(), len(packed)]
        )
        self._known.update(
            zip(space_prefixed, [packed[start:end] for start, end in byte_ranges])
        )
        uncached = [word for word in words if word not in self._known]
        self._known.update(zip(uncached, self._encode(uncached)))

    def _encode(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [pack_ids(encoding.ids) for encoding in encodings]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["normalizer"]
        and all(token["special"] for token in config["added_tokens"])
    )
