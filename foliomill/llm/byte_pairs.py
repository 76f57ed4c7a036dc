"""Byte-level BPE that encodes each distinct word in the corpus only once.

The pre-tokens ("words") of all texts are aggregated into one vocabulary and encoded there. Their
token ids are then joined back and sorted by position. Word frequencies are extremely skewed, so the
join is split in two: a bounded set of common words is broadcast, and only the occurrences of the
remaining rare words are exploded and shuffled.
"""

import base64
import heapq
from collections.abc import Callable, Mapping
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from foliomill.llm.batches import map_columns, map_slices, map_values
from foliomill.llm.pretokens import PreTokens, concat_binary_segments
from foliomill.llm.tables import select_unique_texts
from foliomill.llm.tokenizing import TOKEN_ID_DTYPE, pack_ids
from foliomill.workspace import materialize, scratch_scope

# Upper bound on the measured size of the broadcast words and their token ids.
COMMON_BYTES = 12 << 20
MIN_COMMON_COUNT = 4


class BytePairCodec:
    """BPE encoder and decoder backed by a rank file with one Base64 token and its rank per line."""

    def __init__(self, path: str | Path):
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}

    def encode(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``ids``, the token ids packed as little-endian uint32 binary.

        There are no special tokens, so a null or empty text produces no ids. See the package
        docstring for how document ids are handled.
        """
        return map_slices(*self._join_words(docs), "doc_id long, ids binary")

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Return the output of :meth:`encode` plus ``decoded``, computed on the same worker."""
        joined_df, assemble_ids = self._join_words(docs)
        tokens = self._token_table()

        def encode_and_decode(*columns: list) -> tuple:
            doc_ids, ids = assemble_ids(*columns)
            return doc_ids, ids, _decode_token_ids(tokens, ids.to_pylist())

        return map_slices(
            joined_df, encode_and_decode, "doc_id long, ids binary, decoded binary"
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token ids to bytes. Null decodes to empty bytes, an unknown id to U+FFFD.

        The token lookup table is as small as the rank file. It is shipped with the tasks and the
        ids are hash-joined to it in Arrow, so they are never exploded into rows.
        """
        decode_batch = partial(_decode_token_ids, self._token_table())
        return map_columns(decode_batch, "binary", F.coalesce(ids, F.lit(b"")))

    def _token_table(self) -> pa.RecordBatch:
        ranks = pa.array(self._ranks.values(), pa.uint32())
        return pa.record_batch({"id": ranks, "bytes": list(self._ranks)})

    def _join_words(self, docs: DataFrame) -> tuple[DataFrame, Callable]:
        """Return the texts joined to their rare-word ids, and a function to assemble all ids."""
        texts = select_unique_texts(docs)
        with scratch_scope(docs.sparkSession) as persist_result:
            vocabulary = materialize(self._vocabulary(texts))
            common_words = (
                vocabulary.filter(_common_word_filter(vocabulary))
                .select("word", "ids")
                .toArrow()
            )
            common = docs.sparkSession.sparkContext.broadcast(
                _build_hash_index(common_words)
            )
            explode_rare = partial(_explode_rare_words, common)
            rare_ids_df = persist_result(
                map_slices(
                    texts, explode_rare, "doc_id long, position int, word string"
                )
                .join(vocabulary, "word")
                .groupBy("doc_id")
                .agg(
                    F.sort_array(F.collect_list(F.struct("position", "ids"))).ids.alias(
                        "rare"
                    )
                )
            )
        # Compress the texts: they dominate this shuffle, and Spark's codec saves only a third.
        compressed_df = map_slices(texts, _compress_texts, "doc_id long, text binary")
        return compressed_df.join(rare_ids_df, "doc_id", "left"), partial(
            _assemble_token_ids, common
        )

    def _vocabulary(self, texts: DataFrame) -> DataFrame:
        """Return each distinct ``word`` with its ``count`` and packed token ``ids``."""
        partial_counts = map_slices(
            texts.select("text"), _count_pretokens, "word string, count long"
        )
        word_counts = partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        encode_word = partial(_encode_word, self._ranks)
        return word_counts.withColumn("ids", map_values(encode_word, "binary", "word"))


def merge_pairs(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Apply BPE merges (lowest rank first, then leftmost) and return token ids, in O(n log n)."""
    if word in ranks:
        return [ranks[word]]
    size, get_rank = len(word), ranks.get
    # Segments are indexed by start offset. One merged into its left neighbour has its end set to 0.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if ends[start] != middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := get_rank(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], start, end))
        if end < size and (rank := get_rank(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, end, ends[end]))
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end]


def _encode_word(ranks: Mapping[bytes, int], word: str) -> bytes:
    return pack_ids(merge_pairs(word.encode(), ranks))


def _common_word_filter(vocabulary: DataFrame) -> Column:
    """Build a predicate for the most frequent words whose total size fits in ``COMMON_BYTES``."""
    frequency_bin = F.floor(8 * F.log2("count"))
    n_bytes = F.sum(F.octet_length("word") + F.octet_length("ids"))
    frequent_words = vocabulary.filter(F.col("count") >= MIN_COMMON_COUNT)
    predicate, total_bytes = F.lit(False), 0
    for min_bin, bin_bytes in sorted(
        frequent_words.groupBy(frequency_bin).agg(n_bytes).collect(), reverse=True
    ):
        total_bytes += bin_bytes
        if total_bytes > COMMON_BYTES:
            break
        predicate = frequency_bin >= min_bin
    return predicate


def _hash_words(words: list[str]) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )


def _build_hash_index(table: pa.Table) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Return hashes, words and ids sorted by hash.

    A dict would use several times as much memory per worker.
    """
    hashes = _hash_words(table["word"].to_pylist())
    order = hashes.argsort()
    return hashes[order], *(
        table[name].take(order).combine_chunks() for name in ("word", "ids")
    )


def _lookup_common_ids(common: Broadcast, words: list[str]) -> pa.Array:
    """Return the packed token ids of each word, or null if it is not in the broadcast index."""
    hashes, common_words, ids = common.value
    indices = np.searchsorted(hashes, _hash_words(words))
    indices = pa.array(indices, mask=indices == len(hashes))
    is_match = pc.equal(common_words.take(indices), pa.array(words, pa.string()))
    return pc.if_else(is_match, ids.take(indices), None)


def _count_pretokens(texts: list) -> tuple:
    pretokens = PreTokens(texts)
    return pretokens.words, np.bincount(pretokens.occurrences)


def _explode_rare_words(common: Broadcast, doc_ids: list, texts: list) -> tuple:
    pretokens = PreTokens(texts)
    is_rare = np.asarray(_lookup_common_ids(common, pretokens.words).is_null())
    positions = np.flatnonzero(is_rare[pretokens.occurrences])
    text_indices = np.searchsorted(pretokens.bounds, positions, side="right") - 1
    words = pa.array(pretokens.words, pa.string()).take(
        pretokens.occurrences[positions]
    )
    return (
        np.take(doc_ids, text_indices),
        (positions - pretokens.bounds[text_indices]).astype(np.int32),
        words,
    )


def _compress_texts(doc_ids: list, texts: list) -> tuple:
    compressor = zstandard.ZstdCompressor()
    return doc_ids, [compressor.compress(text.encode()) for text in texts]


def _assemble_token_ids(
    common: Broadcast, doc_ids: list, texts: list, rare: list
) -> tuple:
    decompress = zstandard.ZstdDecompressor().decompress
    pretokens = PreTokens([decompress(text).decode() for text in texts])
    common_ids = _lookup_common_ids(common, pretokens.words)
    rare_ids = pa.array(
        [ids for doc_rare_ids in rare for ids in doc_rare_ids or ()], pa.binary()
    )
    # Occurrences missing from the broadcast index consume the joined rare-word ids in order.
    indices = pretokens.occurrences.copy()
    indices[np.asarray(common_ids.is_null())[indices]] = len(common_ids) + np.arange(
        len(rare_ids)
    )
    return doc_ids, concat_binary_segments(
        pa.concat_arrays([common_ids, rare_ids]).take(indices), pretokens.bounds
    )


def _decode_token_ids(tokens: pa.RecordBatch, packed: list) -> pa.Array:
    indices = pc.index_in(np.frombuffer(b"".join(packed), TOKEN_ID_DTYPE), tokens["id"])
    token_bytes = (
        tokens["bytes"].take(indices).fill_null("\N{REPLACEMENT CHARACTER}".encode())
    )
    return concat_binary_segments(
        token_bytes, np.cumsum([0, *map(len, packed)]) // TOKEN_ID_DTYPE.itemsize
    )
