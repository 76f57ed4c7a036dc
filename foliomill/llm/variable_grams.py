"""A variable-length gram index for finding all word pairs at edit distance 1.

Based on Li, Wang and Yang, "VGRAM: improving performance of approximate queries on string
collections using variable-length grams" (2007).

1. The dictionary is a trie of grams, pruned below every infrequent gram. Common character sequences
   therefore produce long grams and rare ones short grams, which keeps the posting lists short.
2. Each padded word is decomposed into the longest gram at each position, skipping grams contained
   in the previous gram.
3. For each word and edit position, the decomposition bounds which grams the edit can affect.
   A matching word must appear in the posting lists of all unaffected grams.
4. Those posting lists are intersected by a single join on their combined key. No list is scanned,
   so the cost scales with the number of candidates rather than with the list lengths.
5. Every candidate pair is verified against the actual words.

The result is exact for any dictionary; the dictionary only affects performance.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.llm.batches import map_slices
from foliomill.operators.partitioning import partition_by
from foliomill.workspace import materialize

_PAD_CHAR = "\0"


@dataclass(frozen=True)
class GramSettings:
    """Gram length and frequency limits for the dictionary.

    A gram is extended from ``min_length`` up to ``max_length`` while it occurs more than
    ``rare_up_to`` times in the distinct words. At most ``max_frequent`` grams count as frequent,
    which caps the dictionary sent to each task at ``8 * max_frequent`` bytes.
    """

    min_length: int = 2
    max_length: int = 5
    rare_up_to: int = 32
    max_frequent: int = 1 << 20

    def __post_init__(self):
        if not 1 <= self.min_length < self.max_length:
            raise ValueError("gram lengths must satisfy 1 <= min_length < max_length")


class _PaddedWords:
    """Words concatenated into one padded buffer. A gram starts at every offset."""

    def __init__(self, words: Sequence[str], settings: GramSettings):
        self._settings = settings
        padding = _PAD_CHAR * (settings.max_length - 1)
        text = padding + padding.join(words) + padding
        self._letters = np.frombuffer(text.encode("utf-32-le"), "<u4")
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.starts = np.cumsum(self.lengths + len(padding)) - self.lengths
        self.word = np.repeat(np.arange(len(words)), self.lengths + len(padding))
        self.position = np.arange(len(self.word)) - self.starts[self.word]

    def gram_codes(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each allowed gram length with the hashes of the grams at every offset."""
        hashes = np.ones(len(self.word), np.uint64)
        for length in range(1, self._settings.max_length + 1):
            hashes = _mix64(hashes + self._letters[length - 1 :][: len(hashes)])
            if length >= self._settings.min_length:
                yield length, hashes


class _Grams(NamedTuple):
    word: np.ndarray
    position: np.ndarray
    length: np.ndarray
    code: np.ndarray


class GramDictionary:
    """The pruned trie, stored as the hashes of its internal nodes (the frequent grams)."""

    def __init__(self, frequent_hashes: np.ndarray, settings: GramSettings):
        # Append the maximum uint64 as a sentinel so searchsorted always returns a valid index.
        self._frequent = np.append(
            np.sort(frequent_hashes.view(np.uint64)), ~np.uint64(0)
        )
        self.settings = settings

    @classmethod
    def build(
        cls, words: DataFrame, settings: GramSettings = GramSettings()
    ) -> "GramDictionary":
        """Count the grams in the ``word`` column and prune the trie below the infrequent ones."""

        def count_grams(batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
            *extendable, _ = (
                hashes for _, hashes in _PaddedWords(batch, settings).gram_codes()
            )
            return np.unique(
                np.concatenate(extendable).view(np.int64), return_counts=True
            )

        frequent_grams = (
            map_slices(words.select("word"), count_grams, "code long, n long")
            .groupBy("code")
            .agg(F.sum("n").alias("n"))
            .filter(F.col("n") > settings.rare_up_to)
            .orderBy(F.desc("n"), "code")
            .limit(settings.max_frequent)
        )
        return cls(frequent_grams.select("code").toArrow()["code"].to_numpy(), settings)

    def decompose(self, word: str) -> list[tuple[int, str]]:
        """Return the ``(position, gram)`` pairs of a word. Padding is shown as ``#``."""
        grams = self._grams(_PaddedWords([word], self.settings))
        pad = self.settings.max_length
        padded = word.center(len(word) + 2 * pad, "#")
        spans = zip(grams.position.tolist(), grams.length.tolist())
        return [
            (position, padded[pad + position :][:length]) for position, length in spans
        ]

    def merge_keys(self, words: Sequence[str]) -> list[np.ndarray]:
        """Compute a join key for each possible edit of each word from the unaffected grams.

        Returns four columns: the word index, the key, the edit position, and whether the edit is
        an insertion rather than a substitution or deletion. When consecutive positions share a key,
        only the first is returned; the rest are less than ``max_length`` positions after it.
        """
        padded = _PaddedWords(words, self.settings)
        before, after = self._unaffected(padded)
        word_idx = np.repeat(np.arange(len(words)), padded.lengths + 1)
        edit_pos = np.arange(len(word_idx)) - np.searchsorted(word_idx, word_idx)
        length = padded.lengths[word_idx]
        start = padded.starts[word_idx]
        prefix_hash = before[start + edit_pos] - before[start]
        tables = []
        for is_insert in (False, True):
            suffix_hash = (
                after[start + length] - after[start + edit_pos + (not is_insert)]
            )
            key = (
                prefix_hash + suffix_hash + _mix64((length + is_insert).view(np.uint64))
            )
            is_new = (edit_pos == 0) | (key != np.roll(key, 1))
            columns = (
                word_idx,
                key.view(np.int64),
                edit_pos,
                np.full(len(word_idx), is_insert),
            )
            tables.append(
                [column[is_new & (edit_pos < length + is_insert)] for column in columns]
            )
        return list(map(np.concatenate, zip(*tables)))

    def _unaffected(self, padded: _PaddedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return two cumulative sums of gram keys, for the grams before and after an edit.

        The sums are indexed by the end and start of the offset range in which an edit affects the
        gram. A gram before an edit keeps its offset from the start of the word, and a gram after
        it keeps its offset from the end. Unless a gram has the maximum length, an edit immediately
        before it can cause the previous gram to subsume it.
        """
        grams = self._grams(padded)
        start = padded.starts[grams.word]
        length = padded.lengths[grams.word]
        first = grams.position - (grams.length < self.settings.max_length)
        end = grams.position + grams.length
        before, after = np.zeros((2, len(padded.word) + 2), np.uint64)
        prefix_keys = _mix64(grams.code + grams.position.view(np.uint64))
        suffix_keys = _mix64(~grams.code + (length - grams.position).view(np.uint64))
        np.add.at(before, (start + end)[end <= length], prefix_keys[end <= length])
        np.add.at(after, (start + first + 1)[first >= 0], suffix_keys[first >= 0])
        return before.cumsum(), after.cumsum()

    def _grams(self, padded: _PaddedWords) -> _Grams:
        n_offsets = len(padded.word)
        lengths = np.zeros(n_offsets, np.int64)
        hashes = np.zeros(n_offsets, np.uint64)
        active = np.arange(n_offsets)
        for length, all_hashes in padded.gram_codes():
            extended = all_hashes[active]
            lengths[active], hashes[active] = length, extended
            active = active[
                self._frequent[np.searchsorted(self._frequent, extended)] == extended
            ]
        ends_after_previous = np.diff(np.arange(n_offsets) + lengths, prepend=0) > 0
        mask = ends_after_previous & (padded.position + lengths > 0)
        return _Grams(
            padded.word[mask], padded.position[mask], lengths[mask], hashes[mask]
        )


def find_one_edit_pairs(
    words: DataFrame, settings: GramSettings = GramSettings()
) -> DataFrame:
    """Find all row pairs whose ``word`` differs by one inserted, deleted or substituted code point.

    Each pair is returned once, as the structs ``one`` and ``other``. Null words never match.
    """
    rows = words.filter(F.isnotnull("word")).select(F.struct("*").alias("row"), "word")
    rows_with_id = materialize(
        partition_by(rows, "word").select(
            "row", F.monotonically_increasing_id().alias("id")
        )
    )
    candidates = _generate_candidates(rows_with_id.select("id", "row.word"), settings)
    return (
        candidates.join(
            rows_with_id.toDF("other", "other_id").hint("merge"), "other_id"
        )
        .join(rows_with_id.toDF("one", "id").hint("merge"), "id")
        .filter(
            _is_one_edit_apart(
                F.col("one.word"), F.col("other.word"), settings.max_length
            )
        )
        .dropDuplicates(["id", "other_id"])
        .select("one", "other")
    )


def _generate_candidates(words: DataFrame, settings: GramSettings) -> DataFrame:
    """Return ``id``, ``other_id`` pairs sharing all grams unaffected by an edit near ``place``."""
    dictionary = GramDictionary.build(words, settings)

    def compute_join_keys(ids: list[int], batch: list[str]) -> list[np.ndarray]:
        word_idx, key, edit_pos, is_insert = dictionary.merge_keys(batch)
        return [np.array(ids)[word_idx], key, edit_pos.astype(np.int32), is_insert]

    keys = map_slices(
        words, compute_join_keys, "id long, key long, place int, inserts boolean"
    )
    edits = materialize(keys)
    left = partition_by(edits.filter(~F.col("inserts")).drop("inserts"), "key")
    right = partition_by(
        edits.select(F.col("id").alias("other_id"), "key", "inserts"), "key"
    )
    joined = left.join(right.hint("merge"), "key")
    is_canonical_order = F.col("inserts") | (F.col("id") < F.col("other_id"))
    return joined.filter(is_canonical_order).select("id", "other_id", "place")


def _is_one_edit_apart(word: Column, other: Column, width: int) -> Column:
    """Check whether ``other`` is ``word`` with one character substituted or deleted.

    The edit must fall in the window of ``width`` characters starting at ``place``. Edit distance is
    only computed on that window, so the check takes linear time even for very long words.
    """
    edit_pos = F.col("place")
    len_diff = F.length(word) - F.length(other)
    window = F.substr(word, edit_pos + 1, F.lit(width))
    other_window = F.substr(other, edit_pos + 1, width - len_diff)
    return (
        len_diff.between(0, 1)
        & (F.left(word, edit_pos) == F.left(other, edit_pos))
        & (
            F.substr(word, edit_pos + width + 1)
            == F.substr(other, edit_pos + width + 1 - len_diff)
        )
        & (F.levenshtein(window, other_window) == 1)
    )


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
