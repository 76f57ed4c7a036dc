"""Deduplicate long passages that already appear in an earlier document.

Texts are split into units, which are normalised, hashed and grouped by digest across the whole
corpus. The earliest occurrence of each unit is kept and the others are removed.

The first pass uses paragraphs (lines) as units. It misses passages pasted into the middle of a
paragraph or wrapped differently, so a second pass uses word n-grams. Hashing every n-gram would
shuffle several times the size of the corpus. Instead, the first pass also groups sparse anchors,
selected so that equal n-grams contain the same anchor (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003), and only n-grams with a duplicated anchor are hashed.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions.columns import unique_column_name
from foliomill.llm.batches import map_slices, map_values, stack_keyed_tables
from foliomill.llm.groups import skew_join_groups
from foliomill.llm.shingles import SPLITMIX_MULTIPLIERS, RollingHasher, hash_words
from foliomill.llm.tables import select_texts, deduplicate_by_key
from foliomill.operators.joins import broadcast_if_small, prefilter_by_keys
from foliomill.workspace import materialize, scratch_scope

# A unit is ``n_words`` words from ``start``. Its 96-bit digest is split into ``high`` and ``low``.
_UNIT_SCHEMA = (
    "doc_id long, high long, low int, start int, n_words int, seen_before boolean"
)
_SPANS_TYPE = "struct<start: array<int>, end: array<int>>"
_TRIMMED_TEXT_TYPE = (
    "struct<text: string, removed: array<struct<begin: long, end: long>>>"
)
_IS_WHITESPACE = np.array([bytes([code]).isspace() for code in range(256)])


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 50, lines_only: bool = False
) -> DataFrame:
    """Remove duplicate lines, and passages shared by multiple documents, from ``text``.

    Both must be at least ``min_words`` long. With ``lines_only``, only whole lines are checked.
    The first occurrence in the smallest ``doc_id`` is kept. Passages are compared word by word,
    ignoring ASCII whitespace differences and ASCII case. For content repeated only within a single
    document, whole lines are removed and other passages are kept.

    Adds ``removed``, the half-open ``(begin, end)`` spans in code points of the original text, and
    their total length ``n_removed_chars``. Spans start and end on word boundaries, and all other
    characters are preserved. A document is kept even if all its words are removed. See the package
    docs for the handling of null texts, ids and other columns.

    The spans are broadcast if their measured size is small enough. The full set of texts is
    shuffled only when it is not.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    docs = deduplicate_by_key(docs)
    temp_col = unique_column_name(docs, "cut")
    duplicate_spans = _find_duplicate_spans(
        select_texts(docs), _UnitSplitter(min_words, lines_only)
    ).toDF("doc_id", temp_col)
    n_removed = F.aggregate(
        "removed", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.begin
    )
    return (
        docs.join(broadcast_if_small(duplicate_spans), "doc_id", "left")
        .withColumn(
            temp_col,
            map_values(
                _remove_word_spans,
                _TRIMMED_TEXT_TYPE,
                "text",
                f"{temp_col}.start",
                f"{temp_col}.end",
            ),
        )
        .withColumns({"text": F.col(temp_col).text, "removed": F.col(temp_col).removed})
        .withColumn("n_removed_chars", n_removed)
        .drop(temp_col)
    )


@dataclass(frozen=True)
class _UnitSplitter:
    """Splits a batch of texts into hashed units."""

    min_words: int
    lines_only: bool

    @property
    def anchor_words(self) -> int:
        return self.min_words // 2

    def paragraphs_and_anchors(self, doc_ids: list, texts: list) -> list:
        tables = []
        for text in texts:
            hashes = hash_words(text)
            word_counts = np.array(
                [len(line.split()) for line in text.encode().split(b"\n")]
            )
            is_long = word_counts >= self.min_words
            anchors = np.unique(self._anchor_of_each_run(hashes))
            starts = np.concatenate(
                [(word_counts.cumsum() - word_counts)[is_long], anchors]
            )
            word_counts = np.concatenate(
                [word_counts[is_long], np.full(len(anchors), self.anchor_words)]
            )
            tables.append(_build_unit_columns(hashes, starts, word_counts))
        return stack_keyed_tables(doc_ids, tables)

    def runs(self, doc_ids: list, *columns: list) -> list:
        """Return the n-grams with a duplicated anchor and a word outside the removed paragraphs."""
        tables = []
        for text, anchors, removed_starts, removed_ends in zip(*columns):
            hashes = hash_words(text)
            starts = np.flatnonzero(np.isin(self._anchor_of_each_run(hashes), anchors))
            retained_cumsum = np.append(
                0, np.cumsum(~_coverage_mask(len(hashes), removed_starts, removed_ends))
            )
            starts = starts[
                retained_cumsum[starts + self.min_words] > retained_cumsum[starts]
            ]
            tables.append(
                _build_unit_columns(
                    hashes, starts, np.full(len(starts), self.min_words)
                )
            )
        return stack_keyed_tables(doc_ids, tables)

    def _anchor_of_each_run(self, hashes: np.ndarray) -> np.ndarray:
        """Return the start index of the minimum-hash anchor in each window of ``min_words``."""
        if self.lines_only or len(hashes) < self.min_words:
            return np.empty(0, np.int64)
        anchor_hashes = RollingHasher(hashes).sliding(self.anchor_words)
        windows = sliding_window_view(
            anchor_hashes, self.min_words - self.anchor_words + 1
        )
        chunks = np.array_split(windows, len(windows) // 2**16 + 1)
        return np.concatenate([chunk.argmin(axis=1) for chunk in chunks]) + np.arange(
            len(windows)
        )


def _find_duplicate_spans(texts: DataFrame, splitter: _UnitSplitter) -> DataFrame:
    """Return ``doc_id`` and the word spans to remove, merged into one span per passage."""
    span = F.struct("start", (F.col("start") + F.col("n_words")).alias("end"))
    is_anchor = F.col("n_words") < splitter.min_words
    with scratch_scope(texts.sparkSession) as materialize_result:
        with scratch_scope(texts.sparkSession) as materialize_matches:
            first_pass_units = map_slices(
                texts, splitter.paragraphs_and_anchors, _UNIT_SCHEMA
            )
            shared_units = _find_shared_units(first_pass_units, is_line=~is_anchor)
            matches = materialize_matches(
                shared_units.groupBy("doc_id").agg(
                    F.collect_list(F.when(is_anchor, F.col("start"))).alias("anchors"),
                    F.collect_list(F.when(~is_anchor & F.col("is_repeat"), span)).alias(
                        "cuts"
                    ),
                )
            )
        candidates = prefilter_by_keys(texts, matches, "doc_id").join(
            matches.hint("merge"), "doc_id"
        )
        candidates = candidates.select(
            "doc_id", "text", "anchors", "cuts.start", "cuts.end"
        )
        shared_ngrams = _find_shared_units(
            map_slices(candidates, splitter.runs, _UNIT_SCHEMA), is_line=F.lit(False)
        )
        paragraph_spans = matches.select("doc_id", F.explode("cuts").alias("span"))
        spans = paragraph_spans.union(
            shared_ngrams.filter("is_repeat").select("doc_id", span)
        )
        spans_by_doc = spans.groupBy("doc_id").agg(
            F.collect_list("span").alias("spans")
        )
        merged_spans = map_values(_merge_spans, _SPANS_TYPE, "spans.start", "spans.end")
        return materialize_result(
            spans_by_doc.select("doc_id", merged_spans.alias("spans"))
        )


def _find_shared_units(units: DataFrame, is_line: Column) -> DataFrame:
    """Return lines that occur more than once and other units that occur in multiple documents.

    All but the earliest occurrence of each are flagged as ``is_repeat``.
    """
    units = materialize(units)
    digest_stats = units.groupBy("high", "low").agg(
        F.min("doc_id").alias("earliest"),
        F.max("doc_id").alias("latest"),
        F.count("*").alias("n_rows"),
        F.bool_or(is_line).alias("is_line"),
    )
    has_duplicates = (F.col("earliest") < F.col("latest")) | (
        F.col("is_line") & (F.col("n_rows") > 1)
    )
    shared_digests = materialize(
        digest_stats.filter(has_duplicates).drop("latest", "is_line")
    )
    is_repeat = (F.col("doc_id") > F.col("earliest")) | F.col("seen_before")
    return skew_join_groups(units, shared_digests, "high", "low").withColumn(
        "is_repeat", is_repeat
    )


def _build_unit_columns(
    hashes: np.ndarray, starts: np.ndarray, word_counts: np.ndarray
) -> tuple:
    """Build the unit columns for one text.

    A unit is ``seen_before`` if an identical unit precedes it without overlapping it.
    """
    high = RollingHasher(hashes).between(starts, starts + word_counts).view(np.int64)
    low = (
        RollingHasher(hashes, SPLITMIX_MULTIPLIERS[0])
        .between(starts, starts + word_counts)
        .astype(np.int32)
    )
    _, first_index, inverse = np.unique(high, return_index=True, return_inverse=True)
    seen_before = starts[first_index[inverse]] + word_counts <= starts
    return high, low, starts.astype(np.int32), word_counts.astype(np.int32), seen_before


def _coverage_mask(n_words: int, starts: list, ends: list) -> np.ndarray:
    start_counts, end_counts = (
        np.bincount(np.int64(indices), minlength=n_words + 1)
        for indices in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _find_true_runs(mask: np.ndarray) -> np.ndarray:
    """Return a ``(begin, end)`` row for each run of consecutive true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _merge_spans(starts: list, ends: list) -> tuple:
    return tuple(_find_true_runs(_coverage_mask(max(ends), starts, ends)).T.tolist())


def _remove_word_spans(
    text: str | None, starts: list | None, ends: list | None
) -> tuple:
    if not starts:
        return text or "", []
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    word_offsets = _find_true_runs(~_IS_WHITESPACE[np.minimum(code_points, 255)])
    removed_spans = _find_true_runs(_coverage_mask(len(word_offsets), starts, ends))
    begins, ends = (
        word_offsets[removed_spans[:, 0], 0].tolist(),
        word_offsets[removed_spans[:, 1] - 1, 1].tolist(),
    )
    remaining_text = "".join(
        text[a:b] for a, b in zip([0, *ends], [*begins, len(text)])
    )
    return remaining_text, list(zip(begins, ends))
