"""Line-level deduplication to remove boilerplate, using only DataFrame functions.

Duplicate detection shuffles line hashes, never text. It produces one small bitmap per affected
document, which can be stored and applied later.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomill.functions.columns import let, unique_column_name
from foliomill.llm.groups import select_hot_groups
from foliomill.llm.tables import select_texts, deduplicate_by_key
from foliomill.operators.joins import broadcast_if_small
from foliomill.workspace import materialize, scratch_scope

_LINES_PER_WORD = 64
_KEEP_ALL_MASK = -1


def compute_keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Return ``doc_id`` and a ``keep`` bitmap for each document with at least one dropped line.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and A-Z
    lowercased. If a key has at least ``min_chars`` characters and occurs in at least ``min_docs``
    documents, only the document with the highest id keeps it, and keeps every occurrence.

    The bitmap has one bit per line, set if the line is kept, packed into 64-bit words. All-ones
    words are run-length encoded: each entry represents ``n_full`` such words followed by the word
    ``bits``, and every word after the last entry is all ones.
    """
    return _build_bitmaps(
        deduplicate_by_key(docs.select("doc_id", "text")), min_chars, min_docs
    )


def remove_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """Filter ``text`` with :func:`compute_keep_bitmaps`, and add ``n_lines`` and ``n_dropped``.

    A null or empty text counts as one empty line. A document whose lines are all dropped is kept
    with an empty text. See the package docstring for how ids and other columns are handled.

    The bitmaps are broadcast if their measured size is small enough, up to about a million affected
    documents. Above that, the join shuffles the texts once by id.
    """
    docs = deduplicate_by_key(docs)
    temp_col = unique_column_name(docs, "kept")
    bitmaps = broadcast_if_small(
        _build_bitmaps(docs, min_chars, min_docs).toDF("doc_id", temp_col)
    )
    n_lines = F.size(_split_lines("text")).cast("long")
    return (
        docs.join(bitmaps, "doc_id", "left")
        .withColumns(
            {
                "n_lines": n_lines,
                temp_col: filter_lines_by_bitmap("text", F.col(temp_col)),
            }
        )
        .withColumn("n_dropped", F.col("n_lines") - F.size(temp_col))
        .withColumn("text", F.array_join(temp_col, "\n"))
        .drop(temp_col)
    )


def filter_lines_by_bitmap(text: Column | str, bitmap: Column) -> Column:
    """Return an array of the lines of ``text`` that ``bitmap`` keeps. A null bitmap keeps all."""

    def decode_entry(entry: Column) -> Column:
        full_words = F.array_repeat(F.lit(_KEEP_ALL_MASK).cast("long"), entry.n_full)
        return F.concat(full_words, F.array(entry.bits))

    def is_kept(words: Column, line_no: Column) -> Column:
        word = F.coalesce(F.get(words, _word_no(line_no)), F.lit(_KEEP_ALL_MASK))
        return F.bit_get(word, line_no % _LINES_PER_WORD) == 1

    return let(
        F.flatten(F.transform(bitmap, decode_entry)),
        lambda words: F.filter(
            _split_lines(text), lambda _, line_no: is_kept(words, line_no)
        ),
    )


def _split_lines(text: Column | str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _word_no(line_no: Column) -> Column:
    return (line_no / _LINES_PER_WORD).cast("int")


def _build_bitmaps(docs: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    with scratch_scope(docs.sparkSession) as persist_result:
        lines = materialize(_hash_lines(select_texts(docs), min_chars))
        hot_keys = F.broadcast(materialize(_hot_keys(lines)))
        non_skewed_lines = _with_first_occurrence(
            lines.join(hot_keys, "key", "left_anti")
        )
        lines_with_stats = non_skewed_lines.unionByName(lines.join(hot_keys, "key"))
        is_dropped = (F.col("n_docs") >= min_docs) & (
            F.col("doc_id") != F.col("holder")
        )
        return persist_result(_encode_bitmaps(lines_with_stats.filter(is_dropped)))


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    key = F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
    return (
        texts.select(
            "doc_id", F.posexplode(_split_lines("text")).alias("line_no", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(string.whitespace)))
        .filter(F.length("line") >= min_chars)
        .select(F.unhex(F.md5(key)).alias("key"), "doc_id", "line_no")
    )


def _with_first_occurrence(lines: DataFrame) -> DataFrame:
    """Add each key's highest document id (``holder``) and distinct document count (``n_docs``).

    Lines are range-partitioned by key and sorted by descending document id, then line number. The
    range exchange is the only shuffle, as it already gives the windows the partitioning they need.
    """
    ordered_window = Window.partitionBy("key").orderBy(F.desc("doc_id"), "line_no")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        lines.repartitionByRange("key")
        .sortWithinPartitions("key", F.desc("doc_id"), "line_no")
        .withColumn(
            "new_doc", ~F.lag("doc_id").over(ordered_window).eqNullSafe(F.col("doc_id"))
        )
        .select(
            *lines.columns,
            F.first("doc_id").over(unbounded_window).alias("holder"),
            F.count_if("new_doc").over(unbounded_window).alias("n_docs"),
        )
    )


def _hot_keys(lines: DataFrame) -> DataFrame:
    """Compute ``holder`` and ``n_docs`` for hot keys, using partial aggregation to avoid skew."""
    key_counts = lines.groupBy("key").agg(F.count("*").alias("n_rows"))
    return (
        lines.join(
            F.broadcast(select_hot_groups(key_counts, ["key"])), "key", "left_semi"
        )
        .groupBy("key")
        .agg(
            F.max("doc_id").alias("holder"), F.count_distinct("doc_id").alias("n_docs")
        )
    )


def _encode_bitmaps(dropped_lines: DataFrame) -> DataFrame:
    line_no, words = F.col("line_no"), F.col("words")
    line_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), line_no % _LINES_PER_WORD
    )

    def encode_entry(word: Column, index: Column) -> Column:
        prev_word_no = F.coalesce(F.get(words, index - 1).word_no, F.lit(-1))
        return F.struct(
            (word.word_no - prev_word_no - 1).alias("n_full"), word.bits.alias("bits")
        )

    return (
        dropped_lines.groupBy("doc_id", _word_no(line_no).alias("word_no"))
        .agg(F.bitwise_not(F.bit_or(line_mask)).alias("bits"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("word_no", "bits"))).alias("words"))
        .select("doc_id", F.transform(words, encode_entry).alias("keep"))
    )
