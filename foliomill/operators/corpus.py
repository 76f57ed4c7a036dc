"""Tokenization and term statistics for a keyed text column."""

import math
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions.text import is_term, ngrams, substring_count, words
from foliomill.operators.joins import TermLookup
from foliomill.operators.normalizing import Normalizer
from foliomill.operators.partitioning import (
    partition_by,
    repartition_if_small,
    estimate_task_count,
)
from foliomill.workspace import get_input_size_bytes, materialize

# Counting, weighting and ranking terms takes about 40 times the text size in memory.
TEXT_BYTES_PER_TASK = 4 << 20
# Assumed on-disk compression ratio, used when the text size is not measured directly.
_COMPRESSION_FACTOR = 4


class Corpus:
    """A collection of documents that share one :class:`Normalizer`. ``key`` must be unique.

    Per-document operations shuffle the texts once by ``key``. This moves several times less data
    than shuffling one row per word, and later per-document steps need no further shuffle.
    """

    def __init__(
        self,
        documents: DataFrame,
        key: str,
        text: str = "text",
        normalizer: Normalizer = Normalizer(),
        split: Callable[[str], Column] = words,
    ):
        self.key = key
        self.normalizer = normalizer
        self.texts = documents.select(key, F.col(text).alias("text"))
        self._split = split

    @cached_property
    def stored(self) -> "Corpus":
        """A pre-tokenized, materialized copy of this corpus for multi-pass operations."""
        if self._split is _split_on_spaces:
            return self
        joined_words = F.array_join(self.words(), " ").alias("text")
        df = materialize(
            repartition_if_small(self.texts, self.key).select(self.key, joined_words)
        )
        return Corpus(df, self.key, normalizer=self.normalizer, split=_split_on_spaces)

    @cached_property
    def n_tasks(self) -> int:
        """The task count needed to keep per-document work within ``TEXT_BYTES_PER_TASK`` per task.

        A materialized corpus is measured directly. Other texts may be expensive to compute, so
        their size is estimated from the input files.
        """
        if self._split is _split_on_spaces:
            n_bytes = self.texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        elif self.normalizer.needs_word_table:
            return self.stored.n_tasks
        else:
            n_bytes = (get_input_size_bytes(self.texts) or 0) * _COMPRESSION_FACTOR
        return max(
            estimate_task_count(self.texts), math.ceil(n_bytes / TEXT_BYTES_PER_TASK)
        )

    def by_document(self, df: DataFrame) -> DataFrame:
        """Hash-partition ``df`` by the document ``key`` into ``n_tasks`` partitions."""
        return partition_by(df, self.key, n_tasks=self.n_tasks)

    def look_up(self, df: DataFrame, lookup: TermLookup) -> DataFrame:
        """Join a term lookup table to ``df``, preserving its :meth:`by_document` partitioning."""
        return lookup.attach(df, [self.key], self.n_tasks)

    def containing(self, search_words: Sequence[str]) -> "Corpus":
        """Filter the corpus to documents that contain any of ``search_words``."""
        has_match = F.exists(self.words(), lambda word: word.isin(list(search_words)))
        return Corpus(
            self.texts.filter(has_match), self.key, "text", self.normalizer, self._split
        )

    def size(self) -> Column:
        """Return the document count, including documents without text, as a scalar subquery."""
        return self.texts.agg(F.count("*")).scalar()

    def words(self) -> Column:
        """Return an expression that splits each row of ``texts`` into unnormalized words."""
        return self._split("text")

    def tokens(self, count_removed: bool = False) -> DataFrame:
        """Return ``key`` and ``tokens``, the normalized words in text order (null for null text).

        If ``count_removed`` is set, also return ``n_removed``, the number of words filtered out.
        """
        if self.normalizer.needs_word_table:
            df = self.stored._tokens_by_lookup()
        else:
            filtered_words = F.filter("words", self.normalizer.keeps)
            words_df = repartition_if_small(self.texts, self.key).withColumn(
                "words", self.words()
            )
            df = words_df.withColumns(
                {"tokens": filtered_words, "n_words": F.size("words")}
            )
        n_removed = (
            (F.col("n_words") - F.array_size("tokens")).cast("int").alias("n_removed")
        )
        return df.select(self.key, "tokens", *([n_removed] if count_removed else []))

    def term_lists(self) -> DataFrame:
        """Return ``key`` and ``terms`` in text order, excluding documents with no terms."""
        terms = F.filter("tokens", is_term)
        # Drop empty arrays with explode; a row filter would make Spark evaluate the terms twice.
        non_empty_terms = F.filter(
            F.array(terms), lambda term_list: F.size(term_list) > 0
        )
        return self.tokens().select(self.key, F.explode(non_empty_terms).alias("terms"))

    def occurrences(self) -> DataFrame:
        """Return one ``(key, term)`` row per term occurrence, hash-partitioned by ``key``."""
        if self.normalizer.needs_word_table:
            return self.stored._occurrences_by_lookup()
        texts = self.by_document(self.texts)
        return self._only_terms(
            texts.select(self.key, F.explode(self.words()).alias("term"))
        )

    def counts(self) -> DataFrame:
        """Return term counts per document as ``key``, ``term`` and ``occurrences``."""
        return (
            self.occurrences()
            .groupBy(self.key, "term")
            .agg(F.count("*").alias("occurrences"))
        )

    def frequencies(self) -> DataFrame:
        """Return ``term``, ``doc_freq`` and ``corpus_freq`` for each distinct term."""
        if self.normalizer.needs_word_table:
            aggs = [
                F.count("*").alias("doc_freq"),
                F.sum("occurrences").alias("corpus_freq"),
            ]
            return self.counts().groupBy("term").agg(*aggs)
        return self._only_terms(
            count_item_frequencies(
                repartition_if_small(self.texts, self.key), self.words(), "term"
            )
        )

    def ngram_frequencies(self, sizes: Sequence[int] = (2, 3)) -> DataFrame:
        """Return ``n``, ``ngram``, ``corpus_freq`` and ``doc_freq`` for each token n-gram."""
        all_ngrams = F.concat(*(ngrams(F.col("tokens"), n) for n in sizes))
        n = (substring_count("ngram", " ") + 1).cast("int")
        ngram_counts = count_item_frequencies(self.tokens(), all_ngrams, "ngram")
        return ngram_counts.select(n.alias("n"), "ngram", "corpus_freq", "doc_freq")

    def word_frequencies(self) -> DataFrame:
        """Return unnormalized ``word`` and ``word_freq``. Texts with no words count as ``""``."""
        words_df = repartition_if_small(self.texts, self.key).select(
            F.explode_outer(self.words())
        )
        word = F.coalesce("col", F.lit("")).alias("word")
        word_counts = words_df.groupBy(word).agg(F.count("*").alias("word_freq"))
        # The result is small but expensive to stem, so repartition it across all cores.
        return partition_by(word_counts, "word", "word_freq")

    def _only_terms(self, df: DataFrame) -> DataFrame:
        # Row filters use whole-stage codegen, whereas higher-order array filters do not.
        return df.filter(is_term("term") & self.normalizer.keeps(F.col("term")))

    def _tokens_by_lookup(self) -> DataFrame:
        # Texts with no words join on the empty string, which has no token, so they are retained.
        words_df = self.by_document(self.texts).select(
            self.key,
            F.isnotnull("text").alias("has_text"),
            F.posexplode_outer(self.words()),
        )
        token_structs = F.collect_list(
            F.when(F.isnotnull("token"), F.struct("pos", "token"))
        )
        ordered_tokens = F.when(
            F.bool_or("has_text"), F.sort_array(token_structs)["token"]
        )
        return (
            self.look_up(
                words_df.withColumn("word", F.nvl("col", F.lit(""))), self._word_lookup
            )
            .groupBy(self.key)
            .agg(ordered_tokens.alias("tokens"), F.count("pos").alias("n_words"))
        )

    def _occurrences_by_lookup(self) -> DataFrame:
        texts = self.by_document(self.texts)
        words_df = texts.select(self.key, F.explode(self.words()).alias("word"))
        tokens_df = self.look_up(words_df, self._word_lookup)
        return tokens_df.filter(is_term("token")).select(
            self.key, F.col("token").alias("term")
        )

    @cached_property
    def _word_lookup(self) -> TermLookup:
        lookup_df = materialize(self.normalizer.word_table(self.word_frequencies()))
        return TermLookup(lookup_df, "word", "word_freq")


def _split_on_spaces(text: str) -> Column:
    return F.when(F.col(text) == "", F.array()).otherwise(F.split(text, " "))


def count_item_frequencies(df: DataFrame, items: Column, name: str) -> DataFrame:
    """Count the rows containing each array item (``doc_freq``) and its total (``corpus_freq``).

    Each row's distinct items are prepended to its full array, so a single partial aggregation
    computes both counts. This avoids a shuffle by row and also works on streaming DataFrames.
    """
    arrays_df = df.select(items.alias("all")).withColumn(
        "distinct", F.array_distinct("all")
    )
    exploded_df = arrays_df.select(
        F.size("distinct").alias("n_distinct"),
        F.posexplode(F.concat("distinct", "all")).alias("position", name),
    )
    is_distinct = F.col("position") < F.col("n_distinct")
    return exploded_df.groupBy(name).agg(
        F.count_if(is_distinct).alias("doc_freq"),
        F.count_if(~is_distinct).alias("corpus_freq"),
    )
