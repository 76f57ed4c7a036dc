"""Stemming, lemmatization and stop word removal, computed once per distinct word."""

import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions.stemming import porter_stem, snowball_stem

STEMMERS = {"porter": porter_stem, "snowball": snowball_stem}

# Regular English plural noun suffixes, mapped to their singular replacements.
PLURAL_ENDINGS = {
    "s": "",
    "ses": "s",
    "ves": "f",
    "xes": "x",
    "zes": "z",
    "ches": "ch",
    "shes": "sh",
    "men": "man",
    "ies": "y",
}

# Stop word tables up to this size are inlined in the plan as literals. Larger ones are joined.
MAX_INLINE_STOP_WORDS = 2_000


@dataclass(frozen=True)
class NounLexicon:
    """A lemmatizer backed by two tables: base forms ``(lemma)`` and irregular ``(form, lemma)``."""

    lemmas: DataFrame
    exceptions: DataFrame

    def lemmatize(self, table: DataFrame, column: str) -> DataFrame:
        """Replace ``column`` with its shortest known lemma. Rows of ``table`` must be distinct.

        The candidates are the word itself and its listed exceptions or, if it has none, the
        results of applying one plural suffix rule. A word with no known candidate is unchanged.
        """
        word = F.col(column)
        singulars = [
            F.when(
                word.endswith(suffix),
                F.regexp_replace(word, rf"{suffix}\z", replacement),
            )
            for suffix, replacement in PLURAL_ENDINGS.items()
        ]
        candidates = F.when(
            F.isnull("_listed"), F.array_compact(F.array(word, *singulars))
        )
        exceptions = self.exceptions.select("form", "lemma").toDF(column, "_listed")
        known_lemmas = self.lemmas.select(F.col("lemma").alias("_known"))
        shortest = F.min(
            F.when(F.isnotnull("_known"), F.struct(F.length("_known"), "_known"))
        )
        return (
            table.join(exceptions, column, "left")
            .withColumn(
                "_try", F.explode_outer(candidates.otherwise(F.array(word, "_listed")))
            )
            .join(known_lemmas, F.col("_try") == F.col("_known"), "left")
            .groupBy(*table.columns)
            .agg(shortest["_known"].alias("_lemma"))
            .withColumn(column, F.coalesce("_lemma", column))
            .drop("_lemma")
        )


@dataclass(frozen=True)
class Normalizer:
    """A word normalization pipeline: stemming, then lemmatization, then stop word removal.

    Every step is optional. ``stemmer`` is ``"porter"``, ``"snowball"``, a function of one word or
    an object with a ``stem`` method. ``lemmatizer`` is a :class:`NounLexicon`, a function or an
    object with a ``lemmatize`` method. ``stop_words`` is a collection or a DataFrame with a
    ``word`` column. Stop words are matched exactly, after stemming and lemmatization.
    """

    stemmer: Any = None
    lemmatizer: Any = None
    stop_words: DataFrame | Iterable[str] | None = None

    def __post_init__(self):
        if isinstance(self.stemmer, str) and self.stemmer not in STEMMERS:
            raise ValueError(
                f"unknown stemmer {self.stemmer!r}; choose from {list(STEMMERS)}"
            )

    @property
    def needs_word_table(self) -> bool:
        """False if normalization only requires filtering words with :meth:`keeps`."""
        transforms_words = self.stemmer is not None or self.lemmatizer is not None
        return transforms_words or self._inline_stop_words is None

    def keeps(self, word: Column) -> Column:
        """True for a word that is not among the inlined stop words."""
        return (
            ~word.isin(self._inline_stop_words)
            if self._inline_stop_words
            else F.lit(True)
        )

    def word_table(self, words: DataFrame) -> DataFrame:
        """Add the normalized ``token`` to a table of distinct ``word`` values; null if removed."""
        table = words.withColumn("token", F.nullif("word", F.lit("")))
        if isinstance(self.stemmer, str):
            table = table.withColumn("token", STEMMERS[self.stemmer](F.col("token")))
        elif self.stemmer is not None:
            table = _normalize_with_udf(table, self.stemmer, "stem")
        if isinstance(self.lemmatizer, NounLexicon):
            table = self.lemmatizer.lemmatize(table, "token")
        elif self.lemmatizer is not None:
            table = _normalize_with_udf(table, self.lemmatizer, "lemmatize")
        return self.blank_stop_words(table, "token")

    def blank_stop_words(self, table: DataFrame, column: str) -> DataFrame:
        """Set ``column`` to null where it holds a stop word. Supports lists of any size."""
        if self._inline_stop_words is not None:
            return table.withColumn(
                column, F.when(self.keeps(F.col(column)), F.col(column))
            )
        stop_words_df = self.stop_words.select(F.col("word").alias("_stop")).distinct()
        return (
            table.join(stop_words_df, F.col(column) == F.col("_stop"), "left")
            .withColumn(column, F.when(F.isnull("_stop"), F.col(column)))
            .drop("_stop")
        )

    @cached_property
    def _inline_stop_words(self) -> list[str] | None:
        if not isinstance(self.stop_words, DataFrame):
            return list(self.stop_words or ())
        rows = self.stop_words.select("word").dropna().take(MAX_INLINE_STOP_WORDS + 1)
        return (
            [row.word for row in rows] if len(rows) <= MAX_INLINE_STOP_WORDS else None
        )


def english_stop_words() -> list[str]:
    """Return Spark's default English stop words. Requires an active session."""
    return StopWordsRemover.loadDefaultStopWords("english")


def strip_accents(word: str) -> str:
    """Expand ligatures and other compatibility forms, and remove accents."""
    decomposed = unicodedata.normalize("NFKD", word)
    return "".join(char for char in decomposed if unicodedata.category(char) != "Mn")


def _normalize_with_udf(table: DataFrame, code: Any, method: str) -> DataFrame:
    normalize_fn = getattr(code, method, code)

    @F.arrow_udf("string")
    def normalize_words(words: pa.Array) -> pa.Array:
        return pa.array(
            [w if w is None else normalize_fn(w) for w in words.to_pylist()],
            pa.string(),
        )

    # Spark cannot plan a Python UDF whose argument contains nested lambdas, as the built-in
    # stemmers do. The explode acts as a barrier that stops the optimizer collapsing the two steps.
    with_barrier = table.withColumn("token", F.explode(F.array("token")))
    return with_barrier.withColumn("token", normalize_words("token"))
