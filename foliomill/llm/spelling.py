"""Group spelling variants in a corpus under their more frequent spellings."""

import string
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.llm.tables import select_unique_texts
from foliomill.llm.variable_grams import GramSettings, find_one_edit_pairs
from foliomill.workspace import materialize, scratch_scope

# ASCII letters plus the upper Latin-1 range, which contains the accented letters.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MIN_WORD_LENGTH = 5


def extract_words(docs_df: DataFrame, min_length: int = MIN_WORD_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal sequence of at least ``min_length`` letters.

    Only A-Z are lowercased. Document IDs are handled as described in the package docstring. Null
    or empty texts produce no rows.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"{LETTER_PATTERN}{{{max(min_length, 1)},}}"), 0
    )
    is_ascii = F.octet_length("run") == F.length("run")
    lowercased = F.when(is_ascii, F.lower("run")).otherwise(
        F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    )
    matches_df = select_unique_texts(docs_df).select(
        "doc_id", F.explode(matches).alias("run")
    )
    return matches_df.select("doc_id", lowercased.alias("word"))


def count_words(
    words_df: DataFrame, min_length: int = MIN_WORD_LENGTH, min_count: int = 3
) -> DataFrame:
    """Return the row count ``n`` of each ``word`` that meets ``min_length`` and ``min_count``."""
    counts_df = words_df.groupBy("word").agg(F.count("*").alias("n"))
    # Use a single predicate so the length filter is not pushed below the aggregation, where it
    # would cause each word to be computed twice.
    return counts_df.filter(
        F.when(F.col("n") >= min_count, F.length("word")) >= min_length
    )


def group_spellings(
    counts_df: DataFrame, min_ratio: float = 2, settings: GramSettings = GramSettings()
) -> DataFrame:
    """Map each ``word``, with frequency ``n``, to the more frequent spelling it is a variant of.

    Two words are neighbours if their Levenshtein distance in code points is 1. A word's ``form``
    is its most frequent neighbour, with ties broken by code point order, provided that neighbour
    is at least ``min_ratio`` times as frequent. Following ``form`` links transitively gives the
    ``root``. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Counts for duplicate words are summed. Null words and words without a positive total are
    dropped. Words may be empty or of any length, other columns are ignored, and empty input gives
    an empty result.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must exceed 1, or two words could be each other's form"
        )
    with scratch_scope(counts_df.sparkSession) as materialize_result:
        non_null_df = materialize(counts_df.select("word", "n")).dropna()
        words_df = (
            non_null_df.groupBy("word")
            .agg(F.sum("n").alias("n"))
            .filter(F.col("n") > 0)
        )
        spellings_df = materialize_result(
            _with_preferred_spelling(
                words_df, find_one_edit_pairs(words_df, settings), min_ratio
            )
        )
    return _with_root_spelling(spellings_df).select(
        "word", "form", "root", "n", "n_near", "form_n"
    )


def _with_preferred_spelling(
    words_df: DataFrame, pairs_df: DataFrame, min_ratio: float
) -> DataFrame:
    def build_edge(src: str, dst: str):
        sort_key = F.struct((-F.col(f"{dst}.n")).alias("rarity"), f"{dst}.word")
        return F.struct(f"{src}.word", sort_key.alias("near"))

    neighbours_df = (
        pairs_df.select(
            F.inline(F.array(build_edge("one", "other"), build_edge("other", "one")))
        )
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    )
    best_count = -F.col("best.rarity")
    is_variant = best_count >= min_ratio * F.col("n")
    return words_df.join(neighbours_df.hint("merge"), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_variant, F.col("best.word")).alias("form"),
        F.when(is_variant, best_count).alias("form_n"),
    )


def _with_root_spelling(spellings_df: DataFrame) -> DataFrame:
    """Propagate each root to its variants, one level per iteration.

    Counts shrink by a factor of at least ``min_ratio`` per level, so few iterations are needed.
    Each join only matches a word with its direct neighbours, so there are no hot keys even when
    many words share a root.
    """
    levels = [spellings_df.filter(F.isnull("form")).withColumn("root", F.col("word"))]
    variants_df = spellings_df.filter(F.isnotnull("form"))
    n_unresolved = variants_df.count()
    while n_unresolved:
        parents_df = levels[-1].select(F.col("word").alias("form"), "root")
        levels.append(materialize(variants_df.join(parents_df.hint("merge"), "form")))
        n_unresolved -= levels[-1].count()
    return reduce(DataFrame.unionByName, levels)
