"""Tokenization and substring expressions. All return null for null input.

The library uses the following terminology:

* a **token** is a word, number or punctuation mark, as produced by :func:`tokens`;
* a **word** is a lowercased token that contains only letters;
* a **term** is a word of two or more characters. Features are built from terms.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_TERM_LENGTH = 2

_WHITESPACE = r"\p{IsWhite_Space}"
# Punctuation that always forms its own token, and English clitics that are split from their word.
_PUNCTUATION = r"""()\[\]{}<>"“”;@#$%&*?!"""
_CLITIC = r"(?i:n't|'s|'m|'d|'ll|'re|'ve)"
_COMMA_OR_COLON = r"[,:](?![0-9])"
_TOKEN_BOUNDARY = rf"(?:[{_WHITESPACE}{_PUNCTUATION}]|{_COMMA_OR_COLON}|\.\.\.|--|\z)"

# Each pattern scans the text once. Both try the most common boundary, a plain space, first.
_TOKEN_PATTERN = (
    rf" ?([A-Za-z]++(?= )|\.\.\.|--|[{_PUNCTUATION}]|{_COMMA_OR_COLON}|{_CLITIC}(?=\.?{_TOKEN_BOUNDARY})"
    rf"|[^{_WHITESPACE}]+?(?={_CLITIC}?\.?{_TOKEN_BOUNDARY}))"
)
_WORD_PATTERN = rf"(?: |(?<![^{_WHITESPACE}{_PUNCTUATION},:]))(\p{{L}}+)(?= |{_CLITIC}?\.?{_TOKEN_BOUNDARY})"


def tokens(text: Column | str) -> Column:
    """Split text into word and punctuation tokens, Penn Treebank style.

    Ellipses, double hyphens and most punctuation marks become separate tokens, as do commas and
    colons not followed by a digit. The rest is split on whitespace, then one trailing period and
    one clitic such as ``n't`` are split off each piece, in that order. Internal hyphens, slashes
    and periods stay in their token.
    """
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 1)


def words(text: Column | str) -> Column:
    """Return the alphabetic :func:`tokens` in lowercase, preserving order and duplicates."""
    normalized = F.replace(
        F.replace(text, F.lit("..."), F.lit(" ")), F.lit("--"), F.lit(" ")
    )
    return F.transform(
        F.regexp_extract_all(normalized, F.lit(_WORD_PATTERN), 1), F.lower
    )


def is_term(word: Column | str) -> Column:
    """Return true if the word is long enough to be a feature."""
    return F.length(word) >= MIN_TERM_LENGTH


def terms(text: Column | str) -> Column:
    """Return the :func:`words` that are long enough to be features."""
    return F.filter(words(text), is_term)


def alphanumeric_runs(text: Column | str) -> Column:
    """Extract the maximal runs of letters, numbers and underscores from the lowercased text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}_]+"), 0)


def ngrams(items: Column, n: int) -> Column:
    """Return the n-grams of an array column as space-separated strings."""
    first_items = F.slice(items, 1, F.greatest(F.size(items) - (n - 1), F.lit(0)))
    return F.transform(
        first_items,
        lambda first, index: F.concat_ws(
            " ", first, *(items[index + i] for i in range(1, n))
        ),
    )


def has_content(text: Column | str) -> Column:
    """Return true if the text contains a non-whitespace character."""
    return F.rlike(text, F.lit(rf"[^{_WHITESPACE}]"))


def substring_count(text: Column | str, substring: str) -> Column:
    """Count non-overlapping occurrences of a literal substring, like ``str.count``."""
    if not substring:
        return F.length(text).cast("long") + 1
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(substring))
    )
    return (removed_bytes / len(substring.encode())).cast("long")
