"""Text preprocessing jobs: tokenization, stemming, lemmatization and basic counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions.text import tokens
from foliomill.operators.normalizing import strip_accents
from foliomill.operators.partitioning import repartition_if_small
from foliomill.operators.raw_text import (
    PART_BYTES,
    concatenate,
    concatenate_in_parts,
    with_substring_counts,
)
from foliomill.plans.inputs import (
    load_normalized_corpus,
    noun_lexicon,
    load_record_corpus,
    read_stop_words,
)
from foliomill.sources.tables import read_table

# Field labels and fill-in blanks that suggest a document is a form.
FORM_CUES = ("form", "signature", "date", "__")


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each text into word and punctuation tokens."""
    records = repartition_if_small(
        read_table(spark, data_dir, "scrape_records"), "record_id"
    )
    return records.select("record_id", tokens("text").alias("tokens"))


SPACE_SQL = r"\pZ\t-\r\x{85}"
# Mask commas and colons before a digit with placeholders while splitting off other punctuation.
_RAW_TOKENS_SQL = rf"""regexp_extract_all(
    translate(
        regexp_replace(
            regexp_replace(regexp_replace(text, ',([0-9])', chr(1) || '\1', 'g'),
                           ':([0-9])', chr(2) || '\1', 'g'),
            '\.\.\.|--|[][(){{}}<>"“”;@#$%&*?!,:]', ' \0 ', 'g'),
        chr(1) || chr(2), ',:'),
    '[^{SPACE_SQL}]+')"""
_RAW_TOKEN_PATTERN_SQL = r"'(?i)^(\.\.\.|.*?)(n''t|''(?:s|m|d|ll|re|ve))?(\.?)$'"
_TEXT_TO_TOKENS_SQL = rf"""[t FOR t IN flatten([
    string_split(regexp_replace(p, {_RAW_TOKEN_PATTERN_SQL}, '\1 \2 \3'), ' ')
    FOR p IN {_RAW_TOKENS_SQL}]) IF t <> '']"""
TEXT_TO_WORDS_SQL = (
    rf"[lower(w) FOR w IN {_TEXT_TO_TOKENS_SQL} IF regexp_full_match(w, '\pL+')]"
)
TOKENS_SQL = f"SELECT record_id, {_TEXT_TO_TOKENS_SQL} AS tokens FROM scrape_records"


def alpha_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lowercased alphabetic tokens of each text (the default preprocessing)."""
    return (
        load_record_corpus(spark, data_dir)
        .tokens()
        .withColumnRenamed("tokens", "words")
    )


WORDS_SQL = f"SELECT record_id, {TEXT_TO_WORDS_SQL} AS words FROM scrape_records"


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each text and count how many were removed."""
    corpus = load_record_corpus(
        spark, data_dir, stop_words=read_stop_words(spark, data_dir)
    )
    return corpus.tokens(count_removed=True).withColumnRenamed("tokens", "words")


FILTERED_WORDS_SQL = f"""
SELECT record_id, kept AS words, (len(words) - len(kept))::INT AS n_removed
FROM (SELECT *, [w FOR w IN words IF NOT list_contains(stops, w)] AS kept
      FROM (SELECT *, (SELECT list(word) FROM stop_words) AS stops FROM ({WORDS_SQL})))
"""


def stem_porter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each word with its Porter stem."""
    corpus = load_record_corpus(spark, data_dir, stemmer="porter")
    return corpus.tokens().withColumnRenamed("tokens", "stems")


def stem_snowball(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each word with its English Snowball stem."""
    corpus = load_record_corpus(spark, data_dir, stemmer="snowball")
    return corpus.tokens().withColumnRenamed("tokens", "stems")


def lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each word with its lemma, treating every word as a noun."""
    corpus = load_record_corpus(
        spark, data_dir, lemmatizer=noun_lexicon(spark, data_dir)
    )
    return corpus.tokens().withColumnRenamed("tokens", "lemmas")


LEMMAS_SQL = f"""
WITH texts AS ({WORDS_SQL}),
placed AS (
    SELECT record_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
swaps(ending, base) AS (VALUES ('s', ''), ('ses', 's'), ('ves', 'f'), ('xes', 'x'), ('zes', 'z'),
                               ('ches', 'ch'), ('shes', 'sh'), ('men', 'man'), ('ies', 'y')),
candidates AS (
    SELECT word, word AS lemma FROM placed
    UNION SELECT form, lemma FROM lemma_exceptions
    UNION SELECT word, left(word, length(word) - length(ending)) || base
          FROM placed JOIN swaps ON ends_with(word, ending)
          WHERE word NOT IN (SELECT form FROM lemma_exceptions)),
best AS (SELECT word, first(lemma ORDER BY length(lemma), lemma) AS lemma
         FROM candidates JOIN noun_lexicon USING (lemma) GROUP BY word),
rebuilt AS (SELECT record_id, list(coalesce(lemma, word) ORDER BY place) AS lemmas
            FROM placed LEFT JOIN best USING (word) GROUP BY record_id)
SELECT record_id, coalesce(lemmas, words) AS lemmas FROM texts LEFT JOIN rebuilt USING (record_id)
"""


def custom_normalizer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize words with Python callables: strip accents, then truncate to six characters."""
    corpus = load_record_corpus(
        spark, data_dir, stemmer=strip_accents, lemmatizer=lambda word: word[:6]
    )
    return corpus.tokens()


def preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: tokenize, Porter-stem, lemmatize, then remove stop words."""
    return load_normalized_corpus(spark, data_dir).tokens()


def substring_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ``FORM_CUES`` substring in both the original and the lowercased text."""
    case_variants = read_table(spark, data_dir, "scrape_records").select(
        "record_id", "text", F.explode(F.lit([False, True])).alias("force_lower")
    )
    return with_substring_counts(
        case_variants, "text", FORM_CUES, F.col("force_lower")
    ).drop("text")


FORM_CUE_COUNTS_SQL = """
SELECT record_id, force_lower,
       len(string_split(searched, 'form')) - 1 AS sub_count_form,
       len(string_split(searched, 'signature')) - 1 AS sub_count_signature,
       len(string_split(searched, 'date')) - 1 AS sub_count_date,
       len(string_split(searched, '__')) - 1 AS sub_count___
FROM (SELECT record_id, unnest([false, true]) AS force_lower,
             unnest([text, lower(text)]) AS searched
      FROM scrape_records)
"""


def ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bigrams and trigrams in the corpus for use as phrase features."""
    return load_record_corpus(spark, data_dir).ngram_frequencies((2, 3))


NGRAM_FREQUENCIES_SQL = f"""
SELECT n, ngram, count(*) AS corpus_freq, count(DISTINCT record_id) AS doc_freq
FROM (SELECT record_id, n,
             unnest([array_to_string(words[i:i + n - 1], ' ')
                     FOR i IN range(1, len(words) - n + 2)]) AS ngram
      FROM (SELECT *, unnest([2, 3]) AS n FROM ({WORDS_SQL})))
GROUP BY ALL
"""


def corpus_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each run's texts into one string, in load order and with no separator."""
    return concatenate(
        read_table(spark, data_dir, "scrape_records"), ["run_id"], "record_id"
    )


RUN_TEXTS_SQL = """
SELECT run_id, count(nullif(text, '')) AS n_texts,
       coalesce(string_agg(text, '' ORDER BY record_id), '') AS corpus
FROM scrape_records GROUP BY run_id
"""


def corpus_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each run's texts into ordered parts, for runs too large for a single string."""
    records = read_table(spark, data_dir, "scrape_records")
    return concatenate_in_parts(records, ["run_id"], "record_id")


RUN_TEXT_PARTS_SQL = f"""
SELECT run_id, (start // {PART_BYTES})::BIGINT AS part_no, count(nullif(text, '')) AS n_texts,
       coalesce(string_agg(text, '' ORDER BY record_id), '') AS corpus
FROM (SELECT *, sum(size) OVER (PARTITION BY run_id ORDER BY record_id) - size AS start
      FROM (SELECT *, coalesce(strlen(text), 0) AS size FROM scrape_records))
GROUP BY ALL
"""
