"""Jobs for feature extraction, keyword search and term reports on the scraped texts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.operators import term_reports, vectors
from foliomill.operators.corpus import Corpus
from foliomill.operators.loading import parse_and_split_rejects
from foliomill.operators.normalizing import Normalizer
from foliomill.operators.vectors import Vocabulary, vectorize
from foliomill.plans.inputs import (
    load_normalized_corpus,
    noun_lexicon,
    load_record_corpus,
    read_stop_words,
)
from foliomill.plans.text import FILTERED_WORDS_SQL, WORDS_SQL
from foliomill.records import FILLABLE, NOT_FILLABLE
from foliomill.sources.tables import read_table
from foliomill.workspace import next_versioned_folder, resolve_output_folder

MATRIX_TERMS = (
    "address",
    "applicant",
    "fee",
    "form",
    "permit",
    "signature",
    "tax",
    "zzz",
)
SEARCHES = ("roof permit application", "Property TAX refund", "water meter")
FIT_CUTOFF = datetime(2023, 10, 1, tzinfo=UTC)

TERM_COUNTS_SQL = f"""
SELECT record_id, term, count(*) AS occurrences
FROM (SELECT record_id, unnest(words) AS term FROM ({WORDS_SQL}))
WHERE length(term) > 1 GROUP BY ALL
"""
_L2_NORMALIZED_WEIGHT_SQL = (
    "weight / sqrt(sum(weight * weight) OVER (PARTITION BY record_id))"
)
_RAW_WEIGHTS_SQL = f"""
SELECT *, occurrences * (1 + ln((SELECT 1 + count(*) FROM scrape_records)
                                / (1 + count(*) OVER (PARTITION BY term)))) AS weight
FROM ({TERM_COUNTS_SQL})
"""


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every term in the corpus with its frequencies, indexed in code point order."""
    table = Vocabulary.fit(load_record_corpus(spark, data_dir)).table
    return table.select("term", "term_id", "doc_freq", "corpus_freq")


VOCABULARY_SQL = f"""
SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id, count(*) AS doc_freq,
       sum(occurrences)::BIGINT AS corpus_freq
FROM ({TERM_COUNTS_SQL}) GROUP BY term
"""


def vectorize_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the default features: the document-term count matrix in long format."""
    return vectorize(read_table(spark, data_dir, "scrape_records"), "record_id")


COUNT_VECTORS_SQL = f"""
SELECT record_id, term, dense_rank() OVER (ORDER BY term) - 1 AS term_id, occurrences AS value
FROM ({TERM_COUNTS_SQL})
"""


def vectorize_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized TF-IDF vectors in long format."""
    features = vectorize(
        read_table(spark, data_dir, "scrape_records"), "record_id", method="tfid"
    )
    return features.select("record_id", "term", "value")


TFIDF_VECTORS_SQL = f"SELECT record_id, term, {_L2_NORMALIZED_WEIGHT_SQL} AS value FROM ({_RAW_WEIGHTS_SQL})"


def vectorize_hashed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute L2-normalized signed hash vectors, which are fixed-size and need no vocabulary."""
    return vectorize(
        read_table(spark, data_dir, "scrape_records"), "record_id", method="hash"
    )


HASHED_VECTORS_SQL = f"""
SELECT record_id, bucket, {_L2_NORMALIZED_WEIGHT_SQL} AS value
FROM (SELECT record_id, (code % 1048576)::INT AS bucket,
             sum(if(code < 2147483648, occurrences, -occurrences)) AS weight
      FROM (SELECT *, ('0x' || md5(term)[:8])::BIGINT AS code FROM ({TERM_COUNTS_SQL}))
      GROUP BY ALL)
WHERE weight <> 0
"""


def vectorize_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF over stems and lemmas without stop words, so variants share one feature."""
    return vectors.tfidf_vectors(load_normalized_corpus(spark, data_dir)).drop(
        "doc_freq"
    )


def vectorize_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and TF-IDF with the legacy weighting, for models trained on it."""
    corpus = load_record_corpus(
        spark, data_dir, stop_words=read_stop_words(spark, data_dir)
    )
    return vectors.legacy_vectors(corpus)


LEGACY_VECTORS_SQL = rf"""
WITH fitted AS (
    SELECT term, 1 + ln((1 + sum(count(*)) OVER ()) / (1 + count(*))) AS idf
    FROM (SELECT unnest(words) AS term FROM ({FILTERED_WORDS_SQL})) GROUP BY term),
runs AS (SELECT record_id, unnest(regexp_extract_all(lower(text), '[\pL\pN_]{{2,}}')) AS term
         FROM scrape_records)
SELECT record_id, term, occurrences, {_L2_NORMALIZED_WEIGHT_SQL} AS value
FROM (SELECT record_id, term, count(*) AS occurrences, sum(idf) AS weight
      FROM runs JOIN fitted USING (term) GROUP BY ALL)
"""


def vectorize_new_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a vocabulary on records before ``FIT_CUTOFF``, then vectorize the rest."""
    records = read_table(spark, data_dir, "scrape_records")
    is_before_cutoff = (F.col("scraped_at") < FIT_CUTOFF).eqNullSafe(True)
    folder = next_versioned_folder(
        spark, resolve_output_folder(spark, output, "vocabulary")
    )
    Vocabulary.fit(Corpus(records.filter(is_before_cutoff), "record_id")).save(folder)
    return Vocabulary.load(spark, folder).tfidf(
        Corpus(records.filter(~is_before_cutoff), "record_id")
    )


NEW_RECORD_VECTORS_SQL = f"""
WITH counts AS ({TERM_COUNTS_SQL}),
older AS (SELECT record_id FROM scrape_records WHERE scraped_at < TIMESTAMPTZ '{FIT_CUTOFF}'),
fitted AS (SELECT term, row_number() OVER (ORDER BY term) - 1 AS term_id,
                  1 + ln((SELECT 1 + count(*) FROM older) / (1 + count(*))) AS idf
           FROM counts JOIN older USING (record_id) GROUP BY term)
SELECT record_id, term, term_id, {_L2_NORMALIZED_WEIGHT_SQL} AS value
FROM (SELECT *, occurrences * idf AS weight
      FROM counts ANTI JOIN older USING (record_id) JOIN fitted USING (term))
"""


def result_files_to_matrix(
    spark: SparkSession, data_dir: str, terms: tuple[str, ...] = MATRIX_TERMS
) -> DataFrame:
    """Convert raw result files to a wide TF-IDF table with one row per valid record."""
    valid_df, _ = parse_and_split_rejects(read_table(spark, data_dir, "result_files"))
    return vectors.tfidf_matrix(
        valid_df, terms, key=["file_path", "record_no", "pdf_id"]
    )


def vectorize_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full count matrix with one sparse row per record, for use as model input."""
    corpus = load_record_corpus(spark, data_dir)
    return vectors.to_sparse_rows(corpus, vectors.count_vectors(corpus))


SPARSE_ROWS_SQL = f"""
SELECT record_id, coalesce(indices, []) AS indices, coalesce(counts, []) AS "values"
FROM scrape_records LEFT JOIN (
    SELECT record_id, list(term_id ORDER BY term) AS indices, list(value ORDER BY term) AS counts
    FROM ({COUNT_VECTORS_SQL}) GROUP BY record_id) USING (record_id)
"""


def term_matrix(
    spark: SparkSession, data_dir: str, terms: tuple = MATRIX_TERMS
) -> DataFrame:
    """Build a dense, zero-filled count table with a row per record and a column per given term."""
    return vectors.to_dense_counts(load_record_corpus(spark, data_dir), terms)


_TERM_COLUMN_SQL = "coalesce(max(occurrences) FILTER (term = '{0}'), 0) AS {0}"
TERM_MATRIX_SQL = f"""
SELECT record_id, {", ".join(map(_TERM_COLUMN_SQL.format, MATRIX_TERMS))}
FROM scrape_records LEFT JOIN ({TERM_COUNTS_SQL}) USING (record_id) GROUP BY record_id
"""


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's top five terms by TF-IDF, excluding stop words."""
    corpus = load_record_corpus(
        spark, data_dir, stop_words=read_stop_words(spark, data_dir)
    )
    return term_reports.get_top_terms(corpus, k=5)


TOP_TERMS_SQL = f"""
SELECT record_id,
       row_number() OVER (PARTITION BY record_id ORDER BY round(value, 9) DESC, term)::INT
           AS term_rank,
       term, value
FROM (SELECT record_id, term, {_L2_NORMALIZED_WEIGHT_SQL} AS value FROM ({_RAW_WEIGHTS_SQL})
      WHERE term NOT IN (SELECT word FROM stop_words))
QUALIFY term_rank <= 5
"""


def keyword_search(
    spark: SparkSession, data_dir: str, searches: tuple = SEARCHES
) -> DataFrame:
    """Return the top 20 URLs for each keyword query in ``searches``."""
    return term_reports.search(
        read_table(spark, data_dir, "scrape_records"), searches, k=20
    )


SEARCH_HITS_SQL = f"""
WITH wanted AS (SELECT search, unnest(string_split(lower(search), ' ')) AS term
                FROM (SELECT unnest({list(SEARCHES)}) AS search)),
scores AS (SELECT search, pdf_url, record_id, sum(value) AS score
           FROM wanted JOIN ({TFIDF_VECTORS_SQL}) USING (term) JOIN scrape_records USING (record_id)
           WHERE pdf_url IS NOT NULL GROUP BY ALL),
best AS (SELECT * FROM scores QUALIFY row_number() OVER (
             PARTITION BY search, pdf_url ORDER BY round(score, 9) DESC, record_id) = 1)
SELECT search,
       row_number() OVER (PARTITION BY search ORDER BY round(score, 9) DESC, record_id)::INT
           AS hit_rank,
       pdf_url, record_id, score
FROM best QUALIFY hit_rank <= 20
"""


def form_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how well each term separates fillable from non-fillable documents, by chi-square."""
    labelled_df = (
        read_table(spark, data_dir, "scrape_records")
        .filter(F.col("is_fillable").isin(FILLABLE, NOT_FILLABLE))
        .withColumn("fillable", F.col("is_fillable") == FILLABLE)
    )
    scores = term_reports.score_terms_chi_square(labelled_df, "record_id", "fillable")
    return scores.toDF(
        "term", "fillable_docs", "other_docs", "chi_square", "favors_fillable"
    )


FORM_TERM_SCORES_SQL = f"""
WITH judged AS (
    SELECT record_id, is_fillable = 'Fillable PDF.' AS fillable,
           count_if(fillable) OVER () AS f, count_if(NOT fillable) OVER () AS g
    FROM scrape_records
    WHERE text IS NOT NULL AND is_fillable IN ('Fillable PDF.', 'Not a fillable PDF.')),
cells AS (SELECT term, f, g, count(*) FILTER (fillable) AS a, count(*) FILTER (NOT fillable) AS b,
                 f - a AS c, g - b AS d
          FROM judged JOIN ({TERM_COUNTS_SQL}) USING (record_id) GROUP BY term, f, g)
SELECT term, a AS fillable_docs, b AS other_docs,
       (f + g) * pow(a * d - b * c, 2) / nullif(f * g * (a + b) * (c + d), 0) AS chi_square,
       a * d > b * c AS favors_fillable
FROM cells
"""


def normalizer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how much each stemmer, the lemmatizer and the stop list shrink the feature matrix."""
    normalizers = {
        "none": Normalizer(),
        "porter": Normalizer(stemmer="porter"),
        "snowball": Normalizer(stemmer="snowball"),
        "lemma": Normalizer(lemmatizer=noun_lexicon(spark, data_dir)),
    }
    corpus = load_record_corpus(spark, data_dir)
    return term_reports.compute_matrix_sizes(
        corpus, normalizers, read_stop_words(spark, data_dir)
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate stop words: very frequent terms that are not yet in the stop list."""
    corpus = load_record_corpus(
        spark, data_dir, stop_words=read_stop_words(spark, data_dir)
    )
    return term_reports.estimate_frequent_terms(corpus)
