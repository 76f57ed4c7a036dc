"""Input loaders shared by several jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.operators.annotating import NameListAnnotator
from foliomill.operators.corpus import Corpus
from foliomill.operators.normalizing import Normalizer, NounLexicon
from foliomill.operators.partitioning import repartition_if_small
from foliomill.sources.tables import read_table
from foliomill.sources.web import HTTP_OK, StoredWeb


def stored_web(spark: SparkSession, data_dir: str) -> StoredWeb:
    """Load the stored crawl as an offline substitute for the live web."""
    return StoredWeb(read_table(spark, data_dir, "web_files"))


def read_served_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``url`` and ``content`` of every successful request."""
    files = read_table(spark, data_dir, "web_files").filter(
        F.col("http_status") == HTTP_OK
    )
    return repartition_if_small(files.select("url", "content"), "url")


def load_record_corpus(
    spark: SparkSession, data_dir: str, **normalizer_kwargs
) -> Corpus:
    """Load the record texts as a corpus, passing ``normalizer_kwargs`` to :class:`Normalizer`."""
    records = read_table(spark, data_dir, "scrape_records")
    return Corpus(records, "record_id", normalizer=Normalizer(**normalizer_kwargs))


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def noun_lexicon(spark: SparkSession, data_dir: str) -> NounLexicon:
    return NounLexicon(
        read_table(spark, data_dir, "noun_lexicon"),
        read_table(spark, data_dir, "lemma_exceptions"),
    )


def load_normalized_corpus(spark: SparkSession, data_dir: str) -> Corpus:
    """Load the record corpus with Porter stemming, then lemmatization, then stop word removal."""
    return load_record_corpus(
        spark,
        data_dir,
        stemmer="porter",
        lemmatizer=noun_lexicon(spark, data_dir),
        stop_words=read_stop_words(spark, data_dir),
    )


def build_name_annotator(spark: SparkSession, data_dir: str) -> NameListAnnotator:
    """Build an annotator that matches ``entity_names``, as a substitute for an external model."""
    return NameListAnnotator.from_table(read_table(spark, data_dir, "entity_names"))
