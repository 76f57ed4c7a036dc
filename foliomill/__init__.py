"""Scrape PDF collections, detect fillable forms and extract text features with Spark."""

import sys

from pyspark import cloudpickle

from foliomill.functions.pages import PageSelection
from foliomill.operators.annotating import AnnotatorService
from foliomill.operators.archiving import Archive
from foliomill.operators.corpus import Corpus
from foliomill.operators.decoding import Decoder
from foliomill.operators.normalizing import Normalizer, NounLexicon, english_stop_words
from foliomill.operators.raw_text import with_substring_counts
from foliomill.operators.refreshing import AnnotatedRecords, refresh_records
from foliomill.operators.scraping import (
    ScrapeOptions,
    scrape_folder,
    scrape_to_result_files,
    texts_from_urls,
)
from foliomill.operators.vectors import Vocabulary, tfidf_matrix, vectorize
from foliomill.session import build_session
from foliomill.sources.result_files import read_result_files, write_result_files
from foliomill.sources.web import LiveWeb, StoredWeb

__all__ = [
    "AnnotatedRecords",
    "AnnotatorService",
    "Archive",
    "Corpus",
    "Decoder",
    "LiveWeb",
    "Normalizer",
    "NounLexicon",
    "PageSelection",
    "ScrapeOptions",
    "StoredWeb",
    "Vocabulary",
    "build_session",
    "english_stop_words",
    "read_result_files",
    "refresh_records",
    "scrape_folder",
    "scrape_to_result_files",
    "texts_from_urls",
    "tfidf_matrix",
    "vectorize",
    "with_substring_counts",
    "write_result_files",
]

# Pickle by value so that helpers running in Python workers are serialized with their tasks and
# executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
