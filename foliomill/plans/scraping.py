"""Jobs that scrape the link queue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions.pages import PageSelection
from foliomill.operators.corpus import Corpus
from foliomill.operators.loading import get_latest_per_url
from foliomill.operators.normalizing import Normalizer
from foliomill.operators.refreshing import refresh_records
from foliomill.operators.scraping import (
    ScrapeOptions,
    find_links_without_text,
    scrape,
    scrape_to_result_files,
    texts_from_urls,
)
from foliomill.operators.vectors import tfidf_vectors
from foliomill.plans.inputs import build_name_annotator, read_stop_words, stored_web
from foliomill.records import RECORD_FIELDS, SUCCESS
from foliomill.sources.generations import GenerationStore
from foliomill.sources.keyed import KeyedTable
from foliomill.sources.result_files import read_result_files, write_result_files
from foliomill.sources.tables import read_table
from foliomill.sources.web import LiveWeb, WebClient
from foliomill.workspace import (
    materialize,
    next_versioned_folder,
    resolve_output_folder,
    scratch_scope,
)

_NON_NLP_FIELDS = [name for name in RECORD_FIELDS if name != "nlp"]
_NEW_RECORDS_SCHEMA = (
    "pdf_url string, reason string, from_page string, dl_status string, scrape_status string,"
    " num_pages int, is_fillable string, text string"
)


def scrape_links(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    options: ScrapeOptions = ScrapeOptions(),
    budget: int | None = None,
) -> DataFrame:
    """Write the page count, text and fillable status of every queued link to result files.

    ``options`` configures the page limit, page sampling, the annotator and legacy mode.
    """
    return _scrape_queue(spark, data_dir, output, options, budget).select(
        *_NON_NLP_FIELDS, "error"
    )


def scrape_links_sampled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scrape every link, reading only the first two and three random pages of long documents."""
    options = ScrapeOptions(PageSelection(max_pages=5, leading_pages=2, sample_size=3))
    return _scrape_queue(spark, data_dir, output, options).select(
        "pdf_id",
        "pdf_url",
        "dl_status",
        "scrape_status",
        "num_pages",
        "num_pages_scraped",
        "page_nos",
        "is_fillable",
        "text",
    )


def scrape_links_entities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scrape every link and annotate its text with mentions of known entity names."""
    options = ScrapeOptions(annotator=build_name_annotator(spark, data_dir))
    records = _scrape_queue(spark, data_dir, output, options)
    return records.select(
        "pdf_id", "pdf_url", "dl_status", "scrape_status", "text", "nlp"
    )


def scrape_links_compat(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scrape up to five pages per link in legacy mode, for comparison with earlier runs."""
    options = ScrapeOptions(PageSelection(max_pages=5), legacy=True)
    return _scrape_queue(spark, data_dir, output, options).select(_NON_NLP_FIELDS)


def scrape_live_web(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    web: LiveWeb = LiveWeb(),
    options: ScrapeOptions = ScrapeOptions(),
    budget: int | None = None,
) -> DataFrame:
    """Scrape every link from the live web. Unreachable hosts produce ``Failed`` rows."""
    records = _scrape_queue(spark, data_dir, output, options, budget, web)
    return records.select(*_NON_NLP_FIELDS, "error")


def fetch_and_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each distinct queued URL, or a status explaining why it has none."""
    return texts_from_urls(
        read_table(spark, data_dir, "pdf_links"), stored_web(spark, data_dir)
    )


def scrape_new_links(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally scrape URLs that have no text in either the loaded records or ``output``."""
    folder = resolve_output_folder(spark, output, "new-records")
    table = KeyedTable(spark, folder, _NEW_RECORDS_SCHEMA, "pdf_url")
    history = read_table(spark, data_dir, "scrape_records")
    links_without_text = find_links_without_text(
        read_table(spark, data_dir, "pdf_links"), history
    )
    already_scraped = table.read().filter(F.col("scrape_status") == SUCCESS)
    pending = materialize(
        links_without_text.join(already_scraped, "pdf_url", "left_anti")
    )
    table.upsert(scrape(pending, stored_web(spark, data_dir), link_key=["pdf_url"]))
    return table.read()


def refresh_result_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replace the result files in ``output`` with one record per currently linked PDF URL.

    Files unchanged since their latest loaded record are not scraped again. An empty ``output`` is
    first seeded with the latest loaded records, so readers have data while the refresh runs.
    """
    location = resolve_output_folder(spark, output, "results")
    with scratch_scope(spark):
        previous = materialize(
            get_latest_per_url(read_table(spark, data_dir, "scrape_records"))
        )
        if GenerationStore(spark, location).current() is None:
            write_result_files(previous, location)
        links = read_table(spark, data_dir, "pdf_links")
        web = stored_web(spark, data_dir)
        write_result_files(refresh_records(previous, links, web), location)
    return read_result_files(spark, location)


def links_to_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Scrape the links and write a table of TF-IDF features labeled with fillable status."""
    links = read_table(spark, data_dir, "pdf_links").select("pdf_url").distinct()
    records = scrape(links, stored_web(spark, data_dir), link_key=["pdf_url"])
    documents = materialize(
        records.filter(F.isnotnull("text")).select(
            F.monotonically_increasing_id().alias("id"),
            "pdf_url",
            "is_fillable",
            "text",
        )
    )
    corpus = Corpus(
        documents,
        "id",
        normalizer=Normalizer(stop_words=read_stop_words(spark, data_dir)),
    )
    term_weights = tfidf_vectors(corpus).join(
        documents.drop("text").hint("merge"), "id"
    )
    features = term_weights.select("pdf_url", "term", "value", "is_fillable")
    folder = next_versioned_folder(
        spark, resolve_output_folder(spark, output, "features")
    )
    features.write.parquet(folder)
    return spark.read.schema(features.schema).parquet(folder)


def _scrape_queue(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    options: ScrapeOptions,
    budget: int | None = None,
    web: WebClient | None = None,
) -> DataFrame:
    return scrape_to_result_files(
        read_table(spark, data_dir, "pdf_links"),
        web or stored_web(spark, data_dir),
        resolve_output_folder(spark, output, "results"),
        options,
        budget,
    )
