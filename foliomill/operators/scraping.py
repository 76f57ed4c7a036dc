"""Scraping links into one record per link.

The expensive steps (download, decoding and annotation) run once per distinct URL, in a single
stage. Their results are materialized without the PDF bytes before being joined back to the links,
so that re-reading the records never triggers another download.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions import urls
from foliomill.functions.forms import is_fillable_document
from foliomill.functions.mentions import all_mentions, first_sentence_mentions
from foliomill.functions.pages import PageSelection
from foliomill.operators.annotating import AnyAnnotator, annotated_sentences
from foliomill.operators.decoding import Decoder
from foliomill.operators.downloads import attach_responses, download
from foliomill.operators.ordering import add_row_numbers
from foliomill.records import FAILED, MENTIONS_TYPE, NOT_A_PDF, SUCCESS
from foliomill.sources.batches import materialize_in_slices
from foliomill.sources.folders import read_files
from foliomill.sources.listing import Lister, list_folders
from foliomill.sources.result_files import write_result_files
from foliomill.sources.web import WebClient

_CUTOFF_QUANTILE_ACCURACY = 100_000


@dataclass(frozen=True)
class ScrapeOptions:
    """Options that control what is extracted from each file.

    ``legacy`` reproduces the behavior of earlier runs, so that new records are comparable to them:
    the first-annotation form check, the shifted page sample, entities of the first sentence only,
    and a ``num_pages_scraped`` derived from the page limit rather than from the pages read.
    """

    pages: PageSelection = PageSelection()
    annotator: AnyAnnotator | None = None
    legacy: bool = False
    decoder: Decoder = Decoder()


def scrape_to_result_files(
    links: DataFrame,
    web: WebClient,
    output: str,
    options: ScrapeOptions = ScrapeOptions(),
    budget: int | None = None,
) -> DataFrame:
    """Scrape queued links, write result files to ``output`` and return the records.

    ``links`` has ``link_seq``, ``from_page`` and ``pdf_url``. ``budget`` limits the number of
    attempts. Any previous result in ``output`` is replaced once the new one is complete.
    """
    records = scrape(assign_pdf_ids(links, budget), web, options)
    write_result_files(records, output)
    return records


def assign_pdf_ids(
    links: DataFrame, budget: int | None = None, first_id: int = 0
) -> DataFrame:
    """Assign ``pdf_id`` in ``link_seq`` order, and keep the links with ids below ``budget``.

    The budget limits attempts, so rejected, failed and duplicate links all count against it.
    """
    queue = links.select("link_seq", "from_page", "pdf_url")
    if budget is not None:
        queue = _filter_queue_head(queue, budget - first_id)
    numbered = add_row_numbers(queue, ["link_seq"], "pdf_id", start=first_id)
    return numbered if budget is None else numbered.filter(F.col("pdf_id") < budget)


def scrape(
    links: DataFrame,
    web: WebClient,
    options: ScrapeOptions = ScrapeOptions(),
    link_key: Sequence[str] = ("link_seq",),
) -> DataFrame:
    """Scrape each link's ``pdf_url`` and add the result columns, keeping rows for failed links.

    Adds the record fields from ``dl_status`` on, ``page_nos`` with the pages read, and ``error``.
    """
    results = materialize_in_slices(scrape_responses(download(links, web), options))
    return (
        attach_responses(links, results, link_key)
        .withColumn("error", F.coalesce("download_error", "error"))
        .drop("download_error")
    )


def scrape_responses(
    responses: DataFrame, options: ScrapeOptions = ScrapeOptions()
) -> DataFrame:
    """Extract the record fields from each response. They are all null if the download failed."""
    records = scrape_files(responses.drop("http_status"), "request_url", options)
    fields = [name for name in records.columns if name not in responses.columns]
    is_downloaded = F.isnull("download_error")
    return records.withColumns(
        {name: F.when(is_downloaded, F.col(name)) for name in fields}
    )


def scrape_files(
    files: DataFrame, key: str, options: ScrapeOptions = ScrapeOptions()
) -> DataFrame:
    """Replace the PDF bytes in ``content`` with the record fields from ``scrape_status`` on."""
    documents = options.decoder.extract(
        files, key, options.pages, legacy=options.legacy
    )
    if options.annotator is not None:
        documents = documents.withColumn(
            "_found", annotated_sentences("text", options.annotator)
        )
    is_extracted = F.col("scrape_status") == SUCCESS
    return documents.select(
        *(name for name in files.columns if name != "content"),
        "scrape_status",
        "num_pages",
        _pages_scraped(is_extracted, options).alias("num_pages_scraped"),
        F.when(is_extracted, F.col("pages.page_no")).alias("page_nos"),
        is_fillable_document(F.col("annotated_pages"), options.legacy).alias(
            "is_fillable"
        ),
        "text",
        _mentions(options).alias("nlp"),
        F.when(~is_extracted, F.concat_ws(": ", "reason", "detail")).alias("error"),
    )


def scrape_folder(
    spark: SparkSession,
    root: str,
    options: ScrapeOptions = ScrapeOptions(),
    lister: Lister = list_folders,
) -> DataFrame:
    """Return ``path``, ``n_bytes`` and the record fields of every ``.pdf`` file under ``root``."""
    files = read_files(spark, root, lister=lister)
    with_sizes = files.withColumn("n_bytes", F.octet_length("content").cast("long"))
    return scrape_files(with_sizes, "path", options)


def texts_from_urls(
    df: DataFrame,
    web: WebClient,
    url_column: str = "pdf_url",
    pages: PageSelection = PageSelection(),
    decoder: Decoder = Decoder(),
) -> DataFrame:
    """Return ``pdf_url``, ``status`` and ``text`` per distinct URL, with no form check or ids."""
    links = df.select(F.col(url_column).alias("pdf_url")).dropna()
    documents = decoder.extract(
        download(links, web), "request_url", pages, annotations=False
    )
    texts = materialize_in_slices(
        documents.select("request_url", "download_error", "scrape_status", "text")
    )
    status = (
        F.when(F.col("dl_status") == NOT_A_PDF, NOT_A_PDF)
        .when(F.col("dl_status") == FAILED, f"Download: {FAILED}")
        .otherwise(F.concat(F.lit("Scrape: "), "scrape_status"))
    )
    results = attach_responses(links.distinct(), texts, ["pdf_url"])
    return results.select("pdf_url", status.alias("status"), "text")


def find_links_without_text(links: DataFrame, records: DataFrame) -> DataFrame:
    """Return the PDF URLs that no record has text for, each with the page of its first link.

    ``reason`` is ``new`` for a URL that was never attempted, otherwise ``retry``.
    """
    history = records.groupBy("pdf_url").agg(
        F.bool_or(F.col("scrape_status").eqNullSafe(SUCCESS)).alias("has_text")
    )
    return (
        links.filter(urls.is_pdf_link("pdf_url"))
        .groupBy("pdf_url")
        .agg(F.min_by("from_page", "link_seq").alias("from_page"))
        .join(history, "pdf_url", "left")
        .filter(~F.col("has_text").eqNullSafe(True))
        .withColumn("reason", F.when(F.isnull("has_text"), "new").otherwise("retry"))
        .select("pdf_url", "reason", "from_page")
    )


def _filter_queue_head(queue: DataFrame, n_links: int) -> DataFrame:
    """Keep the first ``n_links`` plus a small margin, using a filter that can be pushed down."""
    quantile = min(
        1.0, max(n_links, 0) / max(queue.count(), 1) + 2 / _CUTOFF_QUANTILE_ACCURACY
    )
    cutoff = queue.agg(
        F.percentile_approx("link_seq", quantile, _CUTOFF_QUANTILE_ACCURACY)
    ).first()[0]
    # The estimate is computed as a double, which may round a very large ``link_seq`` down.
    upper_bound = min((cutoff or 0) + (abs(cutoff or 0) >> 51), 2**63 - 1)
    return queue.filter(F.col("link_seq") <= upper_bound)


def _pages_scraped(is_extracted: Column, options: ScrapeOptions) -> Column:
    if not options.legacy:
        return F.when(is_extracted, F.size("pages")).otherwise(0)
    declared_pages = F.col("num_pages")
    max_pages = options.pages.max_pages
    return F.least(F.nullif(declared_pages, F.lit(0)), F.lit(max_pages))


def _mentions(options: ScrapeOptions) -> Column:
    if options.annotator is None:
        return F.lit(None).cast(MENTIONS_TYPE)
    return (
        first_sentence_mentions("_found") if options.legacy else all_mentions("_found")
    )
