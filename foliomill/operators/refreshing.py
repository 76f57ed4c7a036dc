"""Incremental refresh of stored records, reusing results that are still valid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions import urls
from foliomill.functions.mentions import all_mentions
from foliomill.operators.annotating import AnyAnnotator, annotated_sentences
from foliomill.operators.joins import SkewedRows
from foliomill.operators.ordering import add_row_numbers
from foliomill.operators.partitioning import repartition_if_small
from foliomill.operators.scraping import ScrapeOptions, scrape
from foliomill.records import RECORD_FIELDS, SUCCESS
from foliomill.sources.keyed import KeyedTable
from foliomill.sources.tables import SCHEMAS
from foliomill.sources.web import LastModifiedWebClient
from foliomill.workspace import materialize, scratch_scope


def refresh_records(
    previous_records: DataFrame,
    links: DataFrame,
    web: LastModifiedWebClient,
    options: ScrapeOptions = ScrapeOptions(),
) -> DataFrame:
    """Return one record per currently linked PDF URL, numbered in the order of its first link.

    ``previous_records`` has at most one record per URL, with its ``scraped_at``. If that record has
    text and the host reports the file as unmodified since then, its result is reused without a
    download. Every other URL is scraped again, so a new failure replaces an old success.
    """
    first_links = (
        links.filter(urls.is_pdf_link("pdf_url"))
        .groupBy("pdf_url")
        .agg(F.min("link_seq"), F.min_by("from_page", "link_seq"))
        .toDF("pdf_url", "link_seq", "from_page")
    )
    numbered_links = add_row_numbers(first_links, ["link_seq"], "pdf_id")
    successes = previous_records.filter(F.col("scrape_status") == SUCCESS)
    unchanged = materialize(_find_unchanged(numbered_links, successes, web))
    previous_results = successes.select(*RECORD_FIELDS).drop("pdf_id", "from_page")
    reused = unchanged.join(previous_results.hint("merge"), "pdf_url")
    scraped = scrape(
        materialize(numbered_links.join(unchanged, "pdf_id", "left_anti")), web, options
    )
    return reused.select(*RECORD_FIELDS).union(scraped.select(*RECORD_FIELDS))


def _find_unchanged(
    links: DataFrame, successes: DataFrame, web: LastModifiedWebClient
) -> DataFrame:
    with_scraped_at = links.join(
        successes.select("pdf_url", "scraped_at").dropna(), "pdf_url"
    )
    requests = materialize(
        with_scraped_at.withColumn("request_url", urls.request_url("pdf_url"))
    )
    return (
        SkewedRows(requests, "request_url", ["pdf_id"])
        .join(web.modified_times(requests))
        .filter(F.col("modified_at") <= F.col("scraped_at"))
        .select(links.columns)
    )


class AnnotatedRecords:
    """A stored table of scrape records whose missing entities are backfilled incrementally.

    A record is *pending* while it has text but a null ``nlp``. An empty list counts as annotated.
    ``backfilled`` marks the records whose ``nlp`` came from a backfill run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{SCHEMAS['scrape_records']}, backfilled boolean"
        self.table = KeyedTable(
            spark, folder, schema, "record_id", newest_by=["backfilled"]
        )

    def add(self, records: DataFrame) -> None:
        """Insert records with a new id. Existing records keep their entities."""
        self.table.upsert(records.withColumn("backfilled", F.lit(False)))

    def backfill(self, annotator: AnyAnnotator, n_batches: int = 1) -> int:
        """Annotate pending records, and return how many remain pending because their call failed.

        Results are committed in ``n_batches`` batches, so an interrupted run loses at most one.
        """
        n_failed = 0
        for batch in self.table.read_parts(n_batches):
            pending = repartition_if_small(
                batch.filter(F.isnull("nlp") & F.isnotnull("text")), "record_id"
            )
            annotated = pending.withColumn(
                "nlp", annotated_sentences("text", annotator)
            )
            with scratch_scope(self.table.spark):
                results = materialize(annotated.withColumn("nlp", all_mentions("nlp")))
                n_attempted, n_succeeded = results.agg(
                    F.count("*"), F.count("nlp")
                ).first()
                if n_succeeded:
                    succeeded = results.filter(F.isnotnull("nlp"))
                    self.table.upsert(succeeded.withColumn("backfilled", F.lit(True)))
            n_failed += n_attempted - n_succeeded
        return n_failed
