"""Streaming jobs that scrape links as a crawler queues them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.models.naive_bayes import NaiveBayes
from foliomill.operators.downloads import attach_responses, download
from foliomill.operators.scraping import (
    ScrapeOptions,
    assign_pdf_ids,
    scrape,
    scrape_responses,
)
from foliomill.records import MENTIONS_TYPE
from foliomill.sources.batches import materialize_in_slices
from foliomill.sources.stored import AppendTable, ResultFileTable
from foliomill.sources.web import WebClient
from foliomill.streaming.base import StreamJob


class LinkScraper(StreamJob):
    """Appends one scrape record per link. ``pdf_id`` is sequential across batches and restarts.

    ``budget`` caps the scrape attempts over the table's lifetime. The next ID and the remaining
    budget are both derived from the stored records, so they always stay consistent with them.
    Links beyond the budget are never requested, and raising the budget does not backfill them.
    """

    SCHEMA = (
        "pdf_id bigint, link_seq bigint, from_page string, pdf_url string, dl_status string,"
        " scrape_status string, num_pages int, num_pages_scraped int, is_fillable string,"
        f" text string, nlp {MENTIONS_TYPE}, error string"
    )
    TABLE = AppendTable

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        web: WebClient,
        options: ScrapeOptions = ScrapeOptions(),
        budget: int | None = None,
    ):
        super().__init__(spark, folder)
        self.web = web
        self.options = options
        self.budget = budget
        self.records = self.TABLE(spark, f"{folder}/records", self.SCHEMA)
        self._known_next_id: int | None = None

    def follow(
        self,
        links_df: DataFrame,
        is_crawl_finished: Callable[[], bool],
        poll_seconds: float = 5.0,
    ) -> None:
        """Scrape until the budget is exhausted, or the crawl is finished and the queue is empty."""
        query = self.start(links_df)
        try:
            while not self._budget_is_spent():
                if is_crawl_finished():
                    query.processAllAvailable()
                    break
                if query.awaitTermination(poll_seconds):
                    break
        finally:
            query.stop()

    def drain(self, stream_df: DataFrame) -> None:
        if not self._budget_is_spent():
            super().drain(stream_df)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if (
            self.records.loads(batch_id)
            or self._budget_is_spent()
            or batch_df.isEmpty()
        ):
            return
        links_df = assign_pdf_ids(batch_df, self.budget, self._next_id())
        self.records.append(scrape(links_df, self.web, self.options), batch_id)
        self._known_next_id = _get_next_pdf_id(links_df)

    def result(self) -> DataFrame:
        return self.records.read()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # List the stored loads once at startup, so a batch's cost depends only on its own size.
        self._known_next_id = _get_next_pdf_id(self.records.last_load())
        return stream_df

    def _next_id(self) -> int:
        cached_id = self._known_next_id
        return (
            _get_next_pdf_id(self.records.last_load())
            if cached_id is None
            else cached_id
        )

    def _budget_is_spent(self) -> bool:
        return self.budget is not None and self._next_id() >= self.budget


class LinkFileScraper(LinkScraper):
    """A :class:`LinkScraper` that writes each batch as a folder of result files.

    A folder is committed by its ``_SUCCESS`` marker, so an interrupted job leaves no duplicate or
    partial records.
    """

    SCHEMA = (
        "pdf_id bigint, from_page string, pdf_url string, dl_status string, scrape_status string,"
        " num_pages int, num_pages_scraped int, is_fillable string, text string,"
        f" nlp {MENTIONS_TYPE}"
    )
    TABLE = ResultFileTable


def _get_next_pdf_id(records_df: DataFrame) -> int:
    return records_df.agg(F.max("pdf_id") + 1).first()[0] or 0


class LinkScorer(StreamJob):
    """Scrapes each link and appends its ``log_odds`` of being a form, using a pretrained model."""

    SCHEMA = "link_seq bigint, pdf_url string, dl_status string, is_fillable string, log_odds double"

    def __init__(
        self, spark: SparkSession, folder: str, web: WebClient, model_folder: str
    ):
        super().__init__(spark, folder)
        self.web = web
        self.model = NaiveBayes.load(spark, model_folder)
        self.scores = AppendTable(spark, f"{folder}/scores", self.SCHEMA)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.scores.loads(batch_id):
            return
        scraped_df = materialize_in_slices(
            scrape_responses(download(batch_df, self.web))
        )
        scored_df = self.model.score(scraped_df, "request_url")
        self.scores.append(
            attach_responses(batch_df, scored_df, ["link_seq"]), batch_id
        )

    def result(self) -> DataFrame:
        return self.scores.read()
