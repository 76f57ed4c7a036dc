"""Streaming jobs over the link queue. No watermark is set, so late links are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions.urls import is_pdf_link, request_url
from foliomill.sources.keyed import KeyedTable
from foliomill.sources.stored import AppendTable
from foliomill.streaming.base import StreamJob


class HourlyLinkCounts(StreamJob):
    """Counts links per UTC hour, broken down into PDF, non-PDF and missing URLs."""

    SCHEMA = "hour_start timestamp, n_links bigint, n_pdf bigint, n_not_pdf bigint, n_no_url bigint"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = KeyedTable(spark, f"{folder}/counts", self.SCHEMA, "hour_start")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.groupBy(F.window("found_at", "1 hour"))
            .agg(
                F.count("*").alias("n_links"),
                F.count_if(is_pdf_link("pdf_url")).alias("n_pdf"),
                F.count_if(~is_pdf_link("pdf_url")).alias("n_not_pdf"),
                F.count_if(F.isnull("pdf_url")).alias("n_no_url"),
            )
            .withColumn("hour_start", F.col("window.start"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class FirstSeenUrls(StreamJob):
    """Deduplicates PDF URLs, appending each with its first link in the batch that first sees it.

    Uses an aggregation rather than ``dropDuplicates``, which would keep an arbitrary link and
    cause skew by shuffling every duplicate of a hot URL to one task.
    """

    SCHEMA = "request_url string, link_seq bigint, from_page string, pdf_url string"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.urls = AppendTable(spark, f"{folder}/urls", self.SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # In a stream, current_timestamp() is the micro-batch timestamp and is stable on replay.
        return (
            stream_df.filter(is_pdf_link("pdf_url"))
            .withColumn("batch_time", F.current_timestamp())
            .groupBy(request_url("pdf_url").alias("request_url"))
            .agg(
                F.min(F.struct("link_seq", "from_page", "pdf_url")).alias("first_link"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
            .filter("is_new")
            .select("request_url", "first_link.*")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.urls.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.urls.read()
