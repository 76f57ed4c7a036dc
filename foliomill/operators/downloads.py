"""Download linked files. Requests are deduplicated, so each URL is fetched once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.functions import urls
from foliomill.operators.joins import SkewedRows
from foliomill.records import ERROR, FAILED, NOT_A_PDF, SUCCESS
from foliomill.sources.web import WebClient


def download(links: DataFrame, web: WebClient) -> DataFrame:
    """Fetch the ``pdf_url`` values that look like PDFs, returning one response per request URL."""
    pdf_links = links.filter(urls.is_pdf_link("pdf_url"))
    return web.fetch(pdf_links.select(urls.request_url("pdf_url").alias("request_url")))


def attach_responses(
    links: DataFrame, responses: DataFrame, link_key: Sequence[str]
) -> DataFrame:
    """Add ``dl_status``, ``download_error`` and the matching response's columns to each link.

    ``responses`` is derived from :func:`download`. Drop or reduce ``content`` first, since the
    join replicates each response to every link that references it. ``link_key`` distinguishes
    links to the same URL and is used to salt the join.
    """
    is_pdf = urls.is_pdf_link("pdf_url")
    requests = links.withColumn(
        "request_url", F.when(is_pdf, urls.request_url("pdf_url"))
    )
    joined = SkewedRows(requests, "request_url", link_key).join(
        responses.withColumn("_served", F.isnull("download_error")), "left"
    )
    status = (
        F.when(F.isnull("pdf_url"), ERROR)
        .when(~is_pdf, NOT_A_PDF)
        .when(F.col("_served"), SUCCESS)
        .otherwise(FAILED)
    )
    error = F.when(F.col("dl_status") == ERROR, "the link has no URL").when(
        F.col("dl_status") == FAILED, F.coalesce("download_error", F.lit("no answer"))
    )
    return (
        joined.withColumn("dl_status", status)
        .withColumn("download_error", error)
        .drop("request_url", "_served")
    )
