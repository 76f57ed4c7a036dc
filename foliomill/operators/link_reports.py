"""Reports on a link queue with schema ``(link_seq, from_page, pdf_url)``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions import urls
from foliomill.functions.columns import sum_or_zero
from foliomill.functions.forms import is_fillable_document
from foliomill.operators.decoding import NO_TIMEOUT_DECODER, Decoder
from foliomill.operators.downloads import attach_responses, download
from foliomill.operators.joins import SkewedRows
from foliomill.operators.ordering import latest_per_key
from foliomill.operators.totals import ensure_grand_total_row
from foliomill.records import FAILED, FILLABLE, NOT_A_PDF, NOT_FILLABLE, SUCCESS
from foliomill.sources.pdf import PDF_HEADER
from foliomill.sources.web import HTTP_OK, WebClient
from foliomill.workspace import materialize

# 2^14 HyperLogLog registers give a standard error below 1%. Small sets stay compact and exact.
SKETCH_BITS = 14


def summarize_referrers(
    links: DataFrame, web: WebClient, decoder: Decoder = NO_TIMEOUT_DECODER
) -> DataFrame:
    """Count links by download status, PDF pages and fillable forms for each ``from_page``."""
    files = decoder.inspect(download(links, web)).select(
        "request_url",
        "download_error",
        "num_pages",
        is_fillable_document(F.col("annotated_pages")).alias("is_fillable"),
    )
    status = F.col("dl_status")
    return (
        attach_responses(links, files, ["link_seq"])
        .groupBy("from_page")
        .agg(
            F.count("*").alias("n_links"),
            F.count_if(status == SUCCESS).alias("n_downloaded"),
            F.count_if(status == FAILED).alias("n_failed"),
            F.count_if(status == NOT_A_PDF).alias("n_not_pdf"),
            sum_or_zero("num_pages").alias("total_pages"),
            F.count_if(F.col("is_fillable") == FILLABLE).alias("n_fillable"),
        )
    )


def catalog_forms(records: DataFrame, links: DataFrame) -> DataFrame:
    """List URLs whose latest conclusive result is fillable, with link and referrer counts."""
    is_conclusive = F.col("is_fillable").isin(FILLABLE, NOT_FILLABLE)
    classified = records.filter(F.isnotnull("pdf_url") & is_conclusive)
    results = classified.select(
        "pdf_url", "record_id", "scraped_at", "num_pages", "is_fillable"
    )
    latest = latest_per_key(results, "pdf_url", ["scraped_at", "record_id"])
    link_counts = links.groupBy("pdf_url").agg(
        F.count("*").alias("n_links"),
        F.count_distinct("from_page").alias("n_referrers"),
    )
    forms = latest.filter(F.col("is_fillable") == FILLABLE).drop("is_fillable")
    return forms.join(link_counts, "pdf_url", "left").fillna(
        0, ["n_links", "n_referrers"]
    )


def find_broken_links(
    links: DataFrame, web: WebClient, records: DataFrame
) -> DataFrame:
    """Find page/URL pairs that fail to download, with ``http_status`` and ``last_success_at``."""
    broken = materialize(
        attach_responses(links, download(links, web).drop("content"), ["link_seq"])
        .filter(F.col("dl_status") == FAILED)
        .groupBy("from_page", "pdf_url")
        .agg(F.count("*").alias("n_links"), F.max("http_status").alias("http_status"))
    )
    last_successes = (
        records.filter(F.col("dl_status") == SUCCESS)
        .groupBy("pdf_url")
        .agg(F.max("scraped_at").alias("last_success_at"))
    )
    joined = SkewedRows(broken, "pdf_url", ["from_page"]).join(last_successes, "left")
    return joined.select(*broken.columns, "last_success_at")


def audit_pdf_link_check(links: DataFrame, files: DataFrame) -> DataFrame:
    """Find URLs where the ``.pdf`` link check disagrees with the stored content's file header."""
    header = F.substring("content", 1, len(PDF_HEADER))
    responses = files.filter(F.col("http_status") == HTTP_OK).select(
        F.col("url").alias("request_url"),
        "host",
        header.eqNullSafe(PDF_HEADER).alias("is_pdf"),
    )
    requests = (
        links.filter(F.isnotnull("pdf_url"))
        .groupBy("pdf_url")
        .agg(F.count("*").alias("n_links"))
        .withColumn("request_url", urls.request_url("pdf_url"))
    )
    problem = F.when(F.col("is_pdf"), "skipped_pdf").otherwise("not_pdf_content")
    return (
        SkewedRows(requests, "request_url", ["pdf_url"])
        .join(responses)
        .filter(F.col("is_pdf") != urls.is_pdf_link("pdf_url"))
        .select("pdf_url", "host", problem.alias("problem"), "n_links")
    )


def estimate_crawl_size(links: DataFrame) -> DataFrame:
    """Count PDF links and estimate distinct URLs and referring pages, per host and overall."""
    metrics = {"approx_urls": "pdf_url", "approx_referrers": "from_page"}

    def build_sketch(column: str) -> Column:
        # Hash values first, since HLL sketches ignore empty strings.
        return F.hll_sketch_agg(
            F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_BITS
        )

    def estimate_cardinality(column: str) -> Column:
        # Union the sketch with itself to make the estimate independent of insertion order.
        merged = F.hll_union_agg(column)
        return F.hll_sketch_estimate(F.hll_union(merged, merged))

    pdf_links = links.filter(urls.is_pdf_link("pdf_url"))
    totals = (
        pdf_links.groupBy(urls.host("pdf_url").alias("host"))
        .agg(
            F.count("*").alias("n_links"),
            *(build_sketch(c).alias(c) for c in metrics.values()),
        )
        .rollup("host")
        .agg(
            F.when(F.grouping("host") == 1, "all").otherwise("host").alias("level"),
            F.sum("n_links").alias("n_links"),
            *(
                estimate_cardinality(column).alias(name)
                for name, column in metrics.items()
            ),
        )
    )
    return ensure_grand_total_row(
        totals.select("level", "host", "n_links", *metrics), pdf_links
    )
