"""Jobs that check, download and report on the link queue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions import urls
from foliomill.functions.forms import is_fillable_document
from foliomill.operators import link_graph, link_reports
from foliomill.operators.archiving import Archive
from foliomill.operators.decoding import NO_TIMEOUT_DECODER
from foliomill.operators.downloads import attach_responses, download
from foliomill.operators.joins import SkewedRows
from foliomill.plans.inputs import stored_web
from foliomill.records import FILLABLE, NOT_FILLABLE
from foliomill.sources.folders import with_content
from foliomill.sources.tables import read_table
from foliomill.workspace import materialize, resolve_output_folder


def url_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each link's PDF flag, escaped URL and file name."""
    return read_table(spark, data_dir, "pdf_links").select(
        "link_seq",
        urls.is_pdf_link("pdf_url").alias("is_pdf"),
        urls.escape_spaces("pdf_url").alias("escaped_url"),
        urls.file_name("pdf_url").alias("file_name"),
    )


PREPARED_URLS_SQL = r"""
WITH escaped AS (SELECT *, replace(pdf_url, ' ', '%20') AS escaped_url FROM pdf_links),
paths AS (
    SELECT *,
           regexp_extract(escaped_url, '^([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)', 3)
               AS path
    FROM escaped)
SELECT link_seq, contains(pdf_url, '.pdf') AS is_pdf, escaped_url,
       replace(string_split(string_split(path, '/')[-1], ';')[1], '%20', '_') AS file_name
FROM paths
"""


def pdf_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download each linked file and return its download status, size and SHA-256 digest."""
    links = read_table(spark, data_dir, "pdf_links")
    responses = download(links, stored_web(spark, data_dir))
    response_stats = responses.select(
        "request_url", "download_error", *_size_and_digest()
    )
    fetched = attach_responses(links, response_stats, ["link_seq"])
    return fetched.select("link_seq", "pdf_url", "dl_status", "n_bytes", "sha256")


_LINK_RESPONSES_SQL = """
SELECT pdf_links.*, host, http_status,
       CASE WHEN http_status = 200 THEN coalesce(content, ''::BLOB) END AS body,
       CASE WHEN pdf_url IS NULL THEN 'Error' WHEN NOT contains(pdf_url, '.pdf') THEN 'Not a PDF'
            WHEN http_status = 200 THEN 'Success' ELSE 'Failed' END AS dl_status
FROM pdf_links LEFT JOIN web_files ON url = replace(string_split(pdf_url, '#')[1], ' ', '%20')
"""
DOWNLOADS_SQL = f"""
SELECT link_seq, pdf_url, dl_status,
       CASE WHEN dl_status = 'Success' THEN octet_length(body) END AS n_bytes,
       CASE WHEN dl_status = 'Success' THEN sha256(body) END AS sha256
FROM ({_LINK_RESPONSES_SQL})
"""


def pdf_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive every linked file and list each entry with the count of files sharing its name."""
    archive = _populate_archive(spark, data_dir, output)
    entries = materialize(archive.read(measures=_size_and_digest()))
    file_name_counts = entries.groupBy("file_name").agg(F.count("*").alias("same_name"))
    listing = SkewedRows(entries, "file_name", ["pdf_url"]).join(file_name_counts)
    return listing.select("pdf_url", "file_name", "same_name", "n_bytes", "sha256")


ARCHIVE_LISTING_SQL = f"""
SELECT pdf_url, file_name, count(*) OVER (PARTITION BY file_name) AS same_name, n_bytes, sha256
FROM (SELECT DISTINCT pdf_url, file_name, n_bytes, sha256
      FROM ({DOWNLOADS_SQL}) JOIN ({PREPARED_URLS_SQL}) USING (link_seq)
      WHERE dl_status = 'Success')
"""


def export_form_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    archive: Archive | None = None,
) -> DataFrame:
    """Export the known fillable forms from an archive to ``output`` and validate each file.

    If ``archive`` is omitted, a new one is populated from the link queue. Forms missing from the
    archive are reported but not downloaded. Size, digest and fillable status are computed from
    the exported files.
    """
    archive = archive or _populate_archive(spark, data_dir)
    folder = resolve_output_folder(spark, output, "forms")
    listing = archive.export(form_catalog(spark, data_dir), folder)
    paths = listing.select("pdf_url", F.col("file_path").alias("path")).dropna()
    exported = with_content(paths, folder)
    checks = NO_TIMEOUT_DECODER.inspect(
        exported.select("pdf_url", "content", *_size_and_digest())
    )
    checks = checks.withColumn(
        "is_fillable", is_fillable_document(F.col("annotated_pages"))
    )
    return listing.join(checks, "pdf_url", "left").select(
        "pdf_url",
        "file_name",
        F.isnotnull("file_path").alias("exported"),
        "file_path",
        "n_bytes",
        "sha256",
        "is_fillable",
    )


def _populate_archive(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> Archive:
    archive = Archive(spark, resolve_output_folder(spark, folder, "archive"))
    archive.add(read_table(spark, data_dir, "pdf_links"), stored_web(spark, data_dir))
    return archive


def referrer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize successful downloads, page counts and fillable forms per referring page."""
    links = read_table(spark, data_dir, "pdf_links")
    return link_reports.summarize_referrers(links, stored_web(spark, data_dir))


def form_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the known fillable forms with their link and referrer counts in the current crawl."""
    return link_reports.catalog_forms(
        read_table(spark, data_dir, "scrape_records"),
        read_table(spark, data_dir, "pdf_links"),
    )


FORM_CATALOG_SQL = """
WITH newest AS (
    SELECT pdf_url, record_id, scraped_at, num_pages, is_fillable FROM scrape_records
    WHERE pdf_url IS NOT NULL AND is_fillable IN ('Fillable PDF.', 'Not a fillable PDF.')
    QUALIFY row_number() OVER (
        PARTITION BY pdf_url ORDER BY scraped_at DESC NULLS LAST, record_id DESC) = 1)
SELECT pdf_url, record_id, scraped_at, num_pages,
       count(link_seq) AS n_links, count(DISTINCT from_page) AS n_referrers
FROM newest LEFT JOIN pdf_links USING (pdf_url)
WHERE is_fillable = 'Fillable PDF.' GROUP BY ALL
"""


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List broken PDF links by referring page, with each URL's last successful download time."""
    return link_reports.find_broken_links(
        read_table(spark, data_dir, "pdf_links"),
        stored_web(spark, data_dir),
        read_table(spark, data_dir, "scrape_records"),
    )


BROKEN_LINKS_SQL = f"""
SELECT from_page, pdf_url, count(*) AS n_links, any_value(http_status) AS http_status,
       (SELECT max(scraped_at) FROM scrape_records r
        WHERE r.pdf_url = links.pdf_url AND r.dl_status = 'Success') AS last_success_at
FROM ({_LINK_RESPONSES_SQL}) links WHERE dl_status = 'Failed' GROUP BY from_page, pdf_url
"""


def url_gate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find links that the ``.pdf`` URL check misclassifies: skipped PDFs and accepted non-PDFs."""
    return link_reports.audit_pdf_link_check(
        read_table(spark, data_dir, "pdf_links"),
        read_table(spark, data_dir, "web_files"),
    )


MISCLASSIFIED_LINKS_SQL = f"""
SELECT pdf_url, host, if(contains(pdf_url, '.pdf'), 'not_pdf_content', 'skipped_pdf') AS problem,
       count(*) AS n_links
FROM ({_LINK_RESPONSES_SQL})
WHERE starts_with(hex(body), hex('%PDF-')) <> contains(pdf_url, '.pdf') GROUP BY ALL
"""


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct URLs and referring pages per host to size a crawl before downloading."""
    return link_reports.estimate_crawl_size(read_table(spark, data_dir, "pdf_links"))


def form_score_spreading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unscraped URLs by propagating fillable scores through shared referring pages."""
    known_scores = (
        read_table(spark, data_dir, "scrape_records")
        .filter(F.col("is_fillable").isin(FILLABLE, NOT_FILLABLE))
        .groupBy("pdf_url")
        .agg(F.avg((F.col("is_fillable") == FILLABLE).cast("int")).alias("score"))
    )
    edges = link_graph.build_link_edges(read_table(spark, data_dir, "pdf_links"))
    return link_graph.propagate_scores(edges, known_scores)


def link_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the linked PDFs into collections connected by shared referring pages."""
    edges = link_graph.build_link_edges(read_table(spark, data_dir, "pdf_links"))
    return link_graph.find_collections(edges)


def _size_and_digest() -> list[Column]:
    size = F.octet_length("content").cast("long")
    return [size.alias("n_bytes"), F.sha2("content", 256).alias("sha256")]
