"""Jobs on the PDF files of a stored crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions.forms import is_fillable_page, verdict
from foliomill.operators.decoding import NO_TIMEOUT_DECODER, Decoder
from foliomill.plans.inputs import read_served_files
from foliomill.sources.stored import add_missing
from foliomill.workspace import materialize, resolve_output_folder


def page_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared and actual page counts of each file."""
    files = NO_TIMEOUT_DECODER.inspect(
        read_served_files(spark, data_dir), annotations=False
    )
    return files.select("url", "num_pages", "pages_found")


def page_text(
    spark: SparkSession, data_dir: str, decoder: Decoder = NO_TIMEOUT_DECODER
) -> DataFrame:
    """Extract the text of each page of every readable file, or null if it cannot be decoded."""
    files = decoder.extract(
        read_served_files(spark, data_dir), "url", annotations=False
    )
    return files.select("url", F.inline("pages"))


def extract_guard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    decoder: Decoder = Decoder(),
) -> DataFrame:
    """Extract each file's text with a timeout, and quarantine the failures in ``output``."""
    files = decoder.extract(
        read_served_files(spark, data_dir), "url", annotations=False
    )
    results = materialize(
        files.select("url", "scrape_status", "reason", "detail", "text")
    )
    failures = results.filter(F.isnotnull("reason")).select("url", "reason", "detail")
    add_missing(
        failures, resolve_output_folder(spark, output, "quarantine"), ["url", "reason"]
    )
    return results.drop("detail")


def fillable_files(spark: SparkSession, data_dir: str, max_pages: int = 5) -> DataFrame:
    """Return each file's fillable status, with and without a page cap, and its first form page."""
    form_pages = F.filter(
        "annotated_pages", lambda page: is_fillable_page(page["annots"])
    )
    first_form_page = F.col("first_form_page")
    is_readable = F.isnotnull("pages_found")
    is_form = F.when(is_readable, first_form_page.isNotNull())
    is_form_within_cap = F.when(
        is_readable, first_form_page.isNotNull() & (first_form_page <= max_pages)
    )
    return (
        NO_TIMEOUT_DECODER.inspect(read_served_files(spark, data_dir))
        .withColumn("first_form_page", F.array_min(form_pages["page_no"]))
        .select(
            "url",
            verdict(is_form).alias("is_fillable"),
            verdict(is_form_within_cap).alias("is_fillable_capped"),
            first_form_page,
        )
    )
