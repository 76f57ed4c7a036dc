"""Schemas and readers for the crawl tables."""

from pyspark.sql import DataFrame, SparkSession

from foliomill.records import ANNOTS_TYPE, MENTIONS_TYPE

SCHEMAS = {
    # The link queue and the HTTP response for each requested URL.
    "pdf_links": "link_seq bigint, from_page string, pdf_url string, found_at timestamp",
    "web_files": "url string, host string, http_status int, modified_at timestamp, content binary",
    # Documents decoded and annotated upstream.
    "pdf_pages": "pdf_id bigint, page_no int, text string",
    "page_annotations": (
        f"pdf_id bigint, page_no int, annots_indirect boolean, annots {ANNOTS_TYPE}"
    ),
    "ner_responses": "pdf_id bigint, response string",
    # Previous runs: loaded records, manual labels, and result files that are not loaded yet.
    "scrape_records": (
        "record_id bigint, run_id bigint, scraped_at timestamp, pdf_id bigint, from_page string,"
        " pdf_url string, dl_status string, scrape_status string, num_pages int,"
        f" num_pages_scraped int, is_fillable string, text string, nlp {MENTIONS_TYPE}"
    ),
    "form_labels": "record_id bigint, is_form boolean, labelled_at timestamp",
    "result_files": "file_path string, written_at timestamp, content string",
    # Word lists.
    "stop_words": "word string",
    "noun_lexicon": "lemma string",
    "lemma_exceptions": "form string, lemma string",
    "entity_names": "entity_name string, ner string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in ``input_dir``, with the schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(input_dir)
