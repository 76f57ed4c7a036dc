"""Jobs that export, load and audit the records of earlier runs."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.operators import history
from foliomill.operators.decoded_records import build_decoded_records
from foliomill.operators.loading import (
    LatestRecords,
    ResultTables,
    write_by_run_label,
    replace_table,
)
from foliomill.operators.partitioning import repartition_if_small
from foliomill.plans.documents import DOCUMENT_TEXTS_SQL, DOCUMENT_VERDICTS_SQL
from foliomill.plans.entities import MENTIONS_SQL
from foliomill.sources.result_files import read_result_files, write_result_files
from foliomill.sources.tables import read_table
from foliomill.workspace import resolve_output_folder


def scrape_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the loaded records to result files in ``output`` and read them back."""
    records = repartition_if_small(
        read_table(spark, data_dir, "scrape_records"), "record_id"
    )
    location = resolve_output_folder(spark, output, "export")
    write_result_files(records, location)
    return read_result_files(spark, location)


EXPORTED_RECORDS_SQL = """
SELECT pdf_id, nullif(from_page, '') AS from_page, nullif(pdf_url, '') AS pdf_url,
       nullif(dl_status, '') AS dl_status, nullif(scrape_status, '') AS scrape_status, num_pages,
       num_pages_scraped, nullif(is_fillable, '') AS is_fillable, nullif(text, '') AS text, nlp
FROM scrape_records
"""


def load_result_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Load raw result files into the catalog table ``table`` and quarantine malformed records."""
    folder = resolve_output_folder(spark, output, "loaded")
    tables = ResultTables(spark, folder, table or f"scrape_results_{uuid.uuid4().hex}")
    tables.load(read_table(spark, data_dir, "result_files"))
    return tables.all_records()


def load_decoded_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Build records from external decoder output and load them into the catalog table ``table``.

    Rerunning the job overwrites the table.
    """
    source_names = ("pdf_pages", "page_annotations", "ner_responses")
    source_dfs = (
        read_table(spark, data_dir, source_name) for source_name in source_names
    )
    table_name = table or f"decoded_documents_{uuid.uuid4().hex}"
    return replace_table(
        build_decoded_records(*source_dfs),
        resolve_output_folder(spark, output, "decoded"),
        table_name,
    )


DECODED_RECORDS_SQL = f"""
WITH pages AS (
    SELECT pdf_id, count(*)::INT AS num_pages
    FROM (SELECT pdf_id, page_no FROM pdf_pages UNION SELECT pdf_id, page_no FROM page_annotations)
    GROUP BY pdf_id),
answered AS (
    SELECT pdf_id, bool_or(CASE WHEN json_valid(response)
                                THEN json_type(response, '$.sentences') = 'ARRAY' END) AS usable
    FROM ner_responses GROUP BY pdf_id),
found AS (
    SELECT pdf_id, list(struct_pack(text, ner, char_begin, char_end)
                        ORDER BY char_begin NULLS FIRST, char_end NULLS FIRST,
                                 text NULLS FIRST, ner NULLS FIRST) AS mentions
    FROM (SELECT DISTINCT pdf_id, text, ner, char_begin, char_end FROM ({MENTIONS_SQL}))
    GROUP BY pdf_id)
SELECT pdf_id, coalesce(scrape_status, 'Failed') AS scrape_status, num_pages,
       if(text IS NULL, 0, n_pages)::INT AS num_pages_scraped,
       coalesce(is_fillable, 'Fillable Check: Failed') AS is_fillable, text,
       CASE WHEN usable AND text IS NOT NULL THEN coalesce(mentions, []) END AS nlp
FROM pages FULL JOIN answered USING (pdf_id)
LEFT JOIN ({DOCUMENT_TEXTS_SQL}) USING (pdf_id)
LEFT JOIN ({DOCUMENT_VERDICTS_SQL}) USING (pdf_id)
LEFT JOIN found USING (pdf_id)
"""


def scrape_table_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, n_loads: int = 3
) -> DataFrame:
    """Upsert the records in ``n_loads`` batches into a table of the latest record per URL."""
    latest = LatestRecords(
        spark, resolve_output_folder(spark, output, "latest-records")
    )
    latest.backfill(read_table(spark, data_dir, "scrape_records"), n_loads)
    return latest.table.read().select(
        "pdf_url",
        "record_id",
        "scraped_at",
        "from_page",
        "dl_status",
        "scrape_status",
        "num_pages",
        "is_fillable",
        "text",
    )


LATEST_RECORDS_SQL = """
SELECT pdf_url, record_id, scraped_at, from_page, dl_status, scrape_status, num_pages,
       is_fillable, text
FROM scrape_records WHERE pdf_url IS NOT NULL AND dl_status <> 'Error'
QUALIFY row_number() OVER (
    PARTITION BY pdf_url ORDER BY scraped_at DESC NULLS LAST, record_id DESC) = 1
"""


def run_label(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each run's records under a label derived from its start time and return row counts."""
    records = read_table(spark, data_dir, "scrape_records")
    written = write_by_run_label(records, resolve_output_folder(spark, output, "runs"))
    return written.groupBy("run_id", "label", "label_extended").agg(
        F.count("*").alias("n_records")
    )


RUN_LABELS_SQL = """
SELECT run_id, strftime(began, '%-m_%-d_%-H_%-M') AS label,
       strftime(began, '%-m_%-d_%-H_%-M_%-S_') || microsecond(began) % 1000000 AS label_extended,
       n_records
FROM (SELECT run_id, make_timestamp(epoch_us(min(scraped_at))) AS began, count(*) AS n_records
      FROM scrape_records GROUP BY run_id)
"""


def host_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the loaded records by host and download status, with subtotals and a grand total."""
    return history.roll_up_hosts(read_table(spark, data_dir, "scrape_records"))


HOST_TOTALS_SQL = """
SELECT CASE grouping(host, dl_status) WHEN 0 THEN 'status' WHEN 1 THEN 'host' ELSE 'all' END
           AS level,
       host, dl_status, count(*) AS n_records, count(DISTINCT pdf_url) AS n_urls,
       count(*) FILTER (scrape_status = 'Success') AS n_scraped,
       count(*) FILTER (is_fillable = 'Fillable PDF.') AS n_fillable,
       coalesce(sum(num_pages), 0)::BIGINT AS total_pages
FROM (SELECT *, lower(regexp_extract_all(pdf_url, '^(?i:https?)://([^/:?#]*)', 1)[1]) AS host
      FROM scrape_records)
GROUP BY ROLLUP (host, dl_status)
"""


def document_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each URL's SCD Type 2 history, tracking text, page count and fillable status."""
    return history.build_version_history(read_table(spark, data_dir, "scrape_records"))


VERSION_HISTORY_SQL = """
WITH marked AS (
    SELECT *, row_number() OVER by_time = 1
              OR text IS DISTINCT FROM lag(text) OVER by_time
              OR num_pages IS DISTINCT FROM lag(num_pages) OVER by_time
              OR is_fillable IS DISTINCT FROM lag(is_fillable) OVER by_time AS is_first
    FROM scrape_records
    WHERE scrape_status = 'Success' AND pdf_url IS NOT NULL AND scraped_at IS NOT NULL
    WINDOW by_time AS (PARTITION BY pdf_url ORDER BY scraped_at, record_id)),
numbered AS (
    SELECT *, count(*) FILTER (is_first)
              OVER (PARTITION BY pdf_url ORDER BY scraped_at, record_id) AS version_no
    FROM marked),
sized AS (SELECT *, count(*) OVER (PARTITION BY pdf_url, version_no) AS n_records FROM numbered)
SELECT pdf_url, version_no, record_id, scraped_at AS valid_from,
       lead(scraped_at) OVER (PARTITION BY pdf_url ORDER BY version_no) AS valid_to,
       num_pages, is_fillable, n_records
FROM sized WHERE is_first
"""


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each loaded run for missing IDs, duplicate rows and spurious error rows."""
    return history.audit_runs(read_table(spark, data_dir, "scrape_records"))


RUN_AUDIT_SQL = """
WITH links AS (
    SELECT run_id, pdf_id, count(*) AS n, count(DISTINCT dl_status) AS statuses,
           bool_or(dl_status = 'Error') AS some_error, bool_and(dl_status = 'Error') AS all_error
    FROM scrape_records GROUP BY ALL)
SELECT run_id, sum(n)::BIGINT AS n_rows, count(*) AS n_links,
       max(pdf_id) - min(pdf_id) + 1 - count(*) AS missing_ids,
       sum(n - statuses)::BIGINT AS repeated_rows,
       count(*) FILTER (some_error AND NOT all_error) AS stray_errors,
       count(*) FILTER (all_error) AS real_errors,
       missing_ids = 0 AND n_rows = n_links AS is_clean
FROM links GROUP BY run_id
"""


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate size quantiles for forms and non-forms, to tune the page limit and sample size."""
    return history.estimate_size_quantiles(
        read_table(spark, data_dir, "scrape_records")
    )
