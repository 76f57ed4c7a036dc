"""Jobs on documents that are already decoded into pages and annotations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions.pages import PageSelection
from foliomill.operators import documents
from foliomill.plans.text import SPACE_SQL, TEXT_TO_WORDS_SQL
from foliomill.sources.tables import read_table

PAGE_CAP = 5


def document_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each document's text from its pages; one unreadable page fails the document."""
    return documents.assemble_documents(read_table(spark, data_dir, "pdf_pages")).drop(
        "has_gaps"
    )


DOCUMENT_TEXTS_SQL = """
SELECT pdf_id, count(*) AS n_pages, if(count(text) = n_pages, 'Success', 'Failed') AS scrape_status,
       CASE WHEN count(text) = n_pages
            THEN string_agg(replace(text, chr(10), ' ') || chr(12), '' ORDER BY page_no) END AS text
FROM (SELECT DISTINCT * FROM pdf_pages) GROUP BY pdf_id
"""


def page_cap(
    spark: SparkSession, data_dir: str, max_pages: int = PAGE_CAP
) -> DataFrame:
    """Keep the first pages of each document, so that a few huge files do not dominate."""
    return documents.cap_pages(read_table(spark, data_dir, "pdf_pages"), max_pages)


CAPPED_PAGES_SQL = f"""
SELECT * FROM (SELECT DISTINCT * FROM pdf_pages)
QUALIFY row_number() OVER (PARTITION BY pdf_id ORDER BY page_no) <= {PAGE_CAP}
"""


def page_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each document's first two pages and a random sample of three others."""
    selection = PageSelection(leading_pages=2, sample_size=3)
    sampled_df = documents.sample_pages(
        read_table(spark, data_dir, "pdf_pages"), selection
    )
    n_selected = F.size("page_nos").alias("n_selected")
    return sampled_df.select("pdf_id", "n_pages", "sampled", n_selected, "page_nos")


def fillable_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag pages that contain an input field, under both the full and first-annotation rules."""
    return documents.flag_fillable_pages(
        read_table(spark, data_dir, "page_annotations")
    )


_WIDGET_TYPES_SQL = "[coalesce(a.field_type, a.parent_field_type) FOR a IN annots IF a.subtype = 'Widget']"
PAGE_FLAGS_SQL = f"""
SELECT DISTINCT pdf_id, page_no,
       coalesce(list_has_any({_WIDGET_TYPES_SQL}, ['Tx', 'Ch', 'Btn']), false) AS fillable,
       CASE WHEN annots_indirect IS NOT TRUE OR head IS NULL THEN false
            WHEN head.indirect IS NOT TRUE THEN NULL
            WHEN head.subtype IS DISTINCT FROM 'Widget' THEN false
            ELSE head.field_type IN ('Tx', 'Ch', 'Btn') END AS fillable_compat
FROM (SELECT *, ([a FOR a IN annots IF a IS NOT NULL])[1] AS head FROM page_annotations)
"""


def fillable_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document as fillable or not, under both the full and first-annotation rules."""
    return documents.classify_fillable_documents(
        read_table(spark, data_dir, "page_annotations")
    )


DOCUMENT_VERDICTS_SQL = f"""
SELECT pdf_id, count(*) AS pages_checked,
       if(bool_or(fillable), 'Fillable PDF.', 'Not a fillable PDF.') AS is_fillable,
       coalesce(
           first(if(fillable_compat, 'Fillable PDF.', 'Fillable Check: Failed') ORDER BY page_no)
               FILTER (fillable_compat IS NOT FALSE),
           'Not a fillable PDF.') AS is_fillable_compat
FROM ({PAGE_FLAGS_SQL}) GROUP BY pdf_id
"""


def page_cap_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pages checked with fillable forms found at several page caps, to help tune it."""
    annotations = read_table(spark, data_dir, "page_annotations")
    return documents.evaluate_page_caps(annotations, caps=(1, 2, 3, 5, 10, 0))


CAP_TRADEOFF_SQL = f"""
SELECT page_cap, count(*) FILTER (page_cap = 0 OR page_no <= page_cap) AS pages_checked,
       count(DISTINCT pdf_id) FILTER (fillable AND (page_cap = 0 OR page_no <= page_cap))
           AS forms_found,
       count(DISTINCT pdf_id) FILTER (fillable) - forms_found AS forms_missed,
       forms_found / nullif(forms_found + forms_missed, 0) AS recall
FROM (SELECT *, unnest([1, 2, 3, 5, 10, 0]) AS page_cap FROM ({PAGE_FLAGS_SQL})) GROUP BY page_cap
"""


def page_cap_term_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fraction of each long document's vocabulary retained under the page cap."""
    return documents.compute_cap_term_coverage(
        read_table(spark, data_dir, "pdf_pages"), PAGE_CAP
    )


TERM_COVERAGE_SQL = f"""
WITH placed AS (
    SELECT pdf_id, dense_rank() OVER (PARTITION BY pdf_id ORDER BY page_no) AS place,
           [w FOR w IN {TEXT_TO_WORDS_SQL} IF length(w) > 1] AS terms
    FROM pdf_pages)
SELECT pdf_id, max(place) AS n_pages, len(list_distinct(flatten(list(terms)))) AS n_terms,
       len(list_distinct(flatten(list(terms) FILTER (place <= {PAGE_CAP})))) AS n_terms_kept,
       n_terms_kept / nullif(n_terms, 0) AS coverage
FROM placed GROUP BY pdf_id HAVING n_pages > {PAGE_CAP}
"""


def document_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each document's text and form fields, to identify long forms and image-only scans."""
    return documents.profile_documents(
        read_table(spark, data_dir, "pdf_pages"),
        read_table(spark, data_dir, "page_annotations"),
    )


DOCUMENT_PROFILES_SQL = f"""
WITH totals AS (
    SELECT pdf_id, count(*) AS n_pages,
           count(*) FILTER (regexp_matches(text, '[^{SPACE_SQL}]')) AS n_text_pages,
           coalesce(sum(length(text)), 0)::BIGINT AS n_chars,
           flatten(list({_WIDGET_TYPES_SQL})) AS kinds
    FROM (SELECT DISTINCT * FROM pdf_pages)
    FULL JOIN (SELECT DISTINCT * FROM page_annotations) USING (pdf_id, page_no) GROUP BY pdf_id)
SELECT pdf_id, n_pages, n_text_pages, n_chars,
       len([k FOR k IN kinds IF k = 'Tx']) AS n_text_fields,
       len([k FOR k IN kinds IF k = 'Ch']) AS n_choice_fields,
       len([k FOR k IN kinds IF k = 'Btn']) AS n_buttons,
       len([k FOR k IN kinds IF k = 'Sig']) AS n_signatures
FROM totals
"""
