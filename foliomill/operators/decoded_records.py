"""Build document records from an external decoder's pages, annotations and annotator responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliomill.functions.forms import is_fillable_page, verdict
from foliomill.functions.mentions import all_mentions, with_sentences
from foliomill.operators.documents import PAGE_KEY, assemble_documents
from foliomill.records import FAILED


def build_decoded_records(
    pages: DataFrame, annotations: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return one record per ``pdf_id`` present in any of the three inputs.

    Missing input affects only the columns derived from it. If a document has no pages or an
    unreadable page, ``text`` and ``nlp`` are null. Without annotations, the form check fails.
    Without a valid response, ``nlp`` is null. Duplicate rows and row order do not affect the result.
    """
    # Join the texts last to reuse their partitioning from assembly and shuffle them only once.
    summary = _summarize_pages(pages, annotations).join(
        _collect_distinct_mentions(responses), "pdf_id", "full"
    )
    has_text = F.isnotnull("text")
    return summary.join(
        assemble_documents(pages).hint("merge"), "pdf_id", "left"
    ).select(
        "pdf_id",
        F.coalesce("scrape_status", F.lit(FAILED)).alias("scrape_status"),
        "num_pages",
        F.when(has_text, F.col("n_pages"))
        .otherwise(0)
        .cast("int")
        .alias("num_pages_scraped"),
        verdict(F.col("fillable")).alias("is_fillable"),
        "text",
        F.when(has_text, F.col("nlp")).alias("nlp"),
    )


def _summarize_pages(pages: DataFrame, annotations: DataFrame) -> DataFrame:
    """Count each document's distinct pages across both inputs and flag whether any is fillable.

    ``fillable`` is null if no page was checked.
    """
    fillable_flags = annotations.select(
        *PAGE_KEY, is_fillable_page("annots").alias("fillable")
    )
    return (
        fillable_flags.unionByName(pages.select(PAGE_KEY), allowMissingColumns=True)
        .groupBy(PAGE_KEY)
        .agg(F.bool_or("fillable").alias("fillable"))
        .groupBy("pdf_id")
        .agg(
            F.count("*").cast("int").alias("num_pages"),
            F.bool_or("fillable").alias("fillable"),
        )
    )


def _collect_distinct_mentions(responses: DataFrame) -> DataFrame:
    """Collect each document's distinct mentions in text order; null if no response is valid."""
    mentions = with_sentences(responses).select(
        "pdf_id",
        F.isnotnull("sentences").alias("usable"),
        F.explode_outer(all_mentions("sentences")),
    )
    sort_key = F.struct("col.char_begin", "col.char_end", "col.text", "col.ner")
    ordered = F.sort_array(F.collect_list(F.when(F.isnotnull("col"), sort_key)))
    fields = ("text", "ner", "char_begin", "char_end")
    nlp = F.transform(
        ordered, lambda mention: F.struct(*(mention[f].alias(f) for f in fields))
    )
    return (
        mentions.distinct()
        .groupBy("pdf_id")
        .agg(F.when(F.bool_or("usable"), nlp).alias("nlp"))
    )
