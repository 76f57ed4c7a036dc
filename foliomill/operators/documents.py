"""Operators on page tables: ``(pdf_id, page_no, text)`` and ``(pdf_id, page_no, ..., annots)``.

Rows with the same ``pdf_id`` and ``page_no`` are duplicates and are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from foliomill.functions.columns import array_sum, sum_or_zero
from foliomill.functions.forms import (
    count_widgets,
    is_fillable_page,
    is_fillable_page_legacy,
    verdict,
)
from foliomill.functions.pages import PageSelection, format_page_text
from foliomill.functions.text import has_content, terms
from foliomill.operators.joins import SkewedRows
from foliomill.operators.ordering import top_k_per_group
from foliomill.operators.partitioning import repartition_if_small
from foliomill.records import FAILED, SUCCESS

PAGE_KEY = ["pdf_id", "page_no"]
PAGES_PER_BLOCK = 4096

# Maps each profile column to the form field type it counts.
FIELD_COUNTS = {
    "n_text_fields": "Tx",
    "n_choice_fields": "Ch",
    "n_buttons": "Btn",
    "n_signatures": "Sig",
}


def assemble_documents(pages: DataFrame) -> DataFrame:
    """Concatenate pages into one row per document.

    Returns ``pdf_id``, ``n_pages``, ``has_gaps``, ``scrape_status`` and ``text``.

    A typical document needs one shuffle. For a very long document, pages after the first block are
    pre-aggregated by block in parallel, so the final task only has to concatenate the blocks.
    """
    fragments = pages.select(
        "pdf_id",
        F.col("page_no").alias("first_page"),
        F.col("page_no").alias("last_page"),
        F.lit(1).cast("long").alias("n_pages"),
        format_page_text(F.col("text")).alias("text"),
    )
    in_first_block = F.col("first_page").between(0, PAGES_PER_BLOCK - 1)
    block = F.floor(F.col("first_page") / PAGES_PER_BLOCK)
    blocks = _concat_fragments(
        fragments.filter(~in_first_block).groupBy("pdf_id", block)
    )
    return _concat_fragments(
        fragments.filter(in_first_block).union(blocks).groupBy("pdf_id")
    ).select(
        "pdf_id",
        "n_pages",
        ((F.col("first_page") != 1) | (F.col("last_page") != F.col("n_pages"))).alias(
            "has_gaps"
        ),
        F.when(F.isnull("text"), FAILED).otherwise(SUCCESS).alias("scrape_status"),
        "text",
    )


def _concat_fragments(fragments: GroupedData) -> DataFrame:
    """Concatenate each group's distinct fragments. The text is null if any fragment's text is."""
    distinct_fragments = F.collect_set(
        F.struct("first_page", "last_page", "n_pages", "text")
    )
    is_complete = F.forall("pieces.text", F.isnotnull)
    return fragments.agg(F.sort_array(distinct_fragments).alias("pieces")).select(
        "pdf_id",
        F.array_min("pieces.first_page").alias("first_page"),
        F.array_max("pieces.last_page").alias("last_page"),
        array_sum("pieces.n_pages").alias("n_pages"),
        F.when(is_complete, F.array_join("pieces.text", "")).alias("text"),
    )


def cap_pages(pages: DataFrame, max_pages: int) -> DataFrame:
    """Keep the ``max_pages`` lowest-numbered distinct pages per document; 0 means no limit."""
    deduped = pages.dropDuplicates(PAGE_KEY)
    if not max_pages:
        return deduped
    return top_k_per_group(deduped, ["pdf_id"], ["page_no"], max_pages, "_rank").drop(
        "_rank"
    )


def sample_pages(pages: DataFrame, selection: PageSelection) -> DataFrame:
    """Return ``pdf_id``, ``n_pages``, ``sampled`` and the selected ``page_nos``, sorted ascending.

    Sampling is deterministic: each page is hashed on the seed, ``pdf_id`` and ``page_no``. The
    sample consists of the leading pages plus the remaining pages with the lowest hashes.
    """
    page_keys = pages.select(PAGE_KEY).distinct()
    page_counts = page_keys.groupBy("pdf_id").agg(F.count("*").alias("n_pages"))
    if selection.sample_size:
        size = selection.leading_pages + selection.sample_size
        sample_hash = F.xxhash64(F.lit(selection.seed), *PAGE_KEY)
        leading = _collect_first_k_pages(page_keys, F.col("page_no"), size, "leading")
        sampled = _collect_first_k_pages(page_keys, sample_hash, size, "lucky")
        by_priority = F.array_union(
            F.slice("leading", 1, selection.leading_pages), "lucky"
        )
        selected = leading.join(sampled, "pdf_id").withColumn(
            "page_nos", F.slice(by_priority, 1, size)
        )
    else:
        capped = cap_pages(page_keys, selection.max_pages)
        selected = capped.groupBy("pdf_id").agg(
            F.collect_list("page_no").alias("page_nos")
        )
    page_nos = F.slice(
        F.sort_array("page_nos"), 1, selection.max_pages or F.size("page_nos")
    )
    return page_counts.join(selected, "pdf_id").select(
        "pdf_id",
        "n_pages",
        selection.samples(F.col("n_pages")).alias("sampled"),
        page_nos.alias("page_nos"),
    )


def _collect_first_k_pages(
    page_keys: DataFrame, order: Column, k: int, name: str
) -> DataFrame:
    ranked = top_k_per_group(page_keys, ["pdf_id"], [order], k, "rank")
    ordered_page_nos = F.sort_array(F.collect_list(F.struct("rank", "page_no")))[
        "page_no"
    ]
    return ranked.groupBy("pdf_id").agg(ordered_page_nos.alias(name))


def compute_page_spans(pages: DataFrame) -> DataFrame:
    """Compute each page's character range ``[page_start, page_end)`` in its document's text.

    The cumulative sum is computed within blocks of pages and across blocks separately, so a very
    long document is distributed over multiple tasks. An unreadable page is treated as empty.
    """
    page_size = (F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size")
    block = F.floor(F.col("page_no") / PAGES_PER_BLOCK).alias("block")
    block_pages = F.collect_set(F.struct("page_no", page_size)).alias("held")
    blocks = pages.groupBy("pdf_id", block).agg(block_pages)
    block_size = array_sum("held.size")
    doc_window = Window.partitionBy("pdf_id").orderBy("block")
    block_window = Window.partitionBy("pdf_id", "block").orderBy("page_no")
    block_starts = blocks.select(
        "pdf_id",
        "block",
        (F.sum(block_size).over(doc_window) - block_size).alias("block_start"),
    )
    return (
        blocks.join(block_starts, ["pdf_id", "block"])
        .select("pdf_id", "block", "block_start", F.inline("held"))
        .withColumn("page_end", F.col("block_start") + F.sum("size").over(block_window))
        .select(
            *PAGE_KEY,
            (F.col("page_end") - F.col("size")).alias("page_start"),
            "page_end",
        )
    )


def flag_fillable_pages(annotations: DataFrame) -> DataFrame:
    """Flag each page as ``fillable`` (full rule) and ``fillable_compat`` (legacy rule)."""
    return annotations.select(
        *PAGE_KEY,
        is_fillable_page("annots").alias("fillable"),
        is_fillable_page_legacy(F.col("annots_indirect"), F.col("annots")).alias(
            "fillable_compat"
        ),
    ).distinct()


def classify_fillable_documents(
    annotations: DataFrame, max_pages: int = 0
) -> DataFrame:
    """Return ``pages_checked``, ``is_fillable`` and ``is_fillable_compat`` for each document.

    Under the legacy rule, the first page that is fillable or fails the check determines the result.
    """
    flags = flag_fillable_pages(annotations)
    legacy = F.col("fillable_compat")
    deciding_page = F.when(~legacy.eqNullSafe(False), F.col("page_no"))
    decision = F.when(
        F.count(deciding_page) > 0, F.min_by(legacy, deciding_page)
    ).otherwise(False)
    return (
        (cap_pages(flags, max_pages) if max_pages else flags)
        .groupBy("pdf_id")
        .agg(
            F.count("*").alias("pages_checked"),
            verdict(F.bool_or("fillable")).alias("is_fillable"),
            verdict(decision).alias("is_fillable_compat"),
        )
    )


def evaluate_page_caps(annotations: DataFrame, caps: Sequence[int]) -> DataFrame:
    """Count pages checked and forms found and missed for each ``page_no`` cap; 0 means no cap."""

    def build_cap_metrics(cap: int) -> Column:
        within_cap = (F.col("page_no") <= cap) if cap else F.lit(True)
        return F.struct(
            F.lit(cap).alias("page_cap"),
            F.count_if(within_cap).alias("pages"),
            F.bool_or(within_cap & F.col("fillable")).alias("found"),
            F.bool_or("fillable").alias("is_form"),
        )

    n_found = F.count_if("found")
    n_forms = F.count_if("is_form")
    all_caps = annotations.sparkSession.tvf.explode(F.lit([*caps])).toDF("page_cap")
    return (
        annotations.select(*PAGE_KEY, is_fillable_page("annots").alias("fillable"))
        .distinct()
        .groupBy("pdf_id")
        .agg(F.array(*map(build_cap_metrics, dict.fromkeys(caps))).alias("outcomes"))
        .select(F.inline("outcomes"))
        .unionByName(all_caps, allowMissingColumns=True)
        .groupBy("page_cap")
        .agg(
            sum_or_zero("pages").alias("pages_checked"),
            n_found.alias("forms_found"),
            (n_forms - n_found).alias("forms_missed"),
            F.try_divide(n_found, n_forms).alias("recall"),
        )
    )


def compute_cap_term_coverage(pages: DataFrame, max_pages: int) -> DataFrame:
    """For each document over ``max_pages``, measure how many distinct terms the cap retains."""
    page_keys = pages.select(PAGE_KEY).distinct()
    page_counts = page_keys.groupBy("pdf_id").agg(F.count("*").alias("n_pages"))
    cutoffs = (
        top_k_per_group(page_keys, ["pdf_id"], ["page_no"], max_pages + 1, "rank")
        .filter(F.col("rank") > max_pages)
        .select("pdf_id", F.col("page_no").alias("first_cut"))
    )
    within_cap = (F.col("page_no") < F.col("first_cut")).alias("kept")
    n_terms = F.count("term")
    n_retained = F.count(F.when(F.col("kept"), F.col("term")))
    return (
        SkewedRows(repartition_if_small(pages, *PAGE_KEY), "pdf_id", ["page_no"])
        .join(cutoffs.join(page_counts, "pdf_id"))
        .select(
            "pdf_id",
            "n_pages",
            within_cap,
            F.explode_outer(terms("text")).alias("term"),
        )
        .groupBy("pdf_id", "n_pages", "term")
        .agg(F.bool_or("kept").alias("kept"))
        .groupBy("pdf_id", "n_pages")
        .agg(
            n_terms.alias("n_terms"),
            n_retained.alias("n_terms_kept"),
            F.try_divide(n_retained, n_terms).alias("coverage"),
        )
    )


def profile_documents(pages: DataFrame, annotations: DataFrame) -> DataFrame:
    """Count each document's pages, text pages, characters and form fields.

    If a document is missing from one input table, the counts derived from that table are 0.
    """
    text_stats = pages.select(
        *PAGE_KEY,
        has_content("text").cast("int").alias("n_text_pages"),
        F.length("text").alias("n_chars"),
    )
    field_stats = annotations.select(
        *PAGE_KEY,
        *(count_widgets("annots", kind).alias(n) for n, kind in FIELD_COUNTS.items()),
    )
    metrics = ["n_text_pages", "n_chars", *FIELD_COUNTS]
    return (
        text_stats.unionByName(field_stats, allowMissingColumns=True)
        .groupBy(PAGE_KEY)
        .agg(*(F.max(name).alias(name) for name in metrics))
        .groupBy("pdf_id")
        .agg(
            F.count("*").alias("n_pages"),
            *(sum_or_zero(name).alias(name) for name in metrics),
        )
    )
