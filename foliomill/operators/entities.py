"""Extract, aggregate and locate named entity mentions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.functions.forms import is_fillable_page
from foliomill.functions.mentions import with_sentences
from foliomill.functions.pages import format_page_text
from foliomill.operators.documents import PAGE_KEY, compute_page_spans
from foliomill.operators.joins import SkewedRows
from foliomill.workspace import materialize

MENTION_KEY = ["pdf_id", "char_begin", "text", "ner"]
# Bin size in characters for the mention-to-page range join, to avoid joining on pdf_id alone.
STRETCH_CHARS = 1024
# Each name joins to every name of the other type in its document, so keep salt buckets small.
NAMES_PER_SLICE = 256


def unpack_mentions(responses: DataFrame) -> DataFrame:
    """Explode each valid ``response`` into mention rows with ``sentence_no`` and ``mention_no``."""
    sentences = with_sentences(responses).select(
        "pdf_id", F.posexplode("sentences").alias("sentence_no", "mentions")
    )
    mentions = sentences.select(
        "*", F.posexplode("mentions").alias("mention_no", "mention")
    )
    return mentions.filter(F.isnotnull("mention")).select(
        "pdf_id", "sentence_no", "mention_no", "mention.*"
    )


def index_entities(mentions: DataFrame, annotations: DataFrame) -> DataFrame:
    """Count mentions, documents and fillable documents per ``ner`` and lowercased ``entity``."""
    mention_counts = materialize(
        mentions.select(MENTION_KEY)
        .dropna(subset=["text", "ner"])
        .distinct()
        .groupBy("pdf_id", "ner", F.lower("text").alias("entity"))
        .count()
    )
    forms = annotations.filter(is_fillable_page("annots")).select("pdf_id").distinct()
    return (
        SkewedRows(mention_counts, "pdf_id", ["entity"])
        .join(forms.withColumn("fillable", F.lit(True)), "left")
        .groupBy("ner", "entity")
        .agg(
            F.sum("count").alias("n_mentions"),
            F.count("*").alias("n_documents"),
            F.count("fillable").alias("n_fillable"),
        )
    )


def count_cooccurrences(
    mentions: DataFrame, first_ner: str, second_ner: str
) -> DataFrame:
    """Count document co-occurrences between lowercased names of two different entity types.

    Returns ``first``, ``second``, ``n_documents`` and their ``jaccard`` similarity. Names are
    deduplicated per document before the join, so every joined row contributes to the result.
    """
    names = materialize(
        mentions.filter(F.col("ner").isin(first_ner, second_ner) & F.isnotnull("text"))
        .select("pdf_id", "ner", F.lower("text").alias("name"))
        .distinct()
    )
    left, right = (
        names.filter(F.col("ner") == ner).select("pdf_id", F.col("name").alias(side))
        for side, ner in (("first", first_ner), ("second", second_ner))
    )

    def add_doc_count(df: DataFrame, side: str) -> DataFrame:
        doc_counts = df.groupBy(side).agg(F.count("*").alias(f"{side}_documents"))
        return SkewedRows(df, side, ["pdf_id"]).join(doc_counts)

    n_union = (
        F.col("first_documents") + F.col("second_documents") - F.col("n_documents")
    )
    return (
        SkewedRows(
            add_doc_count(left, "first"),
            "pdf_id",
            ["first"],
            NAMES_PER_SLICE,
            like=left,
        )
        .join(add_doc_count(right, "second"))
        .groupBy("first", "second", "first_documents", "second_documents")
        .agg(F.count("*").alias("n_documents"))
        .select(
            "first",
            "second",
            "n_documents",
            (F.col("n_documents") / n_union).alias("jaccard"),
        )
    )


def map_mentions_to_pages(mentions: DataFrame, pages: DataFrame) -> DataFrame:
    """Add ``page_no`` and ``page_offset`` to each distinct mention, or nulls if it is out of range.

    ``aligned`` indicates whether the stored page text matches the mention at that offset. A mention
    can span a page break, so it is compared with each overlapping page separately.
    """
    deduped = materialize(mentions.select(MENTION_KEY).dropna().distinct())
    begin = F.col("char_begin").cast("long")
    end = begin + F.length("text")
    # Intersection of the mention span and the page span, as document offsets.
    start = F.greatest(begin, "page_start")
    stop = F.least(end, "page_end")

    binned_mentions = deduped.withColumn("stretch", _explode_offset_bins(begin, end))
    page_bins = _explode_offset_bins(F.col("page_start"), F.col("page_end"))
    binned_spans = compute_page_spans(pages).withColumn("stretch", page_bins)
    overlaps = materialize(
        SkewedRows(binned_mentions, ["pdf_id", "stretch"], MENTION_KEY)
        .join(binned_spans)
        .filter(F.col("stretch") == F.floor(start / STRETCH_CHARS))
        .filter(start < F.least(F.greatest(end, begin + 1), "page_end"))
    )
    page_texts = pages.dropDuplicates(PAGE_KEY).select(
        *PAGE_KEY, format_page_text(F.coalesce("text", F.lit(""))).alias("page_text")
    )

    def get_overlap(text: str, text_start: Column) -> Column:
        return F.col(text).substr(
            (start - text_start + 1).cast("int"), (stop - start).cast("int")
        )

    offset = begin - F.col("page_start")
    is_match = get_overlap("page_text", F.col("page_start")) == get_overlap(
        "text", begin
    )
    overlaps_with_text = SkewedRows(overlaps, PAGE_KEY, MENTION_KEY).join(page_texts)
    locations = overlaps_with_text.groupBy(MENTION_KEY).agg(
        F.max(F.when(offset >= 0, F.col("page_no"))).alias("page_no"),
        F.max(F.when(offset >= 0, offset)).cast("int").alias("page_offset"),
        (F.sum(F.when(is_match, stop - start)) == F.length("text")).alias("aligned"),
    )
    return deduped.join(locations, MENTION_KEY, "left").fillna(False, ["aligned"])


def _explode_offset_bins(start: Column, end: Column) -> Column:
    last = F.greatest(start, end - 1)
    return F.explode(
        F.sequence(F.floor(start / STRETCH_CHARS), F.floor(last / STRETCH_CHARS))
    )
