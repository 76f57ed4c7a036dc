"""Jobs that extract, parse and report on named entities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions.mentions import (
    first_sentence_mentions,
    parse_python_literal_mentions,
    with_sentences,
)
from foliomill.models.tagger import EntityTagger
from foliomill.operators import entities
from foliomill.operators.annotating import AnyAnnotator, annotate_texts
from foliomill.operators.partitioning import repartition_if_small
from foliomill.operators.refreshing import AnnotatedRecords
from foliomill.plans.documents import PAGE_FLAGS_SQL
from foliomill.plans.inputs import build_name_annotator
from foliomill.sources.result_files import parse_result_files
from foliomill.sources.tables import read_table
from foliomill.workspace import resolve_output_folder


def entity_annotate(
    spark: SparkSession, data_dir: str, annotator: AnyAnnotator | None = None
) -> DataFrame:
    """Run an annotator over every scraped text. Defaults to the name list annotator."""
    records = read_table(spark, data_dir, "scrape_records")
    mentions = annotate_texts(
        records, "record_id", annotator or build_name_annotator(spark, data_dir)
    )
    return mentions.select("record_id", "char_begin", "char_end", "text", "ner")


def fill_missing_entities(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    annotator: AnyAnnotator | None = None,
    n_loads: int = 1,
) -> DataFrame:
    """Add the loaded records to a table in ``output`` and backfill missing entity annotations.

    Rerun the job to retry failed calls. Texts that already have a response are never resent.
    """
    records = AnnotatedRecords(
        spark, resolve_output_folder(spark, output, "annotated-records")
    )
    records.add(read_table(spark, data_dir, "scrape_records"))
    records.backfill(annotator or build_name_annotator(spark, data_dir), n_loads)
    return records.table.read().select(
        "record_id", "pdf_url", "text", "nlp", "backfilled"
    )


def entity_model_annotate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag people, organizations, locations, dates and amounts in the full text of every record.

    The model is trained on the records' existing first-sentence mentions.
    """
    records = read_table(spark, data_dir, "scrape_records")
    return EntityTagger.fit(records, "record_id").tag(records, "record_id")


def entity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse an annotator's raw JSON responses into the distinct mentions of all sentences."""
    return _load_mentions(spark, data_dir).distinct()


_SENTENCES_SQL = """
SELECT pdf_id, CASE WHEN json_valid(response) THEN from_json(response, '{"sentences": [
    {"entitymentions": [{"text": "VARCHAR", "ner": "VARCHAR",
                         "characterOffsetBegin": "INT", "characterOffsetEnd": "INT"}]}]}').sentences
    END AS sentences
FROM (SELECT DISTINCT * FROM ner_responses)
"""
MENTIONS_SQL = f"""
SELECT DISTINCT pdf_id, (i - 1)::INT AS sentence_no, (j - 1)::INT AS mention_no, m.text, m.ner,
       m.characterOffsetBegin AS char_begin, m.characterOffsetEnd AS char_end
FROM (SELECT pdf_id, i, unnest(s.entitymentions) AS m, generate_subscripts(s.entitymentions, 1) AS j
      FROM (SELECT pdf_id, unnest(sentences) AS s, generate_subscripts(sentences, 1) AS i
            FROM ({_SENTENCES_SQL})))
WHERE m IS NOT NULL
"""


def entity_first_sentence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the legacy ``nlp`` column: first-sentence mentions, or null for an invalid response."""
    responses = repartition_if_small(
        read_table(spark, data_dir, "ner_responses"), "pdf_id", "response"
    )
    # Deduplicate on a hash of the response, so that only the short first sentences are shuffled.
    parsed = with_sentences(responses.withColumn("digest", F.sha2("response", 256)))
    mentions = parsed.select(
        "pdf_id", "digest", first_sentence_mentions("sentences").alias("nlp")
    )
    return mentions.dropDuplicates(["pdf_id", "digest"]).drop("digest")


FIRST_SENTENCE_MENTIONS_SQL = f"""
SELECT pdf_id, [struct_pack(text := m.text, ner := m.ner, char_begin := m.characterOffsetBegin,
                            char_end := m.characterOffsetEnd)
                FOR m IN sentences[1].entitymentions] AS nlp
FROM ({_SENTENCES_SQL})
"""


def result_file_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the mentions stored as Python literals in legacy result files."""
    files = read_table(spark, data_dir, "result_files").select("file_path", "content")
    records = parse_result_files(repartition_if_small(files, "file_path"))
    mentions = F.posexplode(parse_python_literal_mentions("nlp")).alias(
        "mention_no", "mention"
    )
    exploded_df = records.select("file_path", "record_no", "pdf_url", mentions)
    return exploded_df.select(
        "file_path", "record_no", "mention_no", "pdf_url", "mention.*"
    )


def entity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the mentions, documents and fillable forms for each entity."""
    annotations = read_table(spark, data_dir, "page_annotations")
    return entities.index_entities(_load_mentions(spark, data_dir), annotations)


ENTITY_INDEX_SQL = f"""
SELECT ner, lower(text) AS entity, count(*) AS n_mentions, count(DISTINCT pdf_id) AS n_documents,
       count(DISTINCT pdf_id) FILTER (fillable) AS n_fillable
FROM (SELECT DISTINCT pdf_id, text, ner, char_begin FROM ({MENTIONS_SQL}))
LEFT JOIN (SELECT DISTINCT pdf_id, fillable FROM ({PAGE_FLAGS_SQL}) WHERE fillable) USING (pdf_id)
WHERE text IS NOT NULL AND ner IS NOT NULL GROUP BY ALL
"""


def entity_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurrences of people and organizations in the same documents."""
    pairs = entities.count_cooccurrences(
        _load_mentions(spark, data_dir), "PERSON", "ORGANIZATION"
    )
    return pairs.withColumnsRenamed({"first": "person", "second": "organization"})


COOCCURRENCES_SQL = f"""
WITH named AS (
    SELECT *, count(*) OVER (PARTITION BY ner, name) AS total
    FROM (SELECT DISTINCT pdf_id, ner, lower(text) AS name FROM ({MENTIONS_SQL}))
    WHERE name IS NOT NULL)
SELECT p.name AS person, o.name AS organization, count(*) AS n_documents,
       count(*) / (max(p.total) + max(o.total) - count(*)) AS jaccard
FROM named p JOIN named o USING (pdf_id)
WHERE p.ner = 'PERSON' AND o.ner = 'ORGANIZATION' GROUP BY ALL
"""


def entity_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each mention to its page, and flag offsets that no longer match the stored text."""
    pages = read_table(spark, data_dir, "pdf_pages")
    return entities.map_mentions_to_pages(_load_mentions(spark, data_dir), pages)


MENTION_PAGES_SQL = f"""
WITH pages AS (
    SELECT pdf_id, page_no, replace(coalesce(text, ''), chr(10), ' ') || chr(12) AS laid,
           sum(length(laid)) OVER (PARTITION BY pdf_id ORDER BY page_no) - length(laid) AS lead_in
    FROM (SELECT DISTINCT * FROM pdf_pages)),
documents AS (SELECT pdf_id, string_agg(laid, '' ORDER BY page_no) AS whole FROM pages GROUP BY 1)
SELECT DISTINCT m.pdf_id, char_begin, text, ner, page_no,
       (char_begin - lead_in)::INT AS page_offset,
       page_no IS NOT NULL AND substr(whole, char_begin + 1, length(text)) = text AS aligned
FROM ({MENTIONS_SQL}) m
LEFT JOIN documents USING (pdf_id)
LEFT JOIN pages p ON p.pdf_id = m.pdf_id AND char_begin - lead_in BETWEEN 0 AND length(laid) - 1
WHERE char_begin IS NOT NULL AND text IS NOT NULL AND ner IS NOT NULL
"""


def _load_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    responses = read_table(spark, data_dir, "ner_responses")
    return entities.unpack_mentions(
        repartition_if_small(responses, "pdf_id", "response")
    )
