"""Streaming jobs that update documents, records and the vocabulary from out-of-order input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.functions.text import terms
from foliomill.operators.corpus import count_item_frequencies
from foliomill.operators.documents import PAGE_KEY, assemble_documents
from foliomill.operators.loading import is_valid_url_record, parse_and_split_rejects
from foliomill.operators.vectors import idf
from foliomill.sources.keyed import KeyedTable
from foliomill.sources.stored import AppendTable, RangePartitionedTable
from foliomill.sources.tables import SCHEMAS
from foliomill.streaming.base import StreamJob
from foliomill.workspace import materialize

# Sentinel term added once per record to track the record count. It never occurs as a real term.
_ANY_RECORD = ""


class DocumentAssembler(StreamJob):
    """Rebuilds the text of a document whenever more of its pages arrive."""

    SCHEMA = "pdf_id bigint, n_pages bigint, has_gaps boolean, text string"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.pages = RangePartitionedTable(
            spark, f"{folder}/pages", SCHEMAS["pdf_pages"], "pdf_id"
        )
        self.documents = KeyedTable(spark, f"{folder}/documents", self.SCHEMA, "pdf_id")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.pages.append(batch_df.dropDuplicates(PAGE_KEY), batch_id)
        changed_ids_df = materialize(batch_df.select("pdf_id").distinct())
        self.documents.upsert(
            assemble_documents(self.pages.fetch(changed_ids_df, batch_id)), batch_id
        )

    def result(self) -> DataFrame:
        return self.documents.read()


class ResultFileLoader(StreamJob):
    """Upserts the latest record per URL by file write time, and quarantines malformed records."""

    SCHEMA = (
        "pdf_url string, file_path string, record_no int, written_at timestamp, dl_status string,"
        " scrape_status string, num_pages int, is_fillable string, text string"
    )
    QUARANTINE_SCHEMA = (
        "file_path string, record_no int, reject_reason string, raw_record string"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        order_cols = ("written_at", "file_path", "record_no")
        self.latest = KeyedTable(
            spark, f"{folder}/latest", self.SCHEMA, "pdf_url", order_cols
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/quarantine", self.QUARANTINE_SCHEMA
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        accepted_df, rejected_df = parse_and_split_rejects(batch_df)
        self.quarantine.append(rejected_df, batch_id)
        self.latest.upsert(accepted_df.filter(is_valid_url_record()), batch_id)

    def result(self) -> DataFrame:
        return self.latest.read()


class VocabularyTracker(StreamJob):
    """Maintains term frequencies incrementally, without rescanning any text.

    Each batch upserts only the terms it contains. Every new record changes ``idf`` for all
    terms, so it is computed at read time.
    """

    SCHEMA = "term string, doc_freq bigint, corpus_freq bigint"
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.terms = KeyedTable(spark, f"{folder}/terms", self.SCHEMA, "term")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        terms_with_sentinel = F.array_append(
            F.coalesce(terms("text"), F.array()), _ANY_RECORD
        )
        return count_item_frequencies(stream_df, terms_with_sentinel, "term")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.terms.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        counts_df = self.terms.read()
        n_records = (
            counts_df.filter(F.col("term") == _ANY_RECORD)
            .agg(F.max("doc_freq"))
            .scalar()
        )
        vocabulary_df = counts_df.filter(F.col("term") != _ANY_RECORD)
        return vocabulary_df.withColumn("idf", idf(n_records, F.col("doc_freq")))
