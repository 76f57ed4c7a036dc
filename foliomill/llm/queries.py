"""Predefined jobs over the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables.

Each job applies one operator to a full table with production settings. Jobs with large outputs
return digests instead, which can be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.llm.byte_pairs import BytePairCodec
from foliomill.llm.line_dedup import remove_repeated_lines
from foliomill.llm.linking import JaccardSimilarity
from foliomill.llm.main_text import extract_main_text
from foliomill.llm.near_duplicates import group_near_duplicates
from foliomill.llm.packing import split_into_pieces, assign_pieces_to_sequences
from foliomill.llm.passage_dedup import remove_repeated_passages
from foliomill.llm.tables import read_table, select_unique_texts
from foliomill.llm.token_store import write_token_store
from foliomill.llm.tokenizing import TOKEN_ID_DTYPE, TextEncoder, resolve_tokenizer_path
from foliomill.llm.toxicity import ToxicityModel, train_toxicity
from foliomill.llm.vector_search import quantize, top_inner_products
from foliomill.llm.warc_archive import PAGE_ID_FIELD, archive_pages
from foliomill.llm.warc_files import read_warc_files, write_warc_files
from foliomill.llm.warc_records import list_records
from foliomill.workspace import resolve_output_folder

VOCABULARY_FILE = "byte_bpe_50k.json"
MULTILINGUAL_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
MAX_SEQUENCE_LENGTH = 1024
TOXICITY_THRESHOLD = 0.5


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% word-bigram Jaccard similarity and keep the first per cluster."""
    return group_near_duplicates(
        _documents(spark, data_dir), JaccardSimilarity(shingle_words=2)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens."""
    return build_packing_report(_documents(spark, data_dir))


def build_packing_report(
    docs_df: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Return each piece's position in its document and sequence, with a token ID checksum."""
    encoder = TextEncoder(
        resolve_tokenizer_path(VOCABULARY_FILE, tokenizer_dir), end_id=2
    )
    pieces_df = split_into_pieces(docs_df, encoder, MAX_SEQUENCE_LENGTH).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return assign_pieces_to_sequences(
        pieces_df if with_ids else pieces_df.drop("ids"), MAX_SEQUENCE_LENGTH
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count boilerplate lines removed per document and compute a digest of the remaining text."""
    cleaned_df = remove_repeated_lines(_documents(spark, data_dir))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_lines", "n_dropped", digest)


DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER same >= 5
              AND doc_id < max(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def fit_toxicity_model(docs_df: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the holdout set."""
    labels_df = read_table(docs_df.sparkSession, data_dir, "labels")
    return train_toxicity(docs_df, labels_df.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    docs_df = _documents(spark, data_dir)
    scored_df = fit_toxicity_model(docs_df, data_dir).score(
        select_unique_texts(docs_df)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "passages"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by quantized inner product."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    vectors_df = embeddings_df.select("vec_id", quantize("embedding").alias("vector"))
    return top_inner_products(
        vectors_df.filter(F.col("vec_id") % 50 == 0), vectors_df, k=5
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 5
"""


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already appear in an earlier document."""
    return remove_repeated_passages(_documents(spark, data_dir))


def stored_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the corpus to a token store and read every document back through its index."""
    docs_df = _documents(spark, data_dir)
    encoder = TextEncoder(resolve_tokenizer_path(VOCABULARY_FILE), end_id=0)
    store = write_token_store(
        docs_df, encoder, resolve_output_folder(spark, output, "tokens")
    )
    return store.read(docs_df).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning digests of the token IDs and the decoded bytes."""
    codec = BytePairCodec(resolve_tokenizer_path(MULTILINGUAL_RANKS_FILE))
    return codec.round_trip(_documents(spark, data_dir)).select(
        "doc_id",
        (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive all pages, export the archive as WARC files, and list the exported records.

    A page whose HTML duplicates an earlier page's becomes a revisit record, regardless of size.
    """
    output_dir = resolve_output_folder(spark, output, "web-archive")
    archive = archive_pages(read_table(spark, data_dir, "pages"), f"{output_dir}/store")
    write_warc_files(archive.records(), f"{output_dir}/warc")
    return list_records(
        read_warc_files(spark, f"{output_dir}/warc"), PAGE_ID_FIELD
    ).select(
        F.col("id").cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast("long"),
    )
