"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return the ``documents`` columns, with
``n_chars`` recomputed if the stage modifies the text; extra columns are dropped. Every stage drops
rows with a null id, deduplicates by id (keeping the row with the greatest text), treats null text
as empty, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.llm.line_dedup import remove_repeated_lines
from foliomill.llm.near_duplicates import drop_near_duplicates
from foliomill.llm.passage_dedup import remove_repeated_passages
from foliomill.llm.queries import (
    TOXICITY_THRESHOLD,
    build_packing_report,
    fit_toxicity_model,
)
from foliomill.llm.tables import DOCUMENT_COLUMNS, read_table, deduplicate_by_key
from foliomill.operators.partitioning import repartition_if_small
from foliomill.workspace import scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the ``labels`` table in ``sf_dir`` and drop likely toxic documents."""
    docs = deduplicate_by_key(docs.select(*DOCUMENT_COLUMNS))
    scored_df = fit_toxicity_model(docs, sf_dir).score(
        repartition_if_small(docs, "doc_id")
    )
    return scored_df.filter(F.col("score") < TOXICITY_THRESHOLD).select(
        *DOCUMENT_COLUMNS
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long lines found in five or more documents, keeping them in the last one."""
    return _recompute_n_chars(remove_repeated_lines(docs.select(*DOCUMENT_COLUMNS)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of fifty or more words, keeping the first occurrence."""
    return _recompute_n_chars(remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents into chunks of ``ids`` and assign each to a 1,024-token sequence.

    Use ``foliomill.llm.packing.assemble_sequences`` to convert the result to one row per sequence.
    """
    return build_packing_report(docs, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate_lines),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing the output of each as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with scratch_scope(spark) as materialize_result:
        for _, stage in STAGES[:-1]:
            with scratch_scope(spark) as materialize:
                docs = materialize(stage(spark, docs, sf_dir))
        _, last_stage = STAGES[-1]
        return materialize_result(last_stage(spark, docs, sf_dir))


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )
