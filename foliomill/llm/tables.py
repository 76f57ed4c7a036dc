"""Read corpus tables and deduplicate their rows by key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliomill.operators.partitioning import repartition_if_small

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", prefer: str = "text"
) -> DataFrame:
    """Return one row per non-null ``key``, keeping the row with the greatest ``prefer`` value.

    The duplicate check reads only the key column, so full rows are not shuffled when the keys are
    already unique.
    """
    non_null_df = df.filter(F.col(key).isNotNull())
    if non_null_df.groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        return non_null_df
    row = F.struct("*")
    preferred_row = F.max_by(row, F.struct(prefer, F.to_json(row)))
    return non_null_df.groupBy(key).agg(preferred_row.alias("row")).select("row.*")


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` from already deduplicated rows.

    Small inputs are repartitioned to parallelize expensive downstream processing.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return repartition_if_small(
        docs_df.select(F.col("doc_id").cast("long"), text.alias("text")), "doc_id"
    )


def select_unique_texts(docs_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, deduplicated by ``doc_id``."""
    return select_texts(deduplicate_by_key(docs_df.select("doc_id", "text")))
