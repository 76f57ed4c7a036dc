"""Manual form labels, cross-validation fold assignment and the model evaluation metric."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_FOLDS = 5


def get_consensus_labels(form_labels: DataFrame) -> DataFrame:
    """Return ``record_id`` and ``label`` for records whose non-null labels exist and all agree."""
    return (
        form_labels.groupBy("record_id")
        .agg(F.bool_and("is_form").alias("label"), F.bool_or("is_form").alias("any"))
        .filter(F.col("label") == F.col("any"))
        .drop("any")
    )


def label_texts(records: DataFrame, form_labels: DataFrame) -> DataFrame:
    """Return the records that have text, with their consensus ``label`` or null if there is none."""
    return records.filter(F.isnotnull("text")).join(
        get_consensus_labels(form_labels), "record_id", "left"
    )


def assign_fold_by_url(url: Column | str) -> Column:
    """Hash the URL to a zero-based fold, so repeated scrapes of a file never leak across folds."""
    return F.pmod(F.xxhash64(url), N_FOLDS).cast("int")


def area_under_roc(scored_df: DataFrame) -> float:
    """Compute the ROC AUC of ``score`` against the boolean ``label``, ignoring null labels."""
    labelled_df = scored_df.select("score", F.col("label").cast("double")).dropna()
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled_df)
