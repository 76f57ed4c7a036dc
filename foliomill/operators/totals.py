"""Shared helpers for reports with subtotals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ensure_grand_total_row(totals: DataFrame, source_df: DataFrame) -> DataFrame:
    """Ensure a rollup of ``source_df`` has its ``all`` row, which Spark omits for empty input."""
    if not source_df.isEmpty():
        return totals
    zeros = [F.lit(0).alias(name) for name, dtype in totals.dtypes if dtype == "bigint"]
    grand_total = totals.sparkSession.range(1).select(
        F.lit("all").alias("level"), *zeros
    )
    return totals.unionByName(grand_total, allowMissingColumns=True)
