"""Row numbering and ranking that avoid sending a whole table or skewed group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomill.functions.columns import long_array_literal
from foliomill.workspace import materialize

# ``monotonically_increasing_id`` puts the row index in these low bits and the partition id above.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def row_index_in_partition() -> Column:
    """Return the zero-based index of a row within its partition."""
    return F.monotonically_increasing_id().bitwiseAND(_ROW_MASK)


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``start`` as ``output_col``. ``order_by`` must be unique.

    The rows are range-partitioned, numbered within each partition and materialized, which also
    keeps the numbers stable. Only one row count per partition is collected to the driver.
    """
    indexed = materialize(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    row_counts = dict(indexed.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=start
    )
    return indexed.withColumn(
        output_col,
        long_array_literal(offsets)[partition_id]
        + F.col(output_col).bitwiseAND(_ROW_MASK),
    )


def latest_per_key(
    df: DataFrame, key: str | Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by``; nulls sort lowest."""
    key = [key] if isinstance(key, str) else key
    value_cols = [name for name in df.columns if name not in key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*key).agg(latest.alias("row")).select(*key, "row.*")


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Keep the first ``k`` rows of each group and number them from 1 in ``rank_col``.

    For ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``, each task limits its part of
    a group to ``k`` rows before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)
