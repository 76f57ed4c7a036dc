"""Operations on untokenized text columns: substring counts and concatenation."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foliomill.functions.columns import sum_or_zero
from foliomill.functions.text import substring_count
from foliomill.workspace import materialize

PART_BYTES = 32 << 20
_BLOCK_BITS = 12


def with_substring_counts(
    df: DataFrame,
    text_col: str,
    substrings: Iterable[str],
    force_lower: bool | Column = False,
) -> DataFrame:
    """Add a column ``sub_count_<substring>`` for each literal substring.

    ``force_lower`` lowercases the text before counting. The substrings are never lowercased.
    """
    substrings = list(dict.fromkeys(substrings))
    if len({substring.lower() for substring in substrings}) < len(substrings):
        raise ValueError(
            "substrings that differ only in case would share a column name"
        )
    search_text = F.when(F.lit(force_lower), F.lower(text_col)).otherwise(
        F.col(text_col)
    )
    counts = {f"sub_count_{s}": substring_count("_searched", s) for s in substrings}
    return df.withColumn("_searched", search_text).withColumns(counts).drop("_searched")


def concatenate_in_parts(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    text_col: str = "text",
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Concatenate each group's texts into parts of at most ``part_bytes`` plus one text.

    No separator is added, and ``order_col`` must be unique. Returns the group columns, ``part_no``,
    ``n_texts`` (the count of non-empty texts) and ``corpus``. Reading the parts in ``part_no``
    order gives the full text. Byte offsets come from a two-level prefix sum, within blocks of rows
    and then across blocks, so no task processes a whole group.
    """
    block_id = F.shiftright(F.monotonically_increasing_id(), _BLOCK_BITS)
    text_bytes = F.coalesce(F.octet_length(text_col), F.lit(0))
    sorted_df = df.select(*group_cols, order_col, text_col).orderBy(
        *group_cols, order_col
    )
    with_sizes = materialize(
        sorted_df.withColumns({"_block": block_id, "_size": text_bytes})
    )
    with_sizes = with_sizes.withColumn("_group", F.struct(F.lit(0), *group_cols))

    def byte_offset(partition_cols: Sequence[str], sort_col: str) -> Column:
        return F.sum("_size").over(
            Window.partitionBy(*partition_cols).orderBy(sort_col)
        ) - F.col("_size")

    block_key = ["_group", "_block"]
    block_sizes = with_sizes.groupBy(block_key).agg(F.sum("_size").alias("_size"))
    block_offsets = block_sizes.select(
        *block_key, byte_offset(["_group"], "_block").alias("_start")
    )
    part_no = F.call_function(
        "div", F.col("_start") + byte_offset(block_key, order_col), F.lit(part_bytes)
    )
    with_part_no = with_sizes.join(block_offsets, block_key).withColumn(
        "part_no", part_no
    )
    return with_part_no.groupBy(*group_cols, "part_no").agg(
        F.count_if(F.col(text_col) != "").alias("n_texts"),
        _concat_ordered(order_col, text_col).alias("corpus"),
    )


def concatenate(
    df: DataFrame, group_cols: Sequence[str], order_col: str, text_col: str = "text"
) -> DataFrame:
    """Concatenate each group's texts into a single string, ``corpus``.

    Parts are sorted and built in parallel, and only merged here. A Spark value holds at most
    2 GB, so for larger groups use :func:`concatenate_in_parts` directly.
    """
    return (
        concatenate_in_parts(df, group_cols, order_col, text_col)
        .groupBy(*group_cols)
        .agg(
            sum_or_zero("n_texts").alias("n_texts"),
            _concat_ordered("part_no", "corpus").alias("corpus"),
        )
    )


def _concat_ordered(order_col: str, text_col: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_col, text_col)))[text_col], ""
    )
