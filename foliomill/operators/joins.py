"""Skew-aware join utilities: salting, broadcasting, Bloom filtering and partition pruning."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomill.operators.partitioning import partition_by, estimate_task_count
from foliomill.workspace import is_input_within_size

ROWS_PER_SLICE = 10_000
# Only the most frequent keys are salted. Any other key holds at most 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

FILTER_WORDS = 1 << 21
MAX_PARTITIONS = 1024
BROADCAST_BYTES = 96 << 20
# Skip measuring a stored table that fits the broadcast limit even after expanding by this factor.
_DECOMPRESSION_FACTOR = 24
_HASH_ENTRY_BYTES = 32


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if its measured size is at most ``BROADCAST_BYTES``.

    Larger tables get a sort-merge join hint. Spark's own estimate uses the compressed file size,
    which greatly underestimates the broadcast size of repetitive data.
    """
    if is_input_within_size(table, BROADCAST_BYTES):
        row_bytes = F.octet_length(F.to_json(F.struct("*"))) + _HASH_ENTRY_BYTES
        if (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES:
            return F.broadcast(table)
    return table.hint("merge")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop most rows of a wide ``df`` whose ``key`` is not in ``keys_df``, without shuffling it.

    The keys are broadcast as a Bloom filter of at most ``FILTER_WORDS`` 64-bit words, regardless
    of their number. There are no false negatives. The false positive rate is about 1 in 5,000 at a
    million keys and 1 in 75 at ten million, so an exact join must follow.
    """
    key_hash = F.xxhash64(key)
    word_no = F.pmod(F.shiftright(key_hash, 18), F.lit(FILTER_WORDS))
    offsets = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit1, bit2, bit3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), p) for p in offsets
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = keys_df.groupBy(word_no.alias("_word_no")).agg(
        F.bit_or(mask).alias("_bits")
    )
    might_contain = (word_no == F.col("_word_no")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(F.broadcast(bloom_filter), might_contain, "left_semi")


def prune_partitions(table: DataFrame, keys_df: DataFrame, column: str) -> DataFrame:
    """Prune a table partitioned by ``column`` to the values in ``keys_df``, including null.

    Pruning is skipped above ``MAX_PARTITIONS`` distinct values, so an exact join must follow.
    """
    values = [
        value for (value,) in keys_df.select(column).distinct().take(MAX_PARTITIONS + 1)
    ]
    if len(values) > MAX_PARTITIONS:
        return table
    in_values = F.col(column).isin([value for value in values if value is not None])
    return table.filter(in_values | F.isnull(column) if None in values else in_values)


class SkewedRows:
    """A DataFrame prepared for salted joins on a possibly skewed ``key`` of one or more columns.

    Hot keys are detected in one pass over the key columns of ``df``, or of ``like``, a similarly
    distributed table that is cheaper to read. Each hot key's rows are split into salt buckets
    (slices) by hashing ``salt_columns``, and a join replicates the other side's rows for that key
    to every bucket. Without hot keys, a plain join is used. An instance can be reused across joins.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str | Sequence[str],
        salt_columns: Sequence[str],
        rows_per_slice: int | None = None,
        like: DataFrame | None = None,
    ):
        self._key = [key] if isinstance(key, str) else list(key)
        stats_df = df if like is None else like
        self._hot_keys = _find_hot_keys(
            stats_df, self._key, rows_per_slice or ROWS_PER_SLICE
        )
        self._rows = df
        if self._hot_keys is not None:
            salted = self._with_slice(
                df, F.pmod(F.xxhash64(*salt_columns), F.col("_slices"))
            )
            # Fix the partition count, or AQE would coalesce buckets that are small before the join.
            self._rows = partition_by(salted, *self._key, "_slice")

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``other`` on the key. ``how`` must be ``inner`` or one of the left join types."""
        if self._hot_keys is None:
            return self._rows.join(other, self._key, how)
        replicated = self._with_slice(
            other, F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
        )
        return self._rows.join(replicated, [*self._key, "_slice"], how).drop("_slice")

    def _with_slice(self, df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn("_key_hash", F.xxhash64(*self._key))
            .join(F.broadcast(self._hot_keys), "_key_hash", "left")
            .withColumn("_slices", F.coalesce("_slices", F.lit(1)))
            .withColumn("_slice", salt)
            .drop("_key_hash", "_slices")
        )


def _find_hot_keys(
    df: DataFrame, key: Sequence[str], rows_per_slice: int
) -> DataFrame | None:
    top_key_counts = (
        df.groupBy(F.xxhash64(*key))
        .count()
        .filter(F.col("count") > rows_per_slice)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    if not top_key_counts:
        return None
    # Allow several salt buckets per task to smooth out imbalance from hash partitioning.
    max_slices = 8 * estimate_task_count(df)
    hot_keys = [
        {
            "_key_hash": key_hash,
            "_slices": min(math.ceil(count / rows_per_slice), max_slices),
        }
        for key_hash, count in top_key_counts
    ]
    return df.sparkSession.createDataFrame(pa.Table.from_pylist(hot_keys))


class TermLookup:
    """A stored lookup table with one row per term, prepared for joins to document terms.

    A vocabulary grows with its corpus, but a small subset covers nearly all occurrences. The most
    frequent entries that fit in ``BROADCAST_BYTES`` are therefore broadcast, and only occurrences
    of the remaining rare terms, none of which is a hot key, are shuffled. A term that is common in
    the documents but missing from the table, such as a stop word, is salted to avoid skew.
    """

    def __init__(self, table: DataFrame, key: str, frequency_column: str):
        self._key = key
        log_freq = F.floor(F.log2(F.greatest(frequency_column, F.lit(1))))
        rare_threshold = None
        if not is_input_within_size(table, BROADCAST_BYTES // _DECOMPRESSION_FACTOR):
            sizes = table.groupBy(log_freq).agg(
                F.sum(F.octet_length(F.to_json(F.struct("*"))))
            )
            rare_threshold = _first_over_budget(sorted(sizes.collect(), reverse=True))
        if rare_threshold is None:
            self._frequent, self._rare = table, None
        else:
            self._frequent = table.filter(log_freq > rare_threshold)
            self._rare = table.filter(log_freq <= rare_threshold)

    def attach(
        self,
        df: DataFrame,
        partition_columns: Sequence[str] = (),
        n_tasks: int | None = None,
    ) -> DataFrame:
        """Inner join the lookup table to ``df``, dropping rows whose term is not in the table.

        To preserve the hash partitioning of ``df``, pass its ``partition_columns`` and ``n_tasks``.
        """
        frequent = df.join(F.broadcast(self._frequent), self._key)
        if self._rare is None:
            return frequent
        unmatched = df.join(
            F.broadcast(self._frequent.select(self._key)), self._key, "left_anti"
        )
        rare = SkewedRows(unmatched, self._key, df.columns).join(
            self._rare.hint("merge")
        )
        if partition_columns:
            rare = partition_by(rare, *partition_columns, n_tasks=n_tasks)
        return frequent.unionByName(rare)


def _first_over_budget(sizes: Sequence[tuple[int, int]]) -> int | None:
    total_bytes = 0
    for log_freq, n_bytes in sizes:
        total_bytes += n_bytes
        if total_bytes > BROADCAST_BYTES:
            return log_freq
    return None
