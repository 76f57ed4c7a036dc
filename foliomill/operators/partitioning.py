"""Repartitioning ahead of compute-heavy stages."""

from pyspark.sql import Column, DataFrame

from foliomill.workspace import get_input_size_bytes, is_input_within_size

# Below this much input per core, files have too few row groups to keep every core busy.
SMALL_INPUT_BYTES_PER_CORE = 16 << 20
INPUT_BYTES_PER_TASK = 32 << 20


def estimate_task_count(rows: DataFrame) -> int:
    """Estimate the number of tasks for a compute-bound stage over ``rows``.

    Without an explicit count, Spark would coalesce the stage's partitions based on byte size.
    """
    if is_small(rows):
        return _get_default_parallelism(rows)
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        shuffle_partitions,
        _get_default_parallelism(rows),
        (get_input_size_bytes(rows) or 0) // INPUT_BYTES_PER_TASK,
    )


def partition_by(
    rows: DataFrame, *keys: Column | str, n_tasks: int | None = None
) -> DataFrame:
    """Hash-partition by ``keys``, so later aggregations and windows on them need no shuffle."""
    return rows.repartition(n_tasks or estimate_task_count(rows), *keys)


def repartition_if_small(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a few small files across all cores. Other input is already parallel enough."""
    if len(rows.inputFiles()) < _get_default_parallelism(rows) and is_small(rows):
        return rows.repartition(_get_default_parallelism(rows), *keys)
    return rows


def is_small(rows: DataFrame) -> bool:
    """Return whether the input files of ``rows`` are too small to keep every core busy."""
    return is_input_within_size(
        rows, _get_default_parallelism(rows) * SMALL_INPUT_BYTES_PER_CORE
    )


def _get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism
