"""Apply Python functions to Arrow batches in small slices to keep memory usage bounded."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Words use about 15x more memory as Python objects than in Arrow.
MAX_SLICE_BYTES = 2 << 20


def iter_batch_slices(batch: pa.RecordBatch) -> Iterator[list[list]]:
    """Yield the columns as lists, in slices of at most ``MAX_SLICE_BYTES`` or a single row."""
    if batch.nbytes > MAX_SLICE_BYTES and len(batch) > 1:
        yield from iter_batch_slices(batch[: len(batch) // 2])
        yield from iter_batch_slices(batch[len(batch) // 2 :])
    elif len(batch):
        yield [column.to_pylist() for column in batch.columns]


def map_slices(
    rows: DataFrame, work: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Apply ``work`` to the columns of each slice. It must return columns matching ``schema``."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in iter_batch_slices(batch):
                yield pa.record_batch(list(work(*columns)), schema=arrow_schema)
            # Python workers are reused across tasks and would otherwise retain their peak memory.
            pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_slices, schema)


def map_columns(
    work: Callable[..., Sequence], result_type: str, *columns: Column | str
) -> Column:
    """Apply ``work`` to each slice as an Arrow UDF, evaluated once even if the column is reused."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def process_slices(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            {str(index): array for index, array in enumerate(arrays)}
        )
        chunks = [
            pa.array(work(*values), arrow_type) for values in iter_batch_slices(batch)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return F.arrow_udf(process_slices, result_type).asNondeterministic()(*columns)


def map_values(work: Callable, result_type: str, *columns: Column | str) -> Column:
    """Like :func:`map_columns`, but call ``work`` once per row with that row's values."""
    return map_columns(lambda *values: list(map(work, *values)), result_type, *columns)


def stack_keyed_tables(
    keys: Sequence[int], tables: Sequence[Sequence[np.ndarray]]
) -> list[np.ndarray]:
    """Concatenate small columnar tables, one per key, and prepend the key column."""
    key_column = np.repeat(keys, [len(table[0]) for table in tables])
    return [key_column, *map(np.concatenate, zip(*tables))]
