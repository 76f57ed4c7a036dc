"""Size-bounded Arrow batches for passing file contents and text between Spark and Python."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foliomill.workspace import materialize

BATCH_BYTES = 32 << 20
BATCH_ROWS = 4096
# Pages and mentions use many times more memory in Python than their source data does in Arrow.
SLICE_BYTES = 1 << 20
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def iter_content_batches(
    rows: Iterable[tuple], schema: StructType, content_col: str = "content"
) -> Iterator[pa.RecordBatch]:
    """Yield ``rows`` as Arrow batches, flushing on row count or total ``content_col`` bytes."""
    row_type = pa.struct(to_arrow_schema(schema))
    content_index = schema.names.index(content_col)
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row[content_index] or b"")
        if n_bytes >= BATCH_BYTES or len(buffer) >= BATCH_ROWS:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))


def iter_slices(*columns: pa.Array) -> Iterator[list[list]]:
    """Yield ``columns`` as Python lists, in slices of at most ``SLICE_BYTES`` or a single row."""
    midpoint = len(columns[0]) // 2
    if midpoint and sum(column.nbytes for column in columns) > SLICE_BYTES:
        yield from iter_slices(*(column[:midpoint] for column in columns))
        yield from iter_slices(*(column[midpoint:] for column in columns))
    else:
        yield [column.to_pylist() for column in columns]


def materialize_in_slices(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but limit Arrow batches sent to Python to about ``SLICE_BYTES``.

    A limit already configured on the session takes precedence.
    """
    conf = df.sparkSession.conf
    if conf.get(_ARROW_BATCH_BYTES, None) is not None:
        return materialize(df)
    conf.set(_ARROW_BATCH_BYTES, SLICE_BYTES)
    try:
        return materialize(df)
    finally:
        conf.unset(_ARROW_BATCH_BYTES)
