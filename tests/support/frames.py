"""Helpers for building small DataFrames and comparing results."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from foliomill.functions.mentions import with_sentences
from foliomill.sources.tables import SCHEMAS


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    row_type = pa.struct(to_arrow_schema(DataType.fromDDL(schema)))
    return pa.Table.from_struct_array(pa.array(list(rows), row_type))


def make_df(rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or a crawl table name."""
    return SparkSession.active().createDataFrame(
        make_arrow_table(rows, SCHEMAS.get(schema, schema))
    )


def apply(column_fn, values: Iterable, data_type: str = "string") -> list:
    """Apply a unary column function to each value and return the results in input order."""
    df = make_df(enumerate(values), f"at int, value {data_type}")
    results = df.select("at", column_fn(df["value"]).alias("result")).toArrow()
    return results.sort_by("at")["result"].to_pylist()


def parse_annotator_responses(
    responses: Iterable[str | None], selector=lambda sentences: sentences
) -> list:
    """Parse each annotator response and apply ``selector`` to its sentences, preserving order."""
    df = with_sentences(make_df(enumerate(responses), "at int, response string"))
    results = df.select("at", selector(df["sentences"]).alias("result")).toArrow()
    return results.sort_by("at")["result"].to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_duckdb_query(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_rows_equal(actual: DataFrame, expected: Iterable[dict | tuple]) -> None:
    """Assert that rows match in any order, ignoring dict keys that are not in ``actual``."""
    columns = actual.columns
    expected_rows = [
        tuple(row[c] for c in columns) if isinstance(row, dict) else row
        for row in expected
    ]
    actual_rows = [tuple(row.values()) for row in collect_dicts(actual)]
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(
        sorted(actual_rows, key=_row_sort_key), sorted(expected_rows, key=_row_sort_key)
    ):
        assert all(
            _values_equal(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _row_sort_key(row: tuple) -> str:
    non_floats = (value for value in row if not isinstance(value, float))
    return repr(
        [
            value.timestamp() if isinstance(value, datetime) else value
            for value in non_floats
        ]
    )


def _values_equal(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-10)
    return a == b
