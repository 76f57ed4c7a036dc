"""Shared helpers for building column expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COARSE_SCALE = float(2**20)
_FINE_SCALE = float(2**30)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it repeatedly."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def long_array_literal(numbers: Iterable[int]) -> Column:
    """Return a constant bigint array that is cheap to build at any size. Must not be empty."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<bigint>")


def array_sum(numbers: Column | str) -> Column:
    """Return the sum of an integer array."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def deterministic_sum(value: Column) -> Column:
    """Sum doubles in fixed point, so that the result does not depend on row order.

    Each value is rounded to a precision of 2^-50, and the sum must stay within ±2^43.
    """
    scaled = value * _COARSE_SCALE
    integer_part = F.floor(scaled)
    fractional_part = F.rint((scaled - integer_part) * _FINE_SCALE).cast("long")
    return (F.sum(integer_part) + F.sum(fractional_part) / _FINE_SCALE) / _COARSE_SCALE


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))
