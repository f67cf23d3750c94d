"""Null/NaN tests, rounding and small reshaping helpers, all JVM-side."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _is_fractional(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def is_missing(df: DataFrame, name: str) -> Column:
    """True when column ``name`` is null, or NaN for a floating column."""
    col = F.col(name)
    return (col.isNull() | F.isnan(col)) if _is_fractional(df, name) else col.isNull()


def any_missing(df: DataFrame, names: Iterable[str]) -> Column:
    """True when any of ``names`` is null or NaN."""
    tests = [is_missing(df, n) for n in names]
    return reduce(lambda a, b: a | b, tests, F.lit(False))


def is_valid_number(col: Column) -> Column:
    """True for a number that is neither null nor NaN."""
    return col.isNotNull() & ~F.isnan(col)


def round_cents(col: Column) -> Column:
    """Round to two decimals, halves away from zero on the shortest decimal text.

    Spark rounds a double through its shortest decimal representation, so
    1.005 becomes 1.01 rather than the 1.0 that binary arithmetic would give.
    """
    return F.round(col, 2)


def rows_from_structs(df: DataFrame, structs: Sequence[Column]) -> DataFrame:
    """Turn each row of ``df`` into one row per struct expression.

    Used to reshape a one-row aggregate into a small report without a join.
    """
    return df.select(F.inline(F.array(*structs)))
