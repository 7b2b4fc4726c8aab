"""Projection and single-column predicates.

A predicate compares one column with one constant using one of six operators
(also addressable by number 0-5 in this order). LIKE means "contains" on
strings, with no wildcards, and equality on numbers. Stacked filters give AND.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPERATORS = ("=", ">", "<", "<=", ">=", "like")
_ALIASES = {"==": "=", "eq": "=", "gt": ">", "lt": "<", "le": "<=", "ge": ">=", "equals": "="}


def normalize_op(op: str | int) -> str:
    if isinstance(op, int):
        return OPERATORS[op]
    o = _ALIASES.get(op.lower(), op.lower())
    if o not in OPERATORS:
        raise ValueError(f"unknown operator {op!r}; expected one of {OPERATORS}")
    return o


def _is_string(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.StringType, T.VarcharType, T.CharType))


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def compare(column: Column, dtype: T.DataType, op: str | int, operand) -> Column:
    """Boolean column ``column <op> operand``; NULL inputs give NULL (never pass).

    Comparing a string column with a number, or a number column with a string,
    is refused up front instead of letting Spark cast one side.
    """
    o = normalize_op(op)
    if _is_string(dtype) and not isinstance(operand, str):
        raise TypeError(f"cannot compare a string column with {type(operand).__name__}")
    if _is_numeric(dtype) and (isinstance(operand, (str, bool)) or operand is None):
        raise TypeError(f"cannot compare a numeric column with {type(operand).__name__}")
    value = F.lit(operand)
    if o == "like":
        return column.contains(value) if _is_string(dtype) else column == value
    return {
        "=": column == value,
        ">": column > value,
        "<": column < value,
        "<=": column <= value,
        ">=": column >= value,
    }[o]


def filter_rows(df: DataFrame, column: str, op: str | int, operand) -> DataFrame:
    """Keep rows where ``column <op> operand`` holds; NULLs never pass."""
    dtype = df.schema[column].dataType
    return df.where(compare(F.col(column), dtype, op, operand))


def filter_like(df: DataFrame, column: str, pattern) -> DataFrame:
    """LIKE: literal, case-sensitive substring on strings; equality on numbers."""
    return filter_rows(df, column, "like", pattern)


def project(df: DataFrame, columns: Sequence[str | int]) -> DataFrame:
    """Pick, reorder or repeat columns by name or position; duplicate rows stay.

    A column picked twice gets a suffix so that every output name is unique.
    """
    names = [df.columns[c] if isinstance(c, int) else c for c in columns]
    out, seen = [], {}
    for n in names:
        k = seen.get(n, 0)
        seen[n] = k + 1
        out.append(F.col(n).alias(n if k == 0 else f"{n}_{k}"))
    return df.select(*out)
