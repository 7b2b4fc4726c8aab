"""Aggregates of one column, grouped by at most one column.

Five functions: count, sum, min, max and avg. Sums and counts are bigint and
never wrap; avg is the exact sum divided by the count, truncated toward zero.
String columns allow only count; any other function is refused before a plan
is built. Every grouped aggregate runs as partial (map-side) then final
aggregation, so a hot group is combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FUNCTIONS = ("count", "sum", "min", "max", "avg")


def aggregate_column(fn: str, column: str, dtype: T.DataType) -> Column:
    """The aggregate expression ``fn(column)`` named ``<fn>_<column>``."""
    fn = fn.lower()
    if fn not in FUNCTIONS:
        raise ValueError(f"unknown aggregate {fn!r}; expected one of {FUNCTIONS}")
    if isinstance(dtype, (T.StringType, T.VarcharType, T.CharType)) and fn != "count":
        raise ValueError(f"{fn} is not defined on the string column {column!r}; only count is")
    c = F.col(column)
    name = f"{fn}_{column}"
    if fn == "count":
        return F.count(c).alias(name)
    if fn == "sum":
        return F.sum(c.cast("bigint")).alias(name)
    if fn == "min":
        return F.min(c).alias(name)
    if fn == "max":
        return F.max(c).alias(name)
    # Integer mean truncated toward zero; `div` truncates like Java's `/`.
    return F.expr(f"sum(cast(`{column}` as bigint)) div count(`{column}`)").alias(name)


def aggregate(df: DataFrame, fns: str | Sequence[str], column: str, group: str | None = None) -> DataFrame:
    """Aggregate ``column`` with one or more functions, grouped by ``group`` if given.

    Without a group the result is exactly one row, also for an empty input
    (count 0, the others NULL). A NULL group value forms its own group.
    """
    fns = [fns] if isinstance(fns, str) else list(fns)
    dtype = df.schema[column].dataType
    exprs = [aggregate_column(fn, column, dtype) for fn in fns]
    if group is None:
        return df.agg(*exprs)
    return df.groupBy(group).agg(*exprs)


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "n") -> DataFrame:
    """Rows per distinct key combination (NULL is a value of its own)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def pivot_counts(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    categories: Sequence[tuple[str, object]],
) -> DataFrame:
    """One count column per fixed category, 0 where a key has none.

    ``categories`` pairs an output column name with the value it counts. Rows
    of any other or NULL value count nowhere, but their key still gets a row.
    The category list is fixed, so no pass over the data discovers values.
    """
    c = F.col(column)
    exprs = [F.count_if(c == F.lit(v)).alias(name) for name, v in categories]
    return df.groupBy(*keys).agg(*exprs)
