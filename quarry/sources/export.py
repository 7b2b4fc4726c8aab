"""Text sinks: table rows and keyed report lines written as text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_TOKEN = "NULL"


def _text(c: Column | str, null_token: str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(null_token))


def row_lines(df: DataFrame, sep: str = " ", null_token: str = NULL_TOKEN) -> DataFrame:
    """One ``value`` line per row: fields in plain text joined by ``sep``,
    none trailing; NULL prints as ``null_token`` (concat_ws would skip it)."""
    return df.select(F.concat_ws(sep, *[_text(c, null_token) for c in df.columns]).alias("value"))


def report_lines(
    df: DataFrame,
    keys: Sequence[Column | str],
    values: Sequence[Column | str],
    null_token: str = NULL_TOKEN,
) -> DataFrame:
    """``key<TAB>value`` lines: key fields and value fields each joined by one space."""
    key = F.concat_ws(" ", *[_text(k, null_token) for k in keys])
    val = F.concat_ws(" ", *[_text(v, null_token) for v in values])
    return df.select(F.concat(key, F.lit("\t"), val).alias("value"))


def write_lines(lines: DataFrame, path: str) -> str:
    """Write a one-column ``value`` DataFrame as text files under a new folder.

    Partition order is kept, so a sorted DataFrame reads back in order when
    its part files are read in name order.
    """
    lines.write.mode("errorifexists").text(path)
    return path


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under a new folder and return the stored table.

    Cuts the lineage: later readers (a report, the caller) scan the stored
    result instead of recomputing the plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
