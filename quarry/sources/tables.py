"""Stored tables: scans, aliased scans and literal relations."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``.

    Filters and column selections applied later are pushed into the scan by
    Catalyst, so callers never need to prune by hand.
    """
    return spark.read.parquet(table_path(folder, name))


def scan_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Every row of a stored table, unchanged, in no promised order."""
    return load_table(spark, folder, name)


def qualify(df: DataFrame, alias: str) -> DataFrame:
    """Rename every column to ``<alias>_<column>`` so a table can meet itself in a join."""
    return df.toDF(*[f"{alias}_{c}" for c in df.columns])


def unique_names(names: Sequence[str | None]) -> list[str]:
    """Output names that never repeat: unnamed columns become c0, c1, ...; a
    clash gets a numeric suffix."""
    seen: dict[str, int] = {}
    out = []
    for i, n in enumerate(names):
        base = n if n else f"c{i}"
        name = base
        while name in seen:
            seen[base] += 1
            name = f"{base}_{seen[base]}"
        seen[name] = 0
        out.append(name)
    return out


def literal_rows(spark: SparkSession, rows: Iterable[Sequence], schema: T.StructType | str) -> DataFrame:
    """A small relation built from given rows, e.g. a lookup to join to a big table.

    Every row must have the schema's arity and types; Spark's verifier rejects
    anything else before a row is used.
    """
    rows = [tuple(r) for r in rows]
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    width = len(schema.fields)
    for r in rows:
        if len(r) != width:
            raise ValueError(f"row {r!r} has {len(r)} fields, the schema has {width}")
    return spark.createDataFrame(rows, schema, verifySchema=True)
