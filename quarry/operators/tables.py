"""Changes to stored tables: append rows, delete rows by predicate.

Tables are Parquet tables in the session catalog. An insert appends new
files. A delete never rewrites the folder it reads: the kept rows are
written to a new folder and the table is pointed there only after that write
has succeeded, so a failed run leaves the table as it was.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def create_table(spark: SparkSession, name: str, df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as Parquet under ``path`` and register it as table ``name``."""
    df.write.mode("errorifexists").parquet(path)
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)


def table_location(spark: SparkSession, name: str) -> str:
    """The table's folder, from its metadata (a column may be named like any field of it)."""
    location = json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]).get("location")
    if not location:
        raise ValueError(f"table {name!r} has no location")
    return location


def check_insert_types(target: DataFrame, source: DataFrame) -> None:
    """Columns match by position and must have equal types."""
    t = [f.dataType for f in target.schema.fields]
    s = [f.dataType for f in source.schema.fields]
    if len(t) != len(s):
        raise TypeError(f"source has {len(s)} columns, target has {len(t)}")
    for i, (a, b) in enumerate(zip(t, s)):
        if a != b:
            raise TypeError(f"column {i}: source type {b.simpleString()} is not target type {a.simpleString()}")


def insert_rows(spark: SparkSession, table: str, source: DataFrame) -> DataFrame:
    """Append ``source`` to ``table`` (duplicates kept). One row: inserted."""
    target = spark.table(table)
    check_insert_types(target, source)
    obs = Observation(f"insert_{uuid.uuid4().hex[:8]}")
    source.observe(obs, F.count(F.lit(1)).alias("n")).write.insertInto(table)
    spark.catalog.refreshTable(table)
    return spark.createDataFrame([(int(obs.get["n"]),)], "inserted bigint")


def delete_rows(spark: SparkSession, table: str, predicate: Column) -> DataFrame:
    """Remove the rows where ``predicate`` is true; rows where it is NULL stay.

    The kept rows go to a new folder beside the current one; the table is
    re-pointed only when that write has succeeded. One row: deleted.
    """
    current = table_location(spark, table)
    target = current.rstrip("/") + f"-v{uuid.uuid4().hex[:12]}"
    hit = F.coalesce(predicate, F.lit(False))
    obs = Observation(f"delete_{uuid.uuid4().hex[:8]}")
    rows = spark.table(table)
    rows.observe(obs, F.count_if(hit).alias("deleted")).where(~hit).write.mode("errorifexists").parquet(target)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}'")
    spark.catalog.refreshTable(table)
    return spark.createDataFrame([(int(obs.get["deleted"]),)], "deleted bigint")
