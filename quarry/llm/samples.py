"""Bounded random samples for fitting, drawn alike at every table size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARES = 1 << 30


def drawn(key: str, share: Column) -> Column:
    """Keeps about ``share`` of the rows, always the same ones, by a hash of ``key``."""
    return F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(SHARES)) < share * F.lit(float(SHARES))


def sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), drawn by hash."""
    total = df.select(key).count()
    return df.where(drawn(key, F.lit(min(1.0, rows / max(total, 1)))))


def sampled_texts(df: DataFrame, key: str, rows: int) -> DataFrame:
    """The rows of :func:`sample`, for wide rows that come from a join.

    The few keys are drawn first, without the other columns, and sent to every
    task. Spark then drops all other rows in the scan, before the join moves them."""
    keys = sample(df, key, rows).select(F.col(key).alias("_drawn")).distinct()
    return df.join(F.broadcast(keys), F.col(key).eqNullSafe(F.col("_drawn")), "left_semi")
