"""Materialize the state of an iterative job as a table in the shared folder.

Iterative jobs (PageRank, strength fits, replays) build each round's state
from the previous one. Writing every round's state as Parquet under
``spark.checkpoint.dir`` cuts the lineage, so a lost executor costs one round
of recomputation, not the whole history, and the plan of round ``r`` stays
as small as the plan of round 1. Scalars a round needs later (sums, counts)
are gathered by an ``Observation`` while the state is written, so each round
is exactly one Spark job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation

from quarry.session import fresh_dir


def _observed(df: DataFrame, label: str, metrics: dict[str, Column] | None):
    if not metrics:
        return df, None
    obs = Observation(label)
    return df.observe(obs, *[expr.alias(name) for name, expr in metrics.items()]), obs


def materialize(
    df: DataFrame, label: str, metrics: dict[str, Column] | None = None, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, dict]:
    """Write ``df`` to a new folder in the shared folder and read it back.

    ``metrics`` maps names to aggregate expressions evaluated over the
    written rows in the same pass; their values are returned with the table.
    ``partition_by`` lays the folder out by those columns, so later filters
    on them read only the matching folders.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    df, obs = _observed(df, label, metrics)
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path), (dict(obs.get) if obs else {})
