"""As-of join: beside each row, the latest earlier row of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.iteration import materialize


def asof_join(left: DataFrame, right: DataFrame, by: str, time: str, name: str, allow_equal: bool = False) -> DataFrame:
    """All rows of ``left`` with a column ``name``: the other columns of the row of
    ``right`` with the same ``by`` and the latest ``time`` before the row's own (or
    at it, with ``allow_equal``), as a struct; NULL if there is none.

    Of right rows at the same time the one with the greatest values counts. Rows
    with a NULL key or time find nothing.

    Both tables are sorted by key and time into ranges, so a key with very many
    rows spreads over several. Each range finds its latest rows alone, and what a
    key had last in earlier ranges, one row a range, is carried over. No table is
    broadcast, so nothing passes through the driver."""
    held = F.struct(*[c for c in right.columns if c not in (by, time)])
    asked = left.select(by, time).distinct().select("*", F.lit(None).cast(right.select(held).schema[0].dataType).alias("found"))
    offered = right.select(by, time, held.alias("found"))
    later = F.lit(0 if allow_equal else 1)
    points = asked.withColumn("turn", F.lit(1) - later).unionByName(offered.withColumn("turn", later))
    points = points.where(F.col(by).isNotNull() & F.col(time).isNotNull())
    ranges = points.orderBy(by, time, "turn", "found").withColumn("range", F.spark_partition_id())
    stored, _ = materialize(ranges, "asof-ranges")

    within = Window.partitionBy(by, "range").orderBy(time, "turn", "found").rowsBetween(Window.unboundedPreceding, 0)
    last = stored.where(F.col("found").isNotNull()).groupBy(by, "range").agg(F.max(F.struct(time, "found")).alias("last"))
    spans = stored.select(by, "range").distinct().join(last.hint("merge"), [by, "range"], "left")
    before = Window.partitionBy(by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select(by, "range", F.max("last").over(before)["found"].alias("carried"))
    latest = stored.withColumn("latest", F.last("found", ignorenulls=True).over(within)).where(F.col("turn") == F.lit(1) - later)
    answers = latest.join(carried.hint("merge"), [by, "range"]).select(by, time, F.coalesce("latest", "carried").alias(name))
    return left.join(answers.hint("merge"), [by, time], "left").select(*left.columns, name)
