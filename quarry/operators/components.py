"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.iteration import materialize


def connected_components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """(node, component) for every node of a link, with the smallest node as the component.

    Each round moves every node to its smallest neighbour and keeps the links
    between the nodes moved to, so the graph shrinks until no link is left.
    Neighbours are only ever aggregated, never gathered, so a node with very
    many links is no burden. Each round is written to the shared folder. Links
    with a null end and links of a node to itself are ignored.
    """
    a, b = F.col(first), F.col(second)
    pairs = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where(a.isNotNull() & b.isNotNull())
    edges, seen = materialize(pairs.where("a < b").distinct(), "links", {"rows": F.count(F.lit(1))})
    ends = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    places = ends.withColumn("component", F.col("node"))
    while seen["rows"]:
        both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        lowest = both.groupBy(F.col("col.a").alias("node")).agg(F.min(F.least("col.a", "col.b")).alias("low"))
        lowest, _ = materialize(lowest, "lowest")
        at = lowest.select(F.col("node").alias("component"), F.col("low"))
        places = places.join(at, "component", "left").select("node", F.coalesce("low", "component").alias("component"))
        places, _ = materialize(places, "components")
        moved = (
            edges.join(lowest.toDF("a", "low_a"), "a")
            .join(lowest.toDF("b", "low_b"), "b")
            .select(F.least("low_a", "low_b").alias("a"), F.greatest("low_a", "low_b").alias("b"))
        )
        edges, seen = materialize(moved.where("a < b").distinct(), "links", {"rows": F.count(F.lit(1))})
    return places
