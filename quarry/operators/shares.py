"""Each group's count as a share of the grand total or of its own parent group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.ratios import percent, share


def share_of_total(df: DataFrame, keys: Sequence[str], n: str = "n") -> DataFrame:
    """Rows per group, with share and percent of all rows (float32 digits).

    The grand total is a scalar subquery over the (already aggregated)
    groups, so no window gathers the groups into one task; adaptive
    execution reuses the groups' shuffle for it.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(n))
    total = counts.agg(F.sum(n)).scalar()
    return counts.select(
        *keys,
        n,
        share(F.col(n), total).alias("share"),
        percent(F.col(n), total).alias("percent"),
    )


def share_within_group(df: DataFrame, parent: Sequence[str], child: Sequence[str], n: str = "n") -> DataFrame:
    """Rows per (parent, child), with share of the parent's rows (float32 digits).

    The parent totals are aggregated separately and joined back on the parent
    key; a window over the parent would put one hot parent into one task.
    """
    counts = df.groupBy(*parent, *child).agg(F.count(F.lit(1)).alias(n))
    totals = counts.groupBy(*parent).agg(F.sum(n).alias("_total"))
    totals = totals.toDF(*[f"_p{i}" for i in range(len(parent))], "_total")
    cond = [F.col(p).eqNullSafe(F.col(f"_p{i}")) for i, p in enumerate(parent)]
    return counts.join(totals, cond).select(
        *parent, *child, n, share(F.col(n), F.col("_total")).alias("share")
    )
