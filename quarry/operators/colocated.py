"""Store two tables so that they can be joined again and again without a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import fresh_dir

DEAL = "_deal"


def store_for_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_name: str, right_name: str, buckets: int = 64
) -> None:
    """Write both tables to the catalog in ``buckets`` buckets, sorted by their key.

    A key with more than half a bucket's share of the left rows is dealt to twice as
    many buckets as it would fill, at most all of them, and its right rows are copied
    to each. So no bucket holds all rows of a hot key. There are fewer than twice as
    many such keys as buckets. Rows without a key can't match and are left out."""
    if left.schema[left_key].dataType != right.schema[right_key].dataType:
        raise TypeError("both keys need the same type, or equal keys fall into different buckets")
    counts = left.where(F.col(left_key).isNotNull()).groupBy(F.col(left_key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
    share = F.ceil(F.col("_n") * F.lit(2 * buckets) / counts.agg(F.sum("_n")).scalar())
    hot = counts.select("_key", F.least(share, F.lit(buckets)).cast("int").alias("_share")).where("_share > 1")
    # Numbers that, beside the key, lead to different buckets: one for each.
    numbers = hot.select("_key", "_share", F.explode(F.sequence(F.lit(0), F.lit(16 * buckets))).alias("_number"))
    bucket = F.pmod(F.hash("_key", "_number"), F.lit(buckets))
    apart = numbers.groupBy("_key", "_share", bucket.alias("_bucket")).agg(F.min("_number").alias("_number"))
    chosen = F.slice(F.array_sort(F.collect_list("_number")), F.lit(1), F.col("_share")).alias("_numbers")
    hot = F.broadcast(apart.groupBy("_key", "_share").agg(chosen).drop("_share"))

    numbers = F.coalesce("_numbers", F.array(F.lit(0)))
    drawn = F.get(numbers, F.floor(F.rand(7) * F.size(numbers)).cast("int"))
    dealt = left.join(hot, F.col(left_key) == F.col("_key"), "left").withColumn(DEAL, drawn)
    copied = right.join(hot, F.col(right_key) == F.col("_key"), "left").withColumn(DEAL, F.explode(numbers))
    for rows, key, name in ((dealt, left_key, left_name), (copied, right_key, right_name)):
        stored = rows.where(F.col(key).isNotNull()).drop("_key", "_numbers").repartition(buckets, key, DEAL)
        path = fresh_dir(left.sparkSession, name)
        stored.write.bucketBy(buckets, key, DEAL).sortBy(key, DEAL).option("path", path).saveAsTable(name)


def join_stored(spark: SparkSession, left_name: str, right_name: str, left_key: str, right_key: str) -> DataFrame:
    """Inner equi-join of two tables written by :func:`store_for_join`, left columns first."""
    left, right = spark.table(left_name), spark.table(right_name).withColumnRenamed(DEAL, "_copy").hint("merge")
    met = left.join(right, (F.col(left_key) == F.col(right_key)) & (F.col(DEAL) == F.col("_copy")))
    return met.drop(DEAL, "_copy")
