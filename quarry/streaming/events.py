"""Hourly event counts, kept current as events arrive, with late events set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.ordering import greatest_before
from quarry.streaming.landing import (
    BATCH_COLUMN,
    batch_path,
    ensure_batches,
    landed_files,
    publish,
    run_until_caught_up,
    with_new_batches,
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)
REJECTS_SCHEMA = T.StructType([*EVENTS_SCHEMA.fields, T.StructField("reason", T.StringType())])
CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.TimestampNTZType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("too_late", T.LongType()),
        T.StructField("latest", T.TimestampNTZType()),
    ]
)


def event_counts_stream(
    spark: SparkSession,
    landing: str,
    changes: str,
    rejects: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    lateness_minutes: int = 10,
) -> DataFrame:
    """hour, event_type, events, too_late: events in time and too late ones.

    An event is too late if it happened more than ``lateness_minutes`` before the
    latest event of any smaller event_id. Spark's own watermark moves only between
    batches, so what it drops depends on their size. This rule goes by the events
    alone: however they are cut into batches, the counts are the same. Files must
    land in order of event_id, with events of equal id in one file.

    Each batch writes its counts to the folder ``changes``, and events that are too
    late or have no time to ``rejects``, with the reason. After every run the
    catalog table ``table`` holds one row per hour and type.
    """
    ensure_batches(spark, changes, CHANGES_SCHEMA)
    ensure_batches(spark, rejects, REJECTS_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        earlier = with_new_batches(batch.sparkSession, table, changes).where(F.col(BATCH_COLUMN) < batch_id)
        latest = F.greatest("seen", earlier.agg(F.max("latest")).scalar())
        late = F.col("ts") < latest - F.make_dt_interval(mins=F.lit(lateness_minutes))
        reason = F.when(F.col("ts").isNull(), "no_time").when(late, "too_late")
        judged = greatest_before(batch, "event_id", "ts", "seen").withColumn("reason", reason)
        rejected = judged.where(F.col("reason").isNotNull()).select(*REJECTS_SCHEMA.names)
        rejected.write.mode("overwrite").parquet(batch_path(rejects, batch_id))
        counts = judged.groupBy(F.window("ts", "1 hour"), "event_type").agg(
            F.count_if(F.col("reason").isNull()).alias("events"),
            F.count_if(F.col("reason").isNotNull()).alias("too_late"),
            F.max("ts").alias("latest"),
        )
        counted = counts.withColumn("hour", F.col("window.start")).select(*CHANGES_SCHEMA.names)
        counted.write.mode("overwrite").parquet(batch_path(changes, batch_id))

    stream = landed_files(spark, landing, EVENTS_SCHEMA, files_per_batch).writeStream
    run_until_caught_up(stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(sink).start())
    totals = with_new_batches(spark, table, changes).groupBy("hour", "event_type").agg(
        F.sum("events").alias("events"),
        F.sum("too_late").alias("too_late"),
        F.max("latest").alias("latest"),
        F.max(BATCH_COLUMN).alias(BATCH_COLUMN),
    )
    return publish(spark, table, totals).drop("latest", BATCH_COLUMN)
