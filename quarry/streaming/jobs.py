"""Streaming jobs: games table, monthly outcome counts, running word counts,
readings loader. Each ``*_stream`` function starts (or resumes, given the same
checkpoint) an available-now query, waits until it has caught up, and
returns the output table as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.functions.text import tokens
from quarry.plans.games import games_per_month, parse_games
from quarry.sources.csv import parse_lines, rejected_rows, typed_rows
from quarry.streaming.landing import (
    BATCH_COLUMN,
    batch_path,
    ensure_batches,
    landed_files,
    publish,
    read_batches,
    run_until_caught_up,
    with_new_batches,
)

PGN_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("file_mtime", T.TimestampNTZType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)
CORPUS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)
CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

COUNT_COLUMNS = ["games", "white_wins", "black_wins", "draws", "other"]


def _start(stream, checkpoint: str, sink):
    return (
        stream.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True).foreachBatch(sink).start()
    )


# --------------------------------------------------------------------------
# Games table


def pgn_games_stream(spark: SparkSession, landing: str, table: str, checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Parse landed archive files into the games table, one folder per batch."""
    ensure_batches(spark, table, parse_games(spark.createDataFrame([], PGN_LINES_SCHEMA)).schema)

    def sink(batch: DataFrame, batch_id: int) -> None:
        parse_games(batch).write.mode("overwrite").parquet(batch_path(table, batch_id))

    run_until_caught_up(_start(landed_files(spark, landing, PGN_LINES_SCHEMA, files_per_batch), checkpoint, sink))
    return read_batches(spark, table).drop(BATCH_COLUMN)


# --------------------------------------------------------------------------
# Monthly outcome counts


def outcome_counts_stream(
    spark: SparkSession, landing: str, changes: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Per-month game and outcome counts, kept current as files land.

    Each batch writes the counts of its own games per month to the folder
    ``changes``; a late game adds to its own month whenever it arrives. After
    every run the catalog table ``table`` holds one row per month.
    """
    ensure_batches(spark, changes, games_per_month(parse_games(spark.createDataFrame([], PGN_LINES_SCHEMA))).schema)

    def sink(batch: DataFrame, batch_id: int) -> None:
        games_per_month(parse_games(batch)).write.mode("overwrite").parquet(batch_path(changes, batch_id))

    run_until_caught_up(_start(landed_files(spark, landing, PGN_LINES_SCHEMA, files_per_batch), checkpoint, sink))
    totals = [F.sum(c).cast("bigint").alias(c) for c in COUNT_COLUMNS]
    merged = with_new_batches(spark, table, changes).groupBy("month").agg(*totals, F.max(BATCH_COLUMN).alias(BATCH_COLUMN))
    return publish(spark, table, merged).drop(BATCH_COLUMN)


# --------------------------------------------------------------------------
# Running word counts


def word_count_stream(
    spark: SparkSession, landing: str, changes: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running token counts. The totals live in the state store; each batch
    writes the words it changed with their new totals to the folder
    ``changes``. After every run the catalog table ``table`` holds one row per word."""
    ensure_batches(spark, changes, T.StructType().add("word", "string").add("n", "long"))
    lines = landed_files(spark, landing, CORPUS_LINES_SCHEMA, files_per_batch)
    counts = lines.select(F.explode(tokens(F.col("value"))).alias("word")).groupBy("word").count()

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.select("word", F.col("count").alias("n")).write.mode("overwrite").parquet(batch_path(changes, batch_id))

    query = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(sink)
        .start()
    )
    run_until_caught_up(query)
    latest = with_new_batches(spark, table, changes).groupBy("word").agg(
        F.max_by("n", BATCH_COLUMN).alias("n"), F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
    )
    return publish(spark, table, latest).drop(BATCH_COLUMN)


# --------------------------------------------------------------------------
# Readings loader


def csv_ingest_stream(
    spark: SparkSession,
    landing: str,
    types: list[str],
    table: str,
    rejects: str,
    checkpoint: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load landed CSV line files: typed rows to ``table``, bad lines with
    their reason to ``rejects``; both keyed by batch for exactly-once."""

    ensure_batches(spark, table, typed_rows(parse_lines(spark.createDataFrame([], CSV_LINES_SCHEMA), types), types).schema)

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch, types).persist()
        try:
            typed_rows(parsed, types).write.mode("overwrite").parquet(batch_path(table, batch_id))
            rejected_rows(parsed).write.mode("overwrite").parquet(batch_path(rejects, batch_id))
        finally:
            parsed.unpersist()

    run_until_caught_up(_start(landed_files(spark, landing, CSV_LINES_SCHEMA, files_per_batch), checkpoint, sink))
    return read_batches(spark, table).drop(BATCH_COLUMN)
