"""Stream sources and the run loop shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from quarry.operators.tables import create_table
from quarry.session import fresh_dir

BATCH_COLUMN = "batch_id"


def landed_files(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing under ``landing``, oldest first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Block until an available-now query has processed everything landed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def ensure_batches(spark: SparkSession, table: str, schema: T.StructType) -> None:
    """Give a table of batches an empty first one, so it can be read before anything has landed."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(batch_path(table, -1))


def publish(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Make ``rows`` the whole content of the catalog table ``name``. They are
    written to a new folder first, so readers see the old or the new content."""
    path = fresh_dir(spark, name)
    if not spark.catalog.tableExists(name):
        return create_table(spark, name, rows, path)
    rows.write.parquet(path)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """All batch outputs of a table, with their ``batch_id``."""
    return spark.read.parquet(table)


def with_new_batches(spark: SparkSession, name: str, changes: str) -> DataFrame:
    """The rows of the catalog table ``name`` and of the batches in ``changes`` that came after it.

    The table keeps in ``batch_id`` the last batch that changed each row, so a run
    merges only new batches, however many came before."""
    batches = read_batches(spark, changes)
    if not spark.catalog.tableExists(name):
        return batches
    merged = spark.table(name)
    last = merged.agg(F.max(BATCH_COLUMN)).first()[0]
    return merged.unionByName(batches.where(F.col(BATCH_COLUMN) > F.lit(-1 if last is None else last)))
