"""Text folders read as lines or as multi-line records."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.pgn import GAME_START
from quarry.functions.text import strip_cr
from quarry.sources.records import TextRecords


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path``: value, without its LF or
    a trailing CR. Empty lines are empty strings. Files split freely."""
    return spark.read.option("lineSep", "\n").text(path).select(strip_cr(F.col("value")).alias("value"))


def byte_count(setting: str) -> int:
    """A size setting such as ``134217728b``, ``128MB`` or ``16m`` in bytes."""
    digits = re.match(r"\d+", setting.strip())[0]
    unit = setting.strip()[len(digits) :].strip().lower()[:1]
    return int(digits) << {"": 0, "b": 0, "k": 10, "m": 20, "g": 30, "t": 40}[unit]


def read_records(spark: SparkSession, path: str, start: str = GAME_START) -> DataFrame:
    """Multi-line records of the text files under ``path``, each beginning at a
    line that starts with ``start``.

    Each task reads its own byte range of a file and on to the end of its last
    record (see :mod:`quarry.sources.records`), so large files split freely and
    no text is shuffled. Ranges have at most ``spark.sql.files.maxPartitionBytes``.
    Text before a file's first record is dropped. Each line loses one trailing CR
    and the file its last LF. Output: value, the record's lines joined by LF.
    """
    spark.dataSource.register(TextRecords)
    size = byte_count(spark.conf.get("spark.sql.files.maxPartitionBytes"))
    options = {"start": start, "splitBytes": size, "tasks": spark.sparkContext.defaultParallelism}
    return spark.read.format("text_records").options(**options).load(path)
