"""Cut ordered lines into records: each line learns the start line of its record.

A record begins at a line that satisfies a start condition and runs to the
line before the next start in the same file. This is an as-of lookup ("the
latest start at or before me"), done without ever gathering a whole file in
one task, since one file may hold a large share of all lines:

1. Lines are cut into blocks of ``2**block_bits`` consecutive line numbers.
   A small aggregate keeps the last start of every (file, block).
2. A window over that block table (one row per block, not per line) carries
   the latest start of all earlier blocks into each block.
3. A window partitioned by (file, block) gives the running latest start within
   the block; it falls back to the carried start. Each window partition holds
   at most one block of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.iteration import materialize

DEFAULT_BLOCK_BITS = 16


def assign_record_start(
    lines: DataFrame,
    is_start: Column,
    file_col: str = "file_name",
    order_col: str = "line_no",
    name: str = "record_start",
    block_bits: int = DEFAULT_BLOCK_BITS,
) -> DataFrame:
    """Add ``name``: the ``order_col`` of the latest start line at or before each
    line of the same file; NULL for lines before the file's first start."""
    marked = lines.withColumn("_start", F.when(is_start, F.col(order_col))).withColumn(
        "_blk", F.shiftright(F.col(order_col), block_bits)
    )
    blocks = marked.groupBy(file_col, "_blk").agg(F.max("_start").alias("_blk_last"))
    earlier = Window.partitionBy(file_col).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(file_col, "_blk", F.max("_blk_last").over(earlier).alias("_carry"))
    within = (
        Window.partitionBy(file_col, "_blk")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        marked.join(carry, [file_col, "_blk"])
        .withColumn(name, F.coalesce(F.max("_start").over(within), F.col("_carry")))
        .drop("_start", "_blk", "_carry")
    )


def assemble_records(
    lines: DataFrame,
    is_start: Column,
    file_col: str = "file_name",
    order_col: str = "line_no",
    value_col: str = "value",
    block_bits: int = DEFAULT_BLOCK_BITS,
) -> DataFrame:
    """One row per record: file, start line (under the names of the line columns)
    and ``lines``, its lines as ascending structs of order and value.

    Text moves once, to its block of consecutive lines, where most records are
    whole, and is stored there. Only the records that a block may have cut, at most
    its first and last piece, travel on to be merged. Lines before a file's first start are
    dropped."""
    line = F.struct(F.col(order_col), F.col(value_col))
    within = Window.partitionBy(file_col, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    block = F.shiftright(F.col(order_col), block_bits)
    marked = lines.select(file_col, order_col, value_col, block.alias("_blk"), F.when(is_start, F.col(order_col)).alias("_start"))
    # The window and the grouping both use the blocks' partitioning.
    pieces, _ = materialize(
        marked.withColumn("_record", F.max("_start").over(within))
        .groupBy(file_col, "_blk", "_record")
        .agg(F.array_sort(F.collect_list(line)).alias("lines")),
        "pieces",
    )
    lasts = pieces.groupBy(file_col, "_blk").agg(F.max("_record").alias("_last"))
    earlier = Window.partitionBy(file_col).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(file_col, "_blk", "_last", F.max("_last").over(earlier).alias("_carry"))
    placed = pieces.join(carried, [file_col, "_blk"])
    cut = F.col("_record").isNull() | (F.col("_record") == F.col("_last"))
    merged = (
        placed.where(cut & F.coalesce("_record", "_carry").isNotNull())
        .groupBy(file_col, F.coalesce("_record", "_carry").alias(order_col))
        .agg(F.array_sort(F.flatten(F.collect_list("lines"))).alias("lines"))
    )
    return placed.where(~cut).select(file_col, F.col("_record").alias(order_col), "lines").unionByName(merged)
