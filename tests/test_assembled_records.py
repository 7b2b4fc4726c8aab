"""Records assembled from blocks of lines against a plain pass over the lines."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.sequence import assemble_records


@pytest.mark.parametrize("block_bits", [0, 2, 16])
def test_records_are_whole_whatever_the_blocks(spark, block_bits):
    draw = random.Random(block_bits)
    lines = [(f"f{f}", n, draw.choice(["#", "a", "b", ""]) + str(n)) for f in range(4) for n in range(1, 90)]
    lines += [("none", n, "x") for n in range(9)] + [("long", n, "#" if n == 2 else "y") for n in range(60)]
    want, start = {}, {}
    for file, n, value in lines:
        if value.startswith("#"):
            start[file] = n
        if file in start:
            want.setdefault((file, start[file]), []).append((n, value))
    table = spark.createDataFrame(lines, "file_name string, line_no long, value string").repartition(5)
    got = assemble_records(table, F.col("value").startswith("#"), block_bits=block_bits).collect()
    assert {(r["file_name"], r["line_no"]): [tuple(x) for x in r["lines"]] for r in got} == want
    assert len(got) == len(want)
