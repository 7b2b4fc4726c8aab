"""Operators on small rows built here, checked against plain-Python answers.

The rows include NULL keys, repeated keys, one hot key and skipped line
numbers, so every strategy and edge path is exercised."""

from __future__ import annotations

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.functions.ratios import format_ratio
from quarry.functions.text import bound_string, tokens
from quarry.operators.aggregates import aggregate
from quarry.operators.sequence import assign_record_start

LEFT = [(1, "abc"), (2, "b"), (2, "zz"), (None, "a"), (5, None), (7, "hot"), (7, "hot"), (9, "")]
RIGHT = [(2, "b"), (7, "o"), (7, "h"), (7, "x"), (None, "a"), (3, ""), (9, "zz")]


def _py_pred(op):
    return {
        "=": lambda a, b: a == b,
        "<": lambda a, b: a < b,
        "<=": lambda a, b: a <= b,
        ">": lambda a, b: a > b,
        ">=": lambda a, b: a >= b,
        "like": lambda a, b: b in a,
    }[op]


def _brute(left, right, li, ri, op):
    pred = _py_pred(op)
    return Counter(
        l + r for l, r in itertools.product(left, right) if l[li] is not None and r[ri] is not None and pred(l[li], r[ri])
    )


@pytest.fixture(scope="module")
def sides(spark):
    left = spark.createDataFrame(LEFT, "lk int, ls string")
    right = spark.createDataFrame(RIGHT, "rk int, rs string")
    return left, right


def test_aggregates_do_not_overflow(spark):
    big = 2**31 - 1
    df = spark.createDataFrame([("a", big), ("a", big), ("a", None), ("b", -big - 1), ("b", 3)], "g string, v int")
    got = {r["g"]: r for r in aggregate(df, ["count", "sum", "min", "max", "avg"], "v", "g").collect()}
    assert got["a"]["count_v"] == 2
    assert got["a"]["sum_v"] == 2 * big
    assert got["a"]["avg_v"] == big
    assert got["b"]["sum_v"] == -big + 2
    assert got["b"]["min_v"] == -big - 1
    # Integer mean truncates toward zero: (-2147483648 + 3) / 2.
    assert got["b"]["avg_v"] == int((-big - 1 + 3) / 2)


def test_record_start_across_small_blocks(spark):
    # Lines of two files; 'S' marks a record start. Line numbers skip, and
    # with 4-line blocks records cross block boundaries many times.
    rows = []
    for f, n in (("f1", 40), ("f2", 23)):
        for i in range(0, n * 3, 3):
            mark = "S" if (i * 7 + len(f)) % 11 == 0 else "."
            rows.append((f, i, mark))
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    got = {
        (r["file_name"], r["line_no"]): r["record_start"]
        for r in assign_record_start(df, F.col("value") == "S", block_bits=2).collect()
    }
    want = {}
    last = {}
    for f, i, v in sorted(rows):
        if v == "S":
            last[f] = i
        want[(f, i)] = last.get(f)
    assert got == want


def test_tokens_and_bounded_strings(spark):
    df = spark.createDataFrame([("  a\tb  c\r\n",), ("",), (" \x01 x\x7f ",), (None,)], "t string")
    rows = df.select(tokens(F.col("t")).alias("tok"), bound_string(F.col("t")).alias("b")).collect()
    assert rows[0]["tok"] == ["a", "b", "c"]
    assert rows[1]["tok"] == []
    assert rows[0]["b"] == "a\tb  c"
    assert rows[2]["b"] == "x\x7f"


@pytest.mark.parametrize(
    "x,text", [(0.5, "0.5"), (1.0, "1"), (0.0, "0"), (1 / 3, "0.3333"), (2 / 3, "0.6667"), (0.00004, "0")]
)
def test_format_ratio(spark, x, text):
    assert spark.range(1).select(format_ratio(F.lit(x)).alias("s")).first()["s"] == text


def test_delete_from_a_table_with_a_column_named_location(spark, tmp_path):
    from quarry.operators.tables import create_table, delete_rows

    rows = spark.createDataFrame([(1, "x"), (2, "y")], "n int, Location string")
    create_table(spark, "places_test", rows, str(tmp_path / "places"))
    assert delete_rows(spark, "places_test", F.col("n") == 1).first()[0] == 1
    assert [tuple(r) for r in spark.table("places_test").collect()] == [(2, "y")]
    spark.sql("DROP TABLE places_test")
