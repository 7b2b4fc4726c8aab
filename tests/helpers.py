"""Comparison helpers: a Spark result against DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

TABLES = (
    "region nation customer supplier part orders lineitem events documents "
    "pgn_lines corpus_lines csv_lines csv_columns heap_a heap_b"
).split()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def data_dir(scale: str = "sf0.001") -> str:
    return os.path.join(data_root(), scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        # DuckDB returns maps as a dict; Spark rows as a list of (k, v) pairs.
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v):
            return tuple(sorted((k, _norm(x, places)) for k, x in v))
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df, places: int = 9) -> list[tuple]:
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[i] if not isinstance(r[i], dict) else r[i], places) for i in range(len(r))))
    return out


def duck_rows(con, sql: str, places: int = 9) -> list[tuple]:
    return [tuple(_norm(v, places) for v in row) for row in con.execute(sql).fetchall()]


def assert_same_bag(df, con, sql: str, places: int = 9, ordered: bool = False):
    got = spark_rows(df, places)
    want = duck_rows(con, sql, places)
    if ordered:
        assert got == want
        return
    cg, cw = Counter(got), Counter(want)
    if cg != cw:
        missing = list((cw - cg).elements())[:5]
        extra = list((cg - cw).elements())[:5]
        raise AssertionError(f"rows differ: {len(got)} vs {len(want)}; missing {missing}; extra {extra}")
