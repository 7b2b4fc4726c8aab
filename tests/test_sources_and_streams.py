"""Text readers, stored-table changes, heavy hitters and a restarted stream,
checked on inputs written by the tests themselves."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.operators.tables import create_table, delete_rows, insert_rows
from quarry.plans import words
from quarry.sources.tables import load_table
from quarry.sources.text import read_lines, read_records
from quarry.streaming import jobs
from tests.helpers import data_root


def _scratch(spark) -> str:
    return tempfile.mkdtemp(prefix="t-", dir=spark.conf.get("spark.checkpoint.dir"))


def _records(text: str, start: str = "[Event ") -> list[str]:
    lines = text.split("\n")
    if lines and lines[-1] == "":
        lines = lines[:-1]
    out, cur = [], None
    for line in lines:
        line = line.removesuffix("\r")
        if line.startswith(start):
            if cur is not None:
                out.append("\n".join(cur))
            cur = [line]
        elif cur is not None:
            cur.append(line)
    if cur is not None:
        out.append("\n".join(cur))
    return out


def _made_up_archive(games: int, preamble: str = "", crlf: bool = False) -> str:
    # Invented PGN-like records; some have blank and CR-terminated lines.
    parts = [preamble] if preamble else []
    for g in range(games):
        end = "\r" if crlf and g % 3 == 0 else ""
        parts.append(f'[Event "Game {g}"]{end}\n[White "w{g}"]\n\n1. e4 e5 {"x" * (g % 50)}\n\n')
    return "".join(parts)


def test_read_records_across_small_splits(spark):
    folder = _scratch(spark)
    texts = {
        "a.pgn": _made_up_archive(60, preamble="junk before the first game\n\n"),
        "b.pgn": _made_up_archive(45, crlf=True),
        "c.pgn": _made_up_archive(1),
    }
    for name, text in texts.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    want = Counter(r for t in texts.values() for r in _records(t))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    try:
        df = read_records(spark, folder)
        assert df.rdd.getNumPartitions() > 10
        got = Counter(r["value"] for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == want


def test_read_lines_strips_one_cr(spark):
    folder = _scratch(spark)
    with open(os.path.join(folder, "x.txt"), "w", newline="") as f:
        f.write("a\r\nb\n\n c\r\r\nlast")
    got = Counter(r["value"] for r in read_lines(spark, folder).collect())
    assert got == Counter(["a", "b", "", " c\r", "last"])


def test_insert_and_delete_rows(spark):
    folder = _scratch(spark)
    name = "t_" + os.path.basename(folder).replace("-", "_")
    base = spark.createDataFrame([(1, 10), (2, None), (3, 30), (3, 30)], "a int, b int")
    create_table(spark, name, base, os.path.join(folder, "data"))
    more = spark.createDataFrame([(4, 40), (3, 30)], "a int, b int")
    assert insert_rows(spark, name, more).first()["inserted"] == 2
    assert spark.table(name).count() == 6
    with pytest.raises(TypeError):
        insert_rows(spark, name, spark.createDataFrame([("x", 1)], "a string, b int"))
    # b > 15 is NULL for the row with b NULL: that row stays.
    assert delete_rows(spark, name, F.col("b") > 15).first()["deleted"] == 4
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [(1, 10), (2, None)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, folder):
    path = os.path.join(data_root(), folder)
    lines = load_table(spark, path, "corpus_lines")
    exact = {r["word"]: r["n"] for r in words.word_count(lines).collect()}
    total = sum(exact.values())
    got = {r["word"]: r["n_est"] for r in words.heavy_hitters(lines).collect()}
    for w, n in exact.items():
        if n >= 0.001 * total:
            assert w in got
    for w, est in got.items():
        assert exact[w] >= 0.0005 * total
        assert abs(est - exact[w]) <= 0.0001 * total


def _landed_corpus(spark, root):
    # Invented corpus files, landed as one Parquet file each.
    rows = [(f"doc{i}.txt", n, f"w{i % 3} common  x{n}\tcommon") for i in range(6) for n in range(i + 1)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")

    def land(docs, wave):
        df.where(F.col("file_name").isin([f"doc{i}.txt" for i in docs])).repartition("file_name").write.parquet(
            os.path.join(root, "landing", wave)
        )

    return land, dict(Counter(t for _, _, v in rows for t in v.split()))


def test_word_count_stream_survives_stops_and_failures(spark, monkeypatch):
    root = _scratch(spark)
    landing, out, cp = (os.path.join(root, p) for p in ("landing", "out", "cp"))
    name = "words_" + os.path.basename(root).replace("-", "_")
    os.mkdir(landing)
    assert jobs.word_count_stream(spark, landing, out, name, cp, 1).count() == 0
    land, want = _landed_corpus(spark, root)
    land(range(3), "wave-1")
    jobs.word_count_stream(spark, landing, out, name, cp, 1)
    land(range(3, 6), "wave-2")
    real = jobs.batch_path

    def fails_half_way(table, batch_id):
        # Made up for the test: a part of the batch is written, then the disk goes.
        spark.createDataFrame([("common", 999)], "word string, n bigint").write.parquet(real(table, batch_id))
        raise OSError("disk gone")

    monkeypatch.setattr(jobs, "batch_path", fails_half_way)
    with pytest.raises(Exception, match="disk gone"):
        jobs.word_count_stream(spark, landing, out, name, cp, 1)
    monkeypatch.setattr(jobs, "batch_path", real)
    jobs.word_count_stream(spark, landing, out, name, cp, 1)
    stored = spark.table(name).collect()
    assert len(stored) == len(want) and {r["word"]: r["n"] for r in stored} == want
