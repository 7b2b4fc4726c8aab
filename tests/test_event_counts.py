"""Hourly event counts do not depend on how events are cut into batches."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pytest
from quarry.streaming.events import EVENTS_SCHEMA, event_counts_stream

LATENESS = dt.timedelta(minutes=10)


def made_up_events(count: int) -> list[tuple]:
    """Invented events in order of id: most in time, some late, some without a time, some repeated."""
    draw, at, rows = random.Random(3), dt.datetime(2024, 3, 31, 0, 30), []
    for i in range(count):
        at += dt.timedelta(minutes=draw.randrange(4))
        back = draw.choice([0, 0, 0, 5, 10, 11, 90])
        when = None if i % 17 == 5 else at - dt.timedelta(minutes=back)
        row = (i, when, i % 5, draw.choice(["click", "view", None]), 1.0, None)
        rows += [row] * draw.choice([1, 1, 1, 3])
    return rows


def plain_counts(rows: list[tuple]) -> tuple[dict, Counter]:
    counts, reasons = {}, Counter()
    for event_id, ts, _, kind, *_ in rows:
        if ts is None:
            reasons["no_time"] += 1
            continue
        seen = [r[1] for r in rows if r[0] < event_id and r[1] is not None]
        late = bool(seen) and ts < max(seen) - LATENESS
        reasons["too_late"] += late
        own = counts.setdefault((ts.replace(minute=0), kind), [0, 0])
        own[late] += 1
    return {key: tuple(own) for key, own in counts.items()}, reasons


@pytest.mark.parametrize("waves,files_per_batch", [([6], None), ([6], 1), ([1, 3, 2], 2)])
def test_counts_are_the_same_for_all_batches_and_restarts(spark, waves, files_per_batch):
    rows = made_up_events(120)
    folder = tempfile.mkdtemp(prefix="t-", dir=spark.conf.get("spark.checkpoint.dir"))
    landing, changes, rejects, checkpoint = (os.path.join(folder, x) for x in ("landing", "changes", "rejects", "cp"))
    name = "t_" + os.path.basename(folder).replace("-", "_")
    landed = 0
    for files in waves:
        for _ in range(files):
            part = [r for r in rows if r[0] // 20 == landed]
            spark.createDataFrame(part, EVENTS_SCHEMA).coalesce(1).write.parquet(f"{landing}/{landed}")
            landed += 1
        got = event_counts_stream(spark, landing, changes, rejects, name, checkpoint, files_per_batch)
    want, reasons = plain_counts(rows)
    found = got.collect()
    assert got.columns == ["hour", "event_type", "events", "too_late"] and len(found) == len(want)
    assert {(r["hour"], r["event_type"]): (r["events"], r["too_late"]) for r in found} == want
    assert Counter(r["reason"] for r in spark.read.parquet(rejects).collect()) == reasons
    # Another run without new files changes nothing.
    again = event_counts_stream(spark, landing, changes, rejects, name, checkpoint, files_per_batch)
    assert sorted(map(str, again.collect())) == sorted(map(str, found))
