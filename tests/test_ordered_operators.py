"""As-of joins, running totals, stable sorts, co-located storage and the jobs built on them."""

from __future__ import annotations

import os
import random
import uuid
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quarry.operators.asof import asof_join
from quarry.operators.colocated import join_stored, store_for_join
from quarry.plans import games, ratings
from quarry.sources.tables import load_table
from tests.helpers import data_dir, data_root, duck


@pytest.mark.parametrize("allow_equal", [False, True])
def test_asof_join_finds_the_latest_earlier_row(spark, allow_equal):
    draw = random.Random(3)
    keys = ["busy"] * 30 + [None, "a", "b", "c"]
    left = [(draw.choice(keys), draw.choice([None, *range(50)]), n) for n in range(900)]
    right = [(draw.choice(keys), draw.choice([None, *range(50)]), draw.choice([None, *range(9)]), "x") for _ in range(120)]
    want = Counter()
    for key, time, n in left:
        known = [(t, v is not None, v or 0, v) for k, t, v, _ in right if None not in (key, time, k, t) and k == key and (t < time or allow_equal and t == time)]
        want[(key, time, n, (max(known)[3], "x") if known else None)] += 1
    a = spark.createDataFrame(left, "key string, time int, n int").repartition(8)
    b = spark.createDataFrame(right, "key string, time int, v int, w string")
    got = asof_join(a, b, "key", "time", "latest", allow_equal).collect()
    assert Counter((r["key"], r["time"], r["n"], None if r["latest"] is None else tuple(r["latest"])) for r in got) == want


def test_stored_tables_join_without_a_shuffle(spark):
    draw = random.Random(1)
    left = [(42 if i % 3 == 0 else draw.randint(0, 60) if i % 11 else None, i) for i in range(3000)]
    right = [(draw.choice([42, None, *range(80)]), i) for i in range(150)]
    a, b = (f"{side}_{uuid.uuid4().hex[:8]}" for side in ("left", "right"))
    store_for_join(spark.createDataFrame(left, "k int, i int"), spark.createDataFrame(right, "q int, j int"), "k", "q", a, b, 8)
    met = join_stored(spark, a, b, "k", "q")
    assert "Exchange" not in met._jdf.queryExecution().executedPlan().toString()
    assert Counter(map(tuple, met.collect())) == Counter((k, i, q, j) for k, i in left for q, j in right if k is not None and k == q)
    hot = met.where("k = 42").groupBy(F.spark_partition_id()).count().collect()
    assert len(hot) > 3 and max(r["count"] for r in hot) < 0.4 * sum(r["count"] for r in hot)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_players_by_span_stay_within_the_stated_error(spark, folder):
    path = os.path.join(data_root(), folder)
    months = defaultdict(set)
    sql = f"WITH {games.GAMES_SQL} SELECT tags['Date'], white, black FROM games"
    for date, white, black in duck(path).execute(sql).fetchall():
        month = spark_month(date)
        if month:
            months[month] |= {white, black} - {None}
    got = {(r["from_month"], r["to_month"]): r["players_est"] for r in games.players_by_span_job(spark, path).collect()}
    assert len(got) == len(months) * (len(months) + 1) // 2
    for (first, last), estimate in got.items():
        exact = len(set().union(*[p for m, p in months.items() if first <= m <= last]))
        assert abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def spark_month(date):
    import datetime
    import re

    date = date[0] if isinstance(date, list) else date
    if not date or not re.fullmatch(r"\d{4}\.\d\d\.\d\d", date):
        return None
    try:
        return datetime.date(*map(int, date.split("."))).strftime("%Y-%m")
    except ValueError:
        return None


def test_forecasts_show_the_latest_earlier_ratings(spark):
    table = games.parse_games(load_table(spark, data_dir(), "pgn_lines"))
    lists = defaultdict(dict)
    for r in ratings.monthly_ratings(table).collect():
        lists[r["player"]][r["month"]] = r["rating"]
    rated = {(r["file_name"], r["line_no"]): r for r in ratings.rated_games(table).collect()}
    got = ratings.game_forecasts(table).collect()
    assert len(got) == len(rated)
    for r in got:
        game = rated[r["file_name"], r["line_no"]]
        month = game["tags"]["Date"][:7].replace(".", "-")
        values = []
        for side in ("white", "black"):
            earlier = max((m for m in lists[game[side]] if m < month), default=None)
            values.append(lists[game[side]][earlier] if earlier else 1500.0)
            assert r[f"{side}_month"] == earlier and abs(r[f"{side}_rating"] - values[-1]) < 1e-6
        assert abs(r["expected"] - 1 / (1 + 10 ** ((values[1] - values[0]) / 400))) < 1e-9
        assert r["score"] == {"White": 1.0, "Draw": 0.5, "Black": 0.0}[game["outcome"]]
