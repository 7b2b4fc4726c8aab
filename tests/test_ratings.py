"""Rating and ranking jobs against plain-Python versions of their rules,
on games built here and on the small archive."""

from __future__ import annotations

import math
import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.operators.iteration import materialize
from quarry.plans import ratings
from quarry.plans.games import games_table
from tests.helpers import data_dir

GAME_SCHEMA = "file_name string, line_no bigint, white string, black string, result string, tags map<string,string>"


def _outcome(result):
    if result is None:
        return None
    if result.startswith("0"):
        return "Black"
    if result.startswith("1-"):
        return "White"
    if result.startswith("1/"):
        return "Draw"
    return None


def brute_pagerank(games, rounds=30, d=0.85):
    kept = [(w, b, r) for w, b, r in games if w is not None and b is not None and w != b]
    nodes = sorted({p for w, b, _ in kept for p in (w, b)})
    weight = {}
    for w, b, r in kept:
        o = _outcome(r)
        if o == "White":
            weight[(b, w)] = weight.get((b, w), 0.0) + 1.0
        elif o == "Black":
            weight[(w, b)] = weight.get((w, b), 0.0) + 1.0
        elif o == "Draw":
            weight[(w, b)] = weight.get((w, b), 0.0) + 0.5
            weight[(b, w)] = weight.get((b, w), 0.0) + 0.5
    out = {}
    for (u, _), x in weight.items():
        out[u] = out.get(u, 0.0) + x
    n = len(nodes)
    rank = {p: 1.0 / n for p in nodes}
    for _ in range(rounds):
        dangling = sum(rank[p] for p in nodes if p not in out)
        new = {p: (1 - d) / n + d * dangling / n for p in nodes}
        for (u, v), x in weight.items():
            new[v] += d * rank[u] * x / out[u]
        rank = new
    return rank


def brute_replay(games):
    """games: (file_name, line_no, white, black, result, date, time)."""
    def ok_date(t):
        if t is None or len(t) != 10 or t[4] != "." or t[7] != ".":
            return None
        try:
            import datetime as dt

            return dt.date(int(t[0:4]), int(t[5:7]), int(t[8:10]))
        except ValueError:
            return None

    def ok_time(t):
        if t is None or len(t) != 8 or t[2] != ":" or t[5] != ":" or not (t[:2] + t[3:5] + t[6:]).isdigit():
            return None
        h, m, s = int(t[:2]), int(t[3:5]), int(t[6:])
        return h * 3600 + m * 60 + s if h < 24 and m < 60 and s < 60 else None

    rows = []
    for f, ln, w, b, r, date, time in games:
        day, secs, o = ok_date(date), ok_time(time), _outcome(r)
        if day and secs is not None and o and w is not None and b is not None and w != b:
            rows.append((day, secs, f, ln, w, b, {"White": 1.0, "Draw": 0.5, "Black": 0.0}[o]))
    rating, played, monthly = {}, {}, {}
    for day, _, _, _, w, b, s in sorted(rows):
        rw, rb = rating.get(w, 1500.0), rating.get(b, 1500.0)
        ew = 1.0 / (1.0 + 10.0 ** ((rb - rw) / 400.0))
        rating[w], rating[b] = rw + 32 * (s - ew), rb - 32 * (s - ew)
        played[w], played[b] = played.get(w, 0) + 1, played.get(b, 0) + 1
        month = day.strftime("%Y-%m")
        monthly[(w, month)] = (played[w], rating[w])
        monthly[(b, month)] = (played[b], rating[b])
    return {p: (played[p], rating[p]) for p in rating}, monthly


def _made_up_games():
    # Invented players and games: wins, draws, an unfinished game, a repeated
    # game, a self-game, a NULL player, bad dates and times, equal timestamps.
    raw = [
        ("a", "b", "1-0", "2015.01.01", "10:00:00"),
        ("b", "c", "1/2-1/2", "2015.01.01", "10:00:00"),
        ("c", "a", "0-1", "2015.01.02", "09:00:00"),
        ("c", "a", "0-1", "2015.01.02", "09:00:00"),
        ("d", "a", "*", "2015.01.03", "09:00:00"),
        ("e", "e", "1-0", "2015.01.03", "09:00:00"),
        (None, "a", "1-0", "2015.01.03", "09:00:00"),
        ("b", "d", "1-0", "2015.02.30", "09:00:00"),
        ("b", "d", "0-1", "2015.02.03", "24:00:00"),
        ("d", "c", "1/2-1/2", "2015.01.01", "08:59:59"),
        ("a", "c", "1-0", "2014.12.31", "23:59:59"),
        ("f", "b", "0-1", "2015.01.05", "12:00:00"),
        ("b", "f", "1-0 ", "2015.01.05", "12:00:01"),
    ]
    out = []
    for i, (w, b, r, date, time) in enumerate(raw):
        out.append(("f2.pgn" if i % 2 else "f1.pgn", 100 - i, w, b, r, date, time))
    return out


@pytest.fixture(scope="module")
def made_up(spark):
    rows = [(f, ln, w, b, r, {"Date": d, "Time": t}) for f, ln, w, b, r, d, t in _made_up_games()]
    return spark.createDataFrame(rows, GAME_SCHEMA)


def test_pagerank_made_up(made_up):
    want = brute_pagerank([(w, b, r) for _, _, w, b, r, _, _ in _made_up_games()])
    ranked = ratings.pagerank(ratings.played_games(made_up))
    got = {r["player"]: r["rank"] for r in ranked.collect()}
    assert set(got) == set(want)
    for p in want:
        assert got[p] == pytest.approx(want[p], abs=1e-12)
    assert sum(got.values()) == pytest.approx(1.0)


def test_pagerank_small_archive(spark):
    games = games_table(spark, data_dir("sf0.001"))
    want = brute_pagerank([(r["white"], r["black"], r["result"]) for r in games.select("white", "black", "result").collect()])
    got = {r["player"]: r["rank"] for r in ratings.player_pagerank_job(spark, data_dir("sf0.001")).collect()}
    assert set(got) == set(want)
    assert max(abs(got[p] - want[p]) for p in want) < 1e-12


def _assert_same_ratings(got, want):
    assert set(got) == set(want)
    for key, (n, rating) in want.items():
        assert got[key][0] == n
        assert got[key][1] == pytest.approx(rating, abs=1e-9)


@pytest.mark.parametrize("slice_games,compact_every", [(2, 1), (2, 3), (5, 8), (1000, 8)])
def test_rating_replay_made_up(made_up, slice_games, compact_every):
    want, want_monthly = brute_replay(_made_up_games())
    final, history = ratings.replay_ratings(made_up, slice_games, compact_every=compact_every)
    _assert_same_ratings({r["player"]: (r["games"], r["rating"]) for r in final.collect()}, want)
    _assert_same_ratings({(r["player"], r["month"]): (r["games"], r["rating"]) for r in history.collect()}, want_monthly)


def test_rating_replay_small_archive_in_slices(spark):
    games = games_table(spark, data_dir("sf0.001"))
    rows = games.select(
        "file_name", "line_no", "white", "black", "result", F.col("tags")["Date"], F.col("tags")["Time"]
    ).collect()
    want, want_monthly = brute_replay([tuple(r) for r in rows])
    final, history = ratings.replay_ratings(games, slice_games=40, compact_every=3)
    _assert_same_ratings({r["player"]: (r["games"], r["rating"]) for r in final.collect()}, want)
    _assert_same_ratings({(r["player"], r["month"]): (r["games"], r["rating"]) for r in history.collect()}, want_monthly)


def brute_strength(rows, rounds=3000, prior=1.0):
    pairs, score, games = {}, {}, {}
    for w, b, r in rows:
        s = {"White": 1.0, "Draw": 0.5, "Black": 0.0}.get(_outcome(r))
        if s is None or w is None or b is None or w == b:
            continue
        for i, j, x in ((w, b, s), (b, w, 1.0 - s)):
            pairs[(i, j)] = pairs.get((i, j), 0) + 1
            score[i] = score.get(i, 0.0) + x
            games[i] = games.get(i, 0) + 1
    theta = {p: 1.0 for p in score}
    for _ in range(rounds):
        d = {p: 0.0 for p in theta}
        for (i, j), n in pairs.items():
            d[i] += n / (theta[i] + theta[j])
        theta = {p: (score[p] + prior / 2) / (d[p] + prior / (theta[p] + 1.0)) for p in theta}
    return {p: (games[p], score[p], 400 * math.log10(theta[p])) for p in theta}


def test_strength_fit_orders_records(made_up, spark):
    rows = [("x", "y", "1-0"), ("x", "z", "1-0"), ("y", "z", "1-0"), ("y", "x", "0-1"), ("z", "w", "1/2-1/2"), ("w", "z", "1/2-1/2")]
    df = spark.createDataFrame([("f", i, w, b, r, {}) for i, (w, b, r) in enumerate(rows)], GAME_SCHEMA)
    fit = ratings.strength_fit(ratings.played_games(df), tolerance=0.01)
    got = {r["player"]: r for r in fit.collect()}
    want = brute_strength(rows)
    assert set(got) == set(want)
    for p, (n, score, strength) in want.items():
        assert (got[p]["games"], got[p]["score"]) == (n, score)
        assert got[p]["strength"] == pytest.approx(strength, abs=0.05)
    assert got["x"]["games"] == 3 and got["x"]["score"] == 3.0
    assert got["z"]["games"] == 4 and got["z"]["score"] == 1.0
    assert got["x"]["strength"] > got["y"]["strength"] > got["z"]["strength"]
    assert all(math.isfinite(r["strength"]) for r in got.values())


def test_strength_fit_converges_on_a_real_archive(spark):
    games = ratings.games_table(spark, data_dir("sf0.01"), "White", "Black", "Result")
    want = brute_strength([tuple(r) for r in games.select("white", "black", "result").collect()])
    got = {r["player"]: r["strength"] for r in ratings.strength_fit(ratings.played_games(games)).collect()}
    assert set(got) == set(want)
    assert max(abs(got[p] - want[p][2]) for p in want) < 1.0


def test_result_model_beats_the_constant(spark):
    folder = data_dir("sf0.01")
    games = games_table(spark, folder)
    feats = ratings.result_features(games)
    model_dir = os.path.join(spark.conf.get("spark.checkpoint.dir"), "result-model-test")
    pred = ratings.result_model(games, model_dir)
    test = feats.where(F.col("year") == 2016)
    mean = feats.where(F.col("year") == 2015).agg(F.avg("label")).first()[0]
    j = pred.join(test, ["file_name", "line_no"])
    r = j.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("p_white") - F.col("label")) ** 2).alias("mse"),
        F.avg((F.lit(mean) - F.col("label")) ** 2).alias("base"),
        F.min("p_white").alias("lo"),
        F.max("p_white").alias("hi"),
    ).first()
    assert r["n"] == test.count() == pred.count()
    assert 0.0 <= r["lo"] and r["hi"] <= 1.0
    assert r["mse"] <= 0.97 * r["base"]
    from pyspark.ml import PipelineModel

    reloaded = PipelineModel.load(model_dir)
    again = ratings.score_games(reloaded, test)
    assert again.join(pred, ["file_name", "line_no"]).where(F.abs(again["p_white"] - pred["p_white"]) > 1e-12).count() == 0


def test_monthly_ratings_follow_the_rule_month_by_month(spark):
    # Invented games over months with a gap; the last three do not count.
    draw = random.Random(8)
    rows = []
    for month in ("2015.01", "2015.02", "2015.07", "2016.01"):
        for _ in range(12):
            w, b = draw.sample("abcdef", 2)
            rows.append((w, b, draw.choice(["1-0", "0-1", "1/2-1/2"]), f"{month}.{draw.randint(10, 28)}"))
    odd = [("a", "a", "1-0", "2015.01.01"), (None, "b", "1-0", "2015.01.01"), ("a", "b", "*", "2015.01.01")]
    schema = "white string, black string, result string, day string"
    table = spark.createDataFrame(rows + odd, schema).withColumn("tags", F.create_map(F.lit("Date"), "day"))

    q, values, want = math.log(10) / 400, {}, {}
    for month in sorted({r[3][:7] for r in rows}):
        now = int(month[:4]) * 12 + int(month[5:])
        sides = [(w, b, {"1": 1.0, "0": 0.0}[r[0]] if r[1] == "-" else 0.5) for w, b, r, d in rows if d[:7] == month]
        sides += [(b, w, 1 - s) for w, b, s in sides]
        before = {}
        for p in {s[0] for s in sides}:
            r, d, last = values.get(p, (1500.0, 350.0, now))
            before[p] = r, min(350.0, math.sqrt(d * d + 1200 * (now - last)))
        for p, (r, d) in before.items():
            weight = gain = n = 0.0
            for _, other, s in (x for x in sides if x[0] == p):
                r2, d2 = before[other]
                g = 1 / math.sqrt(1 + 3 * (q * d2 / math.pi) ** 2)
                e = 1 / (1 + 10 ** (g * (r2 - r) / 400))
                weight, gain, n = weight + g * g * e * (1 - e), gain + g * (s - e), n + 1
            new = 1 / (1 / d**2 + q * q * weight)
            values[p] = r + q * new * gain, math.sqrt(new), now
            want[p, month.replace(".", "-")] = n, *values[p][:2]
    got = {(r["player"], r["month"]): (r["games"], r["rating"], r["deviation"]) for r in ratings.monthly_ratings(table).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == pytest.approx(row, abs=1e-6)
    assert ratings.monthly_ratings(table.limit(0)).count() == 0


def test_a_replay_hands_out_a_month_before_it_reads_the_next_games():
    names = ["white", "black", "s", "month", "games", "rating"]
    rows = [("a", None, None, None, 3, 1600.0), ("a", "b", 1.0, "2020-01", None, None), ("b", "c", 0.5, "2020-02", None, None), ("c", "a", 0.0, "2020-03", None, None)]
    read = []

    def batches():
        for row in rows:
            read.append(row)
            yield pa.RecordBatch.from_pylist([dict(zip(names, row))], pa.schema(list(zip(names, [pa.string(), pa.string(), pa.float64(), pa.string(), pa.int64(), pa.float64()]))))

    found = ratings._replay_slice(1500.0, 32.0)(batches())
    first = next(found).to_pylist()
    assert len(read) == 3
    assert [(r["player"], r["month"], r["games"]) for r in first] == [("a", "2020-01", 4), ("b", "2020-01", 1)]
    rest = [(r["player"], r["month"], r["games"]) for batch in found for r in batch.to_pylist()]
    assert rest[-3:] == [("a", None, 5), ("b", None, 2), ("c", None, 2)]


def test_rounds_of_ratings_broadcast_nothing(spark, monkeypatch):
    written = []

    def keep(df, label, *rest, **named):
        if label.startswith(("ratings-", "strength-theta", "asof-")):
            written.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df, label, *rest, **named)

    monkeypatch.setattr(ratings, "materialize", keep)
    games = spark.createDataFrame(
        [("f", i, white, black, "1-0", {"Date": day}) for i, (white, black, day) in enumerate([("a", "b", "2020.01.02"), ("b", "a", "2020.02.02")])],
        "file_name string, line_no bigint, white string, black string, result string, tags map<string,string>",
    )
    ratings.monthly_ratings(games)
    ratings.strength_fit(ratings.played_games(games))
    assert len(written) > 2
    assert all(len(re.findall(r"\bJoin ", plan)) == plan.count("rightHint=(strategy=merge)") > 0 for plan in written)
    forecasts = ratings.game_forecasts(games)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in forecasts and "BroadcastHashJoin" not in forecasts
