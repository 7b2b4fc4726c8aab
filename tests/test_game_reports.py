"""Estimates against exact answers, and report files against their tables."""

from __future__ import annotations

import glob
import os
import re
from collections import defaultdict

import numpy as np
import pytest

from quarry.plans import games
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def archive(spark):
    return [r.asDict() for r in games.games_table(spark, data_dir("sf0.01")).collect()]


def test_estimated_players_per_month_are_near_the_count(spark, archive):
    dated = games.games_table(spark, data_dir("sf0.01"))
    months = {(r["file_name"], r["line_no"]): r["m"] for r in dated.select("file_name", "line_no", games.game_month(dated).alias("m")).collect()}
    players = defaultdict(set)
    for g in archive:
        if month := months[g["file_name"], g["line_no"]]:
            players[month] |= {g["white"], g["black"]} - {None}
    got = {r["month"]: r["players_est"] for r in games.approx_distinct_players_job(spark, data_dir("sf0.01")).collect()}
    assert got.keys() == players.keys()
    assert all(abs(got[m] - len(p)) <= max(2, 0.05 * len(p)) for m, p in players.items())


def test_estimated_ply_quantiles_are_near_in_rank(spark, archive):
    plies = np.sort([g["ply_count"] for g in archive if g["ply_count"] is not None])
    got = {r["q"]: r["plies"] for r in games.approx_ply_quantiles_job(spark, data_dir("sf0.01")).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, value in got.items():
        low, high = np.searchsorted(plies, value, "left"), np.searchsorted(plies, value, "right")
        assert low - 2 <= q * len(plies) <= high + 2


def written(spark, job, label):
    """The lines of the report that a job writes."""
    pattern = os.path.join(spark.conf.get("spark.checkpoint.dir"), "**", f"{label}*", "part-*")
    before = set(glob.glob(pattern, recursive=True))
    result = job(spark, data_dir())
    files = set(glob.glob(pattern, recursive=True)) - before
    return [r.asDict() for r in result.collect()], sorted(line for f in files for line in open(f).read().splitlines())


def short(x: float) -> str:
    return f"{x:.4f}".rstrip("0").rstrip(".")


def test_reports_hold_their_tables(spark):
    rows, lines = written(spark, games.outcome_shares_job, "outcome_shares_report")
    assert len(rows) == 3 and lines == sorted(f"{r['outcome']}\t{r['n']} {short(r['share'])}" for r in rows)
    rows, lines = written(spark, games.player_results_job, "player_results_report")
    assert rows and lines == sorted(f"{r['player']} {r['color']} {r['outcome']}\t{r['n']}" for r in rows)
    rows, lines = written(spark, games.player_rates_job, "player_rates_report")
    rates = ("win_rate", "lose_rate", "draw_rate")
    assert rows and lines == sorted(f"{r['player']} {r['color']} {' '.join(short(r[c]) for c in rates)}\t" for r in rows)


def test_percent_texts_follow_the_distribution(spark):
    shares = {r["ply_count"]: r["percent"] for r in games.ply_distribution_job(spark, data_dir()).collect()}
    texts = {r["ply_count"]: r["percent_text"] for r in games.format_ratio_job(spark, data_dir()).collect()}
    assert texts == {plies: short(share) + "%" for plies, share in shares.items()}


@pytest.mark.parametrize(
    "report",
    [
        lambda lines: games.pgn_rejects(games.parse_games(lines, keep_tag_stats=True)),
        games.master_games,
        lambda lines: games.player_directory(games.clean_games(lines)),
    ],
)
def test_tags_of_a_game_are_sorted_once(spark, report):
    lines = spark.createDataFrame([("f", None, 1, "[")], "file_name string, file_mtime timestamp, line_no bigint, value string")
    plan = report(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sort_array(") + plan.count("array_sort(") <= 1


def test_each_tag_of_a_game_is_looked_up_once(spark):
    lines = spark.createDataFrame([("f", None, 1, "[")], "file_name string, file_mtime timestamp, line_no bigint, value string")
    plan = games.player_directory(games.clean_games(lines))._jdf.queryExecution().optimizedPlan().toString()
    names = ["GameId", "White", "Black", "Result", "PlyCount", "WhiteElo", "BlackElo", "Date", "Time", "WhiteIsComp", "BlackIsComp"]
    lookups = re.findall(r"element_at\(tags#\d+, (\w+)", plan)
    assert sorted(lookups) == sorted(names)
