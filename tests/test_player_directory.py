"""The player directory against a plain-Python version of its rule."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from quarry.plans import games
from tests.helpers import data_root


def expected(rows):
    players = defaultdict(list)
    for g in rows:
        for side in ("white", "black"):
            players[g[side].upper()].append((g[side], g[f"{side}_computer"], g["played"], g[f"{side}_elo"]))
    for own in players.values():
        spelled = Counter(name for name, *_ in own)
        rated = [(played, elo) for *_, played, elo in own if played is not None and elo is not None]
        name = min(spelled, key=lambda s: (-spelled[s], s.encode()))
        yield name, len(spelled), len(own), any(computer for _, computer, *_ in own), max(rated)[1] if rated else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_directory_of_the_archive(spark, folder):
    path = os.path.join(data_root(), folder)
    rows = [r.asDict() for r in games.clean_games(spark.read.parquet(f"{path}/pgn_lines.parquet")).collect()]
    found = [tuple(r) for r in games.player_directory_job(spark, path).collect()]
    assert found and sum(r[2] for r in found) == 2 * len(rows)
    assert Counter(found) == Counter(expected(rows))


def test_spellings_ties_and_missing_ratings(spark):
    """Made-up games: equal counts, one instant with two ratings, undated games."""
    noon = dt.datetime(2016, 5, 1, 12)
    rows = [
        ("Weiß", "Ann", False, False, noon, 1500, 1400),
        ("WEISS", "ann", False, True, noon, 1600, None),
        ("Ann", "ANN", False, False, None, 1900, 1900),
        ("Élan", "Elan", False, False, noon, None, 1200),
    ]
    schema = "white string, black string, white_computer boolean, black_computer boolean, played timestamp_ntz, white_elo int, black_elo int"
    found = {tuple(r) for r in games.player_directory(spark.createDataFrame(rows, schema)).collect()}
    assert found == {
        ("WEISS", 2, 2, False, 1600),
        ("Ann", 3, 4, True, 1400),
        ("Élan", 1, 1, False, None),
        ("Elan", 1, 1, False, 1200),
    }
