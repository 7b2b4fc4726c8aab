"""Player rankings, ratings and result models from the games table.

Iterative jobs (PageRank, strength fit) run each round as DataFrame joins
and aggregates over per-pair edges and write every round's state to the
cluster's shared folder (``spark.checkpoint.dir``), which cuts the lineage;
only scalars (node count, dangling mass) reach the driver. The Elo replay
runs in bounded time slices, one after another. The result model is a
logistic regression on pre-game tags, stored and scored from its stored
copy.

The joins of each round ask for a merge join: a broadcast would pass through the
driver anew in every round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.pgn import classify_result, pgn_date, pgn_time_seconds, tag_int, white_score
from quarry.operators.asof import asof_join
from quarry.operators.iteration import materialize
from quarry.plans.games import games_table
from quarry.session import fresh_dir


def _tag(name: str) -> Column:
    return F.nullif(F.try_element_at(F.col("tags"), F.lit(name)), F.lit(""))


def played_games(games: DataFrame) -> DataFrame:
    """Games with two named, different players, and their counted outcome
    (NULL when the result is not counted)."""
    return games.where(
        F.col("white").isNotNull() & F.col("black").isNotNull() & (F.col("white") != F.col("black"))
    ).withColumn("outcome", classify_result(F.col("result"), "skip"))


# --------------------------------------------------------------------------
# PageRank over the who-beat-whom graph


def beat_edges(played: DataFrame) -> DataFrame:
    """Weighted edges loser -> winner (1 per win, 0.5 each way per draw),
    summed per ordered pair."""
    o = F.col("outcome")
    first = F.struct(
        F.when(o == "White", F.col("black")).otherwise(F.col("white")).alias("src"),
        F.when(o == "White", F.col("white")).otherwise(F.col("black")).alias("dst"),
        F.when(o == "Draw", F.lit(0.5)).otherwise(F.lit(1.0)).alias("w"),
    )
    second = F.when(
        o == "Draw", F.struct(F.col("black").alias("src"), F.col("white").alias("dst"), F.lit(0.5).alias("w"))
    )
    e = played.where(o.isNotNull()).select(F.inline(F.filter(F.array(first, second), lambda x: x.isNotNull())))
    return e.groupBy("src", "dst").agg(F.sum("w").alias("w"))


def pagerank(
    played: DataFrame,
    rounds: int = 30,
    damping: float = 0.85,
) -> DataFrame:
    """PageRank of every player; rank mass of players without out-edges is
    spread evenly. Returns player, rank (ranks sum to 1).

    Each round is one job: the links (each source's share of its out-weight,
    written once) meet the state (player, has_out, rank) on the source,
    contributions are summed per destination (partially before the shuffle),
    and the new state is written while an observation gathers the dangling
    mass the next round needs.
    """
    spark = played.sparkSession
    # The games are parsed once; links and nodes both read the stored pairs.
    played, _ = materialize(played.select("white", "black", "outcome"), "pagerank-games")
    edges = beat_edges(played)
    out = edges.groupBy("src").agg(F.sum("w").alias("out"))
    nodes = played.select(F.explode(F.array("white", "black")).alias("player")).distinct()
    flagged = nodes.join(out.select(F.col("src").alias("player"), F.lit(True).alias("has_out")), "player", "left")
    state, m = materialize(
        flagged.select("player", F.coalesce("has_out", F.lit(False)).alias("has_out")),
        "pagerank-state",
        {"n": F.count(F.lit(1)), "dangling": F.count_if(~F.col("has_out"))},
    )
    n = m["n"]
    if not n:
        return state.select("player", F.lit(0.0).alias("rank"))
    links, _ = materialize(
        edges.join(out, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("frac")), "pagerank-links"
    )
    base = (1.0 - damping) / n
    state = state.withColumn("rank", F.lit(1.0 / n))
    dangling_mass = m["dangling"] / n
    for _ in range(rounds):
        contrib = (
            links.join(state.select(F.col("player").alias("src"), "rank").hint("merge"), "src")
            .groupBy(F.col("dst").alias("player"))
            .agg(F.sum(F.col("rank") * F.col("frac")).alias("c"))
        )
        spread = base + damping * dangling_mass / n
        new = state.select("player", "has_out").join(contrib.hint("merge"), "player", "left").select(
            "player",
            "has_out",
            (F.lit(spread) + F.lit(damping) * F.coalesce(F.col("c"), F.lit(0.0))).alias("rank"),
        )
        state, m = materialize(
            new,
            "pagerank-state",
            {"dangling": F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0))},
        )
        dangling_mass = m["dangling"]
    return state.select("player", "rank")


def player_pagerank_job(spark: SparkSession, folder: str) -> DataFrame:
    return pagerank(played_games(games_table(spark, folder, "White", "Black", "Result")))


# --------------------------------------------------------------------------
# Bradley-Terry strength fit


DAMPING = 0.6  # opponents move in the same round, so a full step would overshoot


def strength_fit(
    played: DataFrame,
    tolerance: float = 0.1,
    prior_games: float = 1.0,
) -> DataFrame:
    """Paired-comparison (Bradley-Terry) strengths of highest likelihood.

    A player i beats j with chance theta_i / (theta_i + theta_j). Each round
    moves every log theta_i towards the value at which i's expected score is the
    score i has (a draw is half a win), by a damped Newton step. Every player
    also gets ``prior_games`` virtual games scored half against an anchor of
    strength 1, which keeps strengths finite for all-win or all-loss records
    and fixes the scale. Returns player, games, score, strength (log10 theta
    x 400, an Elo-like scale where the anchor is 0).

    Rounds go on until no strength moves by more than ``tolerance`` points a
    round, estimated over all rounds still to come. The slowest part of the fit
    is a common shift of all strengths, so each round also multiplies them by
    the factor that makes the virtual games come out even.

    Games are reduced once to per-pair counts and per-player totals; each
    round is then one job that writes the new strengths. The pairs meet the
    opponent's strength first (on j) and then their own (on i), so the join
    on i, the sum per player and the update all share one partitioning.
    """
    spark = played.sparkSession
    counted = played.where(F.col("outcome").isNotNull()).withColumn("s", white_score(F.col("outcome")))
    sides = counted.select(
        F.inline(
            F.array(
                F.struct(F.col("white").alias("i"), F.col("black").alias("j"), F.col("s").alias("s")),
                F.struct(F.col("black").alias("i"), F.col("white").alias("j"), (F.lit(1.0) - F.col("s")).alias("s")),
            )
        )
    )
    # The games are parsed once; pair counts and player totals both read the stored sides.
    sides, _ = materialize(sides, "strength-sides")
    players, m = materialize(
        sides.groupBy("i")
        .agg(F.count(F.lit(1)).alias("games"), F.sum("s").alias("score"))
        .select(F.col("i").alias("player"), "games", "score"),
        "strength-players",
        {"n": F.count(F.lit(1))},
    )
    pair_counts = sides.groupBy("i", "j").agg(F.count(F.lit(1)).alias("n"))
    pairs, _ = materialize(pair_counts, "strength-pairs")
    if not m["n"]:
        return players.select("player", "games", "score", F.lit(0.0).alias("strength"))
    half = prior_games / 2.0
    theta = players.select("player", "score", F.lit(1.0).alias("theta"))
    factor, last = 1.0, None
    while True:
        theta = theta.withColumn("theta", F.col("theta") * F.lit(factor))
        tj = theta.select(F.col("player").alias("j"), F.col("theta").alias("tj"))
        ti = theta.select(F.col("player").alias("i"), F.col("theta").alias("ti"))
        chance = F.col("ti") / (F.col("ti") + F.col("tj"))
        sums = (
            pairs.join(tj.hint("merge"), "j")
            .join(ti.hint("merge"), "i")
            .groupBy(F.col("i").alias("player"))
            .agg(F.sum(F.col("n") * chance).alias("won"), F.sum(F.col("n") * chance * (1 - chance)).alias("slope"))
        )
        anchor = F.col("theta") / (F.col("theta") + F.lit(1.0))
        missing = F.col("score") + F.lit(half) - F.col("won") - F.lit(prior_games) * anchor
        step = missing / (F.col("slope") + F.lit(prior_games) * anchor * (1 - anchor))
        update = F.col("theta") * F.exp(F.lit(DAMPING) * F.greatest(F.lit(-1.5), F.least(F.lit(1.5), step)))
        new = theta.join(sums.hint("merge"), "player").select("player", "score", F.col("theta").alias("before"), update.alias("theta"))
        expected = F.col("theta") / (F.col("theta") + F.lit(1.0))
        theta, m = materialize(
            new,
            "strength-theta",
            {
                "moved": F.max(F.abs(F.log10(F.col("theta") / F.col("before")))),
                "excess": F.sum(expected - F.lit(0.5)),
                "slope": F.sum(expected * (F.lit(1.0) - expected)),
            },
        )
        theta = theta.drop("before")
        moved = 400.0 * m["moved"]
        # Steps shrink by a steady ratio, so those to come sum to a geometric series.
        ratio = min(moved / last, 0.999) if last else 0.999
        if moved == 0 or moved * max(ratio / (1.0 - ratio), 1.0) <= tolerance:
            break
        last = moved
        factor = math.exp(max(-1.0, min(1.0, -m["excess"] / m["slope"])))
    return players.join(theta.select("player", "theta"), "player").select(
        "player", "games", "score", (F.log10("theta") * F.lit(400.0)).alias("strength")
    )


def player_strength_fit_job(spark: SparkSession, folder: str) -> DataFrame:
    return strength_fit(played_games(games_table(spark, folder, "White", "Black", "Result")))


# --------------------------------------------------------------------------
# Elo-style rating replay in time order

REPLAY_START = 1500.0
REPLAY_K = 32.0
REPLAY_ORDER = ["day", "secs", "file_name", "line_no"]
RATING_SCHEMA = "player string, games bigint, rating double"


def replay_games(games: DataFrame) -> DataFrame:
    """Games a replay uses: valid date and time, two different named players
    and a counted result; with White's score and the ordering key."""
    day = pgn_date(_tag("Date"))
    secs = pgn_time_seconds(_tag("Time"))
    s = white_score(classify_result(F.col("result"), "skip"))
    return games.select(
        day.alias("day"), secs.alias("secs"), "file_name", "line_no", "white", "black", s.alias("s")
    ).where(
        F.col("day").isNotNull()
        & F.col("secs").isNotNull()
        & F.col("white").isNotNull()
        & F.col("black").isNotNull()
        & (F.col("white") != F.col("black"))
        & F.col("s").isNotNull()
    )


def _replay_slice(start: float, k: float):
    """Replay one time slice, given as batches of rows in order: first the current
    count and rating of its players (``black`` NULL), then its games.

    Yields, per (player, month of play), the count and rating after the player's
    last game of that month in the slice, and at the end each player's count and
    rating after the slice (``month`` NULL). Only the players' values are held."""

    def results(month: str | None, values: dict[str, tuple[int, float]]) -> Iterator[pa.RecordBatch]:
        rows = iter(values.items())
        while part := list(islice(rows, 10_000)):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([player for player, _ in part], pa.string()),
                    pa.array([month] * len(part), pa.string()),
                    pa.array([games for _, (games, _) in part], pa.int64()),
                    pa.array([rating for _, (_, rating) in part], pa.float64()),
                ],
                ["player", "month", "games", "rating"],
            )

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        latest: dict[str, tuple[int, float]] = {}
        monthly: dict[str, tuple[int, float]] = {}
        now = None
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("white", "black", "s", "month", "games", "rating")]
            for w, b, s, month, games, rating in zip(*columns):
                if b is None:
                    latest[w] = (games, rating)
                    continue
                if month != now:
                    yield from results(now, monthly)
                    now, monthly = month, {}
                nw, rw = latest.get(w, (0, start))
                nb, rb = latest.get(b, (0, start))
                ew = 1.0 / (1.0 + 10.0 ** ((rb - rw) / 400.0))
                delta = k * (s - ew)
                latest[w] = monthly[w] = (nw + 1, rw + delta)
                latest[b] = monthly[b] = (nb + 1, rb - delta)
        yield from results(now, monthly)
        yield from results(None, latest)

    return replay


SLICE_SCHEMA = "player string, month string, games bigint, rating double"


def _latest(rows: DataFrame) -> DataFrame:
    """Latest row per player: a player's game count grows with every game,
    so the row with the most games is the most recent."""
    return rows.groupBy("player").agg(F.max("games").alias("games"), F.max_by("rating", "games").alias("rating"))


def replay_ratings(
    games: DataFrame,
    slice_games: int = 2_000_000,
    start: float = REPLAY_START,
    k: float = REPLAY_K,
    compact_every: int = 8,
) -> tuple[DataFrame, DataFrame]:
    """Replay every game in (date, time, file, line) order.

    Returns (ratings, history): ratings has player, games, rating after each
    player's last game; history has player, month, games, rating at the end
    of every month in which the player played.

    Every update depends on all earlier games of both players, so the replay
    is sequential in time. The games are range-partitioned on the ordering
    key into slices of about ``slice_games`` games; slices run one after the
    other, and each slice is replayed in one task together with the current
    ratings of just the players it contains. Spark sorts the slice and hands
    it over in batches, so Python holds one value per player of the slice,
    however many games there are.

    Current ratings are a base table plus the outputs of the slices since it
    was last merged; every ``compact_every`` slices they are merged into a
    new base, so the table of all players is rewritten once per that many
    slices, not after each. Each slice's output goes to its own folder
    (overwritten if the slice is retried), so a failure costs one slice.
    """
    spark = games.sparkSession
    rated, m = materialize(replay_games(games), "replay-games", {"n": F.count(F.lit(1))})
    slices = max(1, -(-m["n"] // slice_games))
    sliced, _ = materialize(
        rated.repartitionByRange(slices, *REPLAY_ORDER).withColumn("slice", F.spark_partition_id()),
        "replay-slices",
        partition_by=["slice"],
    )
    outputs = fresh_dir(spark, "replay-slice-output")

    def finals_after(first: int) -> DataFrame:
        return (
            spark.read.schema(f"{SLICE_SCHEMA}, slice int").parquet(outputs)
            .where((F.col("slice") >= first) & F.col("month").isNull())
            .select("player", "games", "rating")
        )

    base = spark.createDataFrame([], RATING_SCHEMA)
    merged_until = 0  # slices before this one are in ``base``
    replay = _replay_slice(start, k)
    for s in range(slices):
        known = base if s == merged_until else base.unionByName(finals_after(merged_until))
        part = sliced.where(F.col("slice") == s)
        players = part.select(F.explode(F.array("white", "black")).alias("player")).distinct()
        current = _latest(known.join(players, "player", "left_semi")).withColumnRenamed("player", "white")
        month = F.date_format("day", "yyyy-MM").alias("month")
        rows = current.unionByName(part.select(*REPLAY_ORDER, "white", "black", "s", month), allowMissingColumns=True)
        # Without a day, the current ratings come first.
        in_order = rows.repartition(1).sortWithinPartitions(*REPLAY_ORDER)
        in_order.mapInArrow(replay, SLICE_SCHEMA).write.mode("overwrite").parquet(f"{outputs}/slice={s}")
        if s + 1 - merged_until >= compact_every:
            base, _ = materialize(_latest(base.unionByName(finals_after(merged_until))), "replay-ratings")
            merged_until = s + 1
    ratings = base if merged_until == slices else _latest(base.unionByName(finals_after(merged_until)))
    # A month that spans two slices has a row in each; the later one has
    # more games.
    history = (
        spark.read.schema(f"{SLICE_SCHEMA}, slice int").parquet(outputs)
        .where(F.col("month").isNotNull())
        .groupBy("player", "month")
        .agg(F.max("games").alias("games"), F.max_by("rating", "games").alias("rating"))
    )
    return ratings, history


def rating_replay(
    games: DataFrame, slice_games: int = 2_000_000, start: float = REPLAY_START, k: float = REPLAY_K
) -> DataFrame:
    """Each player's game count and rating after replaying every game in
    time order (see :func:`replay_ratings`). Returns player, games, rating."""
    return replay_ratings(games, slice_games, start, k)[0]


def rating_history(
    games: DataFrame, slice_games: int = 2_000_000, start: float = REPLAY_START, k: float = REPLAY_K
) -> DataFrame:
    """Each player's game count and rating at the end of every calendar
    month in which they played, from the same replay. Returns player, month
    (``YYYY-MM``), games, rating."""
    return replay_ratings(games, slice_games, start, k)[1]


def rating_history_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_history(games_table(spark, folder, "White", "Black", "Result", "Date", "Time"))


def rating_replay_job(spark: SparkSession, folder: str) -> DataFrame:
    return rating_replay(games_table(spark, folder, "White", "Black", "Result", "Date", "Time"))


# --------------------------------------------------------------------------
# Monthly rating list

FIRST_RATING, FIRST_DEVIATION = 1500.0, 350.0
VARIANCE_PER_MONTH = 1200.0  # what a month without games adds to a squared deviation
Q = math.log(10.0) / 400.0


def _month() -> Column:
    day = pgn_date(_tag("Date"))
    return F.year(day) * 12 + F.month(day) - 1


def rated_games(games: DataFrame) -> DataFrame:
    """The games that the monthly list rates: dated, counted, with two different players."""
    return played_games(games).where(F.col("outcome").isNotNull() & _month().isNotNull())


def game_forecasts(games: DataFrame) -> DataFrame:
    """Each rated game with both players' latest ratings from an earlier month and
    the score they forecast for White beside the real one: file_name, line_no,
    white_month, white_rating, black_month, black_rating, expected, score.

    A player without an earlier rating has no month and the first rating."""
    day = pgn_date(_tag("Date"))
    keys = ["file_name", "line_no", "white", "black", F.date_format(day, "yyyy-MM").alias("month")]
    found = rated_games(games).select(*keys, white_score(F.col("outcome")).alias("score"))
    found, _ = materialize(found, "rated-games")
    ratings, _ = materialize(monthly_ratings(games).select("player", "month", "rating"), "monthly-ratings")
    ratings = ratings.withColumn("rated", F.col("month"))
    for side in ("white", "black"):
        asked = found.withColumnRenamed(side, "player")
        found = asof_join(asked, ratings, "player", "month", f"{side}_latest").withColumnRenamed("player", side)
    white, black = (F.coalesce(f"{side}_latest.rating", F.lit(FIRST_RATING)) for side in ("white", "black"))
    return found.select(
        "file_name",
        "line_no",
        F.col("white_latest.rated").alias("white_month"),
        white.alias("white_rating"),
        F.col("black_latest.rated").alias("black_month"),
        black.alias("black_rating"),
        (F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (black - white) / F.lit(400.0)))).alias("expected"),
        "score",
    )


def game_forecasts_job(spark: SparkSession, folder: str) -> DataFrame:
    return game_forecasts(games_table(spark, folder, "White", "Black", "Result", "Date"))


def monthly_ratings(games: DataFrame) -> DataFrame:
    """Each player's games, rating and deviation after every month they played:
    player, month (``YYYY-MM``), games, rating, deviation.

    All games of a month are rated together from the values before it, by the
    Glicko rule, so a month is one parallel pass whatever its number of games.
    Only the months run one after another. Each writes the values of all
    players so far, which also hold that month's part of the list. Games with
    an invalid date, an uncounted result, a missing player or one player on
    both sides are left out.
    """
    counted, month = rated_games(games), _month().alias("month")
    score = white_score(F.col("outcome"))
    white = F.struct(F.col("white").alias("player"), F.col("black").alias("other"), score.alias("score"))
    black = F.struct(F.col("black").alias("player"), F.col("white").alias("other"), (F.lit(1.0) - score).alias("score"))
    pairs = counted.select(month, F.inline(F.array(white, black))).groupBy("month", "player", "other")
    stored, _ = materialize(
        pairs.agg(F.count("*").alias("n"), F.sum("score").alias("score")), "monthly-pairs", partition_by=["month"]
    )
    months = [row["month"] for row in stored.select("month").distinct().orderBy("month").collect()]
    values = games.sparkSession.createDataFrame(
        [], "player string, last int, games bigint, rating double, deviation double"
    )
    lists = [values]
    for now in months:
        played = stored.where(F.col("month") == now).drop("month")
        idle = F.lit(VARIANCE_PER_MONTH) * (F.lit(now) - F.col("last"))
        before = played.select("player").distinct().join(values.hint("merge"), "player", "left").select(
            "player",
            F.coalesce("rating", F.lit(FIRST_RATING)).alias("r"),
            F.coalesce(F.least(F.lit(FIRST_DEVIATION), F.sqrt(F.col("deviation") ** 2 + idle)), F.lit(FIRST_DEVIATION)).alias("d"),
        )
        others = before.select(F.col("player").alias("other"), F.col("r").alias("r2"), F.col("d").alias("d2"))
        g = F.lit(1.0) / F.sqrt(F.lit(1.0) + F.lit(3.0 * (Q / math.pi) ** 2) * F.col("d2") ** 2)
        expected = F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), F.col("g") * (F.col("r2") - F.col("r")) / F.lit(400.0)))
        rated = (
            played.join(others.hint("merge"), "other")
            .join(before.hint("merge"), "player")
            .withColumn("g", g)
            .withColumn("e", expected)
            .groupBy("player", "r", "d")
            .agg(
                F.sum("n").alias("games"),
                F.sum(F.col("n") * F.col("g") ** 2 * F.col("e") * (1 - F.col("e"))).alias("weight"),
                F.sum(F.col("g") * (F.col("score") - F.col("n") * F.col("e"))).alias("gain"),
            )
        )
        variance = F.lit(1.0) / (F.lit(1.0) / F.col("d") ** 2 + F.lit(Q**2) * F.col("weight"))
        after = rated.select(
            "player",
            F.lit(now).alias("last"),
            "games",
            (F.col("r") + F.lit(Q) * variance * F.col("gain")).alias("rating"),
            F.sqrt(variance).alias("deviation"),
        )
        values, _ = materialize(
            values.join(after.select("player").hint("merge"), "player", "left_anti").unionByName(after), f"ratings-{now}"
        )
        lists.append(values.where(F.col("last") == now))
    name = F.format_string("%04d-%02d", F.floor(F.col("last") / 12), F.col("last") % 12 + 1)
    return reduce(DataFrame.unionByName, lists).select("player", name.alias("month"), "games", "rating", "deviation")


def monthly_ratings_job(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_ratings(games_table(spark, folder, "White", "Black", "Result", "Date"))


# --------------------------------------------------------------------------
# White's expected score from pre-game tags

FEATURES = ["elo_gap", "white_comp", "black_comp"]


def result_features(games: DataFrame) -> DataFrame:
    """Counted games with integer ratings and a valid date: pre-game features
    (rating gap / 400, computer flags), White's score as label, and the year."""
    we, be = tag_int(_tag("WhiteElo")), tag_int(_tag("BlackElo"))
    day = pgn_date(_tag("Date"))
    o = classify_result(F.col("result"), "skip")
    return games.select(
        "file_name",
        "line_no",
        F.year(day).alias("year"),
        ((we - be) / F.lit(400.0)).alias("elo_gap"),
        F.coalesce(_tag("WhiteIsComp") == "Yes", F.lit(False)).cast("double").alias("white_comp"),
        F.coalesce(_tag("BlackIsComp") == "Yes", F.lit(False)).cast("double").alias("black_comp"),
        white_score(o).alias("label"),
    ).where(F.col("label").isNotNull() & F.col("elo_gap").isNotNull() & F.col("year").isNotNull())


def fit_result_model(train: DataFrame, model_path: str):
    """Logistic model of White's score, stored at ``model_path`` and returned
    as loaded from there. A draw is a soft label: each game is a positive row
    weighted by the score and a negative row weighted by the rest, so the fit
    minimizes cross-entropy against the expected score."""
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    rows = train.select(*FEATURES, F.explode(F.array(F.lit(1.0), F.lit(0.0))).alias("y"), "label").select(
        *FEATURES, "y", F.when(F.col("y") == 1.0, F.col("label")).otherwise(F.lit(1.0) - F.col("label")).alias("weight")
    )
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="y", weightCol="weight", regParam=1e-4, maxIter=50),
        ]
    )
    pipe.fit(rows).write().save(model_path)
    return PipelineModel.load(model_path)


def score_games(model, games: DataFrame) -> DataFrame:
    """file_name, line_no, p_white for every game with features, from a
    stored model. The logistic function is written as a column expression
    over the model's coefficients, so scoring stays in generated JVM code."""
    assembler, lr = model.stages[0], model.stages[-1]
    z = F.lit(float(lr.intercept))
    for name, w in zip(assembler.getInputCols(), lr.coefficients.toArray()):
        z = z + F.lit(float(w)) * F.col(name)
    return games.select("file_name", "line_no", (F.lit(1.0) / (F.lit(1.0) + F.exp(-z))).alias("p_white"))


def result_model(games: DataFrame, model_path: str, train_year: int = 2015, test_year: int = 2016) -> DataFrame:
    """Train on the games of ``train_year``, keep the model at ``model_path``
    and score the games of ``test_year`` with it."""
    feats = result_features(games)
    model = fit_result_model(feats.where(F.col("year") == train_year), model_path)
    return score_games(model, feats.where(F.col("year") == test_year))


def result_model_job(spark: SparkSession, folder: str) -> DataFrame:
    return result_model(games_table(spark, folder, "WhiteElo", "BlackElo", "WhiteIsComp", "BlackIsComp", "Date", "Result"), fresh_dir(spark, "result_model"))
