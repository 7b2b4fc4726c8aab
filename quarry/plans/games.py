"""Chess archive jobs: PGN lines -> one row per game -> reports.

Input is the ``pgn_lines`` table (file_name, file_mtime, line_no, value): one
row per text line of the archive files. A game starts at a line beginning
``[Event `` and runs to the line before the next start in the same file.

Lines are cut into games without gathering a file into one task (one bulk
file may hold a large share of all lines, see ``quarry.operators.sequence``),
and only lines beginning with ``[`` (tags and game starts) are shuffled to
build games; move text never leaves the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.pgn import (
    GAME_START,
    VALID_RESULTS,
    classify_result,
    is_tag_line,
    pgn_date,
    pgn_time_seconds,
    tag_int,
    tag_name,
    tag_value,
)
from quarry.functions.ratios import format_percent, format_ratio, percent, share
from quarry.functions.text import strip_cr
from quarry.operators.ordering import top_k
from quarry.operators.sequence import assign_record_start
from quarry.operators.shares import share_within_group
from quarry.session import fresh_dir
from quarry.sources.export import save_table
from quarry.sources.tables import load_table

GAME_KEY = ["file_name", "line_no"]


def _tag(tags: Column, name: str) -> Column:
    return F.nullif(F.try_element_at(tags, F.lit(name)), F.lit(""))


def _computed_once(**columns: Column) -> Column:
    """New columns, each computed once for a row.

    Spark copies a column's expression into every later filter and column that uses
    it, but not what comes out of a generator."""
    return F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()])))


def _looked_up(*names: str) -> Column:
    """A column ``_NAME`` for each tag; a search through a game's tags costs more than most of what is done with one."""
    return _computed_once(**{f"_{name}": F.try_element_at("tags", F.lit(name)) for name in names})


def _filled(name: str) -> Column:
    """The value of a looked-up tag; NULL if it is empty."""
    return F.nullif(F.col(f"_{name}"), F.lit(""))


def tagged_lines(lines: DataFrame, names: Sequence[str] = ()) -> DataFrame:
    """Tag and start lines with the start line of their game (``game_line``).

    With ``names``, only those tags' lines and the game starts leave the scan.
    Lines before a file's first game are dropped. The prefix filter is pushed
    into the Parquet scan.
    """
    v = F.col("value")
    wanted = v.startswith(GAME_START) if names else v.startswith("[")
    for name in names:
        wanted = wanted | v.startswith(f'[{name} "')
    bracket = lines.where(wanted).select(
        "file_name", "line_no", strip_cr(F.col("value")).alias("value")
    )
    seg = assign_record_start(bracket, F.col("value").startswith(GAME_START), name="game_line")
    return seg.where(F.col("game_line").isNotNull())


def game_entries(lines: DataFrame, names: Sequence[str] = ()) -> DataFrame:
    """One row per game: file_name, line_no (start line) and ``entries``, the
    game's tag lines as (name, pos, value) sorted by name then line."""
    t = tagged_lines(lines, names)
    v = F.col("value")
    entry = F.when(is_tag_line(v), F.struct(tag_name(v).alias("name"), F.col("line_no").alias("pos"), tag_value(v).alias("value")))
    # The line number leads, as sorts tell numbers apart faster than file names.
    games = t.groupBy(F.col("game_line").alias("line_no"), "file_name").agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    return games.select("file_name", "line_no", "entries")


def _first_per_name(entries: Column) -> Column:
    """Keep the first entry of every tag name (entries are sorted by name, line)."""
    return F.filter(
        entries,
        lambda x, i: F.when(i == 0, F.lit(True)).otherwise(entries[i - 1]["name"] != x["name"]),
    )


def parse_games(lines: DataFrame, keep_tag_stats: bool = False, names: Sequence[str] = ()) -> DataFrame:
    """pgn_lines -> games: file_name, line_no, game_no, white, black, result,
    ply_count, tags. A repeated tag keeps its first value; empty values are
    empty text in ``tags`` and NULL in the columns. With ``keep_tag_stats`` also ``tag_lines`` and ``distinct_tags``.

    A report that needs few tags passes their ``names``: other tags are then
    never shuffled, and their columns are NULL."""
    g = game_entries(lines, names).withColumn("_first", _first_per_name(F.col("entries")))
    tags = F.map_from_arrays(
        F.transform(F.col("_first"), lambda x: x["name"]), F.transform(F.col("_first"), lambda x: F.coalesce(x["value"], F.lit("")))
    )
    once = _computed_once(tags=tags, tag_lines=F.size("entries"), distinct_tags=F.size("_first"))
    g = g.select("file_name", "line_no", once).select("*", _looked_up("GameId", "White", "Black", "Result", "PlyCount"))
    out = [
        "file_name",
        "line_no",
        tag_int(_filled("GameId"), 64).alias("game_no"),
        _filled("White").alias("white"),
        _filled("Black").alias("black"),
        _filled("Result").alias("result"),
        tag_int(_filled("PlyCount"), 32).alias("ply_count"),
        "tags",
    ]
    if keep_tag_stats:
        out += ["tag_lines", "distinct_tags"]
    return g.select(*out)


def games_table(spark: SparkSession, folder: str, *names: str) -> DataFrame:
    """The stored archive's games, with the named tags only (all, if none is named)."""
    return parse_games(load_table(spark, folder, "pgn_lines"), names=names)


def outcome(games: DataFrame, unfinished: str = "skip") -> Column:
    return classify_result(F.col("result"), unfinished)


# --------------------------------------------------------------------------
# The three original reports and the per-game classification


def outcome_shares(games: DataFrame) -> DataFrame:
    """Black, White and Draw: games and share of the counted games (float32
    digits). Unfinished and unknown results are skipped; no rows if none count."""
    o = outcome(games, "skip")
    totals = games.agg(
        F.count_if(o == "Black").alias("b"), F.count_if(o == "White").alias("w"), F.count_if(o == "Draw").alias("d")
    )
    rows = totals.select(
        F.expr("stack(3, 'Black', b, 'White', w, 'Draw', d) AS (outcome, n)"), (F.col("b") + F.col("w") + F.col("d")).alias("_t")
    )
    return rows.where(F.col("_t") > 0).select("outcome", "n", share(F.col("n"), F.col("_t")).alias("share"))


def player_sides(games: DataFrame) -> DataFrame:
    """Two rows per game with white, black and result: (player, color, outcome)
    with outcome win, lose or draw; unfinished results are draws."""
    o = outcome(games, "draw")
    kept = games.where(F.col("white").isNotNull() & F.col("black").isNotNull() & F.col("result").isNotNull())
    w = F.when(o == "White", "win").when(o == "Black", "lose").otherwise("draw")
    b = F.when(o == "White", "lose").when(o == "Black", "win").otherwise("draw")
    return kept.select(
        F.inline(
            F.array(
                F.struct(F.col("white").alias("player"), F.lit("White").alias("color"), w.alias("outcome")),
                F.struct(F.col("black").alias("player"), F.lit("Black").alias("color"), b.alias("outcome")),
            )
        )
    )


def player_results(games: DataFrame) -> DataFrame:
    """(player, color, outcome, n); partial aggregation absorbs very active players."""
    return player_sides(games).groupBy("player", "color", "outcome").agg(F.count(F.lit(1)).alias("n"))


def player_rates(results: DataFrame) -> DataFrame:
    """Per (player, color): games and win, lose, draw rates (float32 digits)."""
    n = F.col("n")
    per = results.groupBy("player", "color").agg(
        F.sum(F.when(F.col("outcome") == "win", n).otherwise(0)).alias("_w"),
        F.sum(F.when(F.col("outcome") == "lose", n).otherwise(0)).alias("_l"),
        F.sum(F.when(F.col("outcome") == "draw", n).otherwise(0)).alias("_d"),
    )
    games = F.col("_w") + F.col("_l") + F.col("_d")
    return per.select(
        "player",
        "color",
        games.cast("bigint").alias("games"),
        share(F.col("_w"), games).alias("win_rate"),
        share(F.col("_l"), games).alias("lose_rate"),
        share(F.col("_d"), games).alias("draw_rate"),
    )


def ply_distribution(games: DataFrame) -> DataFrame:
    """Per ply count: games and percent of games with a valid ply count,
    most frequent first, ties by ply count."""
    counts = games.where(F.col("ply_count").isNotNull()).groupBy("ply_count").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return (
        counts.select("ply_count", "n", percent(F.col("n"), total).alias("percent"))
        .orderBy(F.col("n").desc(), F.col("ply_count").asc())
    )


def classified_games(games: DataFrame) -> DataFrame:
    return games.select(
        "file_name",
        "line_no",
        "result",
        outcome(games, "skip").alias("outcome"),
        outcome(games, "draw").alias("outcome_or_draw"),
    )


def tag_rows(lines: DataFrame) -> DataFrame:
    """Every tag line of the archive: file_name, line_no, tag, tag_value."""
    v = strip_cr(F.col("value"))
    return (
        lines.where(F.col("value").startswith("["))
        .select("file_name", "line_no", v.alias("v"))
        .where(is_tag_line(F.col("v")))
        .select("file_name", "line_no", tag_name(F.col("v")).alias("tag"), tag_value(F.col("v")).alias("tag_value"))
    )


def ply_percent_text(distribution: DataFrame) -> DataFrame:
    return distribution.select("ply_count", format_percent(F.col("percent")).alias("percent_text"))


# --------------------------------------------------------------------------
# Validation and profiles


def reject_reason() -> Column:
    """The first check a game parsed with ``keep_tag_stats`` fails, or NULL."""
    return (
        F.when(F.col("white").isNull(), "no_white")
        .when(F.col("black").isNull(), "no_black")
        .when(F.col("result").isNull(), "no_result")
        .when(~F.col("result").isin(*VALID_RESULTS), "bad_result")
        .when(~F.map_contains_key("tags", F.lit("PlyCount")), "no_plycount")
        .when(F.col("ply_count").isNull(), "bad_plycount")
        .when(F.col("tag_lines") > F.col("distinct_tags"), "repeated_tag")
    )


def pgn_rejects(games_with_stats: DataFrame) -> DataFrame:
    """Games unfit for the reports, with the first check each fails."""
    found = games_with_stats.select("file_name", "line_no", "game_no", reject_reason().alias("reason"))
    return found.where(F.col("reason").isNotNull())


def clean_games(lines: DataFrame) -> DataFrame:
    """The columns of :func:`master_games`, and whether each side is marked as a
    computer account (white_computer, black_computer)."""
    parsed = parse_games(lines, keep_tag_stats=True)
    sides = ("White", "Black")
    found = parsed.where(reject_reason().isNull()).select(
        "*", _looked_up("Date", "Time", *[f"{side}{tag}" for side in sides for tag in ("Elo", "IsComp")])
    )
    day, time = pgn_date(_filled("Date")), _filled("Time")
    played = F.when(
        pgn_time_seconds(time).isNotNull(), F.to_timestamp_ntz(F.concat_ws(" ", day.cast("string"), time))
    )
    kept = found.select(
        "file_name", "line_no", "game_no", "white", "black", "result", "ply_count",
        *[tag_int(_filled(f"{side}Elo")).alias(f"{side.lower()}_elo") for side in sides],
        F.when(day.isNotNull(), played).alias("played"),
        *[F.coalesce(_filled(f"{side}IsComp") == "Yes", F.lit(False)).alias(f"{side.lower()}_computer") for side in sides],
    )
    times = lines.groupBy("file_name").agg(F.min("file_mtime").alias("file_mtime"))
    columns = kept.columns
    order = F.struct("file_mtime", "file_name", "line_no")
    # Games without a number are their own groups.
    own = F.when(F.col("game_no").isNull(), F.struct("file_name", "line_no"))
    ranked = kept.join(times, "file_name").groupBy("game_no", own.alias("own"))
    return ranked.agg(F.min_by(F.struct(*columns), order).alias("game")).select("game.*")


def master_games(lines: DataFrame) -> DataFrame:
    """One typed row per valid game. Of several uploads with the same game
    number the earliest stays (by file time, then file name, then line);
    games without a number all stay."""
    return clean_games(lines).drop("white_computer", "black_computer")


def player_directory(games: DataFrame) -> DataFrame:
    """One entry per player of :func:`clean_games`: player, spellings, games, computer, elo.

    Names that differ only in case are one player, listed under the spelling of
    most games. A player is a computer if any game says so, and has the rating of
    their latest dated game with one. Games are first summed per spelling, so a
    player of very many games is no burden."""
    sides = [
        F.struct(F.col(side).alias("player"), F.col(f"{side}_computer").alias("computer"), "played", F.col(f"{side}_elo").alias("elo"))
        for side in ("white", "black")
    ]
    rated = F.when(F.col("played").isNotNull() & F.col("elo").isNotNull(), F.struct("played", "elo"))
    spelled = games.select(F.inline(F.array(*sides))).groupBy("player").agg(
        F.count(F.lit(1)).alias("games"), F.bool_or("computer").alias("computer"), F.max(rated).alias("latest")
    )
    return spelled.groupBy(F.upper("player").alias("name")).agg(
        F.min_by("player", F.struct(-F.col("games"), "player")).alias("player"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("games").alias("games"),
        F.bool_or("computer").alias("computer"),
        F.max("latest")["elo"].alias("elo"),
    ).drop("name")


def tag_coverage(lines: DataFrame) -> DataFrame:
    """Per tag name: games carrying it, games repeating it, share of all games."""
    v = F.col("value")
    total = lines.where(v.startswith(GAME_START)).select(*GAME_KEY).distinct().agg(F.count(F.lit(1))).scalar()
    per_game = (
        tagged_lines(lines).where(is_tag_line(v))
        .groupBy("file_name", "game_line", tag_name(v).alias("tag"))
        .agg(F.count(F.lit(1)).alias("_k"))
    )
    per_tag = per_game.groupBy("tag").agg(
        F.count(F.lit(1)).alias("games"), F.count_if(F.col("_k") > 1).alias("repeated")
    )
    return per_tag.select("tag", "games", "repeated", (F.col("games") / total).alias("share"))


def file_profile(lines: DataFrame) -> DataFrame:
    """Per archive file: mtime, lines, games, CRLF lines, longest line."""
    v = F.col("value")
    return lines.groupBy("file_name").agg(
        F.min("file_mtime").alias("file_mtime"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(v.startswith(GAME_START)).alias("games"),
        F.count_if(v.endswith("\r")).alias("crlf_lines"),
        F.max(F.length(v)).alias("max_line"),
    )


def duplicate_games(lines: DataFrame) -> DataFrame:
    """Game numbers carried by two or more games: copies, files, and whether
    all copies' record texts are equal.

    Each line is reduced to a 16-byte digest in the scan and each game to the
    digest of its lines, so no text is ever shuffled."""
    v = strip_cr(F.col("value"))
    digests = lines.select(
        "file_name",
        "line_no",
        v.startswith(GAME_START).alias("starts"),
        F.when(v.startswith('[GameId "'), F.struct(tag_value(v).alias("text"))).alias("number"),
        F.unhex(F.md5(v)).alias("digest"),
    )
    cut = assign_record_start(digests, F.col("starts"), name="game_line").where(F.col("game_line").isNotNull())
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("line_no", "digest"))), lambda x: F.hex(x["digest"]))
    games = cut.groupBy("file_name", "game_line").agg(
        F.min_by("number.text", F.when(F.col("number").isNotNull(), F.col("line_no"))).alias("number"),
        F.md5(F.array_join(in_order, "").cast("binary")).alias("digest"),
    )
    games = games.select(tag_int(F.col("number"), 64).alias("game_no"), "file_name", "digest").where(F.col("game_no").isNotNull())
    return (
        games.groupBy("game_no")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file_name").alias("files"),
            (F.min("digest") == F.max("digest")).alias("identical"),
        )
        .where(F.col("copies") > 1)
    )


# --------------------------------------------------------------------------
# Statistics over games


def _counted(games: DataFrame) -> DataFrame:
    return games.withColumn("outcome", outcome(games, "skip"))


def _outcome_counts() -> list[Column]:
    o = F.col("outcome")
    return [
        F.count_if(o == "White").alias("white_wins"),
        F.count_if(o == "Black").alias("black_wins"),
        F.count_if(o == "Draw").alias("draws"),
    ]


def game_month(games: DataFrame) -> Column:
    return F.date_format(pgn_date(_tag(F.col("tags"), "Date")), "yyyy-MM")


def games_per_month(games: DataFrame) -> DataFrame:
    g = _counted(games).withColumn("month", game_month(games))
    return (
        g.groupBy("month")
        .agg(F.count(F.lit(1)).alias("games"), *_outcome_counts())
        .withColumn("other", F.col("games") - F.col("white_wins") - F.col("black_wins") - F.col("draws"))
    )


def late_games(games: DataFrame) -> DataFrame:
    """Games in a monthly file later than the month they were played."""
    file_month = F.regexp_extract(F.col("file_name"), r"^archive/([0-9]{4}-[0-9]{2})/", 1)
    g = games.select(
        "file_name", "line_no", "game_no", game_month(games).alias("game_month"), F.nullif(file_month, F.lit("")).alias("file_month")
    ).where(F.col("game_month").isNotNull() & F.col("file_month").isNotNull())

    def months(c: Column) -> Column:
        return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")

    late = (months(F.col("file_month")) - months(F.col("game_month"))).cast("int")
    return g.withColumn("months_late", late).where(F.col("months_late") >= 1)


def eco_outcomes(games: DataFrame) -> DataFrame:
    g = _counted(games).where(F.col("outcome").isNotNull()).withColumn("eco", _tag(F.col("tags"), "ECO"))
    per = g.groupBy("eco").agg(F.count(F.lit(1)).alias("games"), *_outcome_counts())
    return per.select(
        "eco",
        "games",
        share(F.col("white_wins"), F.col("games")).alias("white_share"),
        share(F.col("draws"), F.col("games")).alias("draw_share"),
        share(F.col("black_wins"), F.col("games")).alias("black_share"),
    )


def opening_popularity(games: DataFrame) -> DataFrame:
    """Games per opening code per calendar month of play, with each code's
    share of its month (float32 digits). Games without a valid date are left
    out; a missing ECO tag is its own group. The month totals are aggregated
    apart and joined back, so one busy month never gathers in one task."""
    dated = games.select(game_month(games).alias("month"), _tag(F.col("tags"), "ECO").alias("eco")).where(
        F.col("month").isNotNull()
    )
    return share_within_group(dated, ["month"], ["eco"], n="games")


def elo_gap_results(games: DataFrame) -> DataFrame:
    we = tag_int(_tag(F.col("tags"), "WhiteElo"))
    be = tag_int(_tag(F.col("tags"), "BlackElo"))
    g = _counted(games).select("outcome", we.alias("we"), be.alias("be")).where(
        F.col("outcome").isNotNull() & F.col("we").isNotNull() & F.col("be").isNotNull()
    )
    band = (F.floor((F.col("we").cast("bigint") - F.col("be")) / F.lit(100)) * 100).cast("int")
    return (
        g.groupBy(band.alias("band"))
        .agg(F.count(F.lit(1)).alias("games"), *_outcome_counts())
        .select("band", "games", ((F.col("white_wins") + F.col("draws") * 0.5) / F.col("games")).alias("white_score"))
    )


def _length_stats(df: DataFrame, key: Column, name: str) -> DataFrame:
    return df.groupBy(key.alias(name)).agg(
        F.count(F.lit(1)).alias("games"),
        F.min("ply_count").alias("min_plies"),
        F.max("ply_count").alias("max_plies"),
        F.avg("ply_count").alias("avg_plies"),
    )


def time_control_lengths(games: DataFrame) -> DataFrame:
    g = games.where(F.col("ply_count").isNotNull())
    return _length_stats(g, _tag(F.col("tags"), "TimeControl"), "time_control")


def game_length_by_result(games: DataFrame) -> DataFrame:
    g = games.where(F.col("ply_count").isNotNull()).withColumn("_o", outcome(games, "draw")).where(F.col("_o").isNotNull())
    return _length_stats(g, F.col("_o"), "outcome")


def head_to_head(games: DataFrame) -> DataFrame:
    g = _counted(games).where(
        F.col("white").isNotNull() & F.col("black").isNotNull() & (F.col("white") != F.col("black")) & F.col("outcome").isNotNull()
    )
    p1 = F.least("white", "black")
    winner = F.when(F.col("outcome") == "White", F.col("white")).when(F.col("outcome") == "Black", F.col("black"))
    g = g.select(p1.alias("player_1"), F.greatest("white", "black").alias("player_2"), winner.alias("_win"), "outcome")
    return g.groupBy("player_1", "player_2").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(F.col("_win") == F.col("player_1")).alias("wins_1"),
        F.count_if(F.col("_win") == F.col("player_2")).alias("wins_2"),
        F.count_if(F.col("outcome") == "Draw").alias("draws"),
    )


def player_activity(games: DataFrame) -> DataFrame:
    day = pgn_date(_tag(F.col("tags"), "Date"))
    sides = games.select(
        F.inline(
            F.array(
                F.struct(F.col("white").alias("player"), F.col("black").alias("opponent"), day.alias("day")),
                F.struct(F.col("black").alias("player"), F.col("white").alias("opponent"), day.alias("day")),
            )
        )
    ).where(F.col("player").isNotNull())
    return sides.groupBy("player").agg(
        F.count(F.lit(1)).alias("games"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count_distinct("opponent").alias("opponents"),
    )


def top_players(activity: DataFrame, k: int = 10) -> DataFrame:
    return top_k(activity.select("player", "games"), k, [F.col("games").desc(), F.col("player").asc()]).select(
        "rank", "player", "games"
    )


def computer_games(games: DataFrame) -> DataFrame:
    wc = _tag(F.col("tags"), "WhiteIsComp") == "Yes"
    bc = _tag(F.col("tags"), "BlackIsComp") == "Yes"
    n = F.coalesce(wc, F.lit(False)).cast("int") + F.coalesce(bc, F.lit(False)).cast("int")
    pairing = F.when(n == 0, "human-human").when(n == 1, "human-computer").otherwise("computer-computer")
    g = _counted(games).withColumn("pairing", pairing)
    return g.groupBy("pairing").agg(F.count(F.lit(1)).alias("games"), *_outcome_counts())


def monthly_player_sketches(games: DataFrame) -> DataFrame:
    """month (``YYYY-MM``) and ``players``, a sketch of bounded size (at most 16 KB) of who played in it."""
    day = pgn_date(_tag(F.col("tags"), "Date"))
    played = games.where(day.isNotNull()).select(F.date_format(day, "yyyy-MM").alias("month"), F.explode(F.array("white", "black")).alias("player"))
    return played.groupBy("month").agg(F.hll_sketch_agg("player", F.lit(14)).alias("players"))


def players_by_span(sketches: DataFrame) -> DataFrame:
    """Estimated distinct players of every span of months, from the monthly
    sketches alone: from_month, to_month, players_est. The standard error is under 1 %."""
    ends = sketches.select(F.col("month").alias("from_month")).join(sketches.select(F.col("month").alias("to_month")), F.expr("from_month <= to_month"))
    spans = ends.join(sketches, F.col("month").between(F.col("from_month"), F.col("to_month")))
    merged = spans.groupBy("from_month", "to_month").agg(F.hll_union_agg("players").alias("players"))
    return merged.select("from_month", "to_month", F.hll_sketch_estimate("players").alias("players_est"))


def players_by_span_job(spark: SparkSession, folder: str) -> DataFrame:
    """Store one sketch per month, then answer every span of months from the store."""
    sketches = monthly_player_sketches(games_table(spark, folder, "White", "Black", "Date"))
    return players_by_span(save_table(sketches, fresh_dir(spark, "monthly_players")))


def approx_distinct_players(games: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per month, HyperLogLog++ estimate of distinct players (about 1% error)."""
    g = games.withColumn("month", game_month(games)).where(F.col("month").isNotNull())
    sides = g.select("month", F.explode(F.array("white", "black")).alias("player"))
    return sides.groupBy("month").agg(F.approx_count_distinct("player", rsd).alias("players_est"))


PLY_QUANTILES = [0.5, 0.9, 0.99]


def approx_ply_quantiles(games: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and upper quantiles of ply count by a mergeable quantile sketch;
    rank error at most n / accuracy."""
    q = games.where(F.col("ply_count").isNotNull()).agg(
        F.percentile_approx("ply_count", PLY_QUANTILES, accuracy).alias("_p")
    )
    return q.select(F.posexplode("_p").alias("_i", "plies")).select(
        F.element_at(F.array(*[F.lit(x) for x in PLY_QUANTILES]), F.col("_i") + 1).alias("q"),
        F.col("plies").cast("int").alias("plies"),
    )


# --------------------------------------------------------------------------
# Jobs over a folder of tables. Jobs with a written output store it under the
# session's shared folder (spark.checkpoint.dir).


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "pgn_lines")


def _fresh(spark: SparkSession, label: str) -> str:
    from quarry.session import fresh_dir

    return fresh_dir(spark, label)


def pgn_games_job(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the archive and write the games table."""
    from quarry.sources.export import save_table

    return save_table(games_table(spark, folder), _fresh(spark, "games"))


def outcome_shares_job(spark: SparkSession, folder: str) -> DataFrame:
    from quarry.sources.export import report_lines, save_table, write_lines

    result = save_table(outcome_shares(games_table(spark, folder, "Result")), _fresh(spark, "outcome_shares"))
    lines = report_lines(result, ["outcome"], ["n", format_ratio(F.col("share"))])
    write_lines(lines, _fresh(spark, "outcome_shares_report"))
    return result


def player_results_job(spark: SparkSession, folder: str) -> DataFrame:
    from quarry.sources.export import report_lines, save_table, write_lines

    result = save_table(player_results(games_table(spark, folder, "White", "Black", "Result")), _fresh(spark, "player_results"))
    write_lines(report_lines(result, ["player", "color", "outcome"], ["n"]), _fresh(spark, "player_results_report"))
    return result


def export_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """player_results as ``player color outcome<TAB>n`` text lines, read back."""
    from quarry.sources.export import report_lines, write_lines

    lines = report_lines(player_results(games_table(spark, folder, "White", "Black", "Result")), ["player", "color", "outcome"], ["n"])
    path = write_lines(lines, _fresh(spark, "export_report"))
    return spark.read.text(path)


def player_rates_job(spark: SparkSession, folder: str) -> DataFrame:
    from quarry.functions.ratios import format_ratio
    from quarry.sources.export import report_lines, save_table, write_lines

    result = save_table(player_rates(player_results(games_table(spark, folder, "White", "Black", "Result"))), _fresh(spark, "player_rates"))
    keys = ["player", "color", format_ratio(F.col("win_rate")), format_ratio(F.col("lose_rate")), format_ratio(F.col("draw_rate"))]
    write_lines(report_lines(result, keys, []), _fresh(spark, "player_rates_report"))
    return result


def ply_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    from quarry.sources.export import report_lines, save_table, write_lines

    result = save_table(ply_distribution(games_table(spark, folder, "PlyCount")), _fresh(spark, "ply_distribution"))
    ordered = result.orderBy(F.col("n").desc(), F.col("ply_count").asc())
    write_lines(report_lines(ordered, ["ply_count"], [format_percent(F.col("percent"))]), _fresh(spark, "ply_report"))
    return ordered


def format_ratio_job(spark: SparkSession, folder: str) -> DataFrame:
    return ply_percent_text(ply_distribution(games_table(spark, folder, "PlyCount")))


def classify_result_job(spark: SparkSession, folder: str) -> DataFrame:
    return classified_games(games_table(spark, folder, "Result"))


def extract_tag_job(spark: SparkSession, folder: str) -> DataFrame:
    return tag_rows(_lines(spark, folder))


def pgn_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: rejected games with their reason, written apart from the games."""
    from quarry.sources.export import save_table

    return save_table(pgn_rejects(parse_games(_lines(spark, folder), keep_tag_stats=True)), _fresh(spark, "pgn_rejects"))


def master_games_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the master table: each valid game of the archive once."""
    from quarry.sources.export import save_table

    return save_table(master_games(_lines(spark, folder)), _fresh(spark, "master_games"))


def player_directory_job(spark: SparkSession, folder: str) -> DataFrame:
    """One entry per player of the archive's valid games."""
    return player_directory(clean_games(_lines(spark, folder)))


def games_per_month_job(spark: SparkSession, folder: str) -> DataFrame:
    return games_per_month(games_table(spark, folder, "Date", "Result"))


def late_games_job(spark: SparkSession, folder: str) -> DataFrame:
    return late_games(games_table(spark, folder, "GameId", "Date"))


def eco_outcomes_job(spark: SparkSession, folder: str) -> DataFrame:
    return eco_outcomes(games_table(spark, folder, "ECO", "Result"))


def opening_popularity_job(spark: SparkSession, folder: str) -> DataFrame:
    return opening_popularity(games_table(spark, folder, "Date", "ECO"))


def elo_gap_results_job(spark: SparkSession, folder: str) -> DataFrame:
    return elo_gap_results(games_table(spark, folder, "WhiteElo", "BlackElo", "Result"))


def time_control_lengths_job(spark: SparkSession, folder: str) -> DataFrame:
    return time_control_lengths(games_table(spark, folder, "TimeControl", "PlyCount"))


def game_length_by_result_job(spark: SparkSession, folder: str) -> DataFrame:
    return game_length_by_result(games_table(spark, folder, "PlyCount", "Result"))


def head_to_head_job(spark: SparkSession, folder: str) -> DataFrame:
    return head_to_head(games_table(spark, folder, "White", "Black", "Result"))


def player_activity_job(spark: SparkSession, folder: str) -> DataFrame:
    return player_activity(games_table(spark, folder, "White", "Black", "Date"))


def top_players_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_players(player_activity(games_table(spark, folder, "White", "Black")))


def computer_games_job(spark: SparkSession, folder: str) -> DataFrame:
    return computer_games(games_table(spark, folder, "WhiteIsComp", "BlackIsComp", "Result"))


def duplicate_games_job(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_games(_lines(spark, folder))


def tag_coverage_job(spark: SparkSession, folder: str) -> DataFrame:
    return tag_coverage(_lines(spark, folder))


def file_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return file_profile(_lines(spark, folder))


def approx_distinct_players_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_players(games_table(spark, folder, "White", "Black", "Date"))


def approx_ply_quantiles_job(spark: SparkSession, folder: str) -> DataFrame:
    return approx_ply_quantiles(games_table(spark, folder, "PlyCount"))


# --------------------------------------------------------------------------
# DuckDB statements of the same results. GAMES_SQL is the game parse as
# common table expressions; the report statements build on it.

_TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def _int_sql(x: str, sql_type: str) -> str:
    t = _TRIM.format(x=x)
    return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN TRY_CAST({t} AS {sql_type}) END"


def _date_sql(x: str) -> str:
    return (
        rf"CASE WHEN regexp_matches({x}, '^[0-9]{{4}}\.[0-9]{{2}}\.[0-9]{{2}}$') "
        rf"THEN CAST(try_strptime({x}, '%Y.%m.%d') AS DATE) END"
    )


GAMES_SQL = rf"""
pl AS (SELECT file_name, line_no, regexp_replace(value, '\r$', '') AS value FROM pgn_lines),
seg AS (
  SELECT file_name, line_no, value,
         max(CASE WHEN starts_with(value, '[Event ') THEN line_no END)
           OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS game_line
  FROM pl
),
starts AS (SELECT file_name, line_no FROM seg WHERE line_no = game_line),
tl AS (
  SELECT file_name, game_line, line_no,
         regexp_extract(value, '^\[([A-Za-z]+) "', 1) AS name,
         nullif(regexp_extract(value, '^\[[A-Za-z]+ "(.*)"', 1), '') AS val
  FROM seg WHERE game_line IS NOT NULL AND regexp_matches(value, '^\[[A-Za-z]+ "')
),
ft AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name, game_line, name ORDER BY line_no) AS rn,
           count(*) OVER (PARTITION BY file_name, game_line, name) AS cnt
    FROM tl) WHERE rn = 1
),
gt AS (
  SELECT file_name, game_line,
         map_from_entries(list(struct_pack(k := name, v := coalesce(val, '')))) AS tags,
         max(CASE WHEN name = 'GameId' THEN val END) AS t_gameid,
         max(CASE WHEN name = 'White' THEN val END) AS white,
         max(CASE WHEN name = 'Black' THEN val END) AS black,
         max(CASE WHEN name = 'Result' THEN val END) AS result,
         max(CASE WHEN name = 'PlyCount' THEN val END) AS t_plycount,
         bool_or(name = 'PlyCount') AS has_plycount,
         max(CASE WHEN name = 'Date' THEN val END) AS t_date,
         max(CASE WHEN name = 'Time' THEN val END) AS t_time,
         max(CASE WHEN name = 'ECO' THEN val END) AS eco,
         max(CASE WHEN name = 'TimeControl' THEN val END) AS time_control,
         max(CASE WHEN name = 'WhiteElo' THEN val END) AS t_welo,
         max(CASE WHEN name = 'BlackElo' THEN val END) AS t_belo,
         max(CASE WHEN name = 'WhiteIsComp' THEN val END) AS t_wcomp,
         max(CASE WHEN name = 'BlackIsComp' THEN val END) AS t_bcomp,
         max(cnt) > 1 AS repeated
  FROM ft GROUP BY ALL
),
games AS (
  SELECT s.file_name, s.line_no, {_int_sql("t_gameid", "BIGINT")} AS game_no, white, black, result,
         {_int_sql("t_plycount", "INTEGER")} AS ply_count, tags,
         coalesce(has_plycount, false) AS has_plycount, coalesce(repeated, false) AS repeated,
         {_date_sql("t_date")} AS day, t_time, eco, time_control,
         {_int_sql("t_welo", "INTEGER")} AS welo, {_int_sql("t_belo", "INTEGER")} AS belo, t_wcomp, t_bcomp,
         CASE WHEN result IS NULL THEN NULL WHEN starts_with(result, '0') THEN 'Black'
              WHEN starts_with(result, '1-') THEN 'White' WHEN starts_with(result, '1/') THEN 'Draw' END AS outcome,
         CASE WHEN result IS NULL THEN NULL WHEN starts_with(result, '0') THEN 'Black'
              WHEN starts_with(result, '1-') THEN 'White' ELSE 'Draw' END AS outcome_or_draw
  FROM starts s LEFT JOIN gt ON s.file_name = gt.file_name AND s.line_no = gt.game_line
)
"""

PGN_GAMES_SQL = f"WITH {GAMES_SQL} SELECT file_name, line_no, game_no, white, black, result, ply_count, tags FROM games"

_F32 = "round_even(CAST(CAST({n} AS FLOAT) / CAST({t} AS FLOAT) AS FLOAT)::DOUBLE, 4)"
_F32_PCT = "round_even(CAST(CAST(CAST({n} AS FLOAT) / CAST({t} AS FLOAT) AS FLOAT) * CAST(100 AS FLOAT) AS FLOAT)::DOUBLE, 4)"

OUTCOME_SHARES_SQL = f"""
WITH {GAMES_SQL},
c AS (SELECT outcome, count(*) AS n FROM games WHERE outcome IS NOT NULL GROUP BY outcome),
o AS (SELECT * FROM (VALUES ('Black'), ('White'), ('Draw')) v(outcome)),
t AS (SELECT sum(n) AS total FROM c)
SELECT o.outcome, coalesce(c.n, 0) AS n, {_F32.format(n="coalesce(c.n, 0)", t="total")} AS share
FROM o LEFT JOIN c USING (outcome), t WHERE total > 0
"""

_SIDES_SQL = """
sides AS (
  SELECT white AS player, 'White' AS color,
         CASE outcome_or_draw WHEN 'White' THEN 'win' WHEN 'Black' THEN 'lose' ELSE 'draw' END AS outcome
  FROM games WHERE white IS NOT NULL AND black IS NOT NULL AND result IS NOT NULL
  UNION ALL
  SELECT black, 'Black', CASE outcome_or_draw WHEN 'White' THEN 'lose' WHEN 'Black' THEN 'win' ELSE 'draw' END
  FROM games WHERE white IS NOT NULL AND black IS NOT NULL AND result IS NOT NULL
),
pr AS (SELECT player, color, outcome, count(*) AS n FROM sides GROUP BY ALL)
"""

PLAYER_RESULTS_SQL = f"WITH {GAMES_SQL}, {_SIDES_SQL} SELECT * FROM pr"

PLAYER_RATES_SQL = f"""
WITH {GAMES_SQL}, {_SIDES_SQL},
pc AS (SELECT player, color, sum(n) AS games,
              sum(CASE WHEN outcome = 'win' THEN n ELSE 0 END) AS w,
              sum(CASE WHEN outcome = 'lose' THEN n ELSE 0 END) AS l,
              sum(CASE WHEN outcome = 'draw' THEN n ELSE 0 END) AS d
       FROM pr GROUP BY ALL)
SELECT player, color, CAST(games AS BIGINT) AS games, {_F32.format(n="w", t="games")} AS win_rate,
       {_F32.format(n="l", t="games")} AS lose_rate, {_F32.format(n="d", t="games")} AS draw_rate
FROM pc
"""

EXPORT_REPORT_SQL = f"""
WITH {GAMES_SQL}, {_SIDES_SQL}
SELECT player || ' ' || color || ' ' || outcome || chr(9) || CAST(n AS VARCHAR) AS value FROM pr
"""

PLY_DISTRIBUTION_SQL = f"""
WITH {GAMES_SQL},
c AS (SELECT ply_count, count(*) AS n FROM games WHERE ply_count IS NOT NULL GROUP BY ply_count),
t AS (SELECT sum(n) AS total FROM c)
SELECT ply_count, n, {_F32_PCT.format(n="n", t="total")} AS percent FROM c, t ORDER BY n DESC, ply_count
"""

CLASSIFY_RESULT_SQL = f"WITH {GAMES_SQL} SELECT file_name, line_no, result, outcome, outcome_or_draw FROM games"

EXTRACT_TAG_SQL = r"""
WITH pl AS (SELECT file_name, line_no, regexp_replace(value, '\r$', '') AS value FROM pgn_lines)
SELECT file_name, line_no, regexp_extract(value, '^\[([A-Za-z]+) "', 1) AS tag,
       nullif(regexp_extract(value, '^\[[A-Za-z]+ "(.*)"', 1), '') AS tag_value
FROM pl WHERE regexp_matches(value, '^\[[A-Za-z]+ "')
"""

PGN_REJECTS_SQL = f"""
WITH {GAMES_SQL},
r AS (
  SELECT file_name, line_no, game_no,
         CASE WHEN white IS NULL THEN 'no_white' WHEN black IS NULL THEN 'no_black'
              WHEN result IS NULL THEN 'no_result'
              WHEN result NOT IN ('1-0', '0-1', '1/2-1/2', '*') THEN 'bad_result'
              WHEN NOT has_plycount THEN 'no_plycount' WHEN ply_count IS NULL THEN 'bad_plycount'
              WHEN repeated THEN 'repeated_tag' END AS reason
  FROM games)
SELECT * FROM r WHERE reason IS NOT NULL
"""

MASTER_GAMES_SQL = f"""
WITH {GAMES_SQL},
valid AS (
  SELECT g.*, row_number() OVER (PARTITION BY game_no ORDER BY m.file_mtime, file_name, line_no) AS copy
  FROM games g JOIN (SELECT file_name, min(file_mtime) AS file_mtime FROM pgn_lines GROUP BY file_name) m USING (file_name)
  WHERE white IS NOT NULL AND black IS NOT NULL AND result IN ('1-0', '0-1', '1/2-1/2', '*')
        AND ply_count IS NOT NULL AND NOT repeated)
SELECT file_name, line_no, game_no, white, black, result, ply_count, welo AS white_elo, belo AS black_elo,
       CASE WHEN regexp_matches(t_time, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
            THEN day + CAST(t_time AS TIME) END AS played
FROM valid WHERE copy = 1 OR game_no IS NULL
"""

_COUNTS_SQL = """count(*) AS games, count_if(outcome = 'White') AS white_wins,
       count_if(outcome = 'Black') AS black_wins, count_if(outcome = 'Draw') AS draws"""

GAMES_PER_MONTH_SQL = f"""
WITH {GAMES_SQL}
SELECT strftime(day, '%Y-%m') AS month, {_COUNTS_SQL},
       count(*) - count_if(outcome IS NOT NULL) AS other
FROM games GROUP BY 1
"""

LATE_GAMES_SQL = f"""
WITH {GAMES_SQL},
g AS (SELECT file_name, line_no, game_no, strftime(day, '%Y-%m') AS game_month,
             nullif(regexp_extract(file_name, '^archive/([0-9]{{4}}-[0-9]{{2}})/', 1), '') AS file_month
      FROM games WHERE day IS NOT NULL),
m AS (SELECT *, CAST((CAST(substr(file_month, 1, 4) AS INT) * 12 + CAST(substr(file_month, 6, 2) AS INT))
                 - (CAST(substr(game_month, 1, 4) AS INT) * 12 + CAST(substr(game_month, 6, 2) AS INT)) AS INT)
                AS months_late
      FROM g WHERE file_month IS NOT NULL)
SELECT * FROM m WHERE months_late >= 1
"""

ECO_OUTCOMES_SQL = f"""
WITH {GAMES_SQL},
c AS (SELECT eco, {_COUNTS_SQL} FROM games WHERE outcome IS NOT NULL GROUP BY eco)
SELECT eco, games, {_F32.format(n="white_wins", t="games")} AS white_share,
       {_F32.format(n="draws", t="games")} AS draw_share, {_F32.format(n="black_wins", t="games")} AS black_share
FROM c
"""

OPENING_POPULARITY_SQL = f"""
WITH {GAMES_SQL},
c AS (SELECT strftime(day, '%Y-%m') AS month, eco, count(*) AS games FROM games WHERE day IS NOT NULL GROUP BY 1, 2),
t AS (SELECT month, sum(games) AS total FROM c GROUP BY month)
SELECT c.month, eco, games, {_F32.format(n="games", t="total")} AS share FROM c JOIN t USING (month)
"""

ELO_GAP_RESULTS_SQL = f"""
WITH {GAMES_SQL}
SELECT CAST(floor((welo - belo) / 100) * 100 AS INTEGER) AS band, count(*) AS games,
       (count_if(outcome = 'White') + 0.5 * count_if(outcome = 'Draw')) / count(*) AS white_score
FROM games WHERE outcome IS NOT NULL AND welo IS NOT NULL AND belo IS NOT NULL GROUP BY 1
"""

TIME_CONTROL_LENGTHS_SQL = f"""
WITH {GAMES_SQL}
SELECT time_control, count(*) AS games, min(ply_count) AS min_plies, max(ply_count) AS max_plies,
       avg(ply_count) AS avg_plies
FROM games WHERE ply_count IS NOT NULL GROUP BY time_control
"""

GAME_LENGTH_BY_RESULT_SQL = f"""
WITH {GAMES_SQL}
SELECT outcome_or_draw AS outcome, count(*) AS games, min(ply_count) AS min_plies, max(ply_count) AS max_plies,
       avg(ply_count) AS avg_plies
FROM games WHERE ply_count IS NOT NULL AND outcome_or_draw IS NOT NULL GROUP BY 1
"""

HEAD_TO_HEAD_SQL = f"""
WITH {GAMES_SQL},
g AS (SELECT least(white, black) AS player_1, greatest(white, black) AS player_2, outcome,
             CASE outcome WHEN 'White' THEN white WHEN 'Black' THEN black END AS winner
      FROM games WHERE white IS NOT NULL AND black IS NOT NULL AND white <> black AND outcome IS NOT NULL)
SELECT player_1, player_2, count(*) AS games, count_if(coalesce(winner = player_1, false)) AS wins_1,
       count_if(coalesce(winner = player_2, false)) AS wins_2, count_if(outcome = 'Draw') AS draws
FROM g GROUP BY ALL
"""

_ACTIVITY_SQL = """
s AS (SELECT white AS player, black AS opponent, day FROM games WHERE white IS NOT NULL
      UNION ALL SELECT black, white, day FROM games WHERE black IS NOT NULL),
act AS (SELECT player, count(*) AS games, min(day) AS first_day, max(day) AS last_day,
               count(DISTINCT opponent) AS opponents FROM s GROUP BY player)
"""

PLAYER_ACTIVITY_SQL = f"WITH {GAMES_SQL}, {_ACTIVITY_SQL} SELECT * FROM act"

TOP_PLAYERS_SQL = f"""
WITH {GAMES_SQL}, {_ACTIVITY_SQL}
SELECT CAST(row_number() OVER (ORDER BY games DESC, player) AS INTEGER) AS rank, player, games
FROM act ORDER BY games DESC, player LIMIT 10
"""

COMPUTER_GAMES_SQL = f"""
WITH {GAMES_SQL},
g AS (SELECT *, CAST(coalesce(t_wcomp = 'Yes', false) AS INT) + CAST(coalesce(t_bcomp = 'Yes', false) AS INT) AS k
      FROM games)
SELECT CASE k WHEN 0 THEN 'human-human' WHEN 1 THEN 'human-computer' ELSE 'computer-computer' END AS pairing,
       {_COUNTS_SQL}
FROM g GROUP BY 1
"""

DUPLICATE_GAMES_SQL = f"""
WITH {GAMES_SQL},
txt AS (SELECT file_name, game_line AS line_no, string_agg(value, chr(10) ORDER BY line_no) AS text
        FROM seg WHERE game_line IS NOT NULL GROUP BY ALL),
d AS (SELECT g.game_no, g.file_name, t.text FROM games g JOIN txt t USING (file_name, line_no)
      WHERE g.game_no IS NOT NULL)
SELECT game_no, count(*) AS copies, count(DISTINCT file_name) AS files, count(DISTINCT text) = 1 AS identical
FROM d GROUP BY game_no HAVING count(*) > 1
"""

TAG_COVERAGE_SQL = f"""
WITH {GAMES_SQL},
n AS (SELECT count(*) AS total FROM starts)
SELECT name AS tag, count(*) AS games, count_if(cnt > 1) AS repeated, count(*) / any_value(total) AS share
FROM ft, n GROUP BY name
"""

FILE_PROFILE_SQL = """
SELECT file_name, min(file_mtime) AS file_mtime, count(*) AS lines,
       count_if(starts_with(value, '[Event ')) AS games, count_if(ends_with(value, chr(13))) AS crlf_lines,
       CAST(max(length(value)) AS INTEGER) AS max_line
FROM pgn_lines GROUP BY file_name
"""

