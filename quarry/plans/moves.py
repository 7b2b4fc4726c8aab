"""Jobs over the moves of archived games: a check against the tags, and an opening explorer.

A game's move text starts at its first line that is neither blank nor begins
with ``[``, and ends before the next blank line. Comments stand in braces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.pgn import GAME_START, VALID_RESULTS, classify_result, tag_int, tag_value, white_score
from quarry.functions.text import strip_cr
from quarry.operators.sequence import assemble_records
from quarry.plans.games import GAMES_SQL
from quarry.sources.tables import load_table

COMMENT = r"\{([^}]*)\}"


def _first_tag(name: str) -> Column:
    """The value of a game's first tag line of that name; NULL if it is empty."""
    return tag_value(F.get(F.filter("lines", lambda x: x["value"].startswith(f'[{name} "')), F.lit(0))["value"])


def game_moves(lines: DataFrame) -> DataFrame:
    """One row per game: file_name, line_no (start line), result, ply_count,
    moves, closing and ending.

    ``moves`` holds the moves without their numbers, ``closing`` the result that
    ends the move text, and ``ending`` the last comment. All three are NULL for a
    game without move text.
    """
    plain = lines.select("file_name", "line_no", strip_cr(F.col("value")).alias("value"))
    games = assemble_records(plain, F.col("value").startswith(GAME_START))
    games = games.select("*", _first_tag("Result").alias("result"), tag_int(_first_tag("PlyCount")).alias("ply_count"))

    def first_line(wanted) -> Column:
        return F.array_min(F.transform(F.filter("lines", wanted), lambda x: x["line_no"]))

    def blank(x: Column) -> Column:
        return F.trim(F.translate(x["value"], "\t", " ")) == ""

    games = games.withColumn("begin", first_line(lambda x: ~blank(x) & ~x["value"].startswith("[")))
    games = games.withColumn("end", first_line(lambda x: blank(x) & (x["line_no"] > F.col("begin"))))
    within = F.filter("lines", lambda x: (x["line_no"] >= F.col("begin")) & F.coalesce(x["line_no"] < F.col("end"), F.lit(True)))
    text = F.when(F.col("begin").isNotNull(), F.array_join(F.transform(within, lambda x: x["value"]), " "))
    games = games.select("file_name", "line_no", "result", "ply_count", text.alias("text"))

    pieces = F.split(F.regexp_replace("text", COMMENT, " "), "[ \t]+")
    pieces = F.filter(F.transform(pieces, lambda p: F.regexp_replace(p, r"^[0-9]+\.+", "")), lambda p: p != "")
    games = games.withColumn("pieces", pieces)
    last = F.try_element_at("pieces", F.lit(-1))
    closing = F.when(last.isin(*VALID_RESULTS), last)
    moves = F.when(closing.isNotNull(), F.slice("pieces", 1, F.size("pieces") - 1)).otherwise(F.col("pieces"))
    ending = F.try_element_at(F.regexp_extract_all("text", F.lit(COMMENT), F.lit(1)), F.lit(-1))
    return games.select(
        "file_name", "line_no", "result", "ply_count", moves.alias("moves"), closing.alias("closing"), ending.alias("ending")
    )


def movetext_check(games: DataFrame) -> DataFrame:
    """Per game: the plies, result and last comment of its move text, and whether
    plies and result agree with the tags (NULL if either side is missing)."""
    plies = F.when(F.col("moves").isNotNull(), F.size("moves"))
    return games.select(
        "file_name",
        "line_no",
        plies.alias("plies"),
        "closing",
        "ending",
        (plies == F.col("ply_count")).alias("plies_agree"),
        (F.col("closing") == F.col("result")).alias("result_agree"),
    )


def opening_tree(games: DataFrame, depth: int = 10) -> DataFrame:
    """Per sequence of up to ``depth`` first moves: how many finished games begin
    with it, and White's mean score in them.

    Games are counted per longest sequence first, so only distinct openings are
    cut into their beginnings."""
    score = white_score(classify_result(F.col("result")))
    openings = (
        games.select(F.slice("moves", 1, depth).alias("opening"), score.alias("score"))
        .groupBy("opening")
        .agg(F.count("score").alias("games"), F.sum("score").alias("score"))
        .where(F.col("games") > 0)  # a filter before the grouping would parse the moves twice
    )
    begun = openings.select("*", F.explode(F.sequence(F.lit(1), F.lit(depth))).alias("plies")).where(F.col("plies") <= F.size("opening"))
    line = F.array_join(F.slice("opening", F.lit(1), F.col("plies")), " ")
    counted = begun.groupBy(line.alias("line"), "plies").agg(F.sum("games").alias("games"), F.sum("score").alias("score"))
    return counted.select("line", "plies", "games", (F.col("score") / F.col("games")).alias("white_score"))


def movetext_check_job(spark: SparkSession, folder: str) -> DataFrame:
    """Check the move text of every archived game against its tags."""
    return movetext_check(game_moves(load_table(spark, folder, "pgn_lines")))


def opening_tree_job(spark: SparkSession, folder: str) -> DataFrame:
    """How often each opening of up to ten moves was played, and White's score."""
    return opening_tree(game_moves(load_table(spark, folder, "pgn_lines")))


# The same results in SQL, for comparison.

_MOVES_SQL = rf"""{GAMES_SQL},
line AS (SELECT *, trim(value, chr(9) || ' ') = '' AS blank FROM seg WHERE game_line IS NOT NULL),
begun AS (SELECT file_name, game_line, min(line_no) AS first FROM line
          WHERE NOT blank AND NOT starts_with(value, '[') GROUP BY ALL),
ended AS (SELECT b.file_name, b.game_line, b.first, min(l.line_no) AS stop FROM begun b LEFT JOIN line l
          ON l.file_name = b.file_name AND l.game_line = b.game_line AND l.blank AND l.line_no > b.first GROUP BY ALL),
mtext AS (SELECT file_name, game_line, string_agg(value, ' ' ORDER BY line_no) AS t FROM line JOIN ended USING (file_name, game_line)
          WHERE line_no >= first AND (stop IS NULL OR line_no < stop) GROUP BY ALL),
piece AS (SELECT file_name, game_line, regexp_extract_all(t, '\{{([^}}]*)\}}', 1)[-1] AS ending,
                 list_filter(list_transform(string_split_regex(regexp_replace(t, '\{{[^}}]*\}}', ' ', 'g'), '[ \t]+'),
                             lambda p: regexp_replace(p, '^[0-9]+\.+', '')), lambda p: p <> '') AS p FROM mtext),
moved AS (SELECT file_name, game_line AS line_no, ending, CASE WHEN p[-1] IN ('1-0', '0-1', '1/2-1/2', '*') THEN p[-1] END AS closing,
                 CASE WHEN closing IS NULL THEN p ELSE p[:len(p) - 1] END AS moves FROM piece)"""

MOVETEXT_CHECK_SQL = f"""
WITH {_MOVES_SQL}
SELECT file_name, line_no, CAST(len(moves) AS INTEGER) AS plies, closing, ending,
       len(moves) = ply_count AS plies_agree, closing = result AS result_agree
FROM games LEFT JOIN moved USING (file_name, line_no)
"""

OPENING_TREE_SQL = f"""
WITH {_MOVES_SQL}
SELECT array_to_string(moves[:k], ' ') AS line, CAST(k AS INTEGER) AS plies, count(*) AS games,
       avg(CASE outcome WHEN 'White' THEN 1.0 WHEN 'Draw' THEN 0.5 ELSE 0.0 END) AS white_score
FROM games JOIN moved USING (file_name, line_no), range(1, 11) AS r(k)
WHERE outcome IS NOT NULL AND len(moves) >= k GROUP BY ALL
"""
