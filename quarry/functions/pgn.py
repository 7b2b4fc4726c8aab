"""Column functions over PGN text: tag lines, result classes, dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.numbers import parse_int
from quarry.functions.text import control_trim

# A game record starts at a line beginning with this text. The space matters:
# `[EventDate ...]` starts no game.
GAME_START = "[Event "

# A tag line: `[`, a name of ASCII letters, a space and a double quote.
TAG_NAME_PATTERN = r'^\[([A-Za-z]+) "'
# The value runs from that quote to the last double quote on the line.
TAG_VALUE_PATTERN = r'(?s)^\[[A-Za-z]+ "(.*)"'

OUTCOMES = ("White", "Black", "Draw")
VALID_RESULTS = ("1-0", "0-1", "1/2-1/2", "*")


def is_game_start(value: Column) -> Column:
    return value.startswith(GAME_START)


def is_tag_line(value: Column) -> Column:
    return value.rlike(TAG_NAME_PATTERN)


def tag_name(value: Column) -> Column:
    """Tag name of a tag line (case kept); NULL for any other line."""
    return F.nullif(F.regexp_extract(value, TAG_NAME_PATTERN, 1), F.lit(""))


def tag_value(value: Column) -> Column:
    """Quoted tag value up to the last quote on the line; NULL when empty or absent."""
    return F.nullif(F.regexp_extract(value, TAG_VALUE_PATTERN, 1), F.lit(""))


def classify_result(result: Column, unfinished: str = "skip") -> Column:
    """Outcome by result prefix: `0` Black, `1-` White, `1/` Draw.

    Any other non-NULL result is skipped (NULL) with ``unfinished="skip"`` or
    counted as a draw with ``unfinished="draw"``. A NULL result stays NULL.
    """
    if unfinished not in ("skip", "draw"):
        raise ValueError("unfinished must be 'skip' or 'draw'")
    other = F.lit("Draw") if unfinished == "draw" else F.lit(None).cast("string")
    return (
        F.when(result.isNull(), F.lit(None).cast("string"))
        .when(result.startswith("0"), F.lit("Black"))
        .when(result.startswith("1-"), F.lit("White"))
        .when(result.startswith("1/"), F.lit("Draw"))
        .otherwise(other)
    )


def white_score(outcome: Column) -> Column:
    """White's score for an outcome: 1, 0.5 or 0 (NULL when not counted)."""
    return (
        F.when(outcome == "White", F.lit(1.0))
        .when(outcome == "Draw", F.lit(0.5))
        .when(outcome == "Black", F.lit(0.0))
    )


def pgn_date(text: Column) -> Column:
    """A `YYYY.MM.DD` tag naming a real calendar day, as a date; else NULL."""
    return F.when(text.rlike(r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}$"), F.try_to_date(text, "yyyy.MM.dd"))


def pgn_time_seconds(text: Column) -> Column:
    """Seconds since midnight of a valid `HH:MM:SS` tag; else NULL."""
    ok = text.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$")
    secs = (
        F.substring(text, 1, 2).cast("int") * 3600
        + F.substring(text, 4, 2).cast("int") * 60
        + F.substring(text, 7, 2).cast("int")
    )
    return F.when(ok, secs)


def tag_int(text: Column, bits: int = 32) -> Column:
    """A tag value with surrounding blanks removed, as an integer if it is one."""
    return parse_int(control_trim(text), bits)
