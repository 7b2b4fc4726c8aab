"""Text column functions shared by the corpus and loader jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, line feed, carriage return and form feed.
# Vertical tab, no-break space and other Unicode spaces stay inside tokens.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Java's String.trim() strips every character from U+0000 to U+0020.
CONTROL_TRIM_PATTERN = r"^[\x00-\x20]+|[\x00-\x20]+\z"

MAX_STRING_CHARS = 128


def tokens(text: Column) -> Column:
    """Array of the text's tokens, in order; never holds an empty token."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def strip_cr(text: Column) -> Column:
    """Drop one trailing carriage return (lines of CRLF files)."""
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def control_trim(text: Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (blanks, tabs, CR, VT, FF)."""
    return F.regexp_replace(text, CONTROL_TRIM_PATTERN, "")


def bound_string(text: Column, limit: int = MAX_STRING_CHARS) -> Column:
    """Trim control characters and blanks, then keep the first ``limit`` code points."""
    return F.substring(control_trim(text), 1, limit)
