"""Strict integer parsing for raw text fields."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _non_ascii_decimal_digits() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit (category Nd) and its ASCII twin,
    built from the Unicode database rather than listed by hand."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


UNICODE_DIGITS, ASCII_DIGITS = _non_ascii_decimal_digits()
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def ascii_digits(text: Column) -> Column:
    """Replace any Unicode decimal digit by the ASCII digit of the same value."""
    return F.translate(text, UNICODE_DIGITS, ASCII_DIGITS)


def parse_int(text: Column, bits: int = 32, unicode_digits: bool = False) -> Column:
    """An optional sign plus decimal digits, within the signed range; else NULL.

    The text must already be trimmed: inner or surrounding blanks, a decimal
    point, hex prefixes and thousands separators all give NULL.
    """
    t = ascii_digits(text) if unicode_digits else text
    target = "int" if bits == 32 else "bigint"
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast(target))


def is_int(text: Column, bits: int = 32, unicode_digits: bool = False) -> Column:
    return parse_int(text, bits, unicode_digits).isNotNull()
