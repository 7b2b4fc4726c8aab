"""Ratios as the reports print them.

Report ratios are computed in 32-bit float: both operands and the quotient are
float32, a percent multiplies by a float32 100, and only then is the value
widened to double and rounded half-even to four decimals. Spark divides in
double; rounding an exact double quotient of two floats to float gives the
correctly rounded float32 quotient, so the digits match float32 arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMALS = 4
# Text layout: at most four decimals, no trailing zeros, no point when whole,
# a leading zero before the point.
RATIO_TEXT_PATTERN = "0.####"


def float32_quotient(n: Column, total: Column) -> Column:
    """n / total in float32; NULL when total is 0."""
    return F.try_divide(n.cast("float"), total.cast("float")).cast("float")


def share(n: Column, total: Column) -> Column:
    """float32 n / total, widened to double, rounded half-even to 4 decimals."""
    return F.bround(float32_quotient(n, total).cast("double"), DECIMALS)


def percent(n: Column, total: Column) -> Column:
    """float32 n / total x float32 100, widened, rounded half-even to 4 decimals."""
    return F.bround((float32_quotient(n, total) * F.lit(100.0).cast("float")).cast("double"), DECIMALS)


def format_ratio(x: Column) -> Column:
    """Print a ratio with at most 4 decimals (half-even) and no trailing zeros."""
    return F.call_function("format_number", x, F.lit(RATIO_TEXT_PATTERN))


def format_percent(x: Column) -> Column:
    return F.concat(format_ratio(x), F.lit("%"))
