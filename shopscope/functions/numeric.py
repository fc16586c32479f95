"""Numeric column helpers: parsing key-value text, guarded ratios and rounding.

All rounding in reports is half away from zero. Percentages of counts are computed in
exact integer arithmetic so that results do not depend on floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(26, 8)
MONEY_SUM = DecimalType(38, 8)
MONEY_2DP = DecimalType(38, 2)

# A decimal as stored in key-value meta: optional sign, digits, optional point and digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
# An integer as stored in key-value meta.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (not only blanks).

    Replacing costs many times more than searching, so only texts that have some are rewritten.
    """
    return F.when(c.rlike(r"^\s|\s$"), F.regexp_replace(c, r"^\s+|\s+$", "")).otherwise(c)


def parse_decimal(c: Column, dtype: DecimalType = MONEY) -> Column:
    """Text to decimal; empty, malformed or out-of-range text gives null."""
    s = strip_ws(c)
    return F.when(s.rlike(DECIMAL_TEXT), s.try_cast(dtype))


def parse_long(c: Column) -> Column:
    """Text to bigint; empty, malformed or out-of-range text gives null."""
    s = strip_ws(c)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("bigint"))


def zero_if_null(c: Column, dtype=MONEY_SUM) -> Column:
    return F.coalesce(c, F.lit(0).cast(dtype))


def clamp0(c: Column) -> Column:
    """max(0, c) that keeps the column's type."""
    return F.greatest(c, F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM)


def ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 unless den is positive."""
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def pct_of_counts_1dp(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded to 1 decimal, half away from zero, exactly.

    Works on integers: sign(p) * ((2000 * |p| + w) div (2 * w)) / 10; 0 unless whole > 0.
    """
    p = part.cast("bigint")
    w = whole.cast("bigint")
    tenths = F.signum(p).cast("bigint") * F.floor((F.lit(2000) * F.abs(p) + w) / (F.lit(2) * w))
    return F.when(w > 0, tenths.cast("double") / F.lit(10.0)).otherwise(F.lit(0.0))


def round_half_away_div(num: Column, den: Column) -> Column:
    """round(num / den) to a whole number, half away from zero, on integers; 0 if den <= 0."""
    n = num.cast("bigint")
    d = den.cast("bigint")
    q = F.signum(n).cast("bigint") * F.floor((F.lit(2) * F.abs(n) + d) / (F.lit(2) * d))
    return F.when(d > 0, q.cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def whole_quotient(num: Column, den: Column) -> Column:
    """Whole part of num / den for whole decimals, num >= 0 and den > 0, exactly.

    Taking the remainder off first leaves a division without a fraction to round.
    """
    n, d = num.cast("decimal(38,0)"), den.cast("decimal(38,0)")
    return ((n - n % d) / d).cast("decimal(38,0)")


def pct_of_money_1dp(part: Column, whole: Column) -> Column:
    """100 * part / whole for decimal money, rounded to 1 decimal half away from zero.

    Works on whole units of 1e-8, as ``pct_of_counts_1dp`` does on counts; 0 unless whole > 0.
    """
    units = lambda c: (c.cast(MONEY_SUM) * F.lit(100_000_000)).cast("decimal(38,0)")
    p, w = units(part), units(whole)
    tenths = whole_quotient(F.abs(p) * F.lit(2000) + w, w * F.lit(2)).cast("double")
    return F.when(whole > 0, F.when(part < 0, -tenths).otherwise(tenths) / F.lit(10.0)).otherwise(F.lit(0.0))
