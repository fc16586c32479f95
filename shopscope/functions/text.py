"""String column helpers: identity normalisation, country codes and flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopscope.functions.numeric import strip_ws


def normalise_email(c: Column) -> Column:
    """Surrounding white space removed and lower-cased; empty stays empty, null stays null."""
    return F.lower(strip_ws(c))


def normalise_token(c: Column) -> Column:
    """Session ids and event types: lower-case, keep only a-z 0-9 '_' '-'; null becomes ''.

    Matching a clean token as a whole takes a tenth of the time of searching it for other characters,
    so only tokens that fail the match are rewritten.
    """
    token = F.lower(c)
    return F.coalesce(F.when(token.rlike(r"^[a-z0-9_-]*\z"), token).otherwise(F.regexp_replace(token, r"[^a-z0-9_-]", "")), F.lit(""))


def country_code(c: Column) -> Column:
    """Trimmed, upper-cased billing country; null or empty becomes 'OTHER'."""
    code = F.upper(strip_ws(c))
    return F.when(code.isNull() | (code == ""), F.lit("OTHER")).otherwise(code)


def payment_code(c: Column) -> Column:
    """Trimmed payment method; null or empty becomes 'other'."""
    code = strip_ws(c)
    return F.when(code.isNull() | (code == ""), F.lit("other")).otherwise(code)


def payment_title(c: Column) -> Column:
    """Trimmed payment title; null or empty becomes 'Unspecified'."""
    title = strip_ws(c)
    return F.when(title.isNull() | (title == ""), F.lit("Unspecified")).otherwise(title)


def _regional_indicator(letter: Column) -> Column:
    # U+1F1E6..U+1F1FF are UTF-8 F0 9F 87 A6..BF; 'A' is 65, so the last byte is ascii + 101.
    return F.decode(F.unhex(F.concat(F.lit("F09F87"), F.hex(F.ascii(letter) + F.lit(101)))), "UTF-8")


GLOBE = "\U0001f310"


def flag_emoji(code: Column) -> Column:
    """Two regional indicator symbols for a two-letter A-Z code, else a globe."""
    pair = F.concat(_regional_indicator(F.substring(code, 1, 1)), _regional_indicator(F.substring(code, 2, 1)))
    return F.when(code.rlike("^[A-Z]{2}$"), pair).otherwise(F.lit(GLOBE))
