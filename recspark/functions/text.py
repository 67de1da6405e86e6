"""Parsing of free-text catalogue fields as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written as text: optional sign and decimal digits only.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
# White space of any script, also within lines of their own.
WHITE_SPACE = r"(?U)\s+"
WHITE_SPACE_ENDS = r"(?U)\A\s+|\s+\z"
# First number in a price text: digits with an optional decimal part.
PRICE_NUMBER = r"([0-9]+(\.[0-9]+)?)"
# First run of four digits in a release-date text.
YEAR_DIGITS = r"([0-9]{4})"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_or_null(c: Column | str) -> Column:
    """BIGINT of an integer text, null for anything else."""
    c = col_of(c)
    return F.when(c.rlike(INTEGER_TEXT), F.trim(c).try_cast("bigint"))


def trimmed(c: Column | str) -> Column:
    """Text without white space of any kind at its ends."""
    return F.regexp_replace(col_of(c), WHITE_SPACE_ENDS, "")


def game_key(name: Column | str) -> Column:
    """A name for comparison: lower case, trimmed, every run of white space as one space."""
    return F.lower(F.regexp_replace(trimmed(name), WHITE_SPACE, " "))


def blank_to_null(c: Column | str) -> Column:
    c = col_of(c)
    return F.when(c != F.lit(""), c)


def parse_price(c: Column | str) -> Column:
    """Price in currency units: 0.0 when the text mentions 'free', else its first number."""
    c = col_of(c)
    number = F.regexp_extract(c, PRICE_NUMBER, 1)
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(F.lower(c).contains("free"), F.lit(0.0))
        .when(number != F.lit(""), number.cast("double"))
    )


def release_year(c: Column | str, lo: int = 1980, hi: int = 2028) -> Column:
    """First four-digit run of a date text, kept only within ``lo..hi``."""
    digits = F.regexp_extract(col_of(c), YEAR_DIGITS, 1)
    year = F.when(digits != F.lit(""), digits.cast("int"))
    return F.when(year.between(lo, hi), year).cast("int")


def first_chars(c: Column | str, n: int) -> Column:
    """The first ``n`` characters (code points) of a text, null read as ''."""
    return F.substring(F.coalesce(col_of(c), F.lit("")), 1, n)


def empty_if_null_array(c: Column | str, element_type: str = "string") -> Column:
    c = col_of(c)
    return F.coalesce(c, F.array().cast(f"array<{element_type}>"))
