"""Column expressions that turn raw flight text into typed values.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign and digits, optionally followed by "." and digits,
# with surrounding blanks.
INT_TEXT_PATTERN = r"^\s*-?\d+(?:\.\d+)?\s*$"

# The end of a text; "$" would also match before a line break at the end.
TEXT_END = r"(?![\s\S])"

# A well-formed flight key: flight number, "::", then year/month/day digits.
KEY_PATTERN = r"^(\d+)::(\d+)/(\d+)/(\d+)" + TEXT_END

# Missing-value spellings in the raw files.
MISSING_TEXT = ("NA", "")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: str | Column) -> Column:
    """Text to int: the integer part of a plain decimal number, else NULL.

    ``"1343"``, ``" -7.0 "`` and ``"12.9"`` give 1343, -7 and 12; ``NA``, empty,
    ``?``, ``1,024`` and values outside the 32-bit range give NULL.

    One pattern test decides whether the text is a number; only then is its
    integer part cast. A cast that fails is costly, so it is attempted only
    on text that can fail solely by being out of range.
    """
    text = col_of(c)
    return F.when(text.rlike(INT_TEXT_PATTERN), F.substring_index(text, ".", 1).try_cast("int"))


def flag(c: str | Column) -> Column:
    """1 when the text parses to an integer of at least 1, else 0."""
    return F.when(parse_int(c) >= 1, F.lit(1)).otherwise(F.lit(0))


def zero_if_null(c: str | Column) -> Column:
    return F.coalesce(col_of(c), F.lit(0))


def clean_text(c: str | Column, missing: tuple[str, ...] = MISSING_TEXT) -> Column:
    """Keeps text exactly, except that the given missing spellings become NULL."""
    c = col_of(c)
    return F.when(c.isin(*missing), F.lit(None).cast("string")).otherwise(c)


def real_date(year: Column, month: Column, day: Column) -> Column:
    """The calendar date of three integers, or NULL when they name no real date."""
    ts = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return ts.cast("date")


def flight_key(flight_num: Column, year: Column, month: Column, day: Column) -> Column:
    """``FlightNum::Year/Month/DayofMonth`` in unpadded decimal.

    ``concat`` (not ``concat_ws``) so that a missing part gives a missing key.
    """
    return F.concat(
        flight_num.cast("string"), F.lit("::"), year.cast("string"), F.lit("/"),
        month.cast("string"), F.lit("/"), day.cast("string"),
    )


def key_part(key: Column, group: int) -> Column:
    """One numeric part of a well-formed key (1 flight, 2 year, 3 month, 4 day)."""
    return F.when(key.rlike(KEY_PATTERN), F.regexp_extract(key, KEY_PATTERN, group).try_cast("int"))


def hour_of_day(hhmm: Column) -> Column:
    """Hour 0-23 of an ``hhmm`` clock time; 45 and 2400 are both hour 0."""
    return F.pmod(F.floor(hhmm / 100), F.lit(24)).cast("int")


def minutes_of_day(hhmm: Column) -> Column:
    """Minutes since midnight of an ``hhmm`` clock time."""
    return (F.floor(hhmm / 100) * 60 + F.pmod(hhmm, F.lit(100))).cast("int")
