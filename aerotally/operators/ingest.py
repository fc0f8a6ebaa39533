"""From raw on-time lines to the keyed flight table.

Raw lines arrive as text. Ingest parses each field, sets aside lines without a
real date or a flight number, zero-fills the delay causes, builds the key
``FlightNum::Year/Month/DayofMonth`` and keeps, per key, the line that arrived
last. Every step is a column expression except the last, a per-key limit
that Spark applies before and after its one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotally.functions.parsing import (
    clean_text, flag, flight_key, parse_int, real_date, zero_if_null,
)
from aerotally.schema import CAUSE_COLUMNS, INT_COLUMNS, STORED_COLUMNS, TEXT_COLUMNS


def _typed_columns(raw_text: dict[str, Column]) -> dict[str, Column]:
    """Typed stored columns from a mapping of column name to raw text column."""
    out: dict[str, Column] = {}
    for c in INT_COLUMNS:
        if c in ("Cancelled", "Diverted"):
            out[c] = flag(raw_text[c])
        elif c in CAUSE_COLUMNS:
            out[c] = zero_if_null(parse_int(raw_text[c]))
        else:
            out[c] = parse_int(raw_text[c])
    for c in TEXT_COLUMNS:
        out[c] = clean_text(raw_text[c])
    return out


def parsed_legs(legs: DataFrame) -> DataFrame:
    """Raw lines with parsed key parts, the date, the key and a reject reason.

    ``reason`` is NULL for a valid line, else the first of ``header``,
    ``bad_date`` and ``bad_flight_num`` that applies.
    """
    y, m, d, n = (parse_int(c) for c in ("Year", "Month", "DayofMonth", "FlightNum"))
    df = legs.withColumns({"_y": y, "_m": m, "_d": d, "_n": n})
    date = real_date(F.col("_y"), F.col("_m"), F.col("_d"))
    reason = (
        F.when(F.col("Year") == "Year", F.lit("header"))
        .when(date.isNull(), F.lit("bad_date"))
        .when(F.col("_n").isNull() | (F.col("_n") < 1), F.lit("bad_flight_num"))
    )
    return df.withColumns({"flight_date": date, "reason": reason})


def typed_legs(legs: DataFrame) -> DataFrame:
    """Every line, typed, under the stored column names, with the ``reason`` to refuse it or null.

    ``seq`` is the line's ``ingest_seq``; ``source_file`` and the raw
    ``CancellationCode`` ride along for the audits that need them, and column
    pruning drops them wherever they are not used.
    """
    df = parsed_legs(legs)
    typed = _typed_columns({c: F.col(c) for c in INT_COLUMNS + TEXT_COLUMNS})
    key = flight_key(F.col("_n"), F.col("_y"), F.col("_m"), F.col("_d"))
    return df.select(
        key.alias("key"),
        F.col("_n").alias("FlightNum"),
        F.col("_y").alias("Year"),
        F.col("_m").alias("Month"),
        F.col("_d").alias("DayofMonth"),
        *[typed[c].alias(c) for c in STORED_COLUMNS if c in typed],
        F.col("ingest_seq").alias("seq"),
        "flight_date",
        "source_file",
        "CancellationCode",
        *[parse_int(c).alias(f"{c}_or_missing") for c in ("Cancelled", "Diverted")],
        "reason",
    )


def valid_legs(legs: DataFrame) -> DataFrame:
    """Every valid line as :func:`typed_legs` gives it, no deduplication."""
    return typed_legs(legs).where(F.col("reason").isNull()).drop("reason")


def latest_per_key(df: DataFrame, key: str | list[str] = "key", order: str | list[str] = "seq") -> DataFrame:
    """Keeps, for each key, the row with the largest value of ``order`` (one column or several).

    Written as ``row_number() = 1`` over the key ordered by ``order``
    descending. Spark plans this as a window group limit applied twice: once
    in every map task before the shuffle and once after it, so each task sends
    at most one row per key, and a key holding a third of all rows cannot pile
    up in one task. Columns unused downstream are pruned before the shuffle.
    ``order`` must be unique within a key for the result to be deterministic.
    """
    keys = [key] if isinstance(key, str) else list(key)
    newest = Window.partitionBy(*keys).orderBy(*map(F.desc, [order] if isinstance(order, str) else order))
    return (
        df.withColumn("_newest", F.row_number().over(newest))
        .where(F.col("_newest") == 1)
        .drop("_newest")
    )


def stored_flights(legs: DataFrame) -> DataFrame:
    """The keyed flight table computed from raw lines: one row per key."""
    # The parts of the key are named with it, so that filters on them reach the raw lines.
    parts = ["key", "FlightNum", "Year", "Month", "DayofMonth"]
    return latest_per_key(valid_legs(legs), parts).select(*STORED_COLUMNS)


def ingest_rejects(legs: DataFrame) -> DataFrame:
    """Lines that ingest refuses: ``ingest_seq, source_file, reason``."""
    return (
        parsed_legs(legs)
        .where(F.col("reason").isNotNull())
        .select("ingest_seq", "source_file", "reason")
    )


# DuckDB statements that state what ingest computes, used by the tests as
# independent answers over the same raw table.

def _duck_int(c: str) -> str:
    """DuckDB text-to-int with the rules of :func:`parse_int`."""
    return (
        f"CASE WHEN regexp_full_match({c}, '\\s*-?[0-9]+(\\.[0-9]+)?\\s*') "
        f"THEN TRY_CAST(regexp_extract({c}, '^\\s*(-?[0-9]+)', 1) AS INTEGER) END"
    )


def _duck_typed(c: str) -> str:
    if c in ("Cancelled", "Diverted"):
        return f"CASE WHEN {_duck_int(c)} >= 1 THEN 1 ELSE 0 END AS {c}"
    if c in CAUSE_COLUMNS:
        return f"COALESCE({_duck_int(c)}, 0) AS {c}"
    if c in TEXT_COLUMNS:
        return f"CASE WHEN {c} IN ('NA', '') THEN NULL ELSE {c} END AS {c}"
    return f"{_duck_int(c)} AS {c}"


PARSED_LEGS_SQL = f"""
SELECT *,
  CASE WHEN Year = 'Year' THEN 'header'
       WHEN flight_date IS NULL THEN 'bad_date'
       WHEN _n IS NULL OR _n < 1 THEN 'bad_flight_num' END AS reason
FROM (
  SELECT *, try(make_date(_y, _m, _d)) AS flight_date
  FROM (
    SELECT *, {_duck_int('Year')} AS _y, {_duck_int('Month')} AS _m,
           {_duck_int('DayofMonth')} AS _d, {_duck_int('FlightNum')} AS _n
    FROM flight_legs
  )
)
"""

VALID_LEGS_SQL = f"""
SELECT CAST(_n AS VARCHAR) || '::' || CAST(_y AS VARCHAR) || '/' || CAST(_m AS VARCHAR)
         || '/' || CAST(_d AS VARCHAR) AS key,
       _n AS FlightNum, _y AS Year, _m AS Month, _d AS DayofMonth,
       {', '.join(_duck_typed(c) for c in STORED_COLUMNS if c in INT_COLUMNS + TEXT_COLUMNS)},
       ingest_seq AS seq, flight_date, source_file, CancellationCode,
       {', '.join(f"{_duck_int(c)} AS {c}_or_missing" for c in ("Cancelled", "Diverted"))}
FROM ({PARSED_LEGS_SQL})
WHERE reason IS NULL
"""

STORED_FLIGHTS_SQL = f"""
SELECT {', '.join(STORED_COLUMNS)}
FROM ({VALID_LEGS_SQL})
QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1
"""

INGEST_REJECTS_SQL = f"""
SELECT ingest_seq, source_file, reason FROM ({PARSED_LEGS_SQL}) WHERE reason IS NOT NULL
"""
