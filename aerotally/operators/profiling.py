"""Profiles and audits of the flight data: size, missing values, copies, collisions.

These answer questions about the data set itself rather than about flights:
how much is missing before any cleaning, how many lines were delivered twice,
which keys merged different legs, and how late lines arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.functions.parsing import clean_text
from aerotally.functions.scans import running_max_before
from aerotally.operators.ingest import (
    PARSED_LEGS_SQL, STORED_FLIGHTS_SQL, VALID_LEGS_SQL, parsed_legs, valid_legs,
)
from aerotally.schema import COLUMN_GROUPS, RAW_COLUMNS

# A line arriving more than this many days after a flight date already seen is late.
LATE_AFTER_DAYS = 7

# Text that reads as an integer, and as a decimal number, for type inference.
_INTEGER_TEXT = r"^[+-]?\d+$"
_DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def null_fraction_profile(legs: DataFrame) -> DataFrame:
    """Share of missing values in each of the 29 raw columns, highest first.

    Missing is NULL, empty, or ``NA`` after trimming blanks; every line counts,
    invalid and repeated ones included. One aggregation reads each column once.
    """
    aggs = [F.count(F.lit(1)).alias("_lines")]
    for c in RAW_COLUMNS:
        missing = F.col(c).isNull() | F.trim(F.col(c)).isin("", "NA")
        aggs.append(F.count_if(missing).alias(c))
    totals = legs.agg(*aggs).where(F.col("_lines") > 0)
    stacked = ", ".join(f"'{c}', `{c}`" for c in RAW_COLUMNS)
    long = totals.selectExpr("_lines", f"stack({len(RAW_COLUMNS)}, {stacked}) AS (column_name, missing)")
    out = long.select("column_name", (F.col("missing") / F.col("_lines")).alias("null_fraction"))
    return out.orderBy(F.desc("null_fraction"), "column_name")


def table_count_first_key(flights: DataFrame) -> DataFrame:
    """One row: number of stored flights and the smallest key in byte order."""
    return flights.agg(F.count(F.lit(1)).alias("row_count"), F.min("key").alias("first_key"))


def dataset_summary(legs: DataFrame, flights: DataFrame) -> DataFrame:
    """One row describing the data set: lines, valid lines, flights, columns, dates, entities."""
    lines = parsed_legs(legs).agg(
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(F.col("reason").isNull()).cast("long").alias("valid_lines"),
        F.min(F.when(F.col("reason").isNull(), F.col("flight_date"))).alias("first_date"),
        F.max(F.when(F.col("reason").isNull(), F.col("flight_date"))).alias("last_date"),
    )
    stored = flights.agg(
        F.count(F.lit(1)).alias("stored_flights"),
        F.count_distinct("UniqueCarrier").alias("carriers"),
        F.count_distinct("TailNum").alias("aircraft"),
    )
    airports = (
        flights.select(F.explode(F.array("Origin", "Dest")).alias("a"))
        .where(F.col("a").isNotNull())
        .agg(F.count_distinct("a").alias("airports"))
    )
    # Three one-row aggregates side by side; each input is a single row.
    return lines.crossJoin(stored).crossJoin(airports).select(
        "raw_lines", "valid_lines", "stored_flights",
        F.lit(len(RAW_COLUMNS)).alias("column_count"),
        "first_date", "last_date", "carriers", "aircraft", "airports",
    )


def key_collision_audit(legs: DataFrame) -> DataFrame:
    """Keys that merged different legs: lines, legs, carriers and legs lost.

    A leg is the raw (UniqueCarrier, Origin, CRSDepTime) text under one key;
    the distinct count is taken on a struct, so a missing field is a value.
    """
    df = parsed_legs(legs).where(F.col("reason").isNull())
    key = F.concat(
        F.col("_n").cast("string"), F.lit("::"), F.col("_y").cast("string"), F.lit("/"),
        F.col("_m").cast("string"), F.lit("/"), F.col("_d").cast("string"))
    leg = F.struct("UniqueCarrier", "Origin", "CRSDepTime")
    per_key = df.groupBy(key.alias("key")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(leg).alias("legs"),
        F.count_distinct(clean_text(F.col("UniqueCarrier"))).alias("carriers"),
    )
    return per_key.where(F.col("legs") >= 2).withColumn("lost_legs", F.col("legs") - 1)


def content_fingerprint(columns: list[str]) -> Column:
    """A SHA-256 digest of the row's text in ``columns``, missing values included.

    The row is first written as JSON with fixed field names in a fixed order,
    an encoding in which a missing value and an empty text differ, so equal
    digests mean equal rows (up to SHA-256 collisions).
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256))


def duplicate_legs_report(legs: DataFrame) -> DataFrame:
    """Groups of raw lines with identical content in all 29 columns (NULLs equal).

    Lines are grouped by a 32-byte fingerprint of their content rather than by
    the 29 text columns, so the shuffle carries the fingerprint, the line's
    number and its file instead of every raw line.
    """
    groups = legs.select(
        content_fingerprint(RAW_COLUMNS).alias("_fp"), "ingest_seq", "source_file"
    ).groupBy("_fp").agg(
        F.min("ingest_seq").alias("first_seq"),
        F.max("ingest_seq").alias("last_seq"),
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("source_file").alias("files"),
    )
    return groups.where(F.col("copies") >= 2).select("first_seq", "last_seq", "copies", "files")


def late_legs_report(legs: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per delivery file: valid lines, late lines and the largest lag in days.

    A line's lag is how many days its flight date precedes the latest date
    among valid lines that arrived before it; it is late beyond
    ``late_after_days``. The running latest date is computed without a global
    sort (see :func:`aerotally.functions.scans.running_max_before`).
    """
    v = valid_legs(legs).select("seq", "source_file", "flight_date")
    with_prev = running_max_before(v, "seq", "flight_date", "prev_max")
    lag = F.greatest(F.datediff("prev_max", "flight_date"), F.lit(0))
    return with_prev.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.datediff("prev_max", "flight_date") > late_after_days).cast("long")
        .alias("late_lines"),
        F.coalesce(F.max(lag), F.lit(0)).cast("int").alias("max_lag_days"),
    )


def cells_unpivot(flights: DataFrame) -> DataFrame:
    """Every non-null stored cell as ``key, family, qualifier, value`` (text).

    The four column groups are expanded with ``inline`` in the same task as
    the scan; a column in two groups yields two cells.
    """
    cells = [
        F.struct(F.lit(group).alias("family"), F.lit(c).alias("qualifier"),
                 F.col(c).cast("string").alias("value"))
        for group, cols in COLUMN_GROUPS.items() for c in cols
    ]
    return (
        flights.select("key", F.inline(F.array(*cells)))
        .where(F.col("value").isNotNull())
    )


def infer_column_types(legs: DataFrame, columns: list[str] = RAW_COLUMNS) -> dict[str, str]:
    """The narrowest type of each text column over the whole input.

    ``int`` when every present value is an integer in 32-bit range, ``bigint``
    when it is one beyond that, ``double`` when every value is a number, else
    ``string``. NA and empty count as missing. One aggregation, one row back.
    """
    aggs = []
    for c in columns:
        v = F.when(F.trim(F.col(c)).isin("", "NA"), None).otherwise(F.trim(F.col(c)))
        present = v.isNotNull()
        integral = v.rlike(_INTEGER_TEXT)
        # Casts run only on text the patterns accept, so none of them fails.
        aggs += [
            F.bool_and(~present | (integral & F.when(integral, v.try_cast("int")).isNotNull()))
            .alias(f"{c}__int"),
            F.bool_and(~present | (integral & F.when(integral, v.try_cast("bigint")).isNotNull()))
            .alias(f"{c}__bigint"),
            F.bool_and(~present | v.rlike(_DECIMAL_TEXT)).alias(f"{c}__double"),
        ]
    row = legs.agg(*aggs).first()
    types = {}
    for c in columns:
        if row[f"{c}__int"] is not False:
            types[c] = "int"
        elif row[f"{c}__bigint"]:
            types[c] = "bigint"
        elif row[f"{c}__double"]:
            types[c] = "double"
        else:
            types[c] = "string"
    return types


def raw_legs_inferred(legs: DataFrame) -> DataFrame:
    """Raw lines with every column cast to its inferred type; NA and empty become NULL.

    Stray header lines (``Year`` holding the text ``Year``) are left out, as
    they would otherwise turn every column into text.
    """
    body = legs.where(F.col("Year").isNull() | (F.col("Year") != "Year"))
    types = infer_column_types(body)
    cols = []
    for c in RAW_COLUMNS:
        v = F.when(F.trim(F.col(c)).isin("", "NA"), None).otherwise(F.col(c))
        cols.append((v if types[c] == "string" else F.trim(v).cast(types[c])).alias(c))
    return body.select("ingest_seq", "source_file", *cols)


# ---------------------------------------------------------------- DuckDB statements

NULL_FRACTION_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"COUNT(*) FILTER (WHERE {c} IS NULL OR trim({c}) IN ('', 'NA')) / COUNT(*) AS null_fraction "
    f"FROM flight_legs HAVING COUNT(*) > 0"
    for c in RAW_COLUMNS
) + " ORDER BY null_fraction DESC, column_name"

TABLE_COUNT_FIRST_KEY_SQL = f"""
SELECT COUNT(*) AS row_count, MIN(key) AS first_key FROM ({STORED_FLIGHTS_SQL})"""

DATASET_SUMMARY_SQL = f"""
WITH p AS ({PARSED_LEGS_SQL}), f AS ({STORED_FLIGHTS_SQL})
SELECT (SELECT COUNT(*) FROM p) AS raw_lines,
       (SELECT COUNT(*) FROM p WHERE reason IS NULL) AS valid_lines,
       (SELECT COUNT(*) FROM f) AS stored_flights,
       29 AS column_count,
       (SELECT MIN(flight_date) FROM p WHERE reason IS NULL) AS first_date,
       (SELECT MAX(flight_date) FROM p WHERE reason IS NULL) AS last_date,
       (SELECT COUNT(DISTINCT UniqueCarrier) FROM f) AS carriers,
       (SELECT COUNT(DISTINCT TailNum) FROM f) AS aircraft,
       (SELECT COUNT(DISTINCT a) FROM (SELECT Origin AS a FROM f UNION ALL SELECT Dest FROM f)) AS airports
"""

KEY_COLLISION_AUDIT_SQL = f"""
SELECT key, COUNT(*) AS lines,
       COUNT(DISTINCT (UniqueCarrier, Origin, CRSDepTime)) AS legs,
       COUNT(DISTINCT CASE WHEN UniqueCarrier IN ('NA', '') THEN NULL ELSE UniqueCarrier END) AS carriers,
       COUNT(DISTINCT (UniqueCarrier, Origin, CRSDepTime)) - 1 AS lost_legs
FROM (
  SELECT CAST(_n AS VARCHAR) || '::' || CAST(_y AS VARCHAR) || '/' || CAST(_m AS VARCHAR)
           || '/' || CAST(_d AS VARCHAR) AS key, UniqueCarrier, Origin, CRSDepTime
  FROM ({PARSED_LEGS_SQL}) WHERE reason IS NULL)
GROUP BY key HAVING COUNT(DISTINCT (UniqueCarrier, Origin, CRSDepTime)) >= 2
"""

DUPLICATE_LEGS_REPORT_SQL = f"""
SELECT MIN(ingest_seq) AS first_seq, MAX(ingest_seq) AS last_seq, COUNT(*) AS copies,
       COUNT(DISTINCT source_file) AS files
FROM flight_legs GROUP BY {', '.join(RAW_COLUMNS)} HAVING COUNT(*) >= 2
"""

LATE_LEGS_REPORT_SQL = f"""
SELECT source_file, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE prev_max - flight_date > 7) AS late_lines,
       CAST(COALESCE(MAX(greatest(prev_max - flight_date, 0)), 0) AS INTEGER) AS max_lag_days
FROM (
  SELECT source_file, flight_date,
         MAX(flight_date) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM ({VALID_LEGS_SQL}))
GROUP BY source_file
"""

CELLS_UNPIVOT_SQL = f"WITH flights AS ({STORED_FLIGHTS_SQL})\n" + " UNION ALL ".join(
    f"SELECT key, '{group}' AS family, '{c}' AS qualifier, CAST({c} AS VARCHAR) AS value "
    f"FROM flights WHERE {c} IS NOT NULL"
    for group, cols in COLUMN_GROUPS.items() for c in cols
)
