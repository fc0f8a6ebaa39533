"""What deliveries changed in the flight table, and how two loads of it differ."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.functions.scans import value_before
from aerotally.operators.ingest import STORED_FLIGHTS_SQL, VALID_LEGS_SQL, valid_legs
from aerotally.operators.prepared import PREPARED_BULK_LOAD_SQL
from aerotally.schema import STORED_COLUMNS
from aerotally.sources.tables import stored

# Columns that a later line with the same key can change.
CHANGING_COLUMNS = STORED_COLUMNS[STORED_COLUMNS.index("DayOfWeek"):STORED_COLUMNS.index("seq")]
FLAGS = ("Cancelled", "Diverted")


def change_log(legs: DataFrame) -> DataFrame:
    """One row per value that a later line changed in a stored flight.

    Valid lines with one key form a chain in the order of ``ingest_seq``; each is compared
    with the line before it, column by column, by stored value (null equals null only). A line
    re-sent unchanged gives no rows, but the next one is compared with it. The last
    ``new_value`` of a key and column is the value that the flight table holds.

    The chain is read along one order of all lines by key and number, cut into ranges of even
    size, so a key with very many lines is spread over many tasks.
    """
    # Stored once, as finding even ranges reads the lines an additional time.
    lines = stored(valid_legs(legs).select("key", "seq", *CHANGING_COLUMNS), "valid-lines").select(
        "key", "seq", F.struct("key", "seq", *CHANGING_COLUMNS).alias("line"))
    chained = value_before(lines, ["key", "seq"], "line", "before").where("before.key = key")
    values = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"before.{c}").cast("string").alias("old_value"),
                 F.col(f"line.{c}").cast("string").alias("new_value")) for c in CHANGING_COLUMNS])
    changed = F.filter(values, lambda v: ~v.old_value.eqNullSafe(v.new_value))
    return chained.select("key", "seq", F.col("before.seq").alias("previous_seq"), F.explode(changed).alias("change")).select(
        F.col("seq").alias("ingest_seq"), "change.column_name", "key", "previous_seq", "change.old_value", "change.new_value")


def _same(c: str) -> Column:
    left, right = F.col(f"l.{c}"), F.col(f"r.{c}")
    if c in FLAGS:
        left, right = (F.coalesce(v >= 1, F.lit(False)) for v in (left, right))
    return left.eqNullSafe(right)


def compare_loads(left: DataFrame, right: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Every key of two flight tables with its ``status`` and the names of its ``differing`` columns.

    ``status`` is ``only_`` and the table's name when one table lacks the key (``differing`` is
    null then), else ``same`` or ``different``. All columns but ``seq`` are compared by value, null
    equal to null; ``Cancelled`` and ``Diverted`` as flags, where missing means no.
    """
    differing = F.filter(F.array(*[F.when(~_same(c), F.lit(c)) for c in left.columns if c not in ("key", "seq")]),
                         lambda c: c.isNotNull())
    joined = left.alias("l").join(right.alias("r"), F.col("l.key") == F.col("r.key"), "full")
    status = (
        F.when(F.col("r.key").isNull(), f"only_{names[0]}").when(F.col("l.key").isNull(), f"only_{names[1]}")
        .when(F.size(differing) == 0, "same").otherwise("different"))
    return joined.select(
        F.coalesce("l.key", "r.key").alias("key"), status.alias("status"),
        F.when(F.col("l.key").isNotNull() & F.col("r.key").isNotNull(), differing).alias("differing"))


def keys_by_status(compared: DataFrame) -> DataFrame:
    """``status, keys``: how many keys :func:`compare_loads` found in each state."""
    return compared.groupBy("status").agg(F.count("*").alias("keys"))


def differences_by_column(compared: DataFrame) -> DataFrame:
    """``column_name, flights``: how many flights of both tables differ in each column, 0 included."""
    counts = [F.count_if(F.array_contains("differing", c)).alias(c) for c in STORED_COLUMNS if c not in ("key", "seq")]
    return compared.agg(*counts).unpivot([], [c for c in STORED_COLUMNS if c not in ("key", "seq")], "column_name", "flights")


# ---------------------------------------------------------------- DuckDB statements

CHANGE_LOG_SQL = f"""
WITH lines AS (
  SELECT key, seq, {', '.join(f'CAST({c} AS VARCHAR) AS {c}' for c in CHANGING_COLUMNS)} FROM ({VALID_LEGS_SQL}))
SELECT ingest_seq, column_name, key, previous_seq, old_value, new_value
FROM (
""" + "\nUNION ALL\n".join(f"""
  SELECT seq AS ingest_seq, '{c}' AS column_name, key, lag(seq) OVER w AS previous_seq, lag({c}) OVER w AS old_value,
         {c} AS new_value
  FROM lines WINDOW w AS (PARTITION BY key ORDER BY seq)""" for c in CHANGING_COLUMNS) + """)
WHERE previous_seq IS NOT NULL AND old_value IS DISTINCT FROM new_value
"""


def _duck_differs(c: str) -> str:
    if c in FLAGS:
        return f"CAST(COALESCE(l.{c} >= 1, FALSE) <> COALESCE(p.{c} >= 1, FALSE) AS INTEGER)"
    return f"CAST(l.{c} IS DISTINCT FROM p.{c} AS INTEGER)"


LOAD_RECONCILIATION_SQL = f"""
SELECT key, CASE WHEN n IS NOT NULL THEN if(n = 0, 'same', 'different')
                 WHEN in_legs THEN 'only_legs' ELSE 'only_prepared' END AS status, n AS different_columns
FROM (
  SELECT COALESCE(l.key, p.key) AS key, l.key IS NOT NULL AS in_legs,
         CASE WHEN l.key IS NOT NULL AND p.key IS NOT NULL
              THEN {' + '.join(_duck_differs(c) for c in STORED_COLUMNS if c not in ('key', 'seq'))} END AS n
  FROM ({STORED_FLIGHTS_SQL}) l FULL JOIN ({PREPARED_BULK_LOAD_SQL}) p ON l.key = p.key)
"""
