"""Column-level preparation steps and the column-group view of the flight table.

The wide-column layout files each column under one of four groups (a column
may sit in two). Parquet prunes columns on its own, so the stored table is
flat; these helpers give the grouped view, or one group's columns, on request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.functions.parsing import flight_key
from aerotally.schema import CAUSE_COLUMNS, COLUMN_GROUPS, DROPPED_COLUMNS, STORED_COLUMNS


def drop_unused_columns(df: DataFrame, drop_key_parts: bool = False) -> DataFrame:
    """Drops CancellationCode, TaxiIn and TaxiOut (and the key parts when asked)."""
    cols = list(DROPPED_COLUMNS)
    if drop_key_parts:
        cols += ["FlightNum", "Year", "Month", "DayofMonth"]
    return df.drop(*cols)


def fill_delay_causes(df: DataFrame) -> DataFrame:
    """Missing delay-cause minutes become 0; arrival and departure delays stay missing."""
    return df.fillna(0, subset=CAUSE_COLUMNS)


def flight_key_build(df: DataFrame) -> DataFrame:
    """Adds ``key`` (``FlightNum::Year/Month/DayofMonth``, unpadded) as the first column."""
    key = flight_key(F.col("FlightNum"), F.col("Year"), F.col("Month"), F.col("DayofMonth"))
    return df.select(key.alias("key"), *[c for c in df.columns if c != "key"])


def duplicate_columns(df: DataFrame) -> DataFrame:
    """Appends DestRep, DistanceRep and TailNumRep, copies filed under a second group."""
    return df.withColumns({
        "DestRep": F.col("Dest"), "DistanceRep": F.col("Distance"), "TailNumRep": F.col("TailNum")})


def column_groups(df: DataFrame, groups: dict[str, list[str]] = COLUMN_GROUPS) -> DataFrame:
    """``key`` plus one struct column per group holding that group's columns."""
    return df.select("key", *[
        F.struct(*[F.col(c) for c in cols]).alias(group) for group, cols in groups.items()])


def table_scan(flights: DataFrame, group: str | None = None,
               columns: list[str] | None = None) -> DataFrame:
    """The whole table, one group's columns, or named columns, always with the key."""
    if group is not None:
        if group not in COLUMN_GROUPS:
            raise ValueError(f"group must be one of {list(COLUMN_GROUPS)}, got {group!r}")
        return flights.select("key", *COLUMN_GROUPS[group])
    if columns is not None:
        unknown = [c for c in columns if c not in STORED_COLUMNS]
        if unknown:
            raise ValueError(f"unknown columns {unknown}")
        return flights.select("key", *[c for c in columns if c != "key"])
    return flights
