"""Approximate answers with stated error bounds, for volumes where exact ones cost too much."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.functions.frequent import heavy_hitters
from aerotally.operators.reports import tail_group


def approx_top_aircraft_by_flights(flights: DataFrame, support: float = 1 / 100,
                                   error: float = 1 / 1000) -> DataFrame:
    """The most active aircraft from one pass with bounded memory.

    Every aircraft with more than ``support`` of all flights appears, at most
    ``1/support`` rows come back, and ``approx_flights`` is at most
    ``error`` of all flights above the true count (never below it).
    """
    items = flights.select(tail_group().alias("item"))
    return heavy_hitters(items, support, error).select(
        F.col("item").alias("tail_num"), F.col("approx_count").alias("approx_flights"))


def approx_distinct_aircraft_per_airport(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct tail numbers per departure airport from HyperLogLog++ sketches.

    With a relative standard deviation of 1%, an error above 5% is a
    five-sigma event.
    """
    return flights.where(F.col("Origin").isNotNull()).groupBy(
        F.col("Origin").alias("airport")).agg(
        F.approx_count_distinct("TailNum", rsd).cast("long").alias("approx_aircraft"))


def approx_arrival_delay_median_by_airport(flights: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median arrival delay per destination with rank error at most ``n / accuracy``."""
    landed = flights.where(F.col("ArrDelay").isNotNull())
    return landed.groupBy(F.col("Dest").alias("airport")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("ArrDelay", 0.5, accuracy).cast("int").alias("median_delay"),
    )
