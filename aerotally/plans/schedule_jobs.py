"""Runnable jobs over the timetable of the stored flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.operators import schedule
from aerotally.plans.flight_reports import busiest_origin_code, flights_from
from aerotally.sources.tables import stored


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connections offered and missed at every airport."""
    return schedule.missed_connections(flights_from(spark, data_dir))


def rebooking_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next flight for the passengers of every cancelled one."""
    return schedule.rebooking_options(flights_from(spark, data_dir))


def delay_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flight in which every late departure's delay began."""
    return schedule.delay_origins(flights_from(spark, data_dir))


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How soon every airport can be reached from the busiest one, from the first flight date on."""
    flights = stored(flights_from(spark, data_dir), "earliest_arrivals")
    source = busiest_origin_code(flights)
    start = flights.agg(F.min(F.make_date("Year", "Month", "DayofMonth"))).first()[0]
    return schedule.earliest_arrivals(flights, source, start)
