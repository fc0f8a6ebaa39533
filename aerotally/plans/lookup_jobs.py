"""Runnable lookup, filter and profiling jobs over the flight tables.

Lookups that need an argument take it from the data: the smallest stored key
(and its flight number and date), flight number 1, or the busiest origin.
Finding those is a one-row aggregate; only that row reaches the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.operators import lookups, profiling
from aerotally.plans.flight_reports import busiest_origin_code, flights_from
from aerotally.sources.tables import read_table


def _smallest_key(flights: DataFrame) -> tuple[str, int, dt.date] | None:
    row = flights.agg(F.min("key").alias("k")).first()
    if row is None or row["k"] is None:
        return None
    key = row["k"]
    num, date = key.split("::")
    y, m, d = (int(p) for p in date.split("/"))
    return key, int(num), dt.date(y, m, d)


def flight_by_number_and_date(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = flights_from(spark, data_dir)
    first = _smallest_key(flights)
    if first is None:
        return lookups.flight_info(flights.limit(0))
    return lookups.flight_by_number_and_date(flights, first[1], first[2])


def flight_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = flights_from(spark, data_dir)
    first = _smallest_key(flights)
    if first is None:
        return lookups.flight_info(flights.limit(0))
    return lookups.flight_by_key(flights, first[0])


def flights_by_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.flights_by_number(flights_from(spark, data_dir), 1)


def flights_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = flights_from(spark, data_dir)
    first = _smallest_key(flights)
    if first is None:
        return lookups.flight_info(flights.limit(0))
    return lookups.flights_by_date(flights, first[2])


def flights_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.flights_list(flights_from(spark, data_dir))


def dataset_head(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.dataset_head(flights_from(spark, data_dir), 10)


def filter_key_regex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights of January 2019, found by a search on the key text."""
    return lookups.filter_key_regex(flights_from(spark, data_dir), "::2019/1/")


def filter_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.filter_flag(flights_from(spark, data_dir), "Cancelled")


def filter_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = flights_from(spark, data_dir)
    airport = busiest_origin_code(flights)
    if airport is None:
        return lookups.filter_airport(flights.limit(0), "none")
    return lookups.filter_airport(flights, airport)


def flight_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight 1 from March to May 2019."""
    return lookups.flight_history(
        flights_from(spark, data_dir), 1, dt.date(2019, 3, 1), dt.date(2019, 5, 31))


def batch_flight_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return lookups.answer_requests(
        read_table(spark, data_dir, "lookup_requests"), flights_from(spark, data_dir))


def null_fraction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_fraction_profile(read_table(spark, data_dir, "flight_legs"))


def table_count_first_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_count_first_key(flights_from(spark, data_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    legs = read_table(spark, data_dir, "flight_legs")
    return profiling.dataset_summary(legs, flights_from(spark, data_dir))


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.key_collision_audit(read_table(spark, data_dir, "flight_legs"))


def duplicate_legs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_legs_report(read_table(spark, data_dir, "flight_legs"))


def late_legs_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.late_legs_report(read_table(spark, data_dir, "flight_legs"))


def cells_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.cells_unpivot(flights_from(spark, data_dir))


def raw_legs_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.raw_legs_inferred(read_table(spark, data_dir, "flight_legs"))
