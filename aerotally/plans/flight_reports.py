"""Runnable report jobs: read the raw flight lines, derive the stored flights, report.

Each job takes a session and the folder holding the input tables and returns
a lazy DataFrame. Where a stored flight table already exists, the operators in
:mod:`aerotally.operators.reports` run on ``spark.read.parquet(table)`` instead,
which skips the parsing and deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerotally.operators import reports
from aerotally.operators.ingest import latest_per_key, stored_flights, valid_legs
from aerotally.sources.tables import read_table


def flights_from(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored flights derived from the ``flight_legs`` table in ``data_dir``."""
    return stored_flights(read_table(spark, data_dir, "flight_legs"))


def busiest_origin_code(flights: DataFrame) -> str | None:
    """The origin with the most stored flights; a one-row result, safe to collect."""
    row = reports.busiest_origin(flights).first()
    return row["airport"] if row else None


def top_aircraft_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_aircraft_by_distance(flights_from(spark, data_dir))


def top_aircraft_by_distance_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_aircraft_by_distance_per_year(flights_from(spark, data_dir))


def flights_per_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flights_per_aircraft(flights_from(spark, data_dir))


def top_aircraft_by_departure_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_aircraft_by_departure_delay(flights_from(spark, data_dir))


def top_aircraft_by_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_aircraft_by_arrival_delay(flights_from(spark, data_dir))


def aircraft_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.aircraft_scorecard(flights_from(spark, data_dir))


def delay_minutes_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_minutes_by_cause(flights_from(spark, data_dir))


def delayed_flights_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delayed_flights_by_cause(flights_from(spark, data_dir))


def delay_causes_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_causes_unpivot(flights_from(spark, data_dir))


def delay_cause_minutes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_cause_minutes_by_month(flights_from(spark, data_dir))


def cancellations_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cancellations_by_airport(flights_from(spark, data_dir))


def diversions_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.diversions_by_airport(flights_from(spark, data_dir))


def flights_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flights_by_airport(flights_from(spark, data_dir))


def delays_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delays_by_airport(flights_from(spark, data_dir))


def cancellation_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = latest_per_key(valid_legs(read_table(spark, data_dir, "flight_legs")))
    return reports.cancellation_causes(latest)


def airport_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.airport_scorecard(flights_from(spark, data_dir))


def traffic_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.traffic_by_day_of_week(flights_from(spark, data_dir))


def traffic_by_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.traffic_by_day_of_month(flights_from(spark, data_dir))


def traffic_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.traffic_by_month(flights_from(spark, data_dir))


def airport_traffic_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly movements at the busiest origin airport."""
    return reports.traffic_by_hour_at_busiest_origin(flights_from(spark, data_dir))


def busiest_hour_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.busiest_hour_per_airport(flights_from(spark, data_dir))


def daily_traffic_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_traffic_calendar(flights_from(spark, data_dir))


def airport_disruption_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.airport_disruption_days(flights_from(spark, data_dir))


def carrier_delay_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.carrier_delay_scorecard(flights_from(spark, data_dir))


def delay_by_scheduled_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.delay_by_scheduled_hour(flights_from(spark, data_dir))


def traffic_by_hour_and_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movements per carrier and hour at the busiest origin airport."""
    return reports.traffic_by_hour_and_carrier(flights_from(spark, data_dir))
