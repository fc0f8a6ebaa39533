"""Runnable network, rotation and approximate-report jobs over the stored flights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerotally.operators import approx, network
from aerotally.plans.flight_reports import busiest_origin_code, flights_from


def airport_hops_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest flights from the busiest origin airport to every reachable airport."""
    flights = flights_from(spark, data_dir)
    hub = busiest_origin_code(flights)
    if hub is None:
        return spark.createDataFrame([], "airport string, hops int, via string")
    return network.hops_from(flights, hub)


def route_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.pagerank(flights_from(spark, data_dir))


def aircraft_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.aircraft_rotations(flights_from(spark, data_dir))


def aircraft_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.aircraft_utilisation(flights_from(spark, data_dir))


def approx_top_aircraft_by_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_aircraft_by_flights(flights_from(spark, data_dir))


def approx_distinct_aircraft_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_aircraft_per_airport(flights_from(spark, data_dir))


def approx_arrival_delay_median_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_arrival_delay_median_by_airport(flights_from(spark, data_dir))
