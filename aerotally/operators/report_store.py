"""Stored answers of the flight report endpoints, replaced together after each load.

Each refresh writes every report into a new version folder and then creates
a commit marker named after that version. Creating a file is atomic, and
readers only follow the newest committed version, so a reader sees either
all reports of the previous load or all of the new one, never a mix. Old
versions stay readable until someone removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.functions.parsing import hour_of_day, zero_if_null
from aerotally.functions.ranking import ranked
from aerotally.operators import reports
from aerotally.sources.tables import stored

# The endpoint reports that each refresh stores, in order.
REPORT_NAMES = [
    "top_aircraft_by_distance", "flights_per_aircraft", "top_aircraft_by_departure_delay",
    "top_aircraft_by_arrival_delay", "delay_minutes_by_cause", "delayed_flights_by_cause",
    "cancellations_by_airport", "diversions_by_airport", "traffic_by_day_of_week",
    "traffic_by_day_of_month", "traffic_by_month", "airport_traffic_by_hour",
]


# The groups that the reports count by, all taken from one reading of the flights.
GROUPS = ["tail_num", "airport", "origin_airport", "day_of_week", "day_of_month", "month_of_year", "departure_hour", "arrival_hour"]
GROUPING_SETS = {
    "aircraft": ["tail_num"], "destinations": ["airport"], "weekdays": ["day_of_week"], "days": ["day_of_month"],
    "months": ["month_of_year"], "departures": ["origin_airport", "departure_hour"], "arrivals": ["airport", "arrival_hour"],
    "all": [],
}


def endpoint_summary(flights: DataFrame) -> DataFrame:
    """Every total that the endpoint reports need, for all their groups in one aggregation.

    Grouping sets count each flight under its aircraft, its airports, its day and so on, combined
    in every task before the shuffle. ``grouping`` tells the sets apart. The result has a few rows per
    aircraft and airport, however many flights there are.
    """
    groups = flights.select(
        "*", reports.tail_group(), F.col("Dest").alias("airport"), F.col("Origin").alias("origin_airport"),
        F.col("DayOfWeek").alias("day_of_week"), F.col("DayofMonth").alias("day_of_month"),
        F.col("Month").alias("month_of_year"), hour_of_day(F.col("DepTime")).alias("departure_hour"),
        hour_of_day(F.col("ArrTime")).alias("arrival_hour"))

    def total(value: Column) -> Column:
        return F.sum(zero_if_null(value).cast("long"))

    return groups.groupingSets([[F.col(c) for c in s] for s in GROUPING_SETS.values()], *GROUPS).agg(
        F.grouping_id().alias("grouping"), F.count("*").alias("flights"), total(F.col("Distance")).alias("total_distance"),
        total(F.abs("DepDelay")).alias("departure_delay"), total(F.col("ArrDelay")).alias("arrival_delay"),
        F.count_if(F.col("Cancelled") == 1).alias("cancelled_flights"), F.count_if(F.col("Diverted") == 1).alias("diverted_flights"),
        # A round trip to the same airport is one movement, counted at departure.
        F.count_if(~F.col("Origin").eqNullSafe(F.col("Dest"))).alias("from_elsewhere"), *reports.cause_measures())


def endpoint_reports(summary: DataFrame) -> dict[str, DataFrame]:
    """The twelve endpoint reports, each without optional parameters, from :func:`endpoint_summary`.

    The hourly report is for the origin airport with the most flights. The summary is read several
    times, so it should be stored.
    """
    def part(name: str) -> DataFrame:
        absent = sum(1 << i for i, c in enumerate(reversed(GROUPS)) if c not in GROUPING_SETS[name])
        return summary.where(F.col("grouping") == absent)

    def by(name: str, group: str, measure: str, column: str = "", k: int | None = None) -> DataFrame:
        counts = part(name).select(group, F.col(measure).alias(column or measure))
        return ranked(counts, column or measure, group, k)

    causes = reports.cause_rows(part("all"))
    departures = part("departures").where("origin_airport is not null")
    busiest = ranked(departures.groupBy("origin_airport").agg(F.sum("flights").alias("flights")), "flights", "origin_airport", 1).first()
    airport = F.lit(busiest["origin_airport"] if busiest else None)
    hours = departures.where(F.col("origin_airport") == airport).select(F.col("departure_hour").alias("hour_of_day"), "flights").union(
        part("arrivals").where((F.col("airport") == airport) & (F.col("from_elsewhere") > 0)).select("arrival_hour", "from_elsewhere"))
    return {
        "top_aircraft_by_distance": by("aircraft", "tail_num", "total_distance", k=30),
        "flights_per_aircraft": by("aircraft", "tail_num", "flights"),
        "top_aircraft_by_departure_delay": by("aircraft", "tail_num", "departure_delay", "delay_minutes", 10),
        "top_aircraft_by_arrival_delay": by("aircraft", "tail_num", "arrival_delay", "delay_minutes", 10),
        "delay_minutes_by_cause": ranked(causes.select("cause", "delay_minutes"), "delay_minutes", "cause"),
        "delayed_flights_by_cause": ranked(causes.select("cause", "flights"), "flights", "cause"),
        "cancellations_by_airport": by("destinations", "airport", "cancelled_flights").where("cancelled_flights > 0"),
        "diversions_by_airport": by("destinations", "airport", "diverted_flights").where("diverted_flights > 0"),
        "traffic_by_day_of_week": by("weekdays", "day_of_week", "flights"),
        "traffic_by_day_of_month": by("days", "day_of_month", "flights"),
        "traffic_by_month": by("months", "month_of_year", "flights"),
        "airport_traffic_by_hour": ranked(hours.groupBy("hour_of_day").agg(F.sum("flights").alias("flights")), "flights", "hour_of_day"),
    }


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def refresh_reports(spark: SparkSession, flights: DataFrame, root: str) -> str:
    """Writes all reports as a new version and commits it; returns the version name.

    The flights are read once, whatever the number of reports.
    """
    version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    summary = stored(endpoint_summary(flights), "endpoint-summary")
    for name, report in endpoint_reports(summary).items():
        report.write.parquet(f"{root}/versions/{version}/{name}")
    fs, marker = _fs(spark, f"{root}/_commits/{version}")
    fs.create(marker, False).close()
    return version


def current_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed version, or None before the first refresh."""
    fs, commits = _fs(spark, f"{root}/_commits")
    if not fs.exists(commits):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(commits)]
    return max(names) if names else None


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One report of the newest committed version."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed reports under {root}")
    return spark.read.parquet(f"{root}/versions/{version}/{name}")


def report_sizes(spark: SparkSession, root: str) -> DataFrame:
    """``report, rows`` for every report of the newest committed version."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed reports under {root}")
    parts = [
        spark.read.parquet(f"{root}/versions/{version}/{name}").agg(
            F.lit(name).alias("report"), F.count(F.lit(1)).alias("rows"))
        for name in REPORT_NAMES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return ranked(out, "rows", "report")


# ---------------------------------------------------------------- DuckDB statements

_REPORT_SQL = {
    "top_aircraft_by_distance": reports.TOP_AIRCRAFT_BY_DISTANCE_SQL,
    "flights_per_aircraft": reports.FLIGHTS_PER_AIRCRAFT_SQL,
    "top_aircraft_by_departure_delay": reports.TOP_AIRCRAFT_BY_DEPARTURE_DELAY_SQL,
    "top_aircraft_by_arrival_delay": reports.TOP_AIRCRAFT_BY_ARRIVAL_DELAY_SQL,
    "delay_minutes_by_cause": reports.DELAY_MINUTES_BY_CAUSE_SQL,
    "delayed_flights_by_cause": reports.DELAYED_FLIGHTS_BY_CAUSE_SQL,
    "cancellations_by_airport": reports.CANCELLATIONS_BY_AIRPORT_SQL,
    "diversions_by_airport": reports.DIVERSIONS_BY_AIRPORT_SQL,
    "traffic_by_day_of_week": reports.TRAFFIC_BY_DAY_OF_WEEK_SQL,
    "traffic_by_day_of_month": reports.TRAFFIC_BY_DAY_OF_MONTH_SQL,
    "traffic_by_month": reports.TRAFFIC_BY_MONTH_SQL,
    "airport_traffic_by_hour": reports.AIRPORT_TRAFFIC_BY_HOUR_SQL,
}

REPORT_SIZES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, COUNT(*) AS rows FROM ({sql})" for name, sql in _REPORT_SQL.items()
)
