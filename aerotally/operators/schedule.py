"""Connections over the timetable: missed ones, rebookings, spreading delays, earliest arrivals.

Clock times are local ``hhmm``, 2400 being midnight. A flight leaves on its flight date
and lands that day, or the next one when it would otherwise land more than twelve hours
before it leaves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotally.functions.parsing import minutes_of_day
from aerotally.operators.ingest import STORED_FLIGHTS_SQL
from aerotally.operators.network import PLACEHOLDER_TAIL
from aerotally.schema import DELAY_THRESHOLD_MINUTES
from aerotally.sources.tables import stored

DAY = 24 * 60
# Scheduled minutes between landing and leaving that make a connection.
SHORTEST_CONNECTION, LONGEST_CONNECTION = 45, 180


def _clock(hhmm: str) -> Column:
    return F.pmod(minutes_of_day(F.col(hhmm)), F.lit(DAY))


def timetable(flights: DataFrame) -> DataFrame:
    """Adds ``departs`` and ``lands``: scheduled minutes since 1970, null where a clock time is missing."""
    day = F.unix_date(F.make_date("Year", "Month", "DayofMonth")).cast("long") * DAY
    leaves, arrives = _clock("CRSDepTime"), _clock("CRSArrTime")
    next_day = F.when(leaves - arrives > DAY // 2, DAY).otherwise(0)
    return flights.withColumns({"departs": day + leaves, "lands": day + arrives + next_day})


def missed_connections(flights: DataFrame) -> DataFrame:
    """``airport, connections, missed, missed_share``: scheduled connections and those that broke.

    A connection is a flight that lands and one that leaves 45 to 180 minutes later for
    another airport than the first came from. It is missed when the first has no arrival
    delay on record, the second was cancelled, or the first came in after the second left.

    Pairs are never listed one by one. Flights with equal times count once with their number,
    so the work at a hub grows with the minutes of a day and not with the square of its
    flights. Return trips are counted the same way and taken off.
    """
    legs = stored(timetable(flights).where(
        "Origin is not null and Dest is not null and departs is not null and lands is not null").select(
        "Origin", "Dest", "departs", "lands", "ArrDelay", "DepDelay", "Cancelled"), "timetable")
    arrivals = legs.select(
        F.col("Dest").alias("airport"), F.col("Origin").alias("other"), "lands",
        (F.col("lands") + F.col("ArrDelay")).alias("landed"))
    departures = legs.select(
        F.col("Origin").alias("airport"), F.col("Dest").alias("other"), "departs",
        F.when(F.col("Cancelled") == 0, F.col("departs") + F.coalesce("DepDelay", F.lit(0))).alias("left"))
    span = LONGEST_CONNECTION - SHORTEST_CONNECTION + 1

    def pairs(places: list[str], sign: int) -> DataFrame:
        """Connections by airport; those that agree in ``places``, within time slots as long as the span."""
        first_slot, last_slot = (
            F.floor((F.col("lands") + m) / span) for m in (SHORTEST_CONNECTION, LONGEST_CONNECTION))
        ins = arrivals.groupBy(*places, "lands", "landed").agg(F.count("*").alias("ins")).withColumn(
            "slot", F.explode(F.sequence(first_slot, last_slot)))
        outs = departures.groupBy(*places, "departs", "left").agg(F.count("*").alias("outs")).withColumn(
            "slot", F.floor(F.col("departs") / span))
        number = sign * F.col("ins") * F.col("outs")
        caught = F.coalesce(F.col("landed") <= F.col("left"), F.lit(False))
        return ins.join(outs, [*places, "slot"]).where(
            (F.col("departs") - F.col("lands")).between(SHORTEST_CONNECTION, LONGEST_CONNECTION)).groupBy("airport").agg(
            F.sum(number).alias("connections"), F.sum(F.when(caught, 0).otherwise(number)).alias("missed"))

    total = pairs(["airport"], 1).unionByName(pairs(["airport", "other"], -1)).groupBy("airport").agg(
        F.sum("connections").alias("connections"), F.sum("missed").alias("missed"))
    return total.where("connections > 0").withColumn("missed_share", F.col("missed") / F.col("connections"))


def rebooking_options(flights: DataFrame) -> DataFrame:
    """``key, next_key, wait_minutes``: for every cancelled flight the next one on its route.

    The next flight runs (neither cancelled nor diverted), leaves later by schedule and may
    be on any later date; among several at one time the first key counts. Both columns are
    null if there is none, or if the cancelled flight lacks an airport or its departure time.

    The search stays within a route's day; later days are looked up in a table of the first
    flight of each, so a busy route is spread over its days.
    """
    legs = stored(timetable(flights).select(
        "key", "Origin", "Dest", F.make_date("Year", "Month", "DayofMonth").alias("day"), "departs", "Cancelled",
        F.when((F.col("Cancelled") == 0) & (F.col("Diverted") == 0) & F.col("departs").isNotNull(),
               F.struct("departs", "key")).alias("option")), "timetable")
    route = ["Origin", "Dest"]
    later_today = Window.partitionBy(*route, "day").orderBy(F.desc("departs")).rangeBetween(Window.unboundedPreceding, -1)
    later_days = Window.partitionBy(*route).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    known = legs.where("Origin is not null and Dest is not null")
    first = known.groupBy(*route, "day").agg(F.min("option").alias("first")).withColumn(
        "then", F.min("first").over(later_days)).drop("first")
    today = legs.withColumn("today", F.min("option").over(later_today)).where("Cancelled = 1")
    option = F.when(F.col("departs").isNotNull() & F.col("Origin").isNotNull() & F.col("Dest").isNotNull(),
                    F.coalesce("today", "then"))
    return today.join(first, [*route, "day"], "left").withColumn("next", option).select(
        "key", F.col("next.key").alias("next_key"), (F.col("next.departs") - F.col("departs")).alias("wait_minutes"))


def delay_origins(flights: DataFrame) -> DataFrame:
    """``key, root_key, legs_back``: the flight of the same aircraft and day where a late departure began.

    A flight takes over a delay when it leaves late from where the aircraft's flight just
    before it arrived late. Going back ends at the first flight that took over none. The
    window holds one aircraft-day, a handful of flights.
    """
    legs = flights.where(
        F.col("TailNum").isNotNull() & (F.col("TailNum") != PLACEHOLDER_TAIL)
        & (F.col("Cancelled") == 0) & F.col("CRSDepTime").isNotNull())
    day = Window.partitionBy("TailNum", "Year", "Month", "DayofMonth").orderBy("CRSDepTime", "key")
    late = F.col("DepDelay") >= DELAY_THRESHOLD_MINUTES
    taken_over = F.coalesce(
        late & (F.lag("ArrDelay").over(day) >= DELAY_THRESHOLD_MINUTES) & (F.lag("Dest").over(day) == F.col("Origin")),
        F.lit(False))
    root = F.last(F.when(~F.col("taken_over"), F.struct("place", "key")), ignorenulls=True).over(
        day.rowsBetween(Window.unboundedPreceding, 0))
    return legs.withColumns({"taken_over": taken_over, "place": F.row_number().over(day)}).withColumn("root", root).where(
        late).select("key", F.col("root.key").alias("root_key"), (F.col("place") - F.col("root.place")).alias("legs_back"))


def earliest_arrivals(flights: DataFrame, source: str, start_date: dt.date) -> DataFrame:
    """``airport, arrival_date, arrival_time, key``: how soon every airport can be reached from ``source``.

    Flights that ran from ``start_date`` on can be taken from ``source`` at any time, elsewhere
    45 minutes after the first landing there. ``key`` is the flight that lands first, the
    first key among several. Airports that cannot be reached are missing.

    Each round lets every route's flights start from the arrivals found so far, until none gets
    earlier: as many rounds as the longest of the best journeys has flights, and one more.
    """
    legs = stored(timetable(flights).where(
        (F.make_date("Year", "Month", "DayofMonth") >= F.lit(start_date)) & (F.col("Cancelled") == 0) & (F.col("Diverted") == 0)
        & F.col("Origin").isNotNull() & F.col("Dest").isNotNull() & F.col("departs").isNotNull() & F.col("lands").isNotNull())
        .groupBy("Origin", "Dest", "departs").agg(F.min(F.struct("lands", "key")).alias("best")), "routes-by-departure")
    spark = flights.sparkSession
    reached = spark.createDataFrame([(source, None, None)], "airport string, lands long, key string")
    while True:
        ready = F.col("airport").eqNullSafe(F.lit(source)) | (F.col("departs") >= F.col("lands") + SHORTEST_CONNECTION)
        landings = legs.join(reached.select("airport", "lands"), F.col("Origin") == F.col("airport")).where(ready).where(
            F.col("Dest") != source).groupBy("Dest").agg(F.min("best").alias("best"))
        found = stored(landings.select(F.col("Dest").alias("airport"), "best.lands", "best.key").union(
            spark.createDataFrame([(source, None, None)], reached.schema)), "arrivals")
        before = reached.select(F.col("airport").alias("known"), F.col("lands").alias("at"))
        settled = found.join(before, F.col("airport") == F.col("known"), "left").where(
            F.col("known").isNull() | ~F.col("lands").eqNullSafe(F.col("at"))).isEmpty()
        reached = found
        if settled:
            break
    minute = F.pmod("lands", F.lit(DAY))
    return reached.where("lands is not null").select(
        "airport", F.date_from_unix_date(F.floor(F.col("lands") / DAY).cast("int")).alias("arrival_date"),
        (F.floor(minute / 60) * 100 + minute % 60).cast("int").alias("arrival_time"), "key")


# ---------------------------------------------------------------- DuckDB statements

def _duck_clock(c: str) -> str:
    return f"(({c} // 100 * 60 + {c} % 100) % 1440)"


TIMETABLE_SQL = f"""
SELECT *, day * 1440 + {_duck_clock('CRSDepTime')} AS departs,
  day * 1440 + {_duck_clock('CRSArrTime')}
    + CASE WHEN {_duck_clock('CRSDepTime')} - {_duck_clock('CRSArrTime')} > 720 THEN 1440 ELSE 0 END AS lands
FROM (SELECT *, date_diff('day', DATE '1970-01-01', make_date(Year, Month, DayofMonth)) AS day FROM ({STORED_FLIGHTS_SQL}))
"""

MISSED_CONNECTIONS_SQL = f"""
WITH t AS ({TIMETABLE_SQL})
SELECT a.Dest AS airport, COUNT(*) AS connections,
  CAST(SUM(missed) AS BIGINT) AS missed, SUM(missed) / COUNT(*) AS missed_share
FROM t a JOIN t b ON b.Origin = a.Dest AND b.Dest <> a.Origin AND b.departs BETWEEN a.lands + 45 AND a.lands + 180
CROSS JOIN LATERAL (SELECT CASE
  WHEN a.ArrDelay IS NULL OR b.Cancelled = 1 OR a.ArrDelay > b.departs - a.lands + COALESCE(b.DepDelay, 0)
  THEN 1 ELSE 0 END AS missed)
WHERE a.departs IS NOT NULL AND b.lands IS NOT NULL AND a.Origin IS NOT NULL
GROUP BY 1
"""

REBOOKING_OPTIONS_SQL = f"""
WITH t AS ({TIMETABLE_SQL})
SELECT c.key, arg_min(n.key, (n.departs, n.key)) AS next_key, MIN(n.departs) - any_value(c.departs) AS wait_minutes
FROM t c LEFT JOIN t n ON n.Origin = c.Origin AND n.Dest = c.Dest AND n.departs > c.departs AND n.Cancelled = 0 AND n.Diverted = 0
WHERE c.Cancelled = 1
GROUP BY c.key
"""

DELAY_ORIGINS_SQL = f"""
WITH legs AS (
  SELECT *, row_number() OVER w AS place,
    COALESCE(DepDelay >= 15 AND lag(ArrDelay) OVER w >= 15 AND lag(Dest) OVER w = Origin, FALSE) AS taken_over
  FROM ({STORED_FLIGHTS_SQL})
  WHERE TailNum <> '000000' AND Cancelled = 0 AND CRSDepTime IS NOT NULL
  WINDOW w AS (PARTITION BY TailNum, Year, Month, DayofMonth ORDER BY CRSDepTime, key))
SELECT l.key, arg_max(r.key, r.place) AS root_key, CAST(any_value(l.place) - MAX(r.place) AS INTEGER) AS legs_back
FROM legs l JOIN legs r ON r.TailNum = l.TailNum AND r.Year = l.Year AND r.Month = l.Month AND r.DayofMonth = l.DayofMonth
  AND r.place <= l.place AND NOT r.taken_over
WHERE l.DepDelay >= 15
GROUP BY l.key
"""
