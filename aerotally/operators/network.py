"""The route network: reachability from a hub, airport importance, aircraft rotations.

Routes are grouped to one row per (origin, destination) before any
iteration, so every loop works on a table whose size is bounded by the
number of airport pairs, not by the number of flights. Each iteration is a
join and an aggregation; its result is checkpointed to the shared checkpoint
folder, which keeps the lineage short and survives lost executors.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotally.functions.parsing import minutes_of_day
from aerotally.operators.ingest import STORED_FLIGHTS_SQL
from aerotally.sources.tables import checkpoint_root

DAMPING = 0.85
PLACEHOLDER_TAIL = "000000"


def routes(flights: DataFrame) -> DataFrame:
    """``src, dst, flights`` for every route flown by a flight that was not cancelled."""
    flown = flights.where(
        (F.col("Cancelled") != 1) & F.col("Origin").isNotNull() & F.col("Dest").isNotNull())
    return flown.groupBy(F.col("Origin").alias("src"), F.col("Dest").alias("dst")).agg(
        F.count(F.lit(1)).alias("flights"))


def hops_from(flights: DataFrame, source: str) -> DataFrame:
    """``airport, hops, via``: fewest routes from ``source`` to every reachable airport.

    Breadth-first, one level per iteration: the frontier is joined to the
    routes, airports already reached are removed with an anti join, and
    ``via`` is the smallest predecessor code on the frontier. The source itself
    has 0 hops, whether or not a flight leaves it.
    """
    spark = flights.sparkSession
    checkpoint_root(spark)
    edges = routes(flights).select("src", "dst").checkpoint()
    visited = spark.createDataFrame([(source, 0, None)], "airport string, hops int, via string")
    frontier = visited.select("airport")
    for level in count(1):
        reached = frontier.join(edges, frontier.airport == edges.src).groupBy(
            F.col("dst").alias("airport")).agg(F.min("src").alias("via"))
        new = reached.join(visited.select("airport"), "airport", "left_anti").checkpoint()
        if new.limit(1).count() == 0:
            break
        visited = visited.unionByName(
            new.select("airport", F.lit(level).alias("hops"), "via")).checkpoint()
        frontier = new.select("airport")
    return visited


def pagerank(flights: DataFrame, damping: float = DAMPING, tolerance: float = 1e-11,
             steps_per_round: int = 16) -> DataFrame:
    """``airport, rank``: stationary PageRank of the route network, weighted by flights.

    Airports without outgoing flights spread their rank evenly over all
    airports. With that rule and uniform teleportation, the ranks are
    proportional to the solution of ``x = (1 - d)/N + d * P'x`` in which
    those airports simply pass nothing on; so each power step reads the
    previous ranks once (a join and an aggregation), and the ranks are
    scaled to sum to 1 at the end. Each round plans ``steps_per_round``
    steps lazily, checkpoints the result and stops once the L1 change of
    the last step is below ``tolerance``.
    """
    spark = flights.sparkSession
    checkpoint_root(spark)
    # One row per route, kept so that the flights are read once.
    edges = routes(flights).checkpoint()
    out_weight = edges.groupBy("src").agg(F.sum("flights").alias("out"))
    links = edges.join(out_weight, "src").select(
        "src", "dst", (F.col("flights") / F.col("out")).alias("share")).checkpoint()
    nodes = edges.select(F.col("src").alias("airport")).union(
        edges.select(F.col("dst").alias("airport"))).distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "airport string, rank double")
    base = (1 - damping) / n

    def step(x: DataFrame) -> DataFrame:
        inflow = links.join(x.select(F.col("airport").alias("src"), "rank"), "src").groupBy(
            F.col("dst").alias("airport")).agg(F.sum(F.col("rank") * F.col("share")).alias("inflow"))
        return nodes.join(inflow, "airport", "left").select(
            "airport", (base + damping * F.coalesce("inflow", F.lit(0.0))).alias("rank"))

    x = nodes.withColumn("rank", F.lit(1.0 / n))
    while True:  # damping below 1 shrinks the change in every step
        for _ in range(steps_per_round - 1):
            x = step(x)
        last = step(x).join(x.select("airport", F.col("rank").alias("old")), "airport").checkpoint()
        change = last.agg(F.sum(F.abs(F.col("rank") - F.col("old")))).first()[0]
        x = last.drop("old")
        if change < tolerance:
            break
    total = x.agg(F.sum("rank").alias("total"))
    # ``total`` is a single row: the join scales every rank, it adds no rows.
    return x.crossJoin(total).select("airport", (F.col("rank") / F.col("total")).alias("rank"))


def aircraft_rotations(flights: DataFrame) -> DataFrame:
    """Each aircraft's legs of a day in scheduled order, with connection and turnaround.

    ``connects`` says whether a leg leaves from where the previous one
    arrived; ``turn_minutes`` is the scheduled departure minus the previous
    scheduled arrival, in minutes of the day (negative across midnight).
    The window holds one aircraft-day, a handful of legs.
    """
    legs = flights.where(
        F.col("TailNum").isNotNull() & (F.col("TailNum") != PLACEHOLDER_TAIL)
        & (F.col("Cancelled") != 1))
    day = Window.partitionBy("TailNum", "Year", "Month", "DayofMonth").orderBy(
        F.asc_nulls_last("CRSDepTime"), "key")
    prev_dest = F.lag("Dest").over(day)
    prev_arr = F.lag("CRSArrTime").over(day)
    leg_no = F.row_number().over(day)
    return legs.select(
        "key", F.col("TailNum").alias("tail_num"),
        F.make_date("Year", "Month", "DayofMonth").alias("flight_date"),
        leg_no.cast("int").alias("leg_no"),
        F.when(leg_no > 1, F.col("Origin") == prev_dest).alias("connects"),
        F.when(leg_no > 1, minutes_of_day(F.col("CRSDepTime")) - minutes_of_day(prev_arr))
        .cast("int").alias("turn_minutes"),
    )


def aircraft_utilisation(flights: DataFrame) -> DataFrame:
    """Per aircraft and day: legs flown, scheduled block minutes and miles.

    Same aircraft rule as :func:`aircraft_rotations` (a tail number other than
    the placeholder, flights not cancelled); one grouped aggregation.
    """
    legs = flights.where(
        F.col("TailNum").isNotNull() & (F.col("TailNum") != PLACEHOLDER_TAIL)
        & (F.col("Cancelled") != 1))
    return legs.groupBy(
        F.col("TailNum").alias("tail_num"),
        F.make_date("Year", "Month", "DayofMonth").alias("flight_date"),
    ).agg(
        F.count(F.lit(1)).alias("legs"),
        F.sum(F.coalesce(F.col("CRSElapsedTime"), F.lit(0)).cast("long")).alias("block_minutes"),
        F.sum(F.coalesce(F.col("Distance"), F.lit(0)).cast("long")).alias("miles"),
    )


# ---------------------------------------------------------------- DuckDB statements

def _over_flights(body: str) -> str:
    return f"WITH flights AS ({STORED_FLIGHTS_SQL})\n{body}"


AIRCRAFT_ROTATIONS_SQL = _over_flights("""
SELECT key, TailNum AS tail_num, make_date(Year, Month, DayofMonth) AS flight_date,
  CAST(row_number() OVER w AS INTEGER) AS leg_no,
  CASE WHEN row_number() OVER w > 1 THEN Origin = lag(Dest) OVER w END AS connects,
  CAST(CASE WHEN row_number() OVER w > 1 THEN
    (CRSDepTime // 100) * 60 + CRSDepTime % 100
    - ((lag(CRSArrTime) OVER w) // 100) * 60 - (lag(CRSArrTime) OVER w) % 100 END AS INTEGER) AS turn_minutes
FROM flights
WHERE TailNum IS NOT NULL AND TailNum <> '000000' AND Cancelled <> 1
WINDOW w AS (PARTITION BY TailNum, Year, Month, DayofMonth ORDER BY CRSDepTime NULLS LAST, key)""")

AIRCRAFT_UTILISATION_SQL = _over_flights("""
SELECT TailNum AS tail_num, make_date(Year, Month, DayofMonth) AS flight_date, COUNT(*) AS legs,
       CAST(SUM(COALESCE(CRSElapsedTime, 0)) AS BIGINT) AS block_minutes,
       CAST(SUM(COALESCE(Distance, 0)) AS BIGINT) AS miles
FROM flights WHERE TailNum IS NOT NULL AND TailNum <> '000000' AND Cancelled <> 1
GROUP BY 1, 2""")
