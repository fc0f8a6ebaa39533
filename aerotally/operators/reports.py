"""Reports over the stored flight table: aircraft, delay causes, airports, traffic.

Each report is one grouped aggregation of built-in expressions, so Spark
reads only the columns it names, combines map-side before the single shuffle,
and ranks with a bounded top-k where the report has a limit. Every function
takes the stored flights (see :func:`aerotally.operators.ingest.stored_flights`)
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotally.functions.parsing import hour_of_day, zero_if_null
from aerotally.functions.ranking import ranked
from aerotally.operators.ingest import STORED_FLIGHTS_SQL, VALID_LEGS_SQL
from aerotally.schema import CAUSE_COLUMNS, CAUSE_LABELS, DELAY_THRESHOLD_MINUTES, UNKNOWN_TAIL


def tail_group(missing_label: str = UNKNOWN_TAIL) -> Column:
    """Tail number exactly as stored; a missing one reports under ``missing_label``."""
    return F.coalesce(F.col("TailNum"), F.lit(missing_label)).alias("tail_num")


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def _sum_long(c: Column) -> Column:
    return F.sum(c.cast("long")).cast("long")


# ---------------------------------------------------------------- aircraft

def top_aircraft_by_distance(flights: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` aircraft with the most miles; a missing distance counts 0."""
    totals = flights.groupBy(tail_group()).agg(
        _sum_long(zero_if_null(F.col("Distance"))).alias("total_distance"))
    return ranked(totals, "total_distance", "tail_num", k)


def top_aircraft_by_distance_per_year(flights: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` aircraft with the most miles within each year, with their rank.

    The ``row_number() <= k`` filter lets Spark cut each year to ``k`` rows
    inside every task before the window's shuffle.
    """
    totals = flights.groupBy(F.col("Year").alias("year"), tail_group()).agg(
        _sum_long(zero_if_null(F.col("Distance"))).alias("total_distance"))
    order = Window.partitionBy("year").orderBy(F.desc("total_distance"), F.asc("tail_num"))
    return (
        totals.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("year", "tail_num", "total_distance", "rank")
    )


def flights_per_aircraft(flights: DataFrame) -> DataFrame:
    """Stored flights of every aircraft, most active first, no limit."""
    counts = flights.groupBy(tail_group()).agg(F.count(F.lit(1)).alias("flights"))
    return ranked(counts, "flights", "tail_num")


def top_aircraft_by_departure_delay(flights: DataFrame, k: int = 10) -> DataFrame:
    """Total absolute departure delay per aircraft; early departures add too."""
    totals = flights.groupBy(tail_group()).agg(
        _sum_long(F.abs(zero_if_null(F.col("DepDelay")))).alias("delay_minutes"))
    return ranked(totals, "delay_minutes", "tail_num", k)


def top_aircraft_by_arrival_delay(flights: DataFrame, k: int = 10) -> DataFrame:
    """Total signed arrival delay per aircraft; early arrivals subtract."""
    totals = flights.groupBy(tail_group()).agg(
        _sum_long(zero_if_null(F.col("ArrDelay"))).alias("delay_minutes"))
    return ranked(totals, "delay_minutes", "tail_num", k)


def aircraft_scorecard(flights: DataFrame) -> DataFrame:
    """Every per-aircraft measure in one pass over the table."""
    return flights.groupBy(tail_group()).agg(
        F.count(F.lit(1)).alias("flights"),
        _sum_long(zero_if_null(F.col("Distance"))).alias("total_distance"),
        _sum_long(F.abs(zero_if_null(F.col("DepDelay")))).alias("departure_delay_minutes"),
        _sum_long(zero_if_null(F.col("ArrDelay"))).alias("arrival_delay_minutes"),
        _count_if(F.col("Cancelled") == 1).alias("cancelled"),
        _count_if(F.col("Diverted") == 1).alias("diverted"),
    )


# ---------------------------------------------------------------- delay causes

def _cause_stack(measures: dict[str, str]) -> str:
    """A ``stack`` expression turning per-cause measure columns into rows."""
    parts = []
    for col, label in CAUSE_LABELS.items():
        parts.append(f"'{label}'")
        parts.extend(f"`{m}_{col}`" for m in measures)
    names = ", ".join(["cause", *measures.values()])
    return f"stack({len(CAUSE_LABELS)}, {', '.join(parts)}) AS ({names})"


def _cause_measures(flights: DataFrame, group: list[str]) -> DataFrame:
    """Per group: every cause's minute total and delayed-flight count."""
    grouped = flights.groupBy(*group) if group else flights
    return grouped.agg(F.count(F.lit(1)).alias("_rows"), *cause_measures())


def cause_measures() -> list[Column]:
    """For every cause the aggregates ``minutes_<column>`` and ``flights_<column>``."""
    return [m for c in CAUSE_COLUMNS for m in (
        _sum_long(F.col(c)).alias(f"minutes_{c}"), _count_if(F.col(c) > 0).alias(f"flights_{c}"))]


def cause_rows(measured: DataFrame) -> DataFrame:
    """Five rows ``cause, delay_minutes, flights`` from one row of :func:`cause_measures`."""
    return measured.selectExpr(_cause_stack({"minutes": "delay_minutes", "flights": "flights"}))


def delay_cause_totals(flights: DataFrame) -> DataFrame:
    """Five rows ``cause, delay_minutes, flights``; no rows for an empty table.

    The five sums are taken in one global aggregation before the rows are
    unpivoted, so each flight is read once and never multiplied by five.
    """
    return cause_rows(_cause_measures(flights, []).where(F.col("_rows") > 0))


def delay_minutes_by_cause(flights: DataFrame) -> DataFrame:
    """Total delay minutes per cause, zero totals included."""
    return ranked(delay_cause_totals(flights).select("cause", "delay_minutes"),
                  "delay_minutes", "cause")


def delayed_flights_by_cause(flights: DataFrame) -> DataFrame:
    """Flights with minutes above zero per cause; a flight may count under several."""
    return ranked(delay_cause_totals(flights).select("cause", "flights"), "flights", "cause")


def delay_cause_minutes_by_month(flights: DataFrame) -> DataFrame:
    """Delay minutes and delayed flights per cause for every (year, month)."""
    per_month = _cause_measures(flights, ["Year", "Month"])
    return per_month.selectExpr(
        "Year AS year", "Month AS month",
        _cause_stack({"minutes": "delay_minutes", "flights": "delayed_flights"}),
    )


def delay_causes_unpivot(flights: DataFrame) -> DataFrame:
    """Five rows per flight: ``key, cause, minutes``, zeros included."""
    return flights.unpivot(
        "key", [F.col(c).alias(label) for c, label in CAUSE_LABELS.items()], "cause", "minutes",
    ).select("key", "cause", F.col("minutes").cast("int").alias("minutes"))


# ---------------------------------------------------------------- airports

def _by_destination(flights: DataFrame, measure: str) -> DataFrame:
    counts = flights.groupBy(F.col("Dest").alias("airport")).agg(
        F.count(F.lit(1)).alias(measure))
    return ranked(counts, measure, "airport")


def cancellations_by_airport(flights: DataFrame) -> DataFrame:
    """Cancelled flights per destination airport, most first."""
    return _by_destination(flights.where(F.col("Cancelled") == 1), "cancelled_flights")


def diversions_by_airport(flights: DataFrame) -> DataFrame:
    """Diverted flights per scheduled destination airport, most first."""
    return _by_destination(flights.where(F.col("Diverted") == 1), "diverted_flights")


def flights_by_airport(flights: DataFrame) -> DataFrame:
    """Stored flights per destination airport, most first."""
    return _by_destination(flights, "flights")


def delays_by_airport(flights: DataFrame, threshold: int = DELAY_THRESHOLD_MINUTES) -> DataFrame:
    """Arrivals at least ``threshold`` minutes late per destination, with their share."""
    counts = flights.groupBy(F.col("Dest").alias("airport")).agg(
        _count_if(F.col("ArrDelay") >= threshold).alias("delayed_flights"),
        F.count(F.lit(1)).alias("flights"),
    )
    out = counts.where(F.col("delayed_flights") > 0).withColumn(
        "delayed_share", F.try_divide("delayed_flights", "flights"))
    return ranked(out, "delayed_flights", "airport")


def airport_scorecard(flights: DataFrame) -> DataFrame:
    """Per destination: flights, cancelled, diverted, delayed and the cancel rate."""
    out = flights.groupBy(F.col("Dest").alias("airport")).agg(
        F.count(F.lit(1)).alias("flights"),
        _count_if(F.col("Cancelled") == 1).alias("cancelled"),
        _count_if(F.col("Diverted") == 1).alias("diverted"),
        _count_if(F.col("ArrDelay") >= DELAY_THRESHOLD_MINUTES).alias("delayed"),
    )
    return out.withColumn("cancel_rate", F.try_divide("cancelled", "flights"))


def cancellation_causes(latest_lines: DataFrame) -> DataFrame:
    """Cancelled flights per cancellation code, most first.

    Takes the latest valid line per key with its raw ``CancellationCode``
    (the stored table drops the code).
    """
    code = F.trim(F.col("CancellationCode"))
    code = F.when(code.isin("NA", ""), F.lit(None).cast("string")).otherwise(code)
    counts = (
        latest_lines.where(F.col("Cancelled") == 1)
        .groupBy(code.alias("cancellation_code"))
        .agg(F.count(F.lit(1)).alias("cancelled_flights"))
    )
    return ranked(counts, "cancelled_flights", "cancellation_code")


# ---------------------------------------------------------------- traffic

def traffic_by_day_of_week(flights: DataFrame) -> DataFrame:
    """Flights per stored day of the week (1 = Monday), cancelled included."""
    counts = flights.groupBy(F.col("DayOfWeek").alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("flights"))
    return ranked(counts, "flights", "day_of_week")


def traffic_by_day_of_month(flights: DataFrame, month: int | None = None) -> DataFrame:
    """Flights per day of the month, for one month of every year or for all."""
    if month is not None:
        if not isinstance(month, int) or not 1 <= month <= 12:
            raise ValueError(f"month must be 1-12, got {month!r}")
        flights = flights.where(F.col("Month") == month)
    counts = flights.groupBy(F.col("DayofMonth").alias("day_of_month")).agg(
        F.count(F.lit(1)).alias("flights"))
    return ranked(counts, "flights", "day_of_month")


def traffic_by_month(flights: DataFrame, year: int | None = None) -> DataFrame:
    """Flights per month of the year, for one year or all years pooled."""
    if year is not None:
        if not isinstance(year, int):
            raise ValueError(f"year must be an integer, got {year!r}")
        flights = flights.where(F.col("Year") == year)
    counts = flights.groupBy(F.col("Month").alias("month_of_year")).agg(
        F.count(F.lit(1)).alias("flights"))
    return ranked(counts, "flights", "month_of_year")


def airport_traffic_by_hour(flights: DataFrame, airport: str) -> DataFrame:
    """Movements per hour at one airport; each flight counts once.

    The time is the departure when the airport is the origin, else the
    arrival. The ``Origin = a OR Dest = a`` filter reaches the Parquet scan.
    """
    if not airport:
        raise ValueError("airport is required")
    time = F.when(F.col("Origin") == airport, F.col("DepTime")).otherwise(F.col("ArrTime"))
    counts = (
        flights.where((F.col("Origin") == airport) | (F.col("Dest") == airport))
        .groupBy(hour_of_day(time).alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )
    return ranked(counts, "flights", "hour_of_day")


def traffic_by_hour_at_busiest_origin(flights: DataFrame) -> DataFrame:
    """:func:`airport_traffic_by_hour` for the origin with the most flights, as one plan.

    The busiest origin is a one-row frame, broadcast into the filter, so the
    flights are derived once and both uses share that work. On a stored
    table, prefer looking the airport up first and calling
    :func:`airport_traffic_by_hour`, whose filter reaches the Parquet scan.
    """
    flights = flights.select("Origin", "Dest", "DepTime", "ArrTime")
    top = F.broadcast(busiest_origin(flights).select(F.col("airport").alias("_a")))
    at = flights.join(top, (F.col("Origin") == F.col("_a")) | (F.col("Dest") == F.col("_a")))
    time = F.when(F.col("Origin") == F.col("_a"), F.col("DepTime")).otherwise(F.col("ArrTime"))
    counts = at.groupBy(hour_of_day(time).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("flights"))
    return ranked(counts, "flights", "hour_of_day")


def traffic_by_hour_and_carrier(flights: DataFrame, airport: str | None = None) -> DataFrame:
    """Movements per carrier and hour at one airport (by default the busiest origin).

    The same movement rule as :func:`airport_traffic_by_hour`, split by
    carrier, to show which carriers make the peak. Ordered by hour, then
    movements descending, then carrier.
    """
    flights = flights.select("Origin", "Dest", "DepTime", "ArrTime", "UniqueCarrier")
    if airport is None:
        target = F.broadcast(busiest_origin(flights).select(F.col("airport").alias("_a")))
    else:
        target = flights.sparkSession.createDataFrame([(airport,)], "_a string")
    at = flights.join(target, (F.col("Origin") == F.col("_a")) | (F.col("Dest") == F.col("_a")))
    time = F.when(F.col("Origin") == F.col("_a"), F.col("DepTime")).otherwise(F.col("ArrTime"))
    counts = at.groupBy(
        hour_of_day(time).alias("hour_of_day"), F.col("UniqueCarrier").alias("carrier")
    ).agg(F.count(F.lit(1)).alias("movements"))
    return counts.orderBy(F.asc_nulls_last("hour_of_day"), F.desc("movements"),
                          F.asc_nulls_last("carrier"))


def movements(flights: DataFrame) -> DataFrame:
    """Each flight as a departure movement and an arrival movement: ``airport, hour_of_day``.

    A missing airport or time gives no movement. Built with ``inline`` over a
    two-element array, so no shuffle is added.
    """
    both = F.array(
        F.struct(F.col("Origin").alias("airport"), hour_of_day(F.col("DepTime")).alias("hour_of_day")),
        F.struct(F.col("Dest").alias("airport"), hour_of_day(F.col("ArrTime")).alias("hour_of_day")),
    )
    return (
        flights.select(F.inline(both))
        .where(F.col("airport").isNotNull() & F.col("hour_of_day").isNotNull())
    )


def hourly_movements(flights: DataFrame) -> DataFrame:
    """Movement counts per airport and hour of day."""
    return movements(flights).groupBy("airport", "hour_of_day").agg(
        F.count(F.lit(1)).alias("movements"))


def busiest_hour_per_airport(flights: DataFrame) -> DataFrame:
    """Every airport's busiest hour (ties to the earliest) and its total movements.

    After the first aggregation each airport has at most 24 rows, so the
    second one is small whatever the skew of airports.
    """
    per_hour = hourly_movements(flights)
    best = F.max(F.struct(F.col("movements"), (-F.col("hour_of_day")).alias("neg_hour")))
    return (
        per_hour.groupBy("airport")
        .agg(best.alias("best"), F.sum("movements").cast("long").alias("total_movements"))
        .select(
            "airport",
            (-F.col("best.neg_hour")).cast("int").alias("hour_of_day"),
            F.col("best.movements").alias("movements"),
            "total_movements",
        )
    )


def daily_traffic_calendar(flights: DataFrame) -> DataFrame:
    """Flights, cancellations, diversions and delayed arrivals per calendar date."""
    return flights.groupBy(
        F.make_date("Year", "Month", "DayofMonth").alias("flight_date")
    ).agg(
        F.count(F.lit(1)).alias("flights"),
        _count_if(F.col("Cancelled") == 1).alias("cancelled"),
        _count_if(F.col("Diverted") == 1).alias("diverted"),
        _count_if(F.col("ArrDelay") >= DELAY_THRESHOLD_MINUTES).alias("delayed"),
    )


def airport_disruption_days(flights: DataFrame, days: int = 28) -> DataFrame:
    """Disrupted flights per destination and day against the rate of the ``days`` days before.

    A flight is disrupted when it was cancelled, diverted or late. The days
    furthest above expectation come first; days without a baseline come last.
    Only one row per airport and day reaches the window.
    """
    disrupted = (F.col("Cancelled") == 1) | (F.col("Diverted") == 1) | (F.col("ArrDelay") >= DELAY_THRESHOLD_MINUTES)
    daily = flights.groupBy(
        F.col("Dest").alias("airport"), F.make_date("Year", "Month", "DayofMonth").alias("flight_date")
    ).agg(F.count(F.lit(1)).alias("flights"), _count_if(disrupted).alias("disrupted"))
    before = Window.partitionBy("airport").orderBy(F.unix_date("flight_date")).rangeBetween(-days, -1)
    none = F.lit(0).cast("long")
    return daily.select(
        "*", F.coalesce(F.sum("flights").over(before), none).alias("baseline_flights"),
        F.coalesce(F.sum("disrupted").over(before), none).alias("baseline_disrupted"),
    ).withColumn(
        "expected", F.when(F.col("baseline_flights") > 0, F.try_divide(
            F.col("flights") * F.col("baseline_disrupted"), F.col("baseline_flights")).cast("double"))
    ).orderBy(F.desc_nulls_last(F.col("disrupted") - F.col("expected")), "airport", "flight_date")


def traffic_answers(flights: DataFrame) -> DataFrame:
    """The traffic reports by month, year and airport for every argument they can be asked for.

    ``report, argument, bucket, flights``, in one aggregation: every flight counts
    for its month, its year and each of its airports.
    """
    def row(report: str, argument: str, bucket: Column) -> Column:
        return F.struct(F.lit(report).alias("report"), F.col(argument).cast("string").alias("argument"),
                        bucket.cast("int").alias("bucket"))

    arrival = F.when(~F.col("Dest").eqNullSafe(F.col("Origin")),
                     row("airport_traffic_by_hour", "Dest", hour_of_day(F.col("ArrTime"))))
    rows = F.array(
        row("traffic_by_day_of_month", "Month", F.col("DayofMonth")),
        row("traffic_by_month", "Year", F.col("Month")),
        row("airport_traffic_by_hour", "Origin", hour_of_day(F.col("DepTime"))), arrival)
    return flights.select(F.inline(rows)).where("argument is not null").groupBy(
        "report", "argument", "bucket").agg(F.count(F.lit(1)).alias("flights"))


def carrier_delay_scorecard(flights: DataFrame) -> DataFrame:
    """Per carrier: flights, cancellation rate, on-time share and mean delays.

    ``on_time_share`` is the share of landed flights (arrival delay known)
    that arrived less than 15 minutes late; the mean delays are over the
    flights where the delay is known. Most flights first.
    """
    landed = F.col("ArrDelay").isNotNull()
    out = flights.groupBy(F.col("UniqueCarrier").alias("carrier")).agg(
        F.count(F.lit(1)).alias("flights"),
        _count_if(F.col("Cancelled") == 1).alias("cancelled"),
        _count_if(landed).alias("landed"),
        _count_if(F.col("ArrDelay") < DELAY_THRESHOLD_MINUTES).alias("on_time"),
        F.avg("ArrDelay").alias("mean_arrival_delay"),
        F.avg("DepDelay").alias("mean_departure_delay"),
    )
    out = out.select(
        "carrier", "flights", F.try_divide("cancelled", "flights").alias("cancel_rate"),
        "landed", F.try_divide("on_time", "landed").alias("on_time_share"),
        "mean_arrival_delay", "mean_departure_delay")
    return ranked(out, "flights", "carrier")


def delay_by_scheduled_hour(flights: DataFrame) -> DataFrame:
    """Departure and arrival delay by scheduled departure hour: how delay builds over the day.

    One row per hour of ``CRSDepTime`` with flights, the mean departure delay,
    the mean arrival delay and the share of landed flights arriving 15 or
    more minutes late. In hour order.
    """
    out = flights.where(F.col("CRSDepTime").isNotNull()).groupBy(
        hour_of_day(F.col("CRSDepTime")).alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.avg("DepDelay").alias("mean_departure_delay"),
        F.avg("ArrDelay").alias("mean_arrival_delay"),
        _count_if(F.col("ArrDelay") >= DELAY_THRESHOLD_MINUTES).alias("_late"),
        _count_if(F.col("ArrDelay").isNotNull()).alias("_landed"),
    )
    return out.select(
        "hour_of_day", "flights", "mean_departure_delay", "mean_arrival_delay",
        F.try_divide("_late", "_landed").alias("late_share")).orderBy("hour_of_day")


def busiest_origin(flights: DataFrame) -> DataFrame:
    """One row: the origin airport with the most stored flights (ties by code)."""
    counts = flights.where(F.col("Origin").isNotNull()).groupBy(
        F.col("Origin").alias("airport")).agg(F.count(F.lit(1)).alias("flights"))
    return ranked(counts, "flights", "airport", 1)


# ---------------------------------------------------------------- DuckDB statements

_TAIL = f"COALESCE(TailNum, '{UNKNOWN_TAIL}')"


def _over_flights(body: str) -> str:
    return f"WITH flights AS ({STORED_FLIGHTS_SQL})\n{body}"


TOP_AIRCRAFT_BY_DISTANCE_SQL = _over_flights(f"""
SELECT {_TAIL} AS tail_num, CAST(SUM(COALESCE(Distance, 0)) AS BIGINT) AS total_distance
FROM flights GROUP BY 1 ORDER BY total_distance DESC, tail_num LIMIT 30""")

TOP_AIRCRAFT_BY_DISTANCE_PER_YEAR_SQL = _over_flights(f"""
SELECT * FROM (
  SELECT Year AS year, {_TAIL} AS tail_num, CAST(SUM(COALESCE(Distance, 0)) AS BIGINT) AS total_distance,
         CAST(row_number() OVER (PARTITION BY Year ORDER BY SUM(COALESCE(Distance, 0)) DESC,
                                 {_TAIL}) AS INTEGER) AS rank
  FROM flights GROUP BY 1, 2) WHERE rank <= 30""")

FLIGHTS_PER_AIRCRAFT_SQL = _over_flights(f"""
SELECT {_TAIL} AS tail_num, COUNT(*) AS flights FROM flights GROUP BY 1
ORDER BY flights DESC, tail_num""")

TOP_AIRCRAFT_BY_DEPARTURE_DELAY_SQL = _over_flights(f"""
SELECT {_TAIL} AS tail_num, CAST(SUM(abs(COALESCE(DepDelay, 0))) AS BIGINT) AS delay_minutes
FROM flights GROUP BY 1 ORDER BY delay_minutes DESC, tail_num LIMIT 10""")

TOP_AIRCRAFT_BY_ARRIVAL_DELAY_SQL = _over_flights(f"""
SELECT {_TAIL} AS tail_num, CAST(SUM(COALESCE(ArrDelay, 0)) AS BIGINT) AS delay_minutes
FROM flights GROUP BY 1 ORDER BY delay_minutes DESC, tail_num LIMIT 10""")

AIRCRAFT_SCORECARD_SQL = _over_flights(f"""
SELECT {_TAIL} AS tail_num, COUNT(*) AS flights,
       CAST(SUM(COALESCE(Distance, 0)) AS BIGINT) AS total_distance,
       CAST(SUM(abs(COALESCE(DepDelay, 0))) AS BIGINT) AS departure_delay_minutes,
       CAST(SUM(COALESCE(ArrDelay, 0)) AS BIGINT) AS arrival_delay_minutes,
       COUNT(*) FILTER (WHERE Cancelled = 1) AS cancelled,
       COUNT(*) FILTER (WHERE Diverted = 1) AS diverted
FROM flights GROUP BY 1""")

_CAUSES_LONG = " UNION ALL ".join(
    f"SELECT '{label}' AS cause, {col} AS minutes FROM flights"
    for col, label in CAUSE_LABELS.items()
)

DELAY_MINUTES_BY_CAUSE_SQL = _over_flights(f"""
SELECT cause, CAST(SUM(minutes) AS BIGINT) AS delay_minutes FROM ({_CAUSES_LONG})
GROUP BY cause ORDER BY delay_minutes DESC, cause""")

DELAYED_FLIGHTS_BY_CAUSE_SQL = _over_flights(f"""
SELECT cause, COUNT(*) FILTER (WHERE minutes > 0) AS flights FROM ({_CAUSES_LONG})
GROUP BY cause ORDER BY flights DESC, cause""")

DELAY_CAUSES_UNPIVOT_SQL = _over_flights(" UNION ALL ".join(
    f"SELECT key, '{label}' AS cause, CAST({col} AS INTEGER) AS minutes FROM flights"
    for col, label in CAUSE_LABELS.items()
))

DELAY_CAUSE_MINUTES_BY_MONTH_SQL = _over_flights(" UNION ALL ".join(
    f"SELECT Year AS year, Month AS month, '{label}' AS cause, "
    f"CAST(SUM({col}) AS BIGINT) AS delay_minutes, "
    f"COUNT(*) FILTER (WHERE {col} > 0) AS delayed_flights FROM flights GROUP BY Year, Month"
    for col, label in CAUSE_LABELS.items()
))

CANCELLATIONS_BY_AIRPORT_SQL = _over_flights("""
SELECT Dest AS airport, COUNT(*) AS cancelled_flights FROM flights WHERE Cancelled = 1
GROUP BY 1 ORDER BY cancelled_flights DESC, airport NULLS LAST""")

DIVERSIONS_BY_AIRPORT_SQL = _over_flights("""
SELECT Dest AS airport, COUNT(*) AS diverted_flights FROM flights WHERE Diverted = 1
GROUP BY 1 ORDER BY diverted_flights DESC, airport NULLS LAST""")

FLIGHTS_BY_AIRPORT_SQL = _over_flights("""
SELECT Dest AS airport, COUNT(*) AS flights FROM flights
GROUP BY 1 ORDER BY flights DESC, airport NULLS LAST""")

DELAYS_BY_AIRPORT_SQL = _over_flights("""
SELECT airport, delayed_flights, flights, delayed_flights / flights AS delayed_share FROM (
  SELECT Dest AS airport, COUNT(*) FILTER (WHERE ArrDelay >= 15) AS delayed_flights,
         COUNT(*) AS flights FROM flights GROUP BY 1)
WHERE delayed_flights > 0 ORDER BY delayed_flights DESC, airport NULLS LAST""")

AIRPORT_SCORECARD_SQL = _over_flights("""
SELECT Dest AS airport, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE Cancelled = 1) AS cancelled,
       COUNT(*) FILTER (WHERE Diverted = 1) AS diverted,
       COUNT(*) FILTER (WHERE ArrDelay >= 15) AS delayed,
       COUNT(*) FILTER (WHERE Cancelled = 1) / COUNT(*) AS cancel_rate
FROM flights GROUP BY 1""")

TRAFFIC_BY_DAY_OF_WEEK_SQL = _over_flights("""
SELECT DayOfWeek AS day_of_week, COUNT(*) AS flights FROM flights
GROUP BY 1 ORDER BY flights DESC, day_of_week NULLS LAST""")

TRAFFIC_BY_DAY_OF_MONTH_SQL = _over_flights("""
SELECT DayofMonth AS day_of_month, COUNT(*) AS flights FROM flights
GROUP BY 1 ORDER BY flights DESC, day_of_month""")

TRAFFIC_BY_MONTH_SQL = _over_flights("""
SELECT Month AS month_of_year, COUNT(*) AS flights FROM flights
GROUP BY 1 ORDER BY flights DESC, month_of_year""")

_BUSIEST_ORIGIN = """(SELECT Origin FROM flights WHERE Origin IS NOT NULL
  GROUP BY Origin ORDER BY COUNT(*) DESC, Origin LIMIT 1)"""

AIRPORT_TRAFFIC_BY_HOUR_SQL = _over_flights(f"""
SELECT CAST((CASE WHEN Origin = a THEN DepTime ELSE ArrTime END // 100) % 24 AS INTEGER) AS hour_of_day,
       COUNT(*) AS flights
FROM flights, (SELECT {_BUSIEST_ORIGIN} AS a)
WHERE Origin = a OR Dest = a
GROUP BY 1 ORDER BY flights DESC, hour_of_day NULLS LAST""")

_MOVEMENTS = """
SELECT airport, hour_of_day, COUNT(*) AS movements FROM (
  SELECT Origin AS airport, CAST((DepTime // 100) % 24 AS INTEGER) AS hour_of_day FROM flights
  UNION ALL
  SELECT Dest, CAST((ArrTime // 100) % 24 AS INTEGER) FROM flights)
WHERE airport IS NOT NULL AND hour_of_day IS NOT NULL
GROUP BY 1, 2"""

HOURLY_MOVEMENTS_SQL = _over_flights(_MOVEMENTS)

BUSIEST_HOUR_PER_AIRPORT_SQL = _over_flights(f"""
SELECT airport, hour_of_day, movements, CAST(total AS BIGINT) AS total_movements FROM (
  SELECT *, SUM(movements) OVER (PARTITION BY airport) AS total,
         row_number() OVER (PARTITION BY airport ORDER BY movements DESC, hour_of_day) AS r
  FROM ({_MOVEMENTS}))
WHERE r = 1""")

CANCELLATION_CAUSES_SQL = f"""
WITH latest AS (
  SELECT * FROM ({VALID_LEGS_SQL})
  QUALIFY row_number() OVER (PARTITION BY key ORDER BY seq DESC) = 1)
SELECT CASE WHEN trim(CancellationCode) IN ('NA', '') THEN NULL
            ELSE trim(CancellationCode) END AS cancellation_code,
       COUNT(*) AS cancelled_flights
FROM latest WHERE Cancelled = 1
GROUP BY 1 ORDER BY cancelled_flights DESC, cancellation_code NULLS LAST"""

DAILY_TRAFFIC_CALENDAR_SQL = _over_flights("""
SELECT make_date(Year, Month, DayofMonth) AS flight_date, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE Cancelled = 1) AS cancelled,
       COUNT(*) FILTER (WHERE Diverted = 1) AS diverted,
       COUNT(*) FILTER (WHERE ArrDelay >= 15) AS delayed
FROM flights GROUP BY 1""")

AIRPORT_DISRUPTION_DAYS_SQL = _over_flights("""
, daily AS (
  SELECT Dest AS airport, make_date(Year, Month, DayofMonth) AS flight_date, COUNT(*) AS flights,
         COUNT(*) FILTER (WHERE Cancelled = 1 OR Diverted = 1 OR ArrDelay >= 15) AS disrupted
  FROM flights GROUP BY 1, 2)
SELECT d.airport, d.flight_date, d.flights, d.disrupted,
       CAST(COALESCE(SUM(b.flights), 0) AS BIGINT) AS baseline_flights,
       CAST(COALESCE(SUM(b.disrupted), 0) AS BIGINT) AS baseline_disrupted,
       CASE WHEN SUM(b.flights) > 0 THEN d.flights * SUM(b.disrupted) / SUM(b.flights) END AS expected
FROM daily d LEFT JOIN daily b ON d.airport IS NOT DISTINCT FROM b.airport
  AND b.flight_date BETWEEN d.flight_date - 28 AND d.flight_date - 1
GROUP BY d.airport, d.flight_date, d.flights, d.disrupted""")

_HOUR = "CASE WHEN {0} IS NOT NULL THEN ({0} // 100) % 24 END"

TRAFFIC_ANSWERS_SQL = _over_flights(f"""
SELECT 'traffic_by_day_of_month' AS report, CAST(Month AS VARCHAR) AS argument, DayofMonth AS bucket,
       COUNT(*) AS flights FROM flights GROUP BY 1, 2, 3
UNION ALL
SELECT 'traffic_by_month', CAST(Year AS VARCHAR), Month, COUNT(*) FROM flights GROUP BY 1, 2, 3
UNION ALL
SELECT 'airport_traffic_by_hour', airport, bucket, COUNT(*) FROM (
  SELECT Origin AS airport, {_HOUR.format('DepTime')} AS bucket FROM flights
  UNION ALL
  SELECT Dest, {_HOUR.format('ArrTime')} FROM flights WHERE Dest IS DISTINCT FROM Origin)
WHERE airport IS NOT NULL GROUP BY 1, 2, 3""")

CARRIER_DELAY_SCORECARD_SQL = _over_flights("""
SELECT UniqueCarrier AS carrier, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE Cancelled = 1) / COUNT(*) AS cancel_rate,
       COUNT(ArrDelay) AS landed,
       COUNT(*) FILTER (WHERE ArrDelay < 15) / COUNT(ArrDelay) AS on_time_share,
       AVG(ArrDelay) AS mean_arrival_delay, AVG(DepDelay) AS mean_departure_delay
FROM flights GROUP BY 1 ORDER BY flights DESC, carrier NULLS LAST""")

DELAY_BY_SCHEDULED_HOUR_SQL = _over_flights("""
SELECT CAST((CRSDepTime // 100) % 24 AS INTEGER) AS hour_of_day, COUNT(*) AS flights,
       AVG(DepDelay) AS mean_departure_delay, AVG(ArrDelay) AS mean_arrival_delay,
       COUNT(*) FILTER (WHERE ArrDelay >= 15) / COUNT(ArrDelay) AS late_share
FROM flights WHERE CRSDepTime IS NOT NULL GROUP BY 1 ORDER BY 1""")

TRAFFIC_BY_HOUR_AND_CARRIER_SQL = _over_flights(f"""
SELECT CAST((CASE WHEN Origin = a THEN DepTime ELSE ArrTime END // 100) % 24 AS INTEGER) AS hour_of_day,
       UniqueCarrier AS carrier, COUNT(*) AS movements
FROM flights, (SELECT {_BUSIEST_ORIGIN} AS a)
WHERE Origin = a OR Dest = a
GROUP BY 1, 2 ORDER BY hour_of_day NULLS LAST, movements DESC, carrier NULLS LAST""")
