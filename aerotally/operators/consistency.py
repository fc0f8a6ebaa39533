"""Checks whether the values within each stored flight agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.functions.parsing import minutes_of_day
from aerotally.operators.ingest import STORED_FLIGHTS_SQL
from aerotally.schema import CAUSE_COLUMNS, DELAY_THRESHOLD_MINUTES

DAY = 24 * 60


def _off_schedule(scheduled: str, delay: str, actual: str) -> Column:
    """Whether scheduled time plus delay misses the actual time; null unless all three are known."""
    gap = minutes_of_day(F.col(scheduled)) + F.col(delay) - minutes_of_day(F.col(actual))
    return F.pmod(gap, F.lit(DAY)) != 0


def rules() -> dict[str, Column]:
    """For every rule whether a flight breaks it; null where the rule does not apply."""
    times = [F.col(c).isNotNull() for c in ("DepTime", "ArrTime", "ArrDelay")]
    weekday = F.weekday(F.make_date("Year", "Month", "DayofMonth")) + 1
    causes = sum((F.col(c) for c in CAUSE_COLUMNS[1:]), F.col(CAUSE_COLUMNS[0]))
    late = F.when(F.col("ArrDelay") >= DELAY_THRESHOLD_MINUTES, F.col("ArrDelay")).otherwise(0)
    return {
        "weekday": ~F.col("DayOfWeek").eqNullSafe(weekday),
        "cancelled": F.when(F.col("Cancelled") == 1, times[0] | times[1] | times[2]),
        "landed": F.when((F.col("Cancelled") == 0) & (F.col("Diverted") == 0), ~(times[1] & times[2])),
        "departure": _off_schedule("CRSDepTime", "DepDelay", "DepTime"),
        "arrival": _off_schedule("CRSArrTime", "ArrDelay", "ArrTime"),
        "causes": causes != late,
    }


def checked_flights(flights: DataFrame) -> DataFrame:
    """``key`` and one column per rule of :func:`rules`."""
    return flights.select("key", *[broken.alias(name) for name, broken in rules().items()])


def broken_rules(checked: DataFrame) -> DataFrame:
    """``key, rule``: every rule that a flight breaks."""
    names = F.array(*[F.when(F.col(name), F.lit(name)) for name in rules()])
    return checked.select("key", F.explode(names).alias("rule")).where("rule is not null")


def rule_counts(checked: DataFrame) -> DataFrame:
    """``rule, checked, broken``: the flights each rule applies to, and those that break it."""
    counts = checked.agg(*[F.struct(F.count(name).alias("checked"), F.count_if(name).alias("broken")).alias(name) for name in rules()])
    return counts.unpivot([], list(rules()), "rule", "counts").select("rule", "counts.checked", "counts.broken")


def _duck_off_schedule(scheduled: str, delay: str, actual: str) -> str:
    minutes = "({0} // 100 * 60 + {0} % 100)".format
    return f"(({minutes(scheduled)} + {delay} - {minutes(actual)}) % 1440 <> 0)"


_RULES_SQL = {
    "weekday": "DayOfWeek IS DISTINCT FROM isodow(make_date(Year, Month, DayofMonth))",
    "cancelled": "CASE WHEN Cancelled = 1 THEN COALESCE(DepTime, ArrTime, ArrDelay) IS NOT NULL END",
    "landed": "CASE WHEN Cancelled = 0 AND Diverted = 0 THEN ArrTime IS NULL OR ArrDelay IS NULL END",
    "departure": _duck_off_schedule("CRSDepTime", "DepDelay", "DepTime"),
    "arrival": _duck_off_schedule("CRSArrTime", "ArrDelay", "ArrTime"),
    "causes": f"{' + '.join(CAUSE_COLUMNS)} <> CASE WHEN ArrDelay >= 15 THEN ArrDelay ELSE 0 END",
}
CONSISTENCY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS rule, COUNT({rule}) AS checked, COUNT(*) FILTER ({rule}) AS broken FROM ({STORED_FLIGHTS_SQL})"
    for name, rule in _RULES_SQL.items())
