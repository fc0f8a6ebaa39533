"""Physical plans: pruned scans, pushed filters, bounded top-k, the per-key limit
before the shuffle, and no Python evaluation in the flight reports."""

from __future__ import annotations

from aerotally.operators import  reports
from aerotally.operators.ingest import stored_flights
from aerotally.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_reads_only_its_columns(spark, sf0001):
    df = reports.top_aircraft_by_distance(stored_flights(read_table(spark, sf0001, "flight_legs")))
    plan = plan_of(df)
    assert "TakeOrderedAndProject" in plan
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "ArrDelay" not in plan and "Origin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
