"""Values at the edge of what the jobs accept, with results written by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from aerotally.functions.parsing import KEY_PATTERN
from aerotally.operators import  network, text
from aerotally.operators.ingest import stored_flights
from aerotally.sources.tables import read_table


def test_key_with_a_line_break_is_malformed(spark):
    rows = spark.createDataFrame([("1::2019/1/2",), ("1::2019/1/2\n",), (" 1::2019/1/2",)], "key string")
    assert [r[0] for r in rows.select(F.col("key").rlike(KEY_PATTERN)).collect()] == [True, False, False]


@pytest.mark.parametrize("tempo,expected", [
    ("12345678901234567.9", 12345678901234567), ("-12.9", -12), ("9223372036854775807", 9223372036854775807),
    ('"12"', 12), ('"12\\n"', None), ("1.5e3", 1500), ("1e30", None), ("null", None), ('1} {"a":1', None),
])
def test_durations_are_cut_toward_zero(spark, tempo, expected):
    rows = spark.createDataFrame([('{"id":"A","tempo":%s}' % tempo,)], "body string")
    assert text.parsed_time_records(rows).first()["tempo"] == expected


def _flights(spark, routes):
    return spark.createDataFrame([(a, b, c) for a, b, c in routes], "Origin string, Dest string, Cancelled int")


def test_hops_follow_a_plain_search(spark):
    flights = _flights(spark, [("A", "B", 0), ("B", "C", 0), ("A", "D", 1), ("C", "D", 0), ("X", "A", 0)])
    got = {r["airport"]: (r["hops"], r["via"]) for r in network.hops_from(flights, "A").collect()}
    assert got == {"A": (0, None), "B": (1, "A"), "C": (2, "B"), "D": (3, "C")}
    assert network.hops_from(_flights(spark, [("A", "B", 1)]), "A").count() == 1


def test_ranks_match_a_power_iteration(spark):
    routes = [("A", "B", 0)] * 3 + [("A", "C", 0), ("B", "A", 0), ("C", "D", 0), ("B", "D", 0)]
    names = "ABCD"
    rank = dict.fromkeys(names, 0.25)
    out = {n: [b for a, b, _ in routes if a == n] for n in names}
    for _ in range(300):
        idle = sum(rank[n] for n in names if not out[n])
        rank = {n: 0.15 / 4 + 0.85 * (idle / 4 + sum(rank[m] * out[m].count(n) / len(out[m]) for m in names if out[m]))
                for n in names}
    got = {r["airport"]: r["rank"] for r in network.pagerank(_flights(spark, routes)).collect()}
    assert got == pytest.approx(rank, abs=1e-9)


def test_date_and_number_filters_reach_the_raw_lines(spark, sf001):
    plan = stored_flights(read_table(spark, sf001, "flight_legs")).where("FlightNum = 7 and Year = 2019")._jdf
    optimized = plan.queryExecution().optimizedPlan().toString()
    assert "Filter" in optimized[optimized.index("Window ["):]
    assert "= 7" in optimized[optimized.index("Window ["):]
