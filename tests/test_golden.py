"""A seven-line raw file with known answers: key collisions, midnight, missing values,
early flights and prefix traps. Row order is asserted where the report defines it."""

from __future__ import annotations

import datetime as dt

import pytest

from aerotally.operators import profiling, reports
from aerotally.operators.ingest import ingest_rejects, stored_flights
from aerotally.schema import RAW_COLUMNS

GOLDEN_CSV = """\
2008,1,1,2,1343,1325,1451,1435,AA,979,N1,68,70,55,16,18,ATL,ORD,600,4,9,0,,0,16,0,0,0,0
2008,1,1,2,905,910,1010,1020,BB,979,N2,65,70,50,-10,-5,ATL,DFW,700,5,10,0,,0,NA,NA,NA,NA,NA
2008,1,10,4,45,15,200,130,AA,979,N1,75,75,60,30,30,ATL,ORD,600,5,10,0,,0,10,0,5,0,15
2008,1,1,2,2250,2230,5,2345,AA,97,N1,75,75,60,20.0,20.0,ORD,ATL,600,5,10,0,,0,0,20,0,0,0
2008,2,18,1,NA,800,NA,930,BB,3943,,NA,90,NA,NA,NA,ATL,ORD,600,NA,NA,1,B,0,,,,,
2008,11,1,6,2400,2350,NA,130,BB,40,N2,NA,100,NA,NA,10,ATL,DFW,700,NA,12,0,,1,NA,NA,NA,NA,NA
2007,12,31,1,930,900,1100,1030,AA,1000,N3,90,90,70,30,30,DFW,ORD,x,8,12,0,,0,30,0,0,0,0"""


@pytest.fixture(scope="module")
def legs(spark):
    rows = []
    for seq, line in enumerate(GOLDEN_CSV.splitlines(), start=1):
        rows.append((seq, "golden.csv", *line.split(",")))
    schema = "ingest_seq bigint, source_file string, " + ", ".join(f"`{c}` string" for c in RAW_COLUMNS)
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def flights(legs):
    return stored_flights(legs).cache()


def pairs(df):
    return [tuple(r) for r in df.collect()]


def test_ingest_keeps_latest_line_per_key(flights):
    assert flights.count() == 6
    row = flights.where("key = '979::2008/1/1'").first()
    assert row["UniqueCarrier"] == "BB" and row["seq"] == 2
    assert flights.where("key = '97::2008/1/1'").first()["ArrDelay"] == 20


def test_no_rejects(legs):
    assert ingest_rejects(legs).count() == 0


def test_top_aircraft_by_distance(flights):
    assert pairs(reports.top_aircraft_by_distance(flights)) == [
        ("N2", 1400), ("N1", 1200), ("UNKNOWN", 600), ("N3", 0)]


def test_flights_per_aircraft(flights):
    assert pairs(reports.flights_per_aircraft(flights)) == [
        ("N1", 2), ("N2", 2), ("N3", 1), ("UNKNOWN", 1)]


def test_departure_delay_is_absolute(flights):
    assert pairs(reports.top_aircraft_by_departure_delay(flights)) == [
        ("N1", 50), ("N3", 30), ("N2", 15), ("UNKNOWN", 0)]


def test_arrival_delay_is_signed(flights):
    assert pairs(reports.top_aircraft_by_arrival_delay(flights)) == [
        ("N1", 50), ("N3", 30), ("UNKNOWN", 0), ("N2", -10)]


def test_delay_causes(flights):
    assert pairs(reports.delay_minutes_by_cause(flights)) == [
        ("Carrier", 40), ("Weather", 20), ("LateAircraft", 15), ("NAS", 5), ("Security", 0)]
    assert pairs(reports.delayed_flights_by_cause(flights)) == [
        ("Carrier", 2), ("LateAircraft", 1), ("NAS", 1), ("Weather", 1), ("Security", 0)]


def test_cancellations_and_diversions_apply_the_flag(flights):
    assert pairs(reports.cancellations_by_airport(flights)) == [("ORD", 1)]
    assert pairs(reports.diversions_by_airport(flights)) == [("DFW", 1)]


def test_traffic(flights):
    assert pairs(reports.traffic_by_day_of_week(flights)) == [(1, 2), (2, 2), (4, 1), (6, 1)]
    assert pairs(reports.traffic_by_day_of_month(flights)) == [(1, 3), (10, 1), (18, 1), (31, 1)]
    assert pairs(reports.traffic_by_day_of_month(flights, 1)) == [(1, 2), (10, 1)]
    assert pairs(reports.traffic_by_month(flights)) == [(1, 3), (2, 1), (11, 1), (12, 1)]
    assert pairs(reports.traffic_by_month(flights, 2008)) == [(1, 3), (2, 1), (11, 1)]


def test_month_out_of_range_is_an_error(flights):
    with pytest.raises(ValueError):
        reports.traffic_by_day_of_month(flights, 13)


def test_airport_hours_treat_midnight_as_hour_zero(flights):
    assert pairs(reports.airport_traffic_by_hour(flights, "ATL")) == [(0, 3), (9, 1), (None, 1)]


def test_flights_by_airport(flights):
    assert pairs(reports.flights_by_airport(flights)) == [("ORD", 3), ("DFW", 2), ("ATL", 1)]


def test_count_and_first_key(flights):
    assert pairs(profiling.table_count_first_key(flights)) == [(6, "1000::2007/12/31")]


def test_null_fraction_profile_counts_missing_before_filling(legs):
    got = dict(pairs(profiling.null_fraction_profile(legs)))
    assert got["CancellationCode"] == pytest.approx(6 / 7)
    assert got["CarrierDelay"] == pytest.approx(3 / 7)
    assert got["TailNum"] == pytest.approx(1 / 7)
    assert got["Year"] == 0
