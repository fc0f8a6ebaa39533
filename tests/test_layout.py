"""Column-level preparation steps on a small typed frame."""

from __future__ import annotations

from aerotally.operators import layout


def test_preparation_steps(spark):
    df = spark.createDataFrame(
        [(979, 2008, 1, 1, "ORD", 600, "N1", None, 3, None, 0, 0, 4, 9, "B")],
        "FlightNum int, Year int, Month int, DayofMonth int, Dest string, Distance int, "
        "TailNum string, CarrierDelay int, WeatherDelay int, NASDelay int, SecurityDelay int, "
        "LateAircraftDelay int, TaxiIn int, TaxiOut int, CancellationCode string")
    keyed = layout.flight_key_build(df)
    assert keyed.columns[0] == "key" and keyed.first()["key"] == "979::2008/1/1"
    filled = layout.fill_delay_causes(keyed).first()
    assert (filled["CarrierDelay"], filled["WeatherDelay"], filled["NASDelay"]) == (0, 3, 0)
    dropped = layout.drop_unused_columns(keyed, drop_key_parts=True)
    assert not {"TaxiIn", "TaxiOut", "CancellationCode", "Year", "FlightNum"} & set(dropped.columns)
    reps = layout.duplicate_columns(keyed).first()
    assert (reps["DestRep"], reps["DistanceRep"], reps["TailNumRep"]) == ("ORD", 600, "N1")
