"""Scalar rules: number parsing, flags, dates, keys and hours, with odd inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from aerotally.functions.parsing import flag, flight_key, hour_of_day, parse_int, real_date


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_parse_int(spark):
    values = ["1343", " -7.0 ", "12.9", "NA", "", None, "?", "1,024", "+5", "2147483648", "-0.5", "0979",
              "-2147483648", "000000000000042", "99999999999999999999"]
    got = [r[0] for r in one_column(spark, values).select(parse_int("v")).collect()]
    assert got == [1343, -7, 12, None, None, None, None, None, None, None, 0, 979, -2147483648, 42, None]


def test_flag(spark):
    got = [r[0] for r in one_column(spark, ["1", "0", "2.0", "NA", None]).select(flag("v")).collect()]
    assert got == [1, 0, 1, 0, 0]


def test_real_date_and_key(spark):
    df = spark.createDataFrame([(2019, 2, 29, 7), (2020, 2, 29, 7), (2019, 4, 31, 1), (2019, 13, 1, 1)],
                               "y int, m int, d int, n int")
    got = df.select(real_date(F.col("y"), F.col("m"), F.col("d")).isNotNull(),
                    flight_key(F.col("n"), F.col("y"), F.col("m"), F.col("d"))).collect()
    assert [tuple(r) for r in got] == [
        (False, "7::2019/2/29"), (True, "7::2020/2/29"), (False, "1::2019/4/31"), (False, "1::2019/13/1")]


def test_hour_of_day(spark):
    got = [r[0] for r in one_column(spark, [45, 2400, 1343, 5, None], "int").select(hour_of_day(F.col("v"))).collect()]
    assert got == [0, 0, 13, 0, None]


def test_fingerprint_tells_missing_from_empty(spark):
    from aerotally.operators.profiling import content_fingerprint

    df = spark.createDataFrame([("a", None), ("a", ""), ("a", None), (None, "a")], "x string, y string")
    fps = [r[0] for r in df.select(content_fingerprint(["x", "y"])).collect()]
    assert fps[0] == fps[2]
    assert len({fps[0], fps[1], fps[3]}) == 3
