"""Journeys, connections and changes over made-up flights, against plain searches."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from aerotally.functions.scans import value_before
from aerotally.operators import history
from aerotally.operators.ingest import stored_flights
from aerotally.sources.tables import read_table

DAY = 1440


def times(f):
    if f["CRSDepTime"] is None or f["CRSArrTime"] is None or f["Origin"] is None:
        return None
    leaves, arrives = ((t // 100 * 60 + t % 100) % DAY for t in (f["CRSDepTime"], f["CRSArrTime"]))
    day = dt.date(2019, 1, f["DayofMonth"]).toordinal() * DAY
    return day + leaves, day + arrives + (DAY if leaves - arrives > DAY // 2 else 0)


def earliest(rows, source, start):
    """Takes every flight that can be taken until there are no more; local times may run backwards."""
    usable = [(f, *times(f)) for f in rows if times(f) and not f["Cancelled"] and not f["Diverted"] and f["DayofMonth"] >= start]
    taken, landed = set(), {}
    while True:
        new = [(f, lands) for f, leaves, lands in usable if f["key"] not in taken and (
            f["Origin"] == source or f["Origin"] in landed and leaves >= landed[f["Origin"]][0] + 45)]
        if not new:
            return {a: (lands, key.decode()) for a, (lands, key) in landed.items() if a != source}
        for f, lands in new:
            taken.add(f["key"])
            landed[f["Dest"]] = min(landed.get(f["Dest"], (lands, b"~")), (lands, f["key"].encode()))


def test_changes_lead_to_the_stored_values(spark, sf0001):
    legs = read_table(spark, sf0001, "flight_legs")
    log, flights = history.change_log(legs), stored_flights(legs)
    last = log.groupBy("key", "column_name").agg(F.max_by("new_value", "ingest_seq").alias("value"))
    cells = flights.select("key", F.explode(F.array(*[
        F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("held")) for c in history.CHANGING_COLUMNS])).alias("cell"))
    joined = last.join(cells, (last["key"] == cells["key"]) & (F.col("column_name") == F.col("cell.name")))
    assert joined.count() == last.count() > 0
    assert joined.where(~F.col("value").eqNullSafe(F.col("cell.held"))).count() == 0


def test_value_before_crosses_ranges(spark):
    """One key holds most rows, so its chain runs over many ranges."""
    rows = [("hot" if i % 5 else f"k{i}", i) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, n int").withColumn("v", F.struct("k", "n"))
    got = {(r["k"], r["n"]): r["b"] and tuple(r["b"]) for r in value_before(df, ["k", "n"], "v", "b", ranges=7).collect()}
    order = sorted(rows)
    assert got == dict(zip(order, [None, *order[:-1]]))


def test_request_times_are_replaced_as_a_whole(spark, scratch_dir):
    from aerotally.operators.text import load_request_times

    bodies = ['{"id": " A\\u00e7/", "tempo": 12.5}', '{"tempo": "-7", "x": [1]}', '{"id": 5, "tempo": "1.5"}', "{}", '{"id": "a"} x',
              '{"id": "cut', "[1]", '{"id": null, "tempo": true}', '{"tempo": 1e3}']
    records = spark.createDataFrame([("f", b) for b in bodies], "export_file string, body string")
    table, rejects = f"{scratch_dir}/table", f"{scratch_dir}/rejects"
    spark.range(3).write.parquet(table)
    for _ in range(2):
        load_request_times(records, table, rejects)
        got = sorted((r["id"] or "", r["tempo"] or 0) for r in spark.read.parquet(table).collect())
        assert got == [("", -7), ("", 0), ("", 0), ("", 0), ("", 1000), (" Aç/", 12.5)]
        assert sorted(r["body"] for r in spark.read.parquet(rejects).collect()) == sorted(bodies[i] for i in (4, 5, 6))
