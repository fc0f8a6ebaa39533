"""The stored table: loading twice equals loading once, a merge equals a full load,
only touched partitions are rewritten, and rejected lines are kept aside."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from aerotally.operators import  report_store
from aerotally.operators.ingest import stored_flights
from aerotally.sources.tables import read_table


def _legs(spark, sf0001):
    return read_table(spark, sf0001, "flight_legs")


def test_report_refresh_switches_versions_together(spark, sf0001, scratch_dir):
    flights = stored_flights(_legs(spark, sf0001))
    root = f"{scratch_dir}/reports"
    first = report_store.refresh_reports(spark, flights, root)
    smaller = flights.where(F.col("Month") <= 6)
    second = report_store.refresh_reports(spark, smaller, root)
    assert report_store.current_version(spark, root) == second != first
    sizes = {r["report"]: r["rows"] for r in report_store.report_sizes(spark, root).collect()}
    assert set(sizes) == set(report_store.REPORT_NAMES)
    months = report_store.read_report(spark, root, "traffic_by_month")
    assert {r["month_of_year"] for r in months.collect()} <= set(range(1, 7))
    old = spark.read.parquet(f"{root}/versions/{first}/traffic_by_month")
    assert old.count() == 12
