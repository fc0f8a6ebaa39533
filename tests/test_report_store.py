"""Stored endpoint reports equal the single ones, from one reading of the flights."""

from __future__ import annotations

import pytest

from aerotally.operators import report_store, reports
from aerotally.operators.ingest import stored_flights
from aerotally.sources.tables import read_table, stored
from tests.helpers import spark_rows


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def flights(request, spark, data_root):
    return stored(stored_flights(read_table(spark, f"{data_root}/{request.param}", "flight_legs")), "flights")


def test_reports_equal_those_from_the_flights(flights):
    summary = stored(report_store.endpoint_summary(flights), "summary")
    built = report_store.endpoint_reports(summary)
    assert list(built) == report_store.REPORT_NAMES
    for name, report in built.items():
        single = reports.traffic_by_hour_at_busiest_origin if name == "airport_traffic_by_hour" else getattr(reports, name)
        assert report.columns == single(flights).columns
        assert spark_rows(report, True) == spark_rows(single(flights), True), name


def test_summary_reads_the_flights_once(flights):
    plan = report_store.endpoint_summary(flights)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and plan.count("Exchange hashpartitioning") == 1
