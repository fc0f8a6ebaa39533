"""Named jobs of (spark, data_dir), gathered by name for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aerotally.operators import reports
from aerotally.plans import (
    flight_reports, history_jobs, lookup_jobs, network_jobs, schedule_jobs,
    text_jobs,
)

# Arguments that a report over the stored flight table can take, with their types.
REPORT_ARGUMENTS = {"month": int, "year": int, "airport": str, "flight_num": str, "date": str,
                    "from_date": str, "to_date": str, "key": str, "k": int}

_MODULES = (flight_reports, lookup_jobs, text_jobs, network_jobs,
            history_jobs, schedule_jobs)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job whose parameters are exactly (spark, data_dir)."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
                found[name] = fn
    return found
