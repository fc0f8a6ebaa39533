"""Frequent items in one pass with bounded memory, from Spark's frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(items: DataFrame, support: float, error: float) -> DataFrame:
    """``item, approx_count`` for every item that occurs more than ``support * N`` times.

    ``items`` has one non-null string column ``item``. ``approx_count`` is at
    least the true count and at most ``error * N`` above it. At most
    ``1/support`` rows come back, largest first.
    """
    if not 0 < error <= support < 1:
        raise ValueError("need 0 < error <= support < 1")
    # A sketch with room for m items errs by at most 3.5 N / m. It reports items whose
    # sure count is above that error, so the error must stay below half the support.
    tracked = math.ceil(3.5 / min(error, support / 2))
    found = items.agg(
        F.count("item").alias("n"),
        F.call_function("approx_top_k", F.col("item"), F.lit(math.ceil(1 / support)), F.lit(tracked)).alias("top"))
    return found.select("n", F.inline("top").alias("item", "approx_count")).where(
        F.col("approx_count") > support * F.col("n")).select("item", "approx_count").orderBy(
        F.desc("approx_count"), F.asc("item"))
