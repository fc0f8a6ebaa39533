"""Latency percentiles over the months of load tests, from stored monthly summaries.

A store holds two Parquet tables, partitioned by month: ``summaries`` with one mergeable quantile
sketch per endpoint, version, number of clients and month, and ``runs`` with a digest of every
run that was counted, so that a run submitted again later is known without its samples.
Months are added in order; the samples of earlier months are never read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerotally.operators.flight_table import path_exists
from aerotally.operators.latency import PERCENTILES, samples_flat
from aerotally.sources.tables import stored

GROUP = ["endpoint", "version", "clients"]
# Values that a sketch keeps per level: ranks are then off by less than 0.1% of the samples.
SKETCH_SIZE = 4096


def add_months(spark: SparkSession, runs: DataFrame, store: str) -> None:
    """Summarises load-test runs (``log_id, endpoint, version, submitted_at, body``) into the store.

    A run counts in the month it was first submitted, once for equal endpoint, version and
    body. ``runs`` holds whole months; adding a month again replaces its summaries.
    """
    # Digests stand for the bodies, which can be very long.
    named = runs.select("*", F.sha2("body", 256).alias("digest"), F.trunc(F.col("submitted_at").cast("date"), "month").alias("month"))
    same_run = ["endpoint", "version", "digest"]
    first = named.groupBy(*same_run).agg(F.min_by("log_id", F.struct("month", "log_id")).alias("log_id"), F.min("month").alias("month"))
    if path_exists(spark, f"{store}/runs"):
        held = spark.read.parquet(f"{store}/runs").select(*[F.col(c).alias(f"held_{c}") for c in [*same_run, "month"]])
        known = F.col("held_month").cast("date") < F.col("month")
        for c in same_run:
            known = known & F.col(c).eqNullSafe(F.col(f"held_{c}"))
        first = first.join(held, known, "left_anti")
    first = stored(first, "first-runs")
    samples = samples_flat(
        runs.join(first.select("log_id", "month"), "log_id"), carry=["endpoint", "version", "month"]).where("latency_ms >= 0")
    summaries = samples.groupBy(*GROUP, "month").agg(
        F.count("*").alias("new_samples"), F.kll_sketch_agg_bigint("latency_ms", SKETCH_SIZE).alias("sketch"))
    for rows, name in ((summaries, "summaries"), (first.drop("log_id"), "runs")):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{store}/{name}")


def _quantiles(sketch: str) -> list[Column]:
    return [F.kll_sketch_get_quantile_bigint(sketch, F.lit(p)).cast("double").alias(name) for name, p in PERCENTILES.items()]


def _summaries(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(f"{store}/summaries").withColumn("month", F.col("month").cast("date"))


def percentiles_by_month(spark: SparkSession, store: str) -> DataFrame:
    """For every group and month with samples: the percentiles of all samples up to that month.

    The window holds one group's months.
    """
    so_far = Window.partitionBy(*GROUP).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    merged = _summaries(spark, store).select(
        *GROUP, "month", "new_samples", F.sum("new_samples").over(so_far).alias("samples"),
        F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).over(so_far).alias("merged"))
    return merged.select(*GROUP, "month", "new_samples", "samples", *_quantiles("merged"))


def percentiles_between(spark: SparkSession, store: str, first: dt.date, last: dt.date) -> DataFrame:
    """Percentiles per group over the months from ``first`` to ``last``; only their summaries are read."""
    span = _summaries(spark, store).where(F.col("month").between(F.lit(first), F.lit(last)))
    return span.groupBy(*GROUP).agg(
        F.sum("new_samples").alias("samples"), F.kll_merge_agg_bigint("sketch", SKETCH_SIZE).alias("merged")).select(
        *GROUP, "samples", *_quantiles("merged"))
