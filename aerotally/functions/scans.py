"""Prefix computations over a global order without moving all rows to one task.

A window with no ``partitionBy`` sorts the whole table in a single task. The
helpers here split the order into ranges of about equal size first, with a
range partitioning: each row gets the running value inside its range from a
partitioned window, plus the carried value of all earlier ranges, computed
from one summary row per range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotally.sources.tables import checkpoint_root


def _ranged(df: DataFrame, order: list[str], total: Column, last: int,
            ranges: int | None, first: int = Window.unboundedPreceding) -> DataFrame:
    """Adds ``_range`` and ``_within``: ``total`` over rows ``first`` to ``last`` of the range, seen from each row.

    Rows are range-partitioned on ``order`` into ``ranges`` parts (by default
    as many as the input has splits, so a range stays the size of a split
    however large the data), and the partition id is the range's place in the order.
    """
    checkpoint_root(df.sparkSession)
    n = ranges or max(df.rdd.getNumPartitions(), 1)
    ranged = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(first, last)
    # Range bounds come from sampling; the rows are stored once so that all
    # later uses see the same ranges (and a lost executor cannot change them).
    return ranged.withColumn("_within", total.over(within)).checkpoint()


def running_max_before(df: DataFrame, order: str, value: str, out: str,
                       ranges: int | None = None) -> DataFrame:
    """Adds ``out``: the max of ``value`` over all rows with a smaller ``order``.

    ``order`` must be unique; NULL when no earlier row has a value.
    """
    ranged = _ranged(df, [order], F.max(value), -1, ranges)
    # One row per range: a table of n rows, so the prefix over it is cheap.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = ranged.groupBy("_range").agg(F.max(value).alias("_total")).select(
        "_range", F.max("_total").over(earlier).alias("_carry"))
    best = F.greatest(F.col("_within"), F.col("_carry"))
    return ranged.join(carry, "_range", "left").withColumn(out, best).drop("_range", "_within", "_carry")


def running_sum(df: DataFrame, order: list[str], value: str, out: str,
                ranges: int | None = None) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over all rows up to and including this one.

    Rows that tie in ``order`` should have the value 0 or be interchangeable.
    """
    ranged = _ranged(df, order, F.sum(value), 0, ranges)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carry = ranged.groupBy("_range").agg(F.sum(value).alias("_total")).select(
        "_range", F.sum("_total").over(earlier).alias("_carry"))
    total = F.col("_within") + F.coalesce("_carry", F.lit(0))
    return ranged.join(carry, "_range", "left").withColumn(out, total).drop("_range", "_within", "_carry")


def value_before(df: DataFrame, order: list[str], value: str, out: str,
                 ranges: int | None = None) -> DataFrame:
    """Adds ``out``: the ``value`` of the row just before in the whole order; NULL for the first row.

    ``value`` must never be NULL. Windows over each group of rows would give the same within
    groups, but gather a large group in one task.
    """
    ranged = _ranged(df, order, F.first(value), -1, ranges, first=-1)
    earlier = Window.orderBy("_range").rowsBetween(-1, -1)
    carry = ranged.groupBy("_range").agg(F.max_by(value, F.struct(*order)).alias("_total")).select(
        "_range", F.first("_total").over(earlier).alias("_carry"))
    return ranged.join(carry, "_range", "left").withColumn(
        out, F.coalesce("_within", "_carry")).drop("_range", "_within", "_carry")
