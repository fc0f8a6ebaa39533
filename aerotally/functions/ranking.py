"""Orderings shared by the reports: measure descending, ties by group key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ranked(df: DataFrame, measure: str, key: str | list[str], k: int | None = None) -> DataFrame:
    """Sorts by ``measure`` descending, then by the key ascending with NULL last.

    With ``k`` only the first ``k`` rows are kept; Spark plans the sort and
    limit together as a bounded top-k (``TakeOrderedAndProject``), so no full
    sort of the groups takes place.
    """
    keys = [key] if isinstance(key, str) else list(key)
    out = df.orderBy(F.desc(measure), *[F.asc_nulls_last(c) for c in keys])
    if k is not None:
        if k < 0:
            raise ValueError(f"k must be at least 0, got {k}")
        out = out.limit(k)
    return out
