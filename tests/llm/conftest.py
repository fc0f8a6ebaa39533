"""Helpers for the corpus operator tests: small made-up documents, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, row string, size int"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty and blank texts, one long text, copies, nulls elsewhere, clashing extra columns."""
    rng = random.Random(4)
    base = words(rng, 120)
    parts = base.split(" ")
    near = " ".join([*parts[:60], "changed", *parts[61:]])
    rows = [
        (1, None, "aa", "s1"), (2, "", "aa", "s1"), (3, " \t\n ", None, None), (4, base, "aa", "s2"),
        (5, base, "aa", "s2"), (6, near, "aa", None), (7, words(rng, 30_000), "bb", "s1"),
        (8, "one", "bb", "s3"), (9, "One", None, "s3"), (10, "12 34 !!", "bb", "s3"),
        (11, "x" * 50_000, None, "s2"), (12, words(rng, 80) + "\n" + base, "bb", "s1"),
    ]
    return spark.createDataFrame([(*r, "extra", i) for i, r in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
