"""Tokenisers, keyed sums, frequent items and latency percentiles on small built inputs."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest

from aerotally.functions.frequent import heavy_hitters
from aerotally.operators import text


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_split_on_single_spaces_keeps_inner_empty_tokens(spark):
    lines = _lines(spark, [" a  b  ", "", "  ", "a\tb"])
    got = {r["word"]: r["word_count"] for r in text.word_count_spaces(lines).collect()}
    assert got == {"": 3, "a": 1, "b": 1, "a\tb": 1}


def test_whitespace_words(spark):
    lines = _lines(spark, [" a  b  ", "", "  ", "a\tb", "x y z w", "cobre, cobre"])
    got = {r["word"]: r["word_count"] for r in text.word_count_whitespace(lines).collect()}
    assert got == {"a": 2, "b": 2, "x y": 1, "z": 1, "w": 1, "cobre,": 1, "cobre": 1}


def test_pair_lines_format(spark):
    counts = spark.createDataFrame([("ola", 3)], "word string, word_count bigint")
    assert text.pair_lines(counts).first()["value"] == "(ola,3)"


def test_keyed_sum_rules(spark):
    # Made-up records for the test: valid, repeated, odd and broken bodies.
    bodies = [
        '{"id": "Fleet/Distance", "tempo": 10}',
        '{"tempo": "20", "id": "fleet/distance", "extra": 1}',
        '{"id": "fleet/distance", "tempo": 12.7}',
        '{"id": "fleet/distance", "tempo": -3.9}',
        '{"id": " fleet/distance", "tempo": 1}',
        '{"id": "fleet/distance", "tempo": null}',
        '{"id": "fleet/distance"}',
        '{"id": 5, "tempo": 5}',
        '{"id": "fleet/distance", "tempo": "1.5"}',
        '{"id": "fleet/dist',
        '[1, 2]',
        '{"id": "\\u00c9TAT", "tempo": 2}',
        '{"id": "Fleet/Distance", "tempo": 10}',
        '{"id": "huge", "tempo": 1e30}',
    ]
    records = spark.createDataFrame([("f", b) for b in bodies], "export_file string, body string")
    got = {r["word"]: r["word_count"] for r in text.keyed_sum(records).collect()}
    assert got == {"fleet/distance": 10 + 20 + 12 - 3 + 10, " fleet/distance": 1, "état": 2}
    assert text.keyed_sum_rejects(records).count() == 7


def test_heavy_hitters_bounds_on_skewed_items(spark):
    rng = random.Random(7)
    items = ["hot"] * 3000 + [f"w{rng.randint(0, 400)}" for _ in range(6000)] + [
        f"rare{i}" for i in range(3000)]
    rng.shuffle(items)
    df = spark.createDataFrame([(x,) for x in items], "item string").repartition(6)
    n = len(items)
    exact = {}
    for x in items:
        exact[x] = exact.get(x, 0) + 1
    got = {r["item"]: r["approx_count"] for r in heavy_hitters(df, 1 / 200, 1 / 2000).collect()}
    assert len(got) < 200
    assert all(x in got for x, c in exact.items() if c > n / 200)
    assert all(exact[x] <= a <= exact[x] + n / 2000 for x, a in got.items())
    # Far more distinct items than the sketch has room for.
    got = {r["item"]: r["approx_count"] for r in heavy_hitters(df, 1 / 10, 1 / 20).collect()}
    assert "hot" in got and len(got) < 10
    assert all(exact[x] <= a <= exact[x] + n / 20 for x, a in got.items())


def _runs(spark, docs):
    rows = [(i, "/e", v, b) for i, (v, b) in enumerate(docs, start=1)]
    return spark.createDataFrame(rows, "log_id bigint, endpoint string, version string, body string")
