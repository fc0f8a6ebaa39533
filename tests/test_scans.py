"""The running maximum over a global order, split into ranges, equals a plain loop."""

from __future__ import annotations

import random

from aerotally.functions.scans import running_max_before


def test_running_max_before_matches_a_loop(spark):
    rng = random.Random(11)
    order = rng.sample(range(100_000), 2_000)
    rows = [(seq, rng.choice([None, *range(50)])) for seq in order]
    df = spark.createDataFrame(rows, "seq bigint, v int").repartition(5)
    got = {r["seq"]: r["prev"] for r in running_max_before(df, "seq", "v", "prev", ranges=7).collect()}
    best = None
    for seq, v in sorted(rows):
        assert got[seq] == best
        if v is not None:
            best = v if best is None else max(best, v)
