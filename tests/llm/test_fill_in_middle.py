"""Cut and rearranged texts: brute-force cuts, exact way back."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerotally.llm import fill_in_middle as fim


def test_ranks_equal_counts():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 7, 500).astype(np.uint8)
    matrix = fim.WaveletMatrix(values, 3)
    places = np.array([0, 1, 250, 499, 500])
    for v in range(8):
        assert matrix.rank(v, places).tolist() == [int((values[:p] == v).sum()) for p in places]


def unit_starts(text, unit):
    if unit == "characters":
        return list(range(len(text)))
    if unit == "words":
        return [m.start() for m in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    return [i for i in range(len(text)) if i == 0 or text[i - 1] == "\n"]


@pytest.mark.parametrize("unit", ["characters", "words", "lines"])
def test_cuts_and_forms_equal_their_definition(spark, odd_documents, no_documents, unit):
    rng = random.Random(2)
    texts = {100 + i: "".join(rng.choices("ab é漢🙂\n\t", k=rng.randint(0, 40))) for i in range(300)}
    texts |= {r["doc_id"]: r["text"] for r in odd_documents.collect()}
    texts |= {500: "a<S>b" * 9, 501: "<<P<S" * 9, 502: "\x00\x85 x"}
    docs = spark.createDataFrame([(k, t, "clash") for k, t in texts.items()], "doc_id long, text string, form string")
    made = fim.rearrange(docs, unit).withColumn("back", fim.restored(F.col("output"), F.col("form")))
    rows = {r["doc_id"]: r for r in made.collect()}
    assert rows.keys() == texts.keys()
    for key, text in texts.items():
        text, row = text or "", rows[key]
        digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
        starts = unit_starts(text, unit)
        n = len(starts)
        assert row["n"] == n and row["back"] == text
        if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
            assert (row["form"], row["prefix_units"], row["middle_units"], row["output"]) == ("plain", None, None, text)
            continue
        first, second = sorted([h[0] % (n + 1), h[1] % (n + 1)])
        a, b = ((starts + [len(text)])[k] for k in (first, second))
        assert (row["prefix_units"], row["middle_units"]) == (first, second - first)
        parts = ["<P>" + text[:a], "<S>" + text[b:], "<M>" + text[a:b]]
        assert row["form"] == ("spm" if h[3] % 100 < 20 else "psm")
        assert row["output"] == "".join(parts if row["form"] == "psm" else [parts[1], parts[0], parts[2]])
    assert fim.rearrange(no_documents, unit).count() == 0
    alone = docs.limit(1).select(F.lit(None).cast("long").alias("doc_id"), F.lit("a b").alias("text"))
    assert fim.rearrange(alone.union(alone), unit).distinct().count() == 1
