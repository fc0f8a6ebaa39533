"""Runs of repeated words against a search straight from their definition."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from aerotally.llm import periodic_runs


def expected_runs(words, min_words):
    """For every period, the longest stretches in which words one period apart are equal."""
    n, out = len(words), []
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            smaller = any(all(words[k] == words[k + p] for k in range(i, i + length - p)) for p in range(1, q))
            if j > i and length >= max(min_words, 3 * q) and not smaller:
                out.append((i, length, q))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def made_up_texts():
    rng = random.Random(8)
    for i in range(150):
        words = rng.choices("ab" if i % 3 else "abcdef", k=rng.randint(0, 70))
        if i % 2 and words:
            a, p = rng.randrange(len(words)), rng.randint(1, 12)
            words[a:] = (words[a:a + p] * 70)[:rng.randint(0, 70)]
            words += rng.choices("ab", k=rng.randint(0, 5))
        yield words


def test_runs_equal_their_definition():
    texts = list(made_up_texts())
    rows = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    runs = periodic_runs.periodic_runs(np.array([ord(w) for t in texts for w in t], np.int64), rows, 6)
    first = np.searchsorted(rows, np.arange(len(texts)))
    got = [[] for _ in texts]
    for start, length, period in runs.tolist():
        got[rows[start]].append((start - int(first[rows[start]]), length, period))
    assert got == [expected_runs(t, 6) for t in texts] and sum(map(len, got)) > 100


def test_collapsed_texts_and_digests(spark, odd_documents, no_documents):
    texts = {100 + i: "  ".join(t) + "\n" for i, t in enumerate(made_up_texts())}
    texts |= {r["doc_id"]: r["text"] for r in odd_documents.collect() if r["doc_id"] != 7}
    texts[1000] = "a b c " * 5000
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = periodic_runs.collapse_runs(docs)
    got = {r["doc_id"]: r for r in found.collect()}
    digests = {r["doc_id"]: r for r in periodic_runs.run_digests(found).collect()}
    assert got.keys() == texts.keys()
    for key, text in texts.items():
        words = (text or "").split()
        runs = [(0, 15000, 3)] if key == 1000 else expected_runs(words, 24)
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        collapsed = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert [tuple(r) for r in got[key]["runs"]] == runs and got[key]["collapsed"] == collapsed
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        row = digests[key]
        assert (row["start"], row["length"], row["period"], row["n_runs"]) == (*best, len(runs))
        assert row["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert row["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["collapsed_sha256"] == hashlib.sha256(collapsed.encode()).hexdigest()
    assert periodic_runs.collapse_runs(no_documents).count() == 0


def test_rows_are_handled_alone(spark):
    """Repeated rows, a null id and clashing column names change nothing."""
    docs = spark.createDataFrame(
        [(None, "x " * 30, 1, "a"), (5, "x " * 30, 2, "b"), (5, "x " * 30, 2, "b")],
        "doc_id long, text string, runs int, collapsed string")
    assert [(r[0], r["collapsed"]) for r in periodic_runs.collapse_runs(docs).collect()] == [(None, "x"), (5, "x"), (5, "x")]
