"""Operators that compare documents, vectors or pages with each other."""

from __future__ import annotations

import base64
import hashlib
import pathlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aerotally.llm import components, jaccard_join, knn, line_dedup, warc
from aerotally.llm.common import stored
from tests.llm.conftest import words


def brute_classes(rows, size, percent):
    sets, parent = {}, {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()
        parent[i] = i

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {(i, len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("size,percent", [(4, 85), (5, 80)])
def test_similar_documents_match_brute_force(spark, odd_documents, size, percent):
    rng = random.Random(size)
    rows = [(r["doc_id"], r["text"]) for r in odd_documents.collect()]
    common = words(rng, 40)
    for group in range(25):
        base = words(rng, rng.randint(3, 150)).split(" ")
        for _ in range(rng.randint(1, 9)):
            text = [words(rng, 1) if rng.random() < 0.02 else w for w in base]
            rows.append((100 + len(rows), " ".join(text) + (" " + common if group % 3 == 0 else "")))
    # A group that fills several tiles, with members at and beyond the limit.
    base = words(rng, 100).split(" ")
    for _ in range(300):
        text = [words(rng, 1) if rng.random() < 0.018 else w for w in base]
        rows.append((100 + len(rows), " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = jaccard_join.jaccard_classes(docs, size, percent)
    assert {tuple(r)[:3] for r in got.collect()} == brute_classes(rows, size, percent)


def test_similar_documents_of_nothing(no_documents):
    assert jaccard_join.jaccard_classes(no_documents).count() == 0


def test_components(spark):
    pairs = [(i, i + 1) for i in range(10, 40)] + [(99, i) for i in range(50, 60)] + [(7, 7), (3, 2)]
    got = dict(components.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(10, 41), 10), **dict.fromkeys([*range(50, 60), 99], 50), 3: 2, 2: 2}


def test_components_of_a_long_chain(spark, monkeypatch):
    """Ids that rise along a chain, as versions of one document do, take few steps."""
    steps = []
    monkeypatch.setattr(components, "stored", lambda df, job: steps.append(job) or stored(df, job))
    chain = spark.range(2000).selectExpr("id as a", "id + 1 as b")
    got = components.connected_components(chain)
    assert got.where("component = 0").count() == got.count() == 2001
    assert len(steps) < 20


def test_top_k_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    x = rng.integers(-1000, 1000, (900, 8))
    x[300:700] = x[300]  # many equal vectors, hence many ties
    rows = [(int(i), v.tolist()) for i, v in enumerate(x)]
    vectors = spark.createDataFrame(rows, "id long, vec array<long>")
    got = knn.top_k(vectors, vectors.where("id % 30 = 0"), k=10, pivots=7).collect()
    expected = set()
    for q in range(0, 900, 30):
        scores = x @ x[q]
        best = [j for j in np.lexsort((np.arange(900), -scores)) if j != q][:10]
        expected |= {(q, n + 1, int(j), int(scores[j])) for n, j in enumerate(best)}
    assert {tuple(r) for r in got} == expected
    monkeypatch.setattr(knn, "BLOCK_QUERIES", 4)
    monkeypatch.setattr(knn, "CELL_ROWS", 50)
    split = knn.top_k(vectors, vectors.where("id % 30 = 0"), k=10, pivots=7).collect()
    assert {tuple(r) for r in split} == expected
    few = vectors.where("id < 4")
    assert knn.top_k(few, few.where("id = 0")).count() == 3
    assert knn.top_k(vectors.limit(0), vectors.limit(0)).count() == 0


def test_top_k_keeps_every_digit(spark):
    big = 2 ** 60
    vectors = spark.createDataFrame([(i, [big + i, 1]) for i in range(5)] + [(9, [1, 0])], "id long, vec array<long>")
    got = knn.top_k(vectors, vectors.where("id = 9"), k=3).collect()
    assert [(r["vec_id"], r["score"]) for r in sorted(got, key=lambda r: r["rank"])] == [
        (4, big + 4), (3, big + 3), (2, big + 2)]


def test_usable_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, []), (4, [None, 1.0]), (5, [float("nan")]), (6, [float("-inf")])]
    df = spark.createDataFrame(rows, "id long, v array<float>")
    assert [r["id"] for r in df.where(knn.usable(F.col("v"))).collect()] == [1]


def test_shared_passages_go_from_later_documents(spark, no_documents, odd_documents):
    rng = random.Random(8)
    passage, other, short = (words(rng, n) for n in (60, 55, 10))
    own = [words(rng, 70) for _ in range(4)]
    docs = spark.createDataFrame([
        (1, f"{short}\n{passage}\n{own[0]}\n{other}", "x"), (2, f"{other}\n{own[1]}\n{short}\n{passage}", "y"),
        (3, f"{short}\n{own[2]}", None), (4, passage, "z"), (5, None, "z")], "doc_id long, text string, removed string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs.drop("removed")).collect()}
    assert got[1] == f"{short}\n{passage}\n{own[0]}\n{other}"
    assert got[2] in (own[1], f"{own[1]}\n{short}")  # the short line goes only as part of a long block
    assert got[3] == f"{short}\n{own[2]}" and got[4] == "" and got[5] is None
    assert line_dedup.drop_repeated_lines(docs).count() == 5
    assert line_dedup.drop_repeated_lines(no_documents).count() == 0
    odd = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(odd_documents).collect()}
    assert odd[5] == "" and odd[1] is None and odd[4]


def test_passages_repeated_in_either_document_go(spark):
    """A document keeps its own lines only, however often it or the first one holds the passage."""
    rng = random.Random(9)
    passage = words(rng, 60)
    u, v, w, x, y, z = (words(rng, 20) for _ in range(6))
    docs = spark.createDataFrame([
        (1, "\n".join([u, passage, v, passage, w])), (2, "\n".join([x, passage, y])),
        (3, "\n".join([y, passage, z, passage, x]))], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {1: "\n".join([u, passage, v, passage, w]), 2: f"{x}\n{y}", 3: f"{y}\n{z}\n{x}"}


def test_passages_within_lines_go(spark):
    """Every word in a run of 50 that an earlier document holds goes, and no other; lines may break anywhere."""
    rng = random.Random(10)
    pool = [words(rng, 90).split(" ") for _ in range(6)]
    rows = []
    for i in range(60):
        text = []
        for _ in range(rng.randint(1, 4)):
            part, start = rng.choice(pool), rng.randint(0, 40)
            text += words(rng, rng.randint(1, 30)).split(" ") + part[start:start + rng.randint(45, 90)]
        rows.append((i, "".join(w + rng.choice("     \n") for w in text) + "end"))
    first, expected = {}, {}
    for i, text in rows:
        w = text.split()
        runs = [tuple(w[k:k + 50]) for k in range(len(w) - 49)]
        gone = {k + n for k, run in enumerate(runs) if first.setdefault(run, i) < i for n in range(50)}
        expected[i] = ([x for k, x in enumerate(w) if k not in gone], len(gone))
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["text"].split(), r["removed_words"]) for r in got} == expected
    assert sum(n > 0 for _, n in expected.values()) > 30


def test_archives_round_trip(spark, scratch_dir):
    page = "<p>" + "é" * 80
    pages = spark.createDataFrame(
        [(3, "http://a/ b", page), (1, None, page), (2, "u", "small"), (4, "u", "small"), (5, "u", None),
         (6, "u", "WARC/1.1\r\n\r\n" * 20), (7, "u", page), (8, "long", "x" * 17_000_000)],
        "page_id long, url string, html string")
    warc.write_archives(warc.with_first_copies(pages), f"{scratch_dir}/w", archive_bytes=500)
    got = {r["page_id"]: r for r in warc.read_archives(spark, f"{scratch_dir}/w").collect()}
    html = {r["page_id"]: (r["html"] or "").encode() for r in pages.collect()}
    assert {i: r["refers_to"] for i, r in got.items() if r["record_type"] == "revisit"} == {3: 1, 7: 1}
    assert all(r["problem"] is None and r["payload_bytes"] == len(html[i]) for i, r in got.items())
    assert all(r["payload"] == html[i] for i, r in got.items() if r["record_type"] == "response") and len(got) == 8


def test_gaps_of_damaged_archives_are_set_aside(spark, scratch_dir):
    digest = hashlib.sha256(b"body").hexdigest()
    records = [warc.member(warc.record(i, "u", b"body", digest, None, "2000-01-01T00:00:00Z")) for i in range(5)]
    folder = pathlib.Path(scratch_dir, "damaged")
    folder.mkdir()
    # The third record is cut short, made up for the test.
    (folder / "part-0").write_bytes(b"".join([*records[:2], records[2][:40], *records[3:]]))
    sound = warc.salvage_archives(spark, str(folder), f"{scratch_dir}/gaps").collect()
    assert sorted(r["page_id"] for r in sound) == [0, 1, 3, 4]
    gap = spark.read.parquet(f"{scratch_dir}/gaps").first()
    assert (gap["offset"], gap["length"]) == (len(records[0] + records[1]), 40)


def test_salvage_goes_on_after_damage():
    digest = hashlib.sha256(b"body").hexdigest()
    records = [warc.record(i, "u", b"body", digest, None, "2000-01-01T00:00:00Z") for i in range(6)]
    for pack in (warc.member, bytes):
        parts = [pack(r) for r in records]
        # Deliberately damaged for the test: one record loses bytes, the last one its end.
        data = b"".join([*parts[:2], parts[2][:40], parts[3], b"junk", *parts[4:5], parts[5][:-9]])
        rows = list(warc.salvage(data))
        assert [r["page_id"] for r in rows if not r.get("problem")] == [0, 1, 3, 4]
        assert [r["length"] for r in rows if r.get("problem")] == [40, 4, len(parts[5]) - 9]


def test_records_of_other_writers():
    """Digests by other algorithms, and several records in one gzip member, one of them damaged for the test."""
    sha1 = "sha1:" + base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    digests = [sha1, "sha1:" + "A" * 32, "xyz:1", "sha256:" + hashlib.sha256(b"body").hexdigest()]
    records = [warc.record(i, "u", b"body", d, None, "2000-01-01T00:00:00Z") for i, d in enumerate(digests)]
    rows = list(warc.salvage(warc.member(b"".join(records))))
    assert [r.get("page_id") for r in rows] == [0, None, 2, 3]
    assert rows[1]["problem"] == "payload doesn't match its digest"


def test_line_dedup_keeps_clashing_columns_apart(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, passage, 7, "a"), (2, passage + " own", 8, "b")],
                                 "doc_id long, text string, removed_lines int, removed_words string")
    rows = line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(r["text"], r["removed_words"]) for r in rows] == [(passage, 0), ("own", 60)]
    kept = corpus_pipeline.without_repeats(spark, docs, "").orderBy("doc_id").collect()
    assert [tuple(r) for r in kept] == [(1, passage, 7, "a"), (2, "own", 8, "b")]


def test_corpus_without_languages_stays(spark, odd_documents):
    docs = odd_documents.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.identified(spark, docs, "").exceptAll(docs).count() == 0
    assert corpus_pipeline.identified(spark, docs, "").count() == docs.count()


def test_language_verdicts_hold_for_texts_not_ids(spark):
    """A rejected text does not take along another text under the same id."""
    texts = [(i, "abc abd acd", "aa") for i in range(9)] + [(1, "12 34", None), (None, "abc abd", None), (None, "!", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identified(spark, docs, "").collect()
    assert sorted(r["text"] for r in kept) == ["abc abd"] + ["abc abd acd"] * 9
