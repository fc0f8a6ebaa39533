"""Operators that judge, place, mix or encode single documents."""

from __future__ import annotations

import collections
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aerotally.llm import bpe, language_id, mixing, quality_model, quality_rules, sharding
from tests.llm.conftest import words

WORD = r"[^\x20\x09-\x0D]+"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def expected_counts(text):
    text = text or ""
    w = re.findall(WORD, text)
    runs = collections.Counter(tuple(w[i:i + 3]) for i in range(len(w) - 2))
    covered = {k for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
    lines = [x for x in text.split("\n") if re.search(WORD, x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_rule_counts_and_base_rules(spark, odd_documents, no_documents):
    more = spark.createDataFrame(
        [(20, "a b c a b c #x\n\n a b\n a b\n", "aa", "s1", "", 0), (21, "é " * 90, "aa", "s1", "", 0)], odd_documents.schema)
    docs = odd_documents.union(more)
    got = {r["doc_id"]: r for r in quality_rules.quality_rules(docs).collect()}
    for r in docs.collect():
        counts = expected_counts(r["text"])
        row = got[r["doc_id"]]
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == counts
        assert row["base_failed"] == (counts[0] < 50 or 100 * counts[4] > 50 * counts[0])
        assert not (row["base_failed"] and row["kept"])
    assert got[4]["kept"] and quality_rules.quality_rules(no_documents).count() == 0


def test_rules_adapt_to_the_group(spark):
    rng = random.Random(1)
    texts = [(i, words(rng, 100), "aa", "s") for i in range(60)] + [
        (100, " ".join(w + "###" for w in words(rng, 100).split()), "aa", "s")]
    # In the other source signs are usual, so the same text stays.
    texts += [(200 + i, " ".join(w + "###" for w in words(rng, 100).split()), "aa", "t") for i in range(60)]
    got = dict(quality_rules.quality_rules(spark.createDataFrame(
        texts, "doc_id long, text string, lang string, source string")).select("doc_id", "kept").collect())
    assert [k for k, kept in got.items() if not kept] == [100]


def test_mix_meets_targets(spark, no_documents):
    rng = random.Random(2)
    sources = [None, "a", "b", "c", "d"]
    rows = [(i, words(rng, rng.randint(0, 300)), rng.choice(sources)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, shard_words=20_000).collect()
    size = {s: sum(len(t.split()) for _, t, x in rows if x == s) for s in sources}
    # Shared out again and again by weight, as the rule is stated.
    weight = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    target, open_, left = {}, set(sources), 1.5 * sum(size.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] > 2 * size[s]}
        target |= {s: 2 * size[s] for s in over} if over else share
        left -= sum(2 * size[s] for s in over)
        open_ = open_ - over if over else set()
    for s in sources:
        own = [r for r in mix if r["source"] == s]
        assert all(abs(r["target"] - target[s]) < 1e-6 * target[s] and r["source_size"] == size[s] for r in own)
        assert abs(sum(r["taken"] for r in own) - target[s]) <= 0.02 * target[s]
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in mix)
    again = mixing.mix_sources(docs, shard_words=20_000).select("doc_id", "taken").collect()
    assert dict(again) == {r["doc_id"]: r["taken"] for r in mix}
    assert mixing.mix_sources(no_documents).count() == 0


def test_mixed_corpus_keeps_columns(odd_documents):
    mixed = mixing.repeat_documents(odd_documents, mixing.mix_sources(odd_documents))
    assert mixed.schema == odd_documents.schema
    assert max(collections.Counter(r["doc_id"] for r in mixed.collect()).values()) <= 2


def test_mixed_corpus_meets_targets_of_thin_sources(spark, monkeypatch):
    """A source with about one document per shard, or one in all, keeps its part of the mix."""
    monkeypatch.setattr(mixing, "REGION", 8)
    rng = random.Random(3)
    sources = ["a"] * 300 + ["b"] * 20 + ["c"]
    docs = spark.createDataFrame(
        [(i, words(rng, 100), s) for i, s in enumerate(sources)], "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, weights=(80, 1, 0.05), shard_words=500)
    target = {r["source"]: r["target"] for r in mix.select("source", "target").distinct().collect()}
    kept = collections.Counter(r["source"] for r in mixing.repeat_documents(docs, mix).collect())
    assert target["b"] < 0.4 * 2000 and target["c"] < 50
    assert all(abs(100 * kept[s] - target[s]) <= 50.001 for s in "ab") and kept["c"] == 1


def test_mixed_corpus_repeats_what_the_mix_takes(spark):
    """Documents come as often as the mix takes them; only those it takes in part are rounded."""
    rng = random.Random(5)
    docs = spark.createDataFrame(
        [(i, words(rng, rng.randint(1, 60)), "ab"[i % 2]) for i in range(400)], "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, shard_words=1000)
    copies = collections.Counter(r["doc_id"] for r in mixing.repeat_documents(docs, mix).collect())
    other = [r for r in mix.collect() if abs(copies[r["doc_id"]] * r["size"] - r["taken"]) >= r["size"]]
    assert len(other) <= 4  # where a source's rounded parts don't add up to its target


def test_apportion_by_highest_quotients(spark):
    """Equal to dealing out one seat after another, also where a large party gets less than its whole share."""
    rng = random.Random(12)
    groups = {"a": ([53, 24, 23], 7), "b": ([5200] + [600] * 8, 10), "c": ([0, 0], 0), "d": ([1], 1000), "e": ([0, 5, 0], 3)}
    for i in range(40):
        groups[f"r{i}"] = ([int(rng.paretovariate(0.7)) for _ in range(rng.randint(1, 30))], rng.randint(0, 200))
    rows = [(g, k, v, n) for g, (votes, n) in groups.items() for k, v in enumerate(votes)]
    parties = spark.createDataFrame(rows, "g string, p int, votes long, seats long")
    quota = {(r["g"], r["p"]): r["quota"] for r in mixing.apportion(parties, ["g"], ["p"], "votes", F.col("seats")).collect()}
    for g, (votes, n) in groups.items():
        held = [0] * len(votes)
        for _ in range(n):
            best = max(range(len(votes)), key=lambda k: (votes[k] / (2 * held[k] + 1), -k))
            held[best] += 1
        assert [quota[g, k] for k in range(len(votes))] == held, g


def test_kept_documents_lie_in_exact_ranges(spark):
    rng = random.Random(13)
    rows = [(i, " ".join(w + "#" * (rng.random() < i % 7 / 20) for w in words(rng, 60 + i % 50).split())
             + ("\nx" * (i % 11 == 0) * 9), rng.choice(["aa", None]), "s") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = quality_rules.quality_rules(docs, fence=1.0).collect()
    lang = {r[0]: r[2] for r in rows}
    usual = {r["doc_id"]: not r["base_failed"] for r in got}
    for over, under, least in quality_rules.RATIOS.values():
        for group in ("aa", None):
            ratio = {r["doc_id"]: r[over] / r[under] for r in got if lang[r["doc_id"]] == group and not r["base_failed"]}
            ranked = sorted(ratio.values())
            low, high = (ranked[math.ceil(q * len(ranked)) - 1] for q in (0.25, 0.75))
            reach = max(high - low, least)
            for i, value in ratio.items():
                usual[i] &= low - reach <= value <= high + reach
    assert {r["doc_id"]: r["kept"] for r in got} == usual and 10 < sum(usual.values()) < 395


@pytest.mark.parametrize("labelled", [1, 3, 60])
def test_quality_from_few_labels_and_repeated_rows(spark, labelled):
    rng = random.Random(14)
    docs = spark.createDataFrame([(i, words(rng, 50 if i % 2 else 3)) for i in range(labelled)] * 20, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality")).distinct()
    scores = quality_model.score_quality(docs, labels).collect()
    assert len(scores) == 20 * labelled and all(0 <= r["score"] <= 1 for r in scores)


def test_languages_with_many_characters_stay(spark):
    """Texts stay though most of their letter groups are too rare to be learned; foreign ones go."""
    rng = random.Random(6)
    # Made-up words of three characters each: only the groups inside a word are frequent.
    vocabulary = ["".join(chr(0x4E00 + 3 * i + k) for k in range(3)) for i in range(1000)]
    rows = [(i, "".join(rng.choices(vocabulary, k=700)), "zh") for i in range(200)]
    rows += [(i, "".join(rng.choices(vocabulary, k=10)), "zh") for i in range(200, 300)]
    rows += [(i, words(rng, 100), "aa") for i in range(300, 320)]
    rows += [(i, "".join(chr(rng.randint(0xAC00, 0xD000)) for _ in range(300)), None) for i in range(320, 330)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = language_id.learn_filter(docs)
    assert dict(zip(known.languages, known.coverage))["zh"] < 0.5
    assert {r["doc_id"] for r in corpus_pipeline.identified(spark, docs, "").collect()} == set(range(320))


def test_languages(spark, odd_documents, no_documents):
    rng = random.Random(3)
    letters = {"aa": "abcde", "bb": "cdefg", "cc": "efghé"}
    rows = [(i, lang, " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(40)))
            for i in range(150) for lang in letters]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    known = language_id.learn_filter(docs.where("doc_id < 100"))
    got = language_id.identify(docs.where("doc_id >= 100"), known).join(docs.select("doc_id").distinct(), "doc_id").count()
    assert got == 150
    column = language_id.language_column(spark, known)
    held_out = docs.where("doc_id >= 100").select("lang", column(F.col("text")).alias("x")).collect()
    assert np.mean([r["lang"] == r["x"]["lang_pred"] for r in held_out]) >= 0.98
    odd = {r["doc_id"]: r for r in language_id.identify(odd_documents, known).collect()}
    assert {i for i, r in odd.items() if r["lang_pred"] == "und"} == {1, 2, 3, 10}
    assert all(0 <= r["score"] <= 1 for r in odd.values())
    nothing = language_id.learn_filter(no_documents)
    assert {r["lang_pred"] for r in language_id.identify(odd_documents, nothing).collect()} == {"und"}


def test_quality_scores(spark, odd_documents, no_documents):
    rng = random.Random(5)
    rows = [(i, words(rng, 80) if i % 4 else " ".join([words(rng, 1)] * 80)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("quality"))
    got = quality_model.score_quality(docs, labels).where("held_out").collect()
    assert len(got) > 40 and np.mean([r["predicted"] == (r["doc_id"] % 4 > 0) for r in got]) >= 0.97
    odd = quality_model.score_quality(odd_documents, labels).collect()
    assert len(odd) == odd_documents.count() and all(0 <= r["score"] <= 1 for r in odd)
    assert {r["score"] for r in quality_model.score_quality(odd_documents, labels.limit(0)).collect()} == {0.5}
    assert quality_model.score_quality(no_documents, labels).count() == 0


def test_isotonic_pools_neighbours():
    assert quality_model.isotonic(np.array([1., 1, 2, 1]), np.array([0., 1, 1, 1])).tolist() == pytest.approx([0, 2 / 3, 2 / 3, 1])


def test_shards_are_even_and_stable(spark, no_documents):
    names = [f"s{i}" for i in range(20)]
    owners = sharding.slot_owners(names, 10_007)
    counts = np.bincount(owners)
    assert counts.max() - counts.min() <= 1
    fewer = sharding.slot_owners(names[:-1], 10_007)
    assert np.mean(owners[owners < 19] != fewer[owners < 19]) < 0.25
    ids = spark.range(2000).withColumn("slot", F.lit("clash"))
    placed = sharding.place(ids, "id", names).collect()
    assert len(placed) == 2000 and {r["shard"] for r in placed} == set(names)
    assert sharding.place(no_documents, "doc_id", names).count() == 0


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="no tokenizer file")
def test_encoding_equals_the_library(odd_documents, no_documents, spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    # Made-up strings that try signs, joined emoji, special tokens and letters with odd lower case.
    odd = ["it's WE'LL ΑΣ ΣΑΣ. İI ½ ² \x85\xa0x", "a<|endoftext|>b </w>", "日本語 ✈️👩‍👧 é", "aaaa" * 50, "\x00 \x1c"]
    docs = odd_documents.select("doc_id", "text").union(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = bpe.decode(bpe.encode(docs, TOKENIZER), TOKENIZER).collect()
    assert sorted(rows) == sorted(bpe.encode_and_decode(docs, TOKENIZER).collect())
    for r in rows:
        ids = library.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert r["ids"] == ids and r["decoded"] == library.decode(ids, skip_special_tokens=False)
    assert bpe.encode(no_documents, TOKENIZER).count() == 0
