"""Identifiers against their plain patterns, and terms that disclose them. All people and numbers are made up."""

from __future__ import annotations

import random
import re

from aerotally.llm import personal_data as pii
from tests.llm.conftest import words


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def expected_identifiers(text):
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t, d: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t, d: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t, d: 14 <= len(d) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t, d: 10 <= len(d) <= 15),
    }
    found = [(m.start(), m.end(), k) for k, (rule, fits) in rules.items() for m in re.finditer(rule, text)
             if fits(m.group(), re.sub("[^0-9]", "", m.group()))]
    return sorted(found, key=lambda f: (f[0], list(rules).index(f[2])))


def test_identifiers_equal_their_patterns():
    rng = random.Random(7)
    pieces = ["a", "b.", "@", "@x.y", ".", "-", " ", "+1", "(5", ") ", "127.0.0.1", "300.1.1.1", "4111 1111 1111 1111",
              "4111-1111-1111-1112", "55", "0001.", "é", "%", "+44 20 7946 0958"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(4000)]
    found = [pii.identifiers(t) for t in texts]
    assert found == [expected_identifiers(t) for t in texts]
    assert {f[2] for own in found for f in own} == set(pii.KINDS)


def test_time_grows_with_the_text_only():
    for text in ("x" * 2_000_000, "1" * 2_000_000, "x@" * 500_000, "1.1" * 500_000, "+1(" * 500_000):
        pii.identifiers(text)


def disclosing_documents():
    rng = random.Random(9)
    rows = []
    for i in range(12):  # The name stands near the address in many surroundings, and once elsewhere.
        rows.append((i, f"{words(rng, 15)} Zoltan, z.k@mail.example {words(rng, 15)}"))
    rows.append((12, words(rng, 30) + " zoltan " + words(rng, 5)))
    passage = f"{words(rng, 15)} rareword q@mail.example {words(rng, 15)}"
    rows += [(20 + i, passage) for i in range(10)]  # A copied passage proves nothing about its words.
    rows += [(40 + i, words(rng, 40)) for i in range(50)]
    return rows


def test_terms_that_disclose_an_identifier(spark):
    rows = disclosing_documents()
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, spans string")
    found = pii.find_personal_data(docs)
    for r in found.collect():
        text = dict(rows)[r["doc_id"]]
        terms = [text[s["start"]:s["end"]].lower() for s in r["spans"] if s["kind"] == "term"]
        assert terms == (["zoltan"] if r["doc_id"] <= 12 else [])
        assert [(s["start"], s["end"], s["kind"]) for s in r["spans"] if s["kind"] != "term"] == expected_identifiers(text)
    clean = {r["doc_id"]: r["text"] for r in pii.sanitize(docs, found, remove_from=0.05).collect()}
    assert " <NAME>, <EMAIL> " in clean[0] and " <WORD> " in clean[12] and "rareword <EMAIL>" in clean[20]
    assert clean[40] == dict(rows)[40] and " , <EMAIL> " in pii.sanitize(docs, found).where("doc_id = 0").first()["text"]


def test_odd_documents(spark, odd_documents, no_documents):
    found = pii.find_personal_data(odd_documents)
    assert found.count() == odd_documents.count() and found.where("size(spans) > 0").count() == 0
    assert pii.sanitize(odd_documents, found).exceptAll(odd_documents).count() == 0
    assert pii.find_personal_data(no_documents).count() == 0
    twice = spark.createDataFrame([(None, "a@b.cd"), (1, "a@b.cd x"), (1, "a@b.cd x"), (1, "y")], "doc_id long, text string")
    spans = sorted(len(r["spans"]) for r in pii.find_personal_data(twice).collect())
    assert spans == [0, 1, 1, 1]
    cleaned = [r["text"] for r in pii.sanitize(twice, pii.find_personal_data(twice)).collect()]
    assert sorted(cleaned) == ["<EMAIL>", "<EMAIL> x", "<EMAIL> x", "y"]
