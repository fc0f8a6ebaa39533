"""Personal data in texts: identifiers by their form, and terms that give them away.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Removing only those
can leave words, such as a name or an account, from which the identifier can be told. How
much of an identifier e stays secret once a term t is known is its information content less
their pointwise mutual information, IC(e) - PMI(e; t) = -log2 P(e | t), in bits. The corpus
gives P(e | t): the share of the documents with t in which it stands near e. Terms that
leave fewer bits than a threshold are generalised, those that leave almost none are removed.

Only terms seen near one identifier in several different surroundings are judged, since
every rare word of a passage that is copied around would count otherwise.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm.common import slices, stored
from aerotally.llm.periodic_runs import flat_words

# Texts are handled in runs of about so many bytes, which bounds a task's memory.
RUN_BYTES = 4_000_000
KINDS = ("email", "ip", "card", "phone")
TERM = "term"
SPANS = "array<struct<start:int,end:int,kind:string>>"

LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Numbers begin where a run of digits does, as a later start in the same run could match no better.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGES = string.punctuation + "«»„“”‚‘’…¿¡–—"

# Words on each side of an identifier that count as near.
NEAR_WORDS = 10
# Bits in the filter of terms looked for in all texts: it has 2 MB however many terms there are.
FILTER_BITS = 1 << 24


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all identifiers, in order; the time is in proportion to the text."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(LOCAL_PART))
        domain = MAIL_DOMAIN.match(text, at) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            found.append((start, done, "email"))
        at = text.find("@", done)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m.group().split(".")):
            found.append((*m.span(), "ip"))
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    for m in PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m.group())) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=lambda f: (f[0], KINDS.index(f[2])))


def term_of(word: str) -> str:
    """A word in lower case without punctuation around it."""
    return word.strip(EDGES).lower()


def term_hash(terms: np.ndarray) -> np.ndarray:
    return pd.util.hash_array(terms, categorize=False).view(np.int64) if len(terms) else np.empty(0, np.int64)


def _near_terms(text: str, found: list[tuple[int, int, str]]) -> list[tuple[str, str, str]]:
    """``(identifier, term, surroundings)`` once for every identifier and term near it.

    The surroundings are the outermost words: copies of a passage share them even if edited here and there.
    """
    if not found:
        return []
    words = [(*m.span(), term_of(m.group())) for m in WORD.finditer(text)]
    starts, ends = [w[0] for w in words], [w[1] for w in words]
    covered = np.zeros(len(words) + 1, np.int64)
    places = []
    for start, end, _ in found:
        first, last = int(np.searchsorted(ends, start, "right")), int(np.searchsorted(starts, end))
        covered[first] += 1
        covered[last] -= 1
        places.append((first, last))
    free = np.cumsum(covered)[:-1] == 0
    near = {}
    for (start, end, _), (first, last) in zip(found, places):
        window = range(max(0, first - NEAR_WORDS), min(len(words), last + NEAR_WORDS))
        around = f"{words[window[0]][2]} {words[window[-1]][2]}" if len(window) else ""
        for i in window:
            if free[i] and words[i][2]:
                near.setdefault((text[start:end].lower(), words[i][2]), around)
    return [(*pair, around) for pair, around in near.items()]


def _scan(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", RUN_BYTES):
            texts = batch.column("text").to_pylist()
            found = [identifiers(t) for t in texts]
            near = [_near_terms(t, f) for t, f in zip(texts, found)]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "copy": batch.column("copy"),
                "base": pa.array([[dict(zip(("start", "end", "kind"), s)) for s in f] for f in found], pa.list_(pa.struct(
                    [("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))),
                "near": pa.array([[dict(zip(("identifier", "term", "around"), s)) for s in n] for n in near], pa.list_(
                    pa.struct([(c, pa.string()) for c in ("identifier", "term", "around")])))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, copy long, base {SPANS}, "
                                "near array<struct<identifier:string,term:string,around:string>>")


class TermFilter:
    """Finds some terms in batches of texts; a few other terms pass too, and joins drop them."""

    def __init__(self, terms: DataFrame) -> None:
        @F.pandas_udf("long")
        def hashed(column: pd.Series) -> pd.Series:
            return pd.Series(term_hash(column.to_numpy(object)))

        rows = terms.select(hashed("term").alias("hash")).selectExpr(
            f"int(pmod(hash, {FILTER_BITS}) div 64) AS slot", "shiftleft(1L, int(pmod(hash, 64))) AS bit").groupBy(
            "slot").agg(F.bit_or("bit").alias("bits")).toPandas()
        bits = np.zeros(FILTER_BITS // 64, np.int64)
        bits[rows["slot"].to_numpy(int)] = rows["bits"].to_numpy(np.int64)
        self.shared = terms.sparkSession.sparkContext.broadcast(bits)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, dict[str, str]]:
        """The row and the spelling (a place in the dictionary) of every such word, and the terms by spelling."""
        bits = self.shared.value
        words, rows = flat_words(texts)
        coded = words.dictionary_encode()
        spellings = coded.dictionary.to_pylist()
        terms = np.array([term_of(w) for w in spellings], object)
        place = (term_hash(terms) % FILTER_BITS).astype(int)
        wanted = (bits[place // 64] >> (place % 64) & 1 == 1) & (terms != "")
        found = wanted[coded.indices.to_numpy()]
        number = np.cumsum(wanted) - 1
        return rows[found], number[coded.indices.to_numpy()[found]], {
            spellings[i]: terms[i] for i in np.flatnonzero(wanted)}


def _documents_by_term(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``term`` and the number of ``documents`` that hold it."""
    chosen = TermFilter(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", RUN_BYTES):
            rows, spelling, by_spelling = chosen(batch.column("text"))
            which, names = pd.factorize(np.array(list(by_spelling.values()), object))
            pairs = np.unique(rows * len(names) + which[spelling])
            counts = np.bincount(pairs % max(1, len(names)), minlength=len(names))
            yield pa.RecordBatch.from_pydict({"term": pa.array(names.tolist(), pa.string()), "documents": pa.array(counts, pa.int64())})

    return docs.select("text").mapInArrow(run, "term string, documents long").groupBy("term").agg(
        F.sum("documents").alias("documents"))


def _term_places(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``doc_id, copy, term, places`` for every text and each of the terms in it."""
    chosen = TermFilter(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", RUN_BYTES):
            rows, _, by_spelling = chosen(batch.column("text"))
            at, names, places = [], [], []
            for row in np.unique(rows).tolist():
                own: dict[str, list[dict[str, int]]] = {}
                for m in WORD.finditer(batch.column("text")[row].as_py()):
                    term = by_spelling.get(m.group())
                    if term:
                        start = m.end() - len(m.group().lstrip(EDGES))
                        own.setdefault(term, []).append({"start": start, "end": start + len(m.group().strip(EDGES))})
                at += [row] * len(own)
                names += own.keys()
                places += own.values()
            taken = pa.array(at, pa.int64())
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(taken), "copy": batch.column("copy").take(taken),
                "term": pa.array(names, pa.string()),
                "places": pa.array(places, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, copy long, term string, places array<struct<start:int,end:int>>")


def find_personal_data(
    docs: DataFrame, bits_left: float = 1.0, least_surroundings: int = 3, least_share: float = 0.5,
) -> DataFrame:
    """``doc_id`` and ``spans`` of every text: its identifiers and the terms that disclose one.

    A span has ``start``, ``end`` (code points, end exclusive) and ``kind``: ``email``, ``ip``, ``card``,
    ``phone`` or ``term``; ``bits`` is null for identifiers, and for a term the part of the
    identifier it tells most about that stays secret. Spans of different kinds of identifiers may overlap; terms
    do not overlap them. A term is judged when it stands near the identifier in ``least_surroundings``
    different surroundings, which are at least ``least_share`` of all its documents near it.

    Null and empty texts have no spans. Repeated rows count as documents of their own in the
    statistics and get equal spans; a row without an id is handled like any other. Further columns
    of any name are not looked at. Spans are ordered by start, then kind.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.xxhash64("text").alias("copy"), "text")
    scanned = stored(_scan(texts), "identifiers")
    pair = ["identifier", "term"]
    judged = stored(
        scanned.select(F.explode("near").alias("near")).groupBy("near.identifier", "near.term", "near.around").agg(
            F.count("*").alias("n")).groupBy(*pair).agg(F.sum("n").alias("together"), F.count("*").alias("surroundings"))
        .where((F.col("surroundings") >= least_surroundings) & (F.col("surroundings") >= least_share * F.col("together"))),
        "terms-near-identifiers")

    # Common words stand near identifiers too; they are only counted, not listed with their places.
    candidates = judged.groupBy("term").agg(F.max("together").alias("together"))
    secret = F.greatest(F.log2(F.col("documents") / F.col("together")), F.lit(0.0))
    telling = stored(_documents_by_term(texts, candidates).join(candidates, "term").select(
        "term", secret.alias("bits")).where(F.col("bits") <= bits_left), "telling-terms")
    places = _term_places(texts, telling)
    span = F.transform("places", lambda p: F.struct(p.start.alias("start"), p.end.alias("end"), F.lit(TERM).alias("kind"), F.col("bits").alias("bits")))
    terms = places.join(telling, "term").select(F.col("doc_id").alias("doc"), F.col("copy").alias("same"), span.alias("more")).groupBy(
        "doc", "same").agg(F.array_distinct(F.flatten(F.collect_list("more"))).alias("more"))
    base = F.transform("base", lambda s: F.struct(
        s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"), F.lit(None).cast("double").alias("bits")))
    free = F.filter(F.coalesce("more", F.array().cast("array<struct<start:int,end:int,kind:string,bits:double>>")), lambda t: ~F.exists(
        "base", lambda s: (s.start < t.end) & (t.start < s.end)))
    return scanned.join(terms, F.col("doc_id").eqNullSafe(F.col("doc")) & (F.col("copy") == F.col("same")), "left").select(
        "doc_id", "copy", in_order(F.concat(base, free)).alias("spans"))


def in_order(spans: Column) -> Column:
    """Spans by start, then by kind in the order of ``KINDS``, terms last."""
    turns = F.array(*[F.lit(k) for k in (*KINDS, TERM)])
    keyed = F.array_sort(F.transform(spans, lambda s: F.struct(
        s.start.alias("at"), F.array_position(turns, s.kind).alias("turn"), s.alias("span"))))
    return F.transform(keyed, lambda s: s.span)


def _replacement(part: str, kind: str, bits: float | None, remove_from: float) -> str:
    if kind != TERM:
        return f"<{kind.upper()}>"
    if bits <= remove_from:
        return ""
    return "<NUMBER>" if any(map(str.isdigit, part)) else "<NAME>" if part[0].isupper() else "<WORD>"


def sanitize(docs: DataFrame, found: DataFrame, remove_from: float = 0.2) -> DataFrame:
    """``docs`` with a ``text`` in which nothing found by :func:`find_personal_data` is left.

    Identifiers give way to their kind, as in ``<EMAIL>``. Terms that leave at most ``remove_from``
    bits secret are removed, the others generalised to what they are: a number, a name or a word.
    All rows and columns stay, null texts too. ``found`` must come from the same documents.
    """
    @F.pandas_udf("string")
    def replaced(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, spans):
            if text is None or own is None or not len(own):
                out.append(text)
                continue
            parts, done = [], 0
            for s in own:
                if s["start"] >= done:
                    parts += [text[done:s["start"]], _replacement(text[s["start"]:s["end"]], s["kind"], s["bits"], remove_from)]
                done = max(done, s["end"])
            out.append("".join([*parts, text[done:]]))
        return pd.Series(out, dtype=object)

    spans = found.where(F.size("spans") > 0).groupBy("doc_id", "copy").agg(F.first("spans").alias("spans")).select(
        F.col("doc_id").alias("doc"), "copy", "spans")
    rows = docs.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc")) & (F.xxhash64("row.text") == F.col("copy"))
    return rows.join(spans, same, "left").select(*[
        replaced(F.col("row.text"), "spans").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
