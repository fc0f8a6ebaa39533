"""Language identification with bit-sliced Bloom filters over character n-grams.

Every slot of the filter table holds one bit per language. Hashing an n-gram to
a few slots and combining their bits with AND gives at once all languages whose
n-gram set contains it. A document goes to the language with the largest share
of its n-grams, each share corrected for the filter's false positives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotally.llm.common import slices, stored

GRAM = 3
HASHES = 3
# Texts are counted and judged in runs of about so many bytes, which bounds a task's memory.
COUNT_BYTES = 2_000_000
RUN_BYTES = 500_000
MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


@dataclass(frozen=True)
class LanguageFilter:
    """``table[slot, word]`` holds the bits of 64 languages per word; ``false_rate`` one rate per language.

    ``coverage`` is the share of all n-grams in a language's own texts that the filter knows.
    It is low for languages with very many characters, and lower the more texts there are.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    false_rate: np.ndarray
    coverage: np.ndarray


def grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of the texts as numbers, and the row each belongs to.

    Letters count in lower case; every other character is a blank, and runs of
    blanks are one. Each text is padded with a blank on both sides.
    """
    lowered = [t.lower() for t in texts]
    joined = " " + "  ".join(lowered) + " "
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds, where = np.unique(points, return_inverse=True)
    letter = np.array([chr(k).isalpha() for k in kinds])
    points = np.where(letter, kinds, 32)[where].astype(np.uint64)
    ends = np.cumsum([len(t) + 2 for t in lowered])
    row = np.searchsorted(ends, np.arange(len(points)), side="right")
    keep = np.ones(len(points), bool)
    keep[1:] = (points[1:] != 32) | (points[:-1] != 32) | (row[1:] != row[:-1])
    points, row = points[keep], row[keep]
    n = len(points) - GRAM + 1
    if n < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    packed = np.zeros(n, np.uint64)
    for i in range(GRAM):
        packed = (packed << np.uint64(21)) | points[i:n + i]
    inside = (row[:n] == row[GRAM - 1:]) & (points[1:n + 1] != 32)
    return packed[inside], row[:n][inside]


def _slots(packed: np.ndarray, size: int) -> Iterator[np.ndarray]:
    for m in MIX[:HASHES]:
        h = packed * np.uint64(m)
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        yield (h >> np.uint64(32)) % np.uint64(size)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", COUNT_BYTES):
        langs = np.array(batch.column("lang").to_pylist(), object)
        texts = batch.column("text").to_pylist()
        for lang in sorted(set(langs)):
            packed, _ = grams([texts[i] for i in np.flatnonzero(langs == lang)])
            found, n = np.unique(packed, return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(found), pa.string()),
                "gram": pa.array(found.astype(np.int64)), "n": pa.array(n.astype(np.int64))})


def learn_filter(labelled: DataFrame, least_share: float = 2e-5, bits_per_gram: int = 24) -> LanguageFilter:
    """Builds the filter table from all texts with a known language (``text``, ``lang``).

    An n-gram belongs to a language when it makes up at least ``least_share`` of
    that language's n-grams, so a language has at most 1 / ``least_share`` of them
    however many texts there are; only these reach the driver.
    """
    counts = stored(
        labelled.where("text is not null and lang is not null").select("text", "lang")
        .mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n")), "language-grams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    rows = counts.join(totals, "lang").where(
        F.col("n") >= F.col("total") * least_share).select("lang", "gram", (F.col("n") / F.col("total")).alias("share")).toPandas()
    languages = tuple(sorted(rows["lang"].unique()))
    most = int(rows.groupby("lang").size().max()) if languages else 1
    size = 1 << int(np.ceil(np.log2(most * bits_per_gram)))
    table = np.zeros((size, max(1, -(-len(languages) // 64))), np.uint64)
    false_rate = np.zeros(len(languages))
    for i, lang in enumerate(languages):
        packed = rows.loc[rows["lang"] == lang, "gram"].to_numpy().astype(np.uint64)
        bit = np.uint64(1) << np.uint64(i % 64)
        for slot in _slots(packed, size):
            table[slot, i // 64] |= bit
        false_rate[i] = np.mean(table[:, i // 64] & bit != 0) ** HASHES
    coverage = rows.groupby("lang")["share"].sum().reindex(list(languages)).to_numpy(float)
    return LanguageFilter(languages, table, false_rate, coverage)


def shares(texts: list[str], known: LanguageFilter) -> np.ndarray:
    """For every text (row) and language (column) the corrected share of n-grams the language knows.

    A text without letters has shares of -1.
    """
    packed, row = grams(texts)
    total = np.bincount(row, minlength=len(texts))
    out = np.full((len(texts), len(known.languages)), -1.0)
    # With a hit rate h and a false-positive rate f, a share s gives h = s + (1 - s) * f.
    slots = list(_slots(packed, len(known.table)))
    for word in range(known.table.shape[1]):
        bits = known.table[slots[0], word]
        for slot in slots[1:]:
            bits = bits & known.table[slot, word]
        for i in range(word * 64, min(len(known.languages), word * 64 + 64)):
            hit = (bits >> np.uint64(i % 64)) & np.uint64(1)
            n = np.bincount(row, weights=hit, minlength=len(texts))
            some = total > 0
            f = known.false_rate[i]
            out[some, i] = np.clip((n[some] / total[some] - f) / max(1 - f, 1e-9), 0, 1)
    return out


def language_column(spark: SparkSession, known: LanguageFilter) -> Callable[[Column], Column]:
    """A function from a text column to a column of ``lang_pred`` and ``score`` (0 to 1).

    Null texts and texts without a letter get ``und`` and score 0, as does every
    text when no language was learned. Ties go to the first language by name.
    The table is broadcast; its size is bounded by the parameters of
    :func:`learn_filter`.
    """
    shared = spark.sparkContext.broadcast(known)

    @F.pandas_udf("lang_pred string, score double")
    def predict(column: pd.Series) -> pd.DataFrame:
        names, preds, scores = shared.value.languages, [], []
        batch = pa.RecordBatch.from_pydict({"text": pa.array(column, pa.string())})
        for part in slices([batch], "text", RUN_BYTES):
            texts = [t or "" for t in part.column("text").to_pylist()]
            share = shares(texts, shared.value) if names else np.full((len(texts), 1), -1.0)
            best = share.argmax(axis=1)
            score = share[np.arange(len(texts)), best]
            preds += [names[b] if s >= 0 else "und" for b, s in zip(best, score)]
            scores.append(np.maximum(score, 0.0))
        return pd.DataFrame({"lang_pred": preds, "score": np.concatenate([np.empty(0), *scores])})

    return predict


def in_language(known: LanguageFilter, text: Column, found: Column, least: float = 0.5) -> Column:
    """True where a text is in the language ``found`` for it by :func:`language_column`.

    Its score must be at least ``least`` of what the language's own texts have on
    average. Where the filter knows only a part of a language, short texts hold more
    or fewer known n-grams by chance; three standard deviations are allowed for that.
    """
    pairs = [F.lit(x) for lang, c in zip(known.languages, known.coverage) for x in (lang, float(c))]
    usual = F.try_element_at(F.create_map(*pairs), found["lang_pred"]) if pairs else F.lit(None).cast("double")
    chance = 3 * F.sqrt(F.greatest(usual * (1 - usual), F.lit(0.0)) / F.greatest(F.length(text), F.lit(1)))
    return F.coalesce((found["score"] > 0) & (found["score"] >= least * usual - chance), F.lit(False))


def identify(docs: DataFrame, known: LanguageFilter) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every document, as :func:`language_column` gives them."""
    found = language_column(docs.sparkSession, known)(F.col("text")).alias("found")
    return docs.select("doc_id", found).select("doc_id", "found.*")
