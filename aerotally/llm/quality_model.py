"""A quality classifier: random Fourier features, ridge regression and isotonic calibration.

A document is described by a few statistics of its text. Cosines of random
projections of them approximate a Gaussian kernel, so a linear model on the
cosines is a kernel model. Its normal equations are sums over documents: each
partition adds up its own, Spark adds the partitions, and the driver solves one
small system. An isotonic step turns raw scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.common import fold, slices, stored

STATISTICS = [
    "log_words", "mean_word_bytes", "distinct_share", "top_word_share", "same_as_last_share",
    "upper_share", "digit_share", "stop_share", "mark_share", "symbol_share", "dup_line_share",
    "log_line_words",
]
RUN_BYTES = 8_000_000
# Classes of bytes: capital letters, digits, sentence marks, other ASCII signs.
BYTE_CLASS = np.zeros((256, 4))
BYTE_CLASS[65:91, 0] = 1
BYTE_CLASS[48:58, 1] = 1
BYTE_CLASS[[ord(c) for c in "!?;:"], 2] = 1
BYTE_CLASS[[ord(c) for c in "#*$%&|<>{}[]=_/\\~^+@"], 3] = 1


def describe(text: str) -> list[float]:
    """The statistics of one text, in the order of ``STATISTICS``; all 0 for a text without words."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n = len(words)
    counts: dict[bytes, int] = {}
    for w in words:
        counts[w] = counts.get(w, 0) + 1
    size = len(data)
    upper, digit, mark, symbol = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ BYTE_CLASS
    lines = [x for x in data.split(b"\n") if x.strip()]
    return [
        np.log(n), sum(map(len, words)) / n, len(counts) / n, max(counts.values()) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        upper / size, digit / size, data.count(b".") / n, mark / n, symbol / n,
        1 - len(set(lines)) / len(lines), np.log(n / len(lines)),
    ]


def _describe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", RUN_BYTES):
        rows = [describe(t or "") for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "stats": pa.array(rows, pa.list_(pa.float64()))})


def statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` for every document; null texts count as empty."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _describe_batches, "doc_id long, stats array<double>")


@dataclass(frozen=True)
class QualityModel:
    """Scaling, random projection, ridge weights and the steps of the calibration."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(z), 1))])

    def raw(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(stats), self.steps, self.levels)


def isotonic(totals: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Rates of consecutive bins made non-decreasing by pooling neighbours that are out of order."""
    pools: list[list[float]] = []
    for n, p in zip(totals, positives):
        pools.append([n, p, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            n1, p1, k = pools.pop()
            pools[-1] = [pools[-1][0] + n1, pools[-1][1] + p1, pools[-1][2] + k]
    return np.concatenate([np.full(int(k), p / n) for n, p, k in pools])


def fit(labelled: DataFrame, waves: int = 128, width: float = 3.0, ridge: float = 1e-3,
        bins: int = 512, seed: int = 11) -> QualityModel | None:
    """Fits the model to ``stats`` and ``label`` (0 or 1) of all labelled documents.

    What reaches the driver is bounded by the parameters: sums of ``waves`` squared
    numbers and ``bins`` counts. ``width`` is the kernel's width in standard
    deviations. About a fifth of the documents, chosen by a hash of their id, is held out
    from the regression and fits the calibration; the smallest hash always belongs to it, so
    there is something to calibrate by however few documents are labelled. Without any
    label there is no model.
    """
    dims = range(len(STATISTICS))
    place = F.xxhash64("doc_id", F.lit(seed))
    moments = labelled.agg(
        F.count("*").alias("n"), F.min(place).alias("first_place"), *[F.avg(F.col("stats")[i]).alias(f"m{i}") for i in dims],
        *[F.stddev_pop(F.col("stats")[i]).alias(f"s{i}") for i in dims]).first()
    if not moments["n"]:
        return None
    rng = np.random.default_rng(seed)
    scale = np.array([moments[f"s{i}"] for i in dims])
    blank = QualityModel(
        np.array([moments[f"m{i}"] for i in dims]), np.where(scale > 1e-9, scale, 1.0),
        rng.normal(size=(len(STATISTICS), waves)) / width, rng.uniform(0, 2 * np.pi, waves),
        np.zeros(waves + 1), np.zeros(1), np.zeros(1))

    def partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((waves + 1, waves + 2))
        for batch in batches:
            if batch.num_rows:
                x = blank.features(np.array(batch.column("stats").to_pylist()))
                y = batch.column("label").to_numpy(zero_copy_only=False).astype(float)
                total += np.hstack([x.T @ x, (x.T @ y)[:, None]])
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_pydict({"i": i.ravel(), "j": j.ravel(), "v": total.ravel()})

    calibrates = (F.pmod(place, F.lit(5)) == 0) | (place == moments["first_place"])
    sums = labelled.where(~calibrates).select("stats", "label").mapInArrow(
        partial_sums, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    normal = np.zeros((waves + 1, waves + 2))
    normal[sums["i"], sums["j"]] = sums["v"]
    n = max(normal[-1, -2], 1.0)
    weights = np.linalg.solve(normal[:, :-1] + ridge * n / waves * np.eye(waves + 1), normal[:, -1])
    ridged = QualityModel(blank.mean, blank.scale, blank.directions, blank.phases, weights,
                          blank.steps, blank.levels)

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                raw = ridged.raw(np.array(batch.column("stats").to_pylist()))
                at = np.clip((raw + 0.5) / 2 * bins, 0, bins - 1).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"bin": at, "label": batch.column("label").cast(pa.int64())})

    held = labelled.where(calibrates).select("stats", "label").mapInArrow(
        binned, "bin long, label long").groupBy("bin").agg(
        F.count("*").alias("n"), F.sum("label").alias("p")).orderBy("bin").toPandas()
    steps = (held["bin"].to_numpy() + 0.5) * 2 / bins - 0.5
    levels = isotonic(held["n"].to_numpy(float), held["p"].to_numpy(float))
    return QualityModel(blank.mean, blank.scale, blank.directions, blank.phases, weights, steps, levels)


def score_quality(docs: DataFrame, labels: DataFrame, held_out: int = 0, folds: int = 5,
                  cut: float = 0.3) -> DataFrame:
    """Scores every document: ``doc_id``, ``held_out``, ``score`` (0 to 1), ``predicted``.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null ignored). Documents
    whose crc32 of the id modulo ``folds`` is ``held_out`` are never learned from.
    Null and empty texts are scored as texts without words; without any label
    every score is 0.5.
    """
    described = stored(statistics(docs), "quality-statistics")
    known = labels.where("quality is not null").select(
        F.col("doc_id").cast("long").alias("labelled"), F.col("quality").cast("int").alias("label"))
    train = described.where(~fold(held_out, folds)).join(
        known, F.col("doc_id") == F.col("labelled")).select("doc_id", "stats", "label")
    model = fit(stored(train, "quality-training"))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model and batch.num_rows:
                score = model.score(np.array(batch.column("stats").to_pylist()))
            else:
                score = np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "held_out": batch.column("held_out"),
                "score": score, "predicted": (score >= cut).astype(np.int32)})

    return described.withColumn("held_out", fold(held_out, folds)).mapInArrow(
        scored, "doc_id long, held_out boolean, score double, predicted int")
