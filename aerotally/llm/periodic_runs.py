"""Finding and collapsing stretches of text that repeat themselves, in word units.

The dictionary of basic factors gives every stretch of 1, 2, 4, 8 ... words a name,
equal stretches having equal names. Where the next occurrence of a stretch starts
within its own length, the two lie within twice that length, and such successors form
arithmetic progressions whose step is a period. Progressions that start at neighbouring
words with the same step extend each other to the whole run.

Why that is exact: with a stretch at least as long as the period, the next occurrence
inside a run is exactly one smallest period away, and the places that see it are the run
without its last period and stretch. A run of three periods has room for a stretch of a
suitable length; several lengths may find it, so runs are made unique at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.common import slices

# Texts are handled in runs of about so many bytes, which bounds a task's memory.
RUN_BYTES = 4_000_000
# Periods that a run must hold; with fewer, no basic factor need repeat within it.
LEAST_PERIODS = 3
RUNS = "array<struct<start:int,length:int,period:int>>"
RUNS_TYPE = pa.list_(pa.struct([(c, pa.int32()) for c in ("start", "length", "period")]))


def flat_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in one array, and the row that each belongs to."""
    pieces = pc.ascii_split_whitespace(texts)
    words, rows = pc.list_flatten(pieces), pc.list_parent_indices(pieces)
    kept = pc.not_equal(pc.binary_length(words), 0)
    return words.filter(kept), rows.filter(kept).to_numpy().astype(np.int64)


def periodic_runs(words: np.ndarray, rows: np.ndarray, min_words: int = 24) -> np.ndarray:
    """``start``, ``length`` and ``period`` of every run, one line each, by start and period.

    ``words`` holds one number per word and ``rows`` the text of each; no run crosses
    from one text to the next. A run has its smallest period, cannot be extended, and
    spans ``min_words`` words and three periods at least.
    """
    n, width = len(words), 1
    at = np.arange(n)
    pair = rows * (int(words.max()) + 1) + words if n else at
    found = [np.empty((0, 3), np.int64)]
    while len(at):
        order = np.argsort(pair, kind="stable")
        place, same = at[order], np.diff(pair[order]) == 0
        step = np.diff(place)
        near = same & (step <= width)
        distance = np.zeros(n + 2, np.int64)
        distance[place[:-1][near] + 1] = step[near]
        edges = np.flatnonzero(np.diff(distance))
        first, last = edges[distance[edges + 1] > 0], edges[distance[edges] > 0]
        period = distance[first + 1]
        found.append(np.stack([first, last - first + period + width - 1, period], axis=1))
        # Stretches without a second occurrence cannot be part of a longer one that has one.
        again = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        name = np.full(n + width, -1)
        name[place[again]] = np.cumsum(np.concatenate([[True], ~same]))[again]
        at = np.flatnonzero((name[:n] >= 0) & (name[width:] >= 0))
        pair = name[at] * (n + 1) + name[at + width]
        width *= 2
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] >= np.maximum(min_words, LEAST_PERIODS * runs[:, 2])]
    return np.unique(runs[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def collapse_runs(docs: DataFrame, min_words: int = 24) -> DataFrame:
    """``doc_id``, the ``runs`` of every text, and the text ``collapsed`` to one period of each.

    ``runs`` hold ``start`` (word number from 0), ``length`` and ``period`` in words, by start
    and period. In ``collapsed`` the words that any run holds after its first period are gone,
    and one blank stands between the others. Null, empty and blank texts have no runs and an
    empty ``collapsed``. Every row is handled by itself: repeated rows and ids stay, a null id
    stays null, and further columns of any name are not looked at.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", RUN_BYTES):
            words, rows = flat_words(batch.column("text"))
            number = words.dictionary_encode().indices.to_numpy().astype(np.int64)
            runs = periodic_runs(number, rows, min_words)
            change = np.zeros(len(rows) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            kept = np.cumsum(change)[:-1] == 0
            texts = np.arange(batch.num_rows + 1)
            kept_words = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(rows[kept], texts).astype(np.int32)), words.filter(pa.array(kept)))
            own = rows[runs[:, 0]]
            start = runs[:, 0] - np.searchsorted(rows, own)
            structs = pa.StructArray.from_arrays(
                [pa.array(c.astype(np.int32)) for c in (start, runs[:, 1], runs[:, 2])], fields=list(RUNS_TYPE.value_type))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(own, texts).astype(np.int32)), structs),
                "collapsed": pc.binary_join(kept_words, " ")})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        find, f"doc_id {kind}, runs {RUNS}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One flat row per text from :func:`collapse_runs`: its strongest run and digests of both results.

    The strongest run has the highest ratio of length to period, then the smallest start, then
    the smallest period; its columns are null where a text has no run.
    """
    strongest = F.array_max(F.transform("runs", lambda r: F.struct(
        (r.length / r.period).alias("exponent"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    best = F.col("best")
    return found.withColumn("best", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-best.start).cast("long").alias("start"), best.length.cast("long").alias("length"),
        (-best.period).cast("long").alias("period"),
        F.expr("(1000L * best.length) div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
