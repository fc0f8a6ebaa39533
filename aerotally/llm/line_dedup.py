"""Removing passages that documents share, wherever in their lines they start and end.

A passage is shared when so many words in a row are equal. Every run of that
many words has a number, and the first document that holds a run keeps it;
all later ones lose it, however often they repeat it. To number only runs that
can be shared, each run also has a mark, the smallest number among the half as
long runs inside it: equal runs have equal marks, and neighbouring runs mostly
share theirs, so there are few marks to compare first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerotally.llm.common import slices, stored
from aerotally.llm.periodic_runs import flat_words

# Small runs, as hashing takes some forty times their size.
RUN_BYTES = 1_000_000
# Odd constants that spread hashes.
BASE, BYTE_BASE, MIX = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xBF58476D1CE4E5B9
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _numbers(words: np.ndarray, size: int) -> np.ndarray:
    """One number for every run of ``size`` words: a polynomial of their hashes modulo 2**64."""
    power = np.cumprod(np.full(len(words), BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power)])
    back = np.cumprod(np.full(len(words) - size + 1, pow(BASE, -1, 1 << 64), np.uint64))
    return (sums[size:] - sums[:-size]) * back


def _marks(hashes: np.ndarray, size: int) -> np.ndarray:
    """The mark of every run of ``size`` words, in order."""
    half = (size + 1) // 2
    marks, width, most = _numbers(hashes, half), 1, size - half + 1
    while width < most:
        step = min(width, most - width)
        marks = np.minimum(marks[:-step], marks[step:])
        width += step
    return marks.view(np.int64)


def word_hashes(words: pa.Array) -> np.ndarray:
    """A hash of every word, none of which may be empty."""
    if not len(words):
        return np.empty(0, np.uint64)
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    starts, sizes = offsets[:-1] - offsets[0], np.diff(offsets)
    power = np.cumprod(np.full(sizes.max(), BYTE_BASE, np.uint64))
    place = np.arange(len(data), dtype=np.int32) - np.repeat(starts, sizes)
    sums = np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * power[place], starts)
    # Mixed, so that sums over words of these sums do not cancel out.
    sums = (sums ^ (sums >> np.uint64(32))) * np.uint64(MIX)
    return sums ^ (sums >> np.uint64(29))


def word_runs(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The numbers and the marks of all runs of ``size`` words of one text, in order."""
    if len(hashes) < size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return _numbers(hashes, size).view(np.int64), _marks(hashes, size)


def _changes(marks: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """True where a mark or its row differs from the one before."""
    new = np.ones(len(marks), bool)
    new[1:] = (marks[1:] != marks[:-1]) | (rows[1:] != rows[:-1])
    return new


def text_marks(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different marks of every text, and the row that each belongs to."""
    words, rows = flat_words(texts)
    if len(words) < size:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    marks = _marks(word_hashes(words), size)
    inside = rows[size - 1:] == rows[:len(marks)]
    marks, rows = marks[inside], rows[:len(marks)][inside]
    # Neighbours mostly share their mark, so few are left to sort.
    new = _changes(marks, rows)
    marks, rows = marks[new], rows[new]
    order = np.lexsort((marks, rows))
    marks, rows = marks[order], rows[order]
    new = _changes(marks, rows)
    return marks[new], rows[new]


def _without_words(line: bytes, gone: np.ndarray) -> bytes:
    """A line without some of its words, but not all; what stays keeps its own blanks."""
    spans = [m.span() for m in WORD.finditer(line)]
    out, kept_to, i = [], 0, 0
    while i < len(spans):
        if not gone[i]:
            i += 1
            continue
        first = i
        while i < len(spans) and gone[i]:
            i += 1
        start, end = (spans[first][0], spans[i][0]) if i < len(spans) else (spans[first - 1][1], spans[-1][1])
        out.append(line[kept_to:start])
        kept_to = end
    return b"".join([*out, line[kept_to:]])


def without_runs(text: str, starts: np.ndarray, size: int) -> tuple[str, int, int]:
    """The text without the runs of ``size`` words that start at some words, and the lines and words removed.

    A line that loses all its words goes as a whole, as do blank lines within or
    between removed words; only such lines are counted.
    """
    lines = text.encode("utf-8", "surrogatepass").split(b"\n")
    counts = [len(line.split()) for line in lines]
    change = np.zeros(sum(counts) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    gone = np.cumsum(change)[:-1] > 0
    around = np.concatenate([[True], gone, [True]])
    kept, at = [], 0
    for line, n in zip(lines, counts):
        own = gone[at:at + n] if n else around[at:at + 2]
        if not own.all():
            kept.append(_without_words(line, own) if n and own.any() else line)
        at += n
    return b"\n".join(kept).decode("utf-8", "surrogatepass"), len(lines) - len(kept), int(gone.sum())


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc_id`` and ``starts``: the words (from 0) at which runs start that an earlier document holds.

    Ids must be unique; a document without an id takes no part.
    """
    texts = docs.where("text is not null and doc_id is not null").select(F.col("doc_id").cast("long"), "text")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", RUN_BYTES):
            marks, rows = text_marks(batch.column("text"), min_words)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(rows)), "mark": pa.array(marks)})

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", RUN_BYTES):
            words, rows = flat_words(batch.column("text"))
            hashes, ends = word_hashes(words), np.searchsorted(rows, np.arange(batch.num_rows), side="right")
            for doc, start, end, shared in zip(
                    batch.column("doc_id").to_pylist(), [0, *ends[:-1]], ends, batch.column("marks").to_pylist()):
                runs, marks = word_runs(hashes[start:end], min_words)
                starts = np.flatnonzero(np.isin(marks, np.array(shared, np.int64)))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(np.full(len(starts), doc, np.int64)), "run": pa.array(runs[starts]),
                    "start": pa.array(starts.astype(np.int32))})

    def held_before(held: DataFrame, key: str) -> DataFrame:
        # A table of its own lets Spark split the join where very many documents share a key.
        return stored(held.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where(
            "first < last").select(key, "first"), f"shared-{key}s")

    marks = stored(texts.mapInArrow(mark, "doc_id long, mark long"), "document-marks")
    marked = stored(marks.join(held_before(marks, "mark"), "mark").groupBy("doc_id").agg(
        F.collect_list("mark").alias("marks")), "marked-documents")
    runs = stored(texts.join(marked, "doc_id").mapInArrow(number, "doc_id long, run long, start int"), "document-runs")
    return runs.join(held_before(runs, "run"), "run").where("first < doc_id").groupBy("doc_id").agg(
        F.array_sort(F.collect_list("start")).alias("starts"))


def cut_documents(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """The documents with shared passages left only in the first document that holds them.

    A passage has at least ``min_words`` equal words in a row; blanks and line ends
    between them may differ. Returns every document as ``row``, with all its columns and
    the new ``text``, and ``cut`` with ``removed_lines`` (those that went as a whole) and
    ``removed_words`` (0 where nothing was removed). The first document is the one with the
    smallest id. Null texts stay null; a full copy ends up empty.
    """
    @F.pandas_udf("text string, removed_lines int, removed_words long")
    def cut(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = [(None, 0, 0) if s is None else without_runs(t, s, min_words) for t, s in zip(texts, starts)]
        return pd.DataFrame(rows, columns=["text", "removed_lines", "removed_words"])

    repeated = stored(repeated_runs(docs, min_words).withColumnRenamed("doc_id", "id"), "repeated-runs")
    rows = docs.select(F.col("doc_id").alias("doc"), F.struct("*").alias("row"))
    found = F.col("starts").isNotNull()
    joined = rows.join(repeated, F.col("doc") == F.col("id"), "left").select(
        "row", found.alias("found"), cut(F.when(found, F.col("row.text")), "starts").alias("cut"))
    text = F.when(F.col("found"), F.col("cut.text")).otherwise(F.col("row.text"))
    return joined.select(
        F.struct(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]).alias("row"), "cut")


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """All columns of ``docs`` after :func:`cut_documents`, plus ``removed_lines`` and ``removed_words``.

    Columns of these two names in ``docs`` are replaced.
    """
    added = ["removed_lines", "removed_words"]
    return cut_documents(docs, min_words).select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c not in added], *[f"cut.{c}" for c in added])
