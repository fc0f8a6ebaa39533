"""Fill-in-the-middle training texts: a text cut twice and put together in another order.

Every byte of a text has a class: the first byte of a line, of a word, of any other
character, or none of these. A wavelet matrix over the classes counts each of them up to
any place in a few table look-ups (rank). Ranks of several classes add up to the number of
characters, words or lines that have begun, and bisection on that number finds a cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerotally.llm.common import BLANKS, slices

# Texts are handled in runs of about so many bytes, which bounds a task's memory.
RUN_BYTES = 4_000_000
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Byte classes, and those that begin each kind of unit.
INSIDE, CHARACTER, WORD, LINE, LINE_AND_WORD = range(5)
UNITS = {
    "characters": (CHARACTER, WORD, LINE, LINE_AND_WORD),
    "words": (WORD, LINE_AND_WORD),
    "lines": (LINE, LINE_AND_WORD),
}


class WaveletMatrix:
    """Counts of small numbers in any prefix of an array, from one bit plane per binary digit."""

    def __init__(self, values: np.ndarray, bits: int) -> None:
        self.bits = bits
        self.ones: list[np.ndarray] = []
        for level in reversed(range(bits)):
            bit = (values >> level & 1).astype(bool)
            self.ones.append(np.concatenate([[0], np.cumsum(bit, dtype=np.int32)]))
            values = np.concatenate([values[~bit], values[bit]])

    def rank(self, value: int, ends: np.ndarray) -> np.ndarray:
        """How often ``value`` occurs before each of the places ``ends``."""
        start = np.zeros_like(ends)
        for level, ones in zip(reversed(range(self.bits)), self.ones):
            if value >> level & 1:
                zeros = len(ones) - 1 - ones[-1]
                start, ends = zeros + ones[start], zeros + ones[ends]
            else:
                start, ends = start - ones[start], ends - ones[ends]
        return ends - start


def byte_classes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of every byte of UTF-8 texts that begin at ``starts``."""
    blank = np.isin(data, np.frombuffer(BLANKS.encode(), np.uint8))
    after_blank = np.concatenate([[True], blank[:-1]])
    after_break = np.concatenate([[True], data[:-1] == 10])
    starts = starts[starts < len(data)]
    after_blank[starts] = after_break[starts] = True
    word = after_blank & ~blank
    classes = np.where(after_break, LINE, CHARACTER) + np.where(word, np.where(after_break, 1, WORD - CHARACTER), 0)
    return np.where(data & 0xC0 == 0x80, INSIDE, classes).astype(np.uint8)


class UnitCounts:
    """Numbers of units in texts that lie one after another, and the places of cuts between them."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, unit: str) -> None:
        self.matrix = WaveletMatrix(byte_classes(data, offsets[:-1]), 3)
        self.starts, self.ends, self.classes = offsets[:-1], offsets[1:], UNITS[unit]
        self.before = self._begun(self.starts)
        self.totals = self._begun(self.ends) - self.before

    def _begun(self, places: np.ndarray) -> np.ndarray:
        return sum(self.matrix.rank(c, places) for c in self.classes)

    def cut(self, units: np.ndarray) -> np.ndarray:
        """For every text, the last place with so many units before it."""
        low, high = self.starts.copy(), self.ends.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            fits = self._begun(middle) - self.before <= units
            low, high = np.where(fits, middle, low), np.where(fits, high, middle - 1)
        return low


def draws(key: Column, seed: int) -> list[Column]:
    """Four numbers below 2**32 that depend only on the seed and a row's key (null counts as empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def rearrange(docs: DataFrame, unit: str = "characters", seed: int = 1, share: int = 90, suffix_first: int = 20) -> DataFrame:
    """``doc_id``, ``n`` (units), ``form``, ``prefix_units``, ``middle_units`` and ``output`` of every text.

    Of the texts, ``share`` percent are cut at two random places between units (``characters``,
    that is code points, ``words`` or ``lines``) and become ``psm`` (prefix, suffix, middle) or, for
    ``suffix_first`` percent of all, ``spm``; each part follows its marker. All others stay ``plain``,
    with null unit counts: texts not drawn, empty or null ones (output is empty), and those that
    hold a marker themselves. The draws depend on ``doc_id`` and ``seed`` only, so reruns agree and
    repeated rows come out equal. Further columns of any name are not looked at.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", RUN_BYTES):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            offsets = np.cumsum([0, *map(len, texts)])
            counts = UnitCounts(np.frombuffer(b"".join(texts), np.uint8), offsets, unit)
            one, two = (batch.column(c).to_numpy() % (counts.totals + 1) for c in ("h1", "h2"))
            first, second = np.minimum(one, two), np.maximum(one, two)
            cuts = zip(*(counts.cut(c) - offsets[:-1] for c in (first, second)))
            marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
            forms, outputs = [], []
            for text, (a, b), drawn, order in zip(texts, cuts, *(batch.column(c).to_pylist() for c in ("h3", "h4"))):
                if not text or drawn % 100 >= share or any(m in text for m in marks):
                    forms.append("plain")
                    outputs.append(text)
                    continue
                forms.append("spm" if order % 100 < suffix_first else "psm")
                parts = [marks[0] + text[:a], marks[1] + text[b:], marks[2] + text[a:b]]
                outputs.append(b"".join(parts if forms[-1] == "psm" else [parts[1], parts[0], parts[2]]))
            plain = np.array(forms) == "plain"
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n": pa.array(counts.totals.astype(np.int64)), "form": pa.array(forms),
                "prefix_units": pa.array(first.astype(np.int64), mask=plain),
                "middle_units": pa.array((second - first).astype(np.int64), mask=plain),
                "output": pa.array(outputs, pa.binary()).cast(pa.string())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    numbers = [h.alias(f"h{i + 1}") for i, h in enumerate(draws(F.col("doc_id"), seed))]
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), *numbers).mapInArrow(
        build, f"doc_id {kind}, n long, form string, prefix_units long, middle_units long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`rearrange` made an output from.

    Cut texts hold no marker of their own, so every marker stands exactly where a part begins.
    """
    rest, middle = F.substring_index(output, MIDDLE, 1), F.substring_index(output, MIDDLE, -1)

    def parted(first: str, second: str) -> tuple[Column, Column]:
        return F.substring_index(F.substring_index(rest, second, 1), first, -1), F.substring_index(rest, second, -1)

    (prefix, suffix), (late_suffix, late_prefix) = parted(PREFIX, SUFFIX), parted(SUFFIX, PREFIX)
    return F.when(form == "psm", F.concat(prefix, middle, suffix)).when(
        form == "spm", F.concat(late_prefix, middle, late_suffix)).otherwise(output)
