"""An exact Jaccard join of documents on word n-grams with prefix filters in several orders.

Two sets with a high Jaccard similarity share an element among the first few of
both, whatever order all elements are put in. The join applies that filter in
several orders, one after the other: hashing gives an order, of which a prefix
of each set is kept, and within it the rarest elements come first. Documents
that share none of these with another one are out. The others fall into cells
of documents that are linked by shared elements, and the next order divides
each cell further. The sets of a cell are then compared exactly, in tiles of
bounded size that give one row for a connected document and not one for each pair.

Documents with equal sets are handled as one, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerotally.llm.common import passing_tables, slices, stored
from aerotally.llm.components import connected_components

RUN_BYTES = 4_000_000
TILE = 128
# Odd numbers that turn the order of the hashes into others; the first keeps it.
ORDERS = (1, 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_rng = np.random.default_rng(2024)
BYTE_VALUES = _rng.integers(1, 2 ** 63, 256, dtype=np.uint64)
PLACE_VALUES = _rng.integers(1, 2 ** 63, 32, dtype=np.uint64) | np.uint64(1)
BASE = 0xF1357AEA2E62A9C5
BLANK = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of every text's word n-grams; A-Z count as a-z.

    A text with fewer words is one n-gram as a whole; one without words has none.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]).lower(), np.uint8)
    if not len(data):
        return [np.empty(0, np.uint64) for _ in texts]
    blank = BLANK[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[True], blank, [True]]).astype(np.int8)))
    start, end = edges[::2], edges[1::2]
    # A word's hash is a sum over its bytes, weighted by their place in the word.
    power = np.cumprod(np.full(len(data), BASE, np.uint64))
    back = np.cumprod(np.full(len(data), pow(BASE, -1, 2 ** 64), np.uint64))
    total = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[data] * power)])
    words = _mixed((total[end] - total[start]) * back[start])
    first = np.searchsorted(start, np.cumsum([0, *[len(t) + 1 for t in texts]]))
    grams = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for i in range(size):
        grams += words[i:i + len(grams)] * PLACE_VALUES[i]
    grams = _mixed(grams)
    out = []
    for a, b in zip(first, first[1:]):
        if b - a >= size:
            out.append(np.unique(grams[a:b - size + 1]))
        elif b > a:
            whole = (words[a:b] * PLACE_VALUES[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
            out.append(_mixed(np.array([whole])))
        else:
            out.append(np.empty(0, np.uint64))
    return out


def prefix(grams: np.ndarray, order: int, percent: int, tenths: int) -> tuple[np.ndarray, int]:
    """The first elements of a set in one of the hash orders, and how many of them may be left out.

    At most ``n - ceil(percent * n / 100)`` elements of a set are missing in a linked
    one. With k more elements than that, linked sets share at least the smaller k of
    both, so each may leave out its most frequent ones but for one. k is about
    ``tenths`` (1 to 7) tenths of the set: more make a stronger filter and more rows.
    """
    n = len(grams)
    least = -(-percent * n // 100)
    keep = min(n, n - least + tenths * n // 10 + 1)
    ranks = grams * np.uint64(ORDERS[order])
    chosen = grams[np.argpartition(ranks, keep - 1)[:keep]] if keep < n else grams
    return chosen, tenths * least // 10


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]


def _cells(rows: DataFrame) -> DataFrame:
    """``doc`` and ``cell`` of documents that may be linked, from (``grp``, ``gram``, ``doc``, ``spare``).

    Only documents of the same ``grp`` can be linked. Of each document the ``spare``
    most frequent elements are left out, and so are elements that no other has.
    """
    rarest = Window.partitionBy("doc").orderBy(F.desc("n"), F.desc("gram"))
    with passing_tables(rows.sparkSession) as passing:
        often = passing(rows.groupBy("grp", "gram").agg(F.count("*").alias("n")).where("n > 1"), "jaccard-counts")
        kept = passing(rows.join(often, ["grp", "gram"]).withColumn("nth", F.row_number().over(rarest)).where(
            "nth > spare").select("grp", "gram", "doc"), "jaccard-prefixes")
        centres = passing(kept.groupBy("grp", "gram").agg(F.min("doc").alias("centre"), F.count("*").alias("n")).where(
            "n > 1").drop("n"), "jaccard-centres")
        pairs = kept.join(centres, ["grp", "gram"]).select(F.col("doc").alias("a"), F.col("centre").alias("b"))
        return connected_components(pairs).select(F.col("node").alias("doc"), F.col("component").alias("cell"))


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets on the left with all on the right."""
    sizes = [len(s) for s in [*left, *right]]
    row = np.repeat(np.arange(len(sizes)), sizes)
    _, column, count = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    shared = count > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    out = np.zeros((len(left), len(right)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    step = 16_384  # so many elements at a time, which bounds the memory for any length of text
    for low in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(column, [low, low + step])
        held = np.zeros((len(sizes), step), np.float32)
        held[row[a:b], column[a:b] - low] = 1
        out += held[:len(left)] @ held[len(left):].T
    return out


def _compare(members: DataFrame, rows: DataFrame, percent: int) -> DataFrame:
    """Compares the documents of every part exactly and returns pairs (``a``, ``b``) that are connected.

    ``rows`` places documents in parts (``cell``, ``turn``, ``x``, ``y``). Where a part has
    visitors (``visits``), they are compared with the others; else all are compared with
    all. Every linked document of a part gives one pair, with the first one it is connected to.
    """
    def connected(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["visits", "doc"])
        docs, sets = part["doc"].to_numpy(), [np.asarray(s) for s in part["grams"]]
        size = np.array([len(s) for s in sets])
        visitors = int(part["visits"].sum())
        home = len(docs) - visitors if visitors else 0
        linked = np.zeros((len(docs), len(docs)), bool)
        if home or not visitors:
            common = overlaps(sets[:home] or sets, sets[home:])
            union = size[:home or None, None] + size[None, home:] - common
            linked[:home or None, home:] = 100 * common >= percent * union
            linked |= linked.T
        label, before = np.arange(len(docs)), None
        while before is None or (label != before).any():
            before = label
            label = np.minimum(label, np.where(linked, label[None, :], len(docs)).min(axis=1))
        return pd.DataFrame({"a": docs, "b": docs[label]})[label != np.arange(len(docs))]

    return stored(members.join(rows, "doc").groupBy("cell", "turn", "x", "y").applyInPandas(
        connected, "a long, b long"), "jaccard-links")


def _links(members: DataFrame, cells: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) that connect all linked documents of every cell.

    A small cell is compared as a whole. A large one is first dealt into tiles, twice
    and differently, which connects nearly all of a group of near copies. Two documents
    of the largest group found so need no further look; each of the others then visits
    all tiles of the cell. So no link is lost, and a group of near copies takes work in
    proportion to its size.
    """
    tiles = F.ceil(F.count("*") / TILE).cast("int")
    sizes = stored(cells.groupBy("cell").agg(tiles.alias("tiles")), "jaccard-cells")
    placed = stored(cells.join(sizes, "cell").withColumn(
        "tile", F.pmod(F.xxhash64("doc"), F.col("tiles")).cast("int")), "jaccard-tiles")
    none = F.lit(0)
    first = placed.select("doc", "cell", none.alias("turn"), F.col("tile").alias("x"), none.alias("y"))
    second = placed.where("tiles > 1").select(
        "doc", "cell", F.lit(1).alias("turn"),
        F.pmod(F.xxhash64("doc", F.lit(1)), F.col("tiles")).cast("int").alias("x"), none.alias("y"))
    found = _compare(members, first.union(second).withColumn("visits", F.lit(False)), percent)

    large = placed.where("tiles > 1")
    groups = stored(large.join(connected_components(found), F.col("doc") == F.col("node"), "left").select(
        "doc", "cell", "tiles", "tile", F.coalesce("component", "doc").alias("component")), "jaccard-groups")
    largest = groups.groupBy("cell", "component").agg(F.count("*").alias("n")).groupBy("cell").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.sum("n").alias("all"), F.max("n").alias("n"))
    rest = stored(largest.where("all > n").select(
        "cell", "largest", F.ceil((F.col("all") - F.col("n")) / TILE).cast("int").alias("turns")), "jaccard-rest")
    open_cells = groups.join(rest, "cell")
    visiting = open_cells.where("component != largest").withColumn(
        "y", F.pmod(F.xxhash64("doc", F.lit(2)), F.col("turns")).cast("int"))
    visitors = visiting.select(
        "doc", "cell", F.lit(2).alias("turn"), F.explode(F.sequence(none, F.col("tiles") - 1)).alias("x"), "y", "tile"
    ).where("x != tile").drop("tile").withColumn("visits", F.lit(True))
    at_home = open_cells.select(
        "doc", "cell", F.lit(2).alias("turn"), F.col("tile").alias("x"),
        F.explode(F.sequence(none, F.col("turns") - 1)).alias("y")).withColumn("visits", F.lit(False))
    return found.union(_compare(members, visitors.union(at_home), percent))


def jaccard_classes(docs: DataFrame, shingle_words: int = 4, percent: int = 85, orders: int = 2) -> DataFrame:
    """Links documents whose sets of word n-grams have a Jaccard similarity of at least ``percent`` / 100.

    Returns for every document ``doc_id``, ``n_shingles`` (the size of its set),
    ``component_id`` (the smallest id reachable by links, its own included) and
    ``n_copies`` (how many other documents have the same set). Null texts and texts
    without words have no n-grams and no links. Ids must be unique; a row without an
    id takes no part in the join. Nothing is capped, and the result is exact but for
    collisions of 64-bit hashes.
    """
    text = docs.select(F.col("doc_id").cast("long"), "text")

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", RUN_BYTES):
            sets = shingle_sets(_texts(batch), shingle_words)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": np.array([len(s) for s in sets], np.int64),
                "digest": pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary())})

    sets = stored(text.mapInArrow(summaries, "doc_id long, n_shingles long, digest binary"), "jaccard-sets")
    able = sets.where("n_shingles > 0 and doc_id is not null")
    classes = stored(able.groupBy("digest").agg(
        F.min("doc_id").alias("doc"), F.count("*").alias("copies")), "jaccard-classes")

    def first_prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", RUN_BYTES):
            for doc, grams in zip(batch.column("doc_id"), shingle_sets(_texts(batch), shingle_words)):
                if len(grams) and doc.is_valid:
                    chosen, spare = prefix(grams, 0, percent, 1)
                    yield pa.RecordBatch.from_pydict({
                        "gram": chosen.view(np.int64), "doc": np.full(len(chosen), doc.as_py()),
                        "spare": np.full(len(chosen), spare, np.int32)})

    rows = text.mapInArrow(first_prefix, "gram long, doc long, spare int").withColumn("grp", F.lit(0).cast("long"))
    cells = _cells(rows)

    # From here on only documents that may be linked, one of each class.
    members = cells.join(classes.select("doc"), "doc")
    full = text.join(members, F.col("doc_id") == F.col("doc")).select("doc", "cell", "text")

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", RUN_BYTES):
            found = shingle_sets(_texts(batch), shingle_words)
            yield pa.RecordBatch.from_pydict({
                **{c: batch.column(c) for c in ("doc", "cell")},
                "grams": pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))})

    full = stored(full.mapInArrow(whole_sets, "doc long, cell long, grams array<long>"), "jaccard-members")
    cells = full.select("doc", "cell")
    for order in range(1, orders):
        def next_prefix(batches: Iterator[pa.RecordBatch], order: int = order) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for doc, cell, grams in zip(*(batch.column(c) for c in ("doc", "cell", "grams"))):
                    chosen, spare = prefix(grams.values.to_numpy().view(np.uint64), order, percent, 6)
                    yield pa.RecordBatch.from_pydict({
                        "grp": np.full(len(chosen), cell.as_py()), "gram": chosen.view(np.int64),
                        "doc": np.full(len(chosen), doc.as_py()), "spare": np.full(len(chosen), spare, np.int32)})

        divided = full if order == 1 else full.drop("cell").join(cells, "doc")
        cells = stored(_cells(divided.select("doc", "cell", "grams").mapInArrow(
            next_prefix, "grp long, gram long, doc long, spare int")), "jaccard-order")

    links = _links(full.select("doc", "grams"), cells, percent)
    components = connected_components(links)
    by_class = stored(classes.join(components, F.col("doc") == F.col("node"), "left").select(
        F.col("digest").alias("class"), F.coalesce("component", "doc").alias("component_id"),
        (F.col("copies") - 1).alias("n_copies")), "jaccard-result")
    has_class = (F.col("digest") == F.col("class")) & (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    return sets.join(by_class, has_class, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_copies", F.lit(0)).cast("long").alias("n_copies"))
