"""Exact top-k search by inner product with a Voronoi partition of the vectors.

Data vectors belong to the nearest of a set of pivots. Each group's radius and
the distances of its members to the pivot bound every score a query can reach
there. A query first gets a k-th best score that it is sure to reach; then only
the groups whose best possible score isn't below it receive a copy of the query,
and every group is searched on its own. Groups are split into cells of bounded
size and their queries into blocks, so neither equal vectors nor queries meet in
one task in any number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotally.llm.common import stored

CELL_ROWS = 512
# Queries that one task compares with a cell.
BLOCK_QUERIES = 4096


def usable(vector: Column) -> Column:
    """True for a vector without null, NaN or infinite components; null or empty vectors are not usable."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good & (F.size(vector) > 0), F.lit(False))


def _matrix(vectors: pa.Array | pd.Series, dims: int, dtype: type = np.float64) -> np.ndarray:
    """Rows of equal length; missing components at the end count as 0."""
    rows = [np.asarray(v, dtype=dtype) for v in vectors]
    out = np.zeros((len(rows), dims), dtype)
    for i, r in enumerate(rows):
        out[i, :len(r)] = r
    return out


def assign_groups(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Adds ``grp`` (the nearest pivot) and ``dist`` (the distance to it) to ``id``, ``vec``."""
    shared = vectors.sparkSession.sparkContext.broadcast(pivots)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        p = shared.value
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("vec").to_pylist(), p.shape[1])
                square = (x * x).sum(1)[:, None] - 2 * x @ p.T + (p * p).sum(1)
                grp = square.argmin(axis=1)
                dist = np.sqrt(((x - p[grp]) ** 2).sum(1))
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id"), "vec": batch.column("vec"),
                    "grp": grp.astype(np.int32), "dist": dist})

    return vectors.mapInArrow(nearest, "id long, vec array<long>, grp int, dist double")


def _bounds(queries: np.ndarray, pivots: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Middle and half width of the scores a query can have with vectors within ``reach`` of each pivot.

    q.x = q.p + q.(x - p), and the last part lies within |q| |x - p|. The half
    width is enlarged a little, so that rounding never excludes a vector.
    """
    middle = queries @ pivots.T
    length = np.sqrt((queries * queries).sum(1))[:, None]
    return middle, length * reach * (1 + 1e-9) + 1e-9 * np.abs(middle) + 1e-6


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, pivots: int = 64, seed: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, found exactly.

    Both inputs have ``id`` (unique long) and ``vec`` (array of long); a query isn't
    compared with the vector of its own id. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id``, ``score``; ties go to the smaller id, and a query gets all vectors if
    there are fewer than ``k``. Vectors of different lengths are compared as if the
    shorter ended in zeros. Scores are exact as long as they fit a long. ``pivots`` vectors, chosen by a hash of their ids, serve
    as pivots; any choice gives the same result.
    """
    spark = vectors.sparkSession
    dims = vectors.agg(F.max(F.size("vec"))).first()[0]
    result = "query_id long, rank int, vec_id long, score long"
    if dims is None:
        return spark.createDataFrame([], result)
    chosen = vectors.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(pivots).toPandas()
    centres = _matrix(chosen["vec"], dims)
    grouped = stored(assign_groups(vectors, centres), "knn-groups")

    # One summary per group: its size, its radius, and within which distance k + 1 members lie
    # (one more than k, as a query may be a member itself).
    nth = Window.partitionBy("grp").orderBy("dist", "id")
    near = grouped.select("grp", "dist", "id").withColumn("n", F.row_number().over(nth)).where(
        F.col("n") <= k + 1).groupBy("grp").agg(F.max("dist").alias("near"), F.max("n").alias("held"))
    summary = grouped.groupBy("grp").agg(F.count("*").alias("size"), F.max("dist").alias("radius")).join(
        near, "grp").toPandas().sort_values("grp")
    shared = spark.sparkContext.broadcast((
        centres[summary["grp"]], summary["grp"].to_numpy(), summary["radius"].to_numpy(),
        summary["near"].to_numpy(), summary["held"].to_numpy()))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for every query and group that may hold one of its k best."""
        p, grp, radius, near_k, held = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            q = _matrix(batch.column("vec").to_pylist(), p.shape[1])
            middle, near_width = _bounds(q, p, near_k)
            sure = np.where(held > k, middle - near_width, -np.inf).max(axis=1)
            _, width = _bounds(q, p, radius)
            query, group = np.nonzero(middle + width >= sure[:, None])
            yield pa.RecordBatch.from_pydict({
                "id": batch.column("id").take(pa.array(query)), "vec": batch.column("vec").take(pa.array(query)),
                "grp": grp[group].astype(np.int32)})

    def search(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        """The k best of one cell for each query of one block."""
        x, q = _matrix(data["vec"], dims), _matrix(asked["vec"], dims)
        if max(np.abs(x).max(initial=0), 1) * max(np.abs(q).max(initial=0), 1) * dims >= 2 ** 53:
            # Beyond what doubles hold exactly.
            x, q = _matrix(data["vec"], dims, np.int64), _matrix(asked["vec"], dims, np.int64)
        ids, out = data["id"].to_numpy(), []
        for query_id, scores in zip(asked["id"], (q @ x.T).astype(np.int64)):
            best = np.lexsort((ids, -scores))[:k + 1]
            best = best[ids[best] != query_id][:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    # Every cell of a group meets every block of the queries that visit the group; one row per group says how many.
    sent = stored(queries.select("id", "vec").mapInArrow(visits, "id long, vec array<long>, grp int"), "knn-visits")
    visitors = {r["grp"]: r["count"] for r in sent.groupBy("grp").count().collect()}
    sizes = F.broadcast(spark.createDataFrame(
        [(int(g), -(-int(n) // CELL_ROWS), -(-visitors[g] // BLOCK_QUERIES))
         for g, n in zip(summary["grp"], summary["size"]) if g in visitors], "grp int, cells int, blocks int"))

    def dealt(parts: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(parts)).cast("int")

    def each(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))

    data = grouped.join(sizes, "grp").select("id", "vec", "grp", dealt("cells").alias("cell"), each("blocks").alias("block"))
    asked = sent.join(sizes, "grp").select("id", "vec", "grp", each("cells").alias("cell"), dealt("blocks").alias("block"))
    place = ["grp", "cell", "block"]
    found = data.groupBy(*place).cogroup(asked.groupBy(*place)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int"), "vec_id", "score")
