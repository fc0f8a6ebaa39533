"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is dealt out in blocks of equally many words. Every source gets a
target from its weight, every source's blocks are apportioned to the shards in
which its documents lie, and inside a shard a seeded order of the documents
decides which blocks are taken. All steps are grouped sums and windows over
one source's part of one shard, so no source, however large, is gathered in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerotally.llm.common import stored, word_count

# Shards are apportioned in regions of so many, so that no window holds all shards of a source.
REGION = 1024


def source_targets(sizes: DataFrame, weight: Column, total_share: float, most_passes: float) -> DataFrame:
    """Adds ``target`` to a table with one row per source (``source``, ``source_size``).

    The sources share ``total_share`` of all words by ``weight``. No target passes
    ``most_passes`` times its source's size; what is cut off there is shared among
    the others by weight, again until none is above. That point is found in one
    pass: the sources that reach their limit are those with the smallest limit
    per weight.
    """
    limit = most_passes * F.col("source_size")
    everything = Window.partitionBy()
    # Sources without words have no say: their limit is 0 and so is their target.
    ranked = sizes.withColumn("weight", weight.cast("double")).withColumn("per_weight", limit / F.col("weight"))
    before = Window.orderBy("per_weight", F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = total_share * F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    # The level rises as long as the sources before are cut off rightly, and falls after that.
    level = F.max("level").over(everything)
    return ranked.withColumn("level", left / weight_left).withColumn(
        "target", F.least(limit.cast("double"), level * F.col("weight"))
    ).drop("weight", "per_weight", "level")


def apportion(parties: DataFrame, group: list[str], party: list[str], votes: str, seats: Column) -> DataFrame:
    """Adds ``quota``: whole seats for every party of a group by the highest Sainte-Laguë quotients.

    The seats go one by one to the highest of the quotients votes / 1, votes / 3, votes / 5 and so
    on. Ties go to the first party in order.

    Only quotients whose seat is in doubt are listed. With n parties, a party's seats differ from
    its rounded share by no more than 1 + 1.5 n times its part of the votes: fewer are certain and
    more are out of reach. So a group has a few quotients per party, however many seats there are.
    """
    everyone = Window.partitionBy(*group)
    part = F.coalesce(F.try_divide(F.col(votes), F.sum(votes).over(everyone)), F.lit(0.0))
    reach = F.floor(1.5 * F.count("*").over(everyone) * part) + 2
    rounded = F.floor(seats * part + 0.5)
    listed = parties.withColumns({"_seats": seats, "_sure": F.greatest(rounded - reach, F.lit(0)), "_most": rounded + reach})
    left = F.col("_seats") - F.sum("_sure").over(everyone)
    open_seats = listed.withColumn("_left", left).withColumn("_seat", F.explode(F.sequence(F.col("_sure") + 1, F.col("_most"))))
    by_quotient = Window.partitionBy(*group).orderBy(F.desc(F.col(votes) / (2 * F.col("_seat") - 1)), *party, "_seat")
    won = F.when(F.row_number().over(by_quotient) <= F.col("_left"), 1).otherwise(0)
    kept = [c for c in parties.columns if c not in (*group, *party)]
    return open_seats.withColumn("_won", won).groupBy(*group, *party).agg(
        *[F.first(c).alias(c) for c in kept], (F.first("_sure") + F.sum("_won")).cast("long").alias("quota")).select(
        *parties.columns, "quota")


def _with(left: DataFrame, right: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """``left`` with some columns of ``right``, joined on keys that may be null."""
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
    return left.alias("l").join(right.alias("r"), same).select("l.*", *[f"r.{c}" for c in columns])


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5,
                most_passes: int = 2, block_words: int = 64, shard_words: int = 65_536,
                seed: int = 17) -> DataFrame:
    """How many words of every document a mix of the sources takes.

    Sources in code-point order (null last) weigh ``weights``, repeated. The mix
    holds ``total_share`` of all words and takes no document more than
    ``most_passes`` times. Returns ``doc_id``, ``size``, ``source``, ``source_size``,
    ``target`` and ``taken``; reruns give the same rows. A taken block may end
    inside a document, which then counts with a part of its words. Documents
    without words take no part (``taken`` 0).
    """
    sized = stored(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.xxhash64(F.col("doc_id"), F.lit(seed)).alias("place")), "mix-sizes")
    words = sized.agg(F.sum("size")).first()[0] or 0
    shards = max(1, -(-words // shard_words))
    sized = sized.withColumn("shard", F.pmod("place", F.lit(shards)))
    parts = sized.groupBy("source", "shard").agg(F.sum("size").alias("part_size"))

    sources = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (nth % len(weights) + 1).cast("int"))
    targets = source_targets(sources.withColumn("w", weight), F.col("w"), total_share, most_passes).drop("w")

    # All blocks of the mix are dealt to the sources first, then within each source.
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    targets = apportion(targets.withColumn("blocks", blocks), [], ["source"], "target", F.col("blocks")).drop(
        "blocks").withColumnRenamed("quota", "source_quota")

    region = F.floor(F.col("shard") / REGION)
    regions = parts.groupBy("source", region.alias("region")).agg(F.sum("part_size").alias("region_size"))
    regions = apportion(
        _with(regions, targets, ["source"], ["source_size", "target", "source_quota"]),
        ["source"], ["region"], "region_size", F.col("source_quota")
    ).withColumnRenamed("quota", "region_quota")
    quotas = apportion(
        _with(parts.withColumn("region", region), regions, ["source", "region"],
              ["source_size", "target", "region_quota"]),
        ["source", "region"], ["shard"], "part_size", F.col("region_quota")
    ).withColumn("quota_words", F.least(F.col("quota") * block_words, most_passes * F.col("part_size")))

    # A part is read in seeded order as often as its quota fills it; the rest comes from its start.
    order = Window.partitionBy("source", "shard").orderBy("place", "doc_id").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = sized.withColumn("start", F.coalesce(F.sum("size").over(order), F.lit(0)))
    passes = F.floor(F.try_divide(F.col("quota_words"), F.col("part_size")))
    rest = F.col("quota_words") - passes * F.col("part_size")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
    with_quota = _with(placed, quotas, ["source", "shard"], ["source_size", "target", "quota_words", "part_size"])
    return with_quota.select(
        "doc_id", "size", "source_size", "target", F.coalesce(taken, F.lit(0)).cast("long").alias("taken"),
        "source", "shard")


def repeat_documents(docs: DataFrame, mix: DataFrame, seed: int = 17) -> DataFrame:
    """The mixed corpus: whole documents, so often that each source's words add up to its target.

    All documents of a source come as often as the target holds the source. Those that
    the mix takes once more come once more: first the ones it takes whole, then the ones
    it takes in part, up to the document end nearest to the target. A source with a target
    keeps one document at least. ``mix`` is the result of :func:`mix_sources` on the same
    documents, whose ids must be unique.
    """
    passes = F.floor(F.col("target") / F.col("source_size"))
    more = F.col("taken") - passes * F.col("size")
    turn = F.when(more >= F.col("size"), 0).when(more > 0, 1).otherwise(2)
    sized = stored(mix.where("size > 0").select(
        "doc_id", "source", "size", "source_size", "target", turn.alias("turn"),
        F.floor(F.col("shard") / REGION).alias("region")), "mixed-sizes")
    # The running total of a source goes on from region to region, so nothing is rounded in between.
    part = ["source", "turn", "region"]
    earlier = Window.partitionBy("source").orderBy("turn", "region").rowsBetween(Window.unboundedPreceding, -1)
    regions = sized.groupBy(*part).agg(F.sum("size").alias("region_size")).withColumn(
        "region_start", F.coalesce(F.sum("region_size").over(earlier), F.lit(0)))
    order = Window.partitionBy(*part).orderBy(
        F.xxhash64(F.col("doc_id"), F.lit(seed)), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = _with(sized.withColumn("before", F.coalesce(F.sum("size").over(order), F.lit(0))),
                   regions, part, ["region_start"])
    start = F.col("region_start") + F.col("before")
    rest = F.col("target") - passes * F.col("source_size")
    once_more = (start + F.col("size") / 2 <= rest) | ((start == 0) & (passes == 0) & (F.col("target") > 0))
    copies = (passes + once_more.cast("int")).cast("int")
    times = placed.groupBy("doc_id").agg(F.max(copies).alias("copies")).where("copies > 0")
    rows = docs.select(F.col("doc_id").alias("id"), F.struct("*").alias("row"))
    joined = rows.join(times, F.col("id").eqNullSafe(F.col("doc_id")))
    return joined.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
