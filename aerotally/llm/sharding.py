"""Placing rows on shards through a permutation-filled lookup table.

Every shard prefers the slots of a prime-sized table in an order of its own.
The shards take turns, each claiming the first slot it prefers that is still
free, until the table is full. A row's key is hashed to a slot, whose shard is
found in constant time. Shards own almost equally many slots, and when a shard
is added or removed most slots keep their shard.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The largest prime below 2^16: enough slots for a thousand shards to differ by under 2%.
SLOTS = 65_521


def slot_owners(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """The index of the shard that owns each slot; ``slots`` must be prime.

    A shard's order depends on its name alone: it starts at a slot of its own and
    moves on by a step of its own, which visits every slot once.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > slots:
        raise ValueError("shards must be distinct names, at least one and at most one per slot")
    hashes = [int.from_bytes(blake2b(s.encode(), digest_size=16).digest(), "little") for s in shards]
    place = [h % slots for h in hashes]
    step = [(h >> 64) % (slots - 1) + 1 if slots > 1 else 1 for h in hashes]
    owner = np.full(slots, -1, np.int32)
    free = slots
    while free:
        for i in range(len(shards)):
            while owner[place[i]] >= 0:
                place[i] = (place[i] + step[i]) % slots
            owner[place[i]] = i
            free -= 1
            if not free:
                break
    return owner


def key_slot(key: Column, slots: int = SLOTS) -> Column:
    """The slot of a row by its key; null keys share one slot."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def place(df: DataFrame, key: str, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """Every row with its ``slot`` and ``shard``, beside the key.

    Returns the columns key, ``slot`` and ``shard``. The table is broadcast: it has ``slots`` rows
    whatever the data's size, so rows are placed where they are read.
    """
    spark = df.sparkSession
    owners = slot_owners(shards, slots)
    table = spark.createDataFrame(
        [(i, shards[o]) for i, o in enumerate(owners.tolist())], "owned int, shard string")
    placed = df.select(F.col(key), key_slot(F.col(key), slots).alias("slot"))
    return placed.join(F.broadcast(table), F.col("slot") == F.col("owned")).drop("owned")


def write_shards(df: DataFrame, key: str, shards: list[str], path: str, tasks_per_shard: int = 4,
                 slots: int = SLOTS) -> None:
    """Writes all rows below ``path``, one folder ``shard=<name>`` per shard.

    The rows of a shard are spread over ``tasks_per_shard`` tasks by their slot, so
    that a shard isn't written by one task. Column ``shard`` must not exist.
    """
    spark = df.sparkSession
    owners = slot_owners(shards, slots)
    table = F.broadcast(spark.createDataFrame(
        [(i, shards[o]) for i, o in enumerate(owners.tolist())], "_slot int, shard string"))
    rows = df.withColumn("_slot", key_slot(F.col(key), slots)).join(table, "_slot")
    spread = F.pmod(F.xxhash64("_slot"), F.lit(tasks_per_shard))
    rows.repartition(len(shards) * tasks_per_shard, "shard", spread).drop("_slot").write.partitionBy(
        "shard").parquet(path)
