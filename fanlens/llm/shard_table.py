"""Placement of documents on shards through a permutation-filled lookup table.

Each shard has its own order of preference over the slots of a prime-sized
table. The shards take turns, each claiming its most preferred free slot, until
the table is full. Shards so hold equally many slots, give or take one, and
adding or removing a shard moves few of the others' slots.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime. The table has this many rows at any number of documents.
SLOTS = 65_537


def fill_slots(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The shard number of every slot. ``slots`` must be prime and at least the shard count."""
    if not shards or len(set(shards)) != len(shards) or slots < len(shards):
        raise ValueError("shards must be distinct, at least one and at most as many as slots")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    at, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        at.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    owner, left = [-1] * slots, slots
    while left:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            left -= 1
            if not left:
                break
    return owner


def slot_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """slot and shard (its name), one row per slot."""
    owners = ",".join(map(str, fill_slots(shards, slots)))
    names = F.array(*map(F.lit, shards))
    return (
        spark.range(1)
        .select(F.posexplode(F.split(F.lit(owners), ",").cast("array<int>")).alias("slot", "owner"))
        .select("slot", F.element_at(names, F.col("owner") + 1).alias("shard"))
    )


def place(
    docs: DataFrame,
    shards: list[str],
    key_col: str = "doc_id",
    spare_cols: tuple[str, ...] = (),
    slots: int = SLOTS,
) -> DataFrame:
    """One row per document: key, slot and shard.

    Rows with equal keys share a shard. Rows without a key are placed by their
    ``spare_cols`` instead, so they don't all meet in one shard; name small
    columns there, since they are read for every row. The broadcast table has
    ``slots`` rows at any number of documents.
    """
    key = F.col(key_col)
    hashed = F.when(key.isNotNull(), F.xxhash64(key)).otherwise(F.xxhash64(F.lit("no key"), *spare_cols))
    placed = docs.select(key.alias("key"), F.pmod(hashed, F.lit(slots)).cast("int").alias("slot"))
    table = slot_table(docs.sparkSession, shards, slots)
    return placed.join(F.broadcast(table), "slot").select("key", "slot", "shard")
