"""Placing rows in shards through a permutation-filled lookup table.

Every shard has its own preference order over the slots of a table whose size is a prime: a start and
a step, both from a hash of its name. The shards take turns, each claiming its next free slot, until
the table is full. So shards own almost equal numbers of slots, and when one comes or goes, few slots
change hands. A row's key is hashed to a slot, and the broadcast table names the shard.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLOTS = 8191


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the owning shard for each slot. ``slots`` is a prime, well above the number of
    shards."""
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be a prime")
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("give distinct shards, at most as many as slots")
    marks = [int.from_bytes(hashlib.sha256(name.encode()).digest()[:16], "big") for name in shards]
    at = [m % slots for m in marks]
    step = [m // slots % (slots - 1) + 1 for m in marks]
    owner, free = [-1] * slots, slots
    while free:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``(slot, shard)`` for every slot."""
    owners = ",".join(map(str, fill_table(shards, slots)))
    names = F.split(F.lit("\n".join(shards)), "\n")
    return spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner")).select(
        "slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))


def place_in_shards(rows: DataFrame, shards: list[str], key_cols: list[str], slots: int = SLOTS,
                    slot_col: str = "slot", shard_col: str = "shard") -> DataFrame:
    """``rows`` with the ``slot`` and ``shard`` that each row's key falls to, in place of columns with
    those names.

    Rows with equal keys go to the same shard, and null is a key like any other. So a key should tell
    rows apart: with the text beside the id, repeated or missing ids don't overload a shard. The table
    has ``slots`` rows, so it is always small enough to broadcast.
    """
    table = F.broadcast(lookup_table(rows.sparkSession, shards, slots).withColumnsRenamed(
        {"slot": slot_col, "shard": shard_col}))
    slot = F.pmod(F.xxhash64(*key_cols), F.lit(slots)).cast("int")
    others = [c for c in rows.columns if c not in (slot_col, shard_col)]
    return rows.select(slot.alias(slot_col), *[F.col(f"`{c}`") for c in others]).join(table, slot_col, "left").select(
        *[F.col(f"`{c}`") for c in others], slot_col, shard_col)
