"""Placement of documents on output shards through a permutation-filled lookup table.

Every shard has its own permutation of the slots of a prime-sized table. Shards
take turns, each claiming the next free slot of its permutation, until the table
is full. A document goes to the shard that holds the slot of its key's hash:
placement takes constant time, shards are even to about one per cent, and adding
or removing a shard moves few documents beyond those it gains or loses.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolith.llm.storage import unused

SLOTS_PER_SHARD = 100


def prime_from(n: int) -> int:
    """The smallest prime of at least ``n``."""
    n = max(n, 2)
    while any(n % d == 0 for d in range(2, int(n**0.5) + 1)):
        n += 1
    return n


def slot_table(shards: Sequence[str], slots: int | None = None) -> list[int]:
    """For each slot the index of the shard that holds it."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards need distinct names, at least one")
    size = prime_from(slots or SLOTS_PER_SHARD * len(shards))
    if size < len(shards):
        raise ValueError("the table needs a slot for every shard")
    place = [xxhash.xxh64_intdigest(s, seed=1) % size for s in shards]
    step = [xxhash.xxh64_intdigest(s, seed=2) % (size - 1) + 1 for s in shards]
    table, free = [-1] * size, size
    while True:
        for i in range(len(shards)):
            while table[place[i]] >= 0:
                place[i] = (place[i] + step[i]) % size
            table[place[i]] = i
            free -= 1
            if not free:
                return table


def assign_shards(docs: DataFrame, shards: Sequence[str], key: str = "doc_id", column: str = "shard", slots: int | None = None) -> DataFrame:
    """All rows and columns of ``docs`` with the index of their shard in ``column``.

    Equal keys share a shard, as do all rows without a key. An existing column of
    that name is replaced. The slot table is broadcast; its size depends on the
    number of shards alone.
    """
    spark: SparkSession = docs.sparkSession
    table = slot_table(shards, slots)
    slot = unused(docs, f"{column}_slot")
    lookup = spark.createDataFrame(list(enumerate(table)), f"`{slot}` bigint, `{column}` int")
    keyed = docs.drop(column).withColumn(slot, F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(len(table))))
    return keyed.join(F.broadcast(lookup), slot).drop(slot)


def shard_names(n: int) -> list[str]:
    return [f"shard-{i:05d}" for i in range(n)]


def document_shards(spark: SparkSession, root: str, n_shards: int = 64) -> DataFrame:
    """The shard of every document: doc_id, shard."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id")
    return assign_shards(docs, shard_names(n_shards))
