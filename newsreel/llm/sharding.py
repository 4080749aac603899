"""Place documents on named shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
size is prime.  The shards take turns, each claiming the first free slot in
its order, until the table is full; so all shards own nearly equally many
slots, and removing a shard moves few keys apart from its own.  A row finds
its shard by one hash and one look-up, in a join with the broadcast table,
whose size is fixed by ``TABLE_SLOTS``.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A prime, and well over 100 slots for each of a few hundred shards.
TABLE_SLOTS = 65_537


def fill_table(shards: Sequence[str], slots: int = TABLE_SLOTS) -> list[str]:
    """The shard that owns each slot.  ``slots`` must be prime."""
    names = sorted(set(shards))
    if not names or len(names) > slots:
        raise ValueError(f"{len(names)} shards don't fit a table of {slots} slots")
    if slots < 2 or any(slots % n == 0 for n in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"{slots} is not prime")
    at = [xxhash.xxh64_intdigest(n, 1) % slots for n in names]
    skip = [xxhash.xxh64_intdigest(n, 2) % (slots - 1) + 1 for n in names]
    table: list[str | None] = [None] * slots
    left = slots
    while left:
        for i, name in enumerate(names):
            while table[at[i]] is not None:
                at[i] = (at[i] + skip[i]) % slots
            table[at[i]] = name
            left -= 1
            if not left:
                break
    return table


def lookup_table(spark: SparkSession, shards: Sequence[str], slots: int = TABLE_SLOTS) -> DataFrame:
    return spark.createDataFrame(list(enumerate(fill_table(shards, slots))), "slot int, shard string")


def assign_shards(docs: DataFrame, shards: Sequence[str], key: str = "doc_id",
                  spread: str = "text", slots: int = TABLE_SLOTS) -> DataFrame:
    """``docs`` with a ``shard`` column (replacing one of that name).

    Rows with equal keys meet on one shard.  Rows without a key have nothing
    to meet for: they are placed by the ``spread`` column, so that many of
    them don't fill one shard.  An empty table stays empty.
    """
    owned = lookup_table(docs.sparkSession, shards, slots)
    placed = F.when(F.col(key).isNotNull(), F.xxhash64(F.col(key))).otherwise(F.xxhash64(F.col(spread)))
    columns = [c for c in docs.columns if c != "shard"]
    slot = F.pmod(placed, F.lit(slots)).cast("int")
    keyed = docs.select(F.struct(*columns).alias("doc"), slot.alias("slot"))
    return keyed.join(F.broadcast(owned), "slot").select(*[F.col("doc")[c].alias(c) for c in columns], "shard")
