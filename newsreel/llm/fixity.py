"""Audit replicas of WARC files with hash trees.

A file's records are hashed one by one and the hashes gathered into a tree by
offset: the leaves cover ranges of ``RANGE_BYTES``, each inner node ``FANOUT``
nodes below it.  Replicas are compared from the roots down, and only nodes
under a difference are looked at, so sound files cost one comparison each and a
damaged record is found in as many steps as the tree has levels.  Below the last
difference records are matched by their hashes: one that has only moved, because
something before it was lost or has another length, is sound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsreel.llm.corpus import stored

RANGE_BYTES = 64 << 10
FANOUT = 16


def record_hashes(files: DataFrame) -> DataFrame:
    """(file, offset, record_id, hash) of every record, read once and written."""
    return stored(files.select("file", "offset", "record_id", F.sha2("record", 256).alias("hash")), "record-hashes")


def hash_tree(hashes: DataFrame, levels: int) -> list[DataFrame]:
    """(file, node, hash) for each level, leaves first; node 0 of the last is the root."""
    nodes, out = hashes.select("file", F.floor(F.col("offset") / RANGE_BYTES).alias("node"), F.col("offset").alias("at"), "hash"), []
    for _ in range(levels):
        level = nodes.groupBy("file", "node").agg(F.sha2(F.array_join(F.transform(
            F.sort_array(F.collect_list(F.struct("at", "hash"))),
            lambda x: F.concat_ws(":", x["at"].cast("string"), x["hash"])), ",").cast("binary"), 256).alias("hash"))
        out.append(stored(level, "hash-tree"))
        nodes = out[-1].select("file", F.floor(F.col("node") / FANOUT).alias("node"), F.col("node").alias("at"), "hash")
    return out


def differing(one: DataFrame, other: DataFrame, keys: list[str]) -> DataFrame:
    return (one.join(other.withColumnRenamed("hash", "other_hash"), keys, "full")
            .where(~F.col("hash").eqNullSafe(F.col("other_hash"))))


def unmatched(records: DataFrame) -> DataFrame:
    """The records (file, offset, record_id, hash, copy) that only one side has.

    The n-th record with a hash matches the n-th one of the other side's file.
    """
    nth = F.row_number().over(Window.partitionBy("file", "hash", "copy").orderBy("offset"))
    return (records.withColumn("nth", nth).withColumn("sides", F.count("*").over(Window.partitionBy("file", "hash", "nth")))
            .where("sides = 1").drop("nth", "sides"))


def audit(files: DataFrame, replica: DataFrame) -> DataFrame:
    """(file, offset, record_id, damage): the records that the replica hasn't kept.

    Both tables have (file, offset, record_id, record).  ``damage`` is ``changed``,
    ``missing`` (the replica's file has no such record) or ``unknown`` (only the
    replica has it; ``offset`` is the one there).  A record whose id is damaged too is
    one missing and one unknown.  Equal replicas, empty ones too, give no rows.
    """
    one, other = record_hashes(files), record_hashes(replica)
    largest = max(t.agg(F.coalesce(F.max("offset"), F.lit(0))).first()[0] for t in (one, other))
    levels = 1
    while RANGE_BYTES * FANOUT ** (levels - 1) <= largest:
        levels += 1
    trees = list(zip(hash_tree(one, levels), hash_tree(other, levels)))
    bad = stored(differing(*trees[-1], ["file", "node"]).select("file", "node"), "differing")
    for own, copy in reversed(trees[:-1]):
        above = bad.withColumnRenamed("node", "parent")
        below = [t.withColumn("parent", F.floor(F.col("node") / FANOUT)).join(above, ["file", "parent"], "left_semi")
                 .drop("parent") for t in (own, copy)]
        bad = stored(differing(*below, ["file", "node"]).select("file", "node"), "differing")
    left, right = (t.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(bad, ["file", "node"], "left_semi")
                   .select("file", "offset", "record_id", "hash", F.lit(copy).alias("copy"))
                   for t, copy in ((one, False), (other, True)))
    nth = F.row_number().over(Window.partitionBy("file", "record_id", "copy").orderBy("offset"))
    found = unmatched(left.unionAll(right)).withColumn("nth", nth).groupBy("file", "record_id", "nth").agg(
        F.max(F.when(~F.col("copy"), F.col("offset"))).alias("own_at"), F.max(F.when(F.col("copy"), F.col("offset"))).alias("copy_at"))
    return found.select("file", F.coalesce("own_at", "copy_at").alias("offset"), "record_id",
                        F.when(F.col("copy_at").isNull(), "missing").when(F.col("own_at").isNull(), "unknown")
                        .otherwise("changed").alias("damage"))
