"""Near duplicates by SimHash: fingerprints, and which of them are a few bits apart.

Fingerprints that differ in at most ``distance`` bits are found by the
generalised pigeonhole principle.  The 64 bits are divided into parts that
hold correlated bits together, each part gets a threshold of its own (-1: not
probed), and if the thresholds sum to ``distance - parts + 1``, two such
fingerprints are within the threshold of one part at least.  A dynamic
programme picks the thresholds that cost the fewest candidates, as estimated
from the counts of all part values; candidates are then verified bit by bit.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsreel.llm.corpus import stored, text_slices, texts_of
from newsreel.operators.components import component_roots

BITS = 64
SEED = 42
DIVISIONS = (2, 3, 4)
#: Fingerprints that share a part value are compared pair by pair up to this
#: many; larger groups are linked through single flipped bits (``flip_links``).
PAIRWISE = 64


def shingle_hashes(text: bytes, words: int) -> list[int]:
    """XXH64 of each run of ``words`` lower-case words, joined by spaces."""
    split = text.lower().split()
    if not split:
        return []
    joined = b" ".join(split)
    ends = np.cumsum([len(w) + 1 for w in split]) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(words, len(split))
    return [xxhash.xxh64_intdigest(joined[a:b], SEED)
            for a, b in zip(starts[:len(split) - size + 1].tolist(), ends[size - 1:].tolist())]


def majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of ``counts`` hashes, the bits set in more than half of them.

    Eight one-byte counters share a 64-bit integer, so at most 255 hashes are
    summed before their counters are widened.
    """
    out = np.zeros(len(counts), np.uint64)
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    sizes = counts[full]
    starts = np.cumsum(sizes) - sizes
    blocks = -(-sizes // 255)
    first = np.cumsum(blocks) - blocks
    cuts = np.repeat(starts, blocks) + 255 * (np.arange(blocks.sum()) - np.repeat(first, blocks))
    low = np.uint64(0x0101010101010101)
    for shift in range(8):
        sums = np.add.reduceat(hashes >> np.uint64(shift) & low, cuts).view(np.uint8).reshape(-1, 8)
        totals = np.add.reduceat(sums.astype(np.int64), first, axis=0)
        for byte in range(8):
            is_set = (2 * totals[:, byte] > sizes).astype(np.uint64)
            out[full] |= is_set << np.uint64(8 * byte + shift)
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3) -> DataFrame:
    """(id, fp) of every row; texts without a word, and nulls, have fingerprint 0."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            hashes = [np.array(shingle_hashes(t, words), np.uint64) for t in texts_of(part)]
            bits = majority_bits(np.concatenate(hashes), np.array(list(map(len, hashes))))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(bits.view(np.int64))], ["id", "fp"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {kind}, fp bigint")


def bit_counts(distinct: DataFrame) -> np.ndarray:
    """How many fingerprints have bits i and j set, as a 64 x 64 matrix."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column("fp").to_numpy().view(np.uint64)
            for start in range(0, len(values), 4096):
                own = values[start:start + 4096, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)
                total += own.T.astype(np.float32) @ own.astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BITS, dtype=np.int32)), pa.array(list(total))],
                                         ["i", "n"])

    rows = distinct.select("fp").mapInArrow(run, "i int, n array<double>")
    sums = rows.groupBy("i").agg(F.array(*[F.sum(F.col("n")[j]) for j in range(BITS)]).alias("n")).collect()
    out = np.zeros((BITS, BITS))
    for i, n in sums:
        out[i] = n
    return out


def divide_bits(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Divide the bits into ``parts`` groups of correlated bits."""
    share = np.diag(together) / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    correlation = np.abs(together / n - np.outer(share, share)) / np.outer(spread, spread)
    left, out = set(range(BITS)), []
    for i in range(parts):
        size = len(left) // (parts - i)
        own = [max(left, key=lambda b: (correlation[b, list(left)].sum(), -b))]
        left.remove(own[0])
        while len(own) < size:
            own.append(max(left, key=lambda b: (correlation[b, own].sum(), -b)))
            left.remove(own[-1])
        out.append(sorted(own))
    return out


def mask_of(bits: Iterable[int]) -> int:
    """The bits as a signed 64-bit integer."""
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """The cheapest thresholds from -1 on that sum to ``total``.

    ``costs[i][t]`` is the cost of threshold t in part i; -1 costs nothing.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for own in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t in range(-1, len(own)):
                new = (cost + (own[t] if t >= 0 else 0), [*chosen, t])
                if spent + t not in step or new < step[spent + t]:
                    step[spent + t] = new
        best = step
    return best[total]


def plan_probes(distinct: DataFrame, distance: int) -> list[tuple[int, list[int]]]:
    """(mask of the part, masks to flip in it) for each part that is probed."""
    together = bit_counts(distinct)
    n = max(distinct.count(), 1)
    divisions = {m: divide_bits(together, n, m) for m in DIVISIONS}
    masks = [mask_of(bits) for parts in divisions.values() for bits in parts]
    values = distinct.select(F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in masks])).alias("part", "key"))
    equal = dict(values.groupBy("part", "key").count().groupBy("part")
                 .agg(F.sum(F.col("count").cast("double") * F.col("count"))).collect())
    share = np.diag(together) / n
    differs = 2 * share * (1 - share)
    odds = differs / np.maximum(1 - differs, 1e-9)
    plans, part = [], 0
    for m, parts in divisions.items():
        costs = []
        for bits in parts:
            own, squares, pairs = odds[bits], (odds[bits] ** 2).sum(), equal.get(part, 0.0)
            more = [1, 1 + own.sum(), 1 + own.sum() + (own.sum() ** 2 - squares) / 2]
            costs.append([pairs * more[min(t, 2)] + n * sum(math.comb(len(bits), k) for k in range(t + 1))
                          for t in range(distance + 1)])
            part += 1
        plans.append((allocate(costs, distance - m + 1), parts))
    (_, thresholds), parts = min(plans, key=lambda x: x[0])
    return [(mask_of(bits), [mask_of(c) for k in range(t + 1) for c in combinations(bits, k)])
            for t, bits in zip(thresholds, parts) if t >= 0]


def flipped(fp: Column) -> Column:
    """The fingerprint and all that differ from it in one bit."""
    return F.array(fp, *[fp.bitwiseXOR(F.lit(mask_of([b]))) for b in range(BITS)])


def flip_links(crowded: DataFrame) -> DataFrame:
    """Links that connect all fingerprints of ``crowded`` up to 2 bits apart.

    Two of them are so close exactly if one value is within a bit of both.
    Linking all that share such a value to the smallest of them takes a number
    of rows that grows with the fingerprints, not with their pairs.
    """
    near = crowded.select("fp", F.explode(flipped(F.col("fp"))).alias("centre"))
    groups = near.groupBy("centre").agg(F.collect_set("fp").alias("fps")).where(F.size("fps") > 1)  # 65 at most
    return groups.select(F.array_min("fps").alias("a"), F.explode("fps").alias("b")).where("a < b")


def close_links(distinct: DataFrame, distance: int) -> DataFrame:
    """(a, b): links that connect all fingerprints up to ``distance`` bits apart."""
    if distance != 2:
        raise ValueError("crowded part values are linked for a distance of 2 bits only")
    plan = plan_probes(distinct, distance)
    fp = F.col("fp")
    owned = distinct.select("fp", F.posexplode(F.array(*[fp.bitwiseAND(F.lit(m)) for m, _ in plan])).alias("part", "key"))
    probes = distinct.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), fp.bitwiseAND(F.lit(m)).bitwiseXOR(F.lit(flip)).alias("key"))
        for i, (m, flips) in enumerate(plan) for flip in flips])).alias("probe")).select("fp", "probe.*")
    sizes = stored(owned.groupBy("part", "key").count().where("count > 1"), "part-values")
    crowded = probes.join(sizes.where(F.col("count") > PAIRWISE), ["part", "key"], "left_semi").select("fp").distinct()
    few = sizes.where(F.col("count") <= PAIRWISE).select("part", "key")
    single = any(len(flips) > 1 for _, flips in plan)  # a flipped bit may lead to a value that one fingerprint has
    data = owned.join(sizes.where(F.col("count") > PAIRWISE), ["part", "key"], "left_anti") if single \
        else owned.join(few, ["part", "key"], "left_semi")
    pairs = (probes.withColumnRenamed("fp", "a").join(data.withColumnRenamed("fp", "b"), ["part", "key"])
             .where("a <> b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance).select("a", "b"))
    return pairs.unionByName(flip_links(crowded))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 3, distance: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) of every row of ``docs``.

    ``component_id`` is the smallest id that links of at most ``distance``
    differing bits lead to, the document's own included; null only where all
    ids reached are null.  Equal fingerprints, those of empty texts included,
    always share a component.  Rows are kept as they are, repeated or not.
    """
    prints = stored(fingerprints(docs, id_col, text_col, words), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("id").alias("low")), "distinct-fingerprints")
    roots = component_roots(close_links(distinct.select("fp"), distance))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "low", F.coalesce("root", "fp").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    owner = rooted.join(lowest, "root").select("fp", "component_id")
    return prints.join(owner, "fp").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3,
             distance: int = 2) -> DataFrame:
    """The rows of ``docs`` with the smallest id of each group of near duplicates.

    Rows without an id are kept only where no row of the group has one.  Of rows
    equal in id and text one stays.
    """
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"))
    keyed = docs.select(F.struct("*").alias("row"), key.alias("key"))
    groups = near_duplicates(keyed.select("key", F.col("row")[text_col].alias("text")), "key", "text", words, distance)
    first = stored(groups.where("key = component_id").select("key").distinct(), "kept-documents")
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
