"""Remove passages that occur more than once in a corpus.

A window is ``WINDOW`` words in a row; every word of a window that also
starts anywhere else is removed.  Two passes find the windows:

* A count-min sketch.  Equal windows have the same rarest run of ``ANCHOR``
  words (the one with the smallest hash), so the count of that run is never
  less than that of the window.  Every task counts the runs it sees, and the
  merged counts say which windows may be repeated: all that are, and a few more.
* Exact grouping of those windows by 96 bits of hash.  Documents are dealt into
  groups of bounded size; a group sends each window once, however often it has
  it, and is told which of them other groups have too.  To know its own windows
  again, it needs 71 of the bits.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsreel.llm.corpus import group_of, text_slices, texts_of

WINDOW, ANCHOR = 35, 12
#: Text per group of documents.  A passage is sent once by every group that has it,
#: so larger groups shuffle less and take more memory.
GROUP_BYTES = 24 << 20
ROWS = 2
BLOCK_CELLS = 1 << 20
#: Cells in a row of the sketch: four for each expected run, up to a bound that
#: keeps the broadcast bits at 64 MB.  A fuller sketch lets more windows pass to
#: the exact grouping; it never loses one.
LEAST_CELLS, MOST_CELLS = BLOCK_CELLS, 1 << 28
CACHED_WORDS = 100_000
#: Runs that are hashed in one step, which bounds the tables of powers.
STEP = 1 << 17
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Bits of the second hash that a group is told.
TOLD = 127
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)


@functools.cache
def powers(base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of a base and of its inverse, for one step and the words that reach beyond it."""
    up, down = (np.full(STEP + WINDOW, b, np.uint64) for b in (BASES[base], pow(BASES[base], -1, 1 << 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class WordHashes(dict):
    """The 64-bit hash of each word that was looked up."""

    def __missing__(self, word: bytes) -> int:
        found = self[word] = xxhash.xxh64_intdigest(word)
        return found


_known = WordHashes()


def word_codes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of the texts, and how many each text has."""
    if len(_known) > CACHED_WORDS:
        _known.clear()
    split = [t.split() for t in texts]
    counts = np.array(list(map(len, split)), np.int64)
    return np.fromiter(map(_known.__getitem__, chain.from_iterable(split)), np.uint64, int(counts.sum())), counts


def window_starts(counts: np.ndarray) -> np.ndarray:
    """Where windows start that lie within one text, in all words of the texts."""
    sizes = np.maximum(counts - WINDOW + 1, 0)
    first = np.cumsum(counts) - counts
    return np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())


def run_hashes(codes: np.ndarray, size: int, base: int = 0) -> np.ndarray:
    """A hash of each ``size`` codes in a row, from prefix sums."""
    up, down = powers(base)
    out = np.empty(max(0, len(codes) - size + 1), np.uint64)
    for start in range(0, len(out), STEP):
        own = codes[start:start + STEP + size - 1]
        sums = np.append(np.uint64(0), np.cumsum(own * up[:len(own)]))
        out[start:start + STEP] = (sums[size:] - sums[:-size]) * down[:len(own) - size + 1]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(29))


def anchors(codes: np.ndarray) -> np.ndarray:
    """For each window, the smallest hash of the ``ANCHOR``-word runs in it."""
    low, have, want = run_hashes(codes, ANCHOR), 1, WINDOW - ANCHOR + 1
    if len(low) < want:
        return np.zeros(0, np.uint64)
    while have < want:
        step = min(have, want - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    return low


def cells_of(hashes: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cell of each hash in each row of the sketch, rows one after another."""
    mask = np.uint64(cells - 1)
    return [(hashes >> np.uint64(32 * row) & mask).astype(np.int64) + row * cells for row in range(ROWS)]


def repeated_cells(docs: DataFrame, text_col: str, cells: int) -> np.ndarray:
    """One bit per cell of the merged sketch: whether it counts two or more."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, most=8 << 20):
            codes, counts = word_codes(texts_of(part))
            at = window_starts(counts)
            if not len(at):
                continue
            # Neighbouring windows of a text share a run, which counts once.  Repeats inside
            # a text need no count: its own group compares all its windows.
            low = anchors(codes)[at]
            new = np.append(True, (low[1:] != low[:-1]) | (np.diff(at) > 1))
            found, n = np.unique(np.concatenate(cells_of(low[new], cells)), return_counts=True)
            cuts = np.flatnonzero(np.diff(found // BLOCK_CELLS, prepend=-1))
            for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(found)]):
                own = (found[a:b] % BLOCK_CELLS * 2 + (n[a:b] > 1)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays([pa.array([int(found[a] // BLOCK_CELLS)], pa.int32()),
                                                  pa.array([own.tobytes()], pa.binary())], ["block", "counts"])

    def merge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
                own = np.frombuffer(counts.as_buffer(), np.uint32)
                total = seen.setdefault(block, np.zeros(BLOCK_CELLS, np.uint8))
                at = own >> 1
                total[at] = np.minimum(total[at] + (own & 1) + 1, 2)
        for block, total in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()),
                                              pa.array([np.packbits(total > 1).tobytes()])], ["block", "bits"])

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "block int, counts binary")
    blocks = ROWS * cells // BLOCK_CELLS
    bits = np.zeros(ROWS * cells // 8, np.uint8)
    size = BLOCK_CELLS // 8
    for block, own in counts.repartition(min(blocks, 256), "block").mapInArrow(merge, "block int, bits binary").collect():
        bits[block * size:(block + 1) * size] = np.frombuffer(own, np.uint8)
    return bits


def maybe_repeated(low: np.ndarray, bits: np.ndarray, cells: int) -> np.ndarray:
    out = np.ones(len(low), bool)
    for at in cells_of(low, cells):
        out &= (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
    return out


def window_hashes(codes: np.ndarray) -> np.ndarray:
    """(hash, check) of each window."""
    out = np.empty(max(0, len(codes) - WINDOW + 1), [("hash", np.int64), ("check", np.int32)])
    out["hash"] = run_hashes(codes, WINDOW).view(np.int64)
    out["check"] = (run_hashes(codes, WINDOW, 1) >> np.uint64(33)).astype(np.int32)
    return out


def unlike(windows: np.ndarray) -> np.ndarray:
    """Whether each window but the first differs from the one before it."""
    return (windows["hash"][1:] != windows["hash"][:-1]) | (windows["check"][1:] != windows["check"][:-1])


def cut_words(text: bytes, removed: np.ndarray) -> bytes:
    """``text`` without the removed words; the rest keeps its white space.

    A line break takes the place of each removed passage between kept words.
    """
    spans = [m.span() for m in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(removed.astype(np.int8), prepend=1, append=1)).tolist()
    return b"\n".join(text[spans[a][0]:spans[b - 1][1]] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated passages, and with n_words and n_removed.

    One row per input row, all columns kept; columns of those two names are
    replaced.  Windows are judged on the input, so all copies of a passage go,
    repeated rows included.  A null text has no words and stays null; a text
    that loses no word stays as it is.
    """
    spark = docs.sparkSession
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = max(1, -(-total // GROUP_BYTES))
    cells = LEAST_CELLS
    while cells < min(total // 15, MOST_CELLS):  # about one run in 70 bytes of text
        cells *= 2
    shared = spark.sparkContext.broadcast(repeated_cells(docs, text_col, cells))

    others = [c for c in docs.columns if c not in (text_col, "n_words", "n_removed")]
    rest = F.struct(*[F.col(f"`{c}`") for c in others]) if others else F.struct(F.lit(None).cast("int").alias("none"))
    grouped = docs.select(group_of(id_col, text_col, groups).alias("grp"), rest.alias("rest"),
                          F.col(text_col).alias("text"))

    def candidates(table: pa.Table) -> pa.Table:
        found = []
        for part in text_slices(table.to_batches()):
            codes, counts = word_codes(texts_of(part))
            at = window_starts(counts)
            if len(at):
                found.append(window_hashes(codes)[at[maybe_repeated(anchors(codes)[at], shared.value, cells)]])
        own = np.concatenate([*found, window_hashes(np.zeros(0, np.uint64))])
        own = own[np.argsort(own["hash"], kind="stable")]
        first = np.flatnonzero(np.append(True, unlike(own))[:len(own)])
        n, own = np.diff(first, append=len(own)), own[first]
        return pa.table({"hash": own["hash"].copy(), "check": own["check"].copy(),
                         "grp": np.full(len(own), table.column("grp")[0].as_py(), np.int32), "n": np.minimum(n, 2).astype(np.int32)})

    def cut(left: pa.Table, right: pa.Table) -> pa.Table:
        known = np.empty(len(right), [("hash", np.int64), ("check", np.int8)])
        known["hash"], known["check"] = right.column("hash").to_numpy(), right.column("check").to_numpy()
        known = known[np.argsort(known["hash"])]
        found, words = [known[:0]], []
        for part in text_slices(left.to_batches()):
            codes, counts = word_codes(texts_of(part))
            found.append(window_hashes(codes)[window_starts(counts)])
            words += counts.tolist()
        own = np.concatenate(found)
        order = np.argsort(own["hash"], kind="stable")
        ordered = own[order]
        same = ~unlike(ordered)
        repeated = np.zeros(len(own), bool)
        repeated[order[1:][same]] = True
        repeated[order[:-1][same]] = True
        if len(known):
            at = np.minimum(np.searchsorted(known["hash"], own["hash"]), len(known) - 1)
            repeated |= (known["hash"][at] == own["hash"]) & (known["check"][at] == own["check"] & TOLD)
        texts, n_words, n_removed, start = [], [], [], 0
        for text, n in zip((t.as_py() for t in left.column("text")), words):
            hit = np.flatnonzero(repeated[start:start + max(0, n - WINDOW + 1)])
            start += max(0, n - WINDOW + 1)
            n_words.append(n)
            n_removed.append(0)
            if len(hit):
                marks = np.zeros(n + 1, np.int32)
                marks[hit] += 1
                marks[hit + WINDOW] -= 1
                removed = np.cumsum(marks[:-1]) > 0
                n_removed[-1] = int(removed.sum())
                text = cut_words(text.encode(), removed).decode() if n_removed[-1] < n else ""
            texts.append(text)
        return pa.table({"rest": left.column("rest"), "text": pa.array(texts, pa.string()),
                         "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())})

    sent = grouped.select("grp", "text").groupBy("grp").applyInArrow(candidates, "hash bigint, check int, grp int, n int")
    same = Window.partitionBy("hash", "check")
    told = (sent.withColumn("total", F.sum("n").over(same)).where("n = 1 AND total > 1")
            .select("grp", "hash", F.col("check").bitwiseAND(F.lit(TOLD)).cast("byte").alias("check")))
    made = T.StructType([grouped.schema["rest"], T.StructField("text", T.StringType()),
                         T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    out = grouped.groupBy("grp").cogroup(told.groupBy("grp")).applyInArrow(
        cut, made)
    return out.select(*[F.col("text").alias(text_col) if c == text_col else F.col("rest")[c].alias(c)
                        for c in docs.columns if c not in ("n_words", "n_removed")], "n_words", "n_removed")
