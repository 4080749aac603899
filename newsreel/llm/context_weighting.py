"""A language model by context-tree weighting, learned from the corpus.

A byte is eight binary decisions.  For each decision and each context (the last
0, 1, 2, ... bytes) the Krichevsky-Trofimov estimate follows from two counts, and
context-tree weighting mixes the estimates of all depths: a context's weight is
how well it alone codes the training data, against the contexts below it.

The counts are exact sums over the training texts, and every context has its place in
the tree.  Contexts that end in the same two bytes are weighed in one task; only the
levels above, of one byte and none, are weighed on the driver.  What comes out is a table
with the log probability of each byte after each context that some text has, from
which a group of documents gets its own part by a join.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsreel.llm.corpus import GROUP_BYTES, group_of, stored, text_slices, texts_of

DEPTH = 4
#: About how many grams (four bytes and the next) are weighed together.
PART_GRAMS = 250_000
#: Marks the end of a text; also stands before its first byte as context.  White space
#: never occurs in a word, and words are joined by another kind of it.
END = b"\n"
HALF = np.log(0.5)


def normalized(text: bytes) -> tuple[bytes, list[bytes]]:
    """Lower-case words joined by one space, with the end mark; and the words."""
    words = text.lower().split()
    return b" ".join(words) + END, words


def log_gamma(x: np.ndarray) -> np.ndarray:
    """log gamma(x) for x > 0, by Stirling's series beyond 8."""
    shift = np.zeros_like(x)
    low = x < 8
    y = x[low]
    total = np.zeros_like(y)
    for i in range(8):
        total -= np.log(y + i)
    shift[low] = total
    z = np.where(low, x + 8, x)
    return shift + (z - 0.5) * np.log(z) - z + 0.9189385332046727 + 1 / (12 * z) - 1 / (360 * z ** 3)


def kt_log(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """log of the KT estimate's probability of a sequence with these counts."""
    out = np.zeros(zeros.shape)
    seen = (zeros + ones) > 0
    a, b = zeros[seen].astype(float), ones[seen].astype(float)
    out[seen] = log_gamma(a + 0.5) + log_gamma(b + 0.5) - log_gamma(a + b + 1) - np.log(np.pi)
    return out


def gram_codes(texts: list[bytes]) -> np.ndarray:
    """Each byte of the texts with the ``DEPTH`` bytes before it, as one number."""
    data = np.frombuffer(b"".join(END * DEPTH + t for t in texts), np.uint8)
    codes = np.zeros(max(0, len(data) - DEPTH), np.int64)
    for i in range(DEPTH + 1):
        codes = codes << 8 | data[i:len(codes) + i]
    marks = np.cumsum([len(t) + DEPTH for t in texts[:-1]], dtype=np.int64)[:, None] - DEPTH + np.arange(DEPTH)
    own = np.ones(len(codes), bool)
    own[marks.ravel()] = False  # the start marks of the next text
    return codes[own]


def nodes_of(grams: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """The decision on this bit of each gram's last byte, with its context, and what it is."""
    byte = grams & 255
    return grams >> 8 << 8 | 1 << bit | byte >> (8 - bit), byte >> (7 - bit) & 1


@dataclass
class Level:
    """Decisions seen after contexts of one length, in order."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log: np.ndarray  # of the probability of what was seen, under this context and those below
    stop: np.ndarray | float = 1.0  # the weight of this context alone

    def above(self, depth: int) -> Level:
        """The level of contexts of ``depth`` bytes, one less than here."""
        nodes, at = np.unique(self.nodes & ((1 << 8 * (depth + 1)) - 1), return_inverse=True)
        zeros, ones, below = (np.bincount(at, x, len(nodes)) for x in (self.zeros, self.ones, self.log))
        own = HALF + kt_log(zeros, ones)
        log = np.logaddexp(own, HALF + below)
        return Level(nodes, zeros, ones, log, np.exp(own - log))

    def find(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the decisions are, and whether they're there."""
        if not len(self.nodes):
            return np.zeros(len(nodes), int), np.zeros(len(nodes), bool)
        at = np.minimum(np.searchsorted(self.nodes, nodes), len(self.nodes) - 1)
        return at, self.nodes[at] == nodes


def lower_levels(grams: np.ndarray, n: np.ndarray) -> list[Level]:
    """The levels of two, three and four bytes."""
    seen = n > 0
    nodes, bits = (np.concatenate(x) for x in zip(*(nodes_of(grams[seen], bit) for bit in range(8))))
    nodes, at = np.unique(nodes, return_inverse=True)
    times = np.tile(n[seen], 8)
    zeros, ones = (np.bincount(at, times * (bits == bit), len(nodes)) for bit in (0, 1))
    fourth = Level(nodes, zeros, ones, kt_log(zeros, ones))
    third = fourth.above(3)
    return [third.above(2), third, fourth]


def log10_of(grams: np.ndarray, levels: list[Level]) -> np.ndarray:
    """log10 probability of each gram's last byte after the others.

    A decision never seen after a context is left to the longest one after which it was.
    """
    total = np.zeros(len(grams))
    for bit in range(8):
        nodes, bits = nodes_of(grams, bit)
        mixed, share, one = np.zeros(len(grams)), np.ones(len(grams)), np.full(len(grams), 0.5)
        for depth, level in enumerate(levels):
            at, there = level.find(nodes & ((1 << 8 * (depth + 1)) - 1))
            at = at[there]
            own = (level.ones[at] + 0.5) / (level.zeros[at] + level.ones[at] + 1)
            stop = level.stop[at] if depth < DEPTH else 1.0
            one[there] = mixed[there] + share[there] * own
            mixed[there] += share[there] * stop * own
            share[there] *= 1 - stop
        one = np.clip(one, 1e-6, 1 - 1e-6)
        total += np.log10(np.where(bits == 1, one, 1 - one))
    return total


def gram_scores(grams: DataFrame) -> DataFrame:
    """(gram, score): log10 probability of the last byte of each gram after the others.

    ``grams`` has (gram, n) with n the times seen in training, 0 for those only to be scored.
    """
    parts = max(1, -(-grams.count() // PART_GRAMS))
    pair = F.shiftright("gram", 8).bitwiseAND(F.lit(0xFFFF))
    dealt = grams.select(F.pmod(F.xxhash64(pair), F.lit(parts)).cast("int").alias("part"), "gram", "n")

    def weigh(table: pa.Table) -> pa.Table:
        level = lower_levels(table.column("gram").to_numpy(), table.column("n").to_numpy())[0]
        return pa.table({"node": level.nodes & 0xFFFF, "zeros": level.zeros, "ones": level.ones, "log": level.log})

    found = dealt.where("n > 0").groupBy("part").applyInArrow(weigh, "node bigint, zeros double, ones double, log double")
    found = found.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "log"))).orderBy("node").toArrow()
    first = Level(*(found.column(c).to_numpy() for c in ("node", "zeros", "ones", "log"))).above(1)
    top = grams.sparkSession.sparkContext.broadcast([first.above(0), first])

    def score(table: pa.Table) -> pa.Table:
        own = table.column("gram").to_numpy()
        return pa.table({"gram": own, "score": log10_of(own, top.value + lower_levels(own, table.column("n").to_numpy()))})

    return stored(dealt.groupBy("part").applyInArrow(score, "gram bigint, score double"), "gram-scores")


def word_hash(words: Iterable[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64).view(np.int64)


def score_documents(docs: DataFrame, trains: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row.

    Learns from the rows where ``trains`` is true and scores all.  Tokens are the
    lower-case words (A to Z only) and one end per text.  ``base_score`` is the log10
    probability under smoothed counts of the training tokens, ``score`` that of the
    byte model for the words joined by spaces, with the end.  A null text has no word.
    """
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = max(1, -(-total // GROUP_BYTES))
    grouped = docs.select(group_of(id_col, text_col, groups).alias("grp"), F.col(id_col).alias("id"),
                          F.coalesce(trains, F.lit(False)).alias("trains"), F.col(text_col).alias("text"))

    def count(table: pa.Table) -> pa.Table:
        seen: dict[bytes, int] = {END: 0}
        grams, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for part in text_slices(table.to_batches()):
            by_use: tuple[list[bytes], list[bytes]] = [], []
            for text, trained in zip(texts_of(part), part.column("trains").to_pylist()):
                data, words = normalized(text)
                by_use[trained].append(data)
                for word in words:
                    seen[word] = seen.get(word, 0) + trained
                seen[END] += trained
            for trained, texts in enumerate(by_use):
                own, m = np.unique(gram_codes(texts), return_counts=True)
                grams, at = np.unique(np.concatenate([grams, own]), return_inverse=True)
                n = np.bincount(at, np.concatenate([n, m * trained]), len(grams)).astype(np.int64)
        return pa.table({"grp": np.full(len(seen) + len(grams), table.column("grp")[0].as_py(), np.int32),
                         "is_gram": np.arange(len(seen) + len(grams)) >= len(seen),
                         "key": np.concatenate([word_hash(seen), grams]),
                         "n": np.concatenate([np.fromiter(seen.values(), np.int64, len(seen)), n])})

    found = stored(grouped.groupBy("grp").applyInArrow(count, "grp int, is_gram boolean, key bigint, n bigint"), "group-counts")
    sent = found.where("NOT is_gram").select("grp", F.col("key").alias("word"), "n")
    grams = found.where("is_gram").select("grp", F.col("key").alias("gram"), "n")
    scores = gram_scores(stored(grams.groupBy("gram").agg(F.sum("n").alias("n")), "grams"))
    same = Window.partitionBy("word")
    counts = stored(sent.select("word", "grp", F.sum("n").over(same).alias("n"),
                                (F.min("grp").over(same) == F.col("grp")).alias("first")), "word-counts")
    n_all, distinct = counts.where("first AND n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        is_gram = pc.is_valid(right.column("score"))
        grams = right.filter(is_gram).combine_chunks()
        codes, gram_logs = grams.column("key").combine_chunks(), grams.column("score").to_numpy()
        right = right.filter(pc.invert(is_gram))
        order = np.argsort(right.column("key").to_numpy())
        words, known = right.column("key").to_numpy()[order], right.column("n").to_numpy()[order]
        memory: dict[bytes, int] = {}
        out = {k: [] for k in ("n_tokens", "n_known", "base_score", "score")}
        logs = np.log10((known + 0.5) / (n_all + 0.5 * (distinct + 1)))
        for part in text_slices(left.to_batches()):
            texts = []
            for text in texts_of(part):
                data, own = normalized(text)
                texts.append(data)
                own.append(END)
                new = list(set(own).difference(memory))
                memory.update(zip(new, np.searchsorted(words, word_hash(new)).tolist()))
                at = np.fromiter(map(memory.__getitem__, own), np.int64, len(own))
                out["n_tokens"].append(len(own))
                out["n_known"].append(int((known[at] > 0).sum()))
                out["base_score"].append(float(logs[at].sum()))
            logs_of = gram_logs[pc.index_in(pa.array(gram_codes(texts)), codes).to_numpy()]
            out["score"].extend(np.add.reduceat(logs_of, np.cumsum([0, *map(len, texts[:-1])])).tolist())
        return pa.table({"id": left.column("id"), "held_out": pc.invert(left.column("trains")), **out})

    kind = docs.schema[id_col].dataType.simpleString()
    known = counts.select("grp", F.col("word").alias("key"), "n", F.lit(None).cast("double").alias("score")).unionAll(
        grams.join(scores, "gram").select("grp", "gram", F.lit(0).cast("long"), "score"))
    scored = grouped.groupBy("grp").cogroup(known.groupBy("grp")).applyInArrow(
        score, f"id {kind}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select(F.col("id").alias(id_col), "held_out", "n_tokens", "n_known",
                         F.lit(n_all).cast("long").alias("train_tokens"), "base_score", "score")
