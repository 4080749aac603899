"""Find documents that contain passages of benchmark items, by winnowing.

The words of a text are hashed in runs of ``GRAM`` words, and of every
``WINDOW`` runs in a row the smallest hash is kept as a fingerprint.  So any
passage of ``SPAN = GRAM + WINDOW - 1`` words leaves the same fingerprint in
every text that has it.  Documents and items with a fingerprint in common are
compared word by word around it, which decides.  All of it is built-in column
functions and joins.

The fingerprints of the benchmark are broadcast, in portions of a fixed size:
a larger benchmark takes more passes over the documents, which themselves are
never shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsreel.llm.corpus import stored
from newsreel.llm.quality import let

GRAM, WINDOW = 5, 6
SPAN = GRAM + WINDOW - 1
#: Benchmark words whose items are broadcast at once, at most 60 MB of hashes.
BROADCAST_WORDS = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_hashes(text: Column) -> Column:
    """Hashes of the words: digits, a to z and all characters beyond ASCII."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    words = F.split(lowered, "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def gram_hashes(words: Column, gram: int) -> Column:
    places = F.when(F.size(words) >= gram, F.sequence(F.lit(0), F.size(words) - gram)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(gram)]))


def winnow(words: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The fingerprints as an array of (at, hash)."""
    def smallest(grams: Column) -> Column:
        starts = F.when(F.size(grams) >= window, F.sequence(F.lit(1), F.size(grams) - window + 1)) \
            .otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.array_min(F.slice(grams, i, window)))

    def kept(grams: Column, lows: Column) -> Column:
        # A run of words is kept if it's the smallest of a window that it lies in.
        found = F.transform(grams, lambda h, i: F.when(
            reduce(lambda a, b: a | b, [F.coalesce(F.get(lows, i - j) == h, F.lit(False)) for j in range(window)]),
            F.struct(i.alias("at"), h.alias("hash"))))
        return F.filter(found, lambda x: x.isNotNull())

    grams = let(words, lambda w: gram_hashes(w, gram))
    if window == 1:
        return F.transform(grams, lambda h, i: F.struct(i.alias("at"), h.alias("hash")))
    return let(grams, lambda g: let(smallest(g), lambda lows: kept(g, lows)))


def same_words(step: int, most: int) -> Column:
    """How many words next to the common run are the same, up to ``most``.

    ``step`` is -1 for the words before it and 1 for those after it.
    """
    out, first = F.when(F.lit(False), 0), (0 if step < 0 else GRAM - 1)
    for n in range(1, most + 1):
        differs = F.get("words", F.col("at") + first + step * n) != F.get("item_words", F.col("item_at") + first + step * n)
        out = out.when(F.coalesce(differs, F.lit(True)), n - 1)
    return out.otherwise(most)


def find_passages(docs: DataFrame, items: DataFrame, id_col: str, text_col: str, item_id: str, item_text: str) -> DataFrame:
    """(id, text_hash, start, stop, item): where words of benchmark windows occur."""
    bench = stored(items.select(F.col(item_id).cast("string").alias("item"), word_hashes(F.col(item_text)).alias("item_words"))
                   .where(F.size("item_words") > 0)
                   .withColumn("size", F.least(F.size("item_words"), F.lit(SPAN))), "benchmark")
    total = bench.agg(F.sum(F.size("item_words"))).first()[0] or 0
    short = sorted(r[0] for r in bench.where(F.col("size") < SPAN).select("size").distinct().collect())  # 9 at most
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                        word_hashes(F.col(text_col)).alias("words"))
    portions = max(1, -(-total // BROADCAST_WORDS))
    hits = []
    for portion in range(portions):
        own = bench.where(F.pmod(F.xxhash64("item_words"), F.lit(portions)) == portion)
        for size in [*short, SPAN]:
            gram, window = (GRAM, WINDOW) if size == SPAN else (size, 1)
            # Each mark brings the words that a window around it can hold, not its whole item.
            around, reach = F.greatest(F.col("item_at") - (SPAN - GRAM), F.lit(0)), 2 * SPAN - GRAM
            marks = own.where(F.col("size") == size).select(
                "item", "item_words", F.inline(winnow(F.col("item_words"), gram, window)).alias("item_at", "hash")) \
                .select("item", "hash", F.slice("item_words", around + 1, reach).alias("item_words"),
                        (F.col("item_at") - around).alias("item_at"))
            found = (texts.select("id", "text_hash", "words", winnow(F.col("words"), gram, window).alias("marks"))
                     # Not explode: Spark would add a filter on the array, and so compute it twice.
                     .select("id", "text_hash", "words", F.explode_outer("marks").alias("mark"))
                     .select("id", "text_hash", "words", F.col("mark.at").alias("at"), F.col("mark.hash").alias("hash"))
                     .join(F.broadcast(marks), "hash"))
            if size == SPAN:
                found = found.select("id", "text_hash", "item", "at", same_words(-1, SPAN - GRAM).alias("left"),
                                     same_words(1, SPAN - GRAM).alias("right")) \
                    .where(F.col("left") + F.col("right") >= SPAN - GRAM)
            else:
                found = found.select("id", "text_hash", "item", "at", F.lit(0).alias("left"), F.lit(size - GRAM).alias("right"))
            hits.append(found.select("id", "text_hash", (F.col("at") - F.col("left")).alias("start"),
                                     (F.col("at") + GRAM + F.col("right")).alias("stop"), "item"))
    return stored(reduce(DataFrame.unionByName, hits).distinct(), "passages")


def covered_words(spans: Column) -> Column:
    """How many words lie in at least one of the (start, stop) spans."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("until"))
    return F.aggregate(F.sort_array(spans), start, lambda seen, x: F.struct(
        (seen["n"] + F.greatest(F.lit(0), x["stop"] - F.greatest(x["start"], seen["until"]))).alias("n"),
        F.greatest(seen["until"], x["stop"]).alias("until")))["n"]


def contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """For every row of ``docs``: id, n_words, n_hit, n_items, items, contaminated.

    A word is hit if it lies in ``SPAN`` words that an item has too, or in a
    whole shorter item.  ``items`` lists the ids of such items, sorted as
    strings; items without an id count their words only.  Null texts have no
    words.  Repeated rows each get their own, equal row.
    """
    hits = find_passages(docs, items, id_col, text_col, item_id, item_text).groupBy("id", "text_hash").agg(
        F.collect_set(F.struct("start", "stop")).alias("spans"), F.sort_array(F.collect_set("item")).alias("items"))
    hits = stored(hits.select(F.col("id").alias("hit_id"), F.col("text_hash").alias("hit_hash"),
                              covered_words(F.col("spans")).cast("long").alias("n_hit"), "items"), "hit-documents")
    counted = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                          F.size(word_hashes(F.col(text_col))).cast("long").alias("n_words"))
    found = counted.join(hits, F.col("id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left")
    return found.select(F.col("id").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
                        F.col("n_hit").isNotNull().alias("contaminated"))


def without_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` that share no passage with an item, unchanged."""
    hits = stored(find_passages(docs, items, id_col, text_col, item_id, item_text)
                  .select("id", "text_hash").distinct(), "hit-documents")
    same = F.col(f"doc.`{id_col}`").eqNullSafe(F.col("hit.id")) & (F.xxhash64(f"doc.`{text_col}`") == F.col("hit.text_hash"))
    return docs.alias("doc").join(hits.alias("hit"), same, "left_anti")
