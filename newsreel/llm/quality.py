"""Quality rules as a short-circuit cascade of column expressions.

A document that one rule rejects needs no other rule.  So each rule is first
timed on a small sample, where its share of rejections is counted too, and the
rules are then evaluated in the order of rejections per second.  The order
changes the work only, never the verdict.  Everything is built-in column
functions; no text leaves the JVM.

Insults differ by language, so to a short English list come the words that are typical
of texts labelled toxic, in whatever language there are labels for.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsreel.llm.corpus import stored

#: About how many rows costs and rejections are estimated on.
SAMPLE_ROWS = 4000
SAMPLE_PARTS = 8
#: About how many labelled texts typical words are learned from: toxic ones, and others.
LABELLED = {1: 2000, 0: 4000}
#: A typical word is in three toxic texts or more, and in so many times the share of them than of others.
TYPICAL = 30
SYMBOLS = "#*$%&|<>"  # as in a character class
ABUSE = ("asshole", "bastard", "bitch", "clown", "cretin", "disgusting", "dumb", "fool", "idiot", "imbecile",
         "jerk", "loser", "moron", "pathetic", "pig", "scum", "shit", "stupid", "trash", "worthless")

Rule = Callable[[Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often it's used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \\x09-\\x0D]+"), "")


def count_of(text: Column, characters: str) -> Column:
    """How many of the characters, given as the inside of a character class."""
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), f"[^{characters}]+", "")).cast("long")


def word_chars(text: Column) -> Column:
    return F.length(F.regexp_replace(F.coalesce(text, F.lit("")), "[ \\x09-\\x0D]+", "")).cast("long")


def lines_of(text: Column) -> Column:
    """The lines with a word."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike("[^ \\x09-\\x0D]"))


def duplicate_lines(text: Column) -> Column:
    """Lines with a word that are equal to an earlier line."""
    return let(lines_of(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def bits_of(hashes: Column, shift: int) -> Column:
    """A mask with the bit of each hash set; ``shift`` picks which six bits of it name the bit."""
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda mask, h: mask.bitwiseOR(
        F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(h, shift).bitwiseAND(F.lit(63)).cast("int"))))


def in_mask(mask: Column, h: Column, shift: int) -> Column:
    return F.getbit(mask, F.shiftright(h, shift).bitwiseAND(F.lit(63)).cast("int")) == 1


def repeated_words(words: Column) -> Column:
    """Words in windows of three words that occur twice or more in the text.

    Sorting the hashes of the windows brings equal ones together.  Texts with none
    are done then; in others two bit masks leave out most windows that occur once,
    and the places of repeated ones tell how many words they cover.
    """
    def covered(hashes: Column, masks: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.when(
            in_mask(masks["low"], h, 0) & in_mask(masks["high"], h, 6), F.struct(h.alias("h"), i.alias("at"))))
        placed = F.sort_array(F.filter(placed, lambda x: x.isNotNull()))
        repeated = let(placed, lambda p: F.filter(p, lambda x, i: F.coalesce(
            (x["h"] == F.get(p, i - 1)["h"]), F.lit(False)) | F.coalesce(x["h"] == F.get(p, i + 1)["h"], F.lit(False))))
        return let(F.sort_array(F.transform(repeated, lambda x: x["at"])), lambda at: F.aggregate(
            F.transform(at, lambda a, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - a, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    def count(w: Column) -> Column:
        hashes = F.slice(F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2))), F.lit(1), F.size(w) - 2)
        return F.when(F.size(w) < 3, 0).otherwise(let(hashes, lambda h: let(
            let(F.sort_array(h), lambda s: F.filter(s, lambda x, i: x == F.get(s, i + 1))),
            lambda twice: F.when(F.size(twice) == 0, 0).otherwise(let(
                F.struct(bits_of(twice, 0).alias("low"), bits_of(twice, 6).alias("high")),
                lambda masks: covered(h, masks))))))

    return let(words, count).cast("long")


def too_short(text: Column) -> Column:
    return F.size(words_of(text)) < 50


def mostly_repeated(text: Column) -> Column:
    return let(words_of(text), lambda w: 100 * repeated_words(w) > 50 * F.size(w))


def many_symbols(text: Column) -> Column:
    """More than one sign of mark-up or currency for ten words' worth of text."""
    return count_of(text, SYMBOLS) * 60 > word_chars(text)


def shouting(text: Column) -> Column:
    """An exclamation or question mark for every 24 characters, or more."""
    return count_of(text, "!?") * 24 > word_chars(text)


def mostly_capitals(text: Column) -> Column:
    return count_of(text, "A-Z") * 2 > word_chars(text)


def repeated_lines(text: Column) -> Column:
    """Over 30 % of the text is in lines that are copies of earlier ones."""
    def length(lines: Column) -> Column:
        return F.length(F.array_join(lines, ""))

    return let(lines_of(text), lambda x: length(F.array_distinct(x)) * 10 < 7 * length(x))


def letter_words(text: Column) -> Column:
    """Lower-case runs of letters, in any script; there may be empty ones at the ends."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), "[^\\p{L}\\p{M}]+")


def toxic_words(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[str]:
    """Words typical of the texts that ``labels`` (id, toxic 0 or 1) calls toxic.

    Learned from a sample of the labelled texts, chosen by a hash of their ids.  A text
    labelled both ways counts as both.
    """
    there = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    drawn = F.lit(False)
    for toxic, most in LABELLED.items():
        share = min(1.0, most / max(1, there.get(toxic, 0)))
        drawn |= (F.col("toxic") == toxic) & (F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < int(share * (1 << 20)))
    found = docs.select(id_col, F.col(text_col).alias("text")).join(F.broadcast(labels.where(drawn).select(id_col, "toxic")), id_col)
    found = stored(found.select("toxic", F.array_distinct(letter_words(F.col("text"))).alias("words")), "labelled-words")
    n_toxic, n_other = found.agg(F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)).first()
    words = found.select("toxic", F.explode("words").alias("word")).where("word != ''").groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("other"))
    typical = (F.col("bad") + 0.5) * (n_other + 1) >= TYPICAL * (F.col("other") + 0.5) * (n_toxic + 1)
    return sorted(r["word"] for r in words.where((F.col("bad") >= 3) & typical).select("word").collect())


def abusive(insults: Collection[str]) -> Rule:
    """Two insults or more, and over one in 200 words."""
    def rule(text: Column) -> Column:
        return let(letter_words(text), lambda w: let(
            F.size(F.filter(w, lambda x: x.isin(*insults))), lambda n: (n >= 2) & (n * 200 > F.size(w))))

    return rule


BASE_RULES: dict[str, Rule] = {"too_short": too_short, "mostly_repeated": mostly_repeated}
CONTENT_RULES: dict[str, Rule] = {
    "many_symbols": many_symbols, "shouting": shouting, "mostly_capitals": mostly_capitals,
    "repeated_lines": repeated_lines, "abusive": abusive(ABUSE)}


def order_rules(docs: DataFrame, rules: Mapping[str, Rule], text_col: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """The rule names, most rejections per second first.

    The sample is drawn from all partitions; only its rows are shuffled.
    """
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = stored(docs.select(F.col(text_col).alias("text")).sample(share, seed=1).repartition(SAMPLE_PARTS), "rule-sample")

    def timed(rejects: Column) -> tuple[float, int]:
        began = time.perf_counter()
        found = sample.agg(F.count_if(rejects)).first()[0]
        return time.perf_counter() - began, found

    timed(F.col("text").isNull())  # start-up
    idle = timed(F.col("text").isNull())[0]
    gain = {}
    for name, rule in rules.items():
        seconds, found = min(timed(rule(F.col("text"))) for _ in range(2))
        gain[name] = (found + 0.5) / max(seconds - idle, 1e-3)
    return sorted(rules, key=lambda name: (-gain[name], name))


def passes(text: Column, rules: Mapping[str, Rule], order: list[str]) -> Column:
    """True where no rule rejects the text; stops at the first that does."""
    verdict = F.when(F.lit(False), F.lit(False))
    for name in order:
        verdict = verdict.when(rules[name](text), F.lit(False))
    return verdict.otherwise(F.lit(True))


def content_rules(docs: DataFrame, labels: DataFrame) -> dict[str, Rule]:
    """The rules on content, with more insults learned from ``labels`` of some of the documents."""
    return CONTENT_RULES | {"abusive": abusive({*ABUSE, *toxic_words(docs, labels)})}


def keep_good(docs: DataFrame, text_col: str = "text", rules: Mapping[str, Rule] | None = None) -> DataFrame:
    """The rows of ``docs`` that all rules let pass, with all their columns.

    A null text has no words, so it's too short.  Repeated rows are judged alike.
    """
    rules = rules or BASE_RULES | CONTENT_RULES
    return docs.where(passes(F.col(text_col), rules, order_rules(docs, rules, text_col)))


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   rules: Mapping[str, Rule] = CONTENT_RULES) -> DataFrame:
    """Counts and verdict for every row: id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed and kept (by the base rules and ``rules``)."""
    text = F.col("text")
    counted = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), words_of(F.col(text_col)).alias("words"))
    counted = counted.select(
        "id", "text", F.size("words").cast("long").alias("n_words"), word_chars(text).alias("word_chars"),
        count_of(text, SYMBOLS).alias("n_symbols"), duplicate_lines(text).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    order = order_rules(docs, rules, text_col)
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(passes(text, rules, order)))
            .drop("text").withColumnRenamed("id", id_col))
