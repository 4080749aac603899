"""Clean a table of documents for language-model training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns what the next one works
on; in between, the documents are written to the shared work folder, so a lost
executor never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsreel.llm import bpe, decontamination, quality, simhash, substrings
from newsreel.llm.corpus import prepare, read_corpus, stored
from newsreel.llm.queries import tokenizer_file


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that no quality rule rejects; those without text are rejected."""
    rules = quality.content_rules(docs, read_corpus(spark, tables_dir, "labels"))
    return quality.keep_good(docs, rules=quality.BASE_RULES | rules)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, repeated rows included."""
    prepare(spark)
    return simhash.keep_one(docs, words=3, distance=2)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that they share.

    A document that consists of such passages stays, with an empty text, and a null
    text stays null.  Columns other than ``text`` and ``n_chars`` are kept as they are.
    """
    prepare(spark)
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    cut = substrings.remove_repeats(docs.select("doc_id", "text", others))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[(new[c] if c in new else F.col("row")[c]).alias(c) for c in docs.columns])


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that share no passage with a benchmark item; null texts share none."""
    return decontamination.without_contaminated(docs, read_corpus(spark, tables_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, token_ids, text): BPE ids of each document, and the text they decode to.

    A null text becomes an empty one, without ids.
    """
    prepare(spark)
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    found = bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks)
    return found.select("doc_id", "token_ids", F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmarks),
    ("token ids", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, from the ``documents`` table on."""
    docs = read_corpus(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"stage-{name.replace(' ', '-')}")
    return docs
