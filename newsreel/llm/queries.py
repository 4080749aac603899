"""The operators applied to the stored tables, with production settings.

Each function takes (spark, tables_dir) and reads whole tables.  Tokenizer
files come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsreel.llm import bpe, context_weighting, decontamination, prefix_counts, quality, sharding, simhash, substrings, token_store, url_filter
from newsreel.llm.corpus import read_corpus, run_folder

SHARDS = tuple(f"shard-{i:03d}" for i in range(256))
CONTEXT_TOKENS = 1024
END_ID = 2
URL_RULES = (url_filter.Rule("net", "/", "block"), url_filter.Rule("example.net", "/en/", "allow"),
             url_filter.Rule("example.com", "/de/", "block"), url_filter.Rule("org", "/fr/", "allow"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard that each document goes to."""
    docs = read_corpus(spark, tables_dir)
    return sharding.assign_shards(docs, SHARDS).select("doc_id", "shard")


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's BPE ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode_documents(read_corpus(spark, tables_dir), ranks)
    return bpe.decode_documents(encoded, ranks).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, and whether it exceeds the context length."""
    docs = read_corpus(spark, tables_dir).select(
        F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")).alias("doc"), "text")
    counts = prefix_counts.token_totals(docs, tokenizer_file("byte_bpe_50k.json"), "doc")
    return counts.select("doc.doc_id", "doc.n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))


def store_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files, and check what is read back."""
    folder = run_folder(spark, "token-files")
    definition = tokenizer_file("word_bpe_49k.json")
    token_store.write_tokens(read_corpus(spark, tables_dir), folder, definition, END_ID)
    size = token_store.word_encoder(bpe.read_file(definition)).tokenizer.get_vocab_size()
    return token_store.read_tokens(spark, folder, size)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of each document, and the near duplicates it belongs to."""
    return simhash.near_duplicates(read_corpus(spark, tables_dir), words=3, distance=2)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts of each document and whether the rules keep it."""
    docs = read_corpus(spark, tables_dir)
    return quality.quality_report(docs, rules=quality.content_rules(docs, read_corpus(spark, tables_dir, "labels")))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in passages of benchmark items."""
    found = decontamination.contamination(read_corpus(spark, tables_dir), read_corpus(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere."""
    docs = read_corpus(spark, tables_dir).select("doc_id", "text")
    kept = F.array_join(quality.words_of(F.col("text")), " ")
    return substrings.remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256"))


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under a model of the training folds.

    Every fifth document, by a checksum of its id, is held out from training.
    """
    docs = read_corpus(spark, tables_dir)
    trains = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 1, F.lit(True))
    return context_weighting.score_documents(docs, trains)


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which stored pages to keep, by their URLs alone.

    The pages have no labels, so the trees learn from hosts with unwanted words.
    """
    pages = read_corpus(spark, tables_dir, "pages").select("page_id", "url")
    model = url_filter.fit_urls(url_filter.labelled_by_words(pages))
    return url_filter.judge_urls(pages, URL_RULES, model).select("page_id", "host", "path", "rule", "verdict")
