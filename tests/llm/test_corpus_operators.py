"""Corpus operators against brute force, on small tables made up here.

The rows hold nulls, empty and very long texts, ties, repeated rows and
columns whose names clash with those that the operators add.
"""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsreel.llm import (bpe, context_weighting, decontamination, prefix_counts, pretokens, quality, sharding, simhash,
                          substrings, token_store)
from newsreel.llm.key_index import KeyIndex
from newsreel.session import job_path, run_tag, ship_package

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id bigint, text string, n_words string, shard int, fp string, id string, grp string"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Invented prose: copies, near copies, shared passages and odd texts."""
    draw = random.Random(7)
    words = ["".join(draw.choice("abcdeéñ中XY'1") for _ in range(draw.randint(1, 6))) for _ in range(400)]
    prose = lambda n: "".join(draw.choice(words) + draw.choice((" ", " ", "  ", "\n", "\t")) for _ in range(n))  # invented
    passage = prose(60)
    texts = [prose(draw.randint(0, 150)) for _ in range(60)]
    texts += [texts[3], texts[3], texts[4] + "x", prose(40) + passage + prose(5), passage, prose(9) + passage.replace("\n", " ")]
    texts += ["", None, None, " \n\t ", "a", "don't we'll 'tis  !", "z" * 3000, "la " * 900, prose(4000)]
    rows = list(enumerate(texts))
    return rows + [rows[5], rows[5], (None, texts[6]), (None, None)]


ROWS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    ship_package(spark)
    return spark.createDataFrame([(i, t, "own", 1, "own", "own", "own") for i, t in ROWS], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def rows_of(df, *columns) -> Counter:
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_shards_are_even_stable_and_complete(docs, no_docs):
    names = [f"s{i}" for i in range(7)]
    table = sharding.fill_table(names, 1009)
    counts = Counter(table)
    assert max(counts.values()) - min(counts.values()) <= 1
    fewer = sharding.fill_table(names[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer) if a != "s6")
    assert moved < 1009 * 0.25
    with pytest.raises(ValueError):
        sharding.fill_table(names, 1000)
    placed = sharding.assign_shards(docs, names, slots=1009)
    assert placed.columns == [*(c for c in docs.columns if c != "shard"), "shard"]
    assert rows_of(placed, "doc_id", "text") == Counter(ROWS)
    assert placed.where("doc_id is not null").groupBy("doc_id").agg(F.countDistinct("shard").alias("n")).where("n > 1").count() == 0
    assert sharding.assign_shards(no_docs, names, slots=1009).count() == 0


@pytest.mark.parametrize("flags", ["normal", "tiny groups"])
def test_repeated_passages(docs, no_docs, flags, monkeypatch):
    if flags == "tiny groups":  # so that repeats are found between groups, not within one
        monkeypatch.setattr(substrings, "GROUP_BYTES", 2000)
    split = [(i, (t or "").encode().split()) for i, t in ROWS]
    seen = Counter(tuple(w[j:j + 35]) for _, w in split for j in range(len(w) - 34))
    want = Counter()
    for i, words in split:
        gone = {k for j in range(len(words) - 34) if seen[tuple(words[j:j + 35])] > 1 for k in range(j, j + 35)}
        want[i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    out = substrings.remove_repeats(docs)
    assert out.columns == [*(c for c in docs.columns if c != "n_words"), "n_words", "n_removed"]
    got = Counter((r.doc_id, r.n_words, r.n_removed, b" ".join((r.text or "").encode().split())) for r in out.collect())
    assert got == want
    assert sum(n[2] for n in want) > 100
    assert substrings.remove_repeats(no_docs).count() == 0


def test_bpe_worker_takes_little_memory():
    """Workers keep what they once took, so tables and merges are worked out in parts."""
    words = bpe.Vocabulary(bpe.read_file(os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")))
    words.joins
    pieces = ["x" * (bpe.LONG_PIECE - 1), *(f"word{i}" for i in range(8000))]
    tracemalloc.start()
    try:
        pretokens.char_classes.__wrapped__()
        assert tracemalloc.get_traced_memory()[1] < 8 << 20
        tracemalloc.reset_peak()
        words.learn(pieces)
        assert tracemalloc.get_traced_memory()[1] < 16 << 20
    finally:
        tracemalloc.stop()
    assert set(words.pieces) == set(pieces)


def test_bpe_equals_the_library_and_round_trips(docs, no_docs):
    path = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("x", pat_str=PATTERN, mergeable_ranks=bpe.vocabulary(bpe.read_file(path)).ranks, special_tokens={})
    encoded = bpe.encode_documents(docs, path)
    got = Counter((r.doc_id, tuple(r.token_ids)) for r in encoded.collect())
    assert got == Counter((i, tuple(library.encode_ordinary(t or ""))) for i, t in ROWS)
    decoded = Counter((r.doc_id, bytes(r.decoded)) for r in bpe.decode_documents(encoded, path).collect())
    assert decoded == Counter((i, (t or "").encode()) for i, t in ROWS)
    assert bpe.decode_documents(bpe.encode_documents(no_docs, path), path).count() == 0


def test_prefix_counts_equal_encoding_each_prefix(spark, docs, no_docs):
    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    size = lambda t: len(library.encode(t, add_special_tokens=False).ids)  # invented texts below
    assert rows_of(prefix_counts.token_totals(docs, path), "doc_id", "n_tokens") == Counter((i, size(t or "")) for i, t in ROWS)
    texts = ["we'll  see\n\n you're", "a<|endoftext|> b<|endof", "", None, "   ", "naïve 中文 -- ok"]
    some = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    counts = prefix_counts.prefix_token_counts(some, path).withColumn("fits", prefix_counts.longest_within("token_counts", 3))
    for r in counts.collect():
        text = texts[r.doc_id] or ""
        want = [size(text[:k + 1]) for k in range(len(text))]
        assert r.token_counts == want
        assert r.fits == max([k + 1 for k, n in enumerate(want) if n <= 3], default=0)
    assert prefix_counts.token_totals(no_docs, path).count() == 0


def test_quality_counts_and_verdicts(docs, no_docs):
    want = Counter()
    for i, t in ROWS:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        triples = Counter(tuple(words[j:j + 3]) for j in range(len(words) - 2))
        again = {k for j in range(len(words) - 2) if triples[tuple(words[j:j + 3])] > 1 for k in range(j, j + 3)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want[i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)),
             len(again), len(words) < 50 or 100 * len(again) > 50 * len(words)] += 1
    report = quality.quality_report(docs)
    assert rows_of(report, *report.columns[:-1]) == want
    kept = rows_of(report.where("kept"), "doc_id")
    assert kept and rows_of(quality.keep_good(docs), "doc_id") == kept
    assert report.where("kept and base_failed").count() == 0
    assert quality.quality_report(no_docs).count() == 0


def test_quality_rules_reject_junk_in_any_order(spark):
    clean = " ".join(f"word{i} of" for i in range(60))
    # Made-up junk and abuse, one kind a row.
    junk = [clean.replace(" ", " | "), clean.replace(" ", "!! "), clean.upper(), "one line\n" * 50, clean + " you moron, you idiot", None]
    table = spark.createDataFrame(list(enumerate([clean, *junk])), "doc_id int, text string")
    rules = quality.BASE_RULES | quality.CONTENT_RULES
    for order in (list(rules), list(rules)[::-1]):
        assert [r.doc_id for r in table.where(quality.passes(F.col("text"), rules, order)).collect()] == [0]


def test_a_short_repeated_line_rejects_no_text(spark):
    body = [" ".join(f"{k}word{i} of" for i in range(60)) for k in "ab"]
    texts = ["\n".join(["A short line.", body[0], "A short line."]), "\n".join([body[0], body[1], body[0]]), "\n \n \n" + body[0]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [r[0] for r in table.select(quality.repeated_lines(F.col("text"))).collect()] == [False, True, False]


def test_words_of_labelled_texts_reject_toxic_ones_in_any_language(spark):
    draw = random.Random(3)
    # Made-up words for the test: each language has its own, and its own insults.
    common = {k: [k + "".join(draw.choices("aeioußñ", k=4)) for _ in range(200)] for k in ("gr", "fl", "ч")}
    insults = {k: [f"{k}ux{c}" for c in "abcd"] for k in common}
    rows = []
    for i in range(600):
        k, toxic = ("gr", "fl", "ч")[i % 3], int(i % 5 == 0)
        words = draw.choices(common[k], k=80) + toxic * draw.choices(insults[k], k=4)
        draw.shuffle(words)
        rows.append((i, " ".join(words).capitalize() + ".", toxic))
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    rules = quality.content_rules(table, table.where("doc_id < 300").select("doc_id", "toxic"))
    held_out = table.where("doc_id >= 300")
    kept = {r.doc_id for r in quality.keep_good(held_out, rules=quality.BASE_RULES | rules).collect()}
    assert kept == {i for i, _, toxic in rows if i >= 300 and not toxic}
    assert quality.toxic_words(table, table.where("false").select("doc_id", "toxic")) == []


def test_contamination(spark, docs, no_docs, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_WORDS", 60)  # several portions
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    split = {i: word.findall(lower(t)) for i, t in ROWS[:60]}
    items = [(n, " - ".join(split[i][5:5 + size]).upper().replace("É", "é").replace("Ñ", "ñ"))
             for n, (i, size) in enumerate([(0, 30), (1, 10), (2, 4), (7, 11), (9, 1), (8, 12)])]
    items += [(0, items[0][1]), (90, None), (None, items[3][1]), (91, ""), (92, "nowhere to be found in any of these texts at all")]
    windows, sizes = {}, set()
    for i, t in items:
        words = word.findall(lower(t))
        size = min(10, len(words))
        sizes |= {size} - {0}
        for j in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[j:j + size]), set()).add(i)
    want = Counter()
    for i, t in ROWS:
        words, hit, found = word.findall(lower(t)), set(), set()
        for size in sizes:
            for j in range(len(words) - size + 1):
                if own := windows.get(tuple(words[j:j + size])):
                    hit |= set(range(j, j + size))
                    found |= own - {None}
        want[i, len(words), len(hit), ",".join(sorted(map(str, found)))] += 1
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    out = decontamination.contamination(docs, bench)
    assert Counter((r.doc_id, r.n_words, r.n_hit, ",".join(r["items"])) for r in out.collect()) == want
    clean = Counter((i, t) for i, t in ROWS if not any(k[0] == i and k[2] for k in want) or False)
    kept = rows_of(decontamination.without_contaminated(docs.where("doc_id is not null"), bench), "doc_id", "text")
    assert kept == Counter({k: n for k, n in clean.items() if k[0] is not None})
    assert decontamination.contamination(no_docs, bench).count() == 0
    assert decontamination.contamination(docs, bench.limit(0)).where("contaminated").count() == 0


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("pairwise", [64, 0])  # 0: all groups go through flipped bits
def test_near_duplicates(docs, no_docs, pairwise, monkeypatch):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)
    prints = [fingerprint(t) for _, t in ROWS]
    group = list(range(len(ROWS)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 2:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = {g: min((i for (i, _), own in zip(ROWS, group) if own == g and i is not None), default=None) for g in group}
    want = Counter((i, f"{p:016x}", low[g]) for (i, _), p, g in zip(ROWS, prints, group))
    found = simhash.near_duplicates(docs)
    assert rows_of(found, "doc_id", "fingerprint", "component_id") == want
    assert rows_of(simhash.keep_one(docs), "doc_id") == Counter((i,) for i in set(low.values()))
    assert simhash.near_duplicates(no_docs).count() == 0


def test_links_of_crowded_fingerprints(spark):
    draw = random.Random(3)
    values = sorted({draw.getrandbits(6) << 20 | draw.choice((0, 1 << 63)) for _ in range(60)})
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.flip_links(spark.createDataFrame([(v,) for v in signed], "fp bigint")).collect()
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 2 for a, b in links)
    group = {v: v for v in signed}
    for a, b in links:
        group = {v: group[a] if g == group[b] else g for v, g in group.items()}
    assert all(group[a] == group[b] for a in signed for b in signed if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)


def test_token_files(spark, docs, no_docs):
    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    folder = job_path(spark, f"tokens-{run_tag()}")
    token_store.write_tokens(docs, folder, path, end_id=2)
    got = sorted(token_store.read_tokens(spark, folder, 49_408).collect(), key=lambda r: (r.start))
    ids = lambda t: [*library.encode(t or "", add_special_tokens=False).ids, 2]
    want = Counter((i, len(x := ids(t)), zlib.crc32(np.array(x, "<u4").tobytes())) for i, t in ROWS)
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == want
    assert [r.start for r in got] == [sum(r.n_tokens for r in got[:k]) for k in range(len(got))]
    order = [r.doc_id for r in got if r.doc_id is not None]
    assert order == sorted(order)
    folder = job_path(spark, f"tokens-{run_tag()}")
    token_store.write_tokens(no_docs, folder, path, end_id=2)
    assert token_store.read_tokens(spark, folder, 49_408).count() == 0


def test_key_index_is_minimal_and_knows_strangers():
    keys = np.random.default_rng(1).integers(-2**62, 2**62, 5000)
    keys[10] = keys[20]
    prints = np.arange(5000)
    index = KeyIndex.from_bytes(KeyIndex.build(keys, prints).to_bytes())
    assert set(index.slots(keys)) == set(range(4999))
    assert (index.find(keys, prints, np.zeros(5000, int)) == np.arange(5000)).all()
    assert (index.find(keys + 1, prints + 5000, np.zeros(5000, int)) == -1).all()


def test_language_model(spark, docs, no_docs):
    trains = F.col("doc_id") % 2 == 0
    found = context_weighting.score_documents(docs, trains).collect()
    words = lambda t: [*re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode().split(), None]
    seen = Counter(w for i, t in ROWS if i is not None and i % 2 == 0 for w in words(t))
    total, distinct = sum(seen.values()), len(seen)
    base = lambda t: sum(np.log10((seen[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words(t))
    want = Counter((i, i is None or i % 2 == 1, len(words(t)), sum(seen[w] > 0 for w in words(t)), total, round(base(t), 4)) for i, t in ROWS)
    assert Counter((r.doc_id, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == want
    assert all(r.score < 0 for r in found)
    assert context_weighting.score_documents(no_docs, trains).count() == 0


def test_a_word_of_a_control_character_is_no_end_of_text(spark):
    rows = [(0, "a b"), (1, "\0 \0 a"), (2, "\0")]
    found = context_weighting.score_documents(spark.createDataFrame(rows, "doc_id int, text string"), F.col("doc_id") == 0)
    log = lambda count: np.log10((count + 0.5) / (3 + 0.5 * 4))  # a, b and one end were seen, once each
    want = {0: (3, 3, 3 * log(1)), 1: (4, 2, 2 * log(0) + 2 * log(1)), 2: (2, 1, log(0) + log(1))}
    assert {r.doc_id: (r.n_tokens, r.n_known, round(r.base_score, 9)) for r in found.collect()} == {
        i: (*counts, round(score, 9)) for i, (*counts, score) in want.items()}


def byte_logs(spark, texts: list[str], asked: np.ndarray) -> dict[int, float]:
    """log10 probability of the grams asked for, learned from the texts."""
    seen = Counter(context_weighting.gram_codes([context_weighting.normalized(t.encode())[0] for t in texts]).tolist())
    grams = spark.createDataFrame([(g, seen[g]) for g in {*seen, *asked.tolist()}], "gram bigint, n bigint")
    return {r.gram: r.score for r in context_weighting.gram_scores(grams).collect()}


def test_language_model_is_a_distribution_and_predicts_held_out_text(spark):
    draw = random.Random(5)
    syllables = ["ban", "tor", "mi", "sel", "ku"]
    text = lambda: " ".join("".join(draw.choices(syllables, k=2)) for _ in range(80))  # invented
    some = spark.createDataFrame([(i, text()) for i in range(40)], "doc_id int, text string")
    new = text()
    asked = context_weighting.gram_codes([context_weighting.normalized(new.encode())[0], b"never seen"])
    logs = byte_logs(spark, [r.text for r in some.collect()], (asked[:, None] >> 8 << 8 | np.arange(256)).ravel())
    mass = (10.0 ** np.array([logs[g] for g in (asked[:, None] >> 8 << 8 | np.arange(256)).ravel().tolist()])).reshape(-1, 256).sum(axis=1)
    assert np.allclose(mass, 1, atol=1e-3)
    bits = -sum(logs[g] for g in asked[:len(new) + 1].tolist()) / np.log10(2) / len(new)
    assert bits < 1.1  # two draws of 2.3 bits for about six bytes, and what is left to learn


def test_language_model_uses_the_longest_context_it_knows(spark):
    # Invented text: 4,096 characters of three bytes that start alike, so over 4,200 pairs of bytes occur.
    letters = [chr(0x4000 + i) for i in range(4096)] * 2
    random.Random(2).shuffle(letters)
    text = "".join(letters)
    asked = context_weighting.gram_codes([text.encode()])[3::3]
    logs = byte_logs(spark, [text], asked)
    assert min(logs[g] for g in asked.tolist()) > -0.2  # the same byte follows every character but the last


def test_language_model_keeps_every_context(spark, monkeypatch):
    # Invented text: 120,000 contexts of four bytes, each followed by a byte that only all four tell.
    monkeypatch.setattr(context_weighting, "PART_GRAMS", 20_000)
    draw = np.random.default_rng(4)
    contexts = np.unique(draw.integers(1 << 24, 1 << 32, 120_000))
    grams = contexts << 8 | draw.integers(97, 123, len(contexts))
    table = spark.createDataFrame([(g, 50) for g in grams.tolist()], "gram bigint, n bigint")
    scores = [r.score for r in context_weighting.gram_scores(table).collect()]
    assert len(scores) == len(grams) and min(scores) > -0.2
