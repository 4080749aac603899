"""The jobs over stored tables: digests against the tokenizer libraries and brute
force, and the pipeline stage by stage.

All documents are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from tiktoken.load import load_tiktoken_bpe
from tokenizers import Tokenizer

import corpus_pipeline
from newsreel.llm import queries

TOKENIZERS = os.environ["TOKENIZER_DIR"]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SHARED, BENCHMARK, CLEAN, COPIES, WITH_SHARED, LEAKED = 60, 25, range(0, 40), range(40, 45), range(45, 50), range(50, 53)


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def made_up_tables() -> dict[str, pa.Table]:
    """Invented prose with copies, a shared passage and passages of a benchmark."""
    draw = random.Random(21)
    vocabulary = ["".join(draw.choices("abcdefghinorstué", k=draw.randint(2, 8))) for _ in range(3000)]
    words = lambda n: " ".join(draw.choices(vocabulary, k=n))
    prose = lambda n: "\n".join(words(12).capitalize() + "." for _ in range(n // 12))  # invented sentences
    shared, item = words(SHARED), words(BENCHMARK)
    texts = [prose(480) for _ in CLEAN] + [prose(240)] * len(COPIES)
    texts += [f"{prose(120)}\n{shared}\n{prose(120)}" for _ in WITH_SHARED]
    texts += [f"{prose(120)}\n{item}\n{prose(120)}" for _ in LEAKED]
    texts += ["too short", None, "", "<|endoftext|> it's 12 o'clock  \t中文\n"]
    n = len(texts)
    return {
        "documents": pa.table({"doc_id": range(n), "text": texts, "lang": ["en"] * n, "source": ["made-up"] * n,
                               "n_chars": [len(t or "") for t in texts]}),
        "labels": pa.table({"doc_id": pa.array([0, 1]), "quality": pa.array([1, 1]), "toxic": pa.array([0, 0])}),
        "benchmark": pa.table({"item_id": ["b"], "text": [item]}),
    }


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    made = made_up_tables()
    for name, table in made.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder), made["documents"].to_pylist()


def test_pipeline_stage_by_stage(spark, tables):
    folder, _ = tables
    docs, left = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, folder)
        if name != "token ids":
            assert found.columns == docs.columns
        docs = found.cache()
        left.append({r.doc_id: r for r in docs.collect()})
    good, single, cut, clean, ids = left
    assert good.keys() == {*CLEAN, *COPIES, *WITH_SHARED, *LEAKED}
    assert single.keys() == good.keys() - set(COPIES[1:])
    assert cut.keys() == single.keys()
    for doc_id, row in cut.items():
        lost = len(single[doc_id].text.split()) - len(row.text.split())
        assert lost == (SHARED if doc_id in WITH_SHARED else 0) and row.n_chars == len(row.text) and row.source == "made-up"
    assert clean.keys() == cut.keys() - set(LEAKED)
    assert {k: r.text for k, r in ids.items()} == {k: r.text for k, r in clean.items()}


def test_stages_keep_columns_with_odd_names(spark, tables):
    folder, _ = tables
    odd = ["source-url", "hit_id", "n_words", "n_removed", "row", "a.b"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 53")
    docs = docs.selectExpr("*", *[f"concat('{c}', doc_id) AS `{c}`" for c in odd])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, folder)
        assert found.columns == docs.columns
        rows = found.collect()
        assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in odd)


def test_whole_pipeline(spark, tables):
    assert corpus_pipeline.run(spark, tables[0]).count() == len(CLEAN) + 1 + len(WITH_SHARED)


def test_digests_of_byte_level_bpe(spark, tables):
    folder, docs = tables
    ranks = load_tiktoken_bpe(f"{TOKENIZERS}/byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = {d["doc_id"]: (library.encode_ordinary(d["text"] or ""), sha(d["text"] or "")) for d in docs}
    found = {r.doc_id: tuple(r)[1:] for r in queries.encode_and_decode(spark, folder).collect()}
    assert found == {k: (len(ids), sha(",".join(map(str, ids))), text) for k, (ids, text) in want.items()}


def test_token_counts_and_limit(spark, tables):
    folder, docs = tables
    library = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    counts = {d["doc_id"]: len(library.encode(d["text"] or "", add_special_tokens=False).ids) for d in docs}
    found = {r.doc_id: tuple(r)[1:] for r in queries.count_tokens(spark, folder).collect()}
    assert found == {d["doc_id"]: (len((d["text"] or "").encode()), n, n > 1024) for d in docs for n in [counts[d["doc_id"]]]}
    assert {limit for *_, limit in found.values()} == {True, False}


def test_stored_tokens(spark, tables):
    folder, docs = tables
    library, start, want = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json"), 0, []
    for d in docs:
        ids = library.encode(d["text"] or "", add_special_tokens=False).ids + [2]
        want.append((d["doc_id"], start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    assert sorted(map(tuple, queries.store_tokens(spark, folder).collect())) == want


def test_digests_without_repeated_passages(spark, tables):
    folder, docs = tables
    words = {d["doc_id"]: WORD.findall(d["text"] or "") for d in docs}
    seen = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    want = {}
    for doc_id, own in words.items():
        gone = {j for i in range(len(own) - 34) if seen[tuple(own[i:i + 35])] > 1 for j in range(i, i + 35)}
        want[doc_id] = len(own), len(gone), sha(" ".join(w for j, w in enumerate(own) if j not in gone))
    assert {r.doc_id: tuple(r)[1:] for r in queries.repeated_passages(spark, folder).collect()} == want


def test_base_scores_and_folds(spark, tables):
    folder, docs = tables
    held = {d["doc_id"]: zlib.crc32(str(d["doc_id"]).encode()) % 5 == 1 for d in docs}
    tokens = {d["doc_id"]: [*WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), d["text"] or "")), None] for d in docs}
    counts = Counter(t for doc_id, own in tokens.items() if not held[doc_id] for t in own)
    total = sum(counts.values())
    found = queries.score_texts(spark, folder).collect()
    assert len(found) == len(docs)
    for r in found:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(own), sum(t in counts for t in own), total)
        assert r.base_score == pytest.approx(base, rel=1e-9) and r.score < 0
