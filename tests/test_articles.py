"""Article extraction rules on hand-built pages, the repeatable score, the
score store upsert, and near-duplicate detection against brute force."""

from __future__ import annotations

import hashlib
import itertools

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_dir
from newsreel.functions.html import scan_article, scan_links
from newsreel.functions.text import hash_score
from newsreel.plans import articles, page_texts
from newsreel.schemas import SENTIMENT_SCORES

SEARCH_URL = "https://storyhub.example/search?q=x"


def test_storyhub_links_in_order_absolute_and_filtered():
    html = """<nav><a href="/home">Home</a></nav>
      <a href="/stories/a-1" data-sectiontype="default">A</a>
      <a href="/stories/a-1" data-sectiontype="default">A again</a>
      <a data-sectiontype="default">no href</a>
      <a href="https://storyhub.example/stories/b-2?ref=search" data-sectiontype="sponsored">S</a>
      <a href="stories/c&amp;d-3" data-sectiontype="default">C</a>"""
    assert scan_links(html, SEARCH_URL, "storyhub") == [
        "https://storyhub.example/stories/a-1", "https://storyhub.example/stories/a-1",
        "https://storyhub.example/stories/c&d-3"]


def test_briefnotes_class_token_match():
    html = """<a class="c-search-results" href="/p/decoy">x</a>
      <div class="card c-search-result" href="/p/one">1</div>
      <a class="c-search-result big" href="/p/two">2</a>"""
    assert scan_links(html, "https://briefnotes.example/search", "briefnotes") == [
        "https://briefnotes.example/p/one", "https://briefnotes.example/p/two"]


def test_article_title_body_rules():
    # Made-up page: entities, an unclosed <p>, a script holding "</p>", a
    # line break and a second container.
    html = """<html><head><script>var s = "</p>";</script></head><body>
      <h1>  Big &amp; bold\n title </h1><h1>second</h1>
      <div class="quill-content"><p>One &lt;b&gt; two<p>Three<br>four</p>
      <script>ignored()</script></div><p>between</p>
      <div class="x quill-content"><p>Five</p></div></body></html>"""
    title, body, n = scan_article(html, "storyhub")
    assert " ".join(title.split()) == "Big & bold title"
    assert n == 2
    assert " ".join(body.split()) == "One <b> two Three four Five"


def test_article_without_container_or_title_and_cut_off():
    title, body, n = scan_article("<html><body><p>text</p>", "briefnotes")
    assert title is None and body == "" and n == 0
    title, body, n = scan_article('<h2 class="post-full-title">T</h2><div class="post-content">'
                                  "<p>cut off here", "briefnotes")
    assert title == "T" and body == "cut off here" and n == 1


def test_clean_text_after_decoding(spark):
    df = spark.createDataFrame([("a < b > c   d",)], "t string")
    from newsreel.functions.text import clean_text
    assert df.select(clean_text(F.col("t"))).first()[0] == "a c d"


def test_hash_score_matches_md5(spark):
    texts = ["", "hello world", "café €"]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(hash_score(F.col("t"))).collect()]
    want = [int(hashlib.md5(f"42:{t}".encode()).hexdigest()[:8], 16) / 2**32 for t in texts]
    assert got == want


def test_upsert_inserts_updates_keeps(spark):
    store = spark.createDataFrame([("a", 0.1), ("b", 0.2), ("b ", 0.3)], SENTIMENT_SCORES)
    batch = spark.createDataFrame([("b", 0.9), ("c", 0.5)], SENTIMENT_SCORES)
    out = {r.title: r.score for r in articles.upsert(store, batch).collect()}
    assert out == {"a": 0.1, "b": 0.9, "b ": 0.3, "c": 0.5}
    changes = {r.title: r.change for r in articles.upsert_changes(store, batch, articles.upsert(store, batch)).collect()}
    assert changes == {"a": "kept", "b": "updated", "b ": "kept", "c": "inserted"}


def test_score_store_keeps_earlier_runs_until_its_table_is_replaced(spark, scratch):
    put = lambda rows: pq.write_table(pa.table(dict(zip(("title", "score"), map(list, zip(*rows))))), f"{scratch}/sentiment_scores.parquet")
    run = lambda rows: sorted(map(tuple, articles.upsert_scores(spark, scratch, spark.createDataFrame(rows, SENTIMENT_SCORES)).collect()))
    put([("a", 0.1), ("gone", 0.2)])
    assert run([("b", 0.5)]) == run([("b", 0.5)]) == [("a", 0.1), ("b", 0.5), ("gone", 0.2)]
    assert run([("a", 0.7)]) == run([]) == [("a", 0.7), ("b", 0.5), ("gone", 0.2)]
    put([("a", 0.3), ("new", 0.4)])
    assert run([("c", 0.6)]) == run([("c", 0.6)]) == [("a", 0.3), ("c", 0.6), ("new", 0.4)]


def test_article_scores_rerun_gives_same_store(spark):
    tables = data_dir("sf0.001")
    first = sorted(articles.article_scores(spark, tables).collect())
    second = sorted(articles.article_scores(spark, tables).collect())
    assert first == second
    assert len({r.title for r in first}) == len(first)


def test_near_duplicates_against_brute_force(spark):
    tables = data_dir("sf0.01")
    got = {(r.url_a, r.url_b): r.similarity
           for r in articles.near_duplicate_articles(spark, tables).collect()}
    arts = articles.stored_articles(spark.read.parquet(f"{tables}/article_pages.parquet")) \
        .select("url", "content").collect()
    sets = {}
    for r in arts:
        words = r.content.lower().split(" ")
        if len(words) >= 5:
            sets[r.url] = {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.9:
            assert (a, b) in got
        if (a, b) in got:
            assert j >= 0.7 and abs(got[(a, b)] - j) <= 0.1


def test_search_hit_ranks_follow_page_order(spark):
    from pyspark.sql import Window
    tables = data_dir("sf0.01")
    got = articles.search_corpus(spark, tables)
    w = Window.partitionBy("term_pos").orderBy("page_id")
    want = got.withColumn("want", F.row_number().over(w))
    assert want.where(F.col("want") != F.col("hit_rank")).count() == 0
    assert got.select("term_pos", "url").distinct().count() == got.count()


def test_unchanged_pages_are_parsed_once(spark, monkeypatch):
    parsed, parse = [], page_texts.parse
    monkeypatch.setattr(page_texts, "parse", lambda pages: (parsed.extend(r.page for r in pages.collect()), parse(pages))[1])
    page = "<h1>{}</h1><div class='quill-content'><p>Made up for the test.</p></div>"
    table = lambda *titles: spark.createDataFrame([(i, page.format(t), "storyhub") for i, t in enumerate(titles)],
                                                  "page_id bigint, html string, source string")
    run = lambda *titles: [r.title for r in page_texts.with_text(table(*titles)).orderBy("page_id").collect()]
    assert run("one", "two", "one") == ["one", "two", "one"] and len(parsed) == 2
    assert run("one", "two", "one") == ["one", "two", "one"] and len(parsed) == 2
    assert run("two", "three") == ["two", "three"] and len(parsed) == 3
