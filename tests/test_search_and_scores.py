"""Search, monthly sentiment and the score backfill against plain Python over
the collected articles."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from newsreel.functions.text import hash_score
from newsreel.plans import articles
from newsreel.sources.sinks import read_latest
from newsreel.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_finds_every_contained_term(spark, scratch, folder):
    t = Tables(spark, data_dir(folder))
    texts = articles.article_texts(t.article_pages, scratch)
    terms = articles.clean_terms(t.search_terms).select("term_pos", F.lower("term")).collect()
    hays = texts.select("url", "page_id", F.lower("content"), F.to_date("fetched_at")).collect()
    want = {(pos, page) for pos, term in terms for _, page, hay, _ in hays if term in hay}
    assert want
    found = articles.search_corpus(spark, data_dir(folder)).collect()
    assert sorted((r.term_pos, r.page_id) for r in found) == sorted(want)
    ranks = defaultdict(list)
    for r in sorted(found, key=lambda r: r.page_id):
        ranks[r.term_pos].append(r.hit_rank)
    assert all(own == list(range(1, len(own) + 1)) for own in ranks.values())

    days = defaultdict(int)
    day_of = {page: day for _, page, _, day in hays}
    for pos, page in want:
        days[pos, day_of[page]] += 1
    daily = articles.daily_ticker_mentions(spark, data_dir(folder)).collect()
    assert {(r.term_pos, r.day): r.n_articles for r in daily} == days


def test_terms_overlap_nest_and_take_several_passes(spark, monkeypatch):
    terms = spark.createDataFrame([(1, "Ann"), (2, "annex"), (3, " ann "), (4, ""), (5, None), (6, "nex"), (7, "É")],
                                  "term_pos int, ticker string")
    texts = spark.createDataFrame([("a", 1, "The ANNEX"), ("b", 2, "é anna"), ("c", 3, ""), ("d", 4, None)],
                                  "url string, page_id long, content string") \
        .withColumn("fetched_at", F.to_timestamp(F.lit("2024-01-01")))
    want = [(1, 1), (1, 2), (2, 1), (3, 1), (3, 2), (6, 1), (7, 2)]
    for size in (1, 50_000):
        monkeypatch.setattr(articles, "TERMS_PER_PASS", size)
        found = articles.search_matches(terms, texts)
        assert sorted((r.term_pos, r.page_id) for r in found.collect()) == want
    assert articles.search_matches(terms.where("term_pos = 4"), texts).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_equals_one_run_a_day(spark, folder):
    t = Tables(spark, data_dir(folder))
    rows = (articles.collect(t.search_pages, t.article_pages).where("title IS NOT NULL")
            .select("*", hash_score(F.col("content")).alias("score")).collect())
    store, want = {}, {}
    rows.sort(key=lambda r: (r.search_fetched_at, r.page_id, r.link_rank))
    for day in sorted({r.search_fetched_at.date() for r in rows}):
        run = {r.title: r.score for r in rows if r.search_fetched_at.date() == day}
        want |= {(day, title): (score, "updated" if title in store else "inserted") for title, score in run.items()}
        store |= run
    for _ in range(2):  # a repeat writes the same
        found = articles.backfill_article_scores(spark, data_dir(folder)).collect()
        assert {(r.run_date, r.title): (r.score, r.change) for r in found} == want and len(found) == len(want)
        root = articles.job_path(spark, "stores", articles.input_tag(data_dir(folder)), "backfilled_scores")
        kept = read_latest(spark, root, articles.SENTIMENT_SCORES).collect()
        assert {r.title: r.score for r in kept} == store and len(kept) == len(store)
    assert store == {r.title: r.score for r in articles.score_batch(
        articles.collect(t.search_pages, t.article_pages)).collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_company_sentiment_counts_articles_once(spark, folder):
    t = Tables(spark, data_dir(folder))
    score = {r.title: r.score for r in t.sentiment_scores.collect()}
    latest = {}
    for r in t.article_pages.select("url", "fetched_at", "page_id").collect():
        latest[r.url] = max(latest.get(r.url, (r.fetched_at, r.page_id)), (r.fetched_at, r.page_id))
    groups = defaultdict(dict)
    for r in articles.collect(t.search_pages, t.article_pages).where("title IS NOT NULL").collect():
        month = latest[r.article_url][0].date().replace(day=1)
        groups[r.ticker.strip().lower(), month][r.source, r.article_url] = score.get(r.title)
    found = articles.company_sentiment(spark, data_dir(folder)).collect()
    assert {(r.company, r.month) for r in found} == set(groups) and len(found) == len(groups)
    for r in found:
        own = groups[r.company, r.month]
        known = [x for x in own.values() if x is not None]
        assert (r.n_articles, r.n_scored) == (len(own), len(known))
        assert r.mean_score == (pytest.approx(sum(known) / len(known)) if known else None)
