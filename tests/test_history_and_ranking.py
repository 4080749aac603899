"""Catalogue versions, training features, held-out recommendations and ranked search,
each against a plain-Python reading of the same tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime

import pytest
import regex
from pyspark.sql import functions as F

from conftest import data_dir
from newsreel.operators import relational
from newsreel.plans import articles, catalogue, training
from newsreel.schemas import GENRE_COLUMNS, MOVIE_COLUMNS
from newsreel.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalogue_versions(spark, folder):
    t = Tables(spark, data_dir(folder))
    states = defaultdict(list)
    for r in t.movies.collect():
        states[r.item_id].append((None, None, tuple(r[c] for c in MOVIE_COLUMNS[1:])))
    for r in sorted(catalogue.load_catalogue_feed(spark, data_dir(folder)).collect(), key=lambda r: (r.file_name, r.line_no)):
        states[r.item_id].append((r.file_name, r.line_no, tuple(r[c] for c in MOVIE_COLUMNS[1:])))
    want = {}
    for item, own in states.items():
        kept = [own[0], *[b for a, b in zip(own, own[1:]) if a[2] != b[2]]]
        for i, (name, line, row) in enumerate(kept):
            changed = [c for c, x, y in zip(MOVIE_COLUMNS[1:], kept[i - 1][2], row) if x != y] if i else []
            want[item, i + 1] = (name, line, changed, i == len(kept) - 1, *row)
    found = catalogue.catalogue_history(spark, data_dir(folder)).collect()
    assert {(r.item_id, r.version): tuple(r)[2:] for r in found} == want and len(found) == len(want)


@pytest.mark.parametrize("at_once", [2, 100])
def test_totals_of_earlier_rows_with_and_without_busy_keys(spark, monkeypatch, at_once):
    monkeypatch.setattr(relational, "ROWS_AT_ONCE", at_once)
    rows = [(k, 40_000 * i // (k + 1), i % 5 + 1) for k, n in ((1, 12), (2, 2), (3, 5)) for i in range(n)] + [(1, 0, 4), (3, 40_000, 2)]
    df = spark.createDataFrame(rows, "k long, s long, x int").withColumn("at", F.timestamp_seconds("s"))
    found = relational.totals_before(df, "k", "at", {"n": F.lit(1), "total": F.col("x")}).collect()
    earlier = lambda k, s: [x for other, at, x in rows if other == k and at < s]
    assert Counter((r.k, r.s, r.x, r.n, r.total) for r in found) == Counter(
        (k, s, x, len(e) or None, sum(e) or None) for k, s, x in rows for e in [earlier(k, s)])


def test_training_table_moves_each_rating_a_few_times_only(spark):
    """Ratings with a genre each aren't listed once a genre, nor counted by day for every user."""
    valid = spark.createDataFrame([(1, 2, 3, datetime(2020, 1, 1))], "user_id long, item_id long, rating int, rated_at timestamp")
    movies = spark.createDataFrame([(2, *[1 for _ in GENRE_COLUMNS])], ", ".join(f"{c} int" for c in ("item_id", *GENRE_COLUMNS)))
    plan = training.earlier_means(valid, movies)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window ") == 2 and "Generate" not in plan


def test_ranked_search(spark):
    tables = data_dir("sf0.01")
    t = Tables(spark, tables)
    split = lambda text: regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    texts = defaultdict(dict)
    for r in articles.stored_articles(t.article_pages).collect():
        if r.source:
            texts[r.source][r.url] = Counter(split(f"{r.title or ''} {r.content}"))
    want = {}
    for term in t.search_terms.collect():
        for source, own in texts.items():
            mean, scores = sum(map(Counter.total, own.values())) / len(own), Counter()
            for word in set(split(term.ticker or "")):
                having = [u for u, c in own.items() if word in c]
                for u in having:
                    f, length = own[u][word], own[u].total()
                    scores[u] += math.log(1 + (len(own) - len(having) + 0.5) / (len(having) + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean)
            for rank, (u, score) in enumerate(sorted(scores.items(), key=lambda x: (-round(x[1], 9), x[0]))[:5], 1):
                want[term.term_pos, source, rank] = term.ticker, u, pytest.approx(score)
    found = articles.rank_search_results(spark, tables).collect()
    assert {(r.term_pos, r.source, r.link_rank): (r.ticker, r.article_url, r.relevance) for r in found} == want and want
