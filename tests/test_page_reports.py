"""Reports on stored pages against a plain-Python reading of the same pages, and the
summary of the rating job."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from conftest import data_dir
from newsreel.functions.html import scan_article
from newsreel.plans import articles, ratings
from newsreel.schemas import SITE_PROFILES
from newsreel.sources.tables import Tables


@pytest.fixture(scope="module")
def pages(spark):
    """page_id -> (page, title, content, containers)."""
    squeeze = lambda text: re.sub(r"\s+", " ", text).strip(" ")
    found = {}
    for r in Tables(spark, data_dir("odd")).article_pages.collect():
        host = re.match(r"[a-z]+://([^/:?#]*)", r.url.lower())[1]
        source = next((n for n, p in SITE_PROFILES.items() if f".{host}".endswith(f".{p['host']}")), None)
        title, body, containers = scan_article(r.html, source)
        found[r.page_id] = r, None if title is None else squeeze(title), squeeze(re.sub("<[^>]+>", "", body)), containers
    return found


def test_article_texts(spark, pages):
    found = {r.page_id: tuple(r)[1:] for r in articles.extract_article_text(spark, data_dir("odd")).collect()}
    assert found == {k: (r.url, title, content, len(content.split(" ")) if content else 0)
                     for k, (r, title, content, _) in pages.items()}


def test_edited_titles(spark, pages):
    fetched = defaultdict(list)
    for r, title, _, _ in pages.values():
        if title is not None:
            fetched[r.url].append((r.fetched_at, r.page_id, title))
    want = {url: (len({t for *_, t in own}), min(own)[2], max(own)[2]) for url, own in fetched.items() if len({t for *_, t in own}) > 1}
    assert {r.url: tuple(r)[1:] for r in articles.edited_titles(spark, data_dir("odd")).collect()} == want and want


def test_page_issues(spark, pages):
    def issue(r, title, content, containers):
        checks = {"error_status": r.http_status != 200, "truncated": "</html>" not in r.html.lower(), "no_title": title is None,
                  "no_body": not containers, "empty_body": content == ""}
        return next((name for name, found in checks.items() if found), None)

    want = {k: (x[0].url, name) for k, x in pages.items() if (name := issue(*x))}
    assert {r.page_id: tuple(r)[1:] for r in articles.article_page_issues(spark, data_dir("odd")).collect()} == want and want


def test_report_run_counts_what_each_report_has(spark):
    tables = data_dir("sf0.01")
    reports = {"mean_age_by_occupation": ratings.mean_age_by_occupation, "top_20_movies": ratings.top_rated_movies,
               "top_genres": ratings.top_genres, "similar_movies": ratings.similar_movies}
    assert {r.report: r.row_count for r in ratings.movie_report_run(spark, tables).collect()} == {
        name: report(spark, tables).count() for name, report in reports.items()}
