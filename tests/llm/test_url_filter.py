"""The URL filter: rules against a plain reading, and the trees on held-out hosts.

All hosts are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

from newsreel.llm import url_filter
from newsreel.llm.url_filter import Rule

RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"), Rule("org", "/fr/", "allow")]
ODD = [None, "", "no scheme", "http://", "HTTP://WWW.Example.NET/en/a?x=1#y", "http://example.net", "http://example.net?q=/en/",
       "http://a.example.net/EN/", "http://notexample.net/en/", "http://x.org/fr/" + "é" * 5000, "http://org/fr/#", "a://b://c/d",
       "http://ÉX.net:80/\n/en/"]
PAGES = "page_id bigint, url string, host int, verdict int, `source-url` string, n int, features string"


def by_hand(url: str | None) -> tuple:
    rest = (url or "").partition("://")[2]
    cut = min([i for i, c in enumerate(rest) if c in "/?#"], default=len(rest))
    host, path = rest[:cut], rest[cut:]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    path = path[:min([i for i, c in enumerate(path) if c in "?#"], default=len(path))]
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.name), default=None)
    return host, path, best and best.name, best and best.verdict


def urls(seed: int, n: int, hosts: int) -> list[tuple[str, bool]]:
    """Made-up URLs: unwanted ones have long hyphenated hosts and many parameters."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(4, 7)))
    names = [(f"{word()}-{word()}{draw.randint(10, 99)}.example", True) if i % 5 == 0 else (f"{word()}.example", False)
             for i in range(hosts)]
    out = []
    for i in range(n):
        host, bad = names[i % hosts]
        query = "?" + "&".join(f"{word()}={draw.randint(1, 9999)}" for _ in range(draw.randint(1, 4))) if bad or draw.random() < 0.2 else ""
        out.append((f"https://{host}/{word()}/{draw.randint(1, 99)}{query}", bad))
    return out


@pytest.fixture(scope="module")
def model(spark):
    return url_filter.fit_urls(spark.createDataFrame(urls(1, 1500, 100), "url string, blocked boolean"))


def test_trees_judge_unseen_hosts(spark, model):
    held_out = urls(2, 600, 200)
    rows = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(held_out)], "page_id int, url string")
    found = {r.page_id: r.verdict for r in url_filter.judge_urls(rows, [], model).collect()}
    right = sum((found[i] == "block") == bad for i, (_, bad) in enumerate(held_out))
    assert right / len(held_out) > 0.95


def test_rules_and_parts_equal_a_plain_reading(spark, model):
    rows = [(i, u, 1, 1, "own", 1, "own") for i, u in enumerate([*ODD, *ODD, *[u for u, _ in urls(3, 50, 10)]])]
    found = url_filter.judge_urls(spark.createDataFrame(rows, PAGES), RULES, model)
    assert set(found.columns) == {"page_id", "url", "source-url", "n", "features", "host", "path", "rule", "verdict"}
    found = found.collect()
    assert len(found) == len(rows)
    for r in found:
        host, path, rule, verdict = by_hand(r.url)
        assert (r.host, r.path, r.rule, r["source-url"]) == (host, path, rule, "own")
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")


def test_without_both_labels_all_is_allowed(spark):
    none = url_filter.fit_urls(spark.createDataFrame([("http://a.example/", False)], "url string, blocked boolean"))
    rows = spark.createDataFrame([(1, "http://a.example/"), (2, None)], "page_id int, url string")
    assert {r.verdict for r in url_filter.judge_urls(rows, [], none).collect()} == {"allow"}
    assert url_filter.judge_urls(rows.limit(0), RULES, none).count() == 0


def test_words_between_dots_and_hyphens_label_hosts(spark):
    rows = spark.createDataFrame([("http://m.casino-win.example/",), ("http://adsorb.example/casino",), (None,)], "url string")
    assert {tuple(r) for r in url_filter.labelled_by_words(rows).collect()} == {
        ("http://m.casino-win.example/", True), ("http://adsorb.example/casino", False)}
