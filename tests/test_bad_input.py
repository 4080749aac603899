"""One bad value costs only itself, and a table may be a file or a folder.

All rows here are made up for the tests, the damaged ones included.
"""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from newsreel.functions.html import scan_links
from newsreel.plans import articles, ratings
from newsreel.plans.catalogue import top_rated_per_archive
from newsreel.sources.delimited import read_items, read_ratings, read_users


def link(tables: str, target: str, names: list[str]) -> None:
    for name in names:
        os.symlink(f"{tables}/{name}.parquet", f"{target}/{name}.parquet")


def test_malformed_link_loses_only_itself():
    anchor = '<a href="{}" data-sectiontype="default">x</a>'
    html = "".join(map(anchor.format, ("/one", "http://[x/y", "/two")))
    assert scan_links(html, "http://example.com/s", "storyhub") == ["http://example.com/one", "http://example.com/two"]


def test_readers_of_delimited_files(spark, scratch):
    with open(f"{scratch}/u.data", "w") as f:
        f.write("7\t12\t4\t880000000\n7\t12\t3000000000\t880000000\n7\t12\t4\t99999999999999999\nx\t1\t2\t3\n8\t13\t5\t0\n")
    rows = read_ratings(spark, f"{scratch}/u.data").select("user_id", "item_id", "rating", F.unix_timestamp("rated_at")).collect()
    assert sorted(map(tuple, rows)) == [(7, 12, 4, 880000000), (8, 13, 5, 0)]
    with open(f"{scratch}/u.user", "w") as f:
        f.write("7|31|F|engineer|02139\nx|1|M|none|0\n8||M||\n")
    assert sorted(map(tuple, read_users(spark, f"{scratch}/u.user").collect())) == [
        (7, 31, "F", "engineer", "02139"), (8, None, "M", None, None)]
    flags = "|".join("0" * 19)
    with open(f"{scratch}/u.item", "wb") as f:
        f.write(f"12|Café Nord (1994)|01-Jan-1994||http://example.com/12|{flags}\n13|A|B|C|D|E|{flags}\n".encode("latin-1"))
    assert [(r.item_id, r.title) for r in read_items(spark, f"{scratch}/u.item").collect()] == [(12, "Café Nord (1994)")]


def test_repeated_catalogue_id_gives_one_row(spark):
    stats = spark.createDataFrame([("a", u, 1, 5) for u in range(40)], "archive_name string, user_id int, item_id int, rating int")
    items = spark.createDataFrame([("a", 1, "Y"), ("a", 1, "X")], "archive_name string, item_id int, title string")
    assert [(r.rank, r.title) for r in top_rated_per_archive(stats, items).collect()] == [(1, "X")]


def test_score_store_is_created_and_follows_its_table(spark, scratch):
    link(data_dir("sf0.001"), scratch, ["search_pages", "article_pages"])
    created = articles.article_scores(spark, scratch).collect()
    assert created
    pq.write_table(pa.table({"title": ["a new title"], "score": [0.5]}), f"{scratch}/sentiment_scores.parquet")
    after = {r.title: r.score for r in articles.article_scores(spark, scratch).collect()}
    assert after == {r.title: r.score for r in created} | {"a new title": 0.5}
    changes = {r.title: r.change for r in articles.score_upsert_changes(spark, scratch).collect()}
    assert changes.keys() == after.keys() and changes["a new title"] == "kept"
