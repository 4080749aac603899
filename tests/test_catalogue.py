"""Catalogue feed parsing, the catalogue upsert and release archives, on
made-up lines and archives built by the test."""

from __future__ import annotations

import io
import zipfile

from pyspark.sql import functions as F

from conftest import data_dir
from newsreel.plans import catalogue
from newsreel.sources.archives import archive_members
from newsreel.schemas import MOVIE_LINES

FLAGS = "|".join(["0"] * 18 + ["1"])


def feed(spark, lines):
    rows = [("f1", i + 1, line.encode("latin-1")) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, MOVIE_LINES)


def test_feed_lines_parsed_skipped_and_quarantined(spark):
    # Made-up feed lines covering each line rule.
    lines = [
        f"7|Caf\xe9 (1999)|01-Jan-1999||http://x|{FLAGS}\r",   # latin-1, trailing CR
        f"8|Pipe | title (2000)|01-Jan-2000||u|{FLAGS}",         # 25 fields: skipped
        "9|Short (2001)|01-Jan-2001",                            # padded with nulls
        "",                                                      # empty: skipped
        f"x|Bad id|d||u|{FLAGS}",                                # quarantined
        f"10|Bad flag|d||u|{FLAGS[:-1]}y",                       # quarantined
    ]
    parsed = catalogue.parse_feed(feed(spark, lines))
    rows = {r.item_id: r for r in catalogue.feed_rows(parsed).collect()}
    assert set(rows) == {7, 9}
    assert rows[7].title == "Caf\xe9 (1999)" and rows[7].genre_western == 1
    assert rows[9].release_date == "01-Jan-2001" and rows[9].imdb_url is None
    assert rows[9].genre_unknown is None
    reasons = {r.line_no: r.reason for r in catalogue.feed_quarantine(parsed).collect()}
    assert reasons == {2: "too_many_fields", 5: "bad_item_id", 6: "bad_flag"}


def test_newest_feed_line_wins_and_others_stay(spark):
    movies = catalogue.parse_feed(feed(spark, [f"1|Old|d||u|{FLAGS}", f"2|Keep|d||u|{FLAGS}"]))
    movies = catalogue.feed_rows(movies).drop("file_name", "line_no")
    updates = catalogue.feed_rows(catalogue.parse_feed(
        feed(spark, [f"1|Newer|d||u|{FLAGS}", f"1|Newest|||u|{FLAGS}", f"3|Added|d||u|{FLAGS}"])))
    merged = {r.item_id: r for r in catalogue.merge_catalogue(movies, updates).collect()}
    assert {k: v.title for k, v in merged.items()} == {1: "Newest", 2: "Keep", 3: "Added"}
    assert merged[1].release_date is None


def test_upsert_catalogue_rerun_changes_nothing(spark):
    tables = data_dir("sf0.001")
    first = sorted(catalogue.upsert_catalogue(spark, tables).collect(), key=repr)
    second = sorted(catalogue.upsert_catalogue(spark, tables).collect(), key=repr)
    assert first == second
    assert len({r.item_id for r in first}) == len(first)


def make_archive(users, ratings, items, truncate=False) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr("ml/", "")
        zf.writestr("ml/README", "made up for the test")
        zf.writestr("ml/u.user", "\n".join(users))
        zf.writestr("ml/u.data", "\n".join(ratings) + "\n")
        zf.writestr("ml/u.item", "\n".join(items).encode("latin-1"))
    data = buf.getvalue()
    return data[: len(data) // 2] if truncate else data


def test_archives_inventory_and_ratings(spark, scratch):
    good = make_archive(["1|24|M|writer|01234"], ["1\t5\t3\t881250949", "1\t5\t3\t881250949",
                                                  "bad\tline"], [f"5|T\xeftle|d||u|{FLAGS}"])
    broken = make_archive(["2|30|F|artist|99999"], ["2\t6\t4\t881250949"], [], truncate=True)
    archives = spark.createDataFrame([("a.zip", good), ("b.zip", broken)],
                                     "archive_name string, content binary")
    members = {(r.archive_name, r.member): (r.size, r.readable)
               for r in archive_members(archives).collect()}
    assert members[("b.zip", None)] == (None, False)
    assert members[("a.zip", "ml/")] == (0, True)
    assert members[("a.zip", "ml/u.data")][1]
    parsed = catalogue.ingest_archives(archives, scratch)
    assert [tuple(r) for r in parsed["unreadable"].collect()] == [("b.zip",)]
    rows = parsed["ratings"].collect()
    assert len(rows) == 2 and all(r.archive_name == "a.zip" and r.rating == 3 for r in rows)
    assert str(rows[0].rated_at) == "1997-12-04 15:55:49"
    items = parsed["items"].collect()
    assert [(r.item_id, r.title) for r in items] == [(5, "T\xeftle")]
    users = parsed["users"].collect()
    assert users[0].zip_code == "01234"


def test_archive_top_rated_runs_per_archive(spark):
    out = catalogue.archive_top_rated_movies(spark, data_dir("sf0.001"))
    per = out.groupBy("archive_name").agg(F.max("rank").alias("r")).collect()
    assert all(r.r <= 20 for r in per)
