"""Feed parsing, the catalogue merge and archive ingestion, each compared
with a plain-Python reading of the same table rows."""

from __future__ import annotations

import io
import zipfile
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from newsreel.plans import catalogue
from newsreel.schemas import MOVIE_COLUMNS


def parse_line(raw: bytes):
    """The feed rule in plain Python: None when the line gives no row."""
    text = raw.decode("latin-1")
    if text.endswith("\r"):
        text = text[:-1]
    if text == "":
        return None
    parts = text.split("|")
    if len(parts) > 24:
        return None
    parts += [""] * (24 - len(parts))
    fields = [p if p != "" else None for p in parts]

    def as_int(v):
        if v is None:
            return None
        try:
            return int(v.strip())
        except ValueError:
            return "bad"

    item = as_int(fields[0])
    flags = [as_int(v) for v in fields[5:]]
    if item is None or item == "bad" or "bad" in flags:
        return None
    return (item, *fields[1:5], *flags)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_rows_and_merge_match_python(spark, folder):
    tables = data_dir(folder)
    lines = pq.read_table(f"{tables}/movie_lines.parquet").to_pylist()
    want = {}
    for r in lines:
        parsed = parse_line(r["line"])
        if parsed is not None:
            want[(r["file_name"], r["line_no"])] = parsed
    got = {(r.file_name, r.line_no): tuple(r[c] for c in MOVIE_COLUMNS)
           for r in catalogue.load_catalogue_feed(spark, tables).collect()}
    assert got == want

    newest = {}
    for key in sorted(want):
        newest[want[key][0]] = want[key]
    movies = {r["item_id"]: tuple(r[c] for c in MOVIE_COLUMNS)
              for r in pq.read_table(f"{tables}/movies.parquet").to_pylist()}
    movies.update(newest)
    merged = {r.item_id: tuple(r[c] for c in MOVIE_COLUMNS)
              for r in catalogue.upsert_catalogue(spark, tables).collect()}
    assert merged == movies


def test_archives_match_python(spark):
    tables = data_dir("sf0.01")
    archives = pq.read_table(f"{tables}/rating_archives.parquet").to_pylist()
    members, ratings = set(), []
    for a in archives:
        try:
            zf = zipfile.ZipFile(io.BytesIO(a["content"]))
            bad = zf.testzip()
        except Exception:
            zf, bad = None, "unreadable"
        if zf is None or bad is not None:
            members.add((a["archive_name"], None, None, False))
            continue
        for info in zf.infolist():
            members.add((a["archive_name"], info.filename,
                         0 if info.is_dir() else info.file_size, True))
            if info.filename.rsplit("/", 1)[-1] != "u.data":
                continue
            for line in zf.read(info).decode("latin-1").split("\n"):
                parts = line.rstrip("\r").split("\t")
                try:
                    u, i, r, t = (int(p) for p in parts) if len(parts) == 4 else (None,) * 4
                except ValueError:
                    continue
                if u is None:
                    continue
                when = datetime.fromtimestamp(t, tz=timezone.utc).replace(tzinfo=None)
                ratings.append((a["archive_name"], info.filename, u, i, r, when))
    got_members = {(r.archive_name, r.member, r.size, r.readable)
                   for r in catalogue.list_archive_members(spark, tables).collect()}
    assert got_members == members
    got = sorted(tuple(r) for r in catalogue.ingest_rating_archives(spark, tables).collect())
    assert got == sorted(ratings)
