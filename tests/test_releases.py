"""The reports of raw release files against a plain-Python reading of the same files.

The releases are made up for the test: ids that repeat, lines that can't be read,
titles that two ids share, and an archive that can't be opened.
"""

from __future__ import annotations

import io
import random
import zipfile
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from newsreel.plans.releases import release_reports, reports_of_releases
from newsreel.schemas import GENRE_NAMES
from newsreel.sources.tables import Tables

BANDS = [("20-25", 20, 25), ("25-35", 25, 35), ("35-45", 35, 45), ("45 and older", 45, 10**9)]


def made_up_release(seed: int) -> bytes:
    draw = random.Random(seed)
    users = [f"{u}|{draw.choice(('', 19, 22, 30, 40, 61))}|F|{draw.choice(('', 'writer', 'artist', 'Artist'))}|0{u}" for u in range(60)]
    users += ["7|33|M|writer|1", "7|old|M|artist|2", "x|33|M|writer|3", "99"]
    items = [f"{i}|{draw.choice(('', 'Same', f'Film {i}', f'Film {i}é'))}|d||u|" + "|".join(draw.choices("0011 ", k=19)).replace(" ", "")
             for i in range(40, 60)]
    items += ["50|Last title|d||u|0|1", "41|Too|long" + "|" * 30, "42|bad flag|d||u|x"]
    ratings = [f"{draw.randint(0, 64)}\t{draw.choice((50, 51, *range(40, 63)))}\t{draw.randint(1, 5)}\t{draw.randint(0, 10**9)}"
               for _ in range(1500)] + ["1\t2", "a\tb\tc\td", ""]
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        for name, lines in (("u.user", users), ("u.item", items), ("u.data", ratings)):
            z.writestr(f"release/{name}", "\r\n".join(lines).encode("latin-1"))
    return out.getvalue()


def whole(value: str) -> int | None:
    try:
        return int(value)
    except ValueError:
        return None


def read_by_hand(content: bytes):
    files = {}
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        for i in z.infolist():
            files[i.filename.rsplit("/", 1)[-1]] = [x.removesuffix("\r") for x in z.read(i).decode("latin-1").split("\n")]
    users, items = {}, {}
    for line in files["u.user"]:
        f = [*line.split("|"), "", "", "", ""]
        if whole(f[0]) is not None and (not f[1] or whole(f[1]) is not None):
            users[int(f[0])] = (whole(f[1]), f[3] or None)
    for line in files["u.item"]:
        f = line.split("|")
        f += [""] * (24 - len(f))
        if len(f) == 24 and whole(f[0]) is not None and all(not x or whole(x) is not None for x in f[5:]):
            items[int(f[0])] = (f[1] or None, [g for g, x in zip(GENRE_NAMES, f[5:]) if whole(x) == 1])
    ratings = [tuple(map(int, p)) for line in files["u.data"] if len(p := line.split("\t")) == 4 and all(whole(x) is not None for x in p)]
    return users, items, ratings


def reports_by_hand(content: bytes) -> dict[tuple, tuple]:
    users, items, ratings = read_by_hand(content)
    out = {}
    for occupation in {o for _, o in users.values() if o}:
        ages = [a for a, o in users.values() if o == occupation and a is not None]
        out["mean_age_by_occupation", occupation] = None, sum(ages) / len(ages) if ages else None

    rated = defaultdict(list)
    for u, i, r, _ in ratings:
        rated[i].append((u, r))
    kept = sorted((-sum(r for _, r in v) / len(v), i) for i, v in rated.items() if len({u for u, _ in v}) > 35)
    out |= {("top_20_movies", str(i)): (items[i][0], -mean) for mean, i in kept[:20] if i in items}

    counts = defaultdict(int)
    for u, i, _, _ in ratings:
        if u in users and i in items and users[u][1]:
            band = next((b for b, low, high in BANDS if users[u][0] is not None and low <= users[u][0] < high), None)
            for genre in items[i][1]:
                counts[users[u][1], band, genre] += 1
    for occupation in {o for o, _, _ in counts}:
        for band, *_ in BANDS:
            n, genre = min((-counts.get((occupation, band, g), 0), g) for g in {g for _, _, g in counts})
            out["top_genres", f"{band}|{occupation}"] = genre, -n

    cells = defaultdict(list)
    for u, i, r, _ in ratings:
        if u in users and i in items and items[i][0]:
            cells[u, items[i][0]].append(r)
    titles, people = sorted({t for _, t in cells}), sorted({u for u, _ in cells})
    matrix = np.zeros((len(people), len(titles)))
    for (u, t), r in cells.items():
        matrix[people.index(u), titles.index(t)] = sum(r) / len(r)
    if 50 in items and items[50][0] in titles:
        r = np.corrcoef(matrix.T)[titles.index(items[50][0])]
        best = sorted((-round(x, 10), t) for x, t in zip(r, titles) if t != items[50][0])[:10]
        out |= {("similar_movies", t): (None, -x) for x, t in best}
    return out


def assert_same(found, archives):
    want = {(name, *key): value for name, content in archives for key, value in reports_by_hand(content).items()}
    got = {(r.archive_name, r.report, r.label): (r.detail, r.value) for r in found}
    assert len(got) == len(found) and got.keys() == want.keys()
    for key, (detail, value) in want.items():
        assert got[key][0] == detail and got[key][1] == pytest.approx(value, abs=1e-9), key


def test_reports_of_made_up_releases(spark, scratch):
    archives = [(f"{seed}.zip", made_up_release(seed)) for seed in range(3)]
    table = spark.createDataFrame([*archives, ("cut.zip", archives[0][1][:900])], "archive_name string, content binary")
    assert_same(reports_of_releases(table, scratch).collect(), archives)
    assert [r[0] for r in spark.read.parquet(f"{scratch}/archive_unreadable").collect()] == ["cut.zip"]


def test_reports_of_stored_releases(spark):
    tables = data_dir("sf0.1")
    archives = []
    for r in pq.read_table(f"{tables}/rating_archives.parquet").to_pylist():
        try:
            with zipfile.ZipFile(io.BytesIO(r["content"])) as z:
                if z.testzip() is None:
                    archives.append((r["archive_name"], r["content"]))
        except zipfile.BadZipFile:
            pass
    assert_same(release_reports(spark, tables).collect(), archives)


def test_no_releases(spark, scratch):
    assert reports_of_releases(Tables(spark, data_dir("sf0.001")).rating_archives.limit(0), scratch).count() == 0
