"""All-pairs similarity against a dense brute force, and the blocked Gram
operator against numpy on a hand-built matrix with a hot row and column."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from compare import duckdb_over
from newsreel.operators import gram as gram_module
from newsreel.operators.gram import gram


def dense_correlations(tables: str):
    con = duckdb_over(tables)
    cells = con.execute("""SELECT r.user_id, m.title, avg(r.rating) AS v FROM ratings r
        JOIN users u ON u.user_id = r.user_id JOIN movies m ON m.item_id = r.item_id
        WHERE m.title IS NOT NULL AND r.rating IS NOT NULL GROUP BY 1, 2""").fetchall()
    users = sorted({c[0] for c in cells})
    titles = sorted({c[1] for c in cells})
    ui = {u: i for i, u in enumerate(users)}
    ti = {t: i for i, t in enumerate(titles)}
    x = np.zeros((len(users), len(titles)))
    for u, t, v in cells:
        x[ui[u], ti[t]] = v
    with np.errstate(all="ignore"):
        r = np.corrcoef(x.T)
    flat = x.std(axis=0) < 1e-12
    r[flat, :] = np.nan
    r[:, flat] = np.nan
    return titles, r


def test_gram_matches_numpy_with_hot_row_and_column(spark, monkeypatch):
    # Small blocks and chunks so that the 40 x 30 matrix spans many groups.
    monkeypatch.setattr(gram_module, "BLOCK_COLUMNS", 7)
    monkeypatch.setattr(gram_module, "GROUP_CELLS", 20)
    monkeypatch.setattr(gram_module, "PAIR_BATCH", 15)
    rng = np.random.default_rng(3)
    x = (rng.random((40, 30)) < 0.15) * rng.integers(1, 6, size=(40, 30))
    x[0, :] = rng.integers(1, 6, size=30)      # a user who rated everything
    x[:, 5] = rng.integers(1, 6, size=40)      # an item everyone rated
    cells = [(int(i), f"t{j:02d}", float(x[i, j])) for i, j in zip(*np.nonzero(x))]
    df = spark.createDataFrame(cells, "r long, c string, v double")
    got = {(row.c_a, row.c_b): (row.g, row.c)
           for row in gram_module.ordered_pairs(gram(df, "r", "c", "v"), "c").collect()}
    g = x.T @ x
    n = (x > 0).T.astype(int) @ (x > 0).astype(int)
    want = {(f"t{a:02d}", f"t{b:02d}"): (float(g[a, b]), int(n[a, b]))
            for a, b in itertools.combinations(range(30), 2) if n[a, b] > 0}
    assert got == want


def test_no_group_of_the_gram_matrix_is_overfull(spark, monkeypatch):
    from pyspark.sql import functions as F
    monkeypatch.setattr(gram_module, "GROUP_CELLS", 2000)
    draw = np.random.default_rng(4)
    # Everybody rated the first title, and few people any other.
    rows = [(u, 0, 1.0) for u in range(20_000)] + [(int(u), int(t), 1.0) for u, t in
            {*zip(draw.integers(0, 20_000, 9000).tolist(), draw.integers(1, 3000, 9000).tolist())}]
    cells = spark.createDataFrame(rows, "r int, c int, v double")
    index = gram_module.column_index(cells, "c", 6)
    groups = gram_module.spread_cells(cells, "r", "c", "v", index).groupBy("chunk", "lo", "hi").count()
    assert groups.select(F.max("count")).first()[0] <= 2000
    assert groups.select(F.sum("count")).first()[0] >= len(rows)


def test_global_positions_are_dense_and_ordered(spark):
    from pyspark.sql import functions as F
    from newsreel.operators.relational import global_positions
    rows = [(i % 7, f"k{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "h int, key string").repartition(5)
    got = [(r.pos, r.h, r.key) for r in
           global_positions(df, [F.col("h"), F.col("key")]).orderBy("pos").collect()]
    want = sorted(rows)
    assert [p for p, _, _ in got] == list(range(1, 201))
    assert [(h, k) for _, h, k in got] == want


def test_each_of_three_million_rows_gets_its_own_position(spark):
    from pyspark.sql import functions as F
    from newsreel.operators.relational import global_positions
    n = 3_000_000
    df = spark.range(n).select(((F.col("id") * 7919) % n).alias("v"))
    for _ in range(2):
        found = global_positions(df, [F.col("v")])
        assert found.select(F.count("*"), F.count_if(F.col("pos") == F.col("v") + 1)).first() == (n, n)


def test_positions_within_keys(spark):
    from pyspark.sql import functions as F
    from newsreel.operators.relational import global_positions
    # One key holds most rows, as a popular search term would.
    rows = [(0 if i % 4 else 1, i) for i in range(300)]
    df = spark.createDataFrame(rows, "k int, v long").repartition(6)
    got = sorted((r.k, r.pos, r.v) for r in
                 global_positions(df, [F.col("v")], partition=["k"]).collect())
    for key in (0, 1):
        vals = sorted(v for k, v in rows if k == key)
        assert [(p, v) for k, p, v in got if k == key] == list(zip(range(1, len(vals) + 1), vals))


def test_rank_by_ranges_with_small_ranges(spark):
    from newsreel.operators.relational import rank_by_ranges
    # One key holds most rows and the ids spread over many small ranges.
    rows = [(0 if i % 5 else 1, i * 7 + 3) for i in range(400)]
    df = spark.createDataFrame(rows, "k int, id long").repartition(4)
    got = sorted((r.k, r.rank, r.id) for r in rank_by_ranges(df, ["k"], "id", width=50).collect())
    for key in (0, 1):
        ids = sorted(i for k, i in rows if k == key)
        assert [(p, i) for k, p, i in got if k == key] == list(zip(range(1, len(ids) + 1), ids))
