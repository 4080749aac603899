"""Approximate aggregates stay within their stated error bounds."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from compare import duckdb_over
from conftest import data_dir
from newsreel.operators import sketches as operators
from newsreel.plans import sketches


def test_approx_raters_within_bounds(spark):
    tables = data_dir("sf0.01")
    exact = dict(duckdb_over(tables).execute(
        "SELECT item_id, count(DISTINCT user_id) FROM ratings GROUP BY 1").fetchall())
    got = {r.item_id: r.approx_users for r in sketches.approx_raters_per_item(spark, tables).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert max(errors) <= 0.15
    assert min(got.values()) >= 1


def test_distinct_estimates_keep_few_sketches_per_task(spark, monkeypatch):
    monkeypatch.setattr(operators, "SKETCHES_PER_TASK", 20)
    rows = spark.range(6000).select((F.col("id") % 1000).alias("item_id"), F.col("id").alias("user_id"))
    found = operators.approx_distinct_per_key(rows, "item_id", "user_id").withColumn("task", F.spark_partition_id()).collect()
    assert {r.item_id: r.approx for r in found} == dict(
        rows.groupBy("item_id").agg(F.approx_count_distinct("user_id", 0.01)).collect())
    assert max(Counter(r.task for r in found).values()) < 3 * 20


def test_activity_quantiles_rank_bounds(spark):
    tables = data_dir("sf0.01")
    counts = sorted(n for (n,) in duckdb_over(tables).execute(
        "SELECT count(*) FROM ratings WHERE rating BETWEEN 1 AND 5 GROUP BY user_id").fetchall())
    row = sketches.approx_user_activity_quantiles(spark, tables).first()
    n = len(counts)
    assert row.n_users == n and row.max_ratings == counts[-1]
    for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        ranks = [i + 1 for i, c in enumerate(counts) if c == value]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_heavy_hitters_bounds(spark):
    tables = data_dir("sf0.01")
    con = duckdb_over(tables)
    total = con.execute("SELECT count(*) FROM ratings").fetchall()[0][0]
    exact = dict(con.execute("SELECT item_id, count(*) FROM ratings GROUP BY 1").fetchall())
    got = {r.item_id: r.approx_rows for r in sketches.heavy_hitter_items(spark, tables).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[k] >= 0.005 * total for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * total for k in got)


def test_heavy_hitters_read_their_input_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(1000).selectExpr("id % 3 AS item_id").mapInArrow(count, "item_id bigint")
    assert len(sketches.heavy_items(rows).collect()) == 3
    assert seen.value == 1000


def test_heavy_hitters_prune_keeps_error_bound(spark):
    from newsreel.operators.sketches import heavy_hitters
    # Made-up stream: one key holds a third of the rows, the rest is spread
    # over many keys, with few counters so that pruning happens.
    rows = [(1,)] * 3000 + [(k % 500 + 2,) for k in range(6000)]
    df = spark.createDataFrame(rows, "item_id long").repartition(7)
    got = {r.item_id: r.approx_rows for r in heavy_hitters(df, "item_id", k=50,
                                                           report_share=0.2).collect()}
    assert set(got) == {1}
    assert 3000 - 9000 / 51 <= got[1] <= 3000
