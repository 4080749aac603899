"""One-pass approximate aggregates for dashboards.

* distinct raters per item: HyperLogLog++ (``approx_count_distinct``),
* quantiles of per-user activity: Greenwald-Khanna (``percentile_approx``),
* heavy hitters: mergeable Misra-Gries summaries.  Each task folds its rows
  into at most ``k`` counters; summaries are added per key in one shuffle of
  at most ``k`` rows per task and pruned once more.  Every estimate is a
  lower bound of the true count, short by at most N / (k + 1).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsreel.session import job_path, run_tag, ship_package
from newsreel.sources.sinks import materialize


#: Keys per task whose sketches are kept at once, of 13 KB each at 1% error.
SKETCHES_PER_TASK = 4096


def approx_distinct_per_key(df: DataFrame, key: str, value: str,
                            rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ``value`` per ``key``.

    A sketch has its full size from the first value on, and nearly every task has
    rows of nearly every key.  So rows are dealt by key first, to as many tasks as
    the number of keys asks for, and each key has one sketch in one task.
    """
    n_keys = df.agg(F.approx_count_distinct(key)).first()[0]
    n_tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(n_keys / SKETCHES_PER_TASK))
    dealt = df.select(key, value).repartition(n_tasks, key)
    return dealt.groupBy(key).agg(F.approx_count_distinct(value, rsd).alias("approx"))


def approx_quantiles(df: DataFrame, col: str, probs: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """One row: the approximate quantiles of ``col`` (rank error about
    1 / accuracy of the row count), plus the exact count and maximum."""
    q = F.percentile_approx(F.col(col), probs, accuracy)
    return df.agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max(col).alias("max"))


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Misra-Gries reduction to at most k counters: subtract the (k+1)-th
    largest count from all and drop counters that fall to zero."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    kept = counts - cut
    return kept[kept > 0]


def _summaries(key: str, k: int):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            keys = pdf[key]
            total += len(keys)
            local = keys.value_counts(dropna=False)
            counters = _prune(counters.add(local, fill_value=0).astype("int64"), k)
        keys = pd.array(list(counters.index) + [None], dtype="Int64")
        yield pd.DataFrame({"key": keys,
                            "c": list(counters.values.astype("int64")) + [total],
                            "is_total": [False] * len(counters) + [True]})
    return fold


SUMMARY_SCHEMA = T.StructType([
    T.StructField("key", T.LongType()),
    T.StructField("c", T.LongType()),
    T.StructField("is_total", T.BooleanType()),
])


def heavy_hitters(df: DataFrame, key: str, k: int = 2000,
                  report_share: float = 0.0075) -> DataFrame:
    """Keys whose estimated share of all rows reaches ``report_share``.

    With k counters the estimate e of a key with true count f satisfies
    f - N/(k+1) <= e <= f.  The defaults (error at most 0.05% of N, report
    at 0.75%) report every key above 1% and none below 0.5%.  The tasks'
    counters are written before they are merged, so ``df`` is read once.
    """
    ship_package(df.sparkSession)
    parts = df.select(F.col(key).cast("long").alias(key)).mapInPandas(
        _summaries(key, k), SUMMARY_SCHEMA)
    parts = materialize(parts, job_path(df.sparkSession, "tables", run_tag(), "heavy_hitter_counters"))
    merged = parts.groupBy("key", "is_total").agg(F.sum("c").alias("c"))
    counters = merged.where(~F.col("is_total"))
    n_rows = merged.where(F.col("is_total")).select(F.sum("c")).scalar()
    cut = counters.orderBy(F.col("c").desc()).limit(k + 1) \
        .select(F.when(F.count(F.lit(1)) > k, F.min("c")).otherwise(F.lit(0))).scalar()
    est = F.col("c") - cut
    return (counters.select(F.col("key").alias(key), est.alias("approx_rows"))
                    .where((F.col("approx_rows") > 0)
                           & (F.col("approx_rows") >= F.lit(report_share) * n_rows)))
