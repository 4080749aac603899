"""Approximate rating dashboards: distinct raters per item, quantiles of
user activity and heavy-hitter items, each in one pass over ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsreel.operators.sketches import approx_distinct_per_key, approx_quantiles, heavy_hitters
from newsreel.plans.ratings import valid_rating
from newsreel.sources.tables import Tables

QUANTILES = [0.5, 0.9, 0.99]


def approx_raters(ratings: DataFrame) -> DataFrame:
    """HyperLogLog++ distinct raters per item (1% relative standard error)."""
    return (approx_distinct_per_key(ratings, "item_id", "user_id", rsd=0.01)
            .select("item_id", F.col("approx").cast("bigint").alias("approx_users")))


def approx_raters_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_raters(Tables(spark, tables_dir).ratings)


def activity_quantiles(ratings: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of valid ratings per user."""
    per_user = (ratings.where(valid_rating()).groupBy("user_id")
                       .agg(F.count(F.lit(1)).alias("n")))
    q = approx_quantiles(per_user, "n", QUANTILES)
    return q.select(F.col("n").alias("n_users"),
                    *[F.col("q")[i].cast("bigint").alias(name)
                      for i, name in enumerate(("p50", "p90", "p99"))],
                    F.col("max").cast("bigint").alias("max_ratings"))


def approx_user_activity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_quantiles(Tables(spark, tables_dir).ratings)


def heavy_items(ratings: DataFrame) -> DataFrame:
    """Items holding a large share of all rating rows (Misra-Gries)."""
    return heavy_hitters(ratings, "item_id").select("item_id", "approx_rows")


def heavy_hitter_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_items(Tables(spark, tables_dir).ratings)
