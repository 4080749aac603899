"""Training data for rating models, without a look ahead."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsreel.functions.demographics import GENRES
from newsreel.operators.relational import totals_before
from newsreel.plans.quality import RATING_COLUMNS, split_ratings, with_reasons
from newsreel.session import input_tag, job_path, run_tag
from newsreel.sources.sinks import materialize
from newsreel.sources.tables import Tables


def earlier_means(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """Each rating of ``valid`` (distinct rows) with what was known just before it.

    ``user_n``, ``user_mean``, ``item_n`` and ``item_mean`` cover the strictly earlier
    ratings of the user and of the movie.  ``genre_mean`` is the mean of the user's
    earlier ratings, each weighted by the genres that its movie shares with this one:
    the user's sums of each genre, added up over the genres of this movie.
    """
    one, rating = F.lit(1), F.col("rating")
    flags = movies.groupBy("item_id").agg(F.array(*[F.count_if(F.col(flag) == 1) for flag, _ in GENRES]).alias("genres"))
    of = [F.col("genres")[i] for i in range(len(GENRES))]
    by_genre = {f"n{i}": n for i, n in enumerate(of)} | {f"s{i}": n * rating for i, n in enumerate(of)}
    known = totals_before(valid, "item_id", "rated_at", {"item_n": one, "item_sum": rating})
    known = totals_before(known.join(flags, "item_id"), "user_id", "rated_at", {"user_n": one, "user_sum": rating} | by_genre,
                          valid.join(flags, "item_id"))
    shared = lambda name: reduce(add, [n * F.col(f"{name}{i}") for i, n in enumerate(of)])
    return known.select(
        "user_id", "item_id", "rated_at", "rating",
        F.coalesce("user_n", F.lit(0)).alias("user_n"), F.try_divide("user_sum", "user_n").alias("user_mean"),
        F.coalesce("item_n", F.lit(0)).alias("item_n"), F.try_divide("item_sum", "item_n").alias("item_mean"),
        F.try_divide(shared("s"), shared("n")).alias("genre_mean"))


def rating_training_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training table of all valid ratings, written for later model runs."""
    t = Tables(spark, tables_dir)
    root = job_path(spark, "tables", input_tag(tables_dir), run_tag())
    valid, _ = split_ratings(with_reasons(t.ratings, t.users, t.movies))
    valid = materialize(valid, f"{root}/ratings_clean")
    return materialize(earlier_means(valid, t.movies), f"{root}/rating_training_table")
