"""Rating reports over the users / ratings / movies star schema.

Each report has a DataFrame-level core (named for what it computes) and a
``(spark, tables_dir)`` runner named for the report.  Plans follow three
rules so they keep working when one item or user holds a large share of all
ratings:

* aggregate ratings as early as possible (partial aggregation happens before
  every shuffle), and join dimensions to aggregated rows where the result
  allows it;
* expand genres on the catalogue, never on the ratings;
* let adaptive execution pick broadcast or sort-merge joins from measured
  sizes and split skewed join partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsreel.functions.demographics import age_group, age_labels, genre_list, movie_genres
from newsreel.functions.utc import utc_date, utc_month, utc_year
from newsreel.operators.relational import ordered_rank, top_k
from newsreel.operators.similarity import (correlation_order, correlations_to_anchor,
                                           user_title_cells)
from newsreel.schemas import GENRE_NAMES, MOVIE_COLUMNS, RATINGS
from newsreel.session import input_tag, job_path, run_tag
from newsreel.sources.sinks import materialize, stage_json, write_csv_report
from newsreel.sources.tables import Tables

MIN_RATERS = 35          # an item needs strictly more distinct raters than this
TOP_N_MOVIES = 20
TOP_N_SIMILAR = 10
VALID_FROM = 788_918_400  # 1995-01-01 UTC, in seconds since 1970


def valid_rating():
    """Rating value in 1..5 (null is invalid)."""
    return F.col("rating").between(1, 5)


def valid_timed_rating():
    """Valid value and a rating time on or after 1995-01-01 UTC."""
    return valid_rating() & F.col("rated_at").isNotNull() & \
        (F.col("rated_at") >= F.timestamp_seconds(F.lit(VALID_FROM)))


def publish(report: DataFrame, tables_dir: str, name: str) -> DataFrame:
    """Compute a report once: store it, export it as CSV, and return what was stored."""
    spark = report.sparkSession
    kept = materialize(report, job_path(spark, "tables", input_tag(tables_dir), run_tag(), name))
    write_csv_report(kept, job_path(spark, "reports", input_tag(tables_dir), name))
    return kept


# ---------------------------------------------------------------- mean age

def mean_age(users: DataFrame) -> DataFrame:
    """Mean age per exact occupation string; null occupations form no group."""
    return (users.where(F.col("occupation").isNotNull())
                 .groupBy("occupation")
                 .agg(F.avg("age").alias("mean_age")))


def mean_age_by_occupation(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = mean_age(Tables(spark, tables_dir).users)
    return publish(out, tables_dir, "mean_age_by_occupation")


# ------------------------------------------------------------- top rated

def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per item over all rows: distinct raters and the mean of non-null
    values, in one aggregate (partial aggregation before the shuffle)."""
    return ratings.groupBy("item_id").agg(
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"))


def top_rated(ratings: DataFrame, movies: DataFrame, k: int = TOP_N_MOVIES,
              min_users: int = MIN_RATERS) -> DataFrame:
    """The k best-rated items with more than ``min_users`` raters.

    The limit comes before the join to the catalogue: an item without a
    catalogue row is dropped, not replaced, so fewer than k rows may result.
    """
    kept = item_rating_stats(ratings).where(F.col("n_users") > min_users)
    best = top_k(kept, [F.col("mean_rating").desc_nulls_last(), F.col("item_id").asc()], k)
    return (best.join(movies, "item_id")
                .select("rank", "item_id", "mean_rating", *MOVIE_COLUMNS[1:]))


def top_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = top_rated(t.ratings, t.movies)
    return publish(out, tables_dir, "top_20_movies")


# ------------------------------------------------------------- top genres

def genre_rows_by_group(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Counts of genre rows per (age_group, occupation, genre).

    Ratings are joined to users and reduced to counts per (item, band,
    occupation) before the genre expansion, so the 19-way unpivot touches
    aggregated rows only.  Null bands and occupations are kept here; callers
    decide which to drop.
    """
    people = users.select("user_id", age_group(F.col("age")).alias("age_group"), "occupation")
    per_item = (ratings.select("user_id", "item_id").join(people, "user_id")
                       .groupBy("item_id", "age_group", "occupation")
                       .agg(F.count(F.lit(1)).alias("n")))
    return (per_item.join(movie_genres(movies), "item_id")
                    .groupBy("age_group", "occupation", "genre")
                    .agg(F.sum("n").alias("count")))


def top_genre_per_group(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                        include_empty: bool = True) -> DataFrame:
    """For each (age band, occupation): the genre with most rating rows.

    Ties go to the genre first in code-point order.  With ``include_empty``
    every band x seen-occupation pair gets a row; pairs without rows report
    the first seen genre with count 0.
    """
    counts = genre_rows_by_group(ratings, users, movies)
    seen = counts.where(F.col("occupation").isNotNull())
    banded = seen.where(F.col("age_group").isNotNull()) \
        .groupBy("age_group", "occupation", "genre").agg(F.sum("count").alias("count"))
    best = (banded.groupBy("age_group", "occupation")
                  .agg(F.min(F.struct((-F.col("count")).alias("neg"), F.col("genre"))).alias("b"))
                  .select("age_group", "occupation", F.col("b.genre").alias("genre"),
                          (-F.col("b.neg")).alias("count")))
    if not include_empty:
        return best
    first_genre = seen.select(F.min("genre")).scalar()
    pairs = (seen.select("occupation").distinct()
                 .select(F.explode(age_labels()).alias("age_group"), "occupation"))
    return (pairs.join(best, ["age_group", "occupation"], "left")
                 .select("age_group", "occupation",
                         F.coalesce(F.col("genre"), first_genre).alias("genre"),
                         F.coalesce(F.col("count"), F.lit(0).cast("bigint")).alias("count")))


def top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    out = top_genre_per_group(t.ratings, t.users, t.movies)
    return publish(out, tables_dir, "top_genres")


def top_genres_nonempty(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_genre_per_group(t.ratings, t.users, t.movies, include_empty=False)


# ------------------------------------------------------------- similarity

def similar_titles(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                   anchor: str, top_n: int = TOP_N_SIMILAR) -> DataFrame:
    """The ``top_n`` titles most correlated with ``anchor`` (zero-filled
    Pearson over users); an unknown anchor gives no rows."""
    cells = user_title_cells(ratings, users, movies)
    corr = correlations_to_anchor(cells, anchor)
    ranked = top_k(corr, correlation_order(), top_n)
    return ranked.select("anchor", "rank", "title", "correlation")


def default_anchor(spark: SparkSession, tables_dir: str, item_id: int = 50) -> str | None:
    """Title of the given catalogue id (one row looked up by key)."""
    rows = (Tables(spark, tables_dir).movies.where(F.col("item_id") == item_id)
            .select("title").limit(1).collect())
    return rows[0]["title"] if rows else None


def similar_report_name(anchor: str) -> str:
    """Folder name of the similarity report for an anchor title."""
    from urllib.parse import quote
    return "similar_movies_" + quote(anchor, safe=" ()-_.,'&!")


def similar_movies(spark: SparkSession, tables_dir: str, anchor: str | None = None,
                   top_n: int = TOP_N_SIMILAR) -> DataFrame:
    t = Tables(spark, tables_dir)
    anchor = anchor if anchor is not None else default_anchor(spark, tables_dir)
    if anchor is None:
        return spark.createDataFrame([], "anchor string, rank int, title string, correlation double")
    out = similar_titles(t.ratings, t.users, t.movies, anchor, top_n)
    return publish(out, tables_dir, similar_report_name(anchor))


def user_title_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return user_title_cells(t.ratings, t.users, t.movies)


# ---------------------------------------------------------- enriched rows

def enrich(ratings: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating with its user's age, gender, occupation and age band, and
    its movie's title and genre list; rows without both matches drop out."""
    people = users.select("user_id", "age", "gender", "occupation",
                          age_group(F.col("age")).alias("age_group"))
    films = movies.select("item_id", "title", genre_list().alias("genres"))
    return (ratings.join(people, "user_id").join(films, "item_id")
                   .select("user_id", "item_id", "rating", "rated_at", "age", "gender",
                           "occupation", "age_group", "title", "genres"))


def enriched_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    path = job_path(spark, "tables", input_tag(tables_dir), run_tag(), "enriched_ratings")
    enrich(t.ratings, t.users, t.movies).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------ statistics

def movie_stats(ratings: DataFrame) -> DataFrame:
    """Per item over valid values: counts, distinct raters, mean, sample
    standard deviation, histogram and first/last rating time."""
    r = F.col("rating")
    return (ratings.where(valid_rating())
                   .groupBy("item_id")
                   .agg(F.count(F.lit(1)).alias("n_ratings"),
                        F.count_distinct("user_id").alias("n_users"),
                        F.avg(r).alias("mean_rating"),
                        F.stddev_samp(r).alias("stddev_rating"),
                        *[F.count(F.when(r == v, 1)).alias(f"n{v}") for v in range(1, 6)],
                        F.min("rated_at").alias("first_rated_at"),
                        F.max("rated_at").alias("last_rated_at")))


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_stats(Tables(spark, tables_dir).ratings)


def user_stats(ratings: DataFrame) -> DataFrame:
    """Per user over valid values: counts, items, mean, first/last time and
    distinct UTC days with a rating."""
    return (ratings.where(valid_rating())
                   .groupBy("user_id")
                   .agg(F.count(F.lit(1)).alias("n_ratings"),
                        F.count_distinct("item_id").alias("n_items"),
                        F.avg("rating").alias("mean_rating"),
                        F.min("rated_at").alias("first_rated_at"),
                        F.max("rated_at").alias("last_rated_at"),
                        F.count_distinct(utc_date(F.col("rated_at"))).alias("active_days")))


def user_activity_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_stats(Tables(spark, tables_dir).ratings)


def monthly_volume(ratings: DataFrame) -> DataFrame:
    """Valid ratings per UTC calendar month of their rating time."""
    return (ratings.where(valid_timed_rating())
                   .groupBy(utc_month(F.col("rated_at")).alias("month"))
                   .agg(F.count(F.lit(1)).alias("n_ratings"),
                        F.count_distinct("user_id").alias("n_users"),
                        F.count_distinct("item_id").alias("n_items"),
                        F.avg("rating").alias("mean_rating")))


def ratings_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_volume(Tables(spark, tables_dir).ratings)


def genre_year_trend(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Volume and mean rating per (year, genre).  Ratings are summed per
    (item, year) first, so the genre expansion sees aggregated rows."""
    per_item = (ratings.where(valid_timed_rating())
                       .groupBy("item_id", utc_year(F.col("rated_at")).alias("year"))
                       .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    return (per_item.join(movie_genres(movies), "item_id")
                    .groupBy("year", "genre")
                    .agg(F.sum("n").alias("n_ratings"), F.sum("s").alias("s"))
                    .select("year", "genre", "n_ratings",
                            (F.col("s") / F.col("n_ratings")).alias("mean_rating")))


def genre_trend_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return genre_year_trend(t.ratings, t.movies)


def best_per_genre(ratings: DataFrame, movies: DataFrame, k: int = 10,
                   min_users: int = MIN_RATERS) -> DataFrame:
    """Per genre, the k best-rated kept items (top_rated rules, no limit
    before the genre split)."""
    kept = item_rating_stats(ratings).where(F.col("n_users") > min_users)
    films = movies.select("item_id", "title", F.explode(genre_list()).alias("genre"))
    joined = kept.join(films, "item_id")
    ranked = ordered_rank(joined, ["genre"],
                          [F.col("mean_rating").desc_nulls_last(), F.col("item_id").asc()], k)
    return ranked.select("genre", "rank", "item_id", "title", "mean_rating", "n_users")


def top_rated_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return best_per_genre(t.ratings, t.movies)


def demographic_means(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Mean valid rating per (age band, exact gender)."""
    people = (users.select("user_id", age_group(F.col("age")).alias("age_group"), "gender")
                   .where(F.col("age_group").isNotNull() & F.col("gender").isNotNull()))
    return (ratings.where(valid_rating()).select("user_id", "rating")
                   .join(people, "user_id")
                   .groupBy("age_group", "gender")
                   .agg(F.count(F.lit(1)).alias("n_ratings"),
                        F.count_distinct("user_id").alias("n_users"),
                        F.avg("rating").alias("mean_rating")))


def mean_rating_by_demographic(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return demographic_means(t.ratings, t.users)


def genre_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per (user, genre): genre rows, their share of the user's genre rows
    and their mean rating."""
    per_pair = (ratings.where(valid_rating())
                       .groupBy("user_id", "item_id")
                       .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")))
    per_genre = (per_pair.join(movie_genres(movies), "item_id")
                         .groupBy("user_id", "genre")
                         .agg(F.sum("n").alias("n_rows"), F.sum("s").alias("s")))
    totals = per_genre.groupBy("user_id").agg(F.sum("n_rows").alias("total"))
    return (per_genre.join(totals, "user_id")
                     .select("user_id", "genre", "n_rows",
                             (F.col("n_rows") / F.col("total")).alias("share"),
                             (F.col("s") / F.col("n_rows")).alias("mean_rating")))


def user_genre_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return genre_profile(t.ratings, t.movies)


def best_per_age_group(ratings: DataFrame, users: DataFrame, movies: DataFrame,
                       k: int = 10, min_users: int = MIN_RATERS) -> DataFrame:
    """Per age band, the k best-rated items among those with more than
    ``min_users`` distinct raters of that band."""
    people = (users.select("user_id", age_group(F.col("age")).alias("age_group"))
                   .where(F.col("age_group").isNotNull()))
    stats = (ratings.select("user_id", "item_id", "rating").join(people, "user_id")
                    .groupBy("age_group", "item_id")
                    .agg(F.count_distinct("user_id").alias("n_users"),
                         F.avg("rating").alias("mean_rating"))
                    .where(F.col("n_users") > min_users))
    joined = stats.join(movies.select("item_id", "title"), "item_id")
    ranked = ordered_rank(joined, ["age_group"],
                          [F.col("mean_rating").desc_nulls_last(), F.col("item_id").asc()], k)
    return ranked.select("age_group", "rank", "item_id", "title", "mean_rating", "n_users")


def top_rated_by_age_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return best_per_age_group(t.ratings, t.users, t.movies)


def age_spread(users: DataFrame) -> DataFrame:
    """Users per (occupation, age band or 'other') and their share."""
    counts = (users.where(F.col("occupation").isNotNull())
                   .groupBy("occupation",
                            F.coalesce(age_group(F.col("age")), F.lit("other")).alias("age_group"))
                   .agg(F.count(F.lit(1)).alias("n_users")))
    totals = counts.groupBy("occupation").agg(F.sum("n_users").alias("total"))
    return (counts.join(totals, "occupation")
                  .select("occupation", "age_group", "n_users",
                          (F.col("n_users") / F.col("total")).alias("share")))


def age_groups_by_occupation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return age_spread(Tables(spark, tables_dir).users)


def titles_shared(movies: DataFrame) -> DataFrame:
    """Titles carried by two or more catalogue ids, with the ids ascending."""
    return (movies.where(F.col("title").isNotNull())
                  .groupBy("title")
                  .agg(F.count(F.lit(1)).alias("n_items"),
                       F.array_sort(F.collect_list("item_id")).alias("item_ids"))
                  .where(F.col("n_items") >= 2))


def shared_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titles_shared(Tables(spark, tables_dir).movies)


def genre_coverage(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """All 19 genres: movies with the flag, how many are rated, and their
    rating rows.  Ratings are reduced to one count per item first."""
    per_item = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    per_genre = (movie_genres(movies).join(per_item, "item_id", "left")
                                     .groupBy("genre")
                                     .agg(F.count(F.lit(1)).alias("n_movies"),
                                          F.count("n").alias("n_rated"),
                                          F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings")))
    names = per_genre.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(n) for n in GENRE_NAMES])).alias("genre"))
    zero = F.lit(0).cast("bigint")
    return (names.join(per_genre, "genre", "left")
                 .select("genre",
                         F.coalesce("n_movies", zero).alias("n_movies"),
                         F.coalesce("n_rated", zero).alias("n_rated"),
                         F.coalesce("n_ratings", zero).cast("bigint").alias("n_ratings")))


def movies_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return genre_coverage(t.ratings, t.movies)


def never_rated(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue rows that no rating row refers to."""
    return (movies.select("item_id", "title", "release_date")
                  .join(ratings.select("item_id"), "item_id", "left_anti"))


def unrated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return never_rated(t.movies, t.ratings)


def export_ratings_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings handed off as JSON Lines and read back with the schema."""
    path = job_path(spark, "handoff", input_tag(tables_dir), run_tag(), "ratings_json")
    return stage_json(Tables(spark, tables_dir).ratings, path, RATINGS)


# ------------------------------------------------------------ report run

REPORT_NAMES = ("mean_age_by_occupation", "top_20_movies", "top_genres", "similar_movies")


def count_csv_report(spark: SparkSession, path: str) -> int:
    """Rows held by a report folder written by :func:`write_csv_report`."""
    return (spark.read.option("header", True).option("multiLine", True)
            .option("escape", '"').csv(path).count())


def movie_report_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rating job: the four reports, each written on its own, then one
    (report, row_count) row per report.

    Each report is an independent plan writing its own folder, so a failure
    in one leaves the others' output intact; the summary is returned only
    when all four writes succeeded.  Row counts are read back from the
    written folders.
    """
    root = job_path(spark, "reports", input_tag(tables_dir))
    t = Tables(spark, tables_dir)
    anchor = default_anchor(spark, tables_dir)
    runs = {
        "mean_age_by_occupation": lambda: mean_age(t.users),
        "top_20_movies": lambda: top_rated(t.ratings, t.movies),
        "top_genres": lambda: top_genre_per_group(t.ratings, t.users, t.movies),
        "similar_movies": lambda: (
            similar_titles(t.ratings, t.users, t.movies, anchor) if anchor is not None
            else spark.createDataFrame([], "anchor string, rank int, title string, "
                                           "correlation double")),
    }
    folders = {"similar_movies": similar_report_name(anchor or "")}
    counts, failures = {}, {}
    for name in REPORT_NAMES:
        path = f"{root}/{folders.get(name, name)}"
        try:
            write_csv_report(runs[name](), path)
            counts[name] = count_csv_report(spark, path)
        except Exception as exc:  # each report stands alone
            failures[name] = exc
    if failures:
        raise RuntimeError(f"reports failed: {sorted(failures)}") from next(iter(failures.values()))
    return spark.createDataFrame([(n, counts[n]) for n in REPORT_NAMES],
                                 "report string, row_count bigint")
