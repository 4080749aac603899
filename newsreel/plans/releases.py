"""The rating job from its raw files on, for every stored release at once.

A release is a zip archive with its own users, ratings and catalogue, whose ids
mean nothing outside it.  All releases go through the same four reports
together: every join and aggregate has the archive's name in its key, so a
thousand small releases cost one plan, and one huge release is spread over tasks
like any other table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsreel.functions.demographics import age_group, age_labels, genre_list
from newsreel.operators.relational import ordered_rank, pick_by
from newsreel.operators.similarity import correlation_order, pearson
from newsreel.plans.catalogue import ingest_archives, top_rated_per_archive
from newsreel.plans.ratings import TOP_N_SIMILAR
from newsreel.schemas import MOVIE_COLUMNS, USERS
from newsreel.session import input_tag, job_path, run_tag
from newsreel.sources.sinks import materialize
from newsreel.sources.tables import Tables

RELEASE = "archive_name"
ANCHOR_ITEM = 50


def last_lines(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row for each ``key`` of a release: that of its last line."""
    return pick_by([RELEASE, key], F.struct("member", "line_no"), [c for c in columns if c != key], rows)


def mean_ages(users: DataFrame) -> DataFrame:
    """Mean age for each occupation of each release."""
    return (users.where(F.col("occupation").isNotNull()).groupBy(RELEASE, "occupation")
                 .agg(F.avg("age").alias("mean_age")))


def top_genres_of_releases(ratings: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """For each release, age band and occupation, the genre with most rating rows.

    A band without rows for an occupation gets the release's first genre, with 0.
    Ratings are counted per item before genres multiply the rows.
    """
    people = users.select(RELEASE, "user_id", age_group(F.col("age")).alias("age_group"), "occupation") \
                  .where(F.col("occupation").isNotNull())
    per_item = (ratings.join(people, [RELEASE, "user_id"]).groupBy(RELEASE, "item_id", "age_group", "occupation")
                       .agg(F.count(F.lit(1)).alias("n")))
    counts = (per_item.join(items.select(RELEASE, "item_id", F.explode(genre_list()).alias("genre")), [RELEASE, "item_id"])
                      .groupBy(RELEASE, "age_group", "occupation", "genre").agg(F.sum("n").alias("count")))
    best = (counts.groupBy(RELEASE, "age_group", "occupation")
                  .agg(F.min(F.struct((-F.col("count")).alias("fewest"), "genre")).alias("best"), F.min("genre").alias("first")))
    domain = (best.groupBy(RELEASE, "occupation").agg(F.min("first").alias("first"))
                  .select(RELEASE, "occupation", F.min("first").over(Window.partitionBy(RELEASE)).alias("first_genre"),
                          F.explode(age_labels()).alias("age_group")))
    return (domain.join(best, [RELEASE, "age_group", "occupation"], "left")
                  .select(RELEASE, "age_group", "occupation", F.coalesce("best.genre", "first_genre").alias("genre"),
                          F.coalesce(-F.col("best.fewest"), F.lit(0)).alias("count")))


def similar_titles_of_releases(ratings: DataFrame, users: DataFrame, items: DataFrame, work: str,
                               anchor_item: int = ANCHOR_ITEM, top_n: int = TOP_N_SIMILAR) -> DataFrame:
    """For each release, the titles most correlated with that of ``anchor_item``.

    Cells are zero-filled means of (user, title), as for a single catalogue.  Each
    cell meets its user's cell of the anchor, if any, so one aggregate gives all
    sums.  They are written under ``work``, because three steps read them.
    """
    titled = items.where(F.col("title").isNotNull()).select(RELEASE, "item_id", "title")
    anchors = titled.where(F.col("item_id") == anchor_item).select(RELEASE, F.col("title").alias("anchor"))
    cells = materialize(
        ratings.where(F.col("rating").isNotNull()).join(users.select(RELEASE, "user_id"), [RELEASE, "user_id"], "left_semi")
               .join(titled, [RELEASE, "item_id"]).groupBy(RELEASE, "user_id", "title").agg(F.avg("rating").alias("x")),
        f"{work}/release_cells")
    own = (cells.join(anchors, RELEASE).where(F.col("title") == F.col("anchor"))
                .select(RELEASE, "user_id", F.col("x").alias("ax")))
    sums = (cells.join(own, [RELEASE, "user_id"], "left").groupBy(RELEASE, "title")
                 .agg(F.sum("x").alias("sx"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
                      F.coalesce(F.sum(F.col("x") * F.col("ax")), F.lit(0.0)).alias("sxy")))
    of_anchor = (sums.join(anchors, RELEASE).where(F.col("title") == F.col("anchor"))
                     .select(RELEASE, "anchor", F.col("sx").alias("ax"), F.col("sxx").alias("axx")))
    raters = cells.groupBy(RELEASE).agg(F.count_distinct("user_id").cast("double").alias("n"))
    r = pearson(*map(F.col, ("n", "ax", "axx", "sx", "sxx", "sxy")))
    others = sums.join(of_anchor, RELEASE).where(F.col("title") != F.col("anchor")).join(raters, RELEASE)
    return ordered_rank(others.select(RELEASE, "title", r.alias("correlation")), [RELEASE], correlation_order(), top_n)


def reports_of_releases(archives: DataFrame, work: str) -> DataFrame:
    """(archive_name, report, label, detail, value): the rows of four reports of each release.

    ``mean_age_by_occupation`` has an occupation and its mean age; ``top_20_movies``
    an item id, title and mean rating; ``top_genres`` ``age band|occupation``, genre
    and count; ``similar_movies`` a title and its correlation with the title of item
    50.  Where an id repeats in a release's users or items, its last line counts.
    Releases that can't be opened have no rows; they are listed under ``work``.
    """
    tables = ingest_archives(archives, work)
    users = materialize(last_lines(tables["users"], "user_id", USERS.fieldNames()), f"{work}/release_users")
    items = materialize(last_lines(tables["items"], "item_id", MOVIE_COLUMNS), f"{work}/release_items")
    ratings = tables["ratings"]
    row = lambda df, report, label, detail, value: df.select(
        RELEASE, F.lit(report).alias("report"), label.cast("string").alias("label"), detail.cast("string").alias("detail"),
        value.cast("double").alias("value"))
    c = F.col
    return (row(mean_ages(users), "mean_age_by_occupation", c("occupation"), F.lit(None), c("mean_age"))
            .unionByName(row(top_rated_per_archive(ratings, items), "top_20_movies", c("item_id"), c("title"), c("mean_rating")))
            .unionByName(row(top_genres_of_releases(ratings, users, items), "top_genres",
                             F.concat("age_group", F.lit("|"), "occupation"), c("genre"), c("count")))
            .unionByName(row(similar_titles_of_releases(ratings, users, items, work), "similar_movies",
                             c("title"), F.lit(None), c("correlation"))))


def release_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four reports of every stored release, also written as CSV, a folder for
    each release and report."""
    work = job_path(spark, "tables", input_tag(tables_dir), run_tag(), "releases")
    out = materialize(reports_of_releases(Tables(spark, tables_dir).rating_archives, work), f"{work}/reports")
    (out.repartition(RELEASE, "report").write.mode("overwrite").partitionBy(RELEASE, "report")
        .option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(job_path(spark, "reports", input_tag(tables_dir), "releases")))
    return out
