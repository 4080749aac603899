"""Catalogue feeds and dataset release archives.

* ``load_catalogue_feed``: raw Latin-1 feed lines -> typed catalogue rows,
  with a quarantine table for lines that cannot be used;
* ``upsert_catalogue``: newest feed line per id replaces the catalogue row,
  committed as a new table version;
* ``list_archive_members`` / ``ingest_rating_archives``: unpack release
  archives into per-archive users, ratings and items tables;
* ``archive_top_rated_movies``: the top-rated report for every archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsreel.operators.relational import ordered_rank, pick_by
from newsreel.plans.ratings import MIN_RATERS, TOP_N_MOVIES
from newsreel.schemas import MOVIE_COLUMNS, MOVIES
from newsreel.session import input_tag, job_path, run_tag
from newsreel.sources.archives import archive_members, expand_archives, member_base
from newsreel.sources.delimited import (decode_latin1, drop_trailing_cr, parse_catalogue_lines,
                                        parse_rating_lines, parse_user_lines)
from newsreel.sources.sinks import materialize, version_path, write_version
from newsreel.sources.tables import Tables

FEED_COLUMNS = ["file_name", "line_no", *MOVIE_COLUMNS]


def parse_feed(movie_lines: DataFrame) -> DataFrame:
    """Decode feed lines (Latin-1, one trailing CR removed) and parse them;
    every line keeps a ``status``."""
    text = drop_trailing_cr(decode_latin1(F.col("line")))
    return parse_catalogue_lines(movie_lines.select("file_name", "line_no", text.alias("text")))


def feed_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "ok").select(*FEED_COLUMNS)


def feed_quarantine(parsed: DataFrame) -> DataFrame:
    """Non-empty lines that give no row, with the reason."""
    return (parsed.where(~F.col("status").isin("ok", "empty"))
                  .select("file_name", "line_no", F.col("status").alias("reason")))


def load_catalogue_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_feed(Tables(spark, tables_dir).movie_lines)
    root = job_path(spark, "tables", input_tag(tables_dir), run_tag())
    feed_rows(parsed).write.mode("overwrite").parquet(f"{root}/catalogue_feed")
    feed_quarantine(parsed).write.mode("overwrite").parquet(f"{root}/catalogue_feed_quarantine")
    return spark.read.parquet(f"{root}/catalogue_feed")


def newest_per_item(feed: DataFrame) -> DataFrame:
    """The last feed row per item id in (file_name, line_no) order."""
    return pick_by(["item_id"], F.struct("file_name", "line_no"), MOVIE_COLUMNS[1:], feed)


def merge_catalogue(movies: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed rows replace catalogue rows with the same id in all columns
    (nulls included) or are added; other catalogue rows stay."""
    newest = newest_per_item(feed).select(*MOVIE_COLUMNS)
    kept = movies.select(*MOVIE_COLUMNS).join(newest.select("item_id"), "item_id", "left_anti")
    return kept.unionByName(newest)


def upsert_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    merged = merge_catalogue(t.movies, feed_rows(parse_feed(t.movie_lines)))
    root = job_path(spark, "stores", input_tag(tables_dir), "catalogue")
    version = write_version(merged, root)
    return spark.read.schema(MOVIES).parquet(version_path(root, version))


def catalogue_versions(movies: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of each catalogue row: the row of ``movies``, then the states
    that feed lines gave it, in (file_name, line_no) order.

    A state equal to the one before it makes no version.  ``changed`` lists the
    columns that differ from the version before; ``file_name`` and ``line_no`` name
    the line that made the version, and are null for the row of ``movies``.
    """
    states = movies.select(*MOVIE_COLUMNS).unionByName(feed.select(*FEED_COLUMNS), allowMissingColumns=True)
    own = Window.partitionBy("item_id").orderBy(F.col("file_name").asc_nulls_first(), "line_no")
    values = MOVIE_COLUMNS[1:]
    before = F.lag(F.struct(F.lit(True).alias("known"), *values)).over(own)
    differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in values]))
    none = F.array().cast("array<string>")
    versions = (states.withColumn("before", before)
                .withColumn("changed", F.when(F.col("before").isNull(), none).otherwise(differing))
                .where(F.col("before").isNull() | (F.size("changed") > 0)))
    return versions.select("item_id", F.row_number().over(own).alias("version"), "file_name", "line_no", "changed",
                           F.lead(F.lit(1)).over(own).isNull().alias("is_current"), *values)


def catalogue_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versions of all catalogue rows, committed as a new version of the history table."""
    t = Tables(spark, tables_dir)
    history = catalogue_versions(t.movies, feed_rows(parse_feed(t.movie_lines)))
    root = job_path(spark, "stores", input_tag(tables_dir), "catalogue_history")
    return spark.read.parquet(version_path(root, write_version(history, root)))


# ------------------------------------------------------------- archives

def list_archive_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_members(Tables(spark, tables_dir).rating_archives)


def ingest_archives(archives: DataFrame, out_root: str) -> dict[str, DataFrame]:
    """Write each archive's users, ratings and items, and the names of those that
    can't be opened (``unreadable``), as tables under ``out_root``.

    Users and items carry the ``member`` and ``line_no`` that they come from.
    The archives are unpacked once: their member lines are written as an
    intermediate table, which also cuts the lineage before parsing.
    """
    staged = materialize(expand_archives(archives, ["u.user", "u.data", "u.item"]), f"{out_root}/archive_lines")
    text = drop_trailing_cr(decode_latin1(F.col("line")))
    lines = staged.select("archive_name", "member", "line_no", member_base().alias("base"), text.alias("text"))
    of = lambda base: lines.where(F.col("base") == base).drop("base")
    tables = {
        "users": parse_user_lines(of("u.user")),
        "ratings": parse_rating_lines(of("u.data").where(F.col("text") != "")),
        "items": parse_catalogue_lines(of("u.item")).where(F.col("status") == "ok")
                 .select("archive_name", "member", "line_no", *MOVIE_COLUMNS),
        "unreadable": archive_members(archives).where(~F.col("readable")).select("archive_name"),
    }
    return {name: materialize(table, f"{out_root}/archive_{name}") for name, table in tables.items()}


def ingest_rating_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_path(spark, "tables", input_tag(tables_dir), run_tag(), "archives")
    tables = ingest_archives(Tables(spark, tables_dir).rating_archives, root)
    return tables["ratings"].select(
        "archive_name", "member", "user_id", "item_id", "rating", "rated_at")


def top_rated_per_archive(ratings: DataFrame, items: DataFrame, k: int = TOP_N_MOVIES,
                          min_users: int = MIN_RATERS) -> DataFrame:
    """The top-rated rules applied within each archive: threshold, top k by
    mean (ties to lower id), limit before the join to that archive's items."""
    stats = (ratings.groupBy("archive_name", "item_id")
                    .agg(F.count_distinct("user_id").alias("n_users"),
                         F.avg("rating").alias("mean_rating"))
                    .where(F.col("n_users") > min_users))
    # A catalogue may list an id twice; the first title by name stands for it.
    titles = items.groupBy("archive_name", "item_id").agg(F.min("title").alias("title"))
    best = ordered_rank(stats, ["archive_name"],
                        [F.col("mean_rating").desc_nulls_last(), F.col("item_id").asc()], k)
    return (best.join(titles, ["archive_name", "item_id"])
                .select("archive_name", "rank", "item_id", "mean_rating", "title"))


def archive_top_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = job_path(spark, "tables", input_tag(tables_dir), run_tag(), "archives")
    tables = ingest_archives(Tables(spark, tables_dir).rating_archives, root)
    out = materialize(top_rated_per_archive(tables["ratings"], tables["items"]), f"{root}/top_rated")
    path = job_path(spark, "reports", input_tag(tables_dir), "archive_top_rated_movies")
    (out.write.mode("overwrite").partitionBy("archive_name")
        .option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False).csv(path))
    return out
