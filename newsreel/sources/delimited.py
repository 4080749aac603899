"""Delimited text: the users, ratings and catalogue file layouts.

Lines are parsed with Spark expressions (split, try_cast), never with a
Python loop, so parsing runs inside whole-stage code generation.  The same
parsers serve files on disk, lines stored in a table, and members unpacked
from archives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsreel.schemas import GENRE_COLUMNS, MOVIE_TEXT_COLUMNS

CATALOGUE_FIELDS = 24


def decode_latin1(col: Column) -> Column:
    """Bytes to text, one character per byte."""
    return F.decode(col, "ISO-8859-1")


def drop_trailing_cr(col: Column) -> Column:
    """Remove one trailing carriage return (``\\z`` is the end of input)."""
    return F.regexp_replace(col, "\r\\z", "")


def parse_catalogue_lines(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Parse catalogue-layout text lines.

    Returns the input columns plus ``n_fields``, ``status`` ('ok', 'empty',
    'too_many_fields', 'bad_item_id', 'bad_flag') and the 24 typed fields.
    Lines with fewer than 24 fields are padded with nulls; an empty field is
    null; other text is kept as is.
    """
    text = F.col(text_col)
    typed = (lines.withColumn("_parts", F.split(text, r"\|", -1))
                  .withColumn("n_fields", F.size("_parts")))
    raw = [F.get(F.col("_parts"), i) for i in range(CATALOGUE_FIELDS)]
    typed = typed.select("*", *[F.when(v != "", v).alias(f"_f{i}") for i, v in enumerate(raw)])
    item_id = F.expr("try_cast(_f0 as bigint)")
    flags_bad = None
    for i in range(5, CATALOGUE_FIELDS):
        bad = F.col(f"_f{i}").isNotNull() & F.expr(f"try_cast(_f{i} as int)").isNull()
        flags_bad = bad if flags_bad is None else flags_bad | bad
    status = (F.when(text == "", "empty")
               .when(F.col("n_fields") > CATALOGUE_FIELDS, "too_many_fields")
               .when(item_id.isNull(), "bad_item_id")
               .when(flags_bad, "bad_flag")
               .otherwise("ok"))
    out = typed.select(
        *[c for c in typed.columns if not c.startswith("_")],
        status.alias("status"), item_id.alias("item_id"),
        *[F.col(f"_f{i}").alias(c) for i, c in enumerate(MOVIE_TEXT_COLUMNS, start=1)],
        *[F.expr(f"try_cast(_f{i} as int)").alias(c)
          for i, c in enumerate(GENRE_COLUMNS, start=5)])
    return out


def parse_user_lines(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Pipe-separated id, age, gender, occupation, zip code (zip kept as
    text).  Lines whose id is not an integer are dropped, and so are those whose
    age is neither empty nor an integer."""
    parts = F.split(F.col(text_col), r"\|", -1)
    return (lines.withColumn("_p", parts)
                 .select(*[c for c in lines.columns if c != text_col],
                         F.expr("try_cast(get(_p, 0) as bigint)").alias("user_id"),
                         F.expr("try_cast(get(_p, 1) as int)").alias("age"),
                         F.expr("coalesce(get(_p, 1), '') = ''").alias("_empty"),
                         F.expr("nullif(get(_p, 2), '')").alias("gender"),
                         F.expr("nullif(get(_p, 3), '')").alias("occupation"),
                         F.expr("nullif(get(_p, 4), '')").alias("zip_code"))
                 .where(F.col("user_id").isNotNull() & (F.col("age").isNotNull() | F.col("_empty")))
                 .drop("_empty"))


# Epoch seconds of the first and last second that a timestamp can show.
TIME_RANGE = (-62_135_596_800, 253_402_300_799)


def parse_rating_lines(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Tab-separated user id, item id, rating, epoch seconds.  Only lines of
    exactly four integer fields are kept, with a rating that fits an int and a
    time in the years 1 to 9999; the time becomes a UTC timestamp."""
    parts = F.split(F.col(text_col), "\t", -1)
    ints = [F.expr(f"try_cast(get(_p, {i}) as bigint)") for i in range(4)]
    keep = (F.size("_p") == 4)
    for v in ints:
        keep = keep & v.isNotNull()
    keep = keep & F.expr("try_cast(get(_p, 2) as int)").isNotNull()
    keep = keep & ints[3].between(*TIME_RANGE)
    return (lines.withColumn("_p", parts).where(keep)
                 .select(*[c for c in lines.columns if c != text_col],
                         ints[0].alias("user_id"), ints[1].alias("item_id"),
                         F.expr("try_cast(get(_p, 2) as int)").alias("rating"),
                         F.timestamp_seconds(ints[3]).alias("rated_at")))


def read_text_lines(spark: SparkSession, path: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """Whole lines of a text file in any charset, as column ``text``.

    The CSV reader is used only for its charset support: a NUL separator
    and no quote character keep each line in one field.
    """
    return (spark.read.option("encoding", encoding).option("sep", "\u0000")
            .option("quote", "").option("escape", "").option("header", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", None).option("emptyValue", "")
            .schema("text string").csv(path)
            .select(F.coalesce(F.col("text"), F.lit("")).alias("text")))


def read_users(spark: SparkSession, path: str) -> DataFrame:
    """Scan a pipe-delimited users file (no header)."""
    return parse_user_lines(read_text_lines(spark, path))


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Scan a tab-delimited ratings file (no header, epoch seconds)."""
    return parse_rating_lines(read_text_lines(spark, path))


def read_items(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Latin-1 catalogue file: over-long lines skipped, short ones
    padded, unparseable ids dropped."""
    parsed = parse_catalogue_lines(read_text_lines(spark, path))
    return parsed.where(F.col("status") == "ok").select("item_id", *MOVIE_TEXT_COLUMNS,
                                                        *GENRE_COLUMNS)
