"""The text of article pages, parsed once and kept for all jobs.

Parsing HTML is the dearest step of the article jobs, and most of them read the
same pages.  Parsed text is stored under a hash of the page, so a page is parsed
when it is first seen or when its content or the parser changes, and not again.
"""

from __future__ import annotations

import hashlib
import inspect

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsreel.functions import html, text
from newsreel.operators.relational import spread
from newsreel.session import job_path, run_tag, ship_package
from newsreel.sources.sinks import hadoop_fs, materialize

STORED = "page string, site string, title string, content string, n_containers int"
#: Texts of another parser are never read: its code is part of the store's name.
PARSER = hashlib.sha1((inspect.getsource(html) + inspect.getsource(text)).encode()).hexdigest()[:10]


def store_path(spark: SparkSession) -> str:
    return job_path(spark, "stores", f"page_texts-{PARSER}")


def stored_texts(spark: SparkSession) -> DataFrame:
    """(page, site, title, content, n_containers), one row per parsed page and site profile.

    Two jobs that ran together may both have stored a page; one copy is returned.
    """
    fs, path = hadoop_fs(spark, store_path(spark))
    if not fs.exists(path):
        return spark.createDataFrame([], STORED)
    return spark.read.schema(STORED).parquet(store_path(spark)).dropDuplicates(["page", "site"])


def parse(pages: DataFrame) -> DataFrame:
    """Title (white space collapsed, or null), cleaned body and number of body
    containers of each page (page, site, html)."""
    ship_package(pages.sparkSession)
    found = pages.select("page", "site", html.article_parts_udf(F.col("html"), F.nullif("site", F.lit(""))).alias("parts"))
    return found.select("page", "site", text.collapse_whitespace(F.col("parts.title_raw")).alias("title"),
                        text.clean_text(F.col("parts.body_raw")).alias("content"), F.col("parts.n_containers").alias("n_containers"))


def with_text(pages: DataFrame, source_col: str = "source") -> DataFrame:
    """``pages`` (page_id, html and a site profile) with ``title``, ``content`` and ``n_containers``.

    Pages that the store lacks are parsed and added to it before this returns.
    Only hashes and ids decide which; the pages themselves are read for those alone.
    """
    spark = pages.sparkSession
    site = F.coalesce(source_col, F.lit(""))
    keys = materialize(pages.select("page_id", site.alias("site"), F.coalesce(F.md5("html"), F.lit("")).alias("page")).distinct(),
                       job_path(spark, "tables", f"page-hashes-{run_tag()}"))
    new = (keys.groupBy("page", "site").agg(F.min("page_id").alias("page_id"))
               .join(stored_texts(spark).select("page", "site"), ["page", "site"], "left_anti"))
    if not new.isEmpty():
        chosen = pages.select("page_id", site.alias("site"), "html").join(new, ["page_id", "site"])
        parse(spread(chosen, "page")).write.mode("append").parquet(store_path(spark))
    texts = keys.join(stored_texts(spark), ["page", "site"]).drop("page")
    return pages.withColumn("site", site).join(texts, ["page_id", "site"]).drop("site")
