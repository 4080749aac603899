"""Sinks: CSV reports, the JSON Lines hand-off, and a versioned table store.

The versioned store gives plain Parquet folders an atomic "replace" without a
table format: each write goes to a new ``v<N>`` folder, Spark's job commit
writes ``_SUCCESS`` last, and readers take the highest version that has the
marker.  A folder left behind by a stopped job has no marker and is skipped;
the next write takes a higher number, so it never reuses a partial folder.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

VERSION_RE = re.compile(r"^v(\d{8})$")


def write_csv_report(df: DataFrame, path: str) -> str:
    """Write a report as CSV with a header, replacing earlier output.

    Quotes are escaped by doubling, and leading/trailing blanks are kept, so
    values survive a round trip through any CSV reader.
    """
    (df.write.mode("overwrite")
       .option("header", True)
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))
    return path


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back.

    Used where a plan reads one intermediate result several times: the
    result is computed once, and the lineage is cut at a shared folder
    (a lost executor then costs a re-read, not a recomputation).
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_json(df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Hand a table off as JSON Lines and read it back with a declared schema.

    Timestamps are written with microseconds and an explicit offset so the
    read-back equals the source to the microsecond; nulls stay nulls.
    """
    ts_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    (df.write.mode("overwrite")
       .option("timestampFormat", ts_format)
       .option("ignoreNullFields", False)
       .json(path))
    return (df.sparkSession.read.schema(schema)
            .option("timestampFormat", ts_format)
            .option("mode", "FAILFAST")
            .json(path))


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path as a Hadoop object."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def list_versions(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """All version folders under ``root`` as (number, committed)."""
    fs, jroot = hadoop_fs(spark, root)
    if not fs.exists(jroot):
        return []
    jvm = spark.sparkContext._jvm
    out = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        m = VERSION_RE.match(name)
        if status.isDirectory() and m:
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            out.append((int(m.group(1)), bool(fs.exists(marker))))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> int | None:
    committed = [v for v, ok in list_versions(spark, root) if ok]
    return committed[-1] if committed else None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:08d}"


def read_latest(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame | None:
    """The newest committed version, or None when the store is empty."""
    v = latest_version(spark, root)
    if v is None:
        return None
    return spark.read.schema(schema).parquet(version_path(root, v))


def write_version(df: DataFrame, root: str, version: int | None = None) -> int:
    """Write ``df`` as a new committed version and return its number.

    With ``version`` given (a streaming batch id, say) the same folder is
    rewritten on a replay, which makes the write idempotent.
    """
    spark = df.sparkSession
    if version is None:
        existing = [v for v, _ in list_versions(spark, root)]
        version = (existing[-1] + 1) if existing else 1
    df.write.mode("overwrite").parquet(version_path(root, version))
    return version
