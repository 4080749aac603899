"""Read the project's Parquet tables with their declared schemas."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from newsreel.schemas import TABLES
from newsreel.session import ship_package
from newsreel.sources.sinks import hadoop_fs


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (no inference).

    Filters and projections applied later reach the Parquet scan as pushed
    filters and a pruned read schema.
    """
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_table_or_empty(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table that a job creates on its first run: empty as long as it's missing."""
    fs, path = hadoop_fs(spark, table_path(tables_dir, name))
    return read_table(spark, tables_dir, name) if fs.exists(path) else spark.createDataFrame([], TABLES[name])


def table_version(spark: SparkSession, tables_dir: str, name: str) -> str:
    """A tag that changes whenever the table's files are replaced or added to."""
    fs, path = hadoop_fs(spark, table_path(tables_dir, name))
    if not fs.exists(path):
        return "missing"
    files = fs.listStatus(path)
    seen = sorted((f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in files)
    return hashlib.sha1(repr(seen).encode()).hexdigest()[:10]


class Tables:
    """Lazy accessor: ``Tables(spark, dir).ratings`` scans ratings.parquet."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        ship_package(spark)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
