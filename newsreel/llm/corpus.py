"""What the corpus operators share: reading, word rules, slicing and keys."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsreel.session import job_path, run_tag, ship_package

#: Bytes of text that one numpy or Python step works on at a time.
SLICE_BYTES = 4 << 20
#: Text per group of documents that is processed together (see ``group_of``).
GROUP_BYTES = 24 << 20


#: Rows per Arrow batch: documents are long, and a batch is held in memory twice.
BATCH_ROWS = 1000


def prepare(spark: SparkSession) -> None:
    """Send the package to the Python workers, and texts in batches of a few MB."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def read_corpus(spark: SparkSession, tables_dir: str, name: str = "documents") -> DataFrame:
    """One Parquet table of ``tables_dir``."""
    prepare(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder of this run under the shared work folder."""
    return job_path(spark, "llm", f"{name}-{run_tag()}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage there: a lost executor costs a re-read, and Spark knows
    the size of the table when it plans the joins that follow.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder, which Spark may know as s3a."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def slices(batch: pa.RecordBatch, sizes: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices whose ``sizes`` (one a row) add up to ``most`` at most.

    A row is never cut: one larger than ``most`` is a slice of its own.
    """
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices of at most ``most`` bytes of text, or of one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        yield from slices(batch, sizes.to_numpy(zero_copy_only=False), most)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts as UTF-8 bytes; null becomes the empty text."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def group_count(docs: DataFrame, text_col: str) -> int:
    """How many groups of about ``GROUP_BYTES`` of text the table makes."""
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return max(1, -(-total // GROUP_BYTES))


def group_of(id_col: str, text_col: str, groups: int) -> Column:
    """Deals documents evenly into ``groups`` by their content.

    The group follows from the row itself, so any task that reads the row
    again finds the same group.  Copies have other ids and so spread; rows
    equal in id and text share a group.
    """
    mixed = F.xxhash64(F.col(id_col), F.octet_length(text_col), F.substring(text_col, 1, 64))
    return F.pmod(mixed, F.lit(groups)).cast("int")
