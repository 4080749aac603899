"""Write pages as WARC files, and read records back.

Files are compressed record by record, as is customary, so a record can be read
on its own and damage to one leaves the others readable.  Each task writes the
rows it reads to files of its own; nothing is shuffled.  A catalogue, a Parquet
table written by Spark's commit protocol, names the files that count, so a task
that runs twice does no harm.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsreel.llm.corpus import BATCH_ROWS, SLICE_BYTES, file_system, prepare

#: Stored bytes after which a new file is begun.
FILE_BYTES = 64 << 20
#: Bytes unpacked in one step.
STEP_BYTES = 64 << 10
#: What every compressed record begins with.
MEMBER = b"\x1f\x8b\x08"
RECORD_ID = re.compile(rb"^WARC-Record-ID: *<([^>\r\n]*)>", re.MULTILINE | re.IGNORECASE)


def warc_record(name: Column, url: Column, body: Column, date: Column) -> Column:
    """One WARC record of a web page, as bytes.

    ``name`` is a URI that identifies the record, ``date`` an ISO 8601 time in UTC.
    Line breaks in a URL are escaped; nulls are empty.
    """
    text = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    line = lambda c: F.replace(F.replace(text(c), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <"), line(name),
                    F.lit(">\r\nWARC-Date: "), line(date), F.lit("\r\nWARC-Target-URI: "), line(url),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(text(body)).cast("string"),
                    F.lit("\r\n\r\n"), text(body), F.lit("\r\n\r\n")).cast("binary")


def write_pages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                date: str | None = None) -> None:
    """Write every page as a record named ``urn:page:`` and its id to a new ``folder``.

    ``date`` is when the pages were stored, now if not given.  Repeated pages are
    repeated records, and a page without id is named ``urn:page:``.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    write_records(pages.select(F.lit(None).cast("string").alias("file"),
                               warc_record(name, F.col(url_col), F.col(body_col), F.lit(date)).alias("record")), folder)


def write_records(records: DataFrame, folder: str) -> None:
    """Write ``records`` (file, record) to a new ``folder`` in the order they come in.

    Records of one ``file`` follow one another, as ``read_records`` returns them.
    Where it is null, files are begun and named as needed.
    """
    prepare(records.sparkSession)
    target, root = file_system(folder)
    target.create_dir(f"{root}/data", recursive=True)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_system(folder)
        part, out, current, written = TaskContext.get().partitionId(), None, None, []
        try:
            for batch in batches:
                for file, record in zip(batch.column("file").to_pylist(), batch.column("record")):
                    if out is None or (file != current if file is not None else out.tell() >= FILE_BYTES):
                        if out is not None:
                            out.close()
                        current = file
                        path = f"{uuid.uuid4().hex}.warc.gz"
                        written.append((file or f"{part:06d}-{len(written):04d}", path))
                        out = store.open_output_stream(f"{base}/data/{path}", compression=None)
                    pack = zlib.compressobj(1, wbits=31)
                    out.write(pack.compress(record.as_buffer()) + pack.flush())
        finally:
            if out is not None:
                out.close()
        if written:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*written)], ["file", "path"])

    (records.select("file", "record").mapInArrow(write, "file string, path string")
     .write.parquet(f"{folder}/catalogue"))


def members(data: bytes) -> Iterator[tuple[int, bytes]]:
    """(offset, content) of each compressed record.

    Bytes that can't be unpacked are returned as they are, up to where the next record may begin.
    """
    view, at = memoryview(data), 0
    while at < len(data):
        unpack, parts, end = zlib.decompressobj(31), [], at
        try:
            while not unpack.eof and end < len(data):
                parts.append(unpack.decompress(view[end:end + STEP_BYTES]))
                end = min(end + STEP_BYTES, len(data))
        except zlib.error:
            pass
        if unpack.eof:
            end, content = end - len(unpack.unused_data), b"".join(parts)
        else:
            following = data.find(MEMBER, at + 1)
            end = following if following > 0 else len(data)
            content = data[at:end]
        yield at, content
        at = end


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """(file, offset, record_id, record) of all files that ``write_records`` wrote to ``folder``.

    ``offset`` is where the compressed record begins.  ``record_id`` is null where the
    record can't be unpacked or names none.
    """
    prepare(spark)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = file_system(folder)
        columns = ["file", "offset", "record_id", "record"]
        for batch in batches:
            for file, path in zip(*(batch.column(c).to_pylist() for c in ("file", "path"))):
                with store.open_input_file(f"{base}/data/{path}") as stream:
                    data = stream.read()
                rows, size = [], 0
                for offset, record in members(data):
                    name = RECORD_ID.search(record.partition(b"\r\n\r\n")[0])
                    rows.append((file, offset, name and name[1].decode("utf-8", "replace"), record))
                    size += len(record)
                    if size >= SLICE_BYTES or len(rows) >= BATCH_ROWS:
                        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], columns)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], columns)

    kinds = [pa.string(), pa.int64(), pa.string(), pa.binary()]
    catalogue = spark.read.schema("file string, path string").parquet(f"{folder}/catalogue")
    return (catalogue.repartitionByRange(max(1, catalogue.count()), "file")
            .mapInArrow(read, "file string, offset bigint, record_id string, record binary"))
