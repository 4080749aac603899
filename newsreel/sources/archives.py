"""Zip archives stored as binary cells: inventory and member lines.

Each archive is opened by one Python worker (``mapInPandas``) with the
standard ``zipfile`` module; archives are spread over tasks by Spark.
Members are never written out as local files: their lines come back as
rows, and parsing continues in Spark expressions.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsreel.session import ship_package

MEMBERS_SCHEMA = "archive_name string, member string, size bigint, readable boolean"
LINES_SCHEMA = "archive_name string, member string, line_no bigint, line binary"

# Errors that mean "this archive cannot be read".
_ZIP_ERRORS = (zipfile.BadZipFile, zlib.error, EOFError, OSError, ValueError,
               NotImplementedError, RuntimeError, KeyError)

_BLOCK = 16 << 20
_ROWS_PER_BATCH = 50_000


def _open_checked(content: bytes) -> zipfile.ZipFile | None:
    """Open an archive and verify every member's CRC; None when unreadable."""
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        if zf.testzip() is not None:
            return None
        return zf
    except _ZIP_ERRORS:
        return None


def _inventory(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for name, content in zip(pdf["archive_name"], pdf["content"]):
            zf = _open_checked(content)
            if zf is None:
                rows.append((name, None, None, False))
                continue
            with zf:
                rows.extend((name, i.filename, 0 if i.is_dir() else i.file_size, True)
                            for i in zf.infolist())
        yield pd.DataFrame(rows, columns=["archive_name", "member", "size", "readable"])


def archive_members(archives: DataFrame) -> DataFrame:
    """One row per member entry (folders included, size 0) of each readable
    archive; one row with null member and ``readable`` false otherwise."""
    ship_package(archives.sparkSession)
    return archives.select("archive_name", "content").mapInPandas(_inventory, MEMBERS_SCHEMA)


def _member_lines(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[list[bytes]]:
    """Lines of one member (without the newline), in blocks."""
    rest = b""
    with zf.open(info) as fh:
        while True:
            block = fh.read(_BLOCK)
            if not block:
                break
            parts = (rest + block).split(b"\n")
            rest = parts.pop()
            yield parts
    if rest:
        yield [rest]


def _lines_of(wanted: frozenset[str] | None):
    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for name, content in zip(pdf["archive_name"], pdf["content"]):
                zf = _open_checked(content)
                if zf is None:
                    continue
                with zf:
                    for info in zf.infolist():
                        if info.is_dir():
                            continue
                        if wanted is not None and posixpath.basename(info.filename) not in wanted:
                            continue
                        line_no = 0
                        buf: list[bytes] = []
                        for lines in _member_lines(zf, info):
                            buf.extend(lines)
                            while len(buf) >= _ROWS_PER_BATCH:
                                chunk, buf = buf[:_ROWS_PER_BATCH], buf[_ROWS_PER_BATCH:]
                                yield _frame(name, info.filename, line_no, chunk)
                                line_no += len(chunk)
                        if buf:
                            yield _frame(name, info.filename, line_no, buf)
    return expand


def _frame(archive: str, member: str, start: int, lines: list[bytes]) -> pd.DataFrame:
    n = len(lines)
    return pd.DataFrame({"archive_name": [archive] * n, "member": [member] * n,
                         "line_no": range(start + 1, start + n + 1), "line": lines})


def expand_archives(archives: DataFrame, members: list[str] | None = None) -> DataFrame:
    """Lines of every member (or of members whose file name is in
    ``members``) of every readable archive: (archive_name, member, line_no,
    line bytes).  Unreadable archives give no rows."""
    ship_package(archives.sparkSession)
    wanted = frozenset(members) if members else None
    return (archives.select("archive_name", "content")
                    .mapInPandas(_lines_of(wanted), LINES_SCHEMA))


def member_base(col="member"):
    """File name part of a member path."""
    return F.regexp_extract(F.col(col), r"([^/]*)$", 1)
