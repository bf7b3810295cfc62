"""Delivered feed files: ZIP archives of header-less CSV members, and loose files.

The archives are listed by Spark (``binaryFile`` with the content column
pruned, so listing reads no bytes). One task per archive reads only its
central directory to list the members; the (archive, member) pairs are then
spread over tasks, and each task streams one member line by line through
random access to the archive. Lines therefore never pass through the Spark driver
and no task holds a whole archive. A deflated member cannot be split, so one
member is decompressed by one task; everything after that is repartitioned.
Loose files are read the same way, as one member each. A member goes by its file
name; folders inside an archive do not count.

Lines leave the tasks as bytes and are decoded by Spark, which sets aside the lines
that are not text in the expected encoding instead of altering them.
"""

from __future__ import annotations

import sys
import zipfile
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from givenstats.functions.expressions import classify_member

MEMBER_SCHEMA = "archive string, path string, entry string, member string"
LINE_SCHEMA = "archive string, member string, line_no bigint, bytes binary"

_BATCH_LINES = 8192


def file_system(path: str):
    """The file system of a path or of any Hadoop-style URI, and the path within it."""
    from pyarrow import fs

    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(path)


def _open(path: str):
    """Opens a file for random access, on an executor."""
    filesystem, inner = file_system(path)
    return filesystem.open_input_file(inner)


def _base_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def _list_members(skip_suffix: str):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path in batch["path"]:
                name = _base_name(path)
                if name.lower().endswith(".zip"):
                    with _open(path) as handle, zipfile.ZipFile(handle) as archive:
                        for info in archive.infolist():
                            if info.is_dir() or (skip_suffix and info.filename.endswith(skip_suffix)):
                                continue
                            rows.append((name, path, info.filename, _base_name(info.filename)))
                elif not (skip_suffix and name.endswith(skip_suffix)):
                    rows.append((None, path, None, name))
            yield pd.DataFrame(rows, columns=["archive", "path", "entry", "member"])

    return run


def _split_lines(stream) -> Iterator[bytes]:
    """Lines of a byte stream split on LF only, so CRLF files keep their carriage return."""
    pending = b""
    for chunk in iter(lambda: stream.read(1 << 20), b""):
        parts = (pending + chunk).split(b"\n")
        pending = parts.pop()
        yield from parts
    if pending:
        yield pending


def _read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive_name, path, entry, member in zip(*(batch[c].to_pylist() for c in ("archive", "path", "entry", "member"))):
            with _open(path) as handle:
                if archive_name is None:
                    source, archive = handle, None
                else:
                    archive = zipfile.ZipFile(handle)
                    source = archive.open(entry)
                before = 0
                for lines in batched(_split_lines(source), _BATCH_LINES):
                    n = len(lines)
                    named = [pa.repeat(pa.scalar(name, pa.string()), n) for name in (archive_name, member)]
                    numbers = pa.array(np.arange(before + 1, before + n + 1))
                    yield pa.RecordBatch.from_arrays([*named, numbers, pa.array(lines, pa.binary())], ["archive", "member", "line_no", "bytes"])
                    before += n
                if archive is not None:
                    archive.close()


def read_delivery(
    spark: SparkSession, path: str, skip_suffix: str = ".pdf", glob: str | None = None, encoding: str = "UTF-8"
) -> DataFrame:
    """Every line of every member of the ZIP archives and loose files under ``path``.

    Returns ``archive, member, line_no, line, undecoded``: ``archive`` is NULL for loose files, and
    ``line_no`` counts from 1 within each member; members ending in ``skip_suffix`` are left out. A
    line that is not well-formed UTF-8 has its bytes in ``undecoded`` and no ``line``. Files in another
    encoding that extends ASCII are read whole by naming that ``encoding``.
    """
    ship_by_value(sys.modules[__name__])
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    files = reader.load(path).select("path")
    members = files.mapInPandas(_list_members(skip_suffix), MEMBER_SCHEMA)
    # The list is tiny next to the lines it stands for: dealt out by its size, it would all go to one task.
    spread = members.repartition(max(1, members.count()))
    lines = spread.mapInArrow(_read_members, LINE_SCHEMA)
    if encoding.upper() == "UTF-8":
        text = F.col("bytes").cast("string")
        text = F.when(F.is_valid_utf8(text), text)
    else:
        text = F.decode("bytes", encoding)
    return lines.select("archive", "member", "line_no", text.alias("line"), F.when(text.isNull(), F.col("bytes")).alias("undecoded"))


def read_delivery_lines(
    spark: SparkSession, path: str, skip_suffix: str = ".pdf", glob: str | None = None, encoding: str = "UTF-8"
) -> DataFrame:
    """The decoded lines of a delivery: ``archive, member, line_no, line``; see ``undecoded_lines`` for the others."""
    return read_delivery(spark, path, skip_suffix, glob, encoding).where("undecoded IS NULL").drop("undecoded")


def undecoded_lines(delivery: DataFrame) -> DataFrame:
    """The lines of ``read_delivery`` to set aside: ``member, feed, position, line_hex``, with their bytes in hexadecimal."""
    return delivery.where("undecoded IS NOT NULL").select(
        "member", classify_member("member").alias("feed"), F.col("line_no").alias("position"), F.hex("undecoded").alias("line_hex")
    )


def ship_by_value(module) -> None:
    """Sends a module's functions to executors by value, so they need no installed copy of it."""
    cloudpickle.register_pickle_by_value(module)


def with_arrival(lines: DataFrame, received_at=None) -> DataFrame:
    """Gives lines read from files the ``received_at`` column of the feed-line layout."""
    stamp = F.current_timestamp() if received_at is None else F.lit(received_at)
    return lines.withColumn("received_at", stamp.cast("timestamp_ntz"))
