"""Zip archives of structure-data files, delivered as files or staged in a table.

A zip cannot be split, so one archive is one unit of work.  Its members are
unpacked as a stream inside a task: neither the archive nor a member has to fit
in memory, and nothing is extracted to disk, so unsafe member names (``../x.sdf``)
are read like any other and never touch a file system.
"""

from __future__ import annotations

import io
import itertools
import zipfile
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayframe.functions import columns as C
from assayframe.functions.shipping import ship_by_value
from assayframe.sources import structure_files as SF
from assayframe.sources import zip_streams as Z

ship_by_value(__name__)

RECORD_SEPARATOR = "$$$$"
SDF_SUFFIX, ARCHIVE_SUFFIX = ".sdf", ".zip"
# Rows and characters handed back to Spark per Arrow batch, so one large archive
# never becomes one huge batch.
BATCH_ROWS, BATCH_CHARS = 2048, 1 << 23

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("archive_key", T.LongType()),
        T.StructField("archive_name", T.StringType()),
        T.StructField("staged_at", T.TimestampType()),
        T.StructField("member", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("record", T.StringType()),
    ]
)

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("archive_key", T.LongType()),
        T.StructField("member", T.StringType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("n_records", T.IntegerType()),
        T.StructField("unsafe", T.BooleanType()),
        T.StructField("source", T.StringType()),
    ]
)


def records_of(pieces: Iterable[bytes]) -> Iterator[str]:
    """Records of one SDF text, given in pieces: CR removed, split at lines equal to ``$$$$``.

    The separator line and the LF before it are not part of a record.  A
    trailing piece that is empty or white space only is dropped; a last
    record without a separator is kept.
    """
    current = []
    for line in Z.lines(pieces):
        line = line.replace("\r", "")
        if line == RECORD_SEPARATOR:
            yield "\n".join(current)
            current = []
        else:
            current.append(line)
    rest = "\n".join(current)
    if rest.strip():
        yield rest


def member_source(name: str) -> str:
    """File name after the last '/', the name matched to the manifest."""
    return name.rsplit("/", 1)[-1]


def is_unsafe(name: str) -> bool:
    """An absolute name or one with a '..' part would escape an extraction folder."""
    return name.startswith("/") or ".." in name.split("/")


def archive_rows(name: str, chunks: Iterable[bytes]) -> Iterator[tuple]:
    """Member, source, ordinal and text of every record of an archive.

    A member without records gives one row whose ordinal and text are null.
    """
    for member, content in Z.members(name, chunks):
        if member.endswith(SDF_SUFFIX):
            ordinal = -1
            for ordinal, record in enumerate(records_of(content)):
                yield member, member_source(member), ordinal, record
            if ordinal < 0:
                yield member, member_source(member), None, None


def in_batches(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """``rows``, whose last value is a text, in lists of limited size."""
    batch, chars = [], 0
    for row in rows:
        batch.append(row)
        chars += len(row[-1] or "")
        if len(batch) >= BATCH_ROWS or chars >= BATCH_CHARS:
            yield batch
            batch, chars = [], 0
    if batch:
        yield batch


def _unpack(batches):
    for pdf in batches:
        for row in zip(pdf["archive_key"], pdf["archive_name"], pdf["staged_at"], pdf["content"]):
            content = memoryview(row[3])
            chunks = (bytes(content[at : at + Z.PIECE]) for at in range(0, len(content), Z.PIECE))
            for batch in in_batches((*row[:3], *found) for found in archive_rows(row[1], chunks)):
                yield pd.DataFrame(batch, columns=RECORD_SCHEMA.fieldNames()).astype({"ordinal": "Int32"})


def _unpack_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pieces = (piece for batch in batches for piece in zip(batch["source"].to_pylist(), batch["value"].to_pylist()))
    for name, own in itertools.groupby(pieces, key=lambda piece: piece[0]):
        chunks = (value + b"\n" for _, value in own)
        for batch in in_batches((name, *found) for found in archive_rows(name, chunks)):
            columns = [pa.array(values, kind) for values, kind in zip(zip(*batch), (pa.string(), pa.string(), pa.string(), pa.int32(), pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["archive_name", "member", "source", "ordinal", "record"])


def _members(batches):
    for pdf in batches:
        rows = []
        for key, content in zip(pdf["archive_key"], pdf["content"]):
            with zipfile.ZipFile(io.BytesIO(bytes(content))) as zf:
                for info in zf.infolist():
                    if info.is_dir():
                        continue
                    n = None
                    if info.filename.endswith(SDF_SUFFIX):
                        with zf.open(info) as content:
                            n = sum(1 for _ in records_of(iter(lambda: content.read(Z.PIECE), b"")))
                    rows.append(
                        (key, info.filename, info.file_size, n, is_unsafe(info.filename), member_source(info.filename))
                    )
        yield pd.DataFrame(rows, columns=MEMBER_SCHEMA.fieldNames()).astype({"n_records": "Int32"})


def archive_contents(archives: DataFrame) -> DataFrame:
    """The rows of ``unpack_archives``, and one without ordinal and record for each ``.sdf`` member that has none."""
    return archives.select("archive_key", "archive_name", "staged_at", "content").mapInPandas(_unpack, RECORD_SCHEMA)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """One row per record of every ``.sdf`` member of every archive.

    Columns: archive_key, archive_name, staged_at, member (as stored),
    source (member name after the last '/'), ordinal (0-based position in
    the member) and record.  Other members are ignored.
    """
    return archive_contents(archives).where(F.col("record").isNotNull())


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Contents of every ``.zip`` file in ``folder``, of any size.

    Columns: archive_name (the file), member, source, ordinal and record, as in
    ``archive_contents``, and ``record_key``, a hash of the first three.  The files'
    bytes are read in parallel, cut at line feeds like text, and put in order again
    for the one task that unpacks an archive; its records are then spread evenly.
    Damaged and empty files fail the job, and so do those whose names Spark skips.
    """
    sizes = SF.file_sizes(spark, folder)
    unread = sorted(n for n, size in sizes.items() if n.endswith(ARCHIVE_SUFFIX) and (not size or n[0] in "._"))
    if unread:
        raise Z.UnreadableArchive(f"archives in {folder} that are empty or hidden: {unread}")
    pieces = SF.numbered_text(spark, f"{folder.rstrip('/')}/*{ARCHIVE_SUFFIX}", "\n")
    pieces = pieces.select("source", "at", F.col("value").cast("binary").alias("value"))
    kind = "archive_name string, member string, source string, ordinal int, record string"
    rows = pieces.repartition("source").sortWithinPartitions("source", "at").mapInArrow(_unpack_files, kind)
    return rows.select(F.xxhash64("archive_name", "member", "ordinal").alias("record_key"), "*").hint("rebalance")


def archive_members(archives: DataFrame) -> DataFrame:
    """One row per member of every archive: size, record count, unsafe name."""
    return archives.select("archive_key", "content").mapInPandas(_members, MEMBER_SCHEMA)


def archive_inventory(archives: DataFrame, manifest: DataFrame) -> DataFrame:
    """Members with ``known``: whether the name after the last '/' is a manifest source."""
    sources = manifest.select(F.col("source"), F.lit(True).alias("_known")).distinct()
    members = archive_members(archives)
    joined = C.join_small(members, sources, "source", "left")
    return joined.select(
        "archive_key",
        "member",
        "bytes",
        "n_records",
        "unsafe",
        F.coalesce(F.col("_known"), F.lit(False)).alias("known"),
    )


def archive_records(archives: DataFrame) -> DataFrame:
    """Archive contents shaped like staged records: record_key, source, staged_at, record.

    ``record_key`` is a 64-bit hash of (archive_key, member, ordinal), so
    every unpacked record has a stable key of its own.  A member without
    records gives a row with a null record, so that its source is known.
    """
    return archive_contents(archives).select(
        F.xxhash64("archive_key", "member", "ordinal").alias("record_key"),
        "source",
        "staged_at",
        "record",
    )
