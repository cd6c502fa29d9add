"""Delivered files as tables: structure-data files of any size, and the label sheet.

Spark's text reader splits large files.  A row's position is the offset of its
block plus its place in the task; a task reads at most one block's worth of
bytes, so positions rise through each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assayframe.functions import columns as C
from assayframe.sources import tables as TB

RECORD_END = "\n$$$$"
STRUCTURE_SUFFIX, SHEET_SUFFIX = ".sdf", ".txt"


def file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Names and sizes of the files in ``folder``, on any file system that Spark reads."""
    fs, path = TB._hadoop_fs(spark, folder)
    return {s.getPath().getName(): s.getLen() for s in fs.listStatus(path) if s.isFile()}


def file_names(spark: SparkSession, folder: str) -> list[str]:
    return sorted(file_sizes(spark, folder))


def label_sheet(folder: str, names: list[str]) -> str:
    """Path of the one label sheet among the files ``names`` of ``folder``."""
    sheets = [n for n in names if n.endswith(SHEET_SUFFIX)]
    if len(sheets) != 1:
        raise FileNotFoundError(f"expected one {SHEET_SUFFIX} label sheet in {folder}, found {sheets}")
    return f"{folder.rstrip('/')}/{sheets[0]}"


def check_delivery(spark: SparkSession, folder: str, manifest: DataFrame) -> str:
    """Path of the label sheet, once the folder holds exactly the manifest's files and one sheet."""
    names = file_names(spark, folder)
    found = {n for n in names if n.endswith(STRUCTURE_SUFFIX)}
    wanted = {r["source"] for r in manifest.select("source").distinct().collect()}
    if found != wanted:
        raise FileNotFoundError(f"files not in manifest: {sorted(found - wanted)}; manifest files not delivered: {sorted(wanted - found)}")
    return label_sheet(folder, names)


def numbered_text(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """``file`` (its path), ``source`` (its name), ``size``, ``block``, ``at`` (position) and ``value`` of each piece of text."""
    block = F.col("_metadata.file_block_start")
    place = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
    return spark.read.option("lineSep", separator).text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_name").alias("source"),
        F.col("_metadata.file_size").alias("size"),
        block.alias("block"),
        (block + place).alias("at"),
        "value",
    )


def read_label_lines(spark: SparkSession, path: str) -> DataFrame:
    """The label sheet as ``line_no`` and ``line``; the header has the smallest number."""
    return numbered_text(spark, path, "\n").select(F.col("at").alias("line_no"), F.col("value").alias("line"))


def _rejoined(pieces: DataFrame) -> DataFrame:
    """``pieces`` with those put together that were cut at a longer line which begins like a record's end.

    Each such piece belongs to the last one before it that ``starts`` a record.  That is looked
    up within a block by position alone, and for a block's first pieces among whole blocks.
    """
    start = F.when(F.col("starts"), F.col("at"))
    in_block = Window.partitionBy("file", "block").orderBy("at")
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = pieces.groupBy("file", "block").agg(F.max(start).alias("top"))
    blocks = blocks.select("file", "block", F.last("top", True).over(earlier).alias("before"))
    heads = pieces.select("file", "block", "at", "starts", F.last(start, True).over(in_block).alias("near"))
    heads = heads.join(blocks, ["file", "block"]).select("file", "at", "starts", F.coalesce("near", "before").alias("head"))
    cut = heads.filter("not starts").select("file", "head").distinct()
    members = TB.materialize(heads.join(cut, ["file", "head"]).select("file", "at", "head"))
    parts = pieces.join(members, ["file", "at"])
    text = F.transform(F.sort_array(F.collect_list(F.struct("at", "value"))), lambda p: p["value"])
    whole = parts.groupBy("file", F.col("head").alias("first_at")).agg(F.max("at").alias("at"), F.array_join(text, RECORD_END).alias("value"))
    rest = pieces.join(members, ["file", "at"], "left_anti").select("file", F.col("at").alias("first_at"), "at", "value")
    return rest.unionByName(whole)


def read_structure_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the structure-data files at ``path`` (a file, folder or pattern).

    ``record_key`` is a hash of path and position, ``source`` the file name, ``record`` the
    record's lines joined by LF without the closing ``$$$$``.  CRs are removed, nothing
    is trimmed, and invalid records are read too.  Text after the last ``$$$$`` is a record
    unless it is white space alone.
    """
    raw = numbered_text(spark, path, RECORD_END)
    text = F.translate("value", "\r", "")
    pieces = raw.select("file", "source", "size", "block", "at", F.octet_length("value").alias("bytes"), text.alias("value"))
    pieces = TB.materialize(pieces.withColumn("starts", (F.col("value") == "") | F.col("value").startswith("\n")))
    # The bytes that no piece holds tell whether a file's last piece was closed.
    unread = F.first("size") - F.sum("bytes") - (F.count("*") - 1) * len(RECORD_END)
    ends = pieces.groupBy("file").agg(F.first("source").alias("source"), F.min("at").alias("first"), F.max("at").alias("last"), (unread >= len(RECORD_END)).alias("closed"))
    ends = TB.materialize(ends)
    # A join by file would otherwise bring all text of a file to one task.
    pieces = C.join_small(pieces.drop("source"), ends, "file").withColumn("starts", F.col("starts") | (F.col("at") == F.col("first")))
    if pieces.filter("not starts").isEmpty():
        pieces = pieces.withColumn("first_at", F.col("at"))
    else:
        pieces = C.join_small(_rejoined(pieces), ends, "file")
    open_end = (F.col("at") == F.col("last")) & ~F.col("closed")
    body = F.when(F.col("first_at") == F.col("first"), F.col("value")).otherwise(F.expr("substring(value, 2)"))
    record = F.when(open_end, F.regexp_replace(body, r"\n\z", "")).otherwise(body)
    kept = pieces.filter(~open_end | F.col("value").rlike(r"\S"))
    return kept.select(F.xxhash64("file", "first_at").alias("record_key"), "source", record.alias("record"))
