"""Structured Streaming jobs over arriving records and archives.

Records and archives arrive as Parquet files in a landing folder and are
read with Spark's file source, oldest file first.  Every job keeps its
progress in a checkpoint folder, so a stopped job resumes where it was.

Outputs are written per micro-batch into ``<table>/batch_id=<n>`` with
overwrite.  After a crash Spark re-runs an uncommitted batch over the same
input files under the same batch id, and the rewrite replaces what the
first attempt left: no row is lost or doubled.  Readers see a table as
all its batch folders (``read_log``).

* ``start_ingest`` appends compounds rows, record labels and the
  quarantine of invalid or unknown-source records;
* ``start_first_delivery`` passes on each (source, record text) once; the keys
  seen are kept in the stream's state store;
* ``start_daily_intake`` appends per-key intake rows by UTC day, so late
  rows count into their own day; ``daily_intake_counts`` sums them;
* ``start_structure_upsert`` keeps the per-structure label table up to date,
  rewriting only the parts that each batch touches;
* ``start_archive_unpack`` unpacks arriving archives into a record stream
  with the file sink, which commits each batch exactly once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from assayframe.functions import columns as C
from assayframe.functions.shipping import ship_by_value
from assayframe.operators import compounds as CP
from assayframe.operators import records as R
from assayframe.plans import upkeep as UP
from assayframe.sources import archives as AR
from assayframe.sources import tables as TB

ship_by_value(__name__)

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("record_key", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("staged_at", T.TimestampType()),
        T.StructField("record", T.StringType()),
    ]
)

ARCHIVE_SCHEMA = T.StructType(
    [
        T.StructField("archive_key", T.LongType()),
        T.StructField("archive_name", T.StringType()),
        T.StructField("staged_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def read_landing(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def write_batch(df: DataFrame, output_dir: str, name: str, batch_id: int) -> None:
    """Write one micro-batch's rows of a table; a replayed batch replaces its folder."""
    df.write.mode("overwrite").parquet(f"{TB.table_path(output_dir, name)}/batch_id={batch_id}")


def read_log(spark: SparkSession, output_dir: str, name: str, schema: T.StructType | str | None = None) -> DataFrame:
    """All batches of a table written by ``write_batch`` (empty with ``schema`` when none yet)."""
    path = TB.table_path(output_dir, name)
    if not TB.path_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(path)
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# -- ingest ------------------------------------------------------------------------


def known_records(records: DataFrame, manifest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of the manifest's sources, and the quarantine of those that are invalid or of other sources."""
    sources = manifest.select("source")
    known = records.join(sources, "source", "left_semi")
    unknown = records.join(sources, "source", "left_anti")
    return known, R.quarantined_records(known).unionByName(
        unknown.select("record_key", "source", F.lit("unknown_source").alias("reason"), "record")
    )


def ingest_batch(records: DataFrame, manifest: DataFrame) -> dict[str, DataFrame]:
    """compounds and labels of valid records of known sources, from one parse; the rest quarantined."""
    known, quarantine = known_records(records, manifest)
    parsed = TB.materialize(CP.compound_records(known, manifest).select(*CP.COMPOUND_COLUMNS, "labels"))
    return {
        "compounds": parsed.select(*CP.COMPOUND_COLUMNS),
        "labels": parsed.select("mol_id", F.inline("labels")),
        "quarantine": quarantine,
    }


def start_ingest(
    stream: DataFrame, manifest: DataFrame, output_dir: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Append compounds, record labels and quarantined records as records arrive."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = TB.dealt(batch, R.checked_records)
        for name, df in ingest_batch(records, manifest).items():
            write_batch(df, output_dir, name, batch_id)

    return _start(stream, handle, checkpoint, available_now)


# -- first delivery ----------------------------------------------------------------


def _first_of_key(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The earliest row of a key that no earlier batch had; else nothing."""
    if state.exists:
        return
    first = None
    for pdf in batches:
        # Most keys have a single row, for which sorting a frame would cost far more than all else.
        top = pdf if len(pdf) == 1 else pdf.nsmallest(1, ["staged_at", "record_key"])
        time = top["staged_at"].iat[0], top["record_key"].iat[0]
        if first is None or time < first[0]:
            first = time, top
    state.update((True,))
    yield first[1][["record_key", "source", "staged_at", "record"]]


def start_first_delivery(stream: DataFrame, output_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append each (source, record text) to ``deliveries`` when it first arrives, and never again.

    Texts that differ only in CRs are equal.  Keys seen so far are kept in the stream's
    state store, by hash.  Of equal texts in one batch the one with the earliest
    ``staged_at`` is kept, then the one with the smallest ``record_key``.
    """
    text_hash = F.sha2(F.translate("record", "\r", ""), 256).alias("text_hash")
    keyed = stream.select("record_key", "source", F.unix_micros("staged_at").alias("staged_at"), "record", text_hash).groupBy("source", "text_hash")
    kind = "record_key bigint, source string, staged_at bigint, record string"
    firsts = keyed.applyInPandasWithState(_first_of_key, kind, "seen boolean", "append", GroupStateTimeout.NoTimeout)
    writer = firsts.withColumn("staged_at", F.timestamp_micros("staged_at")).writeStream.format("parquet")
    writer = writer.option("checkpointLocation", checkpoint).option("path", TB.table_path(output_dir, "deliveries"))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def first_deliveries(spark: SparkSession, output_dir: str) -> DataFrame:
    """One row per (source, record text): its first delivery over all batches so far."""
    return TB.read_table(spark, output_dir, "deliveries").select("record_key", "source", "staged_at", "record")


# -- daily intake ----------------------------------------------------------------


def start_daily_intake(stream: DataFrame, output_dir: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append per (source, UTC day, record_key) copy and validity counts of each batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        validated = batch.select(
            "record_key", "source", C.utc_day(F.col("staged_at")).alias("day"), R.is_valid(F.col("record")).alias("is_valid")
        )
        intake = validated.groupBy("source", "day", "record_key").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("is_valid")).alias("n_valid")
        )
        write_batch(intake, output_dir, "intake", batch_id)

    return _start(stream, handle, checkpoint, available_now)


def daily_intake_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Per (source, day): rows, valid, invalid and distinct keys over all batches so far."""
    intake = read_log(spark, output_dir, "intake")
    return intake.groupBy("source", "day").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_valid").cast("long").alias("n_valid"),
        (F.sum("n_rows") - F.sum("n_valid")).cast("long").alias("n_invalid"),
        F.count_distinct("record_key").cast("long").alias("n_distinct_keys"),
    )


# -- structure upsert ---------------------------------------------------------------

def start_structure_upsert(
    stream: DataFrame,
    sheet_assays: DataFrame,
    manifest: DataFrame,
    output_dir: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Keep the structure table under ``output_dir`` equal to consolidating all rows so far.

    Each batch is one change of the maintained tables, which rewrites only the parts
    that hold its ids and structures.  A batch that Spark runs again adds nothing.
    """
    spark = stream.sparkSession
    store = UP.maintained(spark, f"{output_dir}/maintained")
    if not store.version:
        UP.add_rows(store, spark.createDataFrame([], UP.SCHEMAS["compounds"]), sheet_assays.withColumn("day", F.lit(None).cast("date")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        known, quarantine = known_records(TB.dealt(batch, R.checked_records), manifest)
        write_batch(quarantine, output_dir, "quarantine", batch_id)
        UP.add_deliveries(store, known, manifest)

    return _start(stream, handle, checkpoint, available_now)


def current_structures(spark: SparkSession, output_dir: str) -> DataFrame:
    """The maintained structure table, with assays numbered in binary order over all names so far."""
    store = UP.maintained(spark, f"{output_dir}/maintained")
    return UP.structure_table(store, UP.binary_order_ids(store))


# -- archives ------------------------------------------------------------------------


def start_archive_unpack(stream: DataFrame, output_path: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Unpack arriving archives into record rows, committed once per batch by the file sink."""
    rows = AR.unpack_archives(stream).select("archive_key", "archive_name", "member", "source", "ordinal", "record")
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", output_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
