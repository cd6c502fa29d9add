"""Delivery-quality reports over staged records and the label sheet.

Each report is one aggregation over a narrow per-record projection, so
Spark runs it as a scan, a map-side partial aggregate and one shuffle of
the (small) partial results.  None of them sorts or collects raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayframe.functions import columns as C
from assayframe.functions import ctab
from assayframe.operators import compounds as CP
from assayframe.operators import records as R


def invalid_record_summary(records: DataFrame) -> DataFrame:
    """Rejected records per (source, reason): count and smallest key."""
    return (
        R.validate_records(records)
        .where(~F.col("is_valid"))
        .groupBy("source", "reason")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.min("record_key").alias("min_record_key"))
    )


def daily_intake(records: DataFrame) -> DataFrame:
    """Staged records per source and UTC day: rows, valid, invalid, distinct keys."""
    checked = R.with_lines(records).select(
        "source",
        C.utc_day(F.col("staged_at")).alias("day"),
        "record_key",
        ctab.rejection_reason(F.col("lines")).isNull().alias("is_valid"),
    )
    return checked.groupBy("source", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("is_valid")).alias("n_valid"),
        F.count_if(~F.col("is_valid")).alias("n_invalid"),
        F.count_distinct("record_key").alias("n_distinct_keys"),
    )


def property_catalog(records: DataFrame) -> DataFrame:
    """Per (source, property name): records having it, records repeating it, label-like, longest value.

    Copies of one record_key are equal rows, so occurrences per record are
    the per-key count divided by the key's number of copies; no value text
    is shuffled.
    """
    per_key = (
        R.property_rows(records)
        .groupBy("record_key", "source", "name")
        .agg(F.count(F.lit(1)).alias("n"), F.max(F.char_length("value")).alias("max_chars"))
    )
    copies = records.groupBy("record_key").agg(F.count(F.lit(1)).alias("copies"))
    per_record = per_key.join(copies, "record_key", "inner").withColumn("n_occ", F.col("n") / F.col("copies"))
    return per_record.groupBy("source", "name").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("n_occ") > 1).alias("n_repeated"),
        CP.is_label_name(F.col("name")).alias("is_label"),
        F.max("max_chars").cast("int").alias("max_value_chars"),
    )


def approx_property_cardinality(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct values per (source, property name), HyperLogLog++ with relative error ``rsd``."""
    return R.property_rows(records).groupBy("source", "name").agg(F.approx_count_distinct("value", rsd).alias("est_values"))


# The same result in plain SQL (DuckDB, table sdf_records) for redelivered_records.
REDELIVERED_RECORDS_SQL = """
WITH rows_once AS (
    SELECT DISTINCT record_key, source, staged_at, record FROM sdf_records
)
SELECT source,
       MIN(record_key) AS first_key,
       COUNT(DISTINCT record_key) AS n_keys,
       MIN(staged_at) AS first_staged,
       MAX(staged_at) AS last_staged
FROM rows_once
GROUP BY source, replace(record, chr(13), '')
HAVING COUNT(DISTINCT record_key) >= 2
"""


def redelivered_records(records: DataFrame) -> DataFrame:
    """Record texts (CR removed) staged under two or more keys within a source."""
    text = F.regexp_replace(F.col("record"), "\r", "")
    keyed = records.select("source", F.sha2(text, 256).alias("text_hash"), "record_key", "staged_at")
    return (
        keyed.groupBy("source", "text_hash")
        .agg(
            F.count_distinct("record_key").alias("n_keys"),
            F.min("record_key").alias("first_key"),
            F.min("staged_at").alias("first_staged"),
            F.max("staged_at").alias("last_staged"),
        )
        .where(F.col("n_keys") >= 2)
        .select("source", "first_key", "n_keys", "first_staged", "last_staged")
    )


# The same result in plain SQL (DuckDB, table sdf_records) for repeated_rows.
REPEATED_ROWS_SQL = """
SELECT record_key, COUNT(*) AS n_copies
FROM sdf_records
GROUP BY record_key, source, staged_at, record
HAVING COUNT(*) >= 2
"""


def repeated_rows(records: DataFrame) -> DataFrame:
    """Full rows that occur two or more times, with their copy count.

    Rows are grouped by their small columns and a SHA-256 of the record
    text, so the text itself is never shuffled.
    """
    return (
        records.groupBy("record_key", "source", "staged_at", F.sha2("record", 256).alias("record_hash"))
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
        .select("record_key", "n_copies")
    )


def title_usage(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Valid records per source by how the title relates to the id: blank, id or other."""
    valid = CP.with_manifest(R.valid_records(records), manifest)
    title = F.get(F.col("lines"), 0)
    kind = (
        F.when(title.rlike(r"(?U)^\s*$"), F.lit("blank"))
        .when(title == F.col("mol_id"), F.lit("id"))
        .otherwise(F.lit("other"))
    )
    return valid.select("source", kind.alias("kind")).groupBy("source", "kind").agg(F.count(F.lit(1)).alias("n_rows"))


def repeated_ids_per_source(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """(source, mol_id) pairs carried by two or more distinct blocks."""
    valid = CP.with_manifest(R.valid_records(records), manifest).select(
        "source", "mol_id", F.sha2("mol_file", 256).alias("block_hash")
    )
    per_block = valid.groupBy("source", "mol_id", "block_hash").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_block.groupBy("source", "mol_id")
        .agg(F.count(F.lit(1)).alias("n_blocks"), F.sum("n").alias("n_rows"))
        .where(F.col("n_blocks") >= 2)
    )


# -- label sheet ---------------------------------------------------------------


def sheet_line_quality(label_rows: DataFrame) -> DataFrame:
    """Status of every non-header sheet line, and whether its text repeats elsewhere."""
    lines, header = CP.sheet_fields(label_rows)
    width = len(header)
    cells = F.slice(F.col("fields"), 2, F.greatest(F.size("fields") - 1, F.lit(0)))
    non_int = F.exists(cells, lambda v: v.isNotNull() & ~v.rlike(C.INTEGER_TEXT))
    all_null = F.forall(cells, lambda v: v.isNull())
    status = (
        F.when(F.get(F.col("fields"), 0).isNull(), F.lit("null_id"))
        .when(F.size("raw_fields") != width, F.lit("wrong_width"))
        .when(non_int, F.lit("non_integer"))
        .when(all_null, F.lit("all_null"))
        .otherwise(F.lit("ok"))
    )
    repeated = label_rows.groupBy(F.sha2("line", 256).alias("text")).count().where("count > 1").select("text", F.lit(True).alias("again"))
    dup = F.coalesce("again", F.lit(False))
    return lines.join(repeated, F.sha2("line", 256) == F.col("text"), "left").select(
        "line_no", F.size("raw_fields").cast("int").alias("n_fields"), status.alias("status"), dup.alias("duplicate")
    )
