"""Compounds and assay outcomes from annotated records and the label sheet.

The manifest maps each delivered source file to its fold and to the
property holding the record id.  It has one row per source file, so it is
joined by broadcast after a size check.  Checks that must fail the job
(unknown source, missing id, non-integer label) are ``raise_error``
expressions inside the value they guard: they cannot be pruned away and
never fire on invalid records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assayframe.functions import columns as C
from assayframe.functions import molgraph
from assayframe.operators import records as R

LABEL_PREFIXES = ("NR-", "SR-")

COMPOUND_COLUMNS = ("mol_id", "structure_key", "mol_file", "fold")
ASSAY_COLUMNS = ("mol_id", "assay_id", "activity")


def with_manifest(valid: DataFrame, manifest: DataFrame) -> DataFrame:
    """Attach ``mol_id`` and ``fold`` from the manifest row of each record's source."""
    m = manifest.select(
        F.col("source").alias("_m_source"),
        F.col("fold").cast("int").alias("_m_fold"),
        F.col("id_property").alias("_m_id_property"),
        F.lit(True).alias("_m_hit"),
    )
    joined = C.join_small(valid, m, valid["source"] == m["_m_source"], "left")
    known = F.coalesce(F.col("_m_hit"), F.lit(False))
    source_error = F.concat(F.lit("source not in manifest: "), F.col("source"))
    fold = F.when(known, F.col("_m_fold")).otherwise(F.raise_error(source_error))
    mol_id = F.when(
        known,
        C.required(
            F.try_element_at(F.col("properties"), F.col("_m_id_property")),
            F.concat(
                F.lit("record "), F.col("record_key").cast("string"), F.lit(" lacks id property "),
                F.coalesce(F.col("_m_id_property"), F.lit("")),
            ),
        ),
    ).otherwise(F.raise_error(source_error))
    return joined.withColumn("mol_id", mol_id).withColumn("fold", fold.cast("int")).drop(
        "_m_source", "_m_fold", "_m_id_property", "_m_hit"
    )


def resolve_record_ids(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each valid record's id from its source's id property, and its fold."""
    return with_manifest(R.valid_records(records), manifest).select("record_key", "source", "mol_id", "fold")


def with_molecule(df: DataFrame) -> DataFrame:
    """Add ``molecule``: structure key, fragment statistics and formula of ``mol_file``."""
    return R.molecule_columns(df).withColumn("molecule", molgraph.molecule_summary(*R.GRAPH_COLUMNS))


def structure_keys(records: DataFrame) -> DataFrame:
    """Key equal exactly for valid records holding the same structure."""
    valid = R.valid_records(records).select("record_key", "mol_file")
    return with_molecule(valid).select(
        "record_key", C.required(F.col("molecule.structure_key"), "null structure key").alias("structure_key")
    )


def compound_records(
    records: DataFrame, manifest: DataFrame, key_of: Callable[[Column], Column] | None = None, keep: tuple[str, ...] = ()
) -> DataFrame:
    """Valid records with id, fold, block, structure key, source, the ``labels`` that they carry and the columns ``keep``.

    ``key_of`` makes the key from the block column in place of the built-in structure key;
    its expression may use the parsed ``atoms``, ``bonds`` and ``molecule`` as well.
    """
    valid = with_manifest(R.valid_records(records), manifest).select(
        "record_key", "source", "mol_id", "fold", "mol_file", label_entries(F.col("properties")).alias("labels"), *keep
    )
    key = F.col("molecule.structure_key") if key_of is None else key_of(F.col("mol_file"))
    return with_molecule(valid).select(
        "record_key",
        "source",
        "mol_id",
        C.required(key, "null structure key").alias("structure_key"),
        "mol_file",
        "fold",
        "molecule",
        "labels",
        *keep,
    )


def extract_compounds(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """The compounds table: one row per valid record, repeats kept."""
    return compound_records(records, manifest).select(*COMPOUND_COLUMNS)


def is_label_name(name) -> F.Column:
    """True when a property name starts with one of the label prefixes (case-sensitive)."""
    cond = None
    for p in LABEL_PREFIXES:
        c = name.startswith(p)
        cond = c if cond is None else cond | c
    return cond


def label_entries(properties: Column) -> Column:
    """The ``NR-``/``SR-`` properties as an array of assay_id and integer activity."""
    entries = F.map_entries(F.map_filter(properties, lambda k, v: is_label_name(k)))
    return F.transform(
        entries, lambda e: F.struct(e["key"].alias("assay_id"), C.strict_int(e["value"], "label value").alias("activity"))
    )


def extract_record_labels(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Assay outcomes carried as ``NR-``/``SR-`` properties of valid records."""
    valid = with_manifest(R.valid_records(records), manifest)
    return valid.select("mol_id", F.inline(label_entries(F.col("properties"))))


# -- wide label sheet --------------------------------------------------------

SHEET_NULLS = ("x", "")


def sheet_header(label_rows: DataFrame) -> tuple[int, list[str]]:
    """Line number and tab-separated fields of the header (smallest line_no).

    A single row reaches the driver: the header defines the columns of
    the plan, so it must be known when the plan is built.
    """
    row = label_rows.agg(F.min_by("line", "line_no").alias("line"), F.min("line_no").alias("line_no")).first()
    if row is None or row["line"] is None:
        raise ValueError("label sheet is empty")
    return int(row["line_no"]), row["line"].replace("\r", "").split("\t")


def sheet_fields(label_rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Data lines with ``fields`` (array of cells, 'x' and empty as null)."""
    header_no, header = sheet_header(label_rows)
    raw = F.split(F.regexp_replace(F.col("line"), "\r", ""), "\t", -1)
    lines = label_rows.where(F.col("line_no") != header_no).select(
        "line_no", "line", raw.alias("raw_fields")
    )
    cleaned = F.transform(
        F.col("raw_fields"), lambda v: F.when(v.isin(*SHEET_NULLS), F.lit(None)).otherwise(v)
    )
    return lines.withColumn("fields", cleaned), header


# The same result in plain SQL (DuckDB, table label_rows) for melt_label_sheet.
MELT_LABEL_SHEET_SQL = """
WITH header AS (
    SELECT line_no, string_split(replace(line, chr(13), ''), chr(9)) AS names
    FROM label_rows ORDER BY line_no LIMIT 1
),
data_lines AS (
    SELECT string_split(replace(l.line, chr(13), ''), chr(9)) AS f, h.names
    FROM label_rows l, header h
    WHERE l.line_no <> h.line_no
),
cells AS (
    SELECT f, names, unnest(range(2, len(names) + 1)) AS i FROM data_lines
)
SELECT nullif(nullif(f[1], 'x'), '') AS mol_id,
       names[i] AS assay_id,
       CAST(nullif(nullif(f[i], 'x'), '') AS INTEGER) AS activity
FROM cells
WHERE nullif(nullif(f[1], 'x'), '') IS NOT NULL
  AND nullif(nullif(f[i], 'x'), '') IS NOT NULL
"""


def melt_label_sheet(label_rows: DataFrame) -> DataFrame:
    """Unpivot the wide sheet into (mol_id, assay_id, activity) rows.

    Every column but the first counts, with its header name kept exactly;
    null cells and null ids give no row.
    """
    lines, header = sheet_fields(label_rows)
    cells = F.array(
        *[
            F.struct(F.lit(name).alias("assay_id"), F.get(F.col("fields"), i).alias("cell"))
            for i, name in enumerate(header)
            if i > 0
        ]
    )
    long = lines.select(F.get(F.col("fields"), 0).alias("mol_id"), F.inline(cells))
    return long.where(F.col("mol_id").isNotNull() & F.col("cell").isNotNull()).select(
        "mol_id", "assay_id", C.strict_int(F.col("cell"), "sheet cell").alias("activity")
    )


def read_label_sheet(label_rows: DataFrame) -> DataFrame:
    """The sheet as a typed wide table: id string, one int column per assay.

    Rows with a null id are dropped; repeated lines are kept.  Header names
    are kept exactly (a dotted name needs backticks to select).
    """
    lines, header = sheet_fields(label_rows)
    cols = [F.get(F.col("fields"), 0).alias(header[0])]
    for i, name in enumerate(header):
        if i > 0:
            cols.append(C.strict_int(F.get(F.col("fields"), i), "sheet cell").alias(name))
    return lines.select("line_no", *cols).where(F.col(f"`{header[0]}`").isNotNull())


def assembled_assays(records: DataFrame, label_rows: DataFrame, manifest: DataFrame, with_origin: bool = False) -> DataFrame:
    """Bag union of record labels and melted sheet labels."""
    rec = extract_record_labels(records, manifest)
    sheet = melt_label_sheet(label_rows)
    if with_origin:
        rec = rec.withColumn("origin", F.lit("record"))
        sheet = sheet.withColumn("origin", F.lit("sheet"))
    return rec.unionByName(sheet)
