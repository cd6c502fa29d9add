"""Record-level operators: parse, validate and split SDF records.

Input is any DataFrame with ``record_key``, ``source`` and ``record``
(the full text of one record, as staged).  Every operator here is a
narrow transformation: no shuffle, one output row per input row (or per
property for ``record_properties``), so it scales with the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayframe.functions import ctab


def with_lines(records: DataFrame) -> DataFrame:
    """Add ``lines``: the record text without CR, split on LF."""
    return records.withColumn("lines", ctab.record_lines(F.col("record")))


def parse_records(records: DataFrame) -> DataFrame:
    """Title, counts, version and last-wins property map of every record.

    Invalid records are parsed too; a record without ``M  END`` has an
    empty property map.
    """
    lines = F.col("lines")
    return with_lines(records).select(
        "record_key",
        "source",
        F.get(lines, 0).alias("title"),
        ctab.atom_count(lines).alias("n_atoms"),
        ctab.bond_count(lines).alias("n_bonds"),
        ctab.ctab_version(lines).alias("version"),
        ctab.last_wins(ctab.property_entries(lines)).alias("properties"),
    )


def is_valid(record) -> F.Column:
    """True when a record text passes every structural check."""
    return ctab.rejection_reason(ctab.record_lines(record)).isNull()


def validate_records(records: DataFrame) -> DataFrame:
    """Flag each record valid or not, with the first failing check as reason."""
    return with_lines(records).select(
        "record_key",
        "source",
        ctab.rejection_reason(F.col("lines")).alias("reason"),
    ).select("record_key", "source", F.col("reason").isNull().alias("is_valid"), "reason")


def property_rows(records: DataFrame) -> DataFrame:
    """One row per property occurrence: key, source, 0-based position, name and value."""
    return with_lines(records).select(
        "record_key",
        "source",
        F.posexplode(ctab.property_entries(F.col("lines"))).alias("position", "entry"),
    ).select(
        "record_key",
        "source",
        F.col("position").cast("int").alias("position"),
        F.col("entry.name").alias("name"),
        F.col("entry.value").alias("value"),
    )


def record_properties(records: DataFrame) -> DataFrame:
    """One row per property occurrence: 0-based position, name and value."""
    return property_rows(records).drop("source")


def checked_records(records: DataFrame) -> DataFrame:
    """Add ``reason``, the first failing structural check; records that were checked before keep theirs."""
    if "reason" in records.columns:
        return records
    return records.withColumn("reason", ctab.rejection_reason(ctab.record_lines(F.col("record"))))


def annotate_records(records: DataFrame) -> DataFrame:
    """Every column needed downstream, computed once per record.

    Adds ``reason``, ``is_valid``, ``properties`` (last wins) and
    ``mol_file``.  Columns a later step does not select are pruned by
    Catalyst, so callers pay only for what they use.
    """
    lines = F.col("lines")
    return (
        with_lines(checked_records(records))
        .withColumn("is_valid", F.col("reason").isNull())
        .withColumn("properties", ctab.last_wins(ctab.property_entries(lines)))
        .withColumn("mol_file", ctab.mol_block(lines))
    )


def valid_records(records: DataFrame) -> DataFrame:
    """Annotated records that pass every structural check."""
    return annotate_records(records).where(F.col("is_valid"))


def quarantined_records(records: DataFrame) -> DataFrame:
    """Records that fail a structural check, with their reason."""
    return annotate_records(records).where(~F.col("is_valid")).select(
        "record_key", "source", "reason", "record"
    )


def mol_blocks(records: DataFrame) -> DataFrame:
    """Each valid record's connection-table block without data properties."""
    return valid_records(records).select("record_key", "mol_file")


#: What the graph functions take, once a block is parsed.
GRAPH_COLUMNS = ("atoms.symbol", "atoms.charge", "atoms.isotope", "bonds.a", "bonds.b", "bonds.order")


def molecule_columns(df: DataFrame, mol_col: str = "mol_file") -> DataFrame:
    """Add parsed ``atoms`` and ``bonds`` arrays from a mol block column."""
    lines = F.split(F.col(mol_col), "\n", -1)
    return df.withColumn("_mol_lines", lines).withColumn(
        "atoms", ctab.atoms(F.col("_mol_lines"))
    ).withColumn("bonds", ctab.bonds(F.col("_mol_lines"))).drop("_mol_lines")
