"""Molecule-level facts of valid records: fragments, parents, rings, charges.

Atom and bond arrays are parsed with Spark expressions
(``assayframe.functions.ctab``); graph work that needs a traversal
(connected components, canonical keys) runs once per record in the
Arrow-batched ``molecule_summary`` UDF.  All operators are narrow: one
row per valid record, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayframe.functions.molgraph import identity_keys
from assayframe.operators import compounds as CP
from assayframe.operators import records as R


def molecule_facts(records: DataFrame) -> DataFrame:
    """Valid records with ``record_key``, ``atoms``, ``bonds`` and ``molecule``."""
    valid = R.valid_records(records).select("record_key", "mol_file")
    return CP.with_molecule(valid)


def compare_pairs(pairs: DataFrame) -> DataFrame:
    """How the two records of each proposed pair relate, and whether they share a structure key.

    ``relation`` is ``invalid`` (either record), ``same``, ``bond_orders`` (one structure, its
    double bonds drawn elsewhere), ``hydrogens`` (hydrogens moved between atoms) or ``different``.
    """
    sides = F.inline(F.array(*[F.struct(F.lit(s).alias("source"), F.col(f"record_{s}").alias("record")) for s in "ab"]))
    valid = R.valid_records(pairs.select(F.col("pair_key").alias("record_key"), sides)).select("record_key", "source", "mol_file")
    parsed = R.molecule_columns(valid)
    fields = [f"atoms.{c}" for c in ("symbol", "charge", "isotope")] + [f"bonds.{c}" for c in ("a", "b", "order")]
    keyed = parsed.select("record_key", "source", identity_keys(*fields).alias("keys"))
    side = lambda s: F.max(F.when(F.col("source") == s, F.col("keys"))).alias(s)
    both = pairs.select("pair_key").join(keyed.groupBy(F.col("record_key").alias("pair_key")).agg(side("a"), side("b")), "pair_key", "left")
    relation = (
        F.when(F.col("a").isNull() | F.col("b").isNull(), "invalid")
        .when(F.col("a.drawn") == F.col("b.drawn"), "same")
        .when(F.col("a.structure") == F.col("b.structure"), "bond_orders")
        .when(F.col("a.skeleton") == F.col("b.skeleton"), "hydrogens")
        .otherwise("different")
    )
    return both.select("pair_key", (F.col("a.structure") == F.col("b.structure")).alias("same_key"), relation.alias("relation"))


def fragment_counts(records: DataFrame) -> DataFrame:
    """Heavy atoms, heavy-atom bonds, fragments and largest fragment per valid record."""
    return molecule_facts(records).select(
        "record_key",
        F.col("molecule.n_heavy").alias("n_heavy"),
        F.col("molecule.n_heavy_bonds").alias("n_bonds"),
        F.col("molecule.n_fragments").alias("n_fragments"),
        F.col("molecule.largest_fragment").alias("largest_fragment"),
    )


def parent_structures(records: DataFrame) -> DataFrame:
    """Key of the largest fragment, so salt forms group with their parent."""
    return molecule_facts(records).select(
        "record_key",
        F.col("molecule.parent_key").alias("parent_key"),
        F.col("molecule.parent_heavy").alias("parent_heavy"),
    )


def _heavy_bond_orders(df: DataFrame) -> DataFrame:
    symbols = F.col("atoms.symbol")
    heavy = F.filter(
        F.col("bonds"),
        lambda b: (F.get(symbols, b["a"] - 1) != "H") & (F.get(symbols, b["b"] - 1) != "H"),
    )
    return df.withColumn("_orders", F.transform(heavy, lambda b: b["order"]))


def ring_counts(records: DataFrame) -> DataFrame:
    """Cycle rank and heavy-atom bond counts by order per valid record."""
    df = _heavy_bond_orders(molecule_facts(records))
    orders = F.col("_orders")

    def n_order(k):
        return F.size(F.filter(orders, lambda o: o == k)).cast("int")

    m = F.col("molecule")
    return df.select(
        "record_key",
        (m["n_heavy_bonds"] - m["n_heavy"] + m["n_fragments"]).cast("int").alias("rings"),
        n_order(1).alias("n_single"),
        n_order(2).alias("n_double"),
        n_order(3).alias("n_triple"),
        F.size(F.filter(orders, lambda o: ~o.isin(1, 2, 3) | o.isNull())).cast("int").alias("n_other"),
    )


def charge_isotope_records(records: DataFrame) -> DataFrame:
    """Valid records with a charged or isotopic atom: net charge and labelled atom counts."""
    valid = R.molecule_columns(R.valid_records(records).select("record_key", "mol_file"))
    atoms = F.col("atoms")
    out = valid.select(
        "record_key",
        F.aggregate(atoms, F.lit(0), lambda acc, a: acc + a["charge"]).cast("int").alias("net_charge"),
        F.size(F.filter(atoms, lambda a: a["charge"] != 0)).cast("int").alias("n_charged"),
        F.size(F.filter(atoms, lambda a: a["isotope"] != 0)).cast("int").alias("n_isotopic"),
    )
    return out.where((F.col("n_charged") > 0) | (F.col("n_isotopic") > 0))


def formula_mismatches(records: DataFrame, manifest: DataFrame) -> DataFrame:
    """Valid records whose trimmed ``Formula`` property differs from their computed Hill formula."""
    valid = CP.with_manifest(R.valid_records(records), manifest).select(
        "record_key", "mol_id", "mol_file", F.try_element_at(F.col("properties"), F.lit("Formula")).alias("declared")
    ).where(F.col("declared").isNotNull())
    facts = CP.with_molecule(valid)
    return facts.select(
        "record_key", "mol_id", F.trim(F.col("declared")).alias("declared"), F.col("molecule.formula").alias("computed")
    ).where(F.col("declared") != F.col("computed"))
