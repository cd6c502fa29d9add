"""Column expressions over MDL V2000 connection tables.

A record is handled as an array of lines: its text with every CR removed,
split on LF.  Every field is read by fixed column position, never by
splitting on spaces, because atom numbers above 99 run together
(``100101`` is atoms 100 and 101).

All expressions are built from Spark built-ins, so they stay JVM-side and
need no Python worker.  Under ANSI mode an out-of-range index or a bad
cast raises, so lookups use ``get``/``try_element_at`` and parsing uses
``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

END_LINE = "M  END"
RECORD_END = "$$$$"

# Reasons a record is rejected, in the order they are checked.
REASONS = (
    "unsupported_version",
    "bad_counts",
    "bad_atom_line",
    "bad_bond_line",
    "bond_out_of_range",
    "missing_end",
)

# Atom-line charge codes of the MDL format: 1, 2, 3 are +3, +2, +1 and
# 5, 6, 7 are -1, -2, -3; 0 and 4 (doublet radical) carry no charge.
CHARGE_CODES = {1: 3, 2: 2, 3: 1, 5: -1, 6: -2, 7: -3}


def let(value: Column, body) -> Column:
    """``body(v)`` with ``value`` evaluated once and bound to ``v``.

    Spark evaluates an expression captured inside a lambda once per array
    element; binding it first keeps per-row cost linear in the record size.
    """
    return F.get(F.transform(F.array(value), body), 0)


def record_lines(record: Column) -> Column:
    """The record text with every CR removed, split on LF (trailing empty kept)."""
    return F.split(F.replace(record, F.lit("\r"), F.lit("")), "\n", -1)


def field(line: Column, start: int, length: int) -> Column:
    """Fixed-width field of a line, 1-based start column."""
    return F.substring(line, start, length)


def int_field(line: Column, start: int, length: int) -> Column:
    """Fixed-width integer field, null when the trimmed text is not an integer."""
    return F.trim(field(line, start, length)).try_cast("int")


def _is_num_field(line: Column, start: int, length: int) -> Column:
    """Whether a fixed-width field is a decimal number; ``NaN`` and ``Infinity`` are none."""
    return F.trim(field(line, start, length)).rlike(r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$")


def counts_line(lines: Column) -> Column:
    """Line 4, the counts line (null when the record is shorter)."""
    return F.get(lines, 3)


def atom_count(lines: Column) -> Column:
    return int_field(counts_line(lines), 1, 3)


def bond_count(lines: Column) -> Column:
    return int_field(counts_line(lines), 4, 3)


def ctab_version(lines: Column) -> Column:
    """Last white-space token of the counts line."""
    tokens = F.split(F.trim(counts_line(lines)), r"\s+", -1)
    return F.try_element_at(tokens, F.lit(-1))


def _block(lines: Column, first: Column, length: Column) -> Column:
    """``length`` lines starting at 0-based line ``first``; empty when length < 1."""
    return F.when(length > 0, F.slice(lines, first + 1, length)).otherwise(
        F.array().cast("array<string>")
    )


def atom_lines(lines: Column, n_atoms: Column) -> Column:
    return _block(lines, F.lit(4), n_atoms)


def bond_lines(lines: Column, n_atoms: Column, n_bonds: Column) -> Column:
    return _block(lines, 4 + n_atoms, n_bonds)


def _is_atom_line(line: Column) -> Column:
    return (
        _is_num_field(line, 1, 10)
        & _is_num_field(line, 11, 10)
        & _is_num_field(line, 21, 10)
        & (F.length(F.trim(field(line, 32, 3))) > 0)
    )


def _is_bond_line(line: Column) -> Column:
    return (
        int_field(line, 1, 3).isNotNull()
        & int_field(line, 4, 3).isNotNull()
        & int_field(line, 7, 3).isNotNull()
    )


def _bond_in_range(line: Column, n_atoms: Column) -> Column:
    a = int_field(line, 1, 3)
    b = int_field(line, 4, 3)
    return a.between(F.lit(1), n_atoms) & b.between(F.lit(1), n_atoms)


def rejection_reason(lines: Column) -> Column:
    """First failing structural check of a record, null when it is valid.

    Only the text structure is checked: a V2000 counts line, that many
    atom and bond lines, bond ends in range and a later ``M  END`` line.
    Valence and chemistry are not checked.
    """
    def check(v: Column) -> Column:
        ls, a, b = v["lines"], v["a"], v["b"]
        version_ok = F.coalesce(F.rtrim(counts_line(ls)).endswith("V2000"), F.lit(False))
        counts_ok = a.isNotNull() & b.isNotNull() & (a >= 0) & (b >= 0)
        atoms = atom_lines(ls, a)
        bonds = bond_lines(ls, a, b)
        atoms_ok = (F.size(atoms) == a) & F.forall(atoms, _is_atom_line)
        bonds_ok = (F.size(bonds) == b) & F.forall(bonds, _is_bond_line)
        range_ok = F.forall(bonds, lambda l: _bond_in_range(l, a))
        tail = F.slice(ls, 5 + a + b, F.greatest(F.size(ls) - 4 - a - b, F.lit(0)))
        end_ok = F.when(F.size(ls) > 4 + a + b, F.array_contains(tail, END_LINE)).otherwise(F.lit(False))
        return (
            F.when(~version_ok, F.lit(REASONS[0]))
            .when(~counts_ok, F.lit(REASONS[1]))
            .when(~atoms_ok, F.lit(REASONS[2]))
            .when(~bonds_ok, F.lit(REASONS[3]))
            .when(~range_ok, F.lit(REASONS[4]))
            .when(~end_ok, F.lit(REASONS[5]))
        )

    return let(_with_counts(lines), check)


def _with_counts(lines: Column) -> Column:
    """``struct(lines, a, b)``: the lines (split once) with their atom and bond counts."""
    return let(
        lines,
        lambda ls: F.struct(ls.alias("lines"), atom_count(ls).alias("a"), bond_count(ls).alias("b")),
    )


def end_position(lines: Column) -> Column:
    """1-based position of the first line equal to ``M  END``; 0 when absent."""
    return F.array_position(lines, END_LINE)


def mol_block(lines: Column) -> Column:
    """Lines 1 through the first ``M  END``, trailing spaces removed, joined by LF."""
    head = F.slice(lines, 1, F.greatest(end_position(lines), F.lit(1)))
    return F.array_join(F.transform(head, lambda l: F.rtrim(l)), "\n")


# A property header is a line starting with '>' and containing '<'; its
# name runs from the first '<' to the next '>'.  Its value is the
# following lines up to the first empty line or a line equal to '$$$$'.
# The possessive '*+' matches any number of lines without recursion.
_PROPERTY_PATTERN = r"(?md)^>[^<\n]*<([^>\n]*)[^\n]*\n((?:(?!\$\$\$\$\n)[^\n]+\n)*+)"


def property_entries(lines: Column) -> Column:
    """Array of (name, value) structs in record order, repeated names kept.

    Only the text after the first ``M  END`` line is read; without that
    line the array is empty.  Multi-line values are joined by LF.
    """
    pos = end_position(lines)
    tail = F.slice(lines, pos + 1, F.greatest(F.size(lines) - pos, F.lit(0)))
    text = F.concat(F.array_join(tail, "\n"), F.lit("\n"))
    names = F.regexp_extract_all(text, F.lit(_PROPERTY_PATTERN), 1)
    values = F.regexp_extract_all(text, F.lit(_PROPERTY_PATTERN), 2)
    values = F.transform(values, lambda v: F.regexp_replace(v, r"\n\z", ""))
    entries = F.arrays_zip(names.alias("name"), values.alias("value"))
    return F.when(pos > 0, entries).otherwise(
        F.array().cast("array<struct<name:string,value:string>>")
    )


def last_wins(entries: Column) -> Column:
    """Map of entries where a repeated name keeps its last value."""

    def keep_last(v: Column) -> Column:
        es, rev = v["es"], v["rev"]
        # Entry i (0-based) is the last of its name when the first match in
        # the reversed names sits at reversed position n - i.
        kept = F.filter(es, lambda e, i: F.array_position(rev, e["name"]) == F.size(es) - i)
        return F.map_from_entries(kept)

    def with_names(es: Column) -> Column:
        return F.struct(es.alias("es"), F.reverse(F.transform(es, lambda e: e["name"])).alias("rev"))

    return let(let(entries, with_names), keep_last)


def _charge_from_code(code: Column) -> Column:
    items = list(CHARGE_CODES.items())
    out = F.when(code == items[0][0], F.lit(items[0][1]))
    for k, v in items[1:]:
        out = out.when(code == k, F.lit(v))
    return out.otherwise(F.lit(0))


def _property_block_entries(lines: Column, tag: str, n_atoms: Column, n_bonds: Column) -> Column:
    """(atom, value) pairs of ``M  CHG`` or ``M  ISO`` lines of the connection table.

    Layout: ``M  XXXnnn`` then n entries of eight columns, ``" aaa vvv"``.
    """
    pos = end_position(lines)
    first = 5 + n_atoms + n_bonds
    props = F.slice(lines, first, F.greatest(pos - first, F.lit(0)))
    tagged = F.filter(props, lambda l: l.startswith(tag))

    def entries(l: Column) -> Column:
        n = F.coalesce(int_field(l, 7, 3), F.lit(0))
        idx = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(
            idx,
            lambda j: F.struct(
                F.trim(F.substring(l, 11 + j * 8, 3)).try_cast("int").alias("atom"),
                F.trim(F.substring(l, 15 + j * 8, 3)).try_cast("int").alias("value"),
            ),
        )

    return F.flatten(F.transform(tagged, entries))


def _override(entries: Column, atom_no: Column, default: Column) -> Column:
    hits = F.filter(entries, lambda e: e["atom"] == atom_no)
    return F.coalesce(F.try_element_at(hits, F.lit(-1))["value"], default)


def atoms(lines: Column) -> Column:
    """Atoms of a valid record: ``array<struct<symbol, charge, isotope>>``.

    ``charge`` is the formal charge, from an ``M  CHG`` entry for that atom
    when present, else from the atom-line code.  ``isotope`` is the
    ``M  ISO`` mass when present, else the atom-line mass difference.
    """
    def build(v: Column) -> Column:
        ls, a, b = v["lines"], v["a"], v["b"]
        return let(
            F.struct(
                _property_block_entries(ls, "M  CHG", a, b).alias("chg"),
                _property_block_entries(ls, "M  ISO", a, b).alias("iso"),
                atom_lines(ls, a).alias("body"),
            ),
            lambda p: F.transform(
                p["body"],
                lambda l, i: F.struct(
                    F.trim(field(l, 32, 3)).alias("symbol"),
                    _override(p["chg"], i + 1, _charge_from_code(F.coalesce(int_field(l, 37, 3), F.lit(0)))).alias(
                        "charge"
                    ),
                    _override(p["iso"], i + 1, F.coalesce(int_field(l, 35, 2), F.lit(0))).alias("isotope"),
                ),
            ),
        )

    return let(_with_counts(lines), build)


def bonds(lines: Column) -> Column:
    """Bonds of a valid record: ``array<struct<a, b, order>>`` with 1-based atom numbers."""
    def build(v: Column) -> Column:
        return F.transform(
            bond_lines(v["lines"], v["a"], v["b"]),
            lambda l: F.struct(
                int_field(l, 1, 3).alias("a"),
                int_field(l, 4, 3).alias("b"),
                int_field(l, 7, 3).alias("order"),
            ),
        )

    return let(_with_counts(lines), build)
