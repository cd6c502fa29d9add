"""Builders of small made-up structure-data records for tests."""

from __future__ import annotations


def atom_line(symbol: str, mass_diff: int = 0, charge_code: int = 0) -> str:
    return f"{0.0:10.4f}{0.0:10.4f}{0.0:10.4f} {symbol:<3}{mass_diff:2d}{charge_code:3d}  0  0  0  0  0  0  0  0  0  0"


def bond_line(a: int, b: int, order: int = 1) -> str:
    return f"{a:3d}{b:3d}{order:3d}  0  0  0  0"


def record(
    title: str,
    atoms: list[str],
    bonds: list[tuple[int, int, int]],
    props: list[tuple[str, str]] = (),
    charges: list[tuple[int, int]] = (),
    isotopes: list[tuple[int, int]] = (),
    version: str = "V2000",
    end: str = "M  END",
    n_atoms: int | None = None,
    crlf: bool = False,
    header_suffix: str = "",
) -> str:
    """One record's text, ending with ``$$$$`` and a newline."""
    n_atoms = len(atoms) if n_atoms is None else n_atoms
    lines = [title, "  made-up  test record", ""]
    lines.append(f"{n_atoms:3d}{len(bonds):3d}  0  0  0  0  0  0  0  0999 {version}")
    lines += [atom_line(s) for s in atoms]
    lines += [bond_line(a, b, o) for a, b, o in bonds]
    if charges:
        lines.append(f"M  CHG{len(charges):3d}" + "".join(f" {a:3d} {c:3d}" for a, c in charges))
    if isotopes:
        lines.append(f"M  ISO{len(isotopes):3d}" + "".join(f" {a:3d} {m:3d}" for a, m in isotopes))
    lines.append(end)
    for name, value in props:
        lines.append(f">  <{name}>{header_suffix}")
        lines += value.split("\n")
        lines.append("")
    lines.append("$$$$")
    sep = "\r\n" if crlf else "\n"
    return sep.join(lines) + sep


# Ethanol, heavy atoms only: C-C-O.
ETHANOL = (["C", "C", "O"], [(1, 2, 1), (2, 3, 1)])
# The same molecule with its atoms listed in another order: O-C-C.
ETHANOL_REORDERED = (["O", "C", "C"], [(2, 1, 1), (3, 2, 1)])
# Methylamine: C-N.
METHYLAMINE = (["C", "N"], [(1, 2, 1)])
# Sodium acetate as a salt: CC(=O)[O-] and a separate [Na+].
SODIUM_ACETATE = (["C", "C", "O", "O", "Na"], [(1, 2, 1), (2, 3, 2), (2, 4, 1)])
ACETATE_CHARGES = [(4, -1), (5, 1)]
# Acetic acid, the neutral parent of the salt.
ACETIC_ACID = (["C", "C", "O", "O"], [(1, 2, 1), (2, 3, 2), (2, 4, 1)])
