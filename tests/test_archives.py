"""Zip archives, staged and as files, on made-up records."""

from __future__ import annotations

import io
import zipfile

import pytest

from assayframe.__main__ import main
from assayframe.sources import archives as AR
from assayframe.sources import zip_streams as Z
from sdf import ETHANOL, METHYLAMINE, record

TRAIN = record("a", *ETHANOL, [("ID", "T1"), ("NR-AR", "1")]) + record("bad", *ETHANOL, end="M  EDN")
SCORE = record("b", *METHYLAMINE, [("ID", "S1")], crlf=True)
SHEET = "ID\tNR-AR\nS1\t0\n"


class Pipe(io.RawIOBase):
    """A target that can't be rewound, so that sizes follow each member."""

    def __init__(self):
        self.data = b""

    def writable(self):
        return True

    def write(self, piece):
        self.data += bytes(piece)
        return len(piece)


def zipped(members, packing=zipfile.ZIP_DEFLATED, piped=False, large=False) -> bytes:
    target = Pipe() if piped else io.BytesIO()
    with zipfile.ZipFile(target, "w", packing) as archive:
        for name, text in members:
            with archive.open(name, "w", force_zip64=large) as member:
                member.write(text.encode())
    return target.data if piped else target.getvalue()


@pytest.mark.parametrize("chunk", [1, 1000, 10**9])
@pytest.mark.parametrize("form", [{}, {"packing": zipfile.ZIP_STORED}, {"piped": True}, {"large": True}, {"piped": True, "large": True}])
def test_members_are_read_front_to_back(chunk, form):
    members = [("a/é.sdf", TRAIN * 3), ("empty.txt", ""), ("../b.sdf", SCORE)]
    data = zipped(members, **form)
    chunks = [data[i : i + chunk] for i in range(0, len(data), chunk)]
    assert [(name, b"".join(content).decode()) for name, content in Z.members("x", chunks)] == members


def test_damaged_archives_are_found():
    data = zipped([("a.sdf", TRAIN * 9)])
    for damaged in (b"", b"no zip file", data[: len(data) // 2], data[:60] + b"zz" + data[62:]):
        with pytest.raises(Z.UnreadableArchive, match="x.zip"):
            for _ in Z.members("x.zip", [damaged]):
                pass


def test_records_come_before_the_member_ends():
    """A member larger than memory works: its first record needs only its first chunks."""
    data, read = zipped([("a.sdf", TRAIN * 20_000)]), []
    chunks = (read.append(i) or data[i : i + 100] for i in range(0, len(data), 100))
    first = next(AR.archive_rows("x", chunks))
    assert first == ("a.sdf", "a.sdf", 0, TRAIN.split("\n$$$$")[0])
    assert len(read) < len(data) / 100 / 4


def test_records_of_a_member():
    texts = {"a\r\n$$$$\r\nb\n$$$$\n": ["a", "b"], "a\n$$$$\nb\n": ["a", "b\n"], "a\n$$$$\n \n": ["a"], "": [], "$$$$\n\n$$$$": ["", ""], "x $$$$\n$$$$ y": ["x $$$$\n$$$$ y"]}
    for text, records in texts.items():
        data = text.encode()
        assert list(AR.records_of([data])) == records
        assert list(AR.records_of(data[i : i + 1] for i in range(len(data)))) == records


def delivery(folder, files):
    folder.mkdir()
    for name, data in files.items():
        (folder / name).write_bytes(data)
    manifest = folder.parent / "manifest.csv"
    manifest.write_text("source,fold,id_property\ntrain.sdf,0,ID\nscore.sdf,2,ID\n")
    return str(folder), str(folder.parent / f"{folder.name}-out"), "--manifest", str(manifest)


def tables(spark, out):
    def rows(name):
        return sorted(str(r) for r in spark.read.parquet(f"{out}/{name}.parquet").drop("record_key").collect())

    return {name: rows(name) for name in ("compounds", "assays", "quarantine", "compound_ids", "assay_ids", "flattened", "features_bond_pair")}


def test_archives_give_the_tables_of_their_files(spark, tmp_path):
    plain = delivery(tmp_path / "plain", {"train.sdf": TRAIN.encode(), "score.sdf": SCORE.encode(), "labels.txt": SHEET.encode()})
    packed = delivery(
        tmp_path / "packed",
        {
            "1.zip": zipped([("deliv/train.sdf", TRAIN), ("readme.txt", "made up")]),
            "2 b.zip": zipped([("../score.sdf", SCORE), ("train.sdf", "")], piped=True),
            "labels.txt": SHEET.replace("\n", "\r\n").encode(),
        },
    )
    main(["run", *plain, "--type", "bond_pair"])
    main(["run", *packed, "--type", "bond_pair", "--num-partitions", "3"])
    assert spark.read.parquet(f"{packed[1]}/features_bond_pair.parquet").count() == 2
    assert tables(spark, packed[1]) == tables(spark, plain[1])


GOOD = {"1.zip": zipped([("train.sdf", TRAIN)]), "labels.txt": SHEET.encode()}


@pytest.mark.parametrize(
    "files, error",
    [
        (GOOD | {"2.zip": b""}, "empty or hidden"),
        (GOOD | {"_2.zip": GOOD["1.zip"]}, "empty or hidden"),
        (GOOD | {"2.zip": GOOD["1.zip"][:-200]}, "ends too early"),
        (GOOD | {"2.zip": zipped([("other.sdf", "")])}, "other.sdf"),
        (GOOD | {"more.txt": b""}, "one .txt"),
        (GOOD | {"train.sdf": b""}, "both archives"),
    ],
)
def test_bad_deliveries_fail_before_any_write(spark, tmp_path, files, error):
    given = delivery(tmp_path / "in", files)
    with pytest.raises(Exception, match=error):
        main(["run", *given])
    with pytest.raises(ValueError, match="unknown feature type"):
        main(["run", *given, "--type", "none"])
    assert not (tmp_path / "in-out").exists()
