"""Queries that have a plain SQL statement of their result, compared with DuckDB on staged tables."""

from __future__ import annotations

import os
from collections import Counter

import duckdb
import pytest

from assayframe.operators import compounds as CP
from assayframe.operators import quality as QA
from assayframe.sources import tables as TB

CASES = [
    ("repeated_rows", lambda spark, root: QA.repeated_rows(TB.read_raw(spark, root, "sdf_records")), QA.REPEATED_ROWS_SQL),
    (
        "redelivered_records",
        lambda spark, root: QA.redelivered_records(TB.read_raw(spark, root, "sdf_records")),
        QA.REDELIVERED_RECORDS_SQL,
    ),
    (
        "melt_label_sheet",
        lambda spark, root: CP.melt_label_sheet(TB.read_table(spark, root, "label_rows")),
        CP.MELT_LABEL_SHEET_SQL,
    ),
]


def duck(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("sdf_records", "label_rows", "source_manifest"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{TB.table_path(root, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normal(value):
    return value.replace(tzinfo=None) if hasattr(value, "tzinfo") and value.tzinfo else value


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_dir, scale, name, query, sql):
    root = os.path.join(data_dir, scale)
    if not os.path.isdir(root):
        pytest.skip(f"no {scale} tables")
    cols, expected = duck(root, sql)
    got = query(spark, root).select(*cols).collect()
    assert Counter(tuple(normal(v) for v in r) for r in got) == Counter(tuple(normal(v) for v in r) for r in expected)
