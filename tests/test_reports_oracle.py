"""Warehouse reports and feed queries against their reference SQL in DuckDB."""

import pytest

from tests.compare import assert_same_rows, duck
from tickhouse import jobs, reference_sql
from tickhouse.sources.tables import WAREHOUSE_TABLES

ORDERED = {"latest_prices", "coin_ticker"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_matches_reference_sql(spark, data_root, scale, name):
    tables_dir = f"{data_root}/{scale}"
    got = getattr(jobs, name)(spark, tables_dir)
    con = duck(tables_dir, WAREHOUSE_TABLES)
    result = con.execute(reference_sql.QUERIES[name])
    want = result.fetchall()
    assert got.columns == [d[0] for d in result.description]
    rows = got.collect()
    if name in ORDERED:
        assert [tuple(r) for r in rows] == [tuple(r) for r in want]
    assert_same_rows(rows, want, name)
