"""Helpers that compare Spark results with expected rows."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb


def duck(tables_dir: str, names: list[str]) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 6) if abs(value) < 1e12 else float(f"{value:.12g}")
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=repr)


def assert_same_rows(actual_rows, expected_rows, context: str = "") -> None:
    got, want = normalized(actual_rows), normalized(expected_rows)
    assert len(got) == len(want), f"{context}: {len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert len(g) == len(w), f"{context}: {g} vs {w}"
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), f"{context}: {g} != {w}"
            else:
                assert a == b, f"{context}: {g} != {w}"
