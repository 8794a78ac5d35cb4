"""Plain-Python statement of snapshot flattening, for checking the Spark jobs."""

from __future__ import annotations

import decimal
import json

import pyarrow.parquet as pq

DOUBLES = ["current_price", "price_change_percentage_1h_in_currency",
           "price_change_percentage_24h_in_currency", "price_change_percentage_7d_in_currency"]
DECIMALS = ["market_cap", "total_volume"]
TEXT = ["id", "symbol", "name"]
SIX = decimal.Decimal("0.000001")


def responses(path: str) -> list[dict]:
    seen, out = set(), []
    for row in pq.read_table(path).to_pylist():
        if row["response_id"] not in seen:
            seen.add(row["response_id"])
            out.append(row)
    return out


def parse_array(body):
    if body is None:
        return None
    try:
        value = json.loads(body, parse_float=decimal.Decimal, parse_int=decimal.Decimal)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return str(v)


def _double(v):
    if isinstance(v, decimal.Decimal) or isinstance(v, float):
        return float(v)
    return None


def _decimal(v):
    if not isinstance(v, decimal.Decimal) or not v.is_finite():
        return None
    q = v.quantize(SIX, rounding=decimal.ROUND_HALF_UP)
    return q if abs(q) < decimal.Decimal(10) ** 32 else None


def scan(path: str) -> list[tuple]:
    rows = []
    for r in responses(path):
        if r["status_code"] != 200:
            continue
        items = parse_array(r["body"])
        if items is None or not all(isinstance(i, dict) for i in items):
            continue
        for pos, rec in enumerate(items, start=1):
            rows.append((r["response_id"], r["fetched_at"], r["vs_currency"], pos,
                         *[_text(rec.get(f)) for f in TEXT],
                         _double(rec.get("current_price")),
                         *[_decimal(rec.get(f)) for f in DECIMALS],
                         *[_double(rec.get(f)) for f in DOUBLES[1:]]))
    return rows


def rejects(path: str) -> list[tuple]:
    out = []
    for r in responses(path):
        if r["status_code"] != 200:
            out.append((r["response_id"], r["fetched_at"], r["status_code"], "http_error"))
        elif parse_array(r["body"]) is None:
            out.append((r["response_id"], r["fetched_at"], r["status_code"], "unparseable"))
    return out


def to_long(d):
    if d is None:
        return None
    v = int(d)  # truncates toward zero
    return v if -(2**63) <= v < 2**63 else None


def normalized(path: str) -> list[tuple]:
    out = []
    for (rid, fetched, cur, pos, cid, sym, name, price, cap, vol, c1, c24, c7) in scan(path):
        out.append((rid, pos, cur, cid, sym, name, price, to_long(cap), to_long(vol), c1, c24, c7, fetched))
    return out
