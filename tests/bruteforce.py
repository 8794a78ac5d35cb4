"""Plain-Python statements of the message rules, used to check the Spark jobs.

Slow and single-threaded on purpose: it reads the whole table into memory and
decides every message with the standard library only.
"""

from __future__ import annotations

import datetime
import json
import math
import re

import pyarrow.parquet as pq

TEXT = ["coin_id", "symbol", "name", "recorded_at"]
DOUBLES = ["current_price", "price_change_1h", "price_change_24h", "price_change_7d"]
LONGS = ["market_cap", "volume"]
FIELDS = ["coin_id", "symbol", "name", "current_price", "market_cap", "volume",
          "price_change_1h", "price_change_24h", "price_change_7d", "recorded_at"]
ISO = re.compile(r"^(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d)(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)$")


def text_of(raw: bytes | None) -> str | None:
    return None if raw is None else raw.decode("utf-8", errors="replace")


def decode(raw: bytes | None) -> tuple[dict, bool, bool]:
    """(fields, is_object, flagged) of one message value."""
    empty = dict.fromkeys(FIELDS)
    text = text_of(raw)
    if text is None or text == "":
        return empty, False, True
    try:
        obj = json.loads(text)
    except ValueError:
        return empty, False, True
    if not isinstance(obj, dict):
        return empty, False, True
    out, flagged = {}, False
    for name in FIELDS:
        value = obj.get(name)
        if value is None:
            out[name] = None
        elif name in TEXT:
            if isinstance(value, str):
                out[name] = value
            elif isinstance(value, bool):
                out[name] = "true" if value else "false"
            elif isinstance(value, (int, float)):
                out[name] = str(value)
            else:
                out[name] = json.dumps(value, separators=(",", ":"))
        elif name in DOUBLES:
            if isinstance(value, (int, float)) and not isinstance(value, bool):
                out[name] = float(value)
            else:
                out[name], flagged = None, True
        else:
            if isinstance(value, int) and not isinstance(value, bool) and -(2**63) <= value < 2**63:
                out[name] = value
            else:
                out[name], flagged = None, True
    return out, True, flagged


def instant(text: str | None) -> datetime.datetime | None:
    """UTC wall clock of strict ISO-8601 text with a zone, else None."""
    if text is None:
        return None
    m = ISO.match(text)
    if not m:
        return None
    fraction = (m.group(2) or ".0")[1:7].ljust(6, "0")
    zone = m.group(3)
    if zone == "Z":
        zone = "+00:00"
    elif len(zone) == 3:
        zone += ":00"
    elif ":" not in zone:
        zone = zone[:3] + ":" + zone[3:]
    try:
        parsed = datetime.datetime.fromisoformat(f"{m.group(1)}.{fraction}{zone}")
    except ValueError:
        return None
    return parsed.astimezone(datetime.timezone.utc).replace(tzinfo=None)


def _non_finite(x) -> bool:
    return x is not None and (math.isnan(x) or math.isinf(x))


def reason(fields: dict, is_object: bool) -> str | None:
    if not is_object:
        return "malformed"
    if fields["coin_id"] is None or fields["coin_id"] == "":
        return "missing_coin_id"
    if len(fields["coin_id"]) > 50 or len(fields["symbol"] or "") > 10 or len(fields["name"] or "") > 100:
        return "too_long"
    if any(_non_finite(fields[c]) for c in DOUBLES):
        return "non_finite"
    if instant(fields["recorded_at"]) is None:
        return "bad_timestamp"
    return None


def checked_messages(path: str) -> list[dict]:
    """Every message with its decoded fields, reason and event time."""
    table = pq.read_table(path, columns=["key", "value", "partition", "offset"]).to_pylist()
    out = []
    for row in table:
        fields, is_object, flagged = decode(row["value"])
        why = reason(fields, is_object)
        out.append({
            "partition": row["partition"],
            "offset": row["offset"],
            "key": row["key"],
            "value_text": text_of(row["value"]),
            **fields,
            "flagged": flagged,
            "reason": why,
            "event_time": instant(fields["recorded_at"]) if why is None else None,
        })
    return out
