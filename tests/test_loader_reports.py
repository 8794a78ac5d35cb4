"""Reports on the loader's progress and its rejects, against plain counts over the same tables."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests import bruteforce
from tickhouse import jobs


def _messages(tables_dir):
    path = f"{tables_dir}/tick_messages.parquet"
    reasons = {(m["partition"], m["offset"]): m for m in bruteforce.checked_messages(path)}
    return [(m, reasons[m["partition"], m["offset"]]) for m in pq.read_table(path).to_pylist()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_topic_lag(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    read = {(r["partition"], r["offset"]) for r in pq.read_table(f"{tables_dir}/consumed_offsets.parquet").to_pylist()}
    want = Counter()
    for message, checked in _messages(tables_dir):
        key = message["partition"], int(message["timestamp"].timestamp() // 3600 * 3600)
        known = (message["partition"], message["offset"]) in read
        want[*key, "waiting" if not known else "rejected" if checked["reason"] else "facts"] += 1
    got = Counter()
    for row in jobs.topic_lag(spark, tables_dir).selectExpr("*", "unix_seconds(send_hour) as at").collect():
        assert row["received"] == row["facts"] + row["rejected"] + row["waiting"]
        got.update({(row["partition"], row["at"], name): row[name] for name in ("facts", "rejected", "waiting") if row[name]})
    assert got == want


def test_quarantine_summary(spark, data_root):
    tables_dir = f"{data_root}/odd"
    want = Counter()
    for message, checked in _messages(tables_dir):
        if checked["reason"]:
            coin = checked["coin_id"] or (message["key"] or b"").decode("utf-8", "replace") or None
            want[checked["reason"], coin, message["timestamp"].date()] += 1
    rows = jobs.quarantine_summary(spark, tables_dir).collect()
    assert {(r["reason"], r["coin_id"], r["ingest_date"]): r["messages"] for r in rows} == want
