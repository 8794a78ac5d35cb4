"""Decoding and validation of topic messages, checked against a plain-Python version."""

import pytest

from tests import bruteforce
from tests.compare import assert_same_rows
from tickhouse import jobs

SCALES = ["odd", "sf0.01", "sf0.1"]


@pytest.fixture(scope="module")
def expected(data_root):
    return {s: bruteforce.checked_messages(f"{data_root}/{s}/tick_messages.parquet") for s in SCALES}


@pytest.mark.parametrize("scale", SCALES)
def test_decode_ticks(spark, data_root, expected, scale):
    got = jobs.decode_ticks(spark, f"{data_root}/{scale}").collect()
    want = [
        (m["partition"], m["offset"], bruteforce.text_of(m["key"]), *[m[f] for f in bruteforce.FIELDS], m["flagged"])
        for m in expected[scale]
    ]
    assert_same_rows(got, want, "decode_ticks")


@pytest.mark.parametrize("scale", SCALES)
def test_reject_bad_ticks(spark, data_root, expected, scale):
    got = jobs.reject_bad_ticks(spark, f"{data_root}/{scale}").collect()
    want = [(m["partition"], m["offset"], m["reason"], m["value_text"]) for m in expected[scale] if m["reason"]]
    assert_same_rows(got, want, "reject_bad_ticks")
    assert {r.reason for r in got} <= {"malformed", "missing_coin_id", "too_long", "non_finite", "bad_timestamp"}


@pytest.mark.parametrize("scale", SCALES)
def test_valid_ticks(spark, data_root, expected, scale):
    got = jobs.valid_ticks(spark, f"{data_root}/{scale}").collect()
    fields = [f for f in bruteforce.FIELDS if f != "recorded_at"]
    want = [
        (m["partition"], m["offset"], *[m[f] for f in fields], m["event_time"])
        for m in expected[scale]
        if m["reason"] is None
    ]
    assert_same_rows(got, want, "valid_ticks")


def test_every_message_is_valid_or_rejected(spark, data_root):
    tables_dir = f"{data_root}/odd"
    total = jobs.decode_ticks(spark, tables_dir).count()
    assert jobs.valid_ticks(spark, tables_dir).count() + jobs.reject_bad_ticks(spark, tables_dir).count() == total


def test_reject_summary_and_late_ticks(spark, data_root, expected):
    import datetime

    import pyarrow.parquet as pq

    tables_dir = f"{data_root}/sf0.01"
    sent = {(r["partition"], r["offset"]): r["timestamp"] for r in
            pq.read_table(f"{tables_dir}/tick_messages.parquet", columns=["partition", "offset", "timestamp"]).to_pylist()}
    summary, keys = {}, {}
    late = {}
    for m in expected["sf0.01"]:
        ts = sent[(m["partition"], m["offset"])].astimezone(datetime.timezone.utc)
        day = ts.date()
        if m["reason"]:
            group = (m["reason"], day)
            summary[group] = summary.get(group, 0) + 1
            keys.setdefault(group, set()).add(m["key"])
        else:
            lag = (ts.replace(tzinfo=None) - m["event_time"]).total_seconds()
            ticks, n_late, top = late.get((m["coin_id"], day), (0, 0, None))
            late[(m["coin_id"], day)] = (ticks + 1, n_late + (lag > 300), lag if top is None else max(top, lag))
    want = [(r, d, n, len({k for k in keys[(r, d)] if k is not None})) for (r, d), n in summary.items()]
    assert_same_rows(jobs.reject_summary(spark, tables_dir).collect(), want, "reject_summary")
    want_late = [(c, d, t, n, top) for (c, d), (t, n, top) in late.items()]
    assert_same_rows(jobs.late_ticks(spark, tables_dir).collect(), want_late, "late_ticks")


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_price_gaps(spark, data_root, expected, scale):
    ticks = {}
    for m in expected[scale]:
        if m["reason"] is None:
            ticks.setdefault(m["coin_id"], []).append((m["event_time"], m["partition"], m["offset"]))
    want = []
    for coin, rows in ticks.items():
        rows.sort()
        for (before, _, _), (after, _, _) in zip(rows, rows[1:]):
            seconds = (after - before).total_seconds()
            if seconds > 3600:
                want.append((coin, before, after, seconds))
    got = jobs.price_gaps(spark, f"{data_root}/{scale}").collect()
    assert want
    assert_same_rows(got, want, "price_gaps")
