"""Market snapshots: flattening, rejects, paging, routing and encoding."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from tests import snapshot_rules
from tests.compare import assert_same_rows
from tickhouse import jobs, schemas
from tickhouse.operators import snapshots

SCALES = ["odd", "sf0.1"]


@pytest.mark.parametrize("scale", SCALES)
def test_scan_rejects_and_normalize(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    path = f"{tables_dir}/api_responses.parquet"
    assert_same_rows(jobs.snapshot_scan(spark, tables_dir).collect(), snapshot_rules.scan(path), "scan")
    assert_same_rows(jobs.snapshot_rejects(spark, tables_dir).collect(), snapshot_rules.rejects(path), "rejects")
    assert_same_rows(jobs.normalize_ticks(spark, tables_dir).collect(), snapshot_rules.normalized(path), "normalize")


def test_watchlist_and_page(spark, data_root):
    tables_dir = f"{data_root}/odd"
    path = f"{tables_dir}/api_responses.parquet"
    ticks = snapshot_rules.normalized(path)
    want = [(t[0], t[1], *t[3:]) for t in ticks if t[2] == "inr" and t[3] in ("bitcoin", "ethereum", "solana")]
    assert_same_rows(jobs.watchlist_filter(spark, tables_dir).collect(), want, "watchlist")
    pages = {}
    for t in ticks:
        pages.setdefault(t[0], []).append(t)
    want_page = []
    for rid, items in pages.items():
        items.sort(key=lambda t: (t[7] is None, -(t[7] or 0), t[3] is None, t[3] or "", t[1]))
        want_page += [(rid, rank, t[3], t[7], t[6]) for rank, t in enumerate(items[:100], start=1)]
    assert_same_rows(jobs.market_cap_page(spark, tables_dir).collect(), want_page, "market_cap_page")


def test_encode_round_trip(spark, data_root):
    tables_dir = f"{data_root}/odd"
    encoded = {(r["response_id"], r["position"]): r for r in jobs.encode_ticks(spark, tables_dir).collect()}
    ticks = [t for t in snapshot_rules.normalized(f"{tables_dir}/api_responses.parquet") if t[3] is not None]
    assert len(encoded) == len(ticks)
    for t in ticks:
        row = encoded[(t[0], t[1])]
        assert row["key"].decode() == t[3]
        value = json.loads(row["value"].decode())
        assert list(value) == [name for name, _ in schemas.TICK_FIELDS]
        assert [value[k] for k in ["coin_id", "symbol", "name", "current_price", "market_cap", "volume",
                                   "price_change_1h", "price_change_24h", "price_change_7d"]] == list(t[3:12])
        fetched = t[12].astimezone(datetime.timezone.utc)
        assert datetime.datetime.fromisoformat(value["recorded_at"]) == fetched
        assert ".000000" not in value["recorded_at"]


def test_keyed_routing_laws(spark, data_root):
    rows = jobs.keyed_routing(spark, f"{data_root}/sf0.1").collect()
    parts = {}
    for r in rows:
        parts.setdefault(r["coin_id"], set()).add(r["partition"])
    assert all(len(p) == 1 for p in parts.values())
    assert parts.get("bitcoin", {0}) == {0} and parts.get("ethereum", {1}) == {1} and parts.get("solana", {2}) == {2}
    by_partition = {}
    for r in rows:
        by_partition.setdefault(r["partition"], []).append(r["seq"])
    for seqs in by_partition.values():
        assert sorted(seqs) == list(range(1, len(seqs) + 1))


def test_keyed_routing_orders_by_time(spark):
    # Made-up ticks: two coins sharing partition 0, out of order.
    rows = [(3, 1, "bitcoin", datetime.datetime(2025, 3, 1, 10)), (1, 1, "bitcoin", datetime.datetime(2025, 3, 1, 9)),
            (2, 5, "zzz", datetime.datetime(2025, 3, 1, 9, 30)), (4, 2, "ethereum", datetime.datetime(2025, 3, 1, 8))]
    df = spark.createDataFrame(rows, "response_id long, position int, coin_id string, recorded_at timestamp")
    mapping = {"bitcoin": 0, "zzz": 0, "ethereum": 1}
    got = {(r["response_id"], r["position"]): (r["partition"], r["seq"])
           for r in snapshots.keyed_routing(df, 3, mapping).collect()}
    assert got == {(1, 1): (0, 1), (2, 5): (0, 2), (3, 1): (0, 3), (4, 2): (1, 1)}


def test_iso_timestamp_laws(spark, data_root):
    rows = jobs.iso_timestamp(spark, f"{data_root}/sf0.1").collect()
    assert rows and all(r["parsed"] == r["fetched_at"] for r in rows)
    assert all(".000000" not in r["wire"] and r["wire"].endswith("+00:00") for r in rows)


def test_flattening_edge_bodies(spark):
    # Made-up response bodies: cut off, error object, HTML, empty, quoted and huge numbers.
    good = '[{"id":"bitcoin","market_cap":1e21,"total_volume":"5.5","current_price":NaN},{"id":"b","market_cap":12.75}]'
    rows = [
        (1, good, 200), (2, '[{"id":"a"},{"id":', 200), (3, '{"error":"rate limited"}', 200),
        (4, "<html>bad gateway</html>", 502), (5, "[]", 200), (6, None, 200), (7, '{"status":429}', 429),
        (8, "<html>oops</html>", 200),
    ]
    df = spark.createDataFrame(
        [(rid, datetime.datetime(2025, 3, 1), "u", "inr", 1, 100, status, body) for rid, body, status in rows],
        schemas.API_RESPONSE,
    )
    scanned = {(r["response_id"], r["position"]): r for r in snapshots.snapshot_scan(df).collect()}
    assert sorted(scanned) == [(1, 1), (1, 2)]
    assert scanned[(1, 1)]["total_volume"] is None
    assert str(scanned[(1, 1)]["market_cap"]) == "1000000000000000000000.000000"
    normalized = {r["position"]: r for r in snapshots.normalize_ticks(snapshots.snapshot_scan(df)).collect()}
    assert normalized[1]["market_cap"] is None and normalized[2]["market_cap"] == 12
    reasons = {r["response_id"]: r["reason"] for r in snapshots.snapshot_rejects(df).collect()}
    assert reasons == {2: "unparseable", 3: "unparseable", 4: "http_error", 6: "unparseable", 7: "http_error",
                       8: "unparseable"}


def test_published_messages_decode_to_the_watched_ticks(spark, data_root):
    from tickhouse.plans import produce
    from tickhouse.plans.workspace import new_folder
    from tickhouse.sources import tables
    from tickhouse.sources.topic import FileTopic

    tables_dir = f"{data_root}/sf0.1"
    topic = FileTopic(new_folder(spark, "test-topic"))
    produce.publish_snapshots(tables.read_responses(spark, tables_dir), topic, new_folder(spark, "test-rejects"))
    published = produce.published_ticks(topic.read(spark, headers=True)).collect()
    watched = jobs.watchlist_filter(spark, tables_dir).collect()
    assert_same_rows([(r["response_id"], r["position"], *list(r)[3:]) for r in published],
                     [tuple(r) for r in watched], "published")
    assert all(r["key"] == r["coin_id"] for r in published)
    messages_ = topic.read(spark).collect()
    parts = {}
    for m in messages_:
        parts.setdefault(m["key"], set()).add(m["partition"])
    assert parts.get(b"bitcoin", {0}) == {0} and parts.get(b"ethereum", {1}) == {1}
    by_partition = {}
    for r, m in zip(sorted(published, key=lambda r: (r["response_id"], r["position"])),
                    sorted(topic.read(spark, headers=True).collect(),
                           key=lambda m: (int(dict(m["headers"])["response_id"]), int(dict(m["headers"])["position"])))):
        by_partition.setdefault(m["partition"], []).append((m["offset"], r["recorded_at"], r["coin_id"]))
    for rows in by_partition.values():
        rows.sort()
        assert [o for o, _, _ in rows] == list(range(len(rows)))
        assert [(t, c) for _, t, c in rows] == sorted((t, c) for _, t, c in rows)


def test_snapshot_vs_topic_matches_plain_rules(spark, data_root):
    from tests import bruteforce

    tables_dir = f"{data_root}/sf0.1"
    snap = {}
    for t in snapshot_rules.normalized(f"{tables_dir}/api_responses.parquet"):
        if t[2] != "inr" or t[3] not in ("bitcoin", "ethereum", "solana"):
            continue
        wall = t[12].astimezone(datetime.timezone.utc).replace(tzinfo=None)
        key = (t[3], wall.replace(minute=0, second=0, microsecond=0))
        order = (wall, t[0], t[1])
        if key not in snap or order > snap[key][0]:
            snap[key] = (order, t[6])
    topic = {}
    for m in bruteforce.checked_messages(f"{tables_dir}/tick_messages.parquet"):
        if m["reason"] is None:
            key = (m["coin_id"], m["event_time"].replace(minute=0, second=0, microsecond=0))
            order = (m["event_time"], m["partition"], m["offset"])
            if key not in topic or order > topic[key][0]:
                topic[key] = (order, m["current_price"])
    want = []
    for key in snap.keys() & topic.keys():
        s_price, t_price = snap[key][1], topic[key][1]
        diff = None if s_price is None or t_price is None else t_price - s_price
        rel = None if diff is None or s_price == 0 else diff / s_price
        want.append((*key, s_price, t_price, diff, rel))
    assert want
    assert_same_rows(jobs.snapshot_vs_topic(spark, tables_dir).collect(), want, "snapshot_vs_topic")
