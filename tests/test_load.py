"""Warehouse loading: keys, fact ids, replays and failures."""

import datetime

import pyarrow.parquet as pq
import pytest

from tests import bruteforce
from tests.compare import assert_same_rows
from tickhouse import jobs, schemas
from tickhouse.plans.workspace import new_folder
from tickhouse.sources.warehouse import Warehouse

RANKS = {"bitcoin": 1, "ethereum": 2, "solana": 3}
MEASURES = schemas.MEASURES


def _lookup(path, lookup, key):
    best = {}
    for row in pq.read_table(path).to_pylist():
        if row[lookup] is None:
            continue
        best[row[lookup]] = min(best.get(row[lookup], row[key]), row[key])
    top = max((r[key] for r in pq.read_table(path).to_pylist()), default=0)
    return best, top


def expected_backfill(tables_dir):
    """Plain-Python statement of the backfill's keys and fact ids."""
    valid = [m for m in bruteforce.checked_messages(f"{tables_dir}/tick_messages.parquet") if m["reason"] is None]
    valid.sort(key=lambda m: (m["event_time"], m["partition"], m["offset"]))
    dims = {
        "coin": (_lookup(f"{tables_dir}/dim_coin.parquet", "coin_id", "coin_key"), lambda m: m["coin_id"]),
        "date": (_lookup(f"{tables_dir}/dim_date.parquet", "full_date", "date_key"), lambda m: m["event_time"].date()),
        "time": (_lookup(f"{tables_dir}/dim_time.parquet", "hour", "time_key"), lambda m: m["event_time"].hour),
        "market": (_lookup(f"{tables_dir}/dim_market.parquet", "market_cap_rank", "market_key"),
                   lambda m: RANKS.get(m["coin_id"], 99)),
    }
    state = {name: [dict(known), top] for name, ((known, top), _) in dims.items()}
    fact_id = max(r["fact_id"] for r in pq.read_table(f"{tables_dir}/fact_prices.parquet").to_pylist())
    rows = []
    for m in valid:
        keys = []
        for name, (_, value_of) in dims.items():
            known, top = state[name]
            value = value_of(m)
            if value not in known:
                state[name][1] = top = top + 1
                known[value] = top
            keys.append(known[value])
        fact_id += 1
        rows.append((m["partition"], m["offset"], fact_id, *keys, m["coin_id"], *[m[c] for c in MEASURES],
                     m["event_time"]))
    return rows, state


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_backfill_matches_plain_rules(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    want, _ = expected_backfill(tables_dir)
    got = jobs.topic_backfill(spark, tables_dir).collect()
    assert_same_rows(got, want, "topic_backfill")


def test_upserts_match_plain_rules(spark, data_root):
    tables_dir = f"{data_root}/odd"
    _, state = expected_backfill(tables_dir)
    coins = {r["coin_id"]: r["coin_key"] for r in jobs.upsert_dim_coin(spark, tables_dir).collect() if r["coin_id"]}
    for coin, key in state["coin"][0].items():
        assert coins[coin] == key
    hours = jobs.upsert_dim_time(spark, tables_dir).collect()
    assert len(hours) == len({r["time_key"] for r in hours})
    ranks = {r["market_cap_rank"]: r["market_key"] for r in jobs.upsert_dim_market(spark, tables_dir).collect()}
    assert ranks == {k: v for k, v in state["market"][0].items()}
    dates = {r["full_date"]: r["date_key"] for r in jobs.upsert_dim_date(spark, tables_dir).collect() if r["full_date"]}
    assert dates == state["date"][0]


def test_fact_append_and_audit_laws(spark, data_root):
    tables_dir = f"{data_root}/sf0.001"
    valid = jobs.valid_ticks(spark, tables_dir).count()
    messages_total = jobs.decode_ticks(spark, tables_dir).count()
    existing = pq.read_table(f"{tables_dir}/fact_prices.parquet").num_rows
    facts = jobs.fact_append(spark, tables_dir)
    assert facts.count() == existing + valid
    assert facts.select("fact_id").distinct().count() == existing + valid
    audit = jobs.batch_audit(spark, tables_dir).collect()
    assert len(audit) == 1
    row = audit[0]
    assert row["received"] == messages_total == row["rejected"] + row["inserted"]
    assert row["inserted"] == valid
    top = max(r["fact_id"] for r in pq.read_table(f"{tables_dir}/fact_prices.parquet").to_pylist())
    assert row["max_fact_id"] == top + valid


def _tick(coin, name, recorded_at):
    # Made-up ticks for a two-batch load.
    return (f'{{"coin_id":"{coin}","symbol":"{coin[:3]}","name":"{name}","current_price":1.0,'
            f'"recorded_at":"{recorded_at}"}}')


def test_reading_a_table_with_the_wrong_types_fails(spark, data_root):
    from tickhouse.plans.workspace import new_folder
    from tickhouse.sources.warehouse import SchemaMismatch, read_checked

    folder = new_folder(spark, "test-bad-table")
    # Made-up dimension whose key is text instead of a 64-bit integer.
    spark.createDataFrame([("1", 5, "Large Cap", "Medium", "Bullish")],
                          "market_key string, market_cap_rank int, market_cap_category string, "
                          "volatility_level string, trend string").write.parquet(folder)
    with pytest.raises(SchemaMismatch, match="market_key"):
        read_checked(spark, folder, "dim_market")
    good = read_checked(spark, f"{data_root}/sf0.001/dim_market.parquet", "dim_market")
    assert good.count() == 4
