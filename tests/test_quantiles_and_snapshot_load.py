"""Quantile tolerance and the snapshot load's keys, checked by plain rules."""

import datetime
import math

import pyarrow.parquet as pq
import pytest

from tests import snapshot_rules
from tests.compare import assert_same_rows, duck
from tickhouse import jobs, reference_sql
from tickhouse.operators.reports import QUANTILES
from tickhouse.sources.tables import WAREHOUSE_TABLES


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_returns_quantiles_within_rank_tolerance(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    con = duck(tables_dir, WAREHOUSE_TABLES)
    star = reference_sql.QUERIES["star_view"]
    values = {}
    for coin, change in con.execute(
        f"SELECT coin_id, price_change_24h FROM ({star}) WHERE coin_id IS NOT NULL AND price_change_24h IS NOT NULL"
    ).fetchall():
        values.setdefault(coin, []).append(change)
    got = {r["coin_id"]: r for r in jobs.returns_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(values)
    for coin, xs in values.items():
        xs.sort()
        n = len(xs)
        row = got[coin]
        assert row["n"] == n
        tolerance = max(1, 0.01 * n)
        for p, name in zip(QUANTILES, ["q05", "q25", "q50", "q75", "q95"]):
            exact = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, x in enumerate(xs) if x == row[name]]
            assert ranks, (coin, name)
            assert min(abs(r - exact) for r in ranks) <= tolerance, (coin, name, ranks, exact)


def test_snapshot_load_keys_follow_plain_rules(spark, data_root):
    tables_dir = f"{data_root}/sf0.1"
    ranks = {"bitcoin": 1, "ethereum": 2, "solana": 3}
    ticks = [t for t in snapshot_rules.normalized(f"{tables_dir}/api_responses.parquet")
             if t[2] == "inr" and t[3] in ranks]
    ticks = [t for t in ticks if t[6] is None or math.isfinite(t[6])]
    ticks = [t for t in ticks if len(t[4] or "") <= 10 and len(t[5] or "") <= 100]
    wall = {t[:2]: t[12].astimezone(datetime.timezone.utc).replace(tzinfo=None) for t in ticks}
    ticks.sort(key=lambda t: (wall[t[:2]], t[0], t[1]))

    def lookup(table, col, key):
        rows = pq.read_table(f"{tables_dir}/{table}.parquet").to_pylist()
        best = {}
        for r in rows:
            if r[col] is not None:
                best[r[col]] = min(best.get(r[col], r[key]), r[key])
        return best, max(r[key] for r in rows)

    state = {
        "coin": lookup("dim_coin", "coin_id", "coin_key"),
        "date": lookup("dim_date", "full_date", "date_key"),
        "time": lookup("dim_time", "hour", "time_key"),
        "market": lookup("dim_market", "market_cap_rank", "market_key"),
    }
    state = {k: [dict(v[0]), v[1]] for k, v in state.items()}
    fact_id = max(r["fact_id"] for r in pq.read_table(f"{tables_dir}/fact_prices.parquet").to_pylist())
    want = []
    for t in ticks:
        w = wall[t[:2]]
        keys = []
        for name, value in [("coin", t[3]), ("date", w.date()), ("time", w.hour), ("market", ranks[t[3]])]:
            known = state[name][0]
            if value not in known:
                state[name][1] += 1
                known[value] = state[name][1]
            keys.append(known[value])
        fact_id += 1
        want.append((t[0], t[1], fact_id, *keys, t[3], *t[6:12], w))
    got = jobs.snapshot_to_warehouse(spark, tables_dir).collect()
    assert_same_rows(got, want, "snapshot_to_warehouse")
