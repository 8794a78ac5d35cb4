"""Reports and lookups on a few made-up facts, with results worked out by hand."""

import datetime
import json

import duckdb
import pytest

from tickhouse import schemas
from tickhouse.operators import dimensions, market_history, messages, reports
from tickhouse.plans import serve


def at(day, hour):
    return datetime.datetime(2025, 3, day, hour)


@pytest.fixture(scope="module")
def warehouse(spark):
    facts = [  # coin, day, hour, price, cap, volume, 24-hour change
        (1, 1, 9, 100.0, 1000, 5, 2.0), (1, 1, 15, 110.0, 1100, 7, -1.0), (1, 2, 9, 121.0, 1200, None, 3.0), (1, 3, 9, 121.0, 1200, 1, None),
        (2, 1, 9, 10.0, 400, 2, -4.0), (2, 2, 9, 12.1, 300, 2, 0.0), (2, 3, 20, 14.641, None, 2, 9.5),
        (3, 2, 10, None, 500, 1, 3.0), (4, 1, 9, 7.0, 9, 9, 9.0),
    ]
    rows = []
    for i, (coin, day, hour, price, cap, volume, change) in enumerate(facts, 1):
        values = {"fact_id": i, "coin_key": coin, "date_key": day, "time_key": hour, "market_key": 1, "current_price": price,
                  "market_cap": cap, "volume": volume, "price_change_24h": change, "recorded_at": at(day, hour)}
        rows.append(tuple(values.get(f.name) for f in schemas.FACT_PRICES.fields))
    coins = [(1, "bitcoin", "btc", "Bitcoin", None, None, None), (2, "ether", "eth", "Ether", None, None, None), (3, "new", "n", "New", None, None, None), (4, None, None, None, None, None, None)]
    dates = [(day, datetime.date(2025, 3, day), day, 3, 2025, 1, "x", "March", day < 3) for day in (1, 2, 3)]
    times = [(hour, f"{hour:02}:00:00", hour, 0, "AM", "Asia Session" if hour < 12 else "US Session") for hour in (9, 10, 15, 20)]
    made = {"dim_coin": coins, "dim_date": dates, "dim_time": times, "dim_market": [(1, 99, "Mid Cap", "Medium", "Bullish")], "fact_prices": rows}
    return {name: spark.createDataFrame(rows, schemas.WAREHOUSE[name]) for name, rows in made.items()}


def found(df, *columns):
    return {tuple(row) for row in (df.select(*columns) if columns else df).collect()}


def test_market_reports(warehouse):
    star = reports.star_view(*[warehouse[name] for name in ("fact_prices", "dim_coin", "dim_date", "dim_time", "dim_market")])
    view = reports.dashboard_view(star)
    day = [datetime.date(2025, 3, i) for i in (1, 2, 3)]
    assert found(reports.live_ticker(view), "coin_id", "fact_id") == {("bitcoin", 4), ("ether", 7), ("new", 8)}
    assert ("bitcoin", day[0], "US Session", 110.0, 110.0, 1) in found(reports.session_high_low(view))
    assert ("bitcoin", at(1, 15), 110.0, 110.0, 1) in found(reports.intraday_trend(view))
    assert found(reports.volume_by_session(view), "coin_id", "trading_session", "total_volume", "mean_volume") >= {("bitcoin", "Asia Session", 6, 3.0)}
    assert found(reports.sentiment_index(view), "coin_id", "known", "positive") == {("bitcoin", 3, 2), ("ether", 3, 1), ("new", 1, 1)}
    assert found(reports.returns_distribution(view).where("coin_id = 'ether'"), "bin_low", "ticks") == {(-4.0, 1), (0.0, 1), (9.0, 1)}
    assert found(market_history.top_movers(view), "full_date", "direction", "position", "coin_id", "change_24h") == {
        (day[0], "down", 1, "ether", -4.0), (day[0], "down", 2, "bitcoin", -1.0), (day[1], "up", 1, "bitcoin", 3.0),
        (day[1], "up", 2, "new", 3.0), (day[2], "up", 1, "ether", 9.5)}
    index = sorted(market_history.market_index(view).collect())
    assert [(r.full_date, r.coins, int(r.total_cap)) for r in index] == [(day[0], 2, 1500), (day[1], 3, 2000), (day[2], 3, 2000)]
    assert [round(r.index_value, 9) for r in index] == [100.0, 100.0, 100.0]  # 1200 + 300 after 1100 + 400
    (beta,) = market_history.coin_beta(view).collect()  # returns of 10 % and 0 beside 21 % and 21 %
    assert (beta.coin_id, beta.days, beta.correlation) == ("ether", 2, None) and abs(beta.beta) < 1e-9
    assert found(market_history.market_dominance(view).where("full_date = '2025-03-02'"), "coin_id", "share") == {("bitcoin", 60.0), ("ether", 15.0), ("new", 25.0)}
    check = {r.fact_id: r for r in market_history.change_24h_check(view).collect()}
    assert check[3].earlier_price == 100.0 and round(check[3].own_change, 9) == 21.0 and check[1].earlier_at is None
    hourly = {(r.coin_id, r.full_date): r.returns for r in market_history.daily_volatility(view).collect()}
    assert hourly == {("bitcoin", day[0]): 1, ("bitcoin", day[1]): 1, ("bitcoin", day[2]): 1, ("ether", day[1]): 1, ("ether", day[2]): 1}


def test_lookups(spark, warehouse):
    ticks = spark.createDataFrame(
        [(0, 5, "ether", "eth", "Ether", at(1, 9)), (1, 4, "solana", "sol", "Sol", at(2, 10)), (0, 9, "solana", "SOL", "Solana", at(2, 9)),
         (2, 1, "bitcoin", "btc", "Bitcoin", at(3, 11))],
        "partition int, offset long, coin_id string, symbol string, name string, event_time timestamp_ntz")
    assert found(dimensions.first_seen(ticks, "coin_id", ["symbol", "name"]), "coin_id", "symbol", "offset", "ticks") == {
        ("ether", "eth", 5, 1), ("solana", "SOL", 9, 2), ("bitcoin", "btc", 1, 1)}
    assert found(dimensions.new_members(ticks, warehouse["dim_coin"])) == {("solana", at(2, 9), at(2, 10), 2)}
    # Only ether at 9 o'clock has all four rows; bitcoin's rank 1 and the hour 11 have none.
    assert found(dimensions.resolve_keys(ticks, warehouse), "offset", "coin_key", "date_key", "time_key", "market_key") == {(5, 2, 1, 9, 1)}
    assert found(messages.market_attributes(ticks), "coin_id", "market_cap_rank") == {("ether", 99), ("solana", 3), ("bitcoin", 1)}


def test_serving(spark, warehouse, tmp_path):
    (payload,) = serve.latest_payloads(warehouse, n=2).collect()
    feed = json.loads(payload.body)
    assert (payload.payload_no, payload.row_count) == (1, 2)
    assert [(row["symbol"], row["recorded_at"], row["price_change_24h"]) for row in feed] == [
        ("eth", "2025-03-03 20:00:00", 9.5), ("btc", "2025-03-03 09:00:00", 0.0)]
    summary = {r.measure: r for r in serve.refresh_dashboard(warehouse, str(tmp_path)).collect()}
    assert {name: r.rows for name, r in summary.items()} == {
        "session_high_low": 8, "intraday_trend": 8, "returns_distribution": 7, "returns_quantiles": 3, "volume_by_session": 5,
        "sentiment_index": 3, "market_sentiment": 1, "live_ticker": 3}
    assert spark.read.parquet(summary["live_ticker"].path).count() == 3


def test_the_relational_export_adds_each_fact_once(warehouse, tmp_path):
    """The moving statement, run by another SQL engine on staged rows that a repeated task wrote twice."""
    target = serve.JdbcTarget("jdbc:none", "facts", execute=lambda statement: None)
    rows = warehouse["fact_prices"].toPandas()
    con = duckdb.connect()
    con.register("made", rows)
    con.execute("CREATE TABLE facts AS SELECT * FROM made WHERE fact_id <= 3")
    con.execute("CREATE TABLE facts_staging AS SELECT * FROM made UNION ALL SELECT * FROM made WHERE fact_id > 5")
    for _ in range(2):
        con.execute(target.move_statement())
        assert con.execute("SELECT count(*), count(DISTINCT fact_id) FROM facts").fetchall() == [(9, 9)]
    export = serve.ParquetTarget(str(tmp_path / "export"))
    assert [serve.export_facts(warehouse["fact_prices"], export) for _ in range(2)] == [9, 0]
    assert export.read(warehouse["fact_prices"].sparkSession).exceptAll(warehouse["fact_prices"]).count() == 0
