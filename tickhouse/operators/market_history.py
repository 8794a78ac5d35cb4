"""How coins moved over time: measured volatility, market share and a check of the provider's 24-hour change.

Every function takes the dashboard view of the warehouse. A coin that holds
much of it is cut into hours before its facts are ordered, so no task gets
all of a coin's facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickhouse.functions.clock import bucket_start

HOUR = 3600


def _priced(view: DataFrame) -> DataFrame:
    price = F.col("current_price")
    return view.where(F.col("recorded_at").isNotNull() & (price > 0) & (price < float("inf")))


def daily_volatility(view: DataFrame) -> DataFrame:
    """Standard deviation and sum of the log returns between hourly closes, per coin and day."""
    hour = bucket_start(F.col("recorded_at"), HOUR).alias("hour")
    last = F.max(F.struct("recorded_at", "fact_id", "current_price"))["current_price"]
    closes = _priced(view).groupBy("coin_id", hour).agg(last.alias("close"))
    # One row per coin and hour: a small ordered set per coin.
    before = F.lag("close").over(Window.partitionBy("coin_id").orderBy("hour"))
    moves = closes.select("coin_id", F.to_date("hour").alias("full_date"), F.ln(F.col("close") / before).alias("move"))
    return moves.where(F.col("move").isNotNull()).groupBy("coin_id", "full_date").agg(
        F.count("move").alias("returns"), F.stddev_samp("move").alias("volatility"), F.sum("move").alias("trend")
    )


def market_dominance(view: DataFrame) -> DataFrame:
    """Each coin's share of the day's total market cap, by its last known cap of the day."""
    known = view.where(F.col("market_cap").isNotNull() & F.col("full_date").isNotNull())
    last = F.max(F.struct("recorded_at", "fact_id", "market_cap"))["market_cap"]
    caps = known.groupBy("coin_id", "full_date").agg(last.alias("market_cap"))
    totals = caps.groupBy("full_date").agg(
        F.sum(F.col("market_cap").cast("decimal(28,0)")).cast("decimal(38,0)").alias("total_cap")
    )
    share = F.try_divide(100.0 * F.col("market_cap"), F.col("total_cap").cast("double"))
    return caps.join(totals, "full_date").select(
        "coin_id", "full_date", "market_cap", "total_cap", share.alias("share")
    )


def change_24h_check(view: DataFrame) -> DataFrame:
    """The provider's 24-hour change of each fact beside the change since the latest price at least a day older.

    Every fact is also a question asked a day before its own time. Facts and
    questions are ordered within each hour of a coin; a question that finds no
    fact in its hour takes the last one of the hours before.
    """
    fact = F.struct("recorded_at", "fact_id", "current_price")
    own = F.struct("fact_id", "recorded_at", "current_price", "price_change_24h")
    day_before = F.col("recorded_at") - F.expr("INTERVAL 24 HOURS")
    priced = _priced(view)
    facts = priced.select("coin_id", F.col("recorded_at").alias("at"), fact.alias("fact"), F.lit(None).alias("own"))
    questions = priced.select("coin_id", day_before.alias("at"), F.lit(None).alias("fact"), own.alias("own"))
    both = facts.unionByName(questions).withColumn("hour", bucket_start(F.col("at"), HOUR))
    # Facts come before the questions of the same time.
    so_far = Window.partitionBy("coin_id", "hour").orderBy("at", F.col("own").isNotNull())
    asked = both.withColumn("within", F.max("fact").over(so_far)).where(F.col("own").isNotNull())
    # One row per coin and hour: a small ordered set per coin.
    hours = both.groupBy("coin_id", "hour").agg(F.max("fact").alias("last"))
    earlier = Window.partitionBy("coin_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("coin_id", "hour", F.max("last").over(earlier).alias("carried"))
    found = asked.join(carried, ["coin_id", "hour"]).select(
        "coin_id", "own", F.coalesce("within", "carried").alias("earlier")
    )
    return found.select(
        "own.fact_id",
        "coin_id",
        "own.recorded_at",
        "own.current_price",
        F.col("earlier.recorded_at").alias("earlier_at"),
        F.col("earlier.current_price").alias("earlier_price"),
        (100.0 * (F.col("own.current_price") / F.col("earlier.current_price") - 1)).alias("own_change"),
        F.col("own.price_change_24h").alias("provider_change"),
    )


def _last_of_day(facts: DataFrame, *columns: str) -> DataFrame:
    """Columns of each coin's latest fact per date; a fact without recorded_at is the earliest."""
    last = F.max(F.struct("recorded_at", "fact_id", *columns)).alias("last")
    return facts.groupBy("coin_id", "full_date").agg(last).select("coin_id", "full_date", *[f"last.{c}" for c in columns])


def top_movers(view: DataFrame, places: int = 10) -> DataFrame:
    """The coins with the largest gains and losses of every date, by their last 24-hour change of the day."""
    change = F.col("price_change_24h")
    known = view.where(F.col("full_date").isNotNull() & (F.abs(change) < float("inf")))
    moved = _last_of_day(known, "price_change_24h", "current_price").where(change != 0)
    directed = moved.withColumn("direction", F.when(change > 0, "up").otherwise("down"))
    order = Window.partitionBy("full_date", "direction").orderBy(F.abs(change).desc(), "coin_id")
    return directed.withColumn("position", F.row_number().over(order)).where(F.col("position") <= places).select(
        "full_date", "direction", "position", "coin_id", "current_price", change.alias("change_24h")
    )


def market_index(view: DataFrame) -> DataFrame:
    """Cap-weighted index of the market: 100 on the first date, then moved by the coins listed before.

    A coin keeps its last cap until its next fact. Sums over all coins thus
    change only by the coins with facts on a date, and are carried from date to date.
    """
    caps = _last_of_day(view.where(F.col("full_date").isNotNull() & (F.col("market_cap") > 0)), "market_cap")
    cap = F.col("market_cap").cast("decimal(28,0)")
    before = F.lag(cap).over(Window.partitionBy("coin_id").orderBy("full_date"))
    dates = caps.select("full_date", cap.alias("cap"), before.alias("before")).groupBy("full_date").agg(
        F.count_if(F.col("before").isNull()).alias("listed"),
        F.coalesce(F.sum(F.when(F.col("before").isNull(), F.col("cap"))), F.lit(0)).alias("listed_cap"),
        F.sum(F.col("cap") - F.coalesce("before", F.lit(0))).alias("change"),
    )
    # One row per date from here on.
    so_far = Window.orderBy("full_date")
    sums = dates.withColumns({"coins": F.sum("listed").over(so_far), "total": F.sum("change").over(so_far)})
    ratio = (F.col("total") - F.col("listed_cap")).cast("double") / F.lag("total").over(so_far).cast("double")
    moves = sums.withColumn("move", F.coalesce(F.ln(ratio), F.lit(0.0)))
    return moves.select(
        "full_date", "coins", F.col("total").cast("decimal(38,0)").alias("total_cap"),
        (100 * F.exp(F.sum("move").over(so_far))).alias("index_value"),
    )


# Returns closer than this count as equal.
EQUAL_RETURNS = 1e-9


def coin_beta(view: DataFrame, market_coin: str = "bitcoin") -> DataFrame:
    """Correlation and beta of each coin's daily returns with those of ``market_coin``, over the dates that have both."""
    price = F.col("current_price")
    closes = _last_of_day(view.where(F.col("full_date").isNotNull() & (price > 0) & (price < float("inf"))), "current_price")
    by_date = Window.partitionBy("coin_id").orderBy("full_date")
    day_before = F.lag("full_date").over(by_date) == F.date_sub("full_date", 1)
    moves = closes.select("coin_id", "full_date", F.when(day_before, F.ln(price / F.lag(price).over(by_date))).alias("own"))
    moves = moves.where(F.col("own").isNotNull())
    # One row per date.
    market = moves.where(F.col("coin_id") == market_coin).select("full_date", F.col("own").alias("market"))
    both = moves.where(F.col("coin_id") != market_coin).join(F.broadcast(market), "full_date")

    def varies(name: str):
        return F.max(name) - F.min(name) >= EQUAL_RETURNS

    spread = F.stddev_pop("own") * F.stddev_pop("market")
    return both.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.when(varies("market") & varies("own"), F.try_divide(F.covar_pop("own", "market"), spread)).alias("correlation"),
        F.when(varies("market"), F.try_divide(F.covar_pop("own", "market"), F.var_pop("market"))).alias("beta"),
    )


# ---- Reference SQL (DuckDB) stating what the reports above return ----------

_VIEW = """
WITH v AS (
  SELECT f.*, c.coin_id, d.full_date FROM fact_prices f JOIN dim_coin c USING (coin_key)
  JOIN dim_date d USING (date_key) JOIN dim_time USING (time_key) JOIN dim_market USING (market_key)
  WHERE c.coin_id IS NOT NULL),
p AS (SELECT * FROM v WHERE recorded_at IS NOT NULL AND current_price > 0 AND isfinite(current_price))
"""

DAILY_VOLATILITY_SQL = _VIEW + """
, n AS (SELECT coin_id, date_trunc('hour', recorded_at) AS h, current_price AS price,
               row_number() OVER (PARTITION BY coin_id, h ORDER BY recorded_at DESC, fact_id DESC) AS place FROM p)
, r AS (SELECT coin_id, h, ln(price / lag(price) OVER (PARTITION BY coin_id ORDER BY h)) AS move FROM n WHERE place = 1)
SELECT coin_id, CAST(h AS DATE) AS full_date, count(*) AS returns, stddev_samp(move) AS volatility, sum(move) AS trend
FROM r WHERE move IS NOT NULL GROUP BY ALL
"""

MARKET_DOMINANCE_SQL = _VIEW + """
, n AS (SELECT *, row_number() OVER (PARTITION BY coin_id, full_date
                                     ORDER BY recorded_at DESC NULLS LAST, fact_id DESC) AS place
        FROM v WHERE market_cap IS NOT NULL AND full_date IS NOT NULL)
, t AS (SELECT *, sum(CAST(market_cap AS DECIMAL(28,0))) OVER (PARTITION BY full_date) AS total FROM n WHERE place = 1)
SELECT coin_id, full_date, market_cap, CAST(total AS DECIMAL(38,0)) AS total_cap,
       CASE WHEN total <> 0 THEN 100.0 * market_cap / CAST(total AS DOUBLE) END AS share FROM t
"""

CHANGE_24H_CHECK_SQL = _VIEW + """
, latest AS (SELECT coin_id, recorded_at, max(fact_id) AS fact_id, max_by(current_price, fact_id) AS price
             FROM p GROUP BY coin_id, recorded_at)
SELECT p.fact_id, p.coin_id, p.recorded_at, p.current_price, e.recorded_at AS earlier_at, e.price AS earlier_price,
       100.0 * (p.current_price / e.price - 1) AS own_change, p.price_change_24h AS provider_change
FROM p ASOF LEFT JOIN latest e ON p.coin_id = e.coin_id AND p.recorded_at - INTERVAL 24 HOURS >= e.recorded_at
"""

_LAST_OF_DAY = """
, l AS (SELECT *, row_number() OVER (PARTITION BY coin_id, full_date
                                     ORDER BY recorded_at DESC NULLS LAST, fact_id DESC) AS age
        FROM v WHERE full_date IS NOT NULL AND {used})
, d AS (SELECT * FROM l WHERE age = 1)
"""

TOP_MOVERS_SQL = _VIEW + _LAST_OF_DAY.format(used="isfinite(price_change_24h)") + """
, r AS (SELECT *, CASE WHEN price_change_24h > 0 THEN 'up' ELSE 'down' END AS direction,
               row_number() OVER (PARTITION BY full_date, price_change_24h > 0
                                  ORDER BY abs(price_change_24h) DESC, coin_id) AS place
        FROM d WHERE price_change_24h <> 0)
SELECT full_date, direction, place AS position, coin_id, current_price, price_change_24h AS change_24h
FROM r WHERE place <= 10
"""

MARKET_INDEX_SQL = _VIEW + _LAST_OF_DAY.format(used="market_cap > 0") + """
, dates AS (SELECT full_date, lag(full_date) OVER (ORDER BY full_date) AS previous FROM (SELECT DISTINCT full_date FROM d))
, caps AS (SELECT t.full_date, t.previous, d.coin_id, max_by(d.market_cap, d.full_date) AS cap, min(d.full_date) AS since,
                  max_by(d.market_cap, d.full_date) FILTER (d.full_date <= t.previous) AS before
           FROM dates t JOIN d ON d.full_date <= t.full_date GROUP BY ALL)
, s AS (SELECT full_date, count(*) AS coins, CAST(sum(cap) AS DECIMAL(38,0)) AS total_cap,
               coalesce(CAST(sum(cap) FILTER (since <= previous) AS DOUBLE) / CAST(sum(before) AS DOUBLE), 1) AS ratio
        FROM caps GROUP BY full_date)
SELECT full_date, coins, total_cap, 100 * exp(sum(ln(ratio)) OVER (ORDER BY full_date)) AS index_value FROM s
"""

COIN_BETA_SQL = _VIEW + _LAST_OF_DAY.format(used="current_price > 0 AND isfinite(current_price)") + """
, r AS (SELECT a.coin_id, a.full_date, ln(a.current_price / b.current_price) AS move
        FROM d a JOIN d b ON a.coin_id = b.coin_id AND b.full_date = a.full_date - 1)
SELECT o.coin_id, count(*) AS days,
       CASE WHEN max(m.move) - min(m.move) >= 1e-9 AND max(o.move) - min(o.move) >= 1e-9
            THEN corr(o.move, m.move) END AS correlation,
       CASE WHEN max(m.move) - min(m.move) >= 1e-9 THEN covar_pop(o.move, m.move) / var_pop(m.move) END AS beta
FROM r o JOIN r m ON m.coin_id = 'bitcoin' AND m.full_date = o.full_date
WHERE o.coin_id <> 'bitcoin' GROUP BY o.coin_id
"""
