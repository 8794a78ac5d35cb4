"""Dashboard measures over the star view of the warehouse.

Every measure is a grouped aggregation that Spark computes partially in each
task before the shuffle, so a coin holding a third of all facts costs no
more than any other. "Newest" and "last" use ``max`` over a struct that
starts with the ordering fields instead of a window per coin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse import schemas
from tickhouse.functions.clock import bucket_start
from tickhouse.operators.execution import with_size_check

# Percentiles reported by the returns quantile summary.
QUANTILES = [0.05, 0.25, 0.5, 0.75, 0.95]
# Accuracy of the quantile sketch: relative rank error 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def star_view(
    facts: DataFrame, dim_coin: DataFrame, dim_date: DataFrame, dim_time: DataFrame, dim_market: DataFrame
) -> DataFrame:
    """Facts inner-joined to all four dimensions, dimension values as stored."""
    coins = dim_coin.select("coin_key", "coin_id", "symbol", "name")
    dates = dim_date.select("date_key", "full_date", "day_name", "is_weekend")
    times = dim_time.select("time_key", "hour", "trading_session")
    markets = dim_market.select("market_key", "market_cap_rank", "market_cap_category")
    joined = (
        facts.join(with_size_check(coins), "coin_key")
        .join(with_size_check(dates), "date_key")
        .join(with_size_check(times), "time_key")
        .join(with_size_check(markets), "market_key")
    )
    return joined.select(
        "fact_id",
        "coin_key",
        "coin_id",
        "symbol",
        "name",
        "full_date",
        "day_name",
        "is_weekend",
        "hour",
        "trading_session",
        "market_cap_rank",
        "market_cap_category",
        *schemas.MEASURES,
        "recorded_at",
    )


def dashboard_view(star: DataFrame) -> DataFrame:
    """The star view without facts whose coin row has no coin id."""
    return star.where(F.col("coin_id").isNotNull())


def orphan_facts(
    facts: DataFrame, dim_coin: DataFrame, dim_date: DataFrame, dim_time: DataFrame, dim_market: DataFrame
) -> DataFrame:
    """One row per fact and dimension whose non-null key matches no dimension row.

    One scan of the facts looks all four keys up.
    """
    dims = {"coin": dim_coin, "date": dim_date, "time": dim_time, "market": dim_market}
    checked = facts.select("fact_id", *[f"{label}_key" for label in dims])
    missing = []
    for label, dim in dims.items():
        key = F.col(f"{label}_key")
        known = dim.where(key.isNotNull()).select(key).distinct().withColumn(f"{label}_known", F.lit(True))
        checked = checked.join(with_size_check(known), f"{label}_key", "left")
        orphan = F.struct(F.lit(label).alias("dimension"), key.cast("long").alias("missing_key"))
        missing.append(F.when(key.isNotNull() & F.col(f"{label}_known").isNull(), orphan))
    return checked.select("fact_id", F.inline(F.array_compact(F.array(*missing))))


def facts_by_date(facts: DataFrame) -> DataFrame:
    """Facts, those with a price, and exact volume per date of recorded_at: what an upkeep must leave as it was."""
    return facts.groupBy(F.to_date("recorded_at").alias("full_date")).agg(
        F.count(F.lit(1)).alias("facts"),
        F.count("current_price").alias("priced_facts"),
        F.sum(F.col("volume").cast("decimal(38,0)")).cast("decimal(38,0)").alias("volume_sum"),
    )


def session_high_low(view: DataFrame) -> DataFrame:
    """Highest and lowest price and tick count per coin, date and trading session."""
    return view.groupBy("coin_id", "full_date", "trading_session").agg(
        F.max("current_price").alias("high_price"),
        F.min("current_price").alias("low_price"),
        F.count(F.lit(1)).alias("ticks"),
    )


def intraday_trend(view: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Mean and last price per coin and time bucket of the stored recorded_at.

    A fact with no recorded_at falls in a null bucket rather than being dropped.
    """
    bucketed = view.withColumn("_bucket", bucket_start(F.col("recorded_at"), bucket_seconds))
    return bucketed.groupBy("coin_id", F.col("_bucket").alias("bucket_start")).agg(
        F.avg("current_price").alias("mean_price"),
        F.max(F.struct("recorded_at", "fact_id", "current_price"))["current_price"].alias("last_price"),
        F.count(F.lit(1)).alias("ticks"),
    )


def returns_distribution(view: DataFrame, width: float = 1.0) -> DataFrame:
    """Ticks per coin and half-open bin [k*width, (k+1)*width) of the 24h change."""
    known = view.where(F.col("price_change_24h").isNotNull())
    binned = known.select("coin_id", F.floor(F.col("price_change_24h") / F.lit(width)).alias("_k"))
    return binned.groupBy("coin_id", "_k").agg(F.count(F.lit(1)).alias("ticks")).select(
        "coin_id",
        (F.col("_k") * F.lit(width)).cast("double").alias("bin_low"),
        ((F.col("_k") + 1) * F.lit(width)).cast("double").alias("bin_high"),
        "ticks",
    )


def returns_quantiles(view: DataFrame) -> DataFrame:
    """Approximate quartiles and tails of the 24h change per coin (mergeable sketch)."""
    known = view.where(F.col("price_change_24h").isNotNull())
    summary = known.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("price_change_24h", QUANTILES, QUANTILE_ACCURACY).alias("_q"),
    )
    names = ["q05", "q25", "q50", "q75", "q95"]
    return summary.select("coin_id", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)])


def volume_by_session(view: DataFrame) -> DataFrame:
    """Exact total and per-tick mean of volume per coin and trading session."""
    agg = view.groupBy("coin_id", "trading_session").agg(
        F.sum(F.col("volume").cast("decimal(38,0)")).alias("total_volume"),
        F.count("volume").alias("_known"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return agg.select(
        "coin_id",
        "trading_session",
        F.col("total_volume").cast("decimal(38,0)").alias("total_volume"),
        F.try_divide(F.col("total_volume").cast("double"), F.col("_known").cast("double")).alias("mean_volume"),
        "ticks",
    )


def _sentiment(grouped) -> DataFrame:
    return grouped.agg(
        F.count("price_change_24h").alias("known"),
        F.count_if(F.col("price_change_24h") > 0).alias("positive"),
        F.avg("price_change_24h").alias("mean_change_24h"),
    )


def sentiment_index(view: DataFrame) -> DataFrame:
    """Share of ticks with a positive 24h change, and the mean change, per coin."""
    agg = _sentiment(view.groupBy("coin_id"))
    return agg.select(
        "coin_id",
        "known",
        "positive",
        F.try_divide(F.col("positive") * 100.0, F.col("known").cast("double")).alias("sentiment"),
        "mean_change_24h",
    )


def market_sentiment(view: DataFrame) -> DataFrame:
    """Sentiment over all coins together (one row)."""
    agg = _sentiment(view.groupBy())
    return agg.select(
        "known",
        "positive",
        F.try_divide(F.col("positive") * 100.0, F.col("known").cast("double")).alias("sentiment"),
        "mean_change_24h",
    )


def live_ticker(view: DataFrame) -> DataFrame:
    """Newest fact of every coin (latest recorded_at, then higher fact id)."""
    payload = ["name", "symbol", "fact_id", *schemas.MEASURES]
    newest = view.groupBy("coin_id").agg(
        F.max(F.struct("recorded_at", F.col("fact_id").alias("_tie"), *payload)).alias("_n")
    )
    return newest.select(
        "coin_id",
        F.col("_n.name").alias("name"),
        F.col("_n.symbol").alias("symbol"),
        F.col("_n.fact_id").alias("fact_id"),
        *[F.col(f"_n.{m}").alias(m) for m in schemas.MEASURES],
        F.col("_n.recorded_at").alias("recorded_at"),
    )


# ---- Reference SQL (DuckDB) stating what the measures above return ----------

STAR_VIEW_SQL = """
SELECT f.fact_id, f.coin_key, c.coin_id, c.symbol, c.name, d.full_date, d.day_name, d.is_weekend,
       t.hour, t.trading_session, m.market_cap_rank, m.market_cap_category,
       f.current_price, f.market_cap, f.volume, f.price_change_1h, f.price_change_24h,
       f.price_change_7d, f.recorded_at
FROM fact_prices f
JOIN dim_coin c ON f.coin_key = c.coin_key
JOIN dim_date d ON f.date_key = d.date_key
JOIN dim_time t ON f.time_key = t.time_key
JOIN dim_market m ON f.market_key = m.market_key
"""

_DASHBOARD = f"WITH star AS ({STAR_VIEW_SQL}), v AS (SELECT * FROM star WHERE coin_id IS NOT NULL)\n"

SESSION_HIGH_LOW_SQL = _DASHBOARD + """
SELECT coin_id, full_date, trading_session, max(current_price) AS high_price,
       min(current_price) AS low_price, count(*) AS ticks
FROM v GROUP BY coin_id, full_date, trading_session
"""

INTRADAY_TREND_SQL = _DASHBOARD + """
, r AS (SELECT *, date_trunc('hour', recorded_at) AS bucket_start FROM v)
, n AS (SELECT *, row_number() OVER (PARTITION BY coin_id, bucket_start
                                     ORDER BY recorded_at DESC, fact_id DESC) AS rn FROM r)
SELECT coin_id, bucket_start, avg(current_price) AS mean_price,
       max(CASE WHEN rn = 1 THEN current_price END) AS last_price, count(*) AS ticks
FROM n GROUP BY coin_id, bucket_start
"""

RETURNS_DISTRIBUTION_SQL = _DASHBOARD + """
, b AS (SELECT coin_id, floor(price_change_24h / 1.0) AS k FROM v WHERE price_change_24h IS NOT NULL)
SELECT coin_id, CAST(k * 1.0 AS DOUBLE) AS bin_low, CAST((k + 1) * 1.0 AS DOUBLE) AS bin_high, count(*) AS ticks
FROM b GROUP BY coin_id, k
"""

VOLUME_BY_SESSION_SQL = _DASHBOARD + """
SELECT coin_id, trading_session, sum(CAST(volume AS DECIMAL(38,0))) AS total_volume,
       CASE WHEN count(volume) = 0 THEN NULL
            ELSE CAST(sum(CAST(volume AS DECIMAL(38,0))) AS DOUBLE) / count(volume) END AS mean_volume,
       count(*) AS ticks
FROM v GROUP BY coin_id, trading_session
"""

SENTIMENT_INDEX_SQL = _DASHBOARD + """
SELECT coin_id, count(price_change_24h) AS known,
       count(*) FILTER (WHERE price_change_24h > 0) AS positive,
       CASE WHEN count(price_change_24h) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE price_change_24h > 0) / count(price_change_24h) END AS sentiment,
       avg(price_change_24h) AS mean_change_24h
FROM v GROUP BY coin_id
"""

MARKET_SENTIMENT_SQL = f"WITH star AS ({STAR_VIEW_SQL})\n" + """
SELECT count(price_change_24h) AS known,
       count(*) FILTER (WHERE price_change_24h > 0) AS positive,
       CASE WHEN count(price_change_24h) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE price_change_24h > 0) / count(price_change_24h) END AS sentiment,
       avg(price_change_24h) AS mean_change_24h
FROM star
"""

LIVE_TICKER_SQL = _DASHBOARD + """
, n AS (SELECT *, row_number() OVER (PARTITION BY coin_id ORDER BY recorded_at DESC, fact_id DESC) AS rn FROM v)
SELECT coin_id, name, symbol, fact_id, current_price, market_cap, volume, price_change_1h,
       price_change_24h, price_change_7d, recorded_at
FROM n WHERE rn = 1
"""

ORPHAN_FACTS_SQL = """
SELECT fact_id, 'coin' AS dimension, coin_key AS missing_key FROM fact_prices
WHERE coin_key IS NOT NULL AND coin_key NOT IN (SELECT coin_key FROM dim_coin WHERE coin_key IS NOT NULL)
UNION ALL
SELECT fact_id, 'date', date_key FROM fact_prices
WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date WHERE date_key IS NOT NULL)
UNION ALL
SELECT fact_id, 'time', time_key FROM fact_prices
WHERE time_key IS NOT NULL AND time_key NOT IN (SELECT time_key FROM dim_time WHERE time_key IS NOT NULL)
UNION ALL
SELECT fact_id, 'market', market_key FROM fact_prices
WHERE market_key IS NOT NULL AND market_key NOT IN (SELECT market_key FROM dim_market WHERE market_key IS NOT NULL)
"""
