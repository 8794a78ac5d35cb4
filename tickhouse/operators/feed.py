"""The dashboard feed: newest facts with coin and market labels, as JSON payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickhouse import schemas
from tickhouse.functions.feed import feed_time, zero_fill
from tickhouse.operators.execution import with_size_check

_CHANGES = ["price_change_1h", "price_change_24h", "price_change_7d"]


def labelled_facts(facts: DataFrame, dim_coin: DataFrame, dim_market: DataFrame) -> DataFrame:
    """Facts inner-joined to their coin and market rows (unmatched facts dropped)."""
    coins = dim_coin.select("coin_key", F.col("name").alias("coin_name"), "symbol", "coin_id")
    markets = dim_market.select("market_key", "trend", "volatility_level")
    return facts.join(with_size_check(coins), "coin_key", "inner").join(
        with_size_check(markets), "market_key", "inner"
    )


def feed_columns() -> list:
    """The eleven feed columns of a labelled fact, in feed order."""
    return [
        F.col("coin_name"),
        F.col("symbol"),
        F.col("current_price").cast("double").alias("current_price"),
        F.col("market_cap").cast("long").alias("market_cap"),
        F.col("volume").cast("long").alias("volume"),
        *[zero_fill(F.col(c)).alias(c) for c in _CHANGES],
        F.col("trend"),
        F.col("volatility_level"),
        feed_time(F.col("recorded_at")).alias("recorded_at"),
    ]


def feed_projection(facts: DataFrame, dim_coin: DataFrame, dim_market: DataFrame) -> DataFrame:
    """Every joined fact as a feed row, with its fact id."""
    return labelled_facts(facts, dim_coin, dim_market).select("fact_id", *feed_columns())


def newest(df: DataFrame, n: int) -> DataFrame:
    """The n newest rows by recorded_at, ties by the higher fact id, newest first.

    Planned as a distributed top-k (each task keeps n rows), not a full sort.
    """
    return df.orderBy(F.col("recorded_at").desc_nulls_last(), F.col("fact_id").desc()).limit(n)


def latest_prices(
    facts: DataFrame, dim_coin: DataFrame, dim_market: DataFrame, n: int = 20, with_order: bool = False
) -> DataFrame:
    """The n newest joined facts over all coins, shaped as feed rows, newest first.

    ``with_order`` adds ``fact_id`` and ``_ts`` (the full recorded_at), the
    feed's sort keys.
    """
    needed = facts.select("fact_id", "coin_key", "market_key", *schemas.MEASURES, "recorded_at")
    top = newest(labelled_facts(needed, dim_coin, dim_market), n)
    cols = (["fact_id", F.col("recorded_at").alias("_ts")] if with_order else []) + feed_columns()
    return top.select(*cols)


def coin_ticker(
    facts: DataFrame, dim_coin: DataFrame, dim_market: DataFrame, coin_id: str = "bitcoin", n: int = 20
) -> DataFrame:
    """The n newest facts of one coin (exact id) as feed rows with their fact ids."""
    coin = dim_coin.where(F.col("coin_id") == F.lit(coin_id))
    needed = facts.select("fact_id", "coin_key", "market_key", *schemas.MEASURES, "recorded_at")
    top = newest(labelled_facts(needed, coin, dim_market), n)
    return top.select("fact_id", *feed_columns())


def feed_payloads(feed: DataFrame, order: list, max_rows: int = 20) -> DataFrame:
    """Cut feed rows into JSON array payloads of at most ``max_rows`` rows.

    ``order`` gives the feed order. Output: ``payload_no`` (1-based),
    ``row_count`` and ``body``. No rows gives no payload. The feed is a
    bounded report (a top-k), so numbering it in one window is safe.
    """
    rows = feed.select(
        F.row_number().over(Window.orderBy(*order)).alias("_pos"),
        F.struct(*[F.col(c) for c in schemas.FEED_COLUMNS]).alias("_row"),
    )
    chunks = rows.groupBy(((F.col("_pos") - 1) / max_rows).cast("int").alias("_chunk")).agg(
        F.sort_array(F.collect_list(F.struct("_pos", "_row"))).alias("_items")
    )
    return chunks.select(
        (F.col("_chunk") + 1).alias("payload_no"),
        F.size("_items").alias("row_count"),
        F.to_json(F.transform("_items", lambda item: item["_row"]), {"ignoreNullFields": "false"}).alias("body"),
    )


# ---- Reference SQL (DuckDB) stating what the feed queries above return ------

_FEED_SELECT = """
SELECT {extra} c.name AS coin_name, c.symbol, f.current_price, f.market_cap, f.volume,
       coalesce(f.price_change_1h, 0.0) AS price_change_1h,
       coalesce(f.price_change_24h, 0.0) AS price_change_24h,
       coalesce(f.price_change_7d, 0.0) AS price_change_7d,
       m.trend, m.volatility_level, strftime(f.recorded_at, '%Y-%m-%d %H:%M:%S') AS recorded_at
FROM fact_prices f
JOIN dim_coin c ON f.coin_key = c.coin_key
JOIN dim_market m ON f.market_key = m.market_key
"""

LATEST_PRICES_SQL = _FEED_SELECT.format(extra="") + "ORDER BY f.recorded_at DESC, f.fact_id DESC LIMIT 20"

FEED_PROJECTION_SQL = _FEED_SELECT.format(extra="f.fact_id,")

COIN_TICKER_SQL = (
    _FEED_SELECT.format(extra="f.fact_id,")
    + "WHERE c.coin_id = 'bitcoin' ORDER BY f.recorded_at DESC, f.fact_id DESC LIMIT 20"
)
