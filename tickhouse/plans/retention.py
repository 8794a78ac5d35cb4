"""Retention: old facts give way to one hourly candle per coin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickhouse import schemas
from tickhouse.functions.clock import bucket_start
from tickhouse.operators.execution import with_size_check
from tickhouse.sources.warehouse import Warehouse

# Days before the newest fact's date whose facts are kept one by one.
KEEP_DAYS = 30


def with_reported_coin(facts: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Facts with ``_coin``, the coin id that reports show them under; null for facts that no report shows."""
    shown = F.lit(True)
    for table, (_, key) in schemas.DIMENSION_KEYS.items():
        value = F.min("coin_id") if table == "dim_coin" else F.lit(True)
        known = dims[table].where(F.col(key).isNotNull()).groupBy(key).agg(value.alias(f"_{table}"))
        facts = facts.join(with_size_check(known), key, "left")
        shown = shown & F.col(f"_{table}").isNotNull()
    coin = F.when(shown, F.col("_dim_coin")).alias("_coin")
    return facts.select(*[c for c in facts.columns if not c.startswith("_")], coin)


def candles_of_one(facts: DataFrame) -> DataFrame:
    """Each fact as a candle of its own."""

    def dated(value: Column) -> Column:
        return F.when(value.isNotNull(), F.struct("recorded_at", "fact_id", value.alias("value")))

    price = F.col("current_price")
    finite = F.when(~F.isnan(price) & (F.abs(price) != float("inf")), price)
    return facts.select(
        F.col("_coin").alias("coin_id"), bucket_start(F.col("recorded_at"), 3600).alias("hour_start"),
        dated(finite).alias("open"), finite.alias("high_price"), finite.alias("low_price"), dated(finite).alias("close"),
        dated(F.col("market_cap")).alias("market_cap"), dated(F.col("volume")).alias("volume"),
        F.lit(1).cast("long").alias("facts"),
    )


def joined_candles(candles: DataFrame) -> DataFrame:
    """One candle per coin and hour out of any number of partial ones; each task joins its own first."""
    return candles.groupBy("coin_id", "hour_start").agg(
        F.min("open").alias("open"), F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price"),
        *[F.max(name).alias(name) for name in ("close", "market_cap", "volume")], F.sum("facts").alias("facts"),
    )


def retire_facts(wh: Warehouse, keep_days: int = KEEP_DAYS) -> bool:
    """Replace the facts before the last ``keep_days`` days by candles; False when there are none, and nothing changes.

    Days count back from the date of the newest fact. Facts without a time,
    and those that no report shows, stay. Facts that were loaded late join the
    candle of their hour at the next run. Call it between batches.
    """
    wh.refresh()
    facts = wh.stored("fact_prices")
    newest = facts.agg(F.unix_date(F.to_date(F.max("recorded_at")))).first()[0]
    if newest is None:
        return False
    old = F.to_date("recorded_at") < F.date_from_unix_date(F.lit(newest - keep_days))
    judged = with_reported_coin(facts, {table: wh.read(table) for table in schemas.DIMENSION_KEYS})
    replaced = old & F.col("_coin").isNotNull()
    aged = judged.where(replaced)
    if aged.isEmpty():
        return False
    candles = wh.read("candles").unionByName(candles_of_one(aged))
    wh.rewrite({
        "fact_prices": judged.where(~F.coalesce(replaced, F.lit(False))).drop("_coin"),
        "candles": joined_candles(candles).withColumns({"batch_id": F.lit(None).cast("long"), "attempt": F.lit(None).cast("string")}),
    })
    return True


def read_candles(wh: Warehouse) -> DataFrame:
    """Hourly candles: the first, highest, lowest and last finite price, the last market cap and volume, and the facts replaced."""
    return wh.read("candles").select(
        "coin_id", "hour_start", F.col("open.value").alias("open_price"), "high_price", "low_price",
        F.col("close.value").alias("close_price"), F.col("market_cap.value").alias("market_cap"),
        F.col("volume.value").alias("volume"), "facts",
    )
