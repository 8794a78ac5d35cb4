"""Merging coins that the warehouse holds under several spellings of one id."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickhouse.operators.execution import with_size_check
from tickhouse.plans.repair import surviving_keys
from tickhouse.sources.warehouse import Warehouse


def spelling(coin_id: Column) -> Column:
    """What all spellings of a coin id share: no blanks at either end, and A-Z in lower case."""
    return F.translate(F.trim(coin_id), string.ascii_uppercase, string.ascii_lowercase)


def merge_coins(wh: Warehouse) -> bool:
    """Keep one coin of each spelling, the one with the smallest key; False when all differ, and nothing changes.

    The others' facts move to it, and so do ticks that later come under their
    ids. Coins without an id stay as they are. Call it between batches.
    """
    wh.refresh()
    coins, facts = wh.stored("dim_coin"), wh.stored("fact_prices")
    kept = surviving_keys(coins.withColumn("_spelling", spelling(F.col("coin_id"))), "_spelling", "coin_key")
    gone = kept.where(F.col("coin_key") != F.col("kept")).withColumnRenamed("kept", "kept_key")
    if gone.isEmpty():
        return False
    gone = with_size_check(gone)
    moved = facts.join(gone, "coin_key", "left_semi").groupBy("coin_key").agg(F.count(F.lit(1)).alias("facts"))
    merged = coins.select("coin_key", "coin_id", "batch_id", "attempt").join(gone, "coin_key").join(moved, "coin_key", "left")
    rekeyed = facts.join(gone, "coin_key", "left").withColumn("coin_key", F.coalesce("kept_key", "coin_key"))
    wh.rewrite({
        "dim_coin": coins.join(gone, "coin_key", "left_anti"),
        "fact_prices": rekeyed.drop("kept_key"),
        "coin_merges": wh.stored("coin_merges").unionByName(merged.fillna(0, ["facts"])),
    })
    return True


def read_merges(wh: Warehouse) -> DataFrame:
    """Every coin there ever was: the key it is merged into (its own if it stays) and the facts it had before merging."""
    merged = wh.read("coin_merges")
    change = merged.groupBy(F.col("kept_key").alias("coin_key")).agg((-F.sum("facts")).alias("n"))
    named = wh.read("fact_prices").groupBy("coin_key").agg(F.count(F.lit(1)).alias("n"))
    own = named.unionByName(change).groupBy("coin_key").agg(F.sum("n").alias("facts"))
    stayed = wh.read("dim_coin").join(own, "coin_key", "left")
    stayed = stayed.select("coin_key", "coin_id", F.col("coin_key").alias("kept_key"), F.coalesce("facts", F.lit(0)).alias("facts"))
    return stayed.unionByName(merged)
