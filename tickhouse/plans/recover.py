"""A second chance for rejected messages whose fault the message itself or the coin dimension can make good."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse import schemas
from tickhouse.functions import codec
from tickhouse.functions.clock import parse_iso_instant, utc_wall_clock
from tickhouse.operators.execution import fence, with_size_check
from tickhouse.operators.messages import MESSAGE_ORDER, reject_reason
from tickhouse.plans import load
from tickhouse.sources.warehouse import Warehouse


def mended_ticks(rejects: DataFrame, coins: DataFrame) -> DataFrame:
    """Rejected topic messages with what could be mended, and ``fault``, the reason that still bars them (null: none).

    A missing coin id becomes the message key, or else the only id that
    ``coins`` has for the tick's symbol and name. A symbol or name may be too long if
    ``coins`` holds the coin. A bad time becomes the time the message was sent.
    """
    carried = ["partition", "offset", "reason", "sent_at", "_id"]
    kept = rejects.where(F.col("partition").isNotNull()).withColumn("_id", F.col("coin_id"))
    ticks = codec.decode_value(kept, "value_text", carried).drop("coin_id", "flagged")
    named = coins.where(F.col("coin_id").isNotNull()).groupBy("symbol", "name")
    only = named.agg(F.min("coin_id").alias("_only"), F.max("coin_id").alias("_other"))
    only = only.where(F.col("_only") == F.col("_other")).drop("_other")
    known = coins.where(F.col("coin_id").isNotNull()).select("coin_id").distinct().withColumn("_known", F.lit(True))
    ticks = fence(ticks).join(with_size_check(only), ["symbol", "name"], "left")
    ticks = ticks.withColumn("coin_id", F.coalesce("_id", "_only")).join(with_size_check(known), "coin_id", "left")
    instant = F.coalesce(parse_iso_instant(F.col("recorded_at")), F.col("sent_at"))
    fields = {name: F.col(name) for name in schemas.TICK_NAMES}
    for name in ("symbol", "name"):
        fields[name] = F.when(F.col("_known").isNull(), F.col(name))
    return ticks.select(
        "partition", "offset", "reason", *[name for name in schemas.TICK_NAMES if name != "recorded_at"],
        utc_wall_clock(instant).alias("event_time"), reject_reason(fields, F.col("is_object"), instant).alias("fault"),
    )


def recover_rejects(wh: Warehouse, coins: DataFrame | None = None, writer: str = "backfill") -> load.BatchResult | None:
    """Load the quarantined messages that can be mended, as one batch; None when there are none.

    They leave the quarantine as the batch commits; the rest stay with their
    reason. ``coins`` is the coin dimension to go by (default: the warehouse's).
    """
    load.check_owner(wh, writer)
    ticks = mended_ticks(wh.read("quarantine"), wh.read("dim_coin") if coins is None else coins)
    ticks = ticks.where(F.col("fault").isNull()).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        found = ticks.count()
        if not found:
            return None
        settled = ticks.select("partition", "offset", "reason").distinct().withColumn("recovered", F.lit(True))
        lineage = {"msg_partition": F.col("partition"), "msg_offset": F.col("offset")}
        # Their positions count as read since they were rejected.
        consumed = load.position_sets(ticks.limit(0))
        return load.load_ticks(
            wh, ticks, wh.next_batch_id(), MESSAGE_ORDER, lineage, settled, consumed, found, 0, writer, recovery=True
        )
    finally:
        ticks.unpersist()


def read_outcomes(wh: Warehouse) -> DataFrame:
    """Every message ever rejected, its reason, and the coin and time of its fact if it was ``loaded`` after all."""
    left = wh.read("quarantine").where(F.col("partition").isNotNull())
    left = left.select("partition", "offset", "reason", F.lit(False).alias("loaded"))
    settled = wh.stored("quarantine").where("recovered").select("partition", "offset", "reason", "batch_id")
    facts = load.loaded_facts(wh).withColumnsRenamed({"msg_partition": "partition", "msg_offset": "offset"})
    loaded = facts.join(settled, ["partition", "offset", "batch_id"]).withColumn("loaded", F.lit(True))
    loaded = loaded.select("partition", "offset", "reason", "loaded", "coin_id", "recorded_at")
    return loaded.unionByName(left, allowMissingColumns=True)
