"""Producer jobs: landed market snapshots to the tick topic or the warehouse."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickhouse import schemas
from tickhouse.functions import codec
from tickhouse.functions.clock import parse_iso_instant, utc_date, utc_wall_clock
from tickhouse.operators import messages, snapshots
from tickhouse.operators.execution import with_size_check
from tickhouse.plans.load import BatchResult, check_owner, load_ticks
from tickhouse.sources.topic import FileTopic
from tickhouse.sources.warehouse import Warehouse

PRODUCER_CURRENCY = "inr"
SNAPSHOT_ORDER = ["event_time", "response_id", "position"]


def watched_ticks(responses: DataFrame, currency: str = PRODUCER_CURRENCY, coins: list[str] | None = None):
    """Ticks of the watched coins from readable responses in one currency."""
    listed = responses.where(F.col("vs_currency") == F.lit(currency))
    return snapshots.normalize_ticks(snapshots.snapshot_scan(listed, coins or snapshots.WATCHLIST))


def publish_snapshots(responses: DataFrame, topic: FileTopic, rejects_path: str) -> None:
    """Publish watched INR ticks as keyed JSON messages; record unusable responses."""
    snapshots.snapshot_rejects(responses).write.mode("append").parquet(rejects_path)
    publish_ticks(watched_ticks(responses), topic)


def publish_ticks(ticks: DataFrame, topic: FileTopic) -> None:
    """Publish ticks of snapshot records as keyed JSON messages.

    Each coin goes to one partition (explicit map, else a stable hash) and
    its messages take offsets in recorded_at order. Headers carry the
    response id and record position, so every message can be traced back.
    """
    encoded = snapshots.encode_ticks(ticks).withColumns(
        {
            "partition": snapshots.topic_partition(F.col("coin_id")),
            "headers": F.array(
                F.struct(F.lit("response_id").alias("key"), F.col("response_id").cast("string").cast("binary").alias("value")),
                F.struct(F.lit("position").alias("key"), F.col("position").cast("string").cast("binary").alias("value")),
            ),
        }
    )
    topic.publish(encoded, ["recorded_at", "coin_id", "response_id", "position"])


def record_position() -> list[Column]:
    """The response id and position that a published message names in its headers."""
    header = F.map_from_entries("headers")
    return [
        header["response_id"].cast("string").cast("long").alias("response_id"),
        header["position"].cast("string").cast("int").alias("position"),
    ]


def published_ticks(topic_messages: DataFrame) -> DataFrame:
    """Published messages decoded back into ticks with their response id and position."""
    text = codec.utf8_text(F.col("value"))
    base = topic_messages.select(
        *record_position(),
        codec.utf8_text(F.col("key")).alias("key"),
        text.alias("_text"),
    )
    decoded = codec.decode_value(base, "_text", ["response_id", "position", "key"])
    return decoded.select(
        "response_id",
        "position",
        "key",
        *[n for n in schemas.TICK_NAMES if n != "recorded_at"],
        parse_iso_instant(F.col("recorded_at")).alias("recorded_at"),
    )


def check_snapshot_ticks(ticks: DataFrame) -> DataFrame:
    """Typed snapshot ticks with the topic path's reject reason and event time."""
    fields = {name: F.col(name) for name in schemas.TICK_NAMES}
    return ticks.select(
        "*",
        utc_wall_clock(F.col("recorded_at")).alias("event_time"),
        messages.reject_reason(fields, F.lit(True), F.col("recorded_at")).alias("reason"),
    )


def load_snapshots(wh: Warehouse, responses: DataFrame, writer: str = "snapshots") -> BatchResult | None:
    """Load watched INR ticks of responses not loaded before as one new batch."""
    check_owner(wh, writer)
    # The loaded ones among these responses are found by id alone, so that no body is shuffled.
    landed = responses.select("response_id").distinct()
    done = wh.read("consumed").select("response_id").join(with_size_check(landed), "response_id", "left_semi").distinct()
    fresh = responses.join(with_size_check(done), "response_id", "left_anti")
    checked = check_snapshot_ticks(watched_ticks(fresh)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = checked.agg(
            F.count(F.lit(1)).alias("received"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected"),
        ).first()
        received, rejected = int(counts["received"]), int(counts["rejected"])
        if received == 0:
            return None
        batch_id = wh.next_batch_id()
        ticks = checked.where(F.col("reason").isNull())
        quarantine = checked.where(F.col("reason").isNotNull()).select(
            F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("long").alias("offset"),
            "response_id",
            F.col("position").alias("response_position"),
            "reason",
            F.lit(None).cast("string").alias("value_text"),
            F.nullif("coin_id", F.lit("")).alias("coin_id"),
            utc_date(F.col("recorded_at")).alias("ingest_date"),
        )
        consumed = checked.groupBy("response_id").agg(F.count(F.lit(1)).alias("messages"))
        lineage = {"response_id": F.col("response_id"), "response_position": F.col("position")}
        return load_ticks(
            wh, ticks, batch_id, SNAPSHOT_ORDER, lineage, quarantine, consumed, received, rejected, writer
        )
    finally:
        checked.unpersist()
