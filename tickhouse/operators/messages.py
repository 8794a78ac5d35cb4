"""Operators over topic messages: decode, validate, inspect and profile.

Every operator is a plain DataFrame-to-DataFrame function, so the same code
runs over a batch read of the topic and inside a streaming micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickhouse import schemas
from tickhouse.functions import codec
from tickhouse.functions.calendar import calendar_columns, time_of_day_columns, trading_session
from tickhouse.functions.clock import local_wall_clock, parse_iso_instant, utc_date, utc_wall_clock
from tickhouse.functions.market import market_columns, market_rank
from tickhouse.operators.execution import fence
from tickhouse.operators.keys import number_rows

# Longest valid text fields, in Unicode code points.
MAX_COIN_ID_CHARS = 50
MAX_SYMBOL_CHARS = 10
MAX_NAME_CHARS = 100

# Reject reasons, in the order they are tested.
REASONS = ["malformed", "missing_coin_id", "too_long", "non_finite", "bad_timestamp"]

# The total order of messages used wherever "first" or "newest" matters.
MESSAGE_ORDER = ["event_time", "partition", "offset"]

_CHANGES = ["price_change_1h", "price_change_24h", "price_change_7d"]


def _non_finite(value: Column) -> Column:
    return F.coalesce(F.isnan(value) | (F.abs(value) == F.lit(float("inf"))), F.lit(False))


def reject_reason(fields: dict[str, Column], is_object: Column, event_instant: Column) -> Column:
    """First reject reason that applies to a decoded tick, or null when valid."""
    coin_id, symbol, name = fields["coin_id"], fields["symbol"], fields["name"]
    too_long = (
        (F.length(coin_id) > MAX_COIN_ID_CHARS)
        | F.coalesce(F.length(symbol) > MAX_SYMBOL_CHARS, F.lit(False))
        | F.coalesce(F.length(name) > MAX_NAME_CHARS, F.lit(False))
    )
    non_finite = _non_finite(fields["current_price"])
    for change in _CHANGES:
        non_finite = non_finite | _non_finite(fields[change])
    return (
        F.when(~is_object, F.lit("malformed"))
        .when(coin_id.isNull() | (coin_id == F.lit("")), F.lit("missing_coin_id"))
        .when(too_long, F.lit("too_long"))
        .when(non_finite, F.lit("non_finite"))
        .when(event_instant.isNull(), F.lit("bad_timestamp"))
    )


def check_messages(
    envelopes: DataFrame, keep: list[str] | None = None, only: list[str] | None = None
) -> DataFrame:
    """Decode and validate every message.

    Output: ``partition, offset, timestamp, key, key_text, value_text``, the ten
    decoded tick fields, ``flagged``, ``event_time`` (UTC wall clock of
    ``recorded_at``, null when unparseable) and ``reason`` (null for a valid
    tick). ``keep`` names extra envelope columns to carry through; ``only``
    names the columns that the caller needs, so that no others are carried.
    """
    keep = keep or []
    base = envelopes.select(
        "partition",
        "offset",
        "timestamp",
        "key",
        *keep,
        codec.utf8_text(F.col("key")).alias("key_text"),
        codec.utf8_text(F.col("value")).alias("value_text"),
    )
    carried = ["partition", "offset", "timestamp", "key", *keep, "key_text", "value_text"]
    decoded = codec.decode_value(base, "value_text", carried)
    instant = parse_iso_instant(F.col("recorded_at"))
    fields = {name: F.col(name) for name in schemas.TICK_NAMES}
    checked = decoded.select(
        "partition",
        "offset",
        "timestamp",
        "key",
        *keep,
        "key_text",
        "value_text",
        *schemas.TICK_NAMES,
        "flagged",
        utc_wall_clock(instant).alias("event_time"),
        reject_reason(fields, F.col("is_object"), instant).alias("reason"),
    )
    # Filters on reason must not be pushed into the parse.
    return fence(checked.select(*only) if only else checked)


def decode_ticks(envelopes: DataFrame) -> DataFrame:
    """One row per message: position, key text, the ten typed fields, flagged."""
    return check_messages(envelopes, only=["partition", "offset", "key_text", *schemas.TICK_NAMES, "flagged"])


def rejected(checked: DataFrame) -> DataFrame:
    """Messages that must not load, with the first reason that applies."""
    return checked.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value_text")


def valid(checked: DataFrame) -> DataFrame:
    """Typed, valid ticks with their UTC event time."""
    fields = [name for name in schemas.TICK_NAMES if name != "recorded_at"]
    return checked.where(F.col("reason").isNull()).select("partition", "offset", *fields, "event_time")


def valid_ticks(envelopes: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Typed, valid ticks; ``fields`` names the tick fields needed besides position and time (default: all)."""
    fields = [name for name in schemas.TICK_NAMES if name != "recorded_at"] if fields is None else fields
    columns = ["partition", "offset", *fields, "event_time"]
    return check_messages(envelopes, only=[*columns, "reason"]).where(F.col("reason").isNull()).select(*columns)


def reject_bad_ticks(envelopes: DataFrame) -> DataFrame:
    return rejected(check_messages(envelopes, only=["partition", "offset", "reason", "value_text"]))


def message_view(envelopes: DataFrame) -> DataFrame:
    """Debug view: position, readable key, coin name and price of every message."""
    text = codec.utf8_text(F.col("value"))
    base = envelopes.select(
        "partition",
        "offset",
        codec.key_label(F.col("key")).alias("key_text"),
        text.alias("_text"),
    )
    decoded = codec.decode_value(base, "_text", ["partition", "offset", "key_text"])
    return decoded.select(
        "partition", "offset", "key_text", F.col("name").alias("coin_name"), "current_price"
    )


def partition_profile(envelopes: DataFrame) -> DataFrame:
    """Messages and offset range per partition and readable key."""
    return (
        envelopes.select("partition", "offset", codec.key_label(F.col("key")).alias("key_text"))
        .groupBy("partition", "key_text")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
        )
    )


def key_partition_check(envelopes: DataFrame) -> DataFrame:
    """Keys (exact bytes) found in more than one partition; empty when routing holds."""
    keyed = envelopes.where(F.col("key").isNotNull() & (F.length("key") > 0))
    # Pre-aggregate per (key, partition) so a hot key shrinks before the final grouping.
    per_partition = keyed.groupBy("key", "partition").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_partition.groupBy("key")
        .agg(F.count(F.lit(1)).alias("partitions"), F.sum("_n").alias("messages"))
        .where(F.col("partitions") >= 2)
        .select(codec.utf8_text(F.col("key")).alias("key_text"), "partitions", "messages")
    )


def tick_time_attributes(ticks: DataFrame) -> DataFrame:
    """Time-of-day attributes of each valid tick's UTC event time."""
    attrs = ticks.select("partition", "offset", *time_of_day_columns(F.col("event_time")))
    return attrs.select("partition", "offset", "hour", "minute", "full_time", "am_pm", "trading_session")


def load_clock(ticks: DataFrame, zone: str = "UTC") -> DataFrame:
    """Each tick's wall-clock time, date, hour and trading session in a zone."""
    local = ticks.select("partition", "offset", local_wall_clock(F.col("event_time"), zone).alias("local_time"))
    hour = F.hour("local_time")
    return local.select(
        "partition",
        "offset",
        "local_time",
        F.to_date("local_time").alias("full_date"),
        hour.alias("hour"),
        trading_session(hour).alias("trading_session"),
    )


def tick_dates(ticks: DataFrame) -> DataFrame:
    """Calendar attributes of every UTC date with at least one tick."""
    dates = ticks.select(F.to_date("event_time").alias("d")).distinct()
    return dates.select(*calendar_columns(F.col("d")))


def trading_session_counts(ticks: DataFrame) -> DataFrame:
    """Valid ticks per trading session of their UTC hour."""
    return (
        ticks.select(trading_session(F.hour("event_time")).alias("trading_session"))
        .groupBy("trading_session")
        .agg(F.count(F.lit(1)).alias("ticks"))
    )


def market_attributes(ticks: DataFrame) -> DataFrame:
    """Market profile of every distinct coin id among valid ticks."""
    coins = ticks.select("coin_id").distinct()
    return coins.select("coin_id", *market_columns(market_rank(F.col("coin_id"))))


# Ticks sent more than this many seconds after their event time count as late.
LATE_AFTER_SECONDS = 300


def reject_summary(envelopes: DataFrame) -> DataFrame:
    """Rejected messages per reason and UTC send date, with the distinct keys involved."""
    checked = check_messages(envelopes).where(F.col("reason").isNotNull())
    dated = checked.select("reason", utc_date(F.col("timestamp")).alias("send_date"), "key")
    # Pre-aggregate per key first, so a hot key is one row per task before the final count.
    per_key = dated.groupBy("reason", "send_date", "key").agg(F.count(F.lit(1)).alias("_n"))
    return per_key.groupBy("reason", "send_date").agg(
        F.sum("_n").alias("messages"),
        F.count("key").alias("distinct_keys"),
    )


def late_ticks(envelopes: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per coin and UTC send date: valid ticks, late ones and the largest lag in seconds.

    A tick is late when it was sent more than ``late_after_seconds`` after its
    own event time; a negative lag (sent before its event time) is not late.
    """
    checked = check_messages(envelopes).where(F.col("reason").isNull())
    sent = utc_wall_clock(F.col("timestamp"))
    lag = F.timestamp_diff("MICROSECOND", F.col("event_time"), sent) / F.lit(1_000_000.0)
    timed = checked.select("coin_id", utc_date(F.col("timestamp")).alias("send_date"), lag.alias("_lag"))
    return timed.groupBy("coin_id", "send_date").agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count_if(F.col("_lag") > late_after_seconds).alias("late"),
        F.max("_lag").alias("max_lag_seconds"),
    )


def topic_lag(envelopes: DataFrame, consumed: DataFrame) -> DataFrame:
    """Messages per partition and UTC send hour: received, loaded as facts, rejected and waiting.

    ``consumed`` holds the positions (``partition``, ``offset``) that the
    loader has read; a position recorded more than once counts once.
    """
    checked = check_messages(envelopes).select("partition", "offset", "timestamp", F.col("reason").isNull().alias("valid"))
    read = consumed.select("partition", "offset").distinct().withColumn("read", F.lit(True))
    hour = F.timestamp_seconds(F.floor(F.unix_micros("timestamp") / 3_600_000_000) * 3600)
    return (
        checked.join(read, ["partition", "offset"], "left")
        .groupBy("partition", hour.alias("send_hour"))
        .agg(
            F.count(F.lit(1)).alias("received"),
            F.count_if(F.col("read") & F.col("valid")).alias("facts"),
            F.count_if(F.col("read") & ~F.col("valid")).alias("rejected"),
            F.count_if(F.col("read").isNull()).alias("waiting"),
        )
    )


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Quarantined messages per reason, coin and UTC ingest date, to see whose feed is broken and since when."""
    return quarantine.groupBy("reason", "coin_id", "ingest_date").agg(F.count(F.lit(1)).alias("messages"))


# Consecutive ticks of a coin further apart than this count as a gap.
GAP_AFTER_SECONDS = 3600


def price_gaps(ticks: DataFrame, gap_after_seconds: int = GAP_AFTER_SECONDS) -> DataFrame:
    """Pairs of consecutive valid ticks of one coin more than ``gap_after_seconds`` apart.

    Ticks are numbered in (coin_id, event_time, partition, offset) order with
    the distributed numbering, and each tick is joined to the one numbered
    just before it: an equi-join on a unique number, so a coin holding a third
    of all ticks is spread like any other and no pairs within a coin are formed.
    """
    order = ["coin_id", *MESSAGE_ORDER]
    numbered = number_rows(ticks.select(*order), order, 1, "_n", small_rows=None)
    previous = numbered.select(
        (F.col("_n") + 1).alias("_n"), F.col("coin_id").alias("_coin"), F.col("event_time").alias("gap_start")
    )
    pairs = numbered.join(previous, "_n").where(F.col("coin_id") == F.col("_coin"))
    seconds = F.timestamp_diff("MICROSECOND", F.col("gap_start"), F.col("event_time")) / F.lit(1_000_000.0)
    return pairs.select(
        "coin_id", "gap_start", F.col("event_time").alias("gap_end"), seconds.alias("gap_seconds")
    ).where(F.col("gap_seconds") > gap_after_seconds)
