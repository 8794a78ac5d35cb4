"""Operators over landed market-listing responses (snapshots).

A response body is a JSON array of coin records ordered by market cap. The
operators flatten it into typed records, shape records into ticks, choose
the watched coins, page snapshots by market cap and route ticks to topic
partitions. Repeated landings of one response are identical, so they are
collapsed on narrow record columns after flattening rather than shuffling
whole bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickhouse import schemas
from tickhouse.functions import codec
from tickhouse.functions.clock import bucket_start, utc_wall_clock
from tickhouse.operators.execution import fence
from tickhouse.operators.keys import number_rows

OK_STATUS = 200
# Coins the producer publishes to the tick topic.
WATCHLIST = ["bitcoin", "ethereum", "solana"]
# Topic partitions of the watched coins; other coins hash to a partition.
PARTITION_MAP = {"bitcoin": 0, "ethereum": 1, "solana": 2}
TOPIC_PARTITIONS = 3

_RECORD_NAMES = [name for name, _ in schemas.API_RECORD_FIELDS]
_RECORD_TEXTS = [name for name, dtype in schemas.API_RECORD_FIELDS if isinstance(dtype, T.StringType)]
_RECORD_NUMBERS = [name for name in _RECORD_NAMES if name not in _RECORD_TEXTS]


def _parsed(body: Column, element: T.DataType) -> Column:
    return codec.one_json_value(body, T.ArrayType(element), _RECORD_TEXTS, _RECORD_NUMBERS)


def with_parsed_body(responses: DataFrame) -> DataFrame:
    """Add ``_records`` (typed array, null unless the body is one complete array of
    objects) and ``_is_array`` (the body is one complete JSON array)."""
    parsed = responses.withColumn("_parsed", _parsed(F.col("body"), schemas.API_RECORD))
    records = parsed.withColumn("_records", codec.value_of(F.col("_parsed"))).drop("_parsed")
    # Only a body that is no array of objects needs the second parse.
    any_array = codec.value_of(_parsed(F.col("body"), T.StringType())).isNotNull()
    flagged = records.withColumn("_is_array", F.when(F.col("_records").isNotNull(), True).otherwise(any_array))
    # Filters on the parsed columns must not be pushed into the parse.
    return fence(flagged.drop("body"))


def snapshot_rejects(responses: DataFrame) -> DataFrame:
    """Responses that carry no usable records, once per response id, with the reason."""
    parsed = with_parsed_body(responses.where(F.col("status_code") == OK_STATUS))
    unreadable = parsed.where(~F.col("_is_array")).select(
        "response_id", "fetched_at", "status_code", F.lit("unparseable").alias("reason")
    )
    failed = responses.where(F.col("status_code").isNull() | (F.col("status_code") != OK_STATUS)).select(
        "response_id", "fetched_at", "status_code", F.lit("http_error").alias("reason")
    )
    return failed.unionByName(unreadable).dropDuplicates(["response_id"])


def snapshot_scan(responses: DataFrame, coins: list[str] | None = None) -> DataFrame:
    """One typed row per coin record of every readable 200 response (each response once).

    ``coins`` keeps only records of these coins. Over a stream, a response that
    lands again is recognised in later batches too.
    """
    parsed = with_parsed_body(responses.where(F.col("status_code") == OK_STATUS)).where(
        F.col("_records").isNotNull()
    )
    exploded = parsed.select(
        "response_id",
        "fetched_at",
        "vs_currency",
        F.posexplode("_records").alias("_pos", "_rec"),
    )
    records = exploded.select(
        "response_id",
        "fetched_at",
        "vs_currency",
        (F.col("_pos") + 1).cast("int").alias("position"),
        *[F.col("_rec")[name].alias(name) for name in _RECORD_NAMES],
    )
    watched = records if coins is None else records.where(F.col("id").isin(coins))
    return watched.dropDuplicates(["response_id", "position"])


def normalize_ticks(records: DataFrame) -> DataFrame:
    """Records renamed and typed into ten-field ticks stamped with the fetch time."""
    return records.select(
        "response_id",
        "position",
        "vs_currency",
        F.col("id").alias("coin_id"),
        "symbol",
        "name",
        "current_price",
        F.col("market_cap").try_cast("long").alias("market_cap"),
        F.col("total_volume").try_cast("long").alias("volume"),
        F.col("price_change_percentage_1h_in_currency").alias("price_change_1h"),
        F.col("price_change_percentage_24h_in_currency").alias("price_change_24h"),
        F.col("price_change_percentage_7d_in_currency").alias("price_change_7d"),
        F.col("fetched_at").alias("recorded_at"),
    )


def watchlist_filter(ticks: DataFrame, coins: list[str] | None = None) -> DataFrame:
    """Ticks whose coin id equals a watched id exactly."""
    return ticks.where(F.col("coin_id").isin(coins or WATCHLIST))


def market_cap_page(ticks: DataFrame, per_page: int = 100, page: int = 1) -> DataFrame:
    """One page of each snapshot ranked by market cap (nulls last, ties by coin id, position)."""
    # A response holds at most a few hundred records: a bounded window per response.
    window = Window.partitionBy("response_id").orderBy(
        F.col("market_cap").desc_nulls_last(), F.col("coin_id").asc_nulls_last(), F.col("position").asc()
    )
    ranked = ticks.withColumn("page_rank", F.row_number().over(window).cast("int"))
    first, last = (page - 1) * per_page + 1, page * per_page
    return ranked.where(F.col("page_rank").between(first, last)).select(
        "response_id", "page_rank", "coin_id", "market_cap", "current_price"
    )


def topic_partition(coin_id: Column, partitions: int = TOPIC_PARTITIONS, mapping: dict | None = None) -> Column:
    """Partition of a coin: the explicit map first, else a stable hash of the id."""
    mapping = PARTITION_MAP if mapping is None else mapping
    hashed = F.pmod(F.xxhash64(coin_id), F.lit(partitions)).cast("int")
    out = None
    for coin, part in mapping.items():
        cond = coin_id == F.lit(coin)
        out = F.when(cond, F.lit(part)) if out is None else out.when(cond, F.lit(part))
    return hashed if out is None else out.otherwise(hashed)


ROUTE_ORDER = ["partition", "recorded_at", "coin_id", "response_id", "position"]


def keyed_routing(ticks: DataFrame, partitions: int = TOPIC_PARTITIONS, mapping: dict | None = None) -> DataFrame:
    """Give each tick its coin's partition and its 1-based place in that partition by time.

    Places are numbered globally over (partition, time, ...) with the
    distributed numbering, then rebased per partition, so a partition
    holding most ticks is still spread over many tasks.
    """
    routed = ticks.where(F.col("coin_id").isNotNull()).withColumn(
        "partition", topic_partition(F.col("coin_id"), partitions, mapping)
    )
    numbered = number_rows(routed, ROUTE_ORDER, 1, "_n")
    starts = numbered.groupBy("partition").agg(F.min("_n").alias("_start"))
    # One row per topic partition: a bounded broadcast side.
    return numbered.join(F.broadcast(starts), "partition").withColumn(
        "seq", F.col("_n") - F.col("_start") + 1
    ).drop("_n", "_start")


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Keyed UTF-8 JSON messages of ticks with a coin id: key bytes and value bytes."""
    keyed = ticks.where(F.col("coin_id").isNotNull())
    fields = {name: F.col(name) for name in schemas.TICK_NAMES}
    return keyed.select(
        "*",
        codec.encode_key(F.col("coin_id")).alias("key"),
        codec.encode_tick_value(fields).alias("value"),
    )


def _hour(wall_clock: Column) -> Column:
    return bucket_start(wall_clock, 3600)


def snapshot_vs_topic(snapshot_ticks: DataFrame, topic_ticks: DataFrame) -> DataFrame:
    """Per coin and UTC hour seen by both sources: the latest snapshot price against the latest topic price.

    ``snapshot_ticks`` are normalized snapshot ticks (``recorded_at`` is the
    fetch instant); ``topic_ticks`` are valid topic ticks (``event_time`` is a
    UTC wall clock). Each side is reduced to one row per coin and hour by a
    partial aggregation before the join, so a hot coin adds one row per hour.
    """
    snap = snapshot_ticks.select(
        "coin_id", utc_wall_clock(F.col("recorded_at")).alias("_t"), "response_id", "position", "current_price"
    )
    snap_last = snap.groupBy("coin_id", _hour(F.col("_t")).alias("hour_start")).agg(
        F.max(F.struct("_t", "response_id", "position", "current_price"))["current_price"].alias("snapshot_price")
    )
    topic_last = topic_ticks.groupBy("coin_id", _hour(F.col("event_time")).alias("hour_start")).agg(
        F.max(F.struct("event_time", "partition", "offset", "current_price"))["current_price"].alias("topic_price")
    )
    joined = snap_last.join(topic_last, ["coin_id", "hour_start"])
    diff = F.col("topic_price") - F.col("snapshot_price")
    return joined.select(
        "coin_id",
        "hour_start",
        "snapshot_price",
        "topic_price",
        diff.alias("price_diff"),
        F.try_divide(diff, F.when(F.col("snapshot_price") != 0, F.col("snapshot_price"))).alias("relative_diff"),
    )
