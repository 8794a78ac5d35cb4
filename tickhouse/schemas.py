"""Declared schemas of every table, message and record the engine reads or writes.

Schemas are fixed: nothing is inferred from data, so a reader fails loudly
instead of silently widening or narrowing a column.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# A message as a topic source returns it (Spark's Kafka source layout).
ENVELOPE = _struct(
    [
        ("key", T.BinaryType()),
        ("value", T.BinaryType()),
        ("topic", T.StringType()),
        ("partition", T.IntegerType()),
        ("offset", T.LongType()),
        ("timestamp", T.TimestampType()),
    ]
)

# The ten fields of a tick as it travels in a message value.
TICK_FIELDS = [
    ("coin_id", T.StringType()),
    ("symbol", T.StringType()),
    ("name", T.StringType()),
    ("current_price", T.DoubleType()),
    ("market_cap", T.LongType()),
    ("volume", T.LongType()),
    ("price_change_1h", T.DoubleType()),
    ("price_change_24h", T.DoubleType()),
    ("price_change_7d", T.DoubleType()),
    ("recorded_at", T.StringType()),
]
TICK_WIRE = _struct(TICK_FIELDS)
TICK_NAMES = [name for name, _ in TICK_FIELDS]

# The six measures a fact carries unchanged from its tick.
MEASURES = [
    "current_price",
    "market_cap",
    "volume",
    "price_change_1h",
    "price_change_24h",
    "price_change_7d",
]

# One coin record inside a market-listing response body.
API_RECORD_FIELDS = [
    ("id", T.StringType()),
    ("symbol", T.StringType()),
    ("name", T.StringType()),
    ("current_price", T.DoubleType()),
    ("market_cap", T.DecimalType(38, 6)),
    ("total_volume", T.DecimalType(38, 6)),
    ("price_change_percentage_1h_in_currency", T.DoubleType()),
    ("price_change_percentage_24h_in_currency", T.DoubleType()),
    ("price_change_percentage_7d_in_currency", T.DoubleType()),
]
API_RECORD = _struct(API_RECORD_FIELDS)

API_RESPONSE = _struct(
    [
        ("response_id", T.LongType()),
        ("fetched_at", T.TimestampType()),
        ("request_url", T.StringType()),
        ("vs_currency", T.StringType()),
        ("page", T.IntegerType()),
        ("per_page", T.IntegerType()),
        ("status_code", T.IntegerType()),
        ("body", T.StringType()),
    ]
)

# Star-schema warehouse tables.
DIM_COIN = _struct(
    [
        ("coin_key", T.LongType()),
        ("coin_id", T.StringType()),
        ("symbol", T.StringType()),
        ("name", T.StringType()),
        ("category", T.StringType()),
        ("founded_year", T.IntegerType()),
        ("blockchain", T.StringType()),
    ]
)
DIM_DATE = _struct(
    [
        ("date_key", T.LongType()),
        ("full_date", T.DateType()),
        ("day", T.IntegerType()),
        ("month", T.IntegerType()),
        ("year", T.IntegerType()),
        ("quarter", T.IntegerType()),
        ("day_name", T.StringType()),
        ("month_name", T.StringType()),
        ("is_weekend", T.BooleanType()),
    ]
)
DIM_TIME = _struct(
    [
        ("time_key", T.LongType()),
        ("full_time", T.StringType()),
        ("hour", T.IntegerType()),
        ("minute", T.IntegerType()),
        ("am_pm", T.StringType()),
        ("trading_session", T.StringType()),
    ]
)
DIM_MARKET = _struct(
    [
        ("market_key", T.LongType()),
        ("market_cap_rank", T.IntegerType()),
        ("market_cap_category", T.StringType()),
        ("volatility_level", T.StringType()),
        ("trend", T.StringType()),
    ]
)
FACT_PRICES = _struct(
    [
        ("fact_id", T.LongType()),
        ("coin_key", T.LongType()),
        ("date_key", T.LongType()),
        ("time_key", T.LongType()),
        ("market_key", T.LongType()),
        ("current_price", T.DoubleType()),
        ("market_cap", T.LongType()),
        ("volume", T.LongType()),
        ("price_change_1h", T.DoubleType()),
        ("price_change_24h", T.DoubleType()),
        ("price_change_7d", T.DoubleType()),
        ("recorded_at", T.TimestampNTZType()),
    ]
)

# Where a loaded fact came from. Facts written by this engine carry these
# nullable columns; facts written by another loader have none of them.
FACT_LINEAGE = _struct(
    [
        ("msg_partition", T.IntegerType()),
        ("msg_offset", T.LongType()),
        ("response_id", T.LongType()),
        ("response_position", T.IntegerType()),
    ]
)

WAREHOUSE = {
    "dim_coin": DIM_COIN,
    "dim_date": DIM_DATE,
    "dim_time": DIM_TIME,
    "dim_market": DIM_MARKET,
    "fact_prices": FACT_PRICES,
}

# Lookup column and surrogate key of each dimension.
DIMENSION_KEYS = {
    "dim_coin": ("coin_id", "coin_key"),
    "dim_date": ("full_date", "date_key"),
    "dim_time": ("hour", "time_key"),
    "dim_market": ("market_cap_rank", "market_key"),
}

FEED_COLUMNS = [
    "coin_name",
    "symbol",
    "current_price",
    "market_cap",
    "volume",
    "price_change_1h",
    "price_change_24h",
    "price_change_7d",
    "trend",
    "volatility_level",
    "recorded_at",
]

BATCH_AUDIT = _struct(
    [
        ("batch_id", T.LongType()),
        ("received", T.LongType()),
        ("rejected", T.LongType()),
        ("inserted", T.LongType()),
        ("max_fact_id", T.LongType()),
    ]
)
