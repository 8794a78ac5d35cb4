"""Insert-only dimensions: find new members, key them, look keys up.

Every dimension follows the same rule: a lookup value that the dimension
lacks becomes one new row whose attributes come from the value's first
tick; existing rows never change; new surrogate keys continue from the
highest existing key in first-tick order. Keys are found with aggregations
and anti-joins, so no tick row is sent to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickhouse import schemas
from tickhouse.functions.calendar import calendar_columns, time_of_day_columns
from tickhouse.functions.market import market_columns, market_rank
from tickhouse.operators.execution import with_size_check
from tickhouse.operators.keys import number_rows
from tickhouse.operators.messages import MESSAGE_ORDER


def with_lookup_values(ticks: DataFrame) -> DataFrame:
    """Add the four lookup values of a tick: coin_id is there; date, hour and rank."""
    return ticks.withColumns(
        {
            "full_date": F.to_date("event_time"),
            "hour": F.hour("event_time"),
            "market_cap_rank": market_rank(F.col("coin_id")).cast("int"),
        }
    )


def max_key(dim: DataFrame, key: str) -> int:
    """Highest surrogate key of a dimension, 0 when empty (one aggregate value)."""
    return key_stats(dim, key)[0]


def key_stats(dim: DataFrame, key: str) -> tuple[int, int]:
    """(highest key or 0, row count) of a dimension, in one aggregation."""
    row = dim.agg(F.max(key), F.count(F.lit(1))).first()
    return (int(row[0]) if row[0] is not None else 0), int(row[1])


def first_seen(ticks: DataFrame, lookup: str, carried: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per lookup value with the order and carried columns of its first tick, and its tick count.

    ``min`` over a struct whose leading fields are the order is a partial
    aggregate, so a hot coin is reduced in every task before the shuffle.
    """
    order = order or MESSAGE_ORDER
    firsts = ticks.groupBy(lookup).agg(
        F.min(F.struct(*order, *carried)).alias("_first"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return firsts.select(lookup, *[F.col("_first")[c].alias(c) for c in order + carried], "ticks")


def absent_from(candidates: DataFrame, dim: DataFrame, lookup: str, dim_rows: int | None = None) -> DataFrame:
    """Candidates whose lookup value equals no dimension row exactly (nulls match nothing)."""
    known = dim.where(F.col(lookup).isNotNull()).select(lookup)
    return candidates.join(with_size_check(known, known_rows=dim_rows), lookup, "left_anti")


def new_members(ticks: DataFrame, dim_coin: DataFrame) -> DataFrame:
    """Coins of valid ticks that the coin dimension does not hold yet."""
    spans = ticks.groupBy("coin_id").agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count(F.lit(1)).alias("ticks"),
    )
    return absent_from(spans, dim_coin, "coin_id")


@dataclass(frozen=True)
class DimensionSpec:
    """How one dimension takes its lookup value and attributes from ticks."""

    table: str
    lookup: str
    key: str
    schema: T.StructType
    lookup_value: Callable[[], Column]
    attributes: Callable[[], list[Column]]
    carried: tuple[str, ...] = ()


def _coin_attributes() -> list[Column]:
    return [
        F.col("coin_id"),
        F.col("symbol"),
        F.col("name"),
        F.lit(None).cast("string").alias("category"),
        F.lit(None).cast("int").alias("founded_year"),
        F.lit(None).cast("string").alias("blockchain"),
    ]


SPECS = {
    "dim_coin": DimensionSpec(
        "dim_coin", "coin_id", "coin_key", schemas.DIM_COIN,
        lambda: F.col("coin_id"), _coin_attributes, ("symbol", "name"),
    ),
    "dim_date": DimensionSpec(
        "dim_date", "full_date", "date_key", schemas.DIM_DATE,
        lambda: F.to_date("event_time"), lambda: calendar_columns(F.col("full_date")),
    ),
    # An hour keeps the time of its first tick, so that tick's event_time is carried.
    "dim_time": DimensionSpec(
        "dim_time", "hour", "time_key", schemas.DIM_TIME,
        lambda: F.hour("event_time"), lambda: time_of_day_columns(F.col("event_time")), ("event_time",),
    ),
    "dim_market": DimensionSpec(
        "dim_market", "market_cap_rank", "market_key", schemas.DIM_MARKET,
        lambda: market_rank(F.col("coin_id")).cast("int"), lambda: market_columns(F.col("market_cap_rank")),
    ),
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def absent_members(
    spec: DimensionSpec, dim: DataFrame, ticks: DataFrame, order: list[str], dim_rows: int | None = None
) -> DataFrame:
    """Lookup values of ticks that the dimension lacks, with their first tick's columns."""
    carried = [c for c in spec.carried if c not in order]
    values = ticks.withColumn(spec.lookup, spec.lookup_value()).where(F.col(spec.lookup).isNotNull())
    firsts = first_seen(values, spec.lookup, carried, order)
    return absent_from(firsts, dim, spec.lookup, dim_rows)


def first_seen_all(ticks: DataFrame, order: list[str]) -> DataFrame:
    """First tick of every lookup value of all four dimensions, in one aggregation.

    Grouping sets share one pass and one shuffle over the ticks; ``_set``
    (the grouping id) tells which dimension a row belongs to. Each value's
    first tick is the ``min`` of a struct led by the order, a partial
    aggregate, so a hot coin shrinks to one row per task before the shuffle.
    """
    carried = sorted({c for spec in SPECS.values() for c in spec.carried if c not in order})
    lookups = [spec.lookup for spec in SPECS.values()]
    values = ticks.select(
        *order, *carried, *[spec.lookup_value().alias(spec.lookup) for spec in SPECS.values() if spec.lookup not in order]
    )
    return values.groupingSets([[lookup] for lookup in lookups], *lookups).agg(
        F.min(F.struct(*order, *carried)).alias("_first"), F.grouping_id().alias("_set")
    )


def firsts_of(spec: DimensionSpec, grouped: DataFrame, order: list[str]) -> DataFrame:
    """The rows of ``first_seen_all`` that belong to one dimension, shaped like ``first_seen``."""
    lookups = [s.lookup for s in SPECS.values()]
    mine = sum(1 << (len(lookups) - 1 - i) for i, lookup in enumerate(lookups) if lookup != spec.lookup)
    carried = [c for c in spec.carried if c not in order]
    rows = grouped.where((F.col("_set") == F.lit(mine)) & F.col(spec.lookup).isNotNull())
    return rows.select(spec.lookup, *[F.col("_first")[c].alias(c) for c in order + carried])


def key_members(
    spec: DimensionSpec, absent: DataFrame, order: list[str], first_key: int, known_rows: int | None = None
) -> DataFrame:
    """New dimension rows: keys first_key, first_key+1, ... in first-tick order."""
    keyed = number_rows(absent, order, first_key, spec.key, known_rows=known_rows)
    return conform(keyed.select(F.col(spec.key), *spec.attributes()), spec.schema)


def upsert(table: str, dim: DataFrame, ticks: DataFrame, order: list[str] | None = None):
    """Insert-if-absent of the ticks' lookup values: returns (new rows, whole dimension)."""
    spec = SPECS[table]
    order = order or MESSAGE_ORDER
    new_rows = key_members(spec, absent_members(spec, dim, ticks, order), order, max_key(dim, spec.key) + 1)
    return new_rows, conform(dim, spec.schema).unionByName(new_rows)


def upsert_coins(dim_coin: DataFrame, ticks: DataFrame, order: list[str] | None = None):
    """New coins with the symbol and name of their first tick; later changes ignored."""
    return upsert("dim_coin", dim_coin, ticks, order)


def upsert_dates(dim_date: DataFrame, ticks: DataFrame, order: list[str] | None = None):
    """New UTC dates of ticks with their calendar attributes; no gap filling."""
    return upsert("dim_date", dim_date, ticks, order)


def upsert_hours(dim_time: DataFrame, ticks: DataFrame, order: list[str] | None = None):
    """New hours of day; an hour keeps the time of its first tick ever seen."""
    return upsert("dim_time", dim_time, ticks, order)


def upsert_markets(dim_market: DataFrame, ticks: DataFrame, order: list[str] | None = None):
    """New market-cap ranks from the fixed coin rank map, with placeholder labels."""
    return upsert("dim_market", dim_market, ticks, order)


def lookup_table(dim: DataFrame, lookup: str, key: str) -> DataFrame:
    """Lookup value to key; a value held by several rows takes the smallest key."""
    return dim.where(F.col(lookup).isNotNull()).groupBy(lookup).agg(F.min(key).alias(key))


def resolve_keys(
    ticks: DataFrame, dims: dict[str, DataFrame], dim_rows: dict[str, int] | None = None
) -> DataFrame:
    """Join each tick to the keys of its coin, date, hour and rank (inner joins).

    ``dim_rows`` may give known row counts of the dimensions, which then
    decide broadcasting without counting them again.
    """
    out = with_lookup_values(ticks)
    for table, (lookup, key) in schemas.DIMENSION_KEYS.items():
        lookups = lookup_table(dims[table], lookup, key)
        known = None if dim_rows is None else dim_rows.get(table)
        out = out.join(with_size_check(lookups, known_rows=known), lookup, "inner")
    return out
