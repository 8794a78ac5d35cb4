"""Market profile of a coin: a fixed rank map and placeholder labels.

The rank is a lookup, not a ranking of market capitalisation. Every coin
missing from the map shares the fallback rank.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Market-cap rank of the ranked coins; every other coin gets OTHER_RANK.
RANKS = {"bitcoin": 1, "ethereum": 2, "solana": 3}
OTHER_RANK = 99
# Ranks up to this value are labelled large caps, the rest mid caps.
LARGE_CAP_MAX_RANK = 2
# Placeholder labels stored for every rank.
VOLATILITY_LABEL = "Medium"
TREND_LABEL = "Bullish"


def market_rank(coin_id: Column, ranks: dict[str, int] | None = None) -> Column:
    """Rank from an exact, case-sensitive coin id match; fallback for the rest."""
    ranks = RANKS if ranks is None else ranks
    out = None
    for coin, rank in ranks.items():
        cond = coin_id == F.lit(coin)
        out = F.when(cond, F.lit(rank)) if out is None else out.when(cond, F.lit(rank))
    if out is None:
        return F.lit(OTHER_RANK)
    return out.otherwise(F.lit(OTHER_RANK))


def cap_category(rank: Column) -> Column:
    return F.when(rank <= LARGE_CAP_MAX_RANK, F.lit("Large Cap")).otherwise(F.lit("Mid Cap"))


def market_columns(rank: Column) -> list[Column]:
    """Market-dimension attributes of a rank, in the dimension's column order."""
    return [
        rank.cast("int").alias("market_cap_rank"),
        cap_category(rank).alias("market_cap_category"),
        F.lit(VOLATILITY_LABEL).alias("volatility_level"),
        F.lit(TREND_LABEL).alias("trend"),
    ]
