"""Execution helpers: size-checked broadcasts, spreading few large splits, fencing filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold; larger sides are joined by shuffle instead.
BROADCAST_MAX_ROWS = 2_000_000


def with_size_check(
    small: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, known_rows: int | None = None
) -> DataFrame:
    """Hint a broadcast only for a side of at most ``max_rows`` rows; larger sides stay shuffled.

    ``known_rows`` is an upper bound already established by the caller;
    without it the side is counted (stopping at ``max_rows + 1``).
    """
    rows = known_rows if known_rows is not None else small.limit(max_rows + 1).count()
    return F.broadcast(small) if rows <= max_rows else small


def spread(scan: DataFrame) -> DataFrame:
    """Spread a table that has fewer splits than the session has cores, before CPU-heavy work on its rows.

    Meant for a bare table scan, whose splits are known without running a job.
    A table of many files, the usual case, is left as it is.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan if scan.rdd.getNumPartitions() >= cores else scan.repartition(cores)


def fence(df: DataFrame) -> DataFrame:
    """Stop later filters from being pushed into the projections that built ``df``.

    Catalyst pushes a filter below a projection by substituting the projected
    expressions into the condition; for columns derived from a JSON parse that
    would copy the parser into the filter and run it again. A filter on the
    output of a generator cannot move below it, so the rows pass through a
    one-element ``inline``, which is cheap and keeps every column as it is.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
