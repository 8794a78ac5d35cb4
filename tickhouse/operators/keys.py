"""Surrogate keys in a total order.

``number_rows`` gives consecutive integers to rows in a total order without
moving every row into one task: rows are range-partitioned on the order (so a
hot coin or a busy minute is split across many tasks), sorted within each
partition and numbered locally; a per-partition count then turns local
numbers into global ones. The numbered rows are checkpointed to the shared
checkpoint folder first, so a lost executor cannot renumber them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Row count at or below which a set is numbered inside one task.
SMALL_SET_ROWS = 100_000


def durable(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the session's checkpoint folder and cut its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        raise RuntimeError("spark.checkpoint.dir must name a folder that every executor can reach")
    return df.checkpoint(eager=True)


def number_rows(
    df: DataFrame,
    order: list[str],
    first: int,
    name: str,
    small_rows: int | None = SMALL_SET_ROWS,
    known_rows: int | None = None,
) -> DataFrame:
    """Add column ``name`` = first, first+1, ... following ``order`` (a total order).

    With ``small_rows`` set, a set of at most that many rows (counted, or
    ``known_rows`` when the caller knows) is numbered with a single window in
    one task; bigger sets always take the distributed path.
    """
    if small_rows is not None:
        rows = known_rows if known_rows is not None else df.limit(small_rows + 1).count()
        if rows <= small_rows:
            window = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])
            return df.withColumn(name, F.lit(first).cast("long") - 1 + F.row_number().over(window))
    sort_cols: list[Column] = [F.col(c).asc_nulls_first() for c in order]
    ranged = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    part = F.spark_partition_id()
    local = ranged.select(
        "*",
        part.alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)).alias("_local"),
    )
    local = durable(local)
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    # One row per range partition: a bounded side, safe to broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    numbered = local.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, F.lit(first).cast("long") + F.col("_before") + F.col("_local")).drop(
        "_part", "_local", "_before"
    )
