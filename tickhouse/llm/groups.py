"""Connected groups of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickhouse.plans.workspace import new_folder


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new table in the shared checkpoint folder and read back.

    This cuts the lineage, so nothing before it runs again, and the table
    outlives the executors that wrote it.
    """
    path = new_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_groups(links: DataFrame) -> DataFrame:
    """``id`` and ``group`` (a long that all connected ids share) for every id in ``links`` (``a``, ``b``).

    Each step merges every id into the one of its neighbours (or itself) that
    comes first in an order drawn anew for the step, and keeps the links
    between merged ids. Chains, stars and dense groups all shrink by a
    constant share per step. An id linked only with itself is its own group.
    Nulls link nothing.
    """
    links = links.select("a", "b").dropna()
    edges = saved(links.union(links.select("b", "a")).distinct(), "links")
    steps: list[DataFrame] = []
    while edges.limit(1).count():
        drawn = F.struct(F.xxhash64("b", F.lit(len(steps))).alias("rank"), "b")
        own = F.struct(F.xxhash64("a", F.lit(len(steps))).alias("rank"), F.col("a").alias("b"))
        merged = edges.groupBy("a").agg(F.min(drawn).alias("first")).select("a", F.least("first", own)["b"].alias("into"))
        merged = saved(merged, "merged")
        steps.append(merged)
        left = edges.join(merged, "a").select(F.col("into").alias("x"), "b")
        right = merged.select(F.col("a").alias("b"), F.col("into").alias("y"))
        edges = saved(
            left.join(right, "b").where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links"
        )
    if not steps:
        return edges.select(F.col("a").alias("id"), F.col("b").alias("group"))
    groups = steps[0].select(F.col("a").alias("id"), F.col("into").alias("group"))
    for step in steps[1:]:
        groups = groups.join(step.withColumnRenamed("a", "group"), "group", "left").select(
            "id", F.coalesce("into", "group").alias("group")
        )
    return groups
