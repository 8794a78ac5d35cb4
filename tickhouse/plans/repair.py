"""Repair of a star schema written without foreign keys: one row per member, valid keys, the rest set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse import schemas
from tickhouse.operators.execution import with_size_check


def surviving_keys(dim: DataFrame, lookup: str, key: str) -> DataFrame:
    """Every valid key of a dimension and the ``kept`` one: the smallest with the same lookup value."""
    named = dim.where(F.col(lookup).isNotNull()).select(lookup, key)
    smallest = named.groupBy(lookup).agg(F.min(key).alias("kept"))
    return named.join(with_size_check(smallest), lookup).select(key, "kept")


def repaired_dimension(dim: DataFrame, lookup: str, key: str) -> DataFrame:
    """The dimension with one row per lookup value and none without."""
    kept = surviving_keys(dim, lookup, key).where(F.col(key) == F.col("kept")).select(key)
    return dim.join(with_size_check(kept), key, "left_semi").select(*dim.columns)


def judged_facts(tables: dict[str, DataFrame]) -> DataFrame:
    """All facts, with ``reason`` (null for facts that stay) and the surviving keys of those that stay."""
    facts = tables["fact_prices"]
    reasons, keys = [], {}
    for table, (lookup, key) in schemas.DIMENSION_KEYS.items():
        known = surviving_keys(tables[table], lookup, key).withColumnRenamed("kept", f"_{key}")
        facts = facts.join(with_size_check(known), key, "left")
        keys[key] = F.when(F.col("reason").isNull(), F.col(f"_{key}")).otherwise(F.col(key))
        reasons += [F.when(F.col(key).isNull(), f"no {key}"), F.when(F.col(f"_{key}").isNull(), f"unknown {key}")]
    judged = facts.withColumn("reason", F.coalesce(*reasons)).withColumns(keys)
    return judged.select(*[f.name for f in schemas.FACT_PRICES.fields], "reason")


def repair_warehouse(tables: dict[str, DataFrame], root: str) -> None:
    """Write the repaired tables under ``root``; the given ones stay as they are.

    Each dimension has a folder of its name. The facts are read and written
    once: those that stay are in ``fact_prices/kept=true``, those set aside, with
    the reason and all their keys as stored, in ``fact_prices/kept=false``.
    """
    root = root.rstrip("/")
    for table, (lookup, key) in schemas.DIMENSION_KEYS.items():
        repaired_dimension(tables[table], lookup, key).write.mode("errorifexists").parquet(f"{root}/{table}")
    judged = judged_facts(tables).withColumn("kept", F.col("reason").isNull())
    judged.write.mode("errorifexists").partitionBy("kept").parquet(f"{root}/fact_prices")


def read_judged(spark: SparkSession, root: str) -> DataFrame:
    """All facts of a repair, ``kept`` or not, with the ``reason`` of those set aside."""
    return spark.read.parquet(f"{root.rstrip('/')}/fact_prices").withColumn("kept", F.col("kept").cast("boolean"))
