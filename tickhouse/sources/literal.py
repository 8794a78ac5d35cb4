"""Small DataFrames of literal rows built inside the JVM.

Audit rows, empty fallbacks and the few rows of a feed are built from
literals on ``range`` so that creating them starts no Python worker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _literal(value, dtype: T.DataType):
    if value is not None and isinstance(dtype, T.TimestampNTZType):
        # A zone-less time goes through text so no zone is applied to it.
        return F.lit(value.isoformat(sep=" ")).cast(dtype)
    return F.lit(value).cast(dtype)


def literal_frame(spark: SparkSession, rows: list, schema: T.StructType) -> DataFrame:
    """A DataFrame holding ``rows`` (tuples or Rows in schema order); for a handful of rows only."""
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [
        F.struct(*[_literal(value, f.dataType).alias(f.name) for value, f in zip(tuple(row), schema.fields)])
        for row in rows
    ]
    return spark.range(1).select(F.inline(F.array(*structs)))
