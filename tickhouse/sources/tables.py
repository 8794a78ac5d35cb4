"""Reading the project's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickhouse import schemas
from tickhouse.operators.execution import spread
from tickhouse.sources.warehouse import Warehouse, read_checked

WAREHOUSE_TABLES = ["dim_coin", "dim_date", "dim_time", "dim_market", "fact_prices"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_topic(spark: SparkSession, tables_dir: str, name: str = "tick_messages") -> DataFrame:
    """Topic messages landed as Parquet in the envelope layout of a topic source."""
    df = spread(spark.read.parquet(table_path(tables_dir, name)))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schemas.ENVELOPE.fields])


def read_responses(spark: SparkSession, tables_dir: str, name: str = "api_responses") -> DataFrame:
    """Landed market-listing responses."""
    df = spread(spark.read.parquet(table_path(tables_dir, name)))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schemas.API_RESPONSE.fields])


def warehouse_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The five warehouse tables in ``tables_dir``, each checked against its declared schema."""
    return {name: read_checked(spark, table_path(tables_dir, name), name) for name in WAREHOUSE_TABLES}


def seeded_warehouse(spark: SparkSession, tables_dir: str, root: str) -> Warehouse:
    """A warehouse at ``root`` that starts from the tables in ``tables_dir``."""
    return Warehouse(spark, root, {name: table_path(tables_dir, name) for name in WAREHOUSE_TABLES})


def _stream(
    spark: SparkSession, schema: T.StructType, path: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern the path may name a file, which a stream source refuses otherwise.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def stream_topic(
    spark: SparkSession, tables_dir: str, name: str = "tick_messages", max_files_per_trigger: int | None = None
) -> DataFrame:
    """The landed topic table read as a stream (each file is read once, in arrival order).

    The table may be one file or a folder of part files.
    """
    return _stream(spark, schemas.ENVELOPE, table_path(tables_dir, name), max_files_per_trigger)


def stream_responses(
    spark: SparkSession, tables_dir: str, name: str = "api_responses", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Landed market-listing responses read as a stream."""
    return _stream(spark, schemas.API_RESPONSE, table_path(tables_dir, name), max_files_per_trigger)
