"""Tick topics: Kafka, or a folder of Parquet files in the same envelope layout.

The folder form serves tests and landed copies of a topic. Both forms give
the columns Spark's Kafka source returns (``key, value, topic, partition,
offset, timestamp``, and ``headers`` when asked), so every operator runs
unchanged on either.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickhouse import schemas
from tickhouse.operators.keys import number_rows
from tickhouse.sources.literal import literal_frame

HEADERS = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)
ENVELOPE_WITH_HEADERS = T.StructType(list(schemas.ENVELOPE.fields) + [T.StructField("headers", HEADERS)])


def envelope(df: DataFrame, headers: bool = False) -> DataFrame:
    """Columns of a topic source, cast to the declared envelope types."""
    fields = ENVELOPE_WITH_HEADERS.fields if headers else schemas.ENVELOPE.fields
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in fields])


@dataclass
class KafkaTopic:
    """A Kafka topic; needs the Spark Kafka connector on the classpath."""

    servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, starting: str = "earliest") -> DataFrame:
        reader = spark.read.format("kafka").option("kafka.bootstrap.servers", self.servers)
        reader = reader.option("subscribe", self.topic).option("startingOffsets", starting)
        return reader.options(**self.options).load()

    def stream(self, spark: SparkSession, starting: str = "earliest", max_per_trigger: int | None = None):
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", self.servers)
        reader = reader.option("subscribe", self.topic).option("startingOffsets", starting)
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.options(**self.options).load()

    def outgoing(self, messages: DataFrame, order: list[str]) -> DataFrame:
        """``key, value`` (and ``partition``, ``headers`` when present), each key's messages together and in order."""
        cols = [c for c in ["key", "value", "partition", "headers"] if c in messages.columns]
        return messages.repartition("key").sortWithinPartitions("key", *order).select(*cols)

    def publish(self, messages: DataFrame, order: list[str]) -> None:
        """Write the messages; those of one key arrive in the given order."""
        writer = self.outgoing(messages, order).write.format("kafka").option("kafka.bootstrap.servers", self.servers)
        writer.option("topic", self.topic).options(**self.options).save()


@dataclass
class FileTopic:
    """A topic kept as Parquet files in the envelope layout."""

    path: str
    topic: str = "coin_ticks"

    def read(self, spark: SparkSession, headers: bool = False) -> DataFrame:
        schema = ENVELOPE_WITH_HEADERS if headers else schemas.ENVELOPE
        try:
            return spark.read.schema(schema).parquet(self.path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return literal_frame(spark, [], schema)
            raise

    def stream(self, spark: SparkSession, max_files_per_trigger: int | None = None) -> DataFrame:
        reader = spark.readStream.schema(schemas.ENVELOPE)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(self.path)

    def publish(self, messages: DataFrame, order: list[str]) -> None:
        """Append messages; ``partition`` must be set. Offsets continue per partition.

        ``order`` fixes the offset order within a partition. Offsets come from
        a distributed numbering over (partition, order) rebased per partition.
        """
        spark = messages.sparkSession
        existing = (
            self.read(spark).groupBy("partition").agg((F.max("offset") + 1).alias("_next"))
        )
        numbered = number_rows(messages, ["partition", *order], 0, "_n")
        starts = numbered.groupBy("partition").agg(F.min("_n").alias("_first"))
        # One row per partition on both sides: bounded broadcasts.
        placed = numbered.join(F.broadcast(starts), "partition").join(F.broadcast(existing), "partition", "left")
        out = placed.select(
            "key",
            "value",
            F.lit(self.topic).alias("topic"),
            "partition",
            (F.coalesce(F.col("_next"), F.lit(0)) + F.col("_n") - F.col("_first")).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            (F.col("headers") if "headers" in messages.columns else F.lit(None).cast(HEADERS)).alias("headers"),
        )
        envelope(out, headers=True).write.mode("append").parquet(self.path)
