"""Raw archive of every topic message as JSON lines, one folder per ingest date.

The file sink's commit log and the stream checkpoint make every message land
exactly once, bad ones and repeats included; a restart resumes where the
last committed batch stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickhouse.functions import codec
from tickhouse.functions.clock import utc_date

# Timestamps keep their microseconds in the archive.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

ARCHIVE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key_text", T.StringType()),
        T.StructField("value_text", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("ingest_date", T.DateType()),
    ]
)


def archive_rows(envelopes: DataFrame) -> DataFrame:
    """Messages as archive rows: position, key and value text, send time, UTC ingest date."""
    return envelopes.select(
        "partition",
        "offset",
        codec.utf8_text(F.col("key")).alias("key_text"),
        codec.utf8_text(F.col("value")).alias("value_text"),
        "timestamp",
        utc_date(F.col("timestamp")).alias("ingest_date"),
    )


def start_archive(envelopes: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    writer = (
        archive_rows(envelopes)
        .writeStream.format("json")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("ignoreNullFields", "false")
        .partitionBy("ingest_date")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive read back (committed files only)."""
    df = spark.read.schema(ARCHIVE).option("timestampFormat", TIMESTAMP_FORMAT).json(path)
    return df.select("ingest_date", "partition", "offset", "key_text", "value_text", "timestamp")
