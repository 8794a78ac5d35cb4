"""The streaming producer: newly landed market snapshots to the tick topic, each record once.

The stream's own state remembers which records have passed, so a response that
lands again, in any later batch or after a restart, publishes nothing. A batch
that dies after publishing but before the stream records it is run again. It
leaves a mark before it publishes; the second run finds the mark and leaves out
the messages that the topic already holds.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickhouse.operators import snapshots
from tickhouse.operators.execution import with_size_check
from tickhouse.plans import produce
from tickhouse.sources.literal import literal_frame
from tickhouse.sources.topic import FileTopic

MARK = T.StructType([T.StructField("batch_id", T.LongType())])


def _begun_before(spark: SparkSession, mark: str) -> bool:
    """Whether the batch left its mark in an earlier run; leaves it otherwise."""
    try:
        spark.read.schema(MARK).parquet(mark)
        return True
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
            raise
    literal_frame(spark, [(0,)], MARK).write.mode("append").parquet(mark)
    return False


def publish_batch(ticks: DataFrame, batch_id: int, topic: FileTopic, marks: str) -> None:
    """Publish one batch's ticks, those of an earlier, broken-off run left out."""
    if _begun_before(ticks.sparkSession, f"{marks.rstrip('/')}/{batch_id}"):
        sent = topic.read(ticks.sparkSession, headers=True).select(*produce.record_position())
        ticks = ticks.join(with_size_check(sent), ["response_id", "position"], "left_anti")
    produce.publish_ticks(ticks, topic)


def start_producer(
    responses: DataFrame, topic: FileTopic, rejects_path: str, checkpoint: str, trigger: str | None = None
) -> list[StreamingQuery]:
    """Follow a stream of landed responses: one query publishes ticks, one records unusable responses with a reason.

    ``trigger`` is a processing-time interval; None publishes what is there and stops.
    """
    folder = checkpoint.rstrip("/")
    writers = [
        produce.watched_ticks(responses).writeStream.option("checkpointLocation", f"{folder}/ticks").foreachBatch(
            lambda ticks, batch_id: publish_batch(ticks, batch_id, topic, f"{folder}/marks")),
        snapshots.snapshot_rejects(responses).writeStream.option("checkpointLocation", f"{folder}/rejects").format(
            "parquet").option("path", rejects_path),
    ]
    return [w.trigger(availableNow=True).start() if trigger is None else w.trigger(processingTime=trigger).start() for w in writers]
