"""Streams: loader, archive, live ticker and feed refresh."""

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import bruteforce
from tests.compare import assert_same_rows
from tickhouse import jobs, schemas
from tickhouse.operators import feed
from tickhouse.plans import serve
from tickhouse.plans.workspace import new_folder
from tickhouse.sources import tables
from tickhouse.sources.topic import FileTopic
from tickhouse.streaming.archive import read_archive, start_archive


@pytest.fixture(scope="module")
def landed_topic(spark, data_root):
    """The sf0.001 topic split into three files by send time, landed in arrival order."""
    topic = tables.read_topic(spark, f"{data_root}/sf0.001")
    folder = new_folder(spark, "test-landing")
    cuts = ["2025-03-21", "2025-04-11"]
    parts = [
        topic.where(F.col("timestamp") < F.lit(cuts[0]).cast("timestamp")),
        topic.where((F.col("timestamp") >= F.lit(cuts[0]).cast("timestamp")) & (F.col("timestamp") < F.lit(cuts[1]).cast("timestamp"))),
        topic.where(F.col("timestamp") >= F.lit(cuts[1]).cast("timestamp")),
    ]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{folder}/drop={i}")
    return folder


def _stream(spark, folder):
    return spark.readStream.schema(schemas.ENVELOPE).option("maxFilesPerTrigger", "1").option(
        "recursiveFileLookup", "true").parquet(folder)


def test_raw_archive_exactly_once_across_restart(spark, data_root, landed_topic):
    path = new_folder(spark, "test-archive")
    checkpoint = new_folder(spark, "test-archive-checkpoint")
    for _ in range(2):
        query = start_archive(_stream(spark, landed_topic), path, checkpoint)
        query.awaitTermination()
    archived = read_archive(spark, path).collect()
    topic = pq.read_table(f"{data_root}/sf0.001/tick_messages.parquet").to_pylist()
    assert len(archived) == len(topic)
    want = [(m["partition"], m["offset"], bruteforce.text_of(m["key"]), bruteforce.text_of(m["value"]), m["timestamp"])
            for m in topic]
    got = [(r["partition"], r["offset"], r["key_text"], r["value_text"], r["timestamp"]) for r in archived]
    assert_same_rows(got, want, "archive")
    assert all(r["ingest_date"] == r["timestamp"].astimezone(__import__("datetime").timezone.utc).date() for r in archived)


def test_feed_push_fails_on_refusal(spark, data_root):
    payloads = serve.latest_payloads(jobs._warehouse_tables(spark, f"{data_root}/sf0.001"), n=20, max_rows=7)
    assert [r["row_count"] for r in payloads.orderBy("payload_no").collect()] == [7, 7, 6]
    sender = serve.RecordingSender(refuse_from=2)
    with pytest.raises(serve.PushRefused):
        serve.push_feed(payloads, sender)
    assert len(sender.received_rows) == 1
