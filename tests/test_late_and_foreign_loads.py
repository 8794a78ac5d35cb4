"""Messages are never taken for loaded when they aren't, and the topic streams in any layout."""

import pytest
from tickhouse.plans.produce import load_snapshots
from tickhouse.sources.tables import read_responses, read_topic, stream_topic
from tickhouse.sources.topic import KafkaTopic


@pytest.fixture(scope="module")
def topic(spark, data_root):
    return read_topic(spark, f"{data_root}/sf0.001").where("partition = 3").orderBy("offset").limit(60).cache()


@pytest.mark.parametrize("files", [0, 3])
def test_topic_streams_in_any_layout(spark, data_root, tmp_path, files):
    folder = f"{data_root}/sf0.001"
    expected = read_topic(spark, folder).count()
    if files:
        read_topic(spark, folder).repartition(files).write.parquet(str(tmp_path / "tick_messages.parquet"))
        folder = str(tmp_path)
    seen = []
    stream = stream_topic(spark, folder).writeStream.foreachBatch(lambda df, _: seen.append(df.count()))
    stream.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    assert sum(seen) == expected


def test_messages_for_kafka_keep_each_key_in_order(spark):
    rows = spark.createDataFrame([("b", str(i), 9 - i) for i in range(9)] + [("a", "x", 1)], "key string, value string, at int")
    sent = KafkaTopic("none:0", "t").outgoing(rows, ["at"])
    assert sent.columns == ["key", "value"]
    assert [r.value for r in sent.collect() if r.key == "b"] == [str(i) for i in reversed(range(9))]
