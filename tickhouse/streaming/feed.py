"""Feed refresh: after load batches that commit facts, push the newest prices.

Facts are append-only and dimension rows never change, so the newest n
facts overall are the newest n among the previous feed and the facts since.
The refresher therefore scans the whole warehouse once, for its first feed, and
afterwards reads only newer batches. The kept feed is n rows, so it is held on
the driver; with a ``state`` folder it also survives a restart.

A refresher runs inside the loader (as ``on_commit``) or, with ``follow_commits``,
as a process of its own that may start and stop as it likes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickhouse import schemas
from tickhouse.operators import feed
from tickhouse.plans import serve
from tickhouse.plans.load import BatchResult
from tickhouse.sources.literal import literal_frame
from tickhouse.sources.warehouse import AUDIT_FILE, Warehouse

FEED_ROW = T.StructType(
    [
        T.StructField("coin_name", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("current_price", T.DoubleType()),
        T.StructField("market_cap", T.LongType()),
        T.StructField("volume", T.LongType()),
        T.StructField("price_change_1h", T.DoubleType()),
        T.StructField("price_change_24h", T.DoubleType()),
        T.StructField("price_change_7d", T.DoubleType()),
        T.StructField("trend", T.StringType()),
        T.StructField("volatility_level", T.StringType()),
        T.StructField("recorded_at", T.StringType()),
    ]
)
_KEPT = T.StructType(
    [T.StructField("fact_id", T.LongType()), T.StructField("_ts", T.TimestampNTZType())] + list(FEED_ROW.fields)
)

_STATE = T.StructType([*_KEPT.fields, T.StructField("held", T.LongType()), T.StructField("attempt", T.StringType())])


@dataclass
class FeedRefresher:
    """``on_commit`` callback of the loader that recomputes and pushes the feed."""

    wh: Warehouse
    send: serve.Sender
    n: int = 20
    max_rows: int = 20
    state: str | None = None
    kept: list = field(default_factory=list)
    held: int | None = None  # the last batch whose facts the kept feed has seen
    pushes: int = 0

    def _labelled(self, facts: DataFrame) -> DataFrame:
        return feed.latest_prices(facts, self.wh.read("dim_coin"), self.wh.read("dim_market"), self.n, True)

    def _restore(self) -> None:
        try:
            rows = self.wh.spark.read.schema(_STATE).parquet(self.state)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return
            raise
        newest = rows.orderBy(F.col("held").desc(), "attempt").first()
        if newest is not None:
            mine = (F.col("held") == newest["held"]) & (F.col("attempt") == newest["attempt"])
            self.held = newest["held"]
            self.kept = rows.where(mine).select(*_KEPT.names).collect()

    def __call__(self, result: BatchResult | None = None) -> None:
        spark = self.wh.spark
        last = self.wh.next_batch_id() - 1
        if self.held is None and self.state:
            self._restore()
        if self.held is None:
            candidates = self._labelled(self.wh.read("fact_prices"))
        else:
            new = self.wh.read("fact_prices", lineage=True, include_seed=False).where(F.col("batch_id") > F.lit(self.held))
            fresh = self._labelled(new.select(*[f.name for f in schemas.FACT_PRICES.fields]))
            previous = literal_frame(spark, self.kept, _KEPT)
            candidates = fresh.select(*_KEPT.names).unionByName(previous)
        top = candidates.orderBy(F.col("_ts").desc(), F.col("fact_id").desc()).limit(self.n)
        kept = top.select(*_KEPT.names).collect()
        rows = literal_frame(spark, kept, _KEPT)
        payloads = feed.feed_payloads(rows, [F.col("_ts").desc(), F.col("fact_id").desc()], self.max_rows)
        self.pushes += 1
        serve.push_feed(payloads, self.send)
        if self.state and self.held != last:
            place = f"{self.state.rstrip('/')}/held={last}/attempt=a{uuid.uuid4().hex}"
            rows.coalesce(1).write.mode("errorifexists").parquet(place)
        self.kept, self.held = kept, last


def follow_commits(
    wh: Warehouse, action: Callable[[], None], checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Run ``action`` whenever another process has committed batches to the warehouse.

    A stream over the warehouse's audit files: its checkpoint knows the commits
    acted on, so after a stop it goes on with those missed, all at once. Loader
    and follower need not run at the same time. ``trigger`` is a processing-time
    interval; None deals with what is there and stops.
    """

    def act(commits: DataFrame, _: int) -> None:
        if commits.where(F.col("inserted") > 0).limit(1).count():
            wh.refresh()
            action()

    # As a pattern the path may name a folder that has no commits yet.
    commits = wh.spark.readStream.schema(AUDIT_FILE).option("recursiveFileLookup", "true").parquet(f"{wh.path('batch_audi')}[t]")
    writer = commits.writeStream.foreachBatch(act).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def pushed_feed(spark: SparkSession, body: str | None) -> DataFrame:
    """Feed rows of one pushed JSON body, in pushed order."""
    if body is None:
        return literal_frame(spark, [], FEED_ROW)
    one = literal_frame(spark, [(body,)], T.StructType([T.StructField("body", T.StringType())]))
    parsed = one.select(F.posexplode(F.from_json("body", T.ArrayType(FEED_ROW))).alias("_pos", "_row"))
    return parsed.orderBy("_pos").select("_row.*")
