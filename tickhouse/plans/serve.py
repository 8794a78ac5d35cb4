"""Serving jobs: push the feed, rebuild dashboard measures, export facts."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickhouse import schemas
from tickhouse.operators import feed, reports
from tickhouse.operators.keys import durable
from tickhouse.sources.literal import literal_frame

PAYLOAD = T.StructType(
    [T.StructField("payload_no", T.IntegerType()), T.StructField("row_count", T.IntegerType()),
     T.StructField("body", T.StringType())]
)
SUMMARY = T.StructType(
    [T.StructField("measure", T.StringType()), T.StructField("path", T.StringType()),
     T.StructField("rows", T.LongType())]
)

# A sender takes (payload_no, row_count, body) and returns an HTTP-like status.
Sender = Callable[[int, int, str], int]


class PushRefused(RuntimeError):
    """The dashboard endpoint did not accept a payload."""


def push_feed(payloads: DataFrame, send: Sender) -> int:
    """Send every payload once, in payload order; fail on any non-2xx status.

    Payloads come from a bounded top-k feed (a handful of rows), so they are
    streamed to the driver in order and sent from there.
    """
    sent = 0
    for row in payloads.orderBy("payload_no").toLocalIterator():
        status = send(int(row["payload_no"]), int(row["row_count"]), row["body"])
        if not 200 <= int(status) < 300:
            raise PushRefused(f"payload {row['payload_no']} refused with status {status}")
        sent += 1
    return sent


@dataclass
class RecordingSender:
    """A sender that keeps what it receives, for dry runs and checks.

    A deployment passes a sender that posts to the dashboard's push URL;
    ``refuse_from`` makes this one answer 503 from that push on, to exercise
    the failure path.
    """

    refuse_from: int | None = None
    received_rows: list[tuple[int, int, str]] = field(default_factory=list)
    pushes: int = 0

    def __call__(self, payload_no: int, row_count: int, body: str) -> int:
        self.pushes += 1
        if self.refuse_from is not None and self.pushes >= self.refuse_from:
            return 503
        self.received_rows.append((payload_no, row_count, body))
        return 200

    def received(self, spark: SparkSession) -> DataFrame:
        return literal_frame(spark, self.received_rows, PAYLOAD)


def latest_payloads(tables: dict[str, DataFrame], n: int = 20, max_rows: int = 20) -> DataFrame:
    """JSON payloads of the latest-prices feed, newest first."""
    top = feed.latest_prices(tables["fact_prices"], tables["dim_coin"], tables["dim_market"], n, with_order=True)
    return feed.feed_payloads(top, [F.col("_ts").desc(), F.col("fact_id").desc()], max_rows)


MEASURES = {
    "session_high_low": reports.session_high_low,
    "intraday_trend": reports.intraday_trend,
    "returns_distribution": reports.returns_distribution,
    "returns_quantiles": reports.returns_quantiles,
    "volume_by_session": reports.volume_by_session,
    "sentiment_index": reports.sentiment_index,
    "market_sentiment": reports.market_sentiment,
    "live_ticker": reports.live_ticker,
}


def refresh_dashboard(tables: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Rebuild every dashboard measure into ``out_root/<measure>/refresh=<id>``; one summary row each.

    Every refresh writes new folders, so earlier refreshes stay readable.

    Each measure plans its own scan of the facts, so Parquet reads only the
    columns that measure needs and nothing the size of the fact table is
    cached. The dimension sides are broadcast after their size check.
    """
    star = reports.star_view(
        tables["fact_prices"], tables["dim_coin"], tables["dim_date"], tables["dim_time"], tables["dim_market"]
    )
    view = reports.dashboard_view(star)
    spark = star.sparkSession
    refresh = "r" + uuid.uuid4().hex
    summary = []
    for name, measure in MEASURES.items():
        path = f"{out_root.rstrip('/')}/{name}/refresh={refresh}"
        measure(star if name == "market_sentiment" else view).write.mode("errorifexists").parquet(path)
        rows = spark.read.parquet(path).count()
        summary.append((name, path, rows))
    return literal_frame(spark, summary, SUMMARY)


@dataclass
class JdbcTarget:
    """A relational table reached over JDBC (driver jar on the classpath).

    Spark may run a writing task twice, so rows go to a staging table first and
    one statement moves those that the target lacks, each once. ``execute`` runs a
    statement on the same database and commits it, for example through a
    connection of the caller's. The staging table is emptied by the next export.
    """

    url: str
    table: str
    execute: Callable[[str], None]
    properties: dict[str, str] = field(default_factory=dict)

    @property
    def staging(self) -> str:
        return f"{self.table}_staging"

    def read(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.jdbc(self.url, self.table, properties=self.properties)
        except Exception as err:  # a missing table is reported differently by each database
            if "not exist" in str(err).lower() or "not found" in str(err).lower():
                return None
            raise

    def move_statement(self) -> str:
        """Standard SQL that adds the staged facts which the table does not hold."""
        columns = ", ".join(field.name for field in schemas.FACT_PRICES.fields)
        return (
            f"INSERT INTO {self.table} ({columns}) SELECT DISTINCT {columns} FROM {self.staging} s "
            f"WHERE NOT EXISTS (SELECT 1 FROM {self.table} t WHERE t.fact_id = s.fact_id)"
        )

    def append(self, rows: DataFrame) -> None:
        rows.limit(0).write.jdbc(self.url, self.table, mode="append", properties=self.properties)  # makes a missing table
        rows.write.jdbc(self.url, self.staging, mode="overwrite", properties={**self.properties, "truncate": "true"})
        self.execute(self.move_statement())


@dataclass
class ParquetTarget:
    """A folder of Parquet files standing in for a relational table."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame | None:
        try:
            return spark.read.schema(schemas.FACT_PRICES).parquet(self.path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise

    def append(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.path)


def export_facts(facts: DataFrame, target) -> int:
    """Append facts whose fact_id the target does not hold yet; returns rows sent.

    The anti-join on fact_id makes a re-run (or a retry after a partial
    append) add nothing twice.
    """
    rows = facts.select(*[F.col(f.name).cast(f.dataType) for f in schemas.FACT_PRICES.fields])
    existing = target.read(facts.sparkSession)
    if existing is not None:
        rows = rows.join(existing.select("fact_id"), "fact_id", "left_anti")
    # Materialised first: the plan reads the target it is about to append to.
    rows = durable(rows)
    count = rows.count()
    if count:
        target.append(rows)
    return count
