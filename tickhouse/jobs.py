"""Runnable jobs: each takes a session and a folder of the project's tables.

The folder holds one Parquet file per table (``tick_messages``,
``api_responses`` and the warehouse tables ``dim_coin``, ``dim_date``,
``dim_time``, ``dim_market``, ``fact_prices``). Jobs that write (loads,
archives, exports) start a fresh warehouse or sink under the session's
checkpoint folder, seeded from the given tables, and return what they wrote
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickhouse import schemas
from tickhouse.functions.clock import iso_utc_text, parse_iso_instant
from tickhouse.operators import dimensions, feed, market_history, messages, reports, snapshots
from tickhouse.plans import load, merge, produce, recover, repair, retention, serve
from tickhouse.plans.workspace import checkpoint_root, new_folder
from tickhouse.sources import tables
from tickhouse.functions.market import market_rank
from tickhouse.sources.topic import FileTopic
from tickhouse.streaming.alerts import read_alerts, start_alerts
from tickhouse.streaming.archive import read_archive, start_archive
from tickhouse.streaming.dashboard import Dashboard
from tickhouse.streaming.feed import FeedRefresher, pushed_feed
from tickhouse.streaming.loader import run_until_caught_up
from tickhouse.streaming.producer import start_producer
from tickhouse.streaming.ticker import read_ticker, start_ticker

# Zone used by the load-clock job.
LOCAL_ZONE = "Asia/Kolkata"
# Coin of the single-coin ticker page.
TICKER_COIN = "bitcoin"


def _warehouse_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The given warehouse tables, each checked against its declared schema."""
    return tables.warehouse_tables(spark, tables_dir)


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_topic(spark, tables_dir)


def _valid(spark: SparkSession, tables_dir: str, fields: list[str] | None = None) -> DataFrame:
    return messages.valid_ticks(_topic(spark, tables_dir), fields)


def _dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _warehouse_tables(spark, tables_dir)
    star = reports.star_view(t["fact_prices"], t["dim_coin"], t["dim_date"], t["dim_time"], t["dim_market"])
    return reports.dashboard_view(star)


def _normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshots.normalize_ticks(snapshots.snapshot_scan(tables.read_responses(spark, tables_dir)))


# ---- topic messages -------------------------------------------------------


def decode_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every topic message with its ten typed tick fields and whether anything was unreadable."""
    return messages.decode_ticks(_topic(spark, tables_dir))


def reject_bad_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages that must not load, each with the first reject reason that applies."""
    return messages.reject_bad_ticks(_topic(spark, tables_dir))


def valid_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, valid ticks ready to load, each with its own UTC event time."""
    return _valid(spark, tables_dir)


def message_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Debug replay of the topic: position, readable key, coin name and price of every message."""
    return messages.message_view(_topic(spark, tables_dir))


def partition_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and offset range per topic partition and key."""
    return messages.partition_profile(_topic(spark, tables_dir))


def key_partition_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys found in more than one topic partition; no rows when routing holds."""
    return messages.key_partition_check(_topic(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per reason and UTC send date, for watching the topic's data quality."""
    return messages.reject_summary(_topic(spark, tables_dir))


def late_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per coin and UTC send date, how many valid ticks arrived late and the largest lag."""
    return messages.late_ticks(_topic(spark, tables_dir))


def topic_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per partition and send hour, the messages received, loaded, rejected and still waiting."""
    return messages.topic_lag(_topic(spark, tables_dir), tables.read_table(spark, tables_dir, "consumed_offsets"))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into a seeded warehouse; its quarantined messages per reason, coin and ingest date."""
    wh = _fresh_warehouse(spark, tables_dir)
    run_until_caught_up(tables.stream_topic(spark, tables_dir), wh, new_folder(spark, "loader-checkpoint"))
    return messages.quarantine_summary(wh.read("quarantine"))


def daily_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured volatility and trend per coin and day, from hourly closing prices."""
    return market_history.daily_volatility(_dashboard(spark, tables_dir))


def market_dominance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each coin's share of the total market cap per day."""
    return market_history.market_dominance(_dashboard(spark, tables_dir))


def change_24h_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The provider's 24-hour change of every fact beside the change in the stored prices."""
    return market_history.change_24h_check(_dashboard(spark, tables_dir))


def top_movers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten biggest gainers and losers of every date."""
    return market_history.top_movers(_dashboard(spark, tables_dir))


def market_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cap-weighted index of the whole market per date."""
    return market_history.market_index(_dashboard(spark, tables_dir))


def coin_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely each coin's daily returns follow bitcoin's."""
    return market_history.coin_beta(_dashboard(spark, tables_dir))


def price_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive valid ticks of one coin more than an hour apart (feed outages per coin)."""
    checkpoint_root(spark)
    return messages.price_gaps(_valid(spark, tables_dir, ["coin_id"]))


def load_clock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid tick's wall-clock time, date, hour and trading session in the local zone."""
    return messages.load_clock(_valid(spark, tables_dir, []), LOCAL_ZONE)


def calendar_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar attributes of every UTC date with valid ticks, as the date dimension stores them."""
    return messages.tick_dates(_valid(spark, tables_dir, []))


def time_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-of-day attributes of each valid tick, as the time dimension stores them."""
    return messages.tick_time_attributes(_valid(spark, tables_dir, []))


def trading_session_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid ticks per trading session of their UTC hour."""
    return messages.trading_session_counts(_valid(spark, tables_dir, []))


def market_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market profile of every coin: fixed rank, cap category and placeholder labels."""
    return messages.market_attributes(_valid(spark, tables_dir, ["coin_id"]))


def first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol, name, time and position of each coin's first valid tick, and its tick count."""
    firsts = dimensions.first_seen(_valid(spark, tables_dir, ["coin_id", "symbol", "name"]), "coin_id", ["symbol", "name"])
    return firsts.select(
        "coin_id",
        "symbol",
        "name",
        F.col("event_time").alias("first_seen"),
        F.col("partition").alias("first_partition"),
        F.col("offset").alias("first_offset"),
        "ticks",
    )


def new_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coins of valid ticks that the coin dimension does not hold yet, with their first and last time."""
    t = _warehouse_tables(spark, tables_dir)
    return dimensions.new_members(_valid(spark, tables_dir, ["coin_id"]), t["dim_coin"])


def resolve_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Existing dimension keys of each valid tick by coin, date, hour and rank."""
    t = _warehouse_tables(spark, tables_dir)
    keyed = dimensions.resolve_keys(_valid(spark, tables_dir, ["coin_id"]), t)
    return keyed.select("partition", "offset", "coin_key", "date_key", "time_key", "market_key")


def _upsert(spark: SparkSession, tables_dir: str, table: str, upsert) -> DataFrame:
    t = _warehouse_tables(spark, tables_dir)
    _, whole = upsert(t[table], _valid(spark, tables_dir))
    return whole


def upsert_dim_coin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The coin dimension after inserting the topic's new coins (first symbol and name win)."""
    return _upsert(spark, tables_dir, "dim_coin", dimensions.upsert_coins)


def upsert_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date dimension after inserting the topic's new UTC dates."""
    return _upsert(spark, tables_dir, "dim_date", dimensions.upsert_dates)


def upsert_dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The time dimension after inserting the topic's new hours (first time seen in each)."""
    return _upsert(spark, tables_dir, "dim_time", dimensions.upsert_hours)


def upsert_dim_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The market dimension after inserting the topic's new ranks."""
    return _upsert(spark, tables_dir, "dim_market", dimensions.upsert_markets)


# ---- loading --------------------------------------------------------------


def _fresh_warehouse(spark: SparkSession, tables_dir: str):
    checkpoint_root(spark)
    return tables.seeded_warehouse(spark, tables_dir, new_folder(spark, "warehouse"))


def _loaded_rows(wh, batch_ids=None) -> DataFrame:
    facts = load.loaded_facts(wh, batch_ids)
    return facts.select(
        F.col("msg_partition").alias("partition"),
        F.col("msg_offset").alias("offset"),
        "fact_id",
        "coin_key",
        "date_key",
        "time_key",
        "market_key",
        "coin_id",
        *schemas.MEASURES,
        "recorded_at",
    )


def topic_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the whole topic into a warehouse seeded from the given tables, twice.

    The second run finds every offset consumed and loads nothing; the result
    is the facts added, read back.
    """
    wh = _fresh_warehouse(spark, tables_dir)
    topic = _topic(spark, tables_dir)
    load.backfill(wh, topic)
    load.backfill(wh, topic)
    return _loaded_rows(wh)


def load_skipped_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load what another loader skipped or has not reached: all topic messages outside its record of read positions.

    A second run finds nothing left; the result is the facts added, read back.
    """
    wh = _fresh_warehouse(spark, tables_dir)
    topic = _topic(spark, tables_dir)
    load.adopt_positions(wh, tables.read_table(spark, tables_dir, "consumed_offsets"))
    load.backfill(wh, topic)
    load.backfill(wh, topic)
    return _loaded_rows(wh)


def warehouse_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the topic in one batch per week, fold all batches together, and sum the facts up by date.

    The second upkeep finds nothing to fold.
    """
    wh = _fresh_warehouse(spark, tables_dir)
    load.load_by_week(wh, _topic(spark, tables_dir))
    wh.fold_batches()
    wh.fold_batches()
    return reports.facts_by_date(wh.read("fact_prices"))


def merge_coins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the topic, then merge coins held under several spellings of one id; every coin and the key it went to.

    The second merge finds nothing to do.
    """
    wh = _fresh_warehouse(spark, tables_dir)
    load.backfill(wh, _topic(spark, tables_dir))
    merge.merge_coins(wh)
    merge.merge_coins(wh)
    return merge.read_merges(wh)


def recover_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the topic, then those of its rejected messages that can be mended; what became of every rejected message.

    Coins are looked up in the given dimension. The second recovery loads nothing.
    """
    wh = _fresh_warehouse(spark, tables_dir)
    load.backfill(wh, _topic(spark, tables_dir))
    coins = _warehouse_tables(spark, tables_dir)["dim_coin"]
    recover.recover_rejects(wh, coins)
    recover.recover_rejects(wh, coins)
    return recover.read_outcomes(wh)


def fact_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the given facts older than 30 days by hourly candles per coin, read back; a second run changes nothing."""
    wh = _fresh_warehouse(spark, tables_dir)
    retention.retire_facts(wh)
    retention.retire_facts(wh)
    return retention.read_candles(wh)


def fact_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the topic's facts as batch 0; a replay of the batch changes nothing. The whole fact table read back."""
    wh = _fresh_warehouse(spark, tables_dir)
    topic = _topic(spark, tables_dir)
    load.load_messages(wh, topic, 0, "backfill")
    load.load_messages(wh, topic, 0, "backfill")
    return wh.read("fact_prices")


def batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the topic as batch 0 into a seeded warehouse; its audit row (received, rejected, inserted)."""
    wh = _fresh_warehouse(spark, tables_dir)
    load.load_messages(wh, _topic(spark, tables_dir), 0, "backfill")
    return wh.audit().select(*[f.name for f in schemas.BATCH_AUDIT.fields])


def batch_commit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit the topic as one batch and replay it; rows per table and batch."""
    wh = _fresh_warehouse(spark, tables_dir)
    topic = _topic(spark, tables_dir)
    load.load_messages(wh, topic, 0, "backfill")
    load.load_messages(wh, topic, 0, "backfill")
    parts = []
    for table in ["dim_coin", "dim_date", "dim_time", "dim_market", "fact_prices"]:
        rows = wh.read(table, lineage=True, include_seed=False)
        parts.append(rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(table).alias("table"), "batch_id", "rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ---- warehouse reports and feed -------------------------------------------


def warehouse_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the five tables with their declared schemas; one row per table."""
    t = _warehouse_tables(spark, tables_dir)
    parts = [
        t[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), F.lit(len(schemas.WAREHOUSE[name].fields)).alias("columns"), "rows"
        )
        for name in tables.WAREHOUSE_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def star_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact joined to its four dimensions: the model the dashboard reads."""
    t = _warehouse_tables(spark, tables_dir)
    return reports.star_view(t["fact_prices"], t["dim_coin"], t["dim_date"], t["dim_time"], t["dim_market"])


def orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts whose non-null foreign keys match no dimension row."""
    t = _warehouse_tables(spark, tables_dir)
    return reports.orphan_facts(t["fact_prices"], t["dim_coin"], t["dim_date"], t["dim_time"], t["dim_market"])


def warehouse_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair the given warehouse into new tables; every fact's fate and its keys, read back."""
    root = new_folder(spark, "repaired")
    repair.repair_warehouse(_warehouse_tables(spark, tables_dir), root)
    return repair.read_judged(spark, root).select(
        "fact_id", "kept", "coin_key", "date_key", "time_key", "market_key"
    )


def session_high_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest and lowest price and tick count per coin, date and trading session."""
    return reports.session_high_low(_dashboard(spark, tables_dir))


def intraday_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and last price per coin and hour."""
    return reports.intraday_trend(_dashboard(spark, tables_dir))


def returns_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of the 24-hour price change per coin in one-point bins."""
    return reports.returns_distribution(_dashboard(spark, tables_dir))


def returns_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles and 5%/95% tails of the 24-hour change per coin."""
    return reports.returns_quantiles(_dashboard(spark, tables_dir))


def volume_by_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact total and per-tick mean of volume per coin and trading session."""
    return reports.volume_by_session(_dashboard(spark, tables_dir))


def sentiment_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of ticks with a positive 24-hour change, and the mean change, per coin."""
    return reports.sentiment_index(_dashboard(spark, tables_dir))


def market_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same sentiment over all joined facts together."""
    t = _warehouse_tables(spark, tables_dir)
    star = reports.star_view(t["fact_prices"], t["dim_coin"], t["dim_date"], t["dim_time"], t["dim_market"])
    return reports.market_sentiment(star)


def live_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest fact of every coin, for the live ticker cards."""
    return reports.live_ticker(_dashboard(spark, tables_dir))


def dashboard_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every dashboard measure into its own folder; one summary row per measure."""
    return serve.refresh_dashboard(_warehouse_tables(spark, tables_dir), new_folder(spark, "dashboard"))


def latest_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 newest facts over all coins with coin and market labels, shaped as feed rows."""
    t = _warehouse_tables(spark, tables_dir)
    return feed.latest_prices(t["fact_prices"], t["dim_coin"], t["dim_market"])


def feed_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every joined fact as an eleven-column feed row, null changes shown as zero."""
    t = _warehouse_tables(spark, tables_dir)
    return feed.feed_projection(t["fact_prices"], t["dim_coin"], t["dim_market"])


def coin_ticker(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 newest facts of one coin as feed rows."""
    t = _warehouse_tables(spark, tables_dir)
    return feed.coin_ticker(t["fact_prices"], t["dim_coin"], t["dim_market"], TICKER_COIN)


def feed_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-prices feed as JSON array payloads for the dashboard push endpoint."""
    return serve.latest_payloads(_warehouse_tables(spark, tables_dir))


def feed_push(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Push the feed payloads through a sender; what the sender received."""
    sender = serve.RecordingSender()
    serve.push_feed(serve.latest_payloads(_warehouse_tables(spark, tables_dir)), sender)
    return sender.received(spark)


def warehouse_jdbc_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the facts twice to a table target; the second run adds nothing.

    Runs against a Parquet-backed target here; ``serve.JdbcTarget`` takes its
    place for a relational database.
    """
    target = serve.ParquetTarget(new_folder(spark, "export"))
    facts = _warehouse_tables(spark, tables_dir)["fact_prices"]
    serve.export_facts(facts, target)
    serve.export_facts(facts, target)
    return target.read(spark)


# ---- market snapshots -----------------------------------------------------


def snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per coin record of every readable market-listing response."""
    return snapshots.snapshot_scan(tables.read_responses(spark, tables_dir))


def snapshot_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses with no usable records, with the reason, once per response."""
    return snapshots.snapshot_rejects(tables.read_responses(spark, tables_dir))


def normalize_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot records renamed and typed into ten-field ticks stamped with the fetch time."""
    return _normalized(spark, tables_dir)


def watchlist_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """INR snapshot ticks of the watched coins only."""
    ticks = _normalized(spark, tables_dir).where(F.col("vs_currency") == F.lit(produce.PRODUCER_CURRENCY))
    return snapshots.watchlist_filter(ticks).drop("vs_currency")


def market_cap_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot's first page of coins ranked by market cap."""
    return snapshots.market_cap_page(_normalized(spark, tables_dir))


def encode_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot ticks as keyed UTF-8 JSON messages with every field written."""
    return snapshots.encode_ticks(_normalized(spark, tables_dir)).select("response_id", "position", "key", "value")


def keyed_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each snapshot tick's topic partition and its place in that partition by time."""
    checkpoint_root(spark)
    routed = snapshots.keyed_routing(_normalized(spark, tables_dir))
    return routed.select("response_id", "position", "coin_id", "partition", "seq")


def iso_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch times written in the tick wire format and read back."""
    responses = tables.read_responses(spark, tables_dir).select("response_id", "fetched_at").dropDuplicates(
        ["response_id"]
    )
    wire = responses.withColumn("wire", iso_utc_text(F.col("fetched_at")))
    return wire.withColumn("parsed", parse_iso_instant(F.col("wire")))


def snapshot_vs_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per watched coin and UTC hour, the latest INR snapshot price against the latest topic price."""
    return snapshots.snapshot_vs_topic(produce.watched_ticks(tables.read_responses(spark, tables_dir)),
                                       _valid(spark, tables_dir))


def snapshot_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish watched INR ticks to a fresh topic folder; the published messages decoded back."""
    checkpoint_root(spark)
    topic = FileTopic(new_folder(spark, "topic"))
    produce.publish_snapshots(tables.read_responses(spark, tables_dir), topic, new_folder(spark, "rejects"))
    return produce.published_ticks(topic.read(spark, headers=True))


def snapshot_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load watched INR snapshots into a seeded warehouse, twice; the second run adds nothing."""
    wh = _fresh_warehouse(spark, tables_dir)
    responses = tables.read_responses(spark, tables_dir)
    produce.load_snapshots(wh, responses)
    produce.load_snapshots(wh, responses)
    facts = load.loaded_facts(wh)
    return facts.select(
        "response_id",
        F.col("response_position").alias("position"),
        "fact_id",
        "coin_key",
        "date_key",
        "time_key",
        "market_key",
        "coin_id",
        *schemas.MEASURES,
        "recorded_at",
    )


# ---- streams ----------------------------------------------------------------


def snapshot_stream_to_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow the landed responses as a stream and publish watched ticks once; the messages decoded back."""
    topic = FileTopic(new_folder(spark, "topic"))
    responses = tables.stream_responses(spark, tables_dir)
    for query in start_producer(responses, topic, new_folder(spark, "rejects"), new_folder(spark, "producer-checkpoint")):
        query.awaitTermination()
    return produce.published_ticks(topic.read(spark, headers=True))


def price_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spells in which a coin's 24-hour change is 5 percent or more, kept up to date by the topic stream."""
    path = new_folder(spark, "alerts")
    start_alerts(tables.stream_topic(spark, tables_dir), path, new_folder(spark, "alerts-checkpoint")).awaitTermination()
    return read_alerts(spark, path)


def _stream_rows(wh) -> DataFrame:
    facts = load.loaded_facts(wh)
    return facts.select(
        F.col("msg_partition").alias("partition"),
        F.col("msg_offset").alias("offset"),
        "fact_id",
        "coin_key",
        "coin_id",
        F.to_date("recorded_at").alias("full_date"),
        F.hour("recorded_at").alias("hour"),
        market_rank(F.col("coin_id")).cast("int").alias("market_cap_rank"),
        *schemas.MEASURES,
        "recorded_at",
    )


def topic_to_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into a warehouse seeded from the given tables; the loaded facts."""
    wh = _fresh_warehouse(spark, tables_dir)
    run_until_caught_up(tables.stream_topic(spark, tables_dir), wh, new_folder(spark, "loader-checkpoint"))
    return _stream_rows(wh)


def feed_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into a seeded warehouse, pushing the feed after each commit; the last feed pushed."""
    wh = _fresh_warehouse(spark, tables_dir)
    sender = serve.RecordingSender()
    refresher = FeedRefresher(wh, sender)
    run_until_caught_up(
        tables.stream_topic(spark, tables_dir), wh, new_folder(spark, "feed-checkpoint"), on_commit=refresher
    )
    last = sender.received_rows[-1][2] if sender.received_rows else None
    return pushed_feed(spark, last)


def dashboard_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the topic into a seeded warehouse, every dashboard measure kept up to date; the summary per session."""
    wh = _fresh_warehouse(spark, tables_dir)
    dashboard = Dashboard(wh, new_folder(spark, "dashboard"))
    dashboard()
    run_until_caught_up(
        tables.stream_topic(spark, tables_dir), wh, new_folder(spark, "loader-checkpoint"), on_commit=dashboard
    )
    return dashboard.read("session_summary")


def live_ticker_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest valid tick per coin kept by a checkpointed streaming aggregation."""
    checkpoint_root(spark)
    path = new_folder(spark, "ticker")
    query = start_ticker(tables.stream_topic(spark, tables_dir), path, new_folder(spark, "ticker-checkpoint"))
    query.awaitTermination()
    return read_ticker(spark, path)


def raw_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the topic as JSON lines by ingest date; the archive read back."""
    checkpoint_root(spark)
    path = new_folder(spark, "archive")
    query = start_archive(tables.stream_topic(spark, tables_dir), path, new_folder(spark, "archive-checkpoint"))
    query.awaitTermination()
    return read_archive(spark, path)
