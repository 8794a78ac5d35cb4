"""Physical plans: broadcast joins, top-k, pushdown, partial aggregation, no Python in the hot path."""

import contextlib
import io
import re

import pytest

from tickhouse import jobs
from tickhouse.operators import keys


def plan_text(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buf:
        df.explain(mode="formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "name", ["latest_prices", "coin_ticker", "star_view", "session_high_low", "live_ticker", "valid_ticks",
             "snapshot_scan", "returns_quantiles", "feed_projection", "orphan_facts", "reject_summary",
             "late_ticks", "price_gaps", "snapshot_vs_topic"]
)
def test_no_python_evaluation(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
    assert not any(node in text for node in PYTHON_NODES), name


def test_latest_prices_is_a_top_k_over_broadcast_joins(spark, data_root):
    text = plan_text(jobs.latest_prices(spark, f"{data_root}/sf0.01"))
    assert "TakeOrderedAndProject" in text
    assert text.split("\n\n")[0].count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in text
    fact_scan = re.search(r"fact_prices\.parquet.*?ReadSchema: (struct<[^>]*>)", text, re.S).group(1)
    assert "date_key" not in fact_scan and "time_key" not in fact_scan


def test_coin_ticker_pushes_the_coin_filter(spark, data_root):
    text = plan_text(jobs.coin_ticker(spark, f"{data_root}/sf0.01"))
    assert "EqualTo(coin_id,bitcoin)" in text


def test_measures_aggregate_partially(spark, data_root):
    for name in ["session_high_low", "sentiment_index", "live_ticker", "returns_quantiles"]:
        text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.01"))
        aggregates = re.findall(r"(HashAggregate|SortAggregate|ObjectHashAggregate) \(\d+\)", text)
        assert len(aggregates) >= 2, name
        assert "Window" not in text, name


def test_validation_filter_does_not_reparse(spark, data_root):
    text = plan_text(jobs.valid_ticks(spark, f"{data_root}/sf0.01"))
    tree = text.split("\n\n")[0]
    assert tree.index("Filter") < tree.index("Generate")
    assert text.count("from_json") <= 3


def test_distributed_numbering_has_no_single_partition_window(spark):
    # Enough rows to take the distributed path; one value holds a third of them.
    df = spark.range(0, 30_000).selectExpr("id", "CASE WHEN id % 3 = 0 THEN 0 ELSE id END AS k")
    numbered = keys.number_rows(df, ["k", "id"], 1, "n", small_rows=None)
    tree = plan_text(numbered).split("\n\n")[0]
    # The only window is the prefix sum over one row per range partition, on the broadcast side.
    assert tree.count("Window") == 1
    assert tree.index("BroadcastExchange") < tree.index("Window")
    rows = numbered.orderBy("k", "id").select("n").collect()
    assert [r["n"] for r in rows] == list(range(1, 30_001))


def test_small_numbering_matches_distributed(spark):
    df = spark.range(0, 500).selectExpr("id", "id % 7 AS k")
    small = {(r["k"], r["id"]): r["n"] for r in keys.number_rows(df, ["k", "id"], 10, "n").collect()}
    big = {(r["k"], r["id"]): r["n"] for r in keys.number_rows(df, ["k", "id"], 10, "n", small_rows=None).collect()}
    assert small == big and sorted(small.values()) == list(range(10, 510))


def test_price_gaps_joins_by_number_without_a_window_over_ticks(spark, data_root):
    text = plan_text(jobs.price_gaps(spark, f"{data_root}/sf0.01"))
    tree = text.split("\n\n")[0]
    # Every window is the prefix sum over one row per range partition (its _rows counts).
    windows = [block for block in text.split("\n\n(") if re.match(r"\d+\) Window", block)]
    assert windows and all("_rows" in block for block in windows)
    assert "CartesianProduct" not in tree and "BroadcastNestedLoopJoin" not in tree
