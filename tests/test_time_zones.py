"""Results must not depend on the session time zone."""

import pytest

from tests.compare import normalized
from tickhouse import jobs

ZONE_SENSITIVE = ["valid_ticks", "time_attributes", "calendar_attributes", "load_clock", "iso_timestamp",
                  "normalize_ticks", "intraday_trend", "latest_prices", "trading_session_counts", "upsert_dim_time",
                  "upsert_dim_date", "feed_payload", "snapshot_vs_topic"]


@pytest.mark.parametrize("name", ZONE_SENSITIVE)
def test_same_result_in_any_session_zone(spark, data_root, name):
    tables_dir = f"{data_root}/odd"
    previous = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ["UTC", "America/Los_Angeles", "Asia/Kathmandu"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(normalized(getattr(jobs, name)(spark, tables_dir).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1] == results[2]
