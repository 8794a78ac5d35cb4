"""Edge cases of message decoding and validation on small made-up messages."""

import datetime

from pyspark.sql import types as T

from tickhouse import schemas
from tickhouse.operators import messages

TS = '"recorded_at":"2024-01-06T18:30:00+00:00"'


def _topic(spark, values, keys=None):
    keys = keys or [b"a"] * len(values)
    rows = [
        (k, None if v is None else (v if isinstance(v, bytes) else v.encode()), "t", 0, i,
         datetime.datetime(2025, 3, 1))
        for i, (k, v) in enumerate(zip(keys, values))
    ]
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def _by_offset(df):
    return {r["offset"]: r for r in df.collect()}


def test_decoding_table(spark):
    # Made-up message values covering each decoding rule.
    values = [
        '{"coin_id":"a","current_price":5,"market_cap":10,"volume":3,"x":1,' + TS + "}",
        '{"coin_id":"a","current_price":5.5,"market_cap":10.7,"volume":3,' + TS + "}",
        '{"coin_id":"a","market_cap":10.0,"volume":3,' + TS + "}",
        '{"coin_id":"a","market_cap":99999999999999999999,' + TS + "}",
        '{"coin_id":"a","current_price":"5.5","volume":3,' + TS + "}",
        '{"coin_id":7,"current_price":NaN,' + TS + "}",
        "not json",
        '{"coin_id":"a","current_price":',
        '[{"coin_id":"a"}]',
        "",
        None,
        "{}",
        "{'coin_id':'a'}",
        '{"coin_id":"a","current_price":"NaN",' + TS + "}",
        '{"market_cap": 1.5}',
        '{"coin_id":"' + "x" * 51 + '",' + TS + "}",
        '{"coin_id":"a","symbol":"' + "s" * 11 + '",' + TS + "}",
        '{"coin_id":"a","name":"' + "é" * 100 + '",' + TS + "}",
        '{"coin_id":"a","recorded_at":"2025-02-30T00:00:00+00:00"}',
        '{"coin_id":"a","recorded_at":"2025-03-02"}',
        '{"coin_id":"a","recorded_at":"2025-03-02T10:00:00.5Z"}',
        '{"coin_id":"","recorded_at":"2025-03-02T10:00:00Z"}',
        b'{"coin_id":"a","recorded_at":"2025-03-02T10:00:00\xff\xfe"}',
        '{"coin_id":" a ","price_change_7d":-Infinity,"recorded_at":"2025-03-02T10:00:00Z"}',
        '{"coin_id":"a","recorded_at":"2025-03-02T10:00:00Z"} trailing',
        ' \n {"coin_id":"a","recorded_at":"2025-03-02T10:00:00Z"}\t ',
    ]
    checked = _by_offset(messages.check_messages(_topic(spark, values)))
    expect_reason = {
        0: None, 1: None, 2: None, 3: None, 4: None, 5: "non_finite", 6: "malformed", 7: "malformed",
        8: "malformed", 9: "malformed", 10: "malformed", 11: "missing_coin_id", 12: "malformed",
        13: None, 14: "missing_coin_id", 15: "too_long", 16: "too_long", 17: None, 18: "bad_timestamp",
        19: "bad_timestamp", 20: None, 21: "missing_coin_id", 22: "bad_timestamp", 23: "non_finite",
        24: "malformed", 25: None,
    }
    for offset, why in expect_reason.items():
        assert checked[offset]["reason"] == why, (offset, values[offset], checked[offset]["reason"])
    expect_flag = {0: False, 1: True, 2: True, 3: True, 4: True, 5: False, 6: True, 9: True, 10: True,
                   11: False, 13: True, 14: True, 17: False}
    for offset, flag in expect_flag.items():
        assert checked[offset]["flagged"] is flag, (offset, values[offset])
    assert checked[0]["current_price"] == 5.0 and checked[0]["market_cap"] == 10
    assert checked[1]["market_cap"] is None and checked[1]["current_price"] == 5.5
    assert checked[5]["coin_id"] == "7"
    assert checked[13]["current_price"] is None
    assert checked[20]["event_time"] == datetime.datetime(2025, 3, 2, 10, 0, 0, 500000)
    assert checked[22]["recorded_at"].endswith("��")
    assert checked[23]["coin_id"] == " a "


def test_event_time_is_utc_whatever_the_session_zone(spark):
    values = ['{"coin_id":"a","recorded_at":"2024-01-06T18:30:00.123456+05:30"}']
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = messages.valid_ticks(_topic(spark, values)).first()["event_time"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == datetime.datetime(2024, 1, 6, 13, 0, 0, 123456)


def test_load_clock_in_kolkata(spark):
    values = ['{"coin_id":"a","recorded_at":"2024-01-06T18:30:00+00:00"}']
    row = messages.load_clock(messages.valid_ticks(_topic(spark, values)), "Asia/Kolkata").first()
    assert row["local_time"] == datetime.datetime(2024, 1, 7, 0, 0)
    assert row["full_date"] == datetime.date(2024, 1, 7)
    assert (row["hour"], row["trading_session"]) == (0, "Asia Session")


def test_message_view_and_profile_keys(spark):
    # Made-up keys: null, empty, invalid UTF-8 and a normal one.
    values = ['{"coin_id":"a","name":"N","current_price":1.5}'] * 4 + ["junk"]
    keys = [None, b"", b"\xffa", b"a", b"a"]
    view = _by_offset(messages.message_view(_topic(spark, values, keys)))
    assert view[0]["key_text"] == "No Key" and view[1]["key_text"] == "No Key"
    assert view[2]["key_text"] == "�a"
    assert (view[3]["coin_name"], view[3]["current_price"]) == ("N", 1.5)
    assert view[4]["coin_name"] is None
    profile = {r["key_text"]: r["messages"] for r in messages.partition_profile(_topic(spark, values, keys)).collect()}
    assert profile == {"No Key": 2, "�a": 1, "a": 2}


def test_key_partition_check_finds_split_keys(spark):
    rows = [(b"k", b"{}", "t", p, o, datetime.datetime(2025, 3, 1)) for p, o in [(0, 1), (1, 2), (1, 3)]]
    rows += [(b"j", b"{}", "t", 2, 4, datetime.datetime(2025, 3, 1)), (None, b"{}", "t", 0, 5, None)]
    df = spark.createDataFrame(rows, schemas.ENVELOPE)
    got = [tuple(r) for r in messages.key_partition_check(df).collect()]
    assert got == [("k", 2, 3)]


def test_trading_sessions_and_time_attributes(spark):
    hours = [0, 11, 12, 17, 18, 23]
    values = ['{"coin_id":"a","recorded_at":"2024-03-31T%02d:59:59.9Z"}' % h for h in hours]
    attrs = _by_offset(messages.tick_time_attributes(messages.valid_ticks(_topic(spark, values))))
    sessions = [attrs[i]["trading_session"] for i in range(len(hours))]
    assert sessions == ["Asia Session", "Asia Session", "Europe Session", "Europe Session", "US Session", "US Session"]
    assert attrs[1]["full_time"] == "11:59:59" and attrs[1]["am_pm"] == "AM" and attrs[2]["am_pm"] == "PM"


def test_calendar_attributes(spark):
    values = ['{"coin_id":"a","recorded_at":"%sT10:00:00Z"}' % d for d in ["2024-03-31", "2024-04-01", "2024-02-29"]]
    got = {r["full_date"]: r for r in messages.tick_dates(messages.valid_ticks(_topic(spark, values))).collect()}
    sunday = got[datetime.date(2024, 3, 31)]
    assert (sunday["day_name"], sunday["month_name"], sunday["quarter"], sunday["is_weekend"]) == (
        "Sunday", "March", 1, True)
    assert got[datetime.date(2024, 4, 1)]["quarter"] == 2
    assert got[datetime.date(2024, 2, 29)]["day_name"] == "Thursday"


def test_decode_schema(spark):
    df = messages.decode_ticks(_topic(spark, ["{}"]))
    assert [f.dataType for f in df.schema.fields][3:] == [t for _, t in schemas.TICK_FIELDS] + [T.BooleanType()]


def test_wall_clock_text_keeps_null(spark):
    from pyspark.sql import functions as F

    from tickhouse.functions.clock import iso_utc_text
    from tickhouse.functions.feed import feed_time

    df = spark.createDataFrame([(None, None)], "ntz timestamp_ntz, ltz timestamp")
    row = df.select(feed_time(F.col("ntz")).alias("f"), iso_utc_text(F.col("ltz")).alias("w")).first()
    assert row["f"] is None and row["w"] is None


def test_literal_frame_keeps_zone_less_times(spark):
    from pyspark.sql import types as T

    from tickhouse.sources.literal import literal_frame

    stamp = datetime.datetime(2025, 3, 9, 2, 30, 0, 123456)
    schema = T.StructType([T.StructField("t", T.TimestampNTZType()), T.StructField("n", T.LongType())])
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        rows = literal_frame(spark, [(stamp, 1), (None, None)], schema).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [tuple(r) for r in rows] == [(stamp, 1), (None, None)]
    assert literal_frame(spark, [], schema).count() == 0
