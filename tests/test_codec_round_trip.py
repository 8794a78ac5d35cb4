"""Encoding ticks as messages and decoding them back loses nothing."""

import datetime
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickhouse import schemas
from tickhouse.operators import messages, snapshots

_text = st.one_of(st.none(), st.text(min_size=1, max_size=12))
_double = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))
_long = st.one_of(st.none(), st.integers(min_value=-(2**63), max_value=2**63 - 1))
_instant = st.datetimes(
    min_value=datetime.datetime(1971, 1, 1), max_value=datetime.datetime(2200, 1, 1),
    timezones=st.just(datetime.timezone.utc),
)
_tick = st.tuples(
    st.text(min_size=1, max_size=12), _text, _text, _double, _long, _long, _double, _double, _double, _instant
)


@settings(max_examples=6, deadline=None)
@given(st.lists(_tick, min_size=1, max_size=40))
def test_encode_then_decode_is_lossless(spark, ticks):
    rows = [(i, 1, *t) for i, t in enumerate(ticks)]
    schema = "response_id long, position int, " + ", ".join(
        f"{n} {'timestamp' if n == 'recorded_at' else t.simpleString()}" for n, t in schemas.TICK_FIELDS
    )
    df = spark.createDataFrame(rows, schema)
    encoded = snapshots.encode_ticks(df).select(
        F.col("key"), F.col("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
        F.col("response_id").alias("offset"), F.col("recorded_at").alias("timestamp"),
    )
    decoded = {r["offset"]: r for r in messages.check_messages(encoded).collect()}
    for i, t in enumerate(ticks):
        got = decoded[i]
        assert got["key_text"] == t[0] and got["flagged"] is False
        for name, want in zip(schemas.TICK_NAMES[:9], t[:9]):
            value = got[name]
            if isinstance(want, float) and math.isnan(want):
                assert isinstance(value, float) and math.isnan(value), name
            else:
                assert value == want, name
        assert got["event_time"] == t[9].replace(tzinfo=None)
