"""Strict JSON: what counts as one value, and how its fields are typed. All messages and bodies are made up."""

import datetime

import pytest

from tickhouse import schemas
from tickhouse.operators import messages, snapshots

AT = '"recorded_at":"2025-03-02T10:00:00Z"'
VALUES = {
    "two objects": ('{"coin_id":"a",%s}{"coin_id":"b",%s}' % (AT, AT), "malformed"),
    "two objects in a row": ('{"coin_id":"a",%s},{"coin_id":"b",%s}' % (AT, AT), "malformed"),
    "closing brackets too many": ('{"coin_id":"a",%s} ]}' % AT, "malformed"),
    "a member after the object": ('{"coin_id":"a",%s},"b":1' % AT, "malformed"),
    "a second array after the object": ('{"coin_id":"a",%s}],"x":[1' % AT, "malformed"),
    "an imitated end": ('{"coin_id":"a",%s}],"end":1,"x":[1' % AT, "malformed"),
    "the same array again": ('{"coin_id":"a",%s}],"only":[{"coin_id":"b"}' % AT, "malformed"),
    "an array before another field": ('{"x":[1], "coin_id":"a",%s}' % AT, None),
    "cut short": ('{"coin_id":"a",%s' % AT, "malformed"),
    "the word null": ("null", "malformed"),
    "plus sign": ('{"coin_id":"a","current_price":+Infinity,%s}' % AT, "malformed"),
    "short infinity in an unknown field": ('{"coin_id":"a","x":[-INF],%s}' % AT, "malformed"),
    "plus sign in a text": ('{"coin_id":"a: +Infinity","current_price":1,%s}' % AT, None),
    "nested text hides no number": ('{"coin_id":"a","x":{"current_price":"NaN"},"current_price":NaN,%s}' % AT, "non_finite"),
    "infinity": ('{"coin_id":"a","current_price":-Infinity,%s}' % AT, "non_finite"),
    "line feed after the time": ('{"coin_id":"a","recorded_at":"2025-03-02T10:00:00Z\\n"}', "bad_timestamp"),
    "white space around": (' \r\n{"coin_id":"a",%s}\t' % AT, None),
}


def _topic(spark, values):
    rows = [(b"a", v.encode(), "t", 0, i, datetime.datetime(2025, 3, 1)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def test_reject_reasons(spark):
    checked = messages.check_messages(_topic(spark, [value for value, _ in VALUES.values()]))
    found = {row["offset"]: row["reason"] for row in checked.collect()}
    assert {name: found[i] for i, name in enumerate(VALUES)} == {name: reason for name, (_, reason) in VALUES.items()}


def test_numbers_in_text_fields_keep_their_text(spark):
    literals = ["1.10", "1.50e5", "-0", "12345678901234567890.5"]
    rows = messages.decode_ticks(_topic(spark, ['{"coin_id":%s,"name": %s }' % (x, x) for x in literals])).collect()
    assert [(r["coin_id"], r["name"]) for r in sorted(rows, key=lambda r: r["offset"])] == [(x, x) for x in literals]


BODIES = {
    '[{"id":"a","market_cap":1.5}]': ("read", 1),
    '\n[{"id":"a"},{"id":"b","market_cap":"7"}]\n': ("read", 2),
    "[]": ("read", 0),
    "[1,2]": ("read", 0),
    '[{"id":"a","tags":["x"],"symbol":"s"}]': ("read", 1),
    '[{"id":"a"}]],"x":[[1]': ("unparseable", 0),
    '[{"id":"a"}] trailing': ("unparseable", 0),
    '[{"id":"a"}][{"id":"b"}]': ("unparseable", 0),
    '[{"id":"a"},{"id":"b"': ("unparseable", 0),
    "[1,2": ("unparseable", 0),
    '{"error":"busy"}': ("unparseable", 0),
    "<html></html>": ("unparseable", 0),
}


@pytest.mark.parametrize("check", ["records", "rejects"])
def test_response_bodies(spark, check):
    names = [field.name for field in schemas.API_RESPONSE.fields]
    fixed = {"fetched_at": datetime.datetime(2025, 3, 1), "status_code": 200}
    rows = [tuple({**fixed, "response_id": i, "body": body}.get(n) for n in names) for i, body in enumerate(BODIES)]
    responses = spark.createDataFrame(rows, schemas.API_RESPONSE)
    if check == "records":
        found = [r["response_id"] for r in snapshots.snapshot_scan(responses).collect()]
        assert [found.count(i) for i in range(len(BODIES))] == [n for _, n in BODIES.values()]
    else:
        found = {r["response_id"] for r in snapshots.snapshot_rejects(responses).collect()}
        assert found == {i for i, (what, _) in enumerate(BODIES.values()) if what == "unparseable"}
