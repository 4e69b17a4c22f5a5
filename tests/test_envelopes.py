"""Judging topic envelopes."""

import datetime as dt
import json
from logingest.operators.reports import redelivered_messages
from logingest.operators.topic_records import judge_messages
from logingest.spec import PRESETS


def envelope(**over):
    v = {n: "x" for n in PRESETS["qq"].names}
    v.update(table="qq", id="a" * 32, longitude="113.5", latitude="22.5", collect_time="1557331199",
             rksj="1557331300", message_time="5")
    v.update(over)
    return {k: val for k, val in v.items() if val is not None}


def judge(spark, values):
    rows = [("records", 0, i, None if v is None else (v if isinstance(v, bytes) else json.dumps(v).encode()))
            for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value binary")
    return [r for r in judge_messages(df, PRESETS).orderBy("offset").collect()]


def test_reasons(spark):
    vals = [
        envelope(),
        b'{"table": "qq", "id": ',                       # truncated
        None,                                            # tombstone
        {},
        envelope(table="QQ"),
        envelope(table=None),
        envelope(collect_date="20190508"),
        envelope(username=None),
        envelope(longitude="n/a"),
        envelope(collect_time="1557331199000000"),
        envelope(message_time="null"),
        [1, 2],
        {**envelope(), "phone": True},
    ]
    got = judge(spark, vals)
    reasons = [r.reject_reason for r in got]
    assert reasons == [None, "bad_json", "bad_json", "unknown_type", "unknown_type", "unknown_type",
                       "unknown_field", "missing_field", "bad_value", "bad_event_time", None, "bad_json",
                       "bad_json"]
    assert got[0].collect_date.isoformat() == "2019-05-08"
    assert got[4].claimed_type == "QQ" and got[4].record_type is None
    assert got[3].claimed_type is None


def test_numbers_count_as_text(spark):
    raw = json.dumps(envelope()).replace('"1557331199"', "1557331199").replace('"113.5"', "113.5").encode()
    got = judge(spark, [raw])[0]
    assert got.reject_reason is None
    assert got.env["collect_time"] == "1557331199"
    assert float(got.env["longitude"]) == 113.5


def test_numbers_keep_their_text(spark):
    texts = ["1.50", "1e3", "1E400", "-0.10", "12345678901234567890123"]
    raw = [json.dumps(envelope(phone="NUMBER", username='a: 1, "b": 2\\')).replace('"NUMBER"', text).encode() for text in texts]
    got = judge(spark, raw)
    assert [r.env["phone"] for r in got] == texts
    assert {r.env["username"] for r in got} == {'a: 1, "b": 2\\'}
    assert {r.reject_reason for r in got} == {None}


def test_only_one_whole_object_is_accepted(spark):
    good = json.dumps(envelope()).encode()
    tails = [b"", b" \n", b"]", b"] junk", b"}", b"} junk", b"}]", b"]}", b",", b", {}", b" {}", b"x"]
    assert [r.reject_reason for r in judge(spark, [good + tail for tail in tails])] == [None, None] + ["bad_json"] * 10


def test_nested_objects_still_tell_their_type(spark):
    nested = {**envelope(), "phone": {"a": [1, 2]}}
    got = judge(spark, [nested, json.dumps(nested).encode() + b"} junk"])
    assert [(r.reject_reason, r.claimed_type) for r in got] == [("bad_json", "qq"), ("bad_json", None)]


def test_long_texts_with_escapes(spark):
    text = "\u4e2d\"\\" * 50_000
    got = judge(spark, [envelope(send_message=text)])[0]
    assert got.reject_reason is None and got.env["send_message"] == text


def test_redelivered_messages_decode_to_an_object(spark):
    rows = [(i, value) for i, value in enumerate([
        b'{"id": "a", "x": {"y": 1}}', b'{"id": "a"}', b'{"id": "b"} junk', b'{"id": "b"}', b"{'id': 'c'}", b'{"id": "c"}',
        b'{"id": 4}', b'{"id": 4}', None])]
    messages = spark.createDataFrame([("records", 0, i, v, dt.datetime(2024, 3, 1)) for i, v in rows],
                                     "topic string, partition int, offset long, value binary, timestamp timestamp")
    assert [(r.id, r.copies, r.first_offset) for r in redelivered_messages(messages).collect()] == [("a", 2, 0)]
