"""Jobs over the topic that write tables or compare devices over time."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from logingest.operators.topic_records import decode_envelope
from logingest.operators.volume_models import forecast_daily_volume, volume_anomalies
from logingest.plans import topic_jobs


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.001"


def test_reload_replaces_only_its_dates(spark, tables_dir):
    stored = {(r.record_type, r.collect_date): r["rows"] for r in topic_jobs.reload_dates_idempotent(spark, tables_dir).collect()}
    manifest = topic_jobs.daily_partition_manifest(spark, tables_dir)
    outcome = topic_jobs.topic_records(spark, tables_dir).groupBy("record_type", "collect_date").count().collect()
    assert stored == {(r.record_type, r.collect_date): r["count"] for r in outcome} and len(stored) == manifest.count()


def test_replace_dates_empties_a_date(spark, tables_dir, scratch):
    _, tables = topic_jobs.load_topic(spark, tables_dir, scratch)
    table = tables["wechat"]
    rows = topic_jobs.read_table(spark, table)
    first = rows.select(F.min(F.make_date("year", "month", "day"))).first()[0]
    others = rows.where(F.make_date("year", "month", "day") != first).count()
    topic_jobs.replace_dates(spark, table, spark.createDataFrame([], rows.schema), first, first)
    topic_jobs.register_partitions(spark, table)
    assert topic_jobs.read_table(spark, table).count() == others


def test_one_id_in_two_types_gives_two_documents(spark, tables_dir):
    found = topic_jobs.export_search_documents(spark, tables_dir)
    want = topic_jobs.topic_records(spark, tables_dir).select("record_type", "id").distinct().count()
    assert found.count() == want == found.select("index", "doc_id").distinct().count()


@pytest.mark.parametrize("value, good", [
    ('{"a": "b"}', True), ('{"a": 1}', True), ('{"a": "b"} x', False), ('{"a": "b"} {"a": "b"}', False), ('{"a": "b"}, {"a": "b"}', False),
    ("{'a': 'b'}", False), ('{"a": NaN}', False), ('["a"]', False), ('{"a": {"b": 1}}', False), ("", False), (None, False)])
def test_envelopes_are_one_object(spark, value, good):
    # The envelopes are made up for the test.
    row = spark.createDataFrame([(value,)], "value string").select(decode_envelope(F.col("value"))[1].alias("good")).first()
    assert row.good == good


@pytest.mark.parametrize("time, reason", [("1710000000", None), (1710000000, None), (1710000000.0, "bad_event_time"), ("1710000000\n", "bad_event_time")])
def test_event_time_is_digits(spark, tables_dir, time, reason):
    specs = topic_jobs.record_specs(spark, tables_dir)
    envelope = {name: "1" for name in specs["wechat"].names} | {"table": "wechat", "collect_time": time}
    message = spark.createDataFrame([("records", 0, 0, json.dumps(envelope).encode())], "topic string, partition int, offset long, value binary")
    judged = topic_jobs.judged_messages.__globals__["judge_messages"](message.withColumn("timestamp", F.current_timestamp()), specs)
    assert judged.first().reject_reason == reason


def test_reports_shuffle_only_what_they_read(spark, tables_dir):
    plan = topic_jobs.hourly_volume_by_type(spark, tables_dir)._jdf.queryExecution().optimizedPlan().toString()
    reduced = next(line for line in plan.splitlines() if "Aggregate [id#" in line)
    assert "send_message" not in reduced and "device_mac" in reduced


def days(count, start=dt.date(2024, 3, 1)):
    return [start + dt.timedelta(i) for i in range(count)]


def test_new_device_is_forecast_at_its_rate(spark):
    daily = spark.createDataFrame([("new", day, 10) for day in days(7)], "device_mac string, day date, records long")
    assert {r.forecast_records for r in forecast_daily_volume(daily, dt.date(2024, 3, 7)).collect()} == {10.0}


def test_silent_device_is_flagged(spark):
    rows = [("steady", day, 20) for day in days(20)] + [("dead", day, 20) for day in days(17)]
    found = volume_anomalies(spark.createDataFrame(rows, "device_mac string, day date, records long")).collect()
    assert {(r.device_mac, r.day.day, r.direction) for r in found} == {("dead", 18, "low"), ("dead", 19, "low"), ("dead", 20, "low")}
