"""Replayed records against those first published. All messages are made up."""

import datetime as dt
import json

from logingest.operators.reconcile import compare_envelopes, first_envelopes
from logingest.operators.topic_records import judge_messages
from logingest.operators.volume_models import daily_counts, forecast_daily_volume, volume_anomalies
from logingest.spec import PRESETS

MARCH_10 = 1710000000  # 2024-03-10 00:00 at UTC+8


def judged(spark, rows):
    def value(record_id, changes):
        fields = {n: "x" for n in PRESETS["qq"].names} | {
            "table": "qq", "id": record_id, "longitude": "113.50", "latitude": "2", "collect_time": "1709251200", "rksj": str(MARCH_10)}
        text = json.dumps(fields | changes, sort_keys=len(changes) % 2 == 0)
        return text.replace('"NUMBER"', "1.50").encode()

    data = [("t", 0, n, value(*row)) for n, row in enumerate(rows)]
    return judge_messages(spark.createDataFrame(data, "topic string, partition int, offset long, value binary"), PRESETS)


def test_status_and_changed_fields(spark):
    first = [("same", {}), ("same", {"phone": "later copy"}), ("number", {"longitude": "NUMBER"}), ("gone", {}), ("case", {"phone": "a ", "imei": "b"}),
             ("early", {"rksj": str(MARCH_10 - 1)}), ("late", {"rksj": str(MARCH_10 + 86400)}), ("none", {"rksj": "x"}), ("type", {}),
             ("equal number", {"phone": "NUMBER"})]
    second = [("same", {"send_message": "x"}), ("number", {"longitude": "1.5"}), ("new", {}), ("case", {"phone": "A ", "imei": ""}), ("type", {"collect_time": "1"}),
              ("equal number", {"phone": "1.50"}), ("broken", {"longitude": "?"})]
    day = dt.date(2024, 3, 10)
    found = compare_envelopes(first_envelopes(judged(spark, first), day, day), first_envelopes(judged(spark, second), day, day), PRESETS)
    assert {r.id: (r.record_type, r.status, r.changed_fields) for r in found.collect()} == {
        "same": ("qq", "same", []), "number": ("qq", "changed", ["longitude"]), "gone": ("qq", "missing", []), "new": ("qq", "extra", []),
        "case": ("qq", "changed", ["imei", "phone"]), "type": ("qq", "changed", ["collect_time"]), "equal number": ("qq", "same", [])}


def test_a_wrong_device_clock_changes_no_other_device(spark):
    days = [dt.date(2024, 3, 1) + dt.timedelta(n) for n in range(21)]
    rows = [("steady", day, dt.datetime.combine(day, dt.time(3))) for day in days for _ in range(5)]
    wrong = [("wrong", dt.date(9990, 1, 1), dt.datetime(2024, 3, 21))]
    schema = "device_mac string, collect_date date, timestamp timestamp"

    def models(records):
        daily = daily_counts(spark.createDataFrame(records, schema))
        return (sorted(map(tuple, forecast_daily_volume(daily, days[-1]).collect())), volume_anomalies(daily).count(),
                daily.agg({"day": "max"}).first()[0])

    assert models(rows + wrong) == models(rows)
    assert models(rows)[2] == days[-1]
