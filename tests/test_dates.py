"""UTC+8 dates do not depend on the session time zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logingest.functions.time import local_date, local_hour_text

CASES = [(1557331199, "2019-05-08"), (1557331200, "2019-05-09"), (1577807999, "2019-12-31"),
         (1577808000, "2020-01-01"), (1582905600, "2020-02-29"), (-28801, "1969-12-31"),
         (-62135625600, "0001-01-01"), (253402271999, "9999-12-31")]


@pytest.mark.parametrize("tz", ["UTC", "America/Los_Angeles", "Asia/Shanghai"])
def test_dates(spark, tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        df = spark.createDataFrame([(t,) for t, _ in CASES], "t bigint")
        got = {r.t: r.d.isoformat() for r in df.select("t", local_date(F.col("t")).alias("d")).collect()}
        assert got == dict(CASES)
        h = df.where("t = 1557331199").select(local_hour_text(F.col("t")).alias("h")).first().h
        assert h == "2019-05-08 23"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_hour_text_midnight(spark):
    t = int(dt.datetime(2024, 3, 1, 0, 0, tzinfo=dt.timezone(dt.timedelta(hours=8))).timestamp())
    df = spark.createDataFrame([(t,)], "t bigint")
    assert df.select(local_hour_text(F.col("t")).alias("h")).first().h == "2024-03-01 00"
