"""Heavy hitters and distinct estimates stay within their bounds."""

import random
from collections import Counter

from pyspark.sql import functions as F

from logingest.operators.sketches import heavy_hitters


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(3)
    keys = ["hot"] * 3000 + [f"w{i}" for i in range(400) for _ in range(rnd.randint(1, 40))]
    keys += ["mid"] * 700 + ["edge"] * 520
    rnd.shuffle(keys)
    n = len(keys)
    df = spark.createDataFrame([(k,) for k in keys], "device_mac string").repartition(7)
    got = {r.device_mac: r.est_records for r in heavy_hitters(df, "device_mac", phi=0.05).collect()}
    exact = Counter(keys)
    for k, c in exact.items():
        if c >= 0.05 * n:
            assert k in got
        if c < (0.05 - 0.005) * n:
            assert k not in got
    for k, e in got.items():
        assert abs(e - exact[k]) <= 0.005 * n


def test_approx_distinct_bounds(spark):
    rows = [(f"d{d}", f"p{p}") for d in range(5) for p in range(50 * (d + 1) ** 2)]
    df = spark.createDataFrame(rows, "d string, p string")
    got = df.groupBy("d").agg(F.approx_count_distinct("p", 0.01).alias("e"), F.count_distinct("p").alias("x"))
    for r in got.collect():
        assert abs(r.e - r.x) <= -(-r.x // 10)
