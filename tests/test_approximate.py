"""Approximate reports against exact answers computed by SQL."""

import math

import compare as C
from logingest.plans import topic_jobs
from logingest.plans.topic_jobs_sql import RECORDS_CTE


def test_lag_quantiles_ranks(spark, data_root):
    sf = C.data_dir("sf0.1")
    got = {r.record_type: r for r in topic_jobs.ingest_lag_quantiles(spark, sf).collect()}
    con = C.duck(sf)
    lags = {}
    for t, lag in con.execute("WITH " + RECORDS_CTE + " SELECT record_type, rksj - collect_time FROM uniq "
                              "WHERE rksj IS NOT NULL").fetchall():
        lags.setdefault(t, []).append(lag)
    assert set(got) == set(lags)
    for t, values in lags.items():
        values.sort()
        n = len(values)
        g = got[t]
        assert g.records == n and g.max_lag == values[-1]
        for q, v in ((0.5, g.p50), (0.9, g.p90), (0.99, g.p99)):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_phones_within_bounds(spark, data_root):
    sf = C.data_dir("sf0.1")
    exact = {(r.device_mac, r.day): r for r in topic_jobs.distinct_phones_per_device_day(spark, sf).collect()}
    est = {(r.device_mac, r.day): r for r in topic_jobs.approx_distinct_phones_per_device_day(spark, sf).collect()}
    assert set(exact) == set(est)
    close = 0
    for k, e in exact.items():
        a = est[k]
        assert a.records == e.records
        assert abs(a.phones - e.phones) <= math.ceil(0.1 * e.phones)
        close += abs(a.phones - e.phones) <= 0.05 * e.phones
    assert close >= 0.95 * len(exact)


def test_heavy_devices_bounds(spark, data_root):
    sf = C.data_dir("sf0.1")
    counts = {r.device_mac: r.records for r in topic_jobs.device_first_last_seen(spark, sf).collect()}
    n = sum(counts.values())
    got = {r.device_mac: r.est_records for r in topic_jobs.approx_heavy_devices(spark, sf).collect()}
    for d, c in counts.items():
        if c >= 0.05 * n:
            assert d in got
        if c < 0.045 * n:
            assert d not in got
    for d, e in got.items():
        assert abs(e - counts[d]) <= 0.005 * n
