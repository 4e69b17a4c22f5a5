"""Gaps and sessions match a direct computation, hot device included."""

import random

from logingest.operators.activity import device_activity_sessions, device_silence_gaps


def brute(times_by_dev, gap):
    sessions, gaps = [], []
    for d, ts in times_by_dev.items():
        ts = sorted(ts)
        start = prev = ts[0]
        n = 0
        for t in ts:
            if t - prev > gap:
                sessions.append((d, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        sessions.append((d, start, prev, n))
        u = sorted(set(ts))
        gaps += [(d, a, b, b - a) for a, b in zip(u, u[1:]) if b - a > gap]
    return sorted(sessions), sorted(gaps)


def test_sessions_and_gaps(spark):
    rnd = random.Random(5)
    data = {}
    for d in range(6):
        n = 3000 if d == 0 else rnd.randint(1, 80)     # device 0 holds most rows
        base = 1_700_000_000
        ts, t = [], base
        for _ in range(n):
            t += rnd.choice([0, 0, 5, 60, 1799, 1800, 1801, 4000, 21600, 21601, 90000])
            ts.append(t)
        data[f"dev{d}"] = ts
    rows = [(d, t) for d, ts in data.items() for t in ts]
    df = spark.createDataFrame(rows, "device_mac string, collect_time bigint")
    for gap in (1800, 21600):
        want_s, want_g = brute(data, gap)
        got_s = sorted(tuple(r) for r in device_activity_sessions(df, gap).collect())
        got_g = sorted(tuple(r) for r in device_silence_gaps(df, gap).collect())
        assert got_s == want_s
        assert got_g == want_g
