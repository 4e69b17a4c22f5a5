"""Location estimate and co-located groups match direct computations."""

import math
import random

from logingest.operators.location import colocated_groups, estimate_locations


def brute_estimate(points, radius=0.05, rounds=20):
    cx = sum(x for x, _ in points) / len(points)
    cy = sum(y for _, y in points) / len(points)
    prev = set(range(len(points)))
    for r in range(1, rounds + 1):
        kept = {i for i, (x, y) in enumerate(points) if (x - cx) ** 2 + (y - cy) ** 2 <= radius * radius}
        if not kept:
            return cx, cy, 0, r
        cx = sum(points[i][0] for i in kept) / len(kept)
        cy = sum(points[i][1] for i in kept) / len(kept)
        if kept == prev:
            return cx, cy, len(kept), r
        prev = kept
    return cx, cy, len(prev), rounds


def test_estimate(spark):
    rnd = random.Random(9)
    pts = {}
    for d in range(8):
        cx, cy = 113 + d * 0.1, 22 + d * 0.05
        p = [(cx + rnd.gauss(0, 0.01), cy + rnd.gauss(0, 0.01)) for _ in range(40)]
        p += [(cx + rnd.uniform(-1, 1), cy + rnd.uniform(-1, 1)) for _ in range(d)]   # far outliers
        pts[f"d{d}"] = p
    pts["spread"] = [(113 + i * 0.2, 22.0) for i in range(3)]                           # nothing near the mean
    rows = [(d, x, y, 1) for d, p in pts.items() for x, y in p]
    df = spark.createDataFrame(rows, "device_mac string, x double, y double, w bigint")
    got = {r.device_mac: r for r in estimate_locations(df).collect()}
    for d, p in pts.items():
        cx, cy, n, rounds = brute_estimate(p)
        g = got[d]
        assert math.isclose(g.longitude, cx, abs_tol=1e-9) and math.isclose(g.latitude, cy, abs_tol=1e-9)
        assert (g.points, g.rounds) == (n, rounds)


def test_groups(spark):
    rnd = random.Random(4)
    devs = [(f"g{i:03d}", 113 + rnd.uniform(0, 0.02), 22 + rnd.uniform(0, 0.02)) for i in range(150)]
    devs += [("chain0", 114.0, 22.0), ("chain1", 114.0019, 22.0), ("chain2", 114.0038, 22.0), ("lone", 115.0, 22.0)]
    df = spark.createDataFrame(devs, "device_mac string, longitude double, latitude double")
    got = {r.device_mac: (r.group_id, r.group_size) for r in colocated_groups(df, 0.002).collect()}
    parent = {d: d for d, _, _ in devs}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a
    for i, (a, ax, ay) in enumerate(devs):
        for b, bx, by in devs[i + 1:]:
            if (ax - bx) ** 2 + (ay - by) ** 2 <= 0.002 ** 2:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for d, _, _ in devs:
        comps.setdefault(find(d), []).append(d)
    want = {d: (min(m), len(m)) for m in comps.values() for d in m}
    assert got == want
