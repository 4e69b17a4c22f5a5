"""Device positions and co-located device groups.

The position estimate is an iterative trimmed mean. Each round is one
aggregate over the points joined to the current centres; a device's kept set
at round r is determined by its centre at r-1, so comparing two consecutive
kept sets only needs the last two centres, never per-point state. Points
with equal coordinates are combined first, with a multiplicity.

Groups are connected components of devices at most `radius` apart. Devices
are placed on a grid whose cells have a diagonal of `radius`, so every
device in one cell is a neighbour of every other: a cell is linked to its
smallest device without listing pairs inside it. Only devices of different
nearby cells are compared, and labels are then propagated to a fixed point
with min-label rounds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _dist2(x, y, cx, cy):
    return (x - cx) * (x - cx) + (y - cy) * (y - cy)


def device_points(records: DataFrame) -> DataFrame:
    """Plausible coordinates per device with multiplicities."""
    lat, lon = F.col("latitude"), F.col("longitude")
    ok = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    return (records.where(ok).groupBy("device_mac", F.col("longitude").alias("x"), F.col("latitude").alias("y"))
            .agg(F.count(F.lit(1)).alias("w")))


def estimate_locations(points: DataFrame, radius: float = 0.05, max_rounds: int = 20,
                       checkpoint=None) -> DataFrame:
    """Iterative trimmed mean per device.

    Start at the mean of all points. Each round keeps points within `radius`
    of the centre (inclusive) and moves the centre to their mean; a device
    stops when the kept set equals the previous one (initially all points),
    when nothing is kept (the centre stays), or after `max_rounds` rounds.
    Returns device_mac, longitude, latitude, points, rounds."""
    r2 = radius * radius
    # Stored once, so that rounds do not read and decode the records again.
    pts = _cut(points.select("device_mac", "x", "y", "w"), checkpoint)
    state = pts.groupBy("device_mac").agg(
        (F.sum(F.col("x") * F.col("w")) / F.sum("w")).alias("cx"),
        (F.sum(F.col("y") * F.col("w")) / F.sum("w")).alias("cy"),
        F.sum("w").alias("kept"),
    ).select("device_mac", "cx", "cy", F.lit(None).cast("double").alias("px"), F.lit(None).cast("double").alias("py"),
             "kept", F.lit(0).alias("rounds"), F.lit(False).alias("done"))
    state = _cut(state, checkpoint)
    for r in range(1, max_rounds + 1):
        active = state.where(~F.col("done")).select("device_mac", "cx", "cy", "px", "py")
        j = pts.join(active, "device_mac")
        keep_now = _dist2(F.col("x"), F.col("y"), F.col("cx"), F.col("cy")) <= r2
        keep_before = F.when(F.col("px").isNull(), True).otherwise(
            _dist2(F.col("x"), F.col("y"), F.col("px"), F.col("py")) <= r2)
        agg = j.groupBy("device_mac").agg(
            F.sum(F.when(keep_now, F.col("w")).otherwise(0)).alias("n"),
            F.sum(F.when(keep_now, F.col("x") * F.col("w"))).alias("sx"),
            F.sum(F.when(keep_now, F.col("y") * F.col("w"))).alias("sy"),
            F.sum(F.when(keep_now != keep_before, 1).otherwise(0)).alias("changed"),
        )
        s = state.join(agg, "device_mac", "left")
        active_now = ~F.col("done")
        none_kept = F.col("n") == 0
        same = F.col("changed") == 0
        new_cx = F.when(active_now & ~none_kept, F.col("sx") / F.col("n")).otherwise(F.col("cx"))
        new_cy = F.when(active_now & ~none_kept, F.col("sy") / F.col("n")).otherwise(F.col("cy"))
        state = s.select(
            "device_mac",
            new_cx.alias("cx"), new_cy.alias("cy"),
            F.when(active_now, F.col("cx")).otherwise(F.col("px")).alias("px"),
            F.when(active_now, F.col("cy")).otherwise(F.col("py")).alias("py"),
            F.when(active_now, F.col("n")).otherwise(F.col("kept")).alias("kept"),
            F.when(active_now, F.lit(r)).otherwise(F.col("rounds")).alias("rounds"),
            (F.col("done") | (active_now & (none_kept | same))).alias("done"),
        )
        state = _cut(state, checkpoint)
        if state.where(~F.col("done")).limit(1).count() == 0:
            break
    return state.select("device_mac", F.col("cx").alias("longitude"), F.col("cy").alias("latitude"),
                        F.col("kept").cast("bigint").alias("points"), F.col("rounds").cast("int").alias("rounds"))


def _cut(df: DataFrame, checkpoint) -> DataFrame:
    """Cut the lineage of an iterative result so rounds do not pile up plans."""
    if checkpoint is None:
        return df.checkpoint(eager=True)
    return checkpoint(df)


def colocated_groups(positions: DataFrame, radius: float = 0.002, checkpoint=None) -> DataFrame:
    """Connected components of devices at most `radius` apart (Euclidean,
    inclusive). Returns device_mac, group_id (smallest device_mac in the
    group) and group_size."""
    side = radius / math.sqrt(2.0)
    reach = int(math.ceil(radius / side))
    dev = positions.select(
        "device_mac", F.col("longitude").alias("x"), F.col("latitude").alias("y"),
        F.floor(F.col("longitude") / side).cast("long").alias("gx"),
        F.floor(F.col("latitude") / side).cast("long").alias("gy"),
    )
    # Every device links to the smallest device of its own cell.
    cell_min = dev.groupBy("gx", "gy").agg(F.min("device_mac").alias("cell_first"))
    in_cell = dev.join(cell_min, ["gx", "gy"]).where(F.col("device_mac") != F.col("cell_first")).select(
        F.col("cell_first").alias("a"), F.col("device_mac").alias("b"))
    # Devices of different nearby cells are compared directly.
    offsets = [(dx, dy) for dx in range(-reach, reach + 1) for dy in range(-reach, reach + 1)
               if (dx, dy) > (0, 0)]
    shifted = dev.select(
        F.col("device_mac").alias("b"), F.col("x").alias("bx"), F.col("y").alias("by"),
        F.inline(F.array(*[F.struct((F.col("gx") - dx).alias("gx"), (F.col("gy") - dy).alias("gy"))
                           for dx, dy in offsets])),
    )
    across = dev.join(shifted, ["gx", "gy"]).where(
        _dist2(F.col("x"), F.col("y"), F.col("bx"), F.col("by")) <= radius * radius
    ).select(F.col("device_mac").alias("a"), "b")
    edges = in_cell.unionByName(across)
    labels = connected_components(dev.select("device_mac"), edges, checkpoint)
    size = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(size, "group_id").select("device_mac", "group_id", "group_size")


def connected_components(vertices: DataFrame, edges: DataFrame, checkpoint=None) -> DataFrame:
    """Min-label propagation with pointer jumping: every vertex ends with the
    smallest vertex id of its component. Each round is two joins and an
    aggregate; rounds stop when no label changes (labels only decrease, so
    this always ends, in about log(diameter) rounds with the jumps)."""
    e = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    e = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    e = _cut(e, checkpoint)
    labels = _cut(vertices.select(F.col("device_mac").alias("v"), F.col("device_mac").alias("label")), checkpoint)
    while True:
        nbr = e.join(labels.withColumnRenamed("v", "u"), "u").groupBy("v").agg(F.min("label").alias("nl"))
        step = labels.join(nbr, "v", "left").select("v", F.least("label", F.coalesce("nl", "label")).alias("label"))
        # Pointer jumping: adopt the label of your label.
        hop = step.join(step.select(F.col("v").alias("label"), F.col("label").alias("l2")), "label", "left").select(
            "v", F.least("label", F.coalesce("l2", "label")).alias("label"))
        hop = _cut(hop, checkpoint)
        changed = hop.join(labels.withColumnRenamed("label", "old"), "v").where(
            F.col("label") != F.col("old")).limit(1).count()
        labels = hop
        if changed == 0:
            break
    return labels.select(F.col("v").alias("device_mac"), F.col("label").alias("group_id"))
