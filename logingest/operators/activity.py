"""Gaps and sessions in each device's activity, without ordering a device's
raw records in one task.

Times are first reduced to (device, time bucket) summaries with plain
aggregates. A bucket is no wider than the gap threshold, so a gap longer
than the threshold can only fall between two non-empty buckets: the only
ordered step is a window over those summaries, whose size per device is
bounded by its time span divided by the bucket width, not by its volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucket_summary(records: DataFrame, width: int) -> DataFrame:
    b = F.floor(F.col("collect_time") / F.lit(width)).alias("bucket")
    return records.groupBy("device_mac", b).agg(
        F.min("collect_time").alias("t_min"), F.max("collect_time").alias("t_max"),
        F.count(F.lit(1)).alias("n"),
    )


def device_silence_gaps(records: DataFrame, threshold: int = 21600) -> DataFrame:
    """Consecutive distinct collection times of a device more than
    `threshold` seconds apart."""
    s = _bucket_summary(records, max(int(threshold), 1))
    w = Window.partitionBy("device_mac").orderBy("bucket")
    pairs = s.select("device_mac", F.lag("t_max").over(w).alias("gap_start"), F.col("t_min").alias("gap_end"))
    return pairs.where(F.col("gap_start").isNotNull() & (F.col("gap_end") - F.col("gap_start") > threshold)).select(
        "device_mac", "gap_start", "gap_end", (F.col("gap_end") - F.col("gap_start")).alias("gap_seconds")
    )


def silence_within_data(records: DataFrame, threshold: int = 21600) -> DataFrame:
    """All silences of a device longer than `threshold` seconds, also the one
    from the first record of any device to its own first (kind `leading`) and
    the one from its last record to the last of any device (`trailing`)."""
    s = _bucket_summary(records, max(int(threshold), 1)).checkpoint()
    data = s.agg(F.min("t_min").alias("start"), F.max("t_max").alias("end")).first()
    w = Window.partitionBy("device_mac").orderBy("bucket")
    near = s.select("device_mac", "t_min", "t_max", F.lag("t_max").over(w).alias("earlier"), F.lead("t_min").over(w).alias("later"))

    def silence(kind, start, end):
        return F.struct(kind.alias("kind"), start.alias("gap_start"), end.alias("gap_end"))

    found = near.select("device_mac", F.inline(F.array(
        silence(F.when(F.col("earlier").isNull(), "leading").otherwise("inner"),
                F.coalesce("earlier", F.lit(data.start).cast("bigint")), F.col("t_min")),
        silence(F.lit("trailing"), F.col("t_max"), F.when(F.col("later").isNull(), F.lit(data.end).cast("bigint"))))))
    length = F.col("gap_end") - F.col("gap_start")
    return found.where(length > threshold).withColumn("gap_seconds", length)


def device_activity_sessions(records: DataFrame, gap: int = 1800) -> DataFrame:
    """Sessions of a device's records: a record starts a new session when its
    time exceeds the previous record's by more than `gap`."""
    s = _bucket_summary(records, max(int(gap), 1))
    w = Window.partitionBy("device_mac").orderBy("bucket")
    starts = s.select(
        "*",
        F.when(F.col("t_min") - F.lag("t_max").over(w) <= gap, 0).otherwise(1).alias("new"),
    )
    numbered = starts.select("*", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("session"))
    return numbered.groupBy("device_mac", "session").agg(
        F.min("t_min").alias("session_start"), F.max("t_max").alias("session_end"),
        F.sum("n").alias("records"),
    ).select("device_mac", "session_start", "session_end", "records")
