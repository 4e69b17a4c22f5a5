"""Per-device daily volume: a weekly-seasonal forecast and robust anomaly
flags, both built from aggregates (no per-device Python).

Forecast: for each device, the mean count per weekday over the last
`weeks` full weeks before the data's last day, blended with the overall
daily mean of that window. A window of whole weeks holds every weekday
exactly `weeks` times, so the means need no zero-filled calendar.

Anomalies: a device-day is flagged when its count is far from the device's
median in units of the scaled median absolute deviation (a robust z-score);
medians come from the mergeable percentile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import timestamp_local_date


def daily_counts(records: DataFrame) -> DataFrame:
    """Records per device and collection day. A record dated after its arrival
    on the topic comes from a wrong device clock and does not count: one such
    date would move the end of the data for all devices."""
    arrived = timestamp_local_date(F.col("timestamp"))
    return records.where(F.col("collect_date") <= arrived).groupBy("device_mac", F.col("collect_date").alias("day")).agg(
        F.count(F.lit(1)).alias("records"))


def forecast_daily_volume(daily: DataFrame, end_day, horizon: int = 7, weeks: int = 4,
                          seasonal_weight: float = 0.7) -> DataFrame:
    """Forecast counts for the `horizon` days after `end_day` (a date)."""
    window_days = 7 * weeks
    start = F.date_sub(F.lit(end_day), window_days - 1)
    first_seen = daily.groupBy("device_mac").agg(F.greatest(F.min("day"), start).alias("first"))
    seen_days = F.date_diff(F.lit(end_day), "first") + 1
    recent = daily.where((F.col("day") >= start) & (F.col("day") <= F.lit(end_day)))
    per_weekday = recent.groupBy("device_mac", F.dayofweek("day").alias("dow")).agg(
        F.sum("records").alias("dow_records"))
    # How often the weekday came since the device was first seen.
    back = F.pmod(F.dayofweek(F.lit(end_day)) - F.col("dow"), F.lit(7))
    per_weekday = per_weekday.join(first_seen, "device_mac").select(
        "device_mac", "dow", (F.col("dow_records") / (F.floor((seen_days - 1 - back) / 7) + 1)).alias("dow_mean"))
    overall = recent.groupBy("device_mac").agg(F.sum("records").alias("records"), F.count(F.lit(1)).alias("history_days"))
    overall = overall.join(first_seen, "device_mac").withColumn("mean", F.col("records") / seen_days)
    future = overall.select("device_mac", "mean", "history_days",
                            F.explode(F.sequence(F.date_add(F.lit(end_day), 1),
                                                 F.date_add(F.lit(end_day), horizon))).alias("day"))
    f = future.join(per_weekday, (future.device_mac == per_weekday.device_mac)
                    & (F.dayofweek(future.day) == per_weekday.dow), "left")
    value = F.lit(seasonal_weight) * F.coalesce(F.col("dow_mean"), F.lit(0.0)) + F.lit(1 - seasonal_weight) * F.col("mean")
    return f.select(future.device_mac, future.day, F.round(value, 3).alias("forecast_records"),
                    F.col("history_days").cast("bigint"))


def with_silent_days(daily: DataFrame) -> DataFrame:
    """Add days without records, from a device's first day to the last day of
    all data, with a count of 0."""
    last = daily.agg(F.max("day")).first()[0]
    days = daily.groupBy("device_mac").agg(F.min("day").alias("first")).select(
        "device_mac", F.explode(F.sequence("first", F.lit(last))).alias("day"))
    return days.join(daily, ["device_mac", "day"], "left").select("device_mac", "day", F.coalesce("records", F.lit(0)).alias("records"))


def volume_anomalies(daily: DataFrame, threshold: float = 3.5, accuracy: int = 10000) -> DataFrame:
    """Device-days whose count departs from the device's median by more than
    `threshold` robust standard deviations (1.4826 x MAD). A day without
    records counts as 0 once the device was seen, so a device that stops
    reporting is flagged."""
    daily = with_silent_days(daily)
    med = daily.groupBy("device_mac").agg(
        F.percentile_approx("records", 0.5, accuracy).alias("median"))
    dev = daily.join(med, "device_mac")
    mad = dev.groupBy("device_mac").agg(
        F.percentile_approx(F.abs(F.col("records") - F.col("median")), 0.5, accuracy).alias("mad"))
    scored = dev.join(mad, "device_mac")
    scale = F.greatest(F.col("mad") * F.lit(1.4826), F.lit(1.0))
    z = (F.col("records") - F.col("median")) / scale
    return scored.select(
        "device_mac", "day", "records", F.col("median").cast("double").alias("expected"),
        F.round(z, 3).alias("robust_z"),
        F.when(z > 0, "high").otherwise("low").alias("direction"),
    ).where(F.abs(F.col("robust_z")) > threshold)
