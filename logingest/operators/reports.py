"""Reports over typed records: volumes, device activity, data quality.

Each report is a DataFrame -> DataFrame function made of hash aggregates
with map-side partial aggregation, so a device that carries a large share of
the records is pre-combined in every task before the shuffle. Distinct
counts are exact unless the name says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.identifiers import handset_id_class, mac_format_class, phone_key
from ..functions.text import utf16_length
from ..functions.time import local_date, local_hour_text, timestamp_local_date
from ..spec import KEYWORD_COPY_LIMIT, RecordSpec
from .topic_records import is_flat_object, is_one_object

SECONDS_PER_DAY = 86400


def with_day(records: DataFrame) -> DataFrame:
    return records.withColumn("day", F.col("collect_date"))


def hourly_volume_by_type(records: DataFrame) -> DataFrame:
    return (records.withColumn("hour", local_hour_text(F.col("collect_time")))
            .groupBy("record_type", "hour")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("device_mac").alias("devices")))


def device_daily_activity(records: DataFrame, types=("wechat", "qq", "mail")) -> DataFrame:
    per_type = [F.count(F.when(F.col("record_type") == t, 1)).alias(t) for t in types]
    return (with_day(records).groupBy("device_mac", "day")
            .agg(F.count(F.lit(1)).alias("records"), *per_type))


def distinct_phones_per_device_day(records: DataFrame) -> DataFrame:
    return (with_day(records).groupBy("device_mac", "day")
            .agg(F.count_distinct(phone_key(F.col("phone_mac"))).alias("phones"),
                 F.count(F.lit(1)).alias("records")))


def approx_distinct_phones_per_device_day(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct phones; the sketches merge across
    tasks, so memory per group is fixed however many phones a device sees."""
    return (with_day(records).groupBy("device_mac", "day")
            .agg(F.approx_count_distinct(phone_key(F.col("phone_mac")), rsd).alias("phones"),
                 F.count(F.lit(1)).alias("records")))


def top_devices_by_volume(records: DataFrame, k: int = 10) -> DataFrame:
    """The k devices with most records. The ordered limit runs as a top-k in
    every task, so only k rows per task reach the final merge."""
    counts = records.groupBy("device_mac").agg(F.count(F.lit(1)).alias("records"))
    top = counts.orderBy(F.col("records").desc(), F.col("device_mac").asc()).limit(int(k))
    w = Window.orderBy(F.col("records").desc(), F.col("device_mac").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "device_mac", "records")


def device_first_last_seen(records: DataFrame) -> DataFrame:
    return (with_day(records).groupBy("device_mac")
            .agg(F.min("collect_time").alias("first_seen"), F.max("collect_time").alias("last_seen"),
                 F.count(F.lit(1)).alias("records"), F.count_distinct("day").alias("active_days"),
                 F.count_distinct("device_number").alias("device_numbers")))


def mail_type_daily_counts(records: DataFrame) -> DataFrame:
    mail_type = F.lower(F.regexp_replace(F.col("mail_type"), r"^\s+|\s+$", ""))
    return (with_day(records).where(F.col("record_type") == "mail")
            .groupBy("day", mail_type.alias("mail_type")).agg(F.count(F.lit(1)).alias("records")))


def keyword_overflow_report(records: DataFrame, specs: dict[str, RecordSpec],
                            limit: int = KEYWORD_COPY_LIMIT) -> DataFrame:
    """Per type and `text` field: records, values over the exact-copy limit
    (UTF-16 units) and the longest value. Fields are unpivoted so one
    aggregate covers every (type, field)."""
    pairs = []
    for t, spec in specs.items():
        for f in spec.fields:
            if f.search_kind == "text":
                pairs.append((t, f.name))
    by_type = {t: [n for tt, n in pairs if tt == t] for t in specs}
    # One struct per (field, value) for the fields of the record's own type.
    arrays = None
    for t, fields in by_type.items():
        arr = F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("value")) for n in fields])
        arrays = F.when(F.col("record_type") == t, arr) if arrays is None else arrays.when(F.col("record_type") == t, arr)
    exploded = records.select("record_type", F.inline(arrays))
    lengths = exploded.select("record_type", "field", utf16_length(F.col("value")).alias("len"))
    out = lengths.groupBy("record_type", "field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("len") > limit, 1)).alias("over_limit"),
        F.coalesce(F.max("len"), F.lit(0)).cast("int").alias("max_length"),
    )
    return out


def ingest_lag_quantiles(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of rksj - collect_time per type. The
    percentile sketch returns values present in the data with a rank error
    of about 1/accuracy of the count."""
    lag = (F.col("rksj") - F.col("collect_time")).alias("lag")
    q = records.where(F.col("rksj").isNotNull()).select("record_type", lag).groupBy("record_type").agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("q"),
        F.max("lag").alias("max_lag"),
    )
    return q.select("record_type", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99"), "max_lag")


def device_number_conflicts(records: DataFrame) -> DataFrame:
    per_number = records.groupBy("device_mac", "device_number").agg(F.count(F.lit(1)).alias("n"))
    return (per_number.groupBy("device_mac")
            .agg(F.count(F.lit(1)).alias("numbers"),
                 F.min(F.struct((-F.col("n")).alias("neg"), F.col("device_number").alias("num"))).alias("main"),
                 F.sum("n").alias("total"))
            .where(F.col("numbers") >= 2)
            .select("device_mac", "numbers", F.col("main.num").alias("main_number"),
                    ((-F.col("main.neg")) / F.col("total")).cast("double").alias("main_share")))


def new_phones_per_day(records: DataFrame) -> DataFrame:
    """Phones per day and phones seen for the first time that day. Each
    phone's first day is one aggregate; the daily counts are a second."""
    seen = (with_day(records).select(phone_key(F.col("phone_mac")).alias("phone"), "day")
            .where(F.col("phone").isNotNull()).distinct())
    first = seen.groupBy("phone").agg(F.min("day").alias("first_day"))
    return (seen.join(first, "phone")
            .groupBy("day").agg(F.count(F.lit(1)).alias("phones"),
                                F.count(F.when(F.col("day") == F.col("first_day"), 1)).alias("new_phones")))


def late_arrival_report(records: DataFrame) -> DataFrame:
    arrival = local_date(F.col("rksj"))
    late = records.where(F.col("rksj").isNotNull()).select(
        "record_type", "collect_date", arrival.alias("arrival_date")
    ).where(F.col("arrival_date") > F.col("collect_date"))
    return late.groupBy("record_type", "collect_date", "arrival_date").agg(
        F.count(F.lit(1)).alias("records")
    ).select("record_type", "collect_date", "arrival_date",
             F.datediff("arrival_date", "collect_date").cast("int").alias("days_late"), "records")


def event_time_consistency(records: DataFrame, specs: dict[str, RecordSpec]) -> DataFrame:
    """For each type's secondary time fields (its long fields other than the
    event and ingest times): nulls, values after collection, values more than
    a day before it, and the largest lead."""
    pairs = [(t, f.name) for t, s in specs.items() for f in s.fields
             if f.type_name == "long" and f.name not in ("collect_time", "rksj")]
    arrays = None
    for t in specs:
        fields = [n for tt, n in pairs if tt == t]
        arr = F.array(*[F.struct(F.lit(n).alias("time_field"), F.col(n).alias("v")) for n in fields])
        arrays = F.when(F.col("record_type") == t, arr) if arrays is None else arrays.when(F.col("record_type") == t, arr)
    rows = records.select("record_type", "collect_time", F.inline(arrays))
    ct = F.col("collect_time")
    return rows.groupBy("record_type", "time_field").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("v").isNull(), 1)).alias("null_values"),
        F.count(F.when(F.col("v") > ct, 1)).alias("after_collect"),
        F.count(F.when(F.col("v") < ct - SECONDS_PER_DAY, 1)).alias("day_before"),
        F.max(F.col("v") - ct).alias("max_ahead"),
    )


def coordinate_quality_report(records: DataFrame) -> DataFrame:
    lat, lon = F.col("latitude"), F.col("longitude")
    out = ~lat.between(-90, 90) | ~lon.between(-180, 180)
    zero = (lat == 0) & (lon == 0)
    return records.groupBy("device_mac").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(out, 1)).alias("out_of_range"),
        F.count(F.when(~out & zero, 1)).alias("zero_point"),
        F.count(F.when(~out & ~zero, 1)).alias("valid"),
    )


def _format_audit(records: DataFrame, fields, classify) -> DataFrame:
    arr = F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).alias("value")) for n in fields])
    rows = records.select(F.inline(arr)).select("field", classify(F.col("value")).alias("format_class"), "value")
    return rows.groupBy("field", "format_class").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("value").alias("distinct_values")
    )


def mac_format_audit(records: DataFrame) -> DataFrame:
    return _format_audit(records, ["phone_mac", "device_mac"], mac_format_class)


def identifier_format_audit(records: DataFrame) -> DataFrame:
    return _format_audit(records, ["imei", "imsi"], handset_id_class)


def daily_partition_manifest(records: DataFrame) -> DataFrame:
    """Stored rows per type and date with id counts and time bounds."""
    late = F.col("rksj") - F.col("collect_time") > SECONDS_PER_DAY
    return records.groupBy(
        "record_type", F.year("collect_date").alias("year"), F.month("collect_date").alias("month"),
        F.dayofmonth("collect_date").alias("day"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("collect_time").alias("min_collect_time"),
        F.max("collect_time").alias("max_collect_time"),
        F.max("rksj").alias("max_rksj"),
        F.count(F.when(late, 1)).alias("late_rows"),
    )


def distinct_collect_dates(records: DataFrame) -> DataFrame:
    dates = records.select("record_type", F.date_format("collect_date", "yyyyMMdd").alias("d")).distinct()
    return dates.groupBy("record_type").agg(F.sort_array(F.collect_list("d")).alias("dates"))


def reject_summary(judged: DataFrame) -> DataFrame:
    rejected = judged.where(F.col("reject_reason").isNotNull())
    return rejected.groupBy(
        "topic", timestamp_local_date(F.col("timestamp")).alias("arrival_date"), "reject_reason", "claimed_type"
    ).agg(F.count(F.lit(1)).alias("messages"))


def topic_partition_balance(messages: DataFrame) -> DataFrame:
    per = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("tombstones"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"),
    )
    # One row per topic partition: the window sees a handful of rows per topic.
    total = F.sum("messages").over(Window.partitionBy("topic"))
    return per.withColumn("share", (F.col("messages") / total).cast("double"))


def schema_drift_report(judged: DataFrame, specs: dict[str, RecordSpec]) -> DataFrame:
    """Keys added or omitted relative to the type's declared names, for
    every message that decodes to an object of a registered type."""
    claimed = F.col("env")["table"]
    keys = F.col("keys")
    names = None
    for t, s in specs.items():
        arr = F.array(*map(F.lit, s.names))
        names = F.when(claimed == t, arr) if names is None else names.when(claimed == t, arr)
    typed = judged.where(F.col("env").isNotNull() & claimed.isin(list(specs))).select(
        claimed.alias("record_type"), keys.alias("keys"), names.alias("names")
    )
    extra = typed.select("record_type", F.explode(F.array_except("keys", "names")).alias("field"),
                         F.lit("extra").alias("drift"))
    missing = typed.select("record_type", F.explode(F.array_except("names", "keys")).alias("field"),
                           F.lit("missing").alias("drift"))
    return extra.unionByName(missing).groupBy("record_type", "field", "drift").agg(
        F.count(F.lit(1)).alias("messages")
    )


def redelivered_messages(messages: DataFrame) -> DataFrame:
    """Ids seen in two or more messages of a topic, whatever else is wrong
    with those messages."""
    value = F.col("value")
    found = F.from_json(value.cast("string"), "id variant", {"allowSingleQuotes": "false"})["id"]
    with_id = (messages.where(is_flat_object(value) | is_one_object(value))
               .select("topic", "partition", "offset", "value", "timestamp", found.alias("found_id"))
               .where(F.schema_of_variant("found_id") == "STRING")
               .withColumn("id", F.variant_get("found_id", "$", "string")))
    return (with_id.groupBy("topic", "id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("partition", "offset")).alias("first"),
        (F.min("value") == F.max("value")).alias("identical"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    ).where(F.col("copies") >= 2)
        .select("topic", "id", "copies", F.col("first.partition").alias("first_partition"),
                F.col("first.offset").alias("first_offset"), "identical", "first_seen", "last_seen"))
