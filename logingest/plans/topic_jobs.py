"""Jobs over the record topic: the main load into typed tables, and the
reports, audits and exports built on accepted records.

Every job takes the folder holding the topic and spec tables (`tables_dir`)
plus its own parameters; jobs that write take a work folder for their
outputs and a catalog database name for their tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import local_date
from ..operators import reports
from ..operators.activity import device_activity_sessions as _sessions
from ..operators.activity import device_silence_gaps as _gaps
from ..operators.activity import silence_within_data
from ..operators.location import colocated_groups, device_points, estimate_locations
from ..operators.merge import merge_by_key
from ..operators.search import check_search_kinds, documents, ensure_index_mappings, mapping_rows
from ..operators.reconcile import compare_envelopes, first_envelopes
from ..operators.second_judgement import reject_table
from ..operators.sketches import heavy_hitters
from ..operators.topic_records import first_delivery, judge_messages
from ..operators.volume_models import daily_counts, forecast_daily_volume, volume_anomalies
from ..operators.warehouse import (
    add_partitions,
    append_partitioned,
    create_database,
    create_record_tables as _create_tables,
    list_partitions,
    quote_ident,
    read_one_date,
    read_table,
    register_partitions,
    run_concurrently,
    typed_columns,
    with_date_partitions,
)
from ..session import new_work_dir, read_table as read_parquet_table, work_root
from ..spec import PARTITION_COLUMNS, RecordSpec
from .maintenance_jobs import add_record_fields
from .topic_sources import (
    DEFAULT_TOPICS,
    judged_messages,
    record_specs,
    topic_messages,
    topic_records,
    unique_records,
)

OUTCOME_COLUMNS = ("topic", "partition", "offset", "record_type", "id", "collect_date", "reject_reason")


def _database(database: str | None) -> str:
    return database or f"ingest_{uuid.uuid4().hex[:10]}"


# ---------------------------------------------------------------- main load

def written_dates(rows: DataFrame) -> list[dict]:
    """The date partitions that rows belong to, at most a few per day of data."""
    return [row.asDict() for row in rows.select(*PARTITION_COLUMNS).distinct().collect()]


def write_typed_tables(spark: SparkSession, judged: DataFrame, specs: dict[str, RecordSpec],
                       table_root: str, database: str) -> dict[str, str]:
    """Create each type's table if absent, append its accepted rows
    partitioned by UTC+8 date, and register the partitions written."""
    create_database(spark, database, f"{table_root.rstrip('/')}/_database")
    tables = _create_tables(spark, specs, table_root, database)
    accepted = judged.where(F.col("reject_reason").isNull())

    def load(t: str, spec: RecordSpec):
        def step():
            rows = accepted.where(F.col("record_type") == t).select(*typed_columns(spec, "env"))
            rows = with_date_partitions(rows)
            append_partitioned(rows, f"{table_root.rstrip('/')}/{t}")
            add_partitions(spark, tables[t], written_dates(rows))
        return step

    run_concurrently((load(t, spec) for t, spec in specs.items()), spark)
    return tables


def write_rejects(judged: DataFrame, reject_dir: str) -> None:
    """Rejected messages with their raw value, position and reason."""
    judged.where(F.col("reject_reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "value", "reject_reason"
    ).write.mode("append").parquet(reject_dir)


def load_topic(spark: SparkSession, tables_dir: str, work_dir: str | None = None, topics=DEFAULT_TOPICS,
               database: str | None = None, judged_dir: str | None = None) -> tuple[DataFrame, dict[str, str]]:
    """The main load. Messages are decoded and judged once, and written to
    `judged_dir` (by default in the work folder); the typed tables, the rejects
    and the outcome are all made from that. Returns (per-message outcome, tables
    by type); once the outcome is no longer read, the judged messages can go."""
    work_dir = (work_dir or new_work_dir(spark, "load")).rstrip("/")
    specs = record_specs(spark, tables_dir)
    judged = store_once(judged_messages(spark, tables_dir, topics, specs), judged_dir or f"{work_dir}/judged-{uuid.uuid4().hex[:12]}")
    tables = write_typed_tables(spark, judged, specs, f"{work_dir}/tables", _database(database))
    write_rejects(judged, f"{work_dir}/rejects")
    return judged.select(*OUTCOME_COLUMNS), tables


def store_once(df: DataFrame, path: str) -> DataFrame:
    """Write a result and return it as read back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def load_topic_to_tables(spark: SparkSession, tables_dir: str, work_dir: str | None = None, topics=DEFAULT_TOPICS,
                         database: str | None = None) -> DataFrame:
    """Load the topic into typed, date-partitioned tables and return one row
    per message: topic, partition, offset, record_type, id, collect_date,
    reject_reason."""
    return load_topic(spark, tables_dir, work_dir, topics, database)[0]


def create_record_tables(spark: SparkSession, tables_dir: str, table_root: str | None = None,
                         database: str | None = None) -> DataFrame:
    """Create one table per record type from the spec table (a spec with an
    unknown type name creates nothing) and list their columns back from the
    catalog."""
    db = _database(database)
    table_root = table_root or new_work_dir(spark, "tables")
    create_database(spark, db, f"{table_root.rstrip('/')}/_database")
    tables = _create_tables(spark, record_specs(spark, tables_dir), table_root, db)
    rows = []
    for t, ident in tables.items():
        for i, c in enumerate(spark.catalog.listColumns(f"{db}.{t}")):
            rows.append((t, i + 1, c.name, c.dataType, bool(c.isPartition)))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, partition_column boolean")


def register_date_partitions(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                             database: str | None = None) -> DataFrame:
    """After the main load: the partitions the catalog lists per table.
    Registering again is a no-op."""
    _, tables = load_topic(spark, tables_dir, work_dir, database=database)
    out = None
    for t, ident in tables.items():
        register_partitions(spark, ident)  # idempotent
        p = list_partitions(spark, ident).select(F.lit(t).alias("table_name"), *PARTITION_COLUMNS, "location")
        out = p if out is None else out.unionByName(p)
    return out


def read_stored_table(spark: SparkSession, tables_dir: str, work_dir: str | None = None, record_type: str = "wechat",
                      database: str | None = None) -> DataFrame:
    _, tables = load_topic(spark, tables_dir, work_dir, database=database)
    return read_table(spark, tables[record_type])


def read_one_collect_date(spark: SparkSession, tables_dir: str, work_dir: str | None = None, record_type: str = "qq",
                          date: str = "2024-03-15", database: str | None = None) -> DataFrame:
    _, tables = load_topic(spark, tables_dir, work_dir, database=database)
    d = dt.date.fromisoformat(date)
    return read_one_date(spark, tables[record_type], d.year, d.month, d.day)


def replace_dates(spark: SparkSession, table: str, rows: DataFrame, lo: dt.date, hi: dt.date) -> None:
    """Make `rows` all that the table has from `lo` to `hi`."""
    dates = written_dates(rows)
    for old in list_partitions(spark, table).collect():
        date = {name: old[name] for name in PARTITION_COLUMNS}
        if lo <= dt.date(*date.values()) <= hi and date not in dates:
            # Overwriting with no rows removes the date's files as well.
            named = ", ".join(f"{name}={value}" for name, value in date.items())
            spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({named}) SELECT * FROM {{none}}",
                      none=rows.drop(*PARTITION_COLUMNS).limit(0))
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({named})")
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first().data_type
    (rows.hint("rebalance", *PARTITION_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*PARTITION_COLUMNS).parquet(location))
    add_partitions(spark, table, dates)


def reload_dates_idempotent(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                            from_date: str = "2024-03-10", to_date: str = "2024-03-12",
                            runs: int = 2, database: str | None = None) -> DataFrame:
    """Backfill: after the main load, replace the date partitions in
    [from_date, to_date] with the accepted messages collected on those dates,
    `runs` times. Other dates are untouched and a rerun changes nothing; a date
    in the range without accepted messages is emptied and no longer listed.
    Each run decodes the topic once. Returns stored rows per type and date."""
    specs = record_specs(spark, tables_dir)
    work_dir = (work_dir or new_work_dir(spark, "reload")).rstrip("/")
    _, tables = load_topic(spark, tables_dir, work_dir, database=database)
    lo, hi = dt.date.fromisoformat(from_date), dt.date.fromisoformat(to_date)
    for _ in range(runs):
        accepted = judged_messages(spark, tables_dir, DEFAULT_TOPICS, specs).where(
            F.col("reject_reason").isNull() & F.col("collect_date").between(F.lit(lo), F.lit(hi)))
        accepted = store_once(accepted.select("record_type", "env"), f"{work_dir}/reload-{uuid.uuid4().hex[:12]}")
        for t, spec in specs.items():
            rows = with_date_partitions(accepted.where(F.col("record_type") == t).select(*typed_columns(spec, "env")))
            replace_dates(spark, tables[t], rows, lo, hi)
    out = None
    for t, ident in tables.items():
        c = read_table(spark, ident).groupBy(*PARTITION_COLUMNS).count().select(
            F.lit(t).alias("record_type"),
            F.make_date("year", "month", "day").alias("collect_date"), F.col("count").alias("rows"))
        out = c if out is None else out.unionByName(c)
    return out


def evolve_record_tables(spark: SparkSession, tables_dir: str, fields=("collect_date",), work_dir: str | None = None,
                         database: str | None = None) -> DataFrame:
    """After the main load, add optional text fields to the record tables and
    load the messages that were rejected for carrying them.

    Returns one row per stored message: its position, record_type, id, the text
    of each added field (null if absent), and whether it was loaded afterwards."""
    work_dir, database = (work_dir or new_work_dir(spark, "evolve")).rstrip("/"), _database(database)
    outcome, tables = load_topic(spark, tables_dir, work_dir, database=database)
    rejects = reject_table(spark, database, "rejected_messages", f"{work_dir}/rejects")
    again = add_record_fields(spark, tables, record_specs(spark, tables_dir), rejects, f"{work_dir}/reload", fields)
    stored = ["topic", "partition", "offset", "record_type", "id"]
    first = outcome.where("reject_reason IS NULL").select(*stored, *[F.lit(None).cast("string").alias(f) for f in fields],
                                                          F.lit(False).alias("reloaded"))
    return first.unionByName(again.where("reject_reason IS NULL").select(
        *stored, *[F.col("env")[f].alias(f) for f in fields], F.lit(True).alias("reloaded")))


# ---------------------------------------------------------------- reports

def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per topic, arrival date (UTC+8), reason and claimed type."""
    return reports.reject_summary(judged_messages(spark, tables_dir, topics=None))


def distinct_collect_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per record type, the sorted distinct UTC+8 collection dates (yyyyMMdd)
    among accepted records of the topic."""
    return reports.distinct_collect_dates(topic_records(spark, tables_dir))


def daily_partition_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type and collection date: stored rows, distinct ids, collect_time
    bounds, latest rksj and rows ingested over a day late, to audit
    partitions after loads."""
    return reports.daily_partition_manifest(topic_records(spark, tables_dir))


def hourly_volume_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and distinct devices per type and UTC+8 collection hour (one record per id)."""
    return reports.hourly_volume_by_type(unique_records(spark, tables_dir))


def device_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per device and UTC+8 day, split by type (one record per id)."""
    return reports.device_daily_activity(unique_records(spark, tables_dir))


def distinct_phones_per_device_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct phones (MAC lower-cased, `:` as `-`, empty ignored) and
    records per device and day."""
    return reports.distinct_phones_per_device_day(unique_records(spark, tables_dir))


def approx_distinct_phones_per_device_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct phones per device and day, for fleets
    too large to count exactly; records stay exact."""
    return reports.approx_distinct_phones_per_device_day(unique_records(spark, tables_dir))


def top_devices_by_volume(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k devices with most records, ranked (ties by device_mac)."""
    return reports.top_devices_by_volume(unique_records(spark, tables_dir), k)


def device_silence_gaps(spark: SparkSession, tables_dir: str, threshold: int = 21600) -> DataFrame:
    """Gaps longer than `threshold` seconds between consecutive distinct
    collection times of each device."""
    return _gaps(unique_records(spark, tables_dir), threshold)


def device_silence_gaps_with_calendar(spark: SparkSession, tables_dir: str, threshold: int = 21600) -> DataFrame:
    """Silences of each device longer than `threshold` seconds, including those
    before its first and after its last record, so that a device that stopped
    reporting shows up."""
    return silence_within_data(unique_records(spark, tables_dir), threshold)


def device_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: first and last collection time, records, active days and
    distinct device numbers."""
    return reports.device_first_last_seen(unique_records(spark, tables_dir))


def device_activity_sessions(spark: SparkSession, tables_dir: str, gap: int = 1800) -> DataFrame:
    """Sessions per device: a record more than `gap` seconds after the previous
    one starts a new session."""
    return _sessions(unique_records(spark, tables_dir), gap)


def mail_type_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mail records per UTC+8 day and normalised mail direction (trimmed, lower-cased)."""
    return reports.mail_type_daily_counts(unique_records(spark, tables_dir))


def keyword_overflow_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type and `text` field: how many values exceed the 256-unit exact-
    match copy limit, and the longest value (UTF-16 units)."""
    specs = record_specs(spark, tables_dir)
    return reports.keyword_overflow_report(unique_records(spark, tables_dir, specs=specs), specs)


def ingest_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 and exact maximum of ingest delay (rksj -
    collect_time) per type, to watch for late devices."""
    return reports.ingest_lag_quantiles(unique_records(spark, tables_dir))


def approx_heavy_devices(spark: SparkSession, tables_dir: str, phi: float = 0.05) -> DataFrame:
    """Devices holding at least a `phi` share of records, found with bounded-
    memory Misra-Gries summaries."""
    return heavy_hitters(unique_records(spark, tables_dir).select("device_mac"), "device_mac", phi)


def device_location_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's position: iterative trimmed mean of its plausible
    coordinates (radius 0.05 degrees, up to 20 rounds)."""
    work_root(spark)
    return estimate_locations(device_points(unique_records(spark, tables_dir)))


def colocated_device_groups(spark: SparkSession, tables_dir: str, radius: float = 0.002) -> DataFrame:
    """Groups of devices installed together: connected components of estimated
    positions at most `radius` degrees apart."""
    work_root(spark)
    positions = device_location_estimate(spark, tables_dir)
    return colocated_groups(positions, radius)


def forecast_device_daily_volume(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """Next-week daily record counts per device from the last four weeks."""
    daily = daily_counts(unique_records(spark, tables_dir)).persist()
    end = daily.agg(F.max("day")).first()[0]
    if end is None:
        return daily.select("device_mac", "day", F.lit(0.0).alias("forecast_records"),
                            F.lit(0).cast("bigint").alias("history_days")).limit(0)
    return forecast_daily_volume(daily, end, horizon)


def device_volume_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device-days whose count departs from the device's median day by more
    than 3.5 robust deviations."""
    return volume_anomalies(daily_counts(unique_records(spark, tables_dir)))


def device_number_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices reporting more than one device number, with the most frequent one and its share."""
    return reports.device_number_conflicts(unique_records(spark, tables_dir))


def topic_partition_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, tombstones, payload bytes and share per topic partition, to
    spot skewed producers."""
    return reports.topic_partition_balance(topic_messages(spark, tables_dir))


def new_phones_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC+8 day: distinct phones seen and phones seen for the first time."""
    return reports.new_phones_per_day(unique_records(spark, tables_dir))


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids delivered more than once on a topic: copies, first position, whether
    bytes are identical, first and last arrival."""
    return reports.redelivered_messages(topic_messages(spark, tables_dir))


def reconcile_replay(spark: SparkSession, tables_dir: str, from_date: str = "2024-03-10", to_date: str = "2024-03-14") -> DataFrame:
    """Compare the records of a replay with those first published and ingested
    on the same dates: which are missing, extra or changed, and in which fields.
    Texts are compared exactly, numbers as they were written."""
    specs = record_specs(spark, tables_dir)
    dates = dt.date.fromisoformat(from_date), dt.date.fromisoformat(to_date)
    replayed = judge_messages(read_parquet_table(spark, tables_dir, "replay_topic"), specs)
    return compare_envelopes(first_envelopes(judged_messages(spark, tables_dir, None, specs), *dates),
                             first_envelopes(replayed, *dates), specs)


def dedupe_topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One accepted record per id (the first delivery by partition, offset), with its copy count."""
    recs = topic_records(spark, tables_dir).select("id", "record_type", "partition", "offset", "collect_date")
    return first_delivery(recs).select("id", "record_type", "partition", "offset", "collect_date", "copies")


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records ingested on a later UTC+8 day than collected, by type,
    collection day and arrival day."""
    return reports.late_arrival_report(unique_records(spark, tables_dir))


def event_time_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per type and secondary time field: nulls, values after collection,
    values over a day before, and the largest lead."""
    specs = record_specs(spark, tables_dir)
    return reports.event_time_consistency(unique_records(spark, tables_dir, specs=specs), specs)


def coordinate_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device: records with impossible coordinates, placeholder (0, 0)
    points, and valid ones."""
    return reports.coordinate_quality_report(unique_records(spark, tables_dir))


def mac_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling classes of phone and device MAC addresses (empty, canonical,
    upper case, colon, other)."""
    return reports.mac_format_audit(unique_records(spark, tables_dir))


def identifier_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format classes of imei and imsi values (empty, all zero, 15 digits,
    other digit lengths, other)."""
    return reports.identifier_format_audit(unique_records(spark, tables_dir))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelope keys added or omitted relative to the type's declared fields,
    with message counts."""
    specs = record_specs(spark, tables_dir)
    return reports.schema_drift_report(judged_messages(spark, tables_dir, None, specs), specs)


# ---------------------------------------------------------------- merge and search

def upsert_records_by_id(spark: SparkSession, tables_dir: str, table_dir: str | None = None, runs: int = 1) -> DataFrame:
    """Merge accepted records into a table keyed by id, later messages in
    (timestamp, partition, offset) order replacing earlier ones."""
    table_dir = table_dir or new_work_dir(spark, "by_id")
    updates = topic_records(spark, tables_dir).select(
        "id", "record_type", "collect_date", F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"), F.col("timestamp").alias("source_timestamp"))
    merged = None
    for _ in range(runs):
        merged = merge_by_key(spark, table_dir, updates, "id",
                              ("source_timestamp", "source_partition", "source_offset"))
    return merged.select("id", "record_type", "collect_date", "source_partition", "source_offset")


def export_search_documents(spark: SparkSession, tables_dir: str, index_root: str | None = None,
                            topics=DEFAULT_TOPICS) -> DataFrame:
    """Accepted records as search documents, one index per type, upserted by
    id (the message with the highest partition, offset wins)."""
    index_root = index_root or new_work_dir(spark, "search")
    specs = record_specs(spark, tables_dir)
    ensure_index_mappings(spark, index_root, specs)
    docs = documents(topic_records(spark, tables_dir, topics, specs), specs, keep=("partition", "offset"))
    merged = merge_by_key(spark, f"{index_root.rstrip('/')}/documents", docs, ["index", "doc_id"],
                          ("partition", "offset"))
    return merged.select("index", "doc_id", "document")


def search_mappings_from_spec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each type's search field mapping from the spec table: kind, exact-match
    copy and its limit."""
    fields = read_parquet_table(spark, tables_dir, "record_fields")
    check_search_kinds(fields)
    return mapping_rows(fields)
