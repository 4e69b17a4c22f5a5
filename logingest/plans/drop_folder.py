"""Jobs that start from a drop folder of text files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.landing import (
    land_drop_folder,
    landed,
    quarantine_lines,
    read_accepted,
    write_landing,
)
from ..operators.warehouse import (
    append_partitioned,
    create_database,
    create_record_tables,
    read_table,
    register_partitions,
    run_concurrently,
    typed_columns,
    with_date_partitions,
)
from ..operators.envelope import encode_envelopes
from ..sources.drop_folder import read_drop_folder
from ..spec import PRESETS, RecordSpec
from ..streaming.topic_source import write_topic_batch


def land_drop_files(spark: SparkSession, drop_root: str, out_dir: str,
                    specs: dict[str, RecordSpec] = PRESETS, suffixes=("txt",),
                    rksj: int | None = None) -> DataFrame:
    """Read every file of the drop folder, judge and stamp each line, and
    write accepted and rejected lines under `out_dir`. Returns the written
    rows: file_path, filename, record_type, line, reject_reason, fields, id,
    rksj."""
    lines = read_drop_folder(spark, drop_root, suffixes)
    return land_drop_folder(spark, lines, out_dir, specs, rksj)


def _stored_values(accepted: DataFrame):
    """Map of every stored column's text: the landed fields plus the columns
    the loader adds."""
    added = F.create_map(
        F.lit("rksj"), F.col("rksj").cast("string"),
        F.lit("id"), F.col("id"),
        F.lit("table"), F.col("record_type"),
        F.lit("filename"), F.col("filename"),
        F.lit("absolute_filename"), F.col("file_path"),
    )
    return F.map_concat(F.col("fields"), added)


def typed_landed_rows(accepted: DataFrame, spec: RecordSpec) -> DataFrame:
    """Accepted landed lines of one type as stored rows with date partitions."""
    values = accepted.where(F.col("record_type") == spec.name).select(_stored_values(accepted).alias("v"))
    rows = values.select(*typed_columns(spec, "v"))
    return with_date_partitions(rows)


def load_landing_to_tables(spark: SparkSession, landing_dir: str, specs: dict[str, RecordSpec],
                           table_root: str, database: str) -> dict[str, str]:
    """Append the accepted lines of a landing to one table per type and
    register the partitions written. One write per type."""
    create_database(spark, database, f"{table_root.rstrip('/')}/_database")
    tables = create_record_tables(spark, specs, table_root, database)
    accepted = read_accepted(spark, landing_dir)

    def load(t: str, spec: RecordSpec):
        def step():
            append_partitioned(typed_landed_rows(accepted, spec), f"{table_root.rstrip('/')}/{t}")
            register_partitions(spark, tables[t])
        return step

    run_concurrently((load(t, spec) for t, spec in specs.items()), spark)
    return tables


def load_drop_files_to_tables(spark: SparkSession, drop_root: str, work_dir: str,
                              record_type: str = "qq", specs: dict[str, RecordSpec] = PRESETS,
                              suffixes=("txt",), rksj: int | None = None,
                              database: str | None = None) -> DataFrame:
    """Drop folder to one type's typed table: land every line (ids fixed,
    rejects set aside), create the type's table, append its accepted lines
    partitioned by UTC+8 date, register the partitions; returns the table."""
    base = work_dir.rstrip("/")
    write_landing(landed(read_drop_folder(spark, drop_root, suffixes), specs, rksj), f"{base}/landing")
    database = database or f"ingest_{uuid.uuid4().hex[:10]}"
    tables = load_landing_to_tables(spark, f"{base}/landing", {record_type: specs[record_type]},
                                    f"{base}/tables", database)
    return read_table(spark, tables[record_type])


def valid_records_per_type_day(spark: SparkSession, drop_root: str, work_dir: str,
                               specs: dict[str, RecordSpec] = PRESETS, suffixes=("txt",),
                               rksj: int | None = None, database: str | None = None) -> DataFrame:
    """Valid records per type and UTC+8 collection day, end to end: land the
    folder, load the typed tables, and count stored rows per partition."""
    base = work_dir.rstrip("/")
    write_landing(landed(read_drop_folder(spark, drop_root, suffixes), specs, rksj), f"{base}/landing")
    database = database or f"ingest_{uuid.uuid4().hex[:10]}"
    tables = load_landing_to_tables(spark, f"{base}/landing", specs, f"{base}/tables", database)
    counts = None
    for t, table in tables.items():
        # Grouping on partition columns only: the scan reads no data columns.
        c = read_table(spark, table).groupBy("year", "month", "day").count().select(
            F.lit(t).alias("record_type"),
            F.format_string("%04d%02d%02d", "year", "month", "day").alias("collect_date"),
            F.col("count").alias("n_rows"),
        )
        counts = c if counts is None else counts.unionByName(c)
    return counts


def quarantine_bad_lines(spark: SparkSession, drop_root: str, fail_dir: str,
                         specs: dict[str, RecordSpec] = PRESETS, suffixes=("txt",)) -> DataFrame:
    """Write every rejected line, unchanged, with its reason and source path
    under `fail_dir`, and return what the quarantine holds."""
    return quarantine_lines(spark, read_drop_folder(spark, drop_root, suffixes), fail_dir, specs)


def publish_envelopes(spark: SparkSession, drop_root: str, work_dir: str, topic: str = "records",
                      specs: dict[str, RecordSpec] = PRESETS, suffixes=("txt",),
                      rksj: int | None = None) -> DataFrame:
    """Land the drop folder, then publish each accepted row as a flat JSON
    envelope of strings with no key (to a folder of message files here).
    Rejected lines are never published. Returns the published messages."""
    base = work_dir.rstrip("/")
    rows = land_drop_files(spark, drop_root, f"{base}/landing", specs, suffixes, rksj)
    write_topic_batch(encode_envelopes(rows), f"{base}/topic", topic)
    return spark.read.parquet(f"{base}/topic").select("topic", "key", "value")
