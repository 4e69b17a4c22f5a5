"""Upkeep of stored record tables, given as {record type: table name}."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.landing import judge_lines, stamp
from ..operators.partition_rewrite import TARGET_BYTES, compact_table, stored_dates
from ..operators.second_judgement import judge_again
from ..operators.topic_records import judge_messages
from ..operators.warehouse import add_columns, run_concurrently, typed_columns, with_date_partitions
from ..spec import RecordSpec, with_optional_fields
from .drop_folder import typed_landed_rows

# File types that some collectors write in capitals.
TYPE_ALIASES = {"QQ": "qq", "WECHAT": "wechat", "MAIL": "mail"}


def compact_partitions(spark: SparkSession, tables: dict[str, str], target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files that frequent loads leave in date partitions, into
    as few of about `target_bytes` as each partition needs.

    Returns one row per type and date: rows, and the number of files that readers
    used before and use now."""
    def compact(record_type: str, table: str):
        def step() -> list[tuple[str, dt.date, int, int, int]]:
            before = {d.date: d.files for d in stored_dates(spark, table)}
            compact_table(spark, table, target_bytes)
            return [(record_type, d.date, d.rows, before[d.date], d.files) for d in stored_dates(spark, table)]
        return step

    found = run_concurrently((compact(*item) for item in tables.items()), spark)
    return spark.createDataFrame([row for rows in found for row in rows],
                                 "record_type string, collect_date date, rows bigint, files_before bigint, files_after bigint")


def add_record_fields(spark: SparkSession, tables: dict[str, str], specs: dict[str, RecordSpec], rejects: str, log_dir: str,
                      fields=("collect_date",)) -> DataFrame:
    """Declare further optional text fields for all record types, add them to
    the existing tables, and load the messages that were rejected for carrying
    them. Stored files stay as they are, and their rows read null there.

    `rejects` is the table of rejected messages. Returns the messages judged again:
    topic, partition, offset, record_type, id, reject_reason, and the struct `env`
    of all field texts."""
    specs = with_optional_fields(specs, fields)
    for record_type, table in tables.items():
        add_columns(spark, table, specs[record_type])
    return judge_again(
        spark, rejects, lambda messages: judge_messages(messages, specs),
        lambda accepted, spec: with_date_partitions(accepted.select(*typed_columns(spec, "env"))), specs, tables, log_dir)


def reload_quarantined_lines(spark: SparkSession, tables: dict[str, str], specs: dict[str, RecordSpec], quarantine: str,
                             log_dir: str, type_aliases: dict[str, str] = TYPE_ALIASES, rksj: int | None = None) -> DataFrame:
    """Judge the drop-file lines of the table `quarantine` again, with some file
    types read as others. Lines now valid get an id and an ingest time and move
    to their type's table; the others stay in quarantine with their new reason.

    Returns one row per line that was in quarantine: file_path, line, old_reason,
    record_type and new_reason (null if loaded)."""
    def judge(lines: DataFrame) -> DataFrame:
        named = lines.withColumn("filename", F.substring_index("file_path", "/", -1))
        return stamp(judge_lines(named, specs, type_aliases), rksj)

    judged = judge_again(spark, quarantine, judge, typed_landed_rows, specs, tables, log_dir)
    return judged.select("file_path", "line", "old_reason", "record_type", F.col("reject_reason").alias("new_reason"))
