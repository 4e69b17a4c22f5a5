"""Shared inputs of the topic jobs: messages, specs, judged messages and
typed records, read from a folder of Parquet tables (a topic table with a
message broker's columns and the record_fields spec table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.topic_records import accepted_records, first_delivery_by_column, judge_messages, select_topics
from ..session import read_table
from ..spec import RecordSpec, specs_from_table

DEFAULT_TOPICS = ("records",)


def topic_messages(spark: SparkSession, tables_dir: str, topics=None) -> DataFrame:
    return select_topics(read_table(spark, tables_dir, "record_topic"), topics)


def record_specs(spark: SparkSession, tables_dir: str) -> dict[str, RecordSpec]:
    """The record specs that the folder's spec table holds now."""
    return specs_from_table(read_table(spark, tables_dir, "record_fields"))


def judged_messages(spark: SparkSession, tables_dir: str, topics=DEFAULT_TOPICS,
                    specs: dict[str, RecordSpec] | None = None) -> DataFrame:
    specs = specs or record_specs(spark, tables_dir)
    return judge_messages(topic_messages(spark, tables_dir, topics), specs)


def topic_records(spark: SparkSession, tables_dir: str, topics=DEFAULT_TOPICS,
                  specs: dict[str, RecordSpec] | None = None) -> DataFrame:
    """Accepted, typed records; redeliveries included."""
    specs = specs or record_specs(spark, tables_dir)
    return accepted_records(judged_messages(spark, tables_dir, topics, specs), specs)


def unique_records(spark: SparkSession, tables_dir: str, topics=DEFAULT_TOPICS,
                   specs: dict[str, RecordSpec] | None = None) -> DataFrame:
    """Accepted, typed records, one per id (lowest partition, offset kept)."""
    return first_delivery_by_column(topic_records(spark, tables_dir, topics, specs))
