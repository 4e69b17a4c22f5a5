"""Jobs over a drop-folder inventory: a file table (file_path, size_bytes,
modified_at, line_ending, final_newline) and a line table (file_path,
line_no, line), as a folder scanner or an upstream agent records them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import drop_reports as r
from ..session import read_table
from ..spec import PRESETS, RecordSpec


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "drop_lines")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "drop_files")


def validate_drop_folder(spark: SparkSession, tables_dir: str, specs: dict[str, RecordSpec] = PRESETS,
                         suffixes=("txt",)) -> DataFrame:
    """Dry run: per file, lines that would be accepted and rejected per
    reason. Nothing is written."""
    judged = r.judged_inventory_lines(_lines(spark, tables_dir), specs, suffixes)
    return r.validate_files(_files(spark, tables_dir), judged, suffixes)


def site_daily_volume(spark: SparkSession, tables_dir: str, specs: dict[str, RecordSpec] = PRESETS,
                      suffixes=("txt",)) -> DataFrame:
    return r.site_daily_volume(r.judged_inventory_lines(_lines(spark, tables_dir), specs, suffixes))


def duplicate_lines_report(spark: SparkSession, tables_dir: str, specs: dict[str, RecordSpec] = PRESETS,
                           suffixes=("txt",)) -> DataFrame:
    return r.duplicate_lines(r.judged_inventory_lines(_lines(spark, tables_dir), specs, suffixes))


def identical_file_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return r.identical_files(_files(spark, tables_dir), _lines(spark, tables_dir))


def file_arrival_profile(spark: SparkSession, tables_dir: str, suffixes=("txt",)) -> DataFrame:
    return r.file_arrival_profile(_files(spark, tables_dir), suffixes)
