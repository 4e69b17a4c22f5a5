"""Reports over drop-folder inventories: lines judged per file, volumes per
site, repeated lines and byte-identical files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.time import timestamp_local_date, timestamp_local_hour_text
from ..spec import RecordSpec
from .landing import LINE_REJECT_REASONS, judge_lines
from ..functions.parse import event_seconds, record_type_from_name
from ..functions.time import local_date


def file_name(path) -> F.Column:
    return F.element_at(F.split(path, "/"), -1)


def site_of(path) -> F.Column:
    return F.substring_index(path, "/", 1)


def has_suffix(path, suffixes=("txt",)) -> F.Column:
    cond = None
    for s in suffixes:
        c = path.endswith("." + s.lstrip("."))
        cond = c if cond is None else cond | c
    return cond


def judged_inventory_lines(lines: DataFrame, specs: dict[str, RecordSpec], suffixes=("txt",)) -> DataFrame:
    """Lines of files with a listed suffix, judged as a landing would."""
    return judge_lines(
        lines.where(has_suffix(F.col("file_path"), suffixes))
             .select("file_path", file_name(F.col("file_path")).alias("filename"), "line"),
        specs)


def validate_files(files: DataFrame, judged: DataFrame, suffixes=("txt",)) -> DataFrame:
    """Per file: lines, accepted lines and lines per reject reason; files
    without lines count zeros. Lines are aggregated per file first, so the
    join to the file list sees one row per file."""
    counts = judged.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("accepted"),
        *[F.count(F.when(F.col("reject_reason") == r, 1)).alias(r) for r in LINE_REJECT_REASONS],
    )
    listed = files.where(has_suffix(F.col("file_path"), suffixes)).select("file_path")
    out = listed.join(counts, "file_path", "left")
    name = file_name(F.col("file_path"))
    return out.select(
        "file_path", name.alias("filename"), record_type_from_name(name).alias("record_type"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("lines", "accepted", *LINE_REJECT_REASONS)])


def accepted_event_day(judged: DataFrame, specs: dict[str, RecordSpec]) -> F.Column:
    """UTC+8 day of an accepted line's collect_time (from its fields map)."""
    return local_date(event_seconds(F.col("fields")["collect_time"]))


def site_daily_volume(judged: DataFrame) -> DataFrame:
    acc = judged.where(F.col("reject_reason").isNull())
    return acc.groupBy(site_of(F.col("file_path")).alias("site"),
                       local_date(event_seconds(F.col("fields")["collect_time"])).alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_path").alias("files"))


def duplicate_lines(judged: DataFrame) -> DataFrame:
    acc = judged.where(F.col("reject_reason").isNull())
    return (acc.groupBy("line").agg(F.count(F.lit(1)).alias("occurrences"),
                                    F.count_distinct("file_path").alias("files"))
            .where(F.col("occurrences") >= 2))


def identical_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Files with the same lines in the same order, the same line ending and
    the same final-newline flag, grouped. Each file is reduced to a
    fingerprint (line count, byte count and two order-aware 64-bit hashes
    combined with XOR, which aggregates per task), so no file's content is
    gathered in one place; files are then grouped by fingerprint."""
    h1 = F.xxhash64(F.col("line_no"), F.col("line"))
    h2 = F.xxhash64(F.lit("second"), F.col("line"), F.col("line_no"))
    prints = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("line")).alias("bytes"),
        F.bit_xor(h1).alias("h1"), F.bit_xor(h2).alias("h2"),
        F.min("line_no").alias("first_no"), F.max("line_no").alias("last_no"))
    keyed = prints.join(files.select("file_path", "line_ending", "final_newline"), "file_path")
    key = ["n", "bytes", "h1", "h2", "first_no", "last_no", "line_ending", "final_newline"]
    groups = keyed.groupBy(*key).agg(F.min("file_path").alias("group_first"),
                                     F.count(F.lit(1)).alias("group_size")).where(F.col("group_size") >= 2)
    return keyed.join(groups, key).select("file_path", "group_first", "group_size")


def file_arrival_profile(files: DataFrame, suffixes=("txt",)) -> DataFrame:
    f = files.where(has_suffix(F.col("file_path"), suffixes))
    return f.groupBy(site_of(F.col("file_path")).alias("site"),
                     timestamp_local_hour_text(F.col("modified_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("size_bytes") == 0, 1)).alias("empty_files"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
        F.max("size_bytes").cast("bigint").alias("max_bytes"))
