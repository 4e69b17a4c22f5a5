"""Keyed tables with upsert (merge by key) on plain Parquet.

Each merge writes a new version of the table (copy-on-write): the current
version and the updates are reduced to one row per key, the row that comes
last in the merge order winning. The reduction is one hash aggregate (a max
over a struct led by the order columns), so it pre-combines per task and a
hot key never gathers its rows in one place. A version becomes visible only
after it is fully written, when its number is appended to the table's log;
re-merging the same input writes an identical version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def _log_path(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/_versions"


def current_version(spark: SparkSession, table_dir: str) -> int:
    try:
        v = spark.read.text(_log_path(table_dir)).agg(F.max(F.col("value").cast("int"))).first()[0]
    except AnalysisException:
        return 0
    return int(v or 0)


def version_path(table_dir: str, version: int) -> str:
    return f"{table_dir.rstrip('/')}/v{version:08d}"


def read_keyed(spark: SparkSession, table_dir: str) -> DataFrame | None:
    v = current_version(spark, table_dir)
    return spark.read.parquet(version_path(table_dir, v)) if v else None


def reduce_by_key(rows: DataFrame, key, order: tuple[str, ...]) -> DataFrame:
    """One row per key (a column name or a list of them): the last in
    `order` (ties: the largest row)."""
    keys = [key] if isinstance(key, str) else list(key)
    payload = [c for c in rows.columns if c not in keys]
    s = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload if c not in order])
    out = rows.groupBy(*keys).agg(F.max(s).alias("r"))
    return out.select(*keys, *[F.col(f"r.{c}").alias(c) for c in payload]).select(*rows.columns)


def merge_by_key(spark: SparkSession, table_dir: str, updates: DataFrame, key,
                 order: tuple[str, ...]) -> DataFrame:
    """Upsert `updates` into the keyed table at `table_dir` and return the
    new version. Rows present in neither are untouched; a key in both takes
    whichever row is later in `order`."""
    cur = read_keyed(spark, table_dir)
    rows = updates if cur is None else cur.unionByName(updates.select(*cur.columns))
    merged = reduce_by_key(rows, key, order)
    v = current_version(spark, table_dir) + 1
    merged.write.mode("overwrite").parquet(version_path(table_dir, v))
    spark.createDataFrame([(str(v),)], "value string").coalesce(1).write.mode("append").text(_log_path(table_dir))
    return spark.read.parquet(version_path(table_dir, v))
