"""Warehouse tables: one external Parquet table per record type, partitioned
by the int year, month and day of the UTC+8 event date.

Tables are created from the specs before any data is written, appended to
with one partitioned write per type (the number of jobs does not grow with
the number of dates), and their partitions registered in bulk afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.parse import sql_event_seconds, sql_item, sql_parse_value
from ..functions.time import date_parts, local_date
from ..spec import EVENT_TIME_FIELD, PARTITION_COLUMNS, RecordSpec, specs_from_rows


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def table_ident(database: str | None, name: str) -> str:
    return f"{quote_ident(database)}.{quote_ident(name)}" if database else quote_ident(name)


def create_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    loc = f" LOCATION {quote_string(location)}" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_ident(database)}{loc}")


def create_table_sql(spec: RecordSpec, table: str, location: str, partitioned: bool = True) -> str:
    cols = [f"{quote_ident(f.name)} {f.sql_type}" for f in spec.fields]
    part = ""
    if partitioned:
        cols += [f"{quote_ident(p)} int" for p in PARTITION_COLUMNS]
        part = " PARTITIONED BY (" + ", ".join(quote_ident(p) for p in PARTITION_COLUMNS) + ")"
    return (
        f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(cols)}) USING parquet{part} "
        f"LOCATION {quote_string(location)}"
    )


def create_record_table(spark: SparkSession, spec: RecordSpec, location: str, database: str | None = None,
                        name: str | None = None) -> str:
    """Create the type's table at `location` if absent; an existing table is
    never altered. Returns the qualified table name."""
    ident = table_ident(database, name or spec.name)
    spark.sql(create_table_sql(spec, ident, location))
    return ident


def create_record_tables(spark: SparkSession, specs: dict[str, RecordSpec], root: str,
                         database: str | None = None) -> dict[str, str]:
    """One table per spec at <root>/<type>. Specs are validated first, so a
    bad spec creates nothing."""
    for spec in specs.values():
        for f in spec.fields:
            f.spark_type  # raises on an unknown type name
    return {t: create_record_table(spark, s, f"{root.rstrip('/')}/{t}", database) for t, s in specs.items()}


def create_tables_from_rows(spark: SparkSession, rows, root: str, database: str | None = None) -> dict[str, str]:
    """Create tables from record_fields rows; building the specs refuses the
    whole set (and creates nothing) if any type name is unknown."""
    return create_record_tables(spark, specs_from_rows(rows), root, database)


def add_columns(spark: SparkSession, table: str, spec: RecordSpec) -> None:
    """Add the columns that a spec declares and its table lacks. Stored files
    stay as they are; their rows read null in the new columns."""
    present = spark.table(table).columns
    missing = [f"{quote_ident(f.name)} {f.sql_type}" for f in spec.fields if f.name not in present]
    if missing:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(missing)})")


def typed_columns(spec: RecordSpec, values: str) -> list[Column]:
    """The spec's stored columns, in order, from the column named `values`
    (a map or struct of text values). Doubles and longs are parsed; a
    malformed long other than the event time is null (the event time was
    checked when the record was accepted)."""
    cols = []
    for f in spec.fields:
        text = sql_item(quote_ident(values), f.name)
        if f.name == EVENT_TIME_FIELD:
            cols.append(F.expr(sql_event_seconds(text)).alias(f.name))
        else:
            cols.append(F.expr(sql_parse_value(text, f.type_name)).alias(f.name))
    return cols


def with_date_partitions(df: DataFrame, seconds_col: str = EVENT_TIME_FIELD) -> DataFrame:
    return df.select("*", *date_parts(local_date(F.col(seconds_col))))


def append_partitioned(rows: DataFrame, location: str) -> None:
    """Append rows under <location>/year=/month=/day=. A rebalance on the
    date columns groups each date into few files, and adaptive execution
    splits a date that holds most of the rows over several tasks."""
    (rows.hint("rebalance", *PARTITION_COLUMNS)
         .write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(location))


def run_concurrently(steps, spark: SparkSession | None = None) -> list:
    """Run independent Spark jobs (callables) at the same time from a small
    thread pool, so one type's write does not wait for another's; errors
    are raised after all finish."""
    steps = list(steps)
    if len(steps) <= 1:
        return [s() for s in steps]
    from concurrent.futures import ThreadPoolExecutor

    from pyspark import inheritable_thread_target

    # Threads inherit the caller's job group, local properties and tags.
    wrap = inheritable_thread_target(spark) if spark is not None else inheritable_thread_target
    with ThreadPoolExecutor(max_workers=min(len(steps), 8)) as pool:
        futures = [pool.submit(wrap(s)) for s in steps]
        return [f.result() for f in futures]


def register_partitions(spark: SparkSession, table: str) -> None:
    """Register every partition folder present under the table's location;
    partitions already registered are left as they are."""
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def add_partition(spark: SparkSession, table: str, spec: dict, location: str | None = None) -> None:
    """Register one partition if absent. An empty spec is an error."""
    if not spec:
        raise ValueError("empty partition spec")
    parts = ", ".join(f"{quote_ident(k)}={int(v) if isinstance(v, (int,)) else quote_string(str(v))}"
                      for k, v in spec.items())
    loc = f" LOCATION {quote_string(location)}" if location else ""
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({parts}){loc}")


def add_partitions(spark: SparkSession, table: str, specs: list[dict]) -> None:
    """Register several partitions if absent, in one statement."""
    if not specs:
        return
    if any(not sp for sp in specs):
        raise ValueError("empty partition spec")
    clauses = " ".join(
        "PARTITION (" + ", ".join(f"{quote_ident(k)}={int(v)}" for k, v in sp.items()) + ")" for sp in specs)
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {clauses}")


def list_partitions(spark: SparkSession, table: str) -> DataFrame:
    """Partitions the catalog lists for a table, as (year, month, day, location)
    with the location relative to the table folder."""
    parts = spark.sql(f"SHOW PARTITIONS {table}")
    kv = F.split(F.col("partition"), "/")
    out = parts.select(
        *[F.element_at(F.split(F.element_at(kv, i + 1), "="), 2).cast("int").alias(p)
          for i, p in enumerate(PARTITION_COLUMNS)],
        F.col("partition").alias("location"),
    )
    return out


def read_table(spark: SparkSession, table: str) -> DataFrame:
    spark.catalog.refreshTable(table)
    return spark.table(table)


def read_one_date(spark: SparkSession, table: str, year: int, month: int, day: int) -> DataFrame:
    """Rows of one event date; the filter on partition columns prunes every
    other partition at planning time."""
    return read_table(spark, table).where(
        (F.col("year") == year) & (F.col("month") == month) & (F.col("day") == day)
    )
