"""Warehouse DDL, partitions and legacy folders."""

import os

import pytest
from pyspark.sql import functions as F

from logingest.operators.warehouse import (
    add_partition, append_partitioned, create_database, create_record_tables, list_partitions, read_one_date,
    read_table, register_partitions,
)
from logingest.spec import PRESETS, SpecError, build_spec, specs_from_rows


def test_create_twice_and_partitions(spark, scratch):
    create_database(spark, "t_db1")
    tables = create_record_tables(spark, PRESETS, os.path.join(scratch, "tables"), "t_db1")
    again = create_record_tables(spark, PRESETS, os.path.join(scratch, "tables"), "t_db1")
    assert tables == again
    cols = [c.name for c in spark.catalog.listColumns("t_db1.qq")]
    assert cols == PRESETS["qq"].names + ["year", "month", "day"]
    spec = PRESETS["qq"]
    row = {f.name: None for f in spec.fields}
    row.update(id="i1", table="qq", collect_time=1557331199, year=2019, month=5, day=8)
    df = spark.createDataFrame([row, {**row, "id": "i2", "day": 9}], spec.schema(with_partitions=True))
    append_partitioned(df, os.path.join(scratch, "tables", "qq"))
    register_partitions(spark, tables["qq"])
    register_partitions(spark, tables["qq"])
    parts = sorted((r.year, r.month, r.day, r.location) for r in list_partitions(spark, tables["qq"]).collect())
    assert parts == [(2019, 5, 8, "year=2019/month=5/day=8"), (2019, 5, 9, "year=2019/month=5/day=9")]
    one = read_one_date(spark, tables["qq"], 2019, 5, 8)
    assert [r.id for r in one.collect()] == ["i1"]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan or "partition" in plan.lower()
    with pytest.raises(ValueError):
        add_partition(spark, tables["qq"], {})
    add_partition(spark, tables["qq"], {"year": 2019, "month": 5, "day": 8})
    assert read_table(spark, tables["qq"]).count() == 2


def test_spec_type_names():
    rows = [(1, "a", "LONG", None, "long"), (2, "collect_time", "long", 1, "long"), (3, "n", "Int", 2, "long")]
    spec = build_spec("x", rows)
    assert [f.sql_type for f in spec.fields] == ["bigint", "bigint", "int"]
    with pytest.raises(SpecError):
        build_spec("x", rows + [(4, "b", "decimal", 3, "long")])
    with pytest.raises(SpecError):
        specs_from_rows([{"record_type": "x", "position": 1, "field_name": "collect_time", "field_type": "long",
                          "input_position": 1, "search_kind": "geo"}])
