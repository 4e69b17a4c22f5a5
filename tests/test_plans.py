"""Physical plans: parsing stays JVM-side without shuffles, each message is
decoded once, scans read only needed columns, date reads prune partitions."""

import os

from pyspark.sql import functions as F

import compare as C
from logingest.plans import topic_jobs
from logingest.plans.topic_sources import judged_messages, unique_records


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_judging_is_narrow_and_decodes_once(spark, data_root):
    sf = C.data_dir("sf0.01")
    acc = judged_messages(spark, sf).where(F.col("reject_reason").isNull()).select("id", "collect_time")
    p = plan_of(acc)
    # The only exchange allowed is the round-robin spread of a small input.
    assert "Exchange hashpartitioning" not in p and "rangepartitioning" not in p
    assert "EvalPython" not in p and "ArrowEvalPython" not in p
    assert p.count("from_json") == 1
    scan = [line for line in p.split("\n") if "FileScan parquet" in line][0]
    assert "key" not in scan.split("ReadSchema:")[1]          # unused columns are pruned
    assert "EqualTo(topic,records)" in scan


def test_one_record_per_id_is_one_partial_aggregate(spark, data_root):
    p = plan_of(unique_records(spark, C.data_dir("sf0.01")))
    assert p.count("Exchange hashpartitioning(") == 1
    assert "Exchange hashpartitioning(id" in p
    assert "partial_min" in p


def test_one_date_read_prunes_partitions(spark, data_root, scratch):
    df = topic_jobs.read_one_collect_date(spark, C.data_dir("sf0.01"), os.path.join(scratch, "w"),
                                          date="2024-03-15", database="plan_db")
    p = plan_of(df)
    assert "PartitionFilters: [isnotnull(year" in p and "(year#" in p
    files = {r[0] for r in df.select(F.input_file_name()).collect()}
    assert files and all("year=2024/month=3/day=15" in f for f in files)
