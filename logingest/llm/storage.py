"""Intermediate tables of long jobs, kept in the session's shared work folder.

A stored table cuts the lineage: after an executor is lost, later steps read
it again instead of recomputing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import new_work_dir


class Workspace:
    """Tables that one job writes under a new folder and may remove again."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_work_dir(spark, name)
        self._count = 0

    def store(self, df: DataFrame, compression: str = "snappy") -> DataFrame:
        """Write a result once and return it as read back."""
        self._count += 1
        path = f"{self.root}/{self._count}"
        schema = df.schema
        df.write.parquet(path, compression=compression)
        return self.spark.read.schema(schema).parquet(path)

    def clear(self) -> None:
        """Remove this job's own tables; only for results no longer read."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
