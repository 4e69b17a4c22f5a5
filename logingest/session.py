"""Session helpers: where jobs keep their own intermediate and output data.

Intermediate tables, stream checkpoints and scratch outputs go under the
shared folder the cluster names as the checkpoint directory, never under a
machine-local temporary folder. Only when a session has none (a local test)
is one created and set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The session's checkpoint directory, set to a new local folder only if
    the session has none."""
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        conf = spark.conf.get("spark.checkpoint.dir", None)
        if conf:
            sc.setCheckpointDir(conf)
        else:
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="logingest-"))
        d = sc.getCheckpointDir()
    return d


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the work root (not created)."""
    return f"{work_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has made in the same run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def local_path(path: str) -> str:
    """Strip a `file:` scheme so Python can use the path directly."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def as_uri(path: str) -> str:
    """A path as Spark prints it for files (`file:/abs/path`)."""
    if "://" in path or path.startswith("file:"):
        return path
    return "file:" + os.path.abspath(path)


def table_file(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table file of a folder of tables."""
    return spark.read.parquet(table_file(tables_dir, name))
