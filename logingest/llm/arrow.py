"""Helpers for functions that map Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_ROWS = 1000
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bounded(df: DataFrame) -> DataFrame:
    """Have the session pass rows with long texts to Python in small batches.

    With the default of 10,000 rows, a batch of whole texts takes hundreds of
    megabytes outside the heap of every executor. The setting stays, as it is
    read when the result is computed."""
    conf = df.sparkSession.conf
    if not 0 < int(conf.get(_SETTING)) <= BATCH_ROWS:
        conf.set(_SETTING, str(BATCH_ROWS))
    return df


def slices(batches: Iterator[pa.RecordBatch], rows: int = BATCH_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices of at most `rows` rows, so that the Python
    objects made from one slice stay small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
