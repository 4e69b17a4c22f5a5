"""Leave out most rows that a join would drop, before it shuffles them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 26
# Spark's bitmaps have so many bits each.
_BITS = 1 << 15


def likely_among(rows: DataFrame, key: str, listed: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The rows whose hash `key` is also in `listed`, and a few others.

    Both have `key` as a long, which is a hash already. Every listed key sets
    one of `slots` bits (a power of two, at least 32,768). All tasks get the
    table of bits, which has the same size for any number of rows."""
    slot = F.col(key).bitwiseAND(slots - 1)
    found = (listed.where(F.col(key).isNotNull()).select((slot + 1).alias("slot"))
             .groupBy(F.bitmap_bucket_number("slot").alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    table = np.zeros((slots // _BITS, _BITS // 8), np.uint8)
    for row in found.collect():
        table[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(table.reshape(-1))

    @F.pandas_udf("boolean")
    def is_set(at: pd.Series) -> pd.Series:
        places = at.to_numpy(np.int64)
        return pd.Series(shared.value[places >> 3] >> (places & 7).astype(np.uint8) & 1 == 1)

    return rows.where(F.col(key).isNotNull()).where(is_set(slot))
