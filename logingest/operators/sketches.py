"""Bounded-memory frequency sketches.

Heavy hitters use mergeable Misra-Gries summaries: every task keeps at most
`k` counters while it streams its rows, emits them, and the summaries are
summed by key in one small aggregate. Each count is an underestimate by at
most N / (k + 1), so with k + 1 >= 1 / epsilon a single pass finds every key
with at least phi * N rows and no key with fewer than (phi - epsilon) * N.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _prune(counts: pd.Series, k: int) -> pd.Series:
    """Keep at most k counters: subtract the (k+1)-th largest count from all
    and drop what is no longer positive (the Misra-Gries decrement)."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    out = counts - cut
    return out[out > 0]


def misra_gries_partials(keys: DataFrame, key: str, k: int) -> DataFrame:
    """Per task: a Misra-Gries summary of `key` with at most k counters, plus
    one row holding the number of rows the task saw. Arrow batches are
    counted with pandas and folded into the summary, so a task's memory is k
    counters plus one batch."""

    def summarise(batches):
        summary = pd.Series(dtype="int64")
        seen = 0
        for pdf in batches:
            seen += len(pdf)
            batch = pdf[key].value_counts(dropna=False)
            summary = _prune(summary.add(batch, fill_value=0).astype("int64"), k)
        yield pd.DataFrame({
            "kind": ["key"] * len(summary) + ["total"],
            key: list(summary.index.astype(object)) + [None],
            "est": list(summary.values.astype("int64")) + [seen],
        })

    return keys.select(key).mapInPandas(summarise, f"kind string, {key} string, est bigint")


def heavy_hitters(rows: DataFrame, key: str, phi: float = 0.05, epsilon: float = 0.005) -> DataFrame:
    """Keys holding at least a `phi` share of rows, with estimated counts.

    A key is reported when its estimate reaches (phi - epsilon/2) * N; the
    sketch error is below epsilon/2 * N, so every key at or above phi * N is
    reported, none below (phi - epsilon) * N is, and estimates are within
    epsilon * N of the truth. The summaries (k rows per task) are cached so
    the total and the estimates come from the same single pass."""
    k = int(math.ceil(2.0 / epsilon))
    partial = misra_gries_partials(rows, key, k).persist()
    n = partial.where(F.col("kind") == "total").agg(F.sum("est")).first()[0] or 0
    est = partial.where(F.col("kind") == "key").groupBy(key).agg(F.sum("est").alias("est_records"))
    return est.where(F.col("est_records") >= F.lit((phi - epsilon / 2.0) * n)).select(key, "est_records")
