"""Nearest vectors by cosine, searched through randomly rotated one-bit codes.

A vector is normed, turned by a fixed random rotation, and kept as the signs
of its components. With one correction scalar per vector, the inner product of
a query with these signs estimates the cosine without bias, and its error has
a known bound. Only vectors whose upper bound reaches the lower bounds of the
best ones are compared exactly.

Queries are searched in blocks against blocks of the index, so each task holds
one block of either and returns a few rows for each query.
"""

from __future__ import annotations

import math
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

INDEX_BLOCK = 16384
QUERY_BLOCK = 2048
_BOUND = 3.0  # standard errors; a true neighbour lies outside one time in some hundreds


@cache
def rotation(dimensions: int, seed: int = 7) -> np.ndarray:
    """A random orthogonal matrix, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that is not zero and has only finite
    components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def encode_vectors(vectors: DataFrame) -> DataFrame:
    """Add the packed signs (code) and the correction scalar (alignment) of
    the rotated vectors."""
    @F.pandas_udf("code binary, alignment double")
    def encode(batch: pd.Series) -> pd.DataFrame:
        codes: list[tuple[bytes, float]] = []
        for vector in batch:
            x = np.asarray(vector, np.float64)
            x = x / np.abs(x).max()
            turned = rotation(len(x)) @ (x / np.sqrt((x * x).sum())).astype(np.float32)
            codes.append((np.packbits(turned > 0).tobytes(), float(np.abs(turned).sum() / math.sqrt(len(x)))))
        return pd.DataFrame(codes, columns=["code", "alignment"])

    return vectors.withColumn("_encoded", encode("embedding")).select("*", "_encoded.*").drop("_encoded")


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, index_block: int = INDEX_BLOCK,
                    query_block: int = QUERY_BLOCK) -> DataFrame:
    """The k nearest rows of each query, or all if there are fewer.

    Both tables have vec_id and embedding. Rows with the query's own vec_id
    are no candidates, and only vectors of equal length are compared. Returns
    query_id, rank (from 1), vec_id and score, the cosine of the original
    vectors in double precision; ties go to the smaller vec_id."""
    index, asked = usable(vectors), usable(queries).dropDuplicates(["vec_id"])
    n_index = max(1, math.ceil(index.count() / index_block))
    n_queries = max(1, math.ceil(asked.count() / query_block))
    size = F.size("embedding").alias("size")

    def block(n: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    stored = encode_vectors(index).select("*", size, block(n_index).alias("i"), F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1))).alias("q"))
    asked = asked.select("*", size, block(n_queries).alias("q"), F.explode(F.sequence(F.lit(0), F.lit(n_index - 1))).alias("i"))
    keys = ["size", "i", "q"]
    found = asked.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(
        lambda a, b: _search_block(a, b, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _norms(x: np.ndarray) -> np.ndarray:
    return np.sqrt((x * x).sum(axis=1))


def _search_block(queries: pd.DataFrame, index: pd.DataFrame, k: int) -> pd.DataFrame:
    out: list[pd.DataFrame] = []
    if len(queries) and len(index):
        asked, vectors = (np.stack(t["embedding"].to_numpy()).astype(np.float64) for t in (queries, index))
        dimensions, ids = vectors.shape[1], index["vec_id"].to_numpy()
        asked_norms, norms = _norms(asked), _norms(vectors)
        packed = np.frombuffer(b"".join(index["code"]), np.uint8).reshape(len(index), -1)
        signs = np.unpackbits(packed, axis=1, count=dimensions).astype(np.float32) * 2 - 1
        alignment = index["alignment"].to_numpy()
        error = _BOUND * np.sqrt(np.maximum(0, 1 - alignment ** 2) / max(1, dimensions - 1)) / alignment
        turned = (asked / asked_norms[:, None]).astype(np.float32) @ rotation(dimensions).T
        for i, query_id in enumerate(queries["vec_id"]):
            estimate = signs @ turned[i] / (math.sqrt(dimensions) * alignment)
            other = ids != query_id
            lower = np.where(other, estimate - error, -np.inf)
            least = np.partition(lower, -k)[-k] if len(lower) > k else -np.inf
            close = np.flatnonzero(other & (estimate + error >= least))
            score = (vectors[close] * asked[i]).sum(axis=1) / (norms[close] * asked_norms[i])
            best = np.lexsort((ids[close], -score))[:k]
            out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[close][best], "score": score[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
