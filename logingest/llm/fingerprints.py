"""Document fingerprints: MinHash over word shingles.

Each of a fixed number of universal hash functions ranks all shingles of a
text; the smallest rank of each, cut to a byte, is one byte of the fingerprint.
The share of equal bytes of two fingerprints, less what chance gives, estimates
how much of their shingles two texts share.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .arrow import bounded, slices
from .near_duplicates import near_duplicate_classes
from .shingles import mix, shingles, word_hashes
from .storage import Workspace

PERMUTATIONS = 256
_FACTORS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64) + np.uint64(1 << 32))
_BLOCK = 128  # elements whose values for all functions fit a processor's cache


def minima(elements: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over the elements, with
    functions x -> (a * x + b) mod 2**64, of which the high half counts."""
    least = np.full(PERMUTATIONS, 0xFFFFFFFFFFFFFFFF, np.uint64)
    for start in range(0, len(elements), _BLOCK):
        values = elements[start:start + _BLOCK, None] * _FACTORS
        values += _SHIFTS
        np.minimum(least, values.min(axis=0), out=least)
    return least >> np.uint64(32)


def fingerprint(text: str | None, width: int = 3) -> bytes:
    """The fingerprint of a whole text; all texts without words share one."""
    return (mix(minima(shingles(word_hashes(text), width))) & np.uint64(255)).astype(np.uint8).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """The estimated Jaccard similarity of two fingerprinted texts, 0 to 1."""
    equal = np.mean(np.frombuffer(a, np.uint8) == np.frombuffer(b, np.uint8))
    return float(max(0.0, (equal - 1 / 256) / (1 - 1 / 256)))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that share `percent` of their shingles: bands of the
    MinHash values find candidates, which are verified on full sets. Returns
    what `near_duplicate_classes` returns."""
    return near_duplicate_classes(docs, width, percent, ranks=minima)


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by the start of another."""
    cut = len(text) // 3
    return text[:len(text) - cut] + following[:cut]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version of it, whose last third
    is the start of the next document by descending doc_id (after the last, the
    first), and compare the fingerprints. This measures how well fingerprints
    tell light edits from different texts.

    A null text is empty. Documents without an id come last; equal ids are in
    order of their texts. Documents are sorted by ranges of ids; only the first
    and last one of each range meet in one task.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next."""
    columns = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
               "near_edited double, near_next double")
    order = [F.col("doc_id").desc_nulls_last(), F.col("text")]
    # Ranges are found from sampled sort keys on the driver, so those hold only
    # the start of a text. It orders texts as the whole text does.
    rows = (bounded(docs).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .repartitionByRange(order[0], F.substring("text", 1, 64)).sortWithinPartitions(*order))
    found = Workspace(docs.sparkSession, "fingerprints").store(
        rows.withColumn("range", F.spark_partition_id()).mapInArrow(_compare_range, f"{columns}, text string, range int, place string"),
        compression="zstd")
    # The last document of each range goes on with the first of the next range.
    edges = found.where("place is not null")
    by_range = edges.groupBy("range").agg(
        F.max(F.when(F.col("place") == "first", F.col("text"))).alias("first_text"),
        F.max_by(F.struct("doc_id", "text"), F.col("place") == "last").alias("last"))
    nearby = Window.orderBy("range")
    whole = nearby.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last = by_range.select(F.col("last.doc_id").alias("doc_id"), F.col("last.text").alias("text"), F.coalesce(
        F.lead("first_text").over(nearby), F.first("first_text").over(whole)).alias("following"))
    return found.where("place is null").drop("text", "range", "place").unionByName(last.mapInArrow(_compare_pairs, columns))


class _Comparer:
    """Collects result rows for texts and the texts that follow them."""

    def __init__(self) -> None:
        self.rows: list[tuple] = []
        self.last: tuple[str, bytes] | None = None

    def _fingerprint(self, text: str) -> bytes:
        if self.last is None or self.last[0] != text:
            self.last = text, fingerprint(text)
        return self.last[1]

    def add(self, doc_id: int | None, text: str, following: str) -> None:
        changed = edited(text, following)
        own, other = self._fingerprint(text), fingerprint(changed)
        near_next = likeness(own, self._fingerprint(following))
        self.rows.append((doc_id, len(text), hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(), own.hex(), other.hex(),
                          likeness(own, other), near_next))

    def take(self) -> list[tuple]:
        rows, self.rows = self.rows, []
        return rows


_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
_NAMES = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]


def _batch(rows: list[tuple], more: Callable[[], tuple[list, list]] = lambda: ([], [])) -> pa.RecordBatch:
    types, names = more()
    columns = list(zip(*rows)) or [()] * (len(_TYPES) + len(types))
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES + types)], names=_NAMES + names)


def _edge_columns() -> tuple[list, list]:
    return [pa.string(), pa.int32(), pa.string()], ["text", "range", "place"]


def _compare_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    comparer, before, number = _Comparer(), None, None
    for batch in slices(batches):
        edges = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            if before is None:
                number = batch.column("range")[0].as_py()
                edges.append((None,) * 7 + (text, number, "first"))
            else:
                comparer.add(*before, text)
            before = doc_id, text
        yield _batch([row + (None, None, None) for row in comparer.take()] + edges, _edge_columns)
    if before is not None:
        yield _batch([(before[0],) + (None,) * 6 + (before[1], number, "last")], _edge_columns)


def _compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    comparer = _Comparer()
    for batch in slices(batches):
        for row in batch.to_pylist():
            comparer.add(row["doc_id"], row["text"], row["following"])
        yield _batch(comparer.take())
