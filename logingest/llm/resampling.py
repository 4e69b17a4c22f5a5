"""Importance resampling towards a target collection of texts.

A text's features are its runs of up to `width` consecutive words, hashed into
a fixed number of buckets. A bucket's gain is the log ratio of its shares in
the target and in the documents. Documents with the highest sum of gains plus
seeded Gumbel noise are drawn, which samples them without replacement in
proportion to their likeness to the target.

Line breaks separate words, so texts are cut into lines first. Web text repeats
many lines: the features of each distinct line of a chunk of documents are
computed once and multiplied by its occurrences. Runs that cross a line break
are added for each document. Both passes over the texts are narrow; only bucket
counts and short rows with scores are shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow import bounded
from .storage import Workspace

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_CHUNK_BYTES = 16 << 20
_KNOWN_RUNS = 1 << 18


class _Buckets(dict):
    """The bucket of each run of words, kept for runs seen before."""

    def __init__(self, count: int):
        super().__init__()
        self.count = count

    def __missing__(self, run: bytes) -> int:
        if len(self) >= _KNOWN_RUNS:
            self.clear()
        found = self[run] = crc32(run) % self.count
        return found


def _runs(words: list[bytes], width: int) -> list[bytes]:
    if width == 1:
        return words
    return [b" ".join(words[i:i + n]) for n in range(1, width + 1) for i in range(len(words) - n + 1)]


def _crossing_runs(lines: Iterable[list[bytes]], width: int) -> list[bytes]:
    """The runs of a text that begin in one line and end in a later one."""
    found, before = [], []  # the last width - 1 words before the line
    for words in lines:
        head = words[:width - 1]
        joined = before + head
        found += [b" ".join(joined[i:end]) for i in range(len(before))
                  for end in range(len(before) + 1, min(i + width, len(joined)) + 1)]
        before = (before + words)[-(width - 1):]
    return found


class _Chunk:
    """The features of some texts, those of repeated lines held once."""

    def __init__(self, texts: list[bytes], width: int, buckets: _Buckets):
        numbers: dict[bytes, int] = {}
        places: list[int] = []
        line_counts = []
        for text in texts:
            lines = text.split(b"\n")
            places += [numbers.setdefault(line, len(numbers)) for line in lines]
            line_counts.append(len(lines))
        words = [_WORD.findall(line) for line in numbers]
        features = [[buckets[run] for run in _runs(w, width)] for w in words]
        self.line_words = np.array([len(w) for w in words])
        self.line_features = np.array([len(f) for f in features])
        self.features = np.array([b for f in features for b in f], np.int64)
        self.places = np.array(places)
        self.text_ends = np.cumsum(line_counts)
        crossing: list[list[int]] = [[] for _ in texts]
        if width > 1:
            for i, (end, count) in enumerate(zip(self.text_ends, line_counts)):
                if count > 1:
                    own = (words[line] for line in places[end - count:end])
                    crossing[i] = [buckets[run] for run in _crossing_runs(own, width)]
        self.crossing_counts = np.array([len(c) for c in crossing])
        self.crossing = np.array([b for c in crossing for b in c], np.int64)

    def totals(self, count: int) -> np.ndarray:
        """How often each bucket occurs in all texts."""
        occurrences = np.repeat(np.bincount(self.places, minlength=len(self.line_features)), self.line_features)
        inside = np.bincount(self.features, weights=occurrences, minlength=count).astype(np.int64)
        return inside + np.bincount(self.crossing, minlength=count)

    def by_text(self, gains: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, features and the sum of gains of each text."""
        def of_texts(of_line: np.ndarray) -> np.ndarray:
            return _part_sums(of_line[self.places], self.text_ends)

        line_gains = _part_sums(gains[self.features], np.cumsum(self.line_features))
        crossing_gains = _part_sums(gains[self.crossing], np.cumsum(self.crossing_counts))
        return (of_texts(self.line_words), of_texts(self.line_features) + self.crossing_counts,
                of_texts(line_gains) + crossing_gains)


def _part_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The sum of each part of an array, given where the parts end."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return np.diff(sums[ends], prepend=0)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """The ids and lower-cased texts of documents, in chunks of bounded size."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids.append(doc_id)
            texts.append((text or "").encode("utf-8", "surrogatepass").lower())
            size += len(texts[-1])
            if size > _CHUNK_BYTES:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def bucket_counts(docs: DataFrame, width: int = 1, buckets: int = 10_000) -> np.ndarray:
    """How often the features of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, totals = _Buckets(buckets), np.zeros(buckets, np.int64)
        for _, texts in _chunks(batches):
            totals += _Chunk(texts, width, known).totals(buckets)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], names=["bucket", "n"])

    found = (bounded(docs).select(F.lit(0).alias("doc_id"), "text").mapInArrow(count, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).collect())
    totals = np.zeros(buckets, np.int64)
    for row in found:
        totals[row.bucket] = row.n
    return totals


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of smoothed shares, rounded down."""
    doc_total, target_total = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * doc_total / ((s + 1.0) * target_total)))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def importance_weights(docs: DataFrame, target: DataFrame, width: int = 1, buckets: int = 10_000) -> DataFrame:
    """Per document: doc_id, n_words, n_features and weight, the sum of its
    features' gains. A null text has no features and weight 0."""
    gains = bucket_gains(bucket_counts(docs, width, buckets), bucket_counts(target, width, buckets))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, id_field = _Buckets(buckets), None
        for batch in batches:
            id_field = batch.schema.field(0).type
            for ids, texts in _chunks(iter([batch])):
                found = _Chunk(texts, width, known).by_text(gains)
                yield pa.RecordBatch.from_arrays([pa.array(ids, id_field), *map(pa.array, found)],
                                                 names=["doc_id", "n_words", "n_features", "weight"])

    return bounded(docs).select("doc_id", "text").mapInArrow(
        weigh, f"doc_id {id_type}, n_words long, n_features long, weight long")


def gumbel_noise(key: Column) -> Column:
    """1000 times Gumbel noise drawn from the SHA-256 of a string, rounded down."""
    h = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
             width: int = 1, buckets: int = 10_000) -> DataFrame:
    """Draw `percent` of the documents with at least `least_words` words, in
    proportion to their likeness to the texts of `target`.

    Both tables have text, docs also doc_id; other columns are ignored. Returns
    one row per document: doc_id, n_features, weight, score (weight and noise)
    and rank (1 for the highest score, ties to the smaller doc_id; null if not
    drawn). Null texts count as empty; the noise of a null doc_id is that of an
    empty one. Repeated rows are drawn one by one.

    Ranks come from a sort by ranges and the number of rows in each range, so no
    task sees all documents."""
    work = Workspace(docs.sparkSession, "resampling")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    scored = work.store(importance_weights(docs, target, width, buckets)
                        .withColumn("score", F.col("weight") + gumbel_noise(key)))
    order = [F.col("score").desc(), F.col("doc_id")]
    ordered = work.store(scored.where(F.col("n_words") >= least_words).repartitionByRange(*order)
                         .sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()))
    # A place is the number of a range, times 2^33, plus the row's number in it.
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND((1 << 33) - 1)
    sizes = sorted(ordered.groupBy(part.alias("part")).count().collect())
    drawn = sum(size for _, size in sizes) * percent // 100
    starts, before = [], 0
    for number, size in sizes:
        starts.append((number, before))
        before += size
    offsets = docs.sparkSession.createDataFrame(starts, "part long, before long")
    rank = F.col("before") + row + 1
    ranked = ordered.withColumn("part", part.cast("long")).join(F.broadcast(offsets), "part").withColumn(
        "rank", F.when(rank <= drawn, rank))
    short = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).unionByName(short.select(*columns))
