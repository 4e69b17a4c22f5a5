"""Exact Jaccard join of documents on their word shingles, by prefixes of
token combinations.

Two sets are linked if their intersection is at least a given share of their
union, so each may miss only a few of the other's shingles. With all shingles
in one global order, rare ones first, the sets must therefore meet early:

- Rare shingles are indexed one by one. A prefix with one shingle more than a
  set may miss has a shingle in common with every linked set.
- Frequent shingles (of boilerplate, common passages, large groups of copies)
  would bring together too many sets. They are dealt into small groups, and
  combinations of 2 or 3 of one group are indexed. A prefix is extended until
  more shingles than a set may miss are covered, where a group covers all its
  shingles but the first 1 or 2: then some combination is complete in both sets.

The order comes from counts of all shingles in a table of fixed size. Collisions
in it change the order, never the result. Sets that share an index entry are
compared by an upper bound of their intersection first. The rest forms small
clusters, in which whole sets are compared by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .arrow import bounded, slices
from .components import component_labels
from .prefilter import likely_among
from .shingles import batch_word_hashes, mix, shingles
from .storage import Workspace

COUNTERS = 1 << 22
_PARTS = 64
_BOUND_SLOTS = 128
# Smaller sets have too few shingles to form groups.
_LEAST_GROUPED_LEVEL = 6


def jaccard_components(docs: DataFrame, width: int = 5, percent: int = 80, counters: int = COUNTERS,
                       most_paired: int = 64, block_shingles: int = 1 << 19, block_sets: int = 4096) -> DataFrame:
    """Link documents with 100 * intersection >= percent * union and group them.

    `docs` has doc_id and text; other columns are ignored. A document's set
    holds its distinct runs of `width` words; a shorter text is one run. A null
    text and one without words have an empty set and no links. No link is lost:
    `counters` (a power of two), `most_paired` (from how many sets on an index
    entry forms a cluster instead of pairs) and the block sizes only affect speed.

    Returns one row per document: doc_id, n_shingles and component_id, the
    smallest doc_id reachable over links (null only if no id is there)."""
    work = Workspace(docs.sparkSession, "jaccard-join")
    texts = bounded(docs).select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    counts = _shingle_counts(texts, width, counters)
    signed = work.store(texts.mapInArrow(
        lambda batches: _sign(batches, width, percent, counts),
        "doc_id long, text_hash long, n_shingles long, high long, low long, entries array<long>, slots binary"))
    # Equal sets are linked anyway, so one document stands for each distinct set.
    sets = work.store(
        signed.where("n_shingles > 0").groupBy("high", "low")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("doc"), F.first("n_shingles").alias("n"),
             F.first("entries").alias("entries"), F.first("slots").alias("slots"))
        .withColumn("set_id", F.monotonically_increasing_id()))
    clusters = component_labels(_candidates(work, sets, percent, most_paired))
    links = component_labels(_compared(work, texts, sets, clusters, width, percent, block_shingles, block_sets))

    classes = (signed.join(sets.select("high", "low", "set_id"), ["high", "low"], "left")
               .join(links.withColumnRenamed("node", "set_id"), "set_id", "left")
               .select("doc_id", "n_shingles", F.coalesce("component", "set_id").alias("class")))
    smallest = classes.where(F.col("class").isNotNull()).groupBy("class").agg(F.min("doc_id").alias("least_id"))
    result = Workspace(docs.sparkSession, "jaccard-components").store(
        classes.join(smallest, "class", "left").select(
            "doc_id", "n_shingles", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("least_id")).alias("component_id")))
    work.clear()
    return result


def _slot(found: np.ndarray, counters: int) -> np.ndarray:
    return (found >> np.uint64(65 - counters.bit_length())).astype(np.int64)


def _shingle_counts(texts: DataFrame, width: int, counters: int) -> np.ndarray:
    """How often the shingles of each slot occur, over all documents. Tasks send
    the table in parts, each in the smallest type that holds its counts; equal
    parts are added up as they arrive."""
    schema = "part int, counts binary"

    def sent(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(parts), pa.int32()),
             pa.array([p.astype(np.min_scalar_type(p.max())).tobytes() for p in parts.values()], pa.binary())],
            names=["part", "counts"])

    def received(data) -> np.ndarray:
        return np.frombuffer(data, f"u{len(data) * _PARTS // counters}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(counters, np.uint32)
        for batch in slices(batches):
            found = [_slot(shingles(words, width), counters) for words in batch_word_hashes(batch.column(0).to_pylist())]
            np.add.at(totals, np.concatenate(found), np.uint32(1))
        for number, part in enumerate(np.split(totals, _PARTS)):
            if part.any():
                yield sent({number: part})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                more = received(data.as_buffer())
                parts[number] = np.minimum(parts.get(number, 0) + more.astype(np.uint64), 0xFFFFFFFF)
        if parts:
            yield sent(parts)

    totals = np.zeros((_PARTS, counters // _PARTS), np.uint32)
    for row in texts.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        totals[row.part] = received(row.counts)
    return totals.reshape(-1)


def _levels(size: int, percent: int) -> set[int]:
    """The levels at which a set of this size can meet others. Two linked sets
    meet at the level of the larger one."""
    return {size.bit_length() - 1, (size * 100 // percent).bit_length() - 1}


def index_entries(found: np.ndarray, frequency: np.ndarray, percent: int, usual: float) -> np.ndarray:
    """The index entries of a set: linked sets have at least one in common.

    `frequency` has a count for each shingle, `usual` is the average count."""
    order = np.lexsort((found, frequency))
    found, frequency = found[order], frequency[order]
    covered = len(found) - -(-percent * len(found) // 100) + 1
    # How many shingles of a group make up an entry.
    together = 1 + (frequency > 2 * usual + 64) + (frequency > 8 * usual + 1024)
    if together[covered - 1] == 1:
        return mix(found[:covered])
    entries = []
    for level in _levels(len(found), percent):
        if level < _LEAST_GROUPED_LEVEL:
            entries.append(mix(found[:covered]))
            continue
        groups = np.where(together == 1, found, mix(found) % np.uint64(1 << level - 3) + (together.astype(np.uint64) << np.uint64(60)))
        by_group = np.argsort(groups, kind="stable")
        starts = np.flatnonzero(np.concatenate(([True], np.diff(groups[by_group]) != 0)))
        rank = np.empty(len(found), np.int64)
        rank[by_group] = np.arange(len(found)) - np.repeat(starts, np.diff(np.append(starts, len(found))))
        end = int(np.searchsorted(np.cumsum((rank >= together - 1) | (together == 1)), covered)) + 1
        single = together[:end] == 1
        entries.append(mix(found[:end][single]))
        members: dict[tuple[int, int], list[int]] = {}
        for shingle, group, size in zip(found[:end][~single].tolist(), groups[:end][~single].tolist(), together[:end][~single].tolist()):
            members.setdefault((group, size), []).append(shingle)
        for (_, size), inside in members.items():
            joined = np.array(list(combinations(sorted(inside), size)), np.uint64)
            if len(joined):
                entry = np.full(len(joined), level, np.uint64)
                for column in joined.T:
                    entry = mix(entry ^ column)
                entries.append(entry)
    return np.unique(np.concatenate(entries))


def _sign(batches: Iterator[pa.RecordBatch], width: int, percent: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    usual = float(counts.mean(dtype=np.float64))
    for batch in slices(batches):
        sizes, high, low, entries, slots = [], [], [], [], []
        for words in batch_word_hashes(batch.column("text").to_pylist()):
            found = shingles(words, width)
            sizes.append(len(found))
            high.append(int(found.sum(dtype=np.uint64).view(np.int64)))
            low.append(int(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)))
            entries.append(index_entries(found, counts[_slot(found, len(counts))], percent, usual).view(np.int64) if len(found) else None)
            held = np.bincount((found % np.uint64(_BOUND_SLOTS)).astype(np.int64), minlength=_BOUND_SLOTS)
            slots.append(np.minimum(held, 255).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(high, pa.int64()),
             pa.array(low, pa.int64()), pa.array(entries, pa.list_(pa.int64())), pa.array(slots, pa.binary())],
            names=["doc_id", "text_hash", "n_shingles", "high", "low", "entries", "slots"])


def _candidates(work: Workspace, sets: DataFrame, percent: int, most_paired: int) -> DataFrame:
    """Edges (a, b) that connect all sets which may be linked."""
    # Most entries belong to one set only. A window finds the others in a single shuffle.
    holders = Window.partitionBy("entry")
    found = work.store(
        sets.select("set_id", "n", F.explode("entries").alias("entry"))
        .withColumns({"held_by": F.count("*").over(holders), "first_id": F.min("set_id").over(holders)}).where("held_by > 1"))
    few = found.where(F.col("held_by") <= most_paired).select("entry", "set_id", "n")
    pairs = (few.select("entry", F.col("set_id").alias("a"), F.col("n").alias("n_a"))
             .join(few.select("entry", F.col("set_id").alias("b"), F.col("n").alias("n_b")), "entry")
             .where((F.col("a") < F.col("b")) & (100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")))
             .select("a", "b", "n_a", "n_b").distinct())
    slots = sets.select("set_id", "slots")
    near = (pairs.join(slots.toDF("a", "slots_a"), "a").join(slots.toDF("b", "slots_b"), "b")
            .mapInArrow(lambda batches: _within_bound(batches, percent), "a long, b long"))
    many = found.where(F.col("held_by") > most_paired).select(F.col("first_id").alias("a"), F.col("set_id").alias("b"))
    return near.unionByName(many.distinct())


def _within_bound(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Keep pairs whose sets may have enough in common: in each slot, no more
    than the smaller of the two counts. A count of 255 stands for any above."""
    def counts(column: pa.Array) -> np.ndarray:
        held = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, _BOUND_SLOTS).astype(np.int64)
        return np.where(held == 255, 1 << 40, held)

    for batch in slices(batches):
        most = np.minimum(counts(batch.column("slots_a")), counts(batch.column("slots_b"))).sum(axis=1)
        size = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
        most = np.minimum(most, size)
        near = pa.array(100 * most >= percent * (size - most))
        yield pa.RecordBatch.from_arrays([batch.column("a").filter(near), batch.column("b").filter(near)], names=["a", "b"])


def _compared(work: Workspace, texts: DataFrame, sets: DataFrame, clusters: DataFrame, width: int, percent: int,
              block_shingles: int, block_sets: int) -> DataFrame:
    """Edges (a, b) that connect exactly the linked sets. A large cluster is cut
    into blocks, and every two blocks are compared in a group of their own."""
    inside = clusters.withColumnRenamed("node", "set_id").join(sets.select("set_id", "n", "doc"), "set_id")
    blocks = inside.groupBy("component").agg(F.ceil(F.greatest(
        F.sum("n") / block_shingles, F.count("*") / block_sets)).cast("int").alias("n_blocks"))
    placed = (inside.join(blocks, "component")
              .withColumn("block", F.pmod(F.xxhash64("set_id"), F.col("n_blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
              .groupBy("doc.doc_id", "doc.text_hash", "set_id")
              .agg(F.collect_list(F.struct("component", "block", F.least("block", "other").alias("i"),
                                           F.greatest("block", "other").alias("j"))).alias("places")))
    placed = work.store(placed)
    found = likely_among(texts, "text_hash", placed).alias("t").join(placed.alias("p"), F.col("t.text_hash").eqNullSafe(F.col("p.text_hash"))
                                  & F.col("t.doc_id").eqNullSafe(F.col("p.doc_id")))
    return (found.select("set_id", "t.text", F.inline("places")).groupBy("component", "i", "j")
            .applyInPandas(lambda group: _linked(group, width, percent), "a long, b long"))


def _linked(group: pd.DataFrame, width: int, percent: int) -> pd.DataFrame:
    """Compare the sets of one block with each other, or with those of a second
    block, and connect the linked ones."""
    group = group.drop_duplicates("set_id").sort_values("block", ignore_index=True)
    found = [shingles(words, width) for words in batch_word_hashes(group["text"].tolist())]
    sizes = np.array([len(s) for s in found])
    split = int((group["block"] == group["block"][0]).sum())
    left, right = slice(0, split), slice(0 if split == len(found) else split, len(found))
    common = _intersections(found, left, right)
    linked = 100 * common >= percent * (sizes[left, None] + sizes[None, right] - common)
    # Every set takes the smallest label among its links until none changes.
    label = np.arange(len(found))
    while True:
        before = label.copy()
        label[left] = np.minimum(label[left], np.where(linked, label[None, right], len(found)).min(axis=1))
        label[right] = np.minimum(label[right], np.where(linked, label[left, None], len(found)).min(axis=0))
        if (label == before).all():
            break
    ids, joined = group["set_id"].to_numpy(), label != np.arange(len(found))
    return pd.DataFrame({"a": ids[label[joined]], "b": ids[joined]})


def _intersections(found: list[np.ndarray], left: slice, right: slice, columns: int = 4096) -> np.ndarray:
    """The size of the intersection of every left with every right set, as
    products of 0/1 matrices with one column for each shingle that repeats."""
    values, place, times = np.unique(np.concatenate(found), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(found)), [len(s) for s in found])
    column = np.cumsum(times > 1) - 1
    repeats = times[place] > 1
    owner, column = owner[repeats], column[place[repeats]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((left.stop - left.start, right.stop - right.start), np.float32)
    for start in range(0, int((times > 1).sum()), columns):
        now = slice(*np.searchsorted(column, [start, start + columns]))
        held = np.zeros((len(found), columns), np.float32)
        held[owner[now], column[now] - start] = 1
        total += held[left] @ held[right].T
    # With one block a set also meets itself, in shingles that do not repeat.
    return total.astype(np.int64)
