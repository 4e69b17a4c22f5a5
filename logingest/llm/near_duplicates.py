"""Near-duplicate documents: SuperMinHash, banding, verification, grouping.

1. One pass over the texts takes each document's set of word shingles, its
   size, a 128-bit digest and SuperMinHash band keys. Documents with equal
   digests have equal sets, so only one of them goes on.
2. Sets that share a band key are candidates of each other. Chains of
   candidates form clusters.
3. Each cluster is checked on full sets: a set's intersections with all
   others of its group are counted through an index of shingles, and
   union-find keeps only links that join two components. A cluster with many
   shingles is cut into blocks, and every pair of blocks is one group, so no
   task holds more than two blocks and no pairs are written out.
4. Connected components over those links give the classes.

With the default 25 bands of 5 slots, a pair at the least similarity of 0.8
is missed as a candidate with a probability under 0.0001.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow import bounded, slices
from .components import component_labels
from .prefilter import likely_among
from .shingles import batch_word_hashes, mix, shingles
from .storage import Workspace
from .superminhash import band_keys, signature

SLOTS = 128
ROWS = 5
BANDS = 25
BLOCK_SHINGLES = 1 << 18


def near_duplicate_classes(docs: DataFrame, width: int = 5, percent: int = 80,
                           ranks: Callable[[np.ndarray], np.ndarray] = partial(signature, slots=SLOTS),
                           block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Group documents whose shingle sets are linked.

    `docs` has doc_id and text; other columns are ignored. A set holds the
    distinct runs of `width` words; a shorter text is one run. Two documents
    are linked if 100 * intersection >= percent * union. Texts that are null
    or have no words have empty sets and no links. `ranks` gives the signature
    of a set, of at least 125 slots.

    Returns one row per document: doc_id, n_shingles, component_id (the
    smallest doc_id reachable over links; null only if no id is there), kept
    (whether the two ids are equal). Repeated rows are repeated in the result.
    """
    return _classes(docs, width, percent, ranks, block_shingles).drop("text_hash", "class")


def _classes(docs: DataFrame, width: int, percent: int, ranks: Callable[[np.ndarray], np.ndarray] = partial(signature, slots=SLOTS),
             block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """`near_duplicate_classes` with the hash of each text and its class, which
    is null for texts without words."""
    work = Workspace(docs.sparkSession, "near-duplicates")
    texts = bounded(docs).select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    signed = work.store(texts.mapInArrow(
        lambda batches: _sign(batches, width, ranks),
        "doc_id long, text_hash long, n_shingles long, high long, low long, bands array<long>"))
    # One representative document for each distinct set, under a new short id.
    sets = work.store(
        signed.where("n_shingles > 0").groupBy("high", "low")
        .agg(F.min(F.struct("doc_id", "text_hash")).alias("doc"), F.first("n_shingles").alias("n_shingles"),
             F.first("bands").alias("bands"))
        .withColumn("set_id", F.monotonically_increasing_id()))
    members = sets.select("set_id", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.min("set_id").alias("a"), F.max("set_id").alias("last")).where("a < last")
    clusters = component_labels(members.join(shared.select("band", "a"), "band").select("a", F.col("set_id").alias("b")))
    links = component_labels(_verified_links(work, texts, sets, clusters, width, percent, block_shingles))

    classes = (signed.join(sets.select("high", "low", "set_id"), ["high", "low"], "left")
               .join(links.withColumnRenamed("node", "set_id"), "set_id", "left")
               .select("doc_id", "text_hash", "n_shingles", F.coalesce("component", "set_id").alias("class")))
    smallest = classes.where(F.col("class").isNotNull()).groupBy("class").agg(F.min("doc_id").alias("first_id"))
    component_id = F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("first_id"))
    result = Workspace(docs.sparkSession, "near-duplicate-classes").store(
        classes.join(smallest, "class", "left")
        .select("doc_id", "text_hash", "class", "n_shingles", component_id.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
    work.clear()
    return result


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each class of near duplicates, all columns.

    The document with the smallest id stays, and of several texts under that id
    the one with the smallest hash. Texts without words have no near duplicates.
    Of rows that repeat both id and text, one stays; different texts that share
    an id only by mistake are different documents and stay."""
    classes = _classes(docs, width, percent)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    kept = (classes.where("class IS NOT NULL").groupBy("class").agg(first).select("first.doc_id", "first.text_hash")
            .unionByName(classes.where("class IS NULL").select("doc_id", "text_hash").distinct())
            .toDF("_kept_id", "_kept_text"))
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))

    def same(doc_id: str, text: str) -> Column:
        return F.col("doc_id").eqNullSafe(F.col(doc_id)) & (F.col("_text_key") == F.col(text))

    rows = keyed.join(kept, same("_kept_id", "_kept_text"), "left_semi")
    repeated = keyed.groupBy("doc_id", "_text_key").count().where("count > 1").select("doc_id", "_text_key").toDF("_again_id", "_again_text")
    is_repeated = same("_again_id", "_again_text")
    return (rows.join(repeated, is_repeated, "left_anti")
            .unionByName(rows.join(repeated, is_repeated, "left_semi").dropDuplicates(["doc_id", "_text_key"])).drop("_text_key"))


def _sign(batches: Iterator[pa.RecordBatch], width: int, ranks: Callable[[np.ndarray], np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sizes, high, low, bands = [], [], [], []
        for words in batch_word_hashes(batch.column("text").to_pylist()):
            found = shingles(words, width)
            sizes.append(len(found))
            high.append(int(found.sum(dtype=np.uint64).view(np.int64)))
            low.append(int(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).view(np.int64)))
            bands.append(band_keys(ranks(found), ROWS, BANDS).view(np.int64) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(sizes, pa.int64()), pa.array(high, pa.int64()),
             pa.array(low, pa.int64()), pa.array(bands, pa.list_(pa.int64()))],
            names=["doc_id", "text_hash", "n_shingles", "high", "low", "bands"])


def _verified_links(work: Workspace, texts: DataFrame, sets: DataFrame, clusters: DataFrame, width: int, percent: int,
                    block_shingles: int) -> DataFrame:
    """Links (a, b) between sets of one cluster that hold on full sets and
    connect all that is connected."""
    candidates = clusters.withColumnRenamed("node", "set_id").join(sets.drop("bands"), "set_id")
    blocks = candidates.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("n_blocks"))
    block = F.pmod(F.xxhash64("set_id"), F.col("n_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    placed = (candidates.join(blocks, "component").withColumn("block", block).withColumn("other", other)
              .select("set_id", "component", "block", F.least("block", "other").alias("i"),
                      F.greatest("block", "other").alias("j"), "doc.doc_id", "doc.text_hash"))
    keys = work.store(placed.groupBy("doc_id", "text_hash", "set_id")
                      .agg(F.collect_list(F.struct("component", "block", "i", "j")).alias("places")))
    found = likely_among(texts, "text_hash", keys).alias("t").join(
        keys.alias("k"), F.col("t.text_hash").eqNullSafe(F.col("k.text_hash")) & F.col("t.doc_id").eqNullSafe(F.col("k.doc_id")))
    grouped = found.select("set_id", "t.text", F.inline("places"))
    return grouped.groupBy("component", "i", "j").applyInPandas(
        lambda group: _link_group(group, width, percent), "a long, b long")


def _link_group(group: pd.DataFrame, width: int, percent: int) -> pd.DataFrame:
    """Link the sets of one block, or those of one block to those of another."""
    group = group.drop_duplicates("set_id").sort_values(["block", "set_id"], ignore_index=True)
    ids, block = group["set_id"].to_numpy(), group["block"].to_numpy()
    sets = [shingles(words, width) for words in batch_word_hashes(group["text"].tolist())]
    sizes = np.array([len(s) for s in sets])
    # With two blocks, look up those of the second in an index of the first.
    indexed = int((block == block[0]).sum())
    lookups = range(1, indexed) if indexed == len(sets) else range(indexed, len(sets))
    values = np.concatenate(sets[:indexed])
    owners = np.repeat(np.arange(indexed), sizes[:indexed])
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]

    component = np.arange(len(sets))
    links = []
    for i in lookups:
        starts = np.searchsorted(values, sets[i], "left")
        counts = np.searchsorted(values, sets[i], "right") - starts
        hits = np.repeat(starts - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
        common = np.bincount(owners[hits], minlength=indexed)[:min(i, indexed)]
        near = np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[:len(common)] - common))
        joined, firsts = np.unique(component[near], return_index=True)
        new = joined != component[i]
        links += [(ids[i], ids[j]) for j in near[firsts[new]]]
        component[np.isin(component, joined[new])] = component[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
