"""Score texts with a hashed maximum-entropy language model.

Counts of all tokens of the training documents give a base model. On top, the
more frequent words are predicted from the words before them. They are the
leaves of a Huffman tree, and each step from its root is a logistic choice between
two branches, by weights of hashed features (the previous word, the one before it,
and both together). A word thus takes about as many steps as its information has
bits. All other words share one leaf, whose probability is dealt out as in the
base model.

Training starts from the word frequencies and uses all training documents, of
which it needs only how often each run of three words occurs. Spark counts equal
runs together. Generalized iterative scaling then fits one kind of feature after
the other: over all runs, each weight's branches are tallied as taken and as
expected so far, and the weight moves by the logarithm of their ratio. A second
pass over the kinds fits the training documents more closely, but others less well.
The numbers of leaves and weights grow with the square root of the count of tokens,
about as fast as a language shows new words.
Tokens are handled as 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapify, heappop, heapreplace
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow import bounded, slices
from .shingles import batch_word_hashes, mix
from .storage import Workspace

LEAST_WORDS = 1 << 13
WEIGHTS_PER_WORD = 128
LEAST_WEIGHTS = 1 << 21
END = np.uint64(0x454E44)
FREQUENT_TOKENS = 1 << 18
# A task reads so many tokens for each weight that its texts outweigh its changes.
TOKENS_PER_WEIGHT = 1
LEAST_TASKS = 8
MERGED_AT_ONCE = 32
# Branches as frequent as before that are added to each weight's tallies.
PRIOR = 32
_BLOCK = 1 << 17
_BATCH = 4096
_TALLIES = "block int, task int, seen binary, tallies binary"
# The features: the word before, the one before it, and both. Each kind has its
# own part of the weights, from and to so many quarters.
_KINDS = ((0, 1), (1, 2), (2, 4))
# A run of three words is a number with so many bits for each.
_BITS = 21
_LAST = (1 << _BITS) - 1
_RUNS_AT_ONCE = 4_000_000
_TOKENS_PER_BUCKET = 1 << 22
_RUNS_PER_ROW = 1 << 17


@dataclass
class Counts:
    """Token counts of the training documents: totals, and the most frequent
    tokens, of which there is a bounded number."""

    total: int
    distinct: int
    tokens: np.ndarray
    counts: np.ndarray

    def log10(self, counts: np.ndarray) -> np.ndarray:
        return np.log10((counts + 1) / (self.total + self.distinct + 1))


def predicted_words(total: int) -> int:
    """How many words have their own leaf after `total` tokens."""
    return max(LEAST_WORDS, 4 * isqrt(total))


def count_tokens(docs: DataFrame) -> DataFrame:
    """Counts of all tokens of all texts, with one end token for each document:
    token, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, ends = [], 0, 0

        def emit() -> pa.RecordBatch:
            tokens, counts = np.unique(np.concatenate(held), return_counts=True)
            tokens, counts = np.append(tokens, END), np.append(counts, ends)
            return pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(counts.astype(np.int64))], names=["token", "n"])

        for batch in slices(batches):
            for words in batch_word_hashes(batch.column("text").to_pylist()):
                held.append(words)
                size, ends = size + len(words), ends + 1
            if size > 4_000_000:
                yield emit()
                held, size, ends = [], 0, 0
        if held:
            yield emit()

    return docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


def frequent_counts(counts: DataFrame) -> Counts:
    """Totals, and the most frequent tokens by hash, among them all that have
    their own leaf."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.count(F.lit(1)).alias("distinct")).first()
    top = counts.orderBy(F.desc("n"), "token").limit(max(FREQUENT_TOKENS, predicted_words(total.total))).toPandas()
    tokens = top["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return Counts(total.total, total.distinct, tokens[order], top["n"].to_numpy(np.int64)[order])


def _binary_tree(mass: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A Huffman tree over at least two leaves: the parent of each node, whether
    it is the second branch there, and its mass. Leaves come first, the root last."""
    leaves = len(mass)
    mass = np.concatenate((mass, np.zeros(leaves - 1)))
    parent, second = np.zeros(len(mass), np.int64), np.zeros(len(mass), bool)
    heap = list(zip(mass[:leaves].tolist(), range(leaves)))
    heapify(heap)
    for node in range(leaves, len(mass)):
        (less, a), (more, b) = heappop(heap), heap[0]
        heapreplace(heap, (less + more, node))
        parent[[a, b]], second[b], mass[node] = node, True, less + more
    return parent, second, mass


class MaxEntModel:
    """A binary tree of words, and the weights of the features at its nodes."""

    def __init__(self, counts: Counts):
        words = predicted_words(counts.total)
        frequent = np.argsort(-counts.counts, kind="stable")[:words]
        # Entry 0 stands for all other words; entries are ordered by frequency.
        self.entry = np.zeros(len(counts.tokens) + 1, np.int64)
        self.entry[frequent] = np.arange(1, len(frequent) + 1)
        mass = np.zeros(max(len(frequent) + 1, 2))
        mass[1:len(frequent) + 1] = (counts.counts[frequent] + 1) / (counts.total + counts.distinct + 1)
        mass[0] = max(1 - mass.sum(), 1e-12)
        self.other = mass[0]
        parent, second, masses = _binary_tree(np.maximum(mass, 1e-12))
        # At each inner node, the log odds of its second branch by mass.
        inner = np.zeros((len(mass) - 1, 2))
        inner[parent[:-1] - len(mass), second[:-1].astype(int)] = masses[:-1]
        self.biases = np.log(inner[:, 1] / inner[:, 0]).astype(np.float32)
        # The weights of a feature at a node and at the next two below it on each
        # side lie side by side: places 1 to 7 of 8.
        tops, places = list(range(len(inner))), [1] * len(inner)
        above, side = (parent[len(mass):] - len(mass)).tolist(), second[len(mass):].tolist()
        for node in reversed(range(len(inner) - 1)):
            if places[above[node]] < 4:
                tops[node], places[node] = tops[above[node]], 2 * places[above[node]] + side[node]
        self.salts, self.places = mix(np.array(tops, np.uint64) + np.uint64(1)), np.array(places, np.uint64)
        # The inner nodes above each leaf and the branches taken there, leaf by leaf.
        at, owners, nodes, taken = np.arange(len(mass)), [], [], []
        while len(below := np.flatnonzero(at < len(masses) - 1)):
            owners.append(below)
            taken.append(second[at[below]])
            at[below] = parent[at[below]]
            nodes.append(at[below] - len(mass))
        order = np.argsort(np.concatenate(owners), kind="stable")
        self.nodes, self.taken = np.concatenate(nodes)[order].astype(np.int32), np.concatenate(taken)[order]
        self.depths = np.bincount(np.concatenate(owners), minlength=len(mass))
        self.firsts = np.cumsum(self.depths) - self.depths
        self.weights = np.zeros(max(LEAST_WEIGHTS, 1 << (WEIGHTS_PER_WORD * words - 1).bit_length()), np.float32)

    def part(self, kind: int) -> slice:
        """The weights of one kind of feature."""
        first, end = (len(self.weights) // 4 * quarter for quarter in _KINDS[kind])
        return slice(first, end)

    def _steps(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All steps from the root to the last words of `runs`: how many each has,
        the nodes, and whether the second branch is taken."""
        entries = runs & _LAST
        depths = self.depths[entries]
        at = np.repeat(self.firsts[entries] - np.cumsum(depths) + depths, depths) + np.arange(depths.sum())
        return depths, self.nodes[at], self.taken[at]

    def _places(self, runs: np.ndarray, depths: np.ndarray, nodes: np.ndarray, kinds: int) -> list[np.ndarray]:
        """Where the weights of the first kinds of features are, for each step."""
        salts, inside, places = self.salts[nodes], self.places[nodes], []
        for kind, words in enumerate((runs >> _BITS & _LAST, runs >> 2 * _BITS, runs >> _BITS)[:kinds]):
            part = self.part(kind)
            shift = np.uint64(68 - (part.stop - part.start).bit_length())
            feature = np.repeat(mix(words.view(np.uint64)), depths)
            places.append(((feature + salts >> shift << np.uint64(3)) | inside).view(np.int64) + part.start)
        return places

    def log_chances(self, runs: np.ndarray) -> np.ndarray:
        """The natural log probability of each run's last word after the others."""
        out = np.zeros(len(runs))
        for i in range(0, len(runs), _BATCH):
            depths, nodes, taken = self._steps(runs[i:i + _BATCH])
            scores = self.biases[nodes]
            for places in self._places(runs[i:i + _BATCH], depths, nodes, len(_KINDS)):
                scores += self.weights[places]
            against = np.where(taken, -scores, scores)
            # log(1 + exp(x)), which is x for large x.
            chances = np.maximum(against, 0) + np.log(1 + np.exp(-np.abs(against)))
            out[i:i + _BATCH] = -np.add.reduceat(chances, np.cumsum(depths) - depths, dtype=np.float64)
        return out

    def tally(self, runs: np.ndarray, times: np.ndarray, kind: int, tallies: np.ndarray) -> None:
        """Add runs that occur so many times to the tallies of one kind's weights:
        how often the first and second branch are taken, and how often the model
        expects them, by the features up to this kind."""
        taken_so_far, expected = tallies
        for i in range(0, len(runs), _BATCH):
            depths, nodes, taken = self._steps(runs[i:i + _BATCH])
            *earlier, own = self._places(runs[i:i + _BATCH], depths, nodes, kind + 1)
            scores = self.biases[nodes]
            for places in earlier:
                scores += self.weights[places]
            first = 2 * (own - self.part(kind).start)
            visits = np.repeat(times[i:i + _BATCH].astype(np.float32), depths)
            np.add.at(taken_so_far, first + taken, visits)
            np.add.at(expected, first, visits / (1 + np.exp(scores)))
            np.add.at(expected, first + 1, visits / (1 + np.exp(-scores)))


def scaled(tallies: np.ndarray) -> np.ndarray:
    """The weights that bring the expected branches to those taken. `tallies` has a
    row for each: first and second branch taken, first and second expected."""
    taken, expected = tallies[:, :2], tallies[:, 2:]
    prior = PRIOR * expected / np.maximum(expected.sum(axis=1, keepdims=True), 1e-9) + 1e-6
    moves = np.log((taken + prior) / (expected + prior))
    return moves[:, 1] - moves[:, 0]


def word_runs(entries: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Each entry with the two before it, as one number; nothing reaches over a
    document's start."""
    before = np.concatenate(([-1], entries[:-1])) + 2
    second = np.concatenate(([-1, -1], entries[:-2]))[:len(entries)] + 2
    before[starts] = 0
    second[starts] = 0
    second[starts[starts + 1 < len(entries)] + 1] = 0
    return before << 2 * _BITS | second << _BITS | entries


def distinct_runs(runs: np.ndarray, most: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """The distinct runs in order, and how many times each occurs, in single bytes.
    One that occurs more than `most` times comes several times."""
    found, times = np.unique(runs, return_counts=True)
    visits = -(-times // most)
    parts = np.full(visits.sum(), most, np.uint8)
    parts[np.cumsum(visits) - 1] = times - most * (visits - 1)
    return np.repeat(found, visits), parts


def count_runs(docs: DataFrame, known: Broadcast, total: int) -> DataFrame:
    """How often each run of three words occurs in all documents. `known` has the
    token counts and the model. Returns rows of many runs each: runs and times, as
    packed numbers."""
    buckets = max(LEAST_TASKS, -(-total // _TOKENS_PER_BUCKET))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, model = known.value
        held, size = [], 0

        def emit() -> pa.RecordBatch:
            runs, times = distinct_runs(np.concatenate(held), most=255)
            # Runs after the same two words share a bucket.
            bucket = (mix((runs >> _BITS).view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            bounds = np.searchsorted(bucket[order], np.arange(1, buckets))
            return pa.RecordBatch.from_arrays(
                [pa.array(np.arange(buckets, dtype=np.int32)), pa.array([part.tobytes() for part in np.split(runs[order], bounds)]),
                 pa.array([part.tobytes() for part in np.split(times[order], bounds)])], names=["bucket", "runs", "times"])

        for batch in slices(batches, 200):
            _, _, entries, starts = _entries(list(batch_word_hashes(batch.column("text").to_pylist())), counts, model)
            held.append(word_runs(entries, starts))
            size += len(entries)
            if size > _RUNS_AT_ONCE:
                yield emit()
                held, size = [], 0
        if held:
            yield emit()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(np.frombuffer(row["runs"], np.int64), np.frombuffer(row["times"], np.uint8))
                for batch in slices(batches, 1) for row in batch.to_pylist()]
        if not sum(len(runs) for runs, _ in held):
            return
        runs, times = (np.concatenate(parts) for parts in zip(*held))
        held.clear()
        order = np.argsort(runs)
        runs, times = runs[order], times[order]
        firsts = np.flatnonzero(np.concatenate(([True], runs[1:] != runs[:-1])))
        runs, times = runs[firsts], np.add.reduceat(times, firsts, dtype=np.int64).astype(np.float32)
        for i in range(0, len(runs), _RUNS_PER_ROW):
            yield pa.RecordBatch.from_arrays([pa.array([runs[i:i + _RUNS_PER_ROW].tobytes()]), pa.array([times[i:i + _RUNS_PER_ROW].tobytes()])],
                                             names=["runs", "times"])

    return (docs.select("text").mapInArrow(count, "bucket int, runs binary, times binary").repartitionById(buckets, "bucket")
            .select("runs", "times").mapInArrow(add, "runs binary, times binary"))


def _pack(block: int, task: int, tallies: np.ndarray) -> pa.RecordBatch:
    """A block of tallies without its empty rows. Half-precision numbers hold the
    fourth roots of any count to a fifth of a percent."""
    seen = tallies.any(axis=1)
    return pa.RecordBatch.from_arrays(
        [pa.array([block], pa.int32()), pa.array([task], pa.int32()), pa.array([np.packbits(seen).tobytes()]),
         pa.array([np.sqrt(np.sqrt(tallies[seen])).astype(np.float16).tobytes()])], names=["block", "task", "seen", "tallies"])


def _add(tallies: np.ndarray, found: dict) -> None:
    """Add packed tallies to a block's sums."""
    seen = np.unpackbits(np.frombuffer(found["seen"], np.uint8), count=len(tallies)).view(bool)
    tallies[seen] += np.frombuffer(found["tallies"], np.float16).reshape(-1, 4).astype(np.float32) ** 4


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the tallies of equal blocks and tasks."""
    held: dict[tuple[int, int], np.ndarray] = {}
    for batch in slices(batches, 1):
        for found in batch.to_pylist():
            _add(held.setdefault((found["block"], found["task"]), np.zeros((_BLOCK, 4), np.float32)), found)
    for (block, task), tallies in held.items():
        yield _pack(block, task, tallies)


def _entries(words: list[np.ndarray], counts: Counts, model: MaxEntModel) -> tuple[np.ndarray, ...]:
    """All tokens of the documents with their ends: tokens, place among the
    frequent ones (or the last place), entries, and starts of documents."""
    tokens = np.concatenate([part for w in words for part in (w, [END])]).astype(np.uint64)
    lengths = np.array([len(w) + 1 for w in words])
    starts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    at = np.searchsorted(counts.tokens, tokens)
    at[at == len(counts.tokens)] = 0
    known = counts.tokens[at] == tokens if len(counts.tokens) else np.zeros(len(tokens), bool)
    at = np.where(known, at, len(counts.tokens))
    return tokens, at, model.entry[at], starts


def train(docs: DataFrame, counts: Counts) -> MaxEntModel:
    """Fit the weights on all documents. The tasks' tallies are merged in a tree,
    so that the driver receives about as much as the table of weights holds."""
    model = MaxEntModel(counts)
    spark = docs.sparkSession
    work = Workspace(spark, "language-model")
    tasks = max(LEAST_TASKS, -(-counts.total // (TOKENS_PER_WEIGHT * len(model.weights))))
    known = spark.sparkContext.broadcast((counts, model))
    counted = work.store(count_runs(docs, known, counts.total))
    known.destroy()
    for kind in range(len(_KINDS)):
        current = spark.sparkContext.broadcast(model)

        def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = current.value
            part = model.part(kind)
            tallies = np.zeros((2, 2 * (part.stop - part.start)), np.float32)
            for batch in slices(batches, 1):
                for row in batch.to_pylist():
                    model.tally(np.frombuffer(row["runs"], np.int64), np.frombuffer(row["times"], np.float32), kind, tallies)
            rows = tallies.reshape(2, -1, 2)
            for i in range(0, rows.shape[1], _BLOCK):
                block = np.concatenate(rows[:, i:i + _BLOCK], axis=1)
                if block.any():
                    yield _pack(i // _BLOCK, TaskContext.get().partitionId(), block)

        tallies, left = counted.coalesce(tasks).mapInArrow(tally, _TALLIES), tasks
        while left > 1:
            left = -(-left // MERGED_AT_ONCE)
            tallies = (tallies.withColumn("task", F.floor(F.col("task") / MERGED_AT_ONCE).cast("int"))
                       .repartition("block", "task").mapInArrow(_merge, _TALLIES))
        weights = model.weights[model.part(kind)]
        for found in tallies.toLocalIterator():
            block = np.zeros((_BLOCK, 4), np.float32)
            _add(block, found.asDict())
            weights[found.block * _BLOCK:(found.block + 1) * _BLOCK] = scaled(block)
        current.destroy()
    work.clear()
    return model


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """Score all whole texts, learning from those for which `held_out` is not
    true. `docs` has doc_id and text; a null text is empty.

    Returns doc_id, held_out, n_tokens (words and the end), n_known (tokens
    seen in training), train_tokens, base_score and score: the log10
    probability by add-one counts and by the model. Frequent tokens are looked
    up in a table of bounded size, all others by a join with the counts."""
    spark = docs.sparkSession
    work = Workspace(spark, "document-scores")
    rows = bounded(docs).select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = rows.where(~F.col("held_out"))
    all_counts = work.store(count_tokens(training))
    counts = frequent_counts(all_counts)
    model = train(training, counts)
    shared = spark.sparkContext.broadcast((counts, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, model = shared.value
        base = np.append(counts.log10(counts.counts), 0.0)
        for batch in slices(batches, 200):
            words = list(batch_word_hashes(batch.column("text").to_pylist()))
            tokens, at, entries, starts = _entries(words, counts, model)
            runs, which = np.unique(word_runs(entries, starts), return_inverse=True)
            chances = model.log_chances(runs)[which] / np.log(10)
            chances[entries == 0] += base[at[entries == 0]] - np.log10(model.other)
            rare = at == len(counts.tokens)
            per_document = np.add.reduceat(rare.astype(np.int64), starts)
            offsets = np.concatenate(([0], np.cumsum(per_document))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array([len(w) + 1 for w in words], pa.int64()),
                 pa.array(np.add.reduceat(base[at], starts)), pa.array(np.add.reduceat(chances, starts)),
                 pa.ListArray.from_arrays(offsets, pa.array(tokens[rare].view(np.int64)))],
                names=["doc_id", "held_out", "n_tokens", "base_score", "score", "rare"])

    scored = work.store(rows.mapInArrow(score, "doc_id long, held_out boolean, n_tokens long, base_score double, score double, rare array<long>")
                        .withColumn("row", F.monotonically_increasing_id()))
    chance = F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(counts.total + counts.distinct + 1)))
    rare = (scored.select("row", F.explode("rare").alias("token")).join(all_counts, "token", "left").groupBy("row")
            .agg(F.sum(chance).alias("rare_score"), F.count(F.when(F.col("n").isNull(), 1)).alias("unknown")))
    rest = F.coalesce("rare_score", F.lit(0.0))
    result = Workspace(spark, "scores").store(scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        F.lit(counts.total).cast("long").alias("train_tokens"), (F.col("base_score") + rest).alias("base_score"),
        (F.col("score") + rest).alias("score")))
    work.clear()
    return result
