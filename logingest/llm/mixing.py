"""Mix sources to target weights, also where documents belong to several.

Documents are summed up by the set of sources they belong to. A minimum-cost
flow then routes the capacity of these patterns to the sources' quotas: the
first copy of a document is free and each further copy costs more, so the mix
repeats as little as it can. The flow graph has a node for each pattern and
source and never sees single documents. Within a pattern, documents are taken
whole: those that are large against the quota are chosen first, and small ones
fill the rest in an order fixed by a seed.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .storage import Workspace

WORD = r"[^\x20\x09-\x0D]+"
ROWS_PER_BUCKET = 100_000
# A document is large if this many of its size exceed what its pattern has to fill.
LARGE_PARTS = 64
# So many large documents exceed what is to fill four times.
MOST_LARGE = 4 * LARGE_PARTS


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                   most_copies: int = 2) -> dict[str | None, float]:
    """Targets of all sources, which share `share` times the total size.

    Sources take the weights in turn, by name in code-point order, null last.
    A target stops at `most_copies` times its source's size; what is left is
    shared again among the others by weight until no target is above."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    targets: dict[str | None, float] = {}
    left = share * sum(sizes.values())
    open_names = set(names)
    while open_names:
        total = sum(weight[name] for name in open_names)
        full = {name for name in open_names if left * weight[name] / total > most_copies * sizes[name]}
        if not full:
            targets |= {name: left * weight[name] / total for name in open_names}
            break
        for name in full:
            targets[name] = float(most_copies * sizes[name])
        left -= sum(targets[name] for name in full)
        open_names -= full
    return targets


def route(patterns: dict[int, tuple[int, list[str | None]]], quotas: dict[str | None, float],
          most_copies: int) -> dict[int, dict[str | None, int]]:
    """The words that each pattern gives each source.

    `patterns` has the size and the sources of each pattern. Successive
    cheapest paths fill the quotas; copy number c costs c * c, so flow is
    moved between sources before documents are repeated once more."""
    edges: list[list[int]] = []  # from, to, capacity left, cost
    out: dict[object, list[int]] = {}

    def connect(a: object, b: object, capacity: int, cost: int) -> int:
        for u, v, room, price in ((a, b, capacity, cost), (b, a, 0, -cost)):
            out.setdefault(u, []).append(len(edges))
            edges.append([u, v, room, price])
        return len(edges) - 2

    carried = {}
    for pattern, (size, sources) in patterns.items():
        for copy in range(most_copies):
            connect("start", ("pattern", pattern), size, copy * copy)
        for source in sources:
            carried[pattern, source] = connect(("pattern", pattern), ("source", source), most_copies * size, 0)
    for source, quota in quotas.items():
        connect(("source", source), "end", round(quota), 0)

    while True:
        cost, via, queue = {"start": 0}, {}, deque(["start"])
        while queue:
            u = queue.popleft()
            for e in out.get(u, ()):
                _, v, room, price = edges[e]
                if room > 0 and cost[u] + price < cost.get(v, float("inf")):
                    cost[v], via[v] = cost[u] + price, e
                    queue.append(v)
        if "end" not in cost:
            break
        path, v = [], "end"
        while v != "start":
            path.append(via[v])
            v = edges[via[v]][0]
        flow = min(edges[e][2] for e in path)
        for e in path:
            edges[e][2] -= flow
            edges[e ^ 1][2] += flow
    return {p: {s: edges[carried[p, s] + 1][2] for s in sources} for p, (_, sources) in patterns.items()}


def choose_large(sizes: list[int], chances: list[float], rest: int, total: int, small: int) -> list[int]:
    """The places of the large documents that a pattern takes.

    Of `total` words, `rest` are to be taken and `small` are in small documents.
    Each large document is taken about as likely as any other word, by its
    chance between 0 and 1. If the small ones could not fill what this leaves,
    the subset that comes nearest to doing so is taken."""
    fair, taken, chosen = rest * (total - small) / total, 0, []
    for i, (size, chance) in enumerate(zip(sizes, chances)):
        if taken + chance * size < fair and taken + size <= rest:
            chosen.append(i)
            taken += size
    if rest - taken <= small:
        return chosen
    # Sums that subsets reach, as bits, in units that keep the numbers short.
    unit = max(1, rest >> 16)
    steps, reached = [round(size / unit) for size in sizes], [1]
    limit = (1 << (2 * rest // unit + 2)) - 1
    for step in steps:
        reached.append((reached[-1] | reached[-1] << step) & limit)
    low, high = max(0, rest - small) / unit, rest / unit
    sums = [i for i, bit in enumerate(reversed(bin(reached[-1])[2:])) if bit == "1"]
    left = min(sums, key=lambda x: (max(low - x, x - high, 0), x))
    chosen = []
    for i in reversed(range(len(sizes))):
        if not reached[i] >> left & 1:
            chosen.append(i)
            left -= steps[i]
    return chosen[::-1]


def mix_sources(docs: DataFrame, sources: Column, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
                most_copies: int = 2, seed: int = 0) -> DataFrame:
    """Decide how often the mix takes each document.

    `docs` has doc_id and text; `sources` is an array of the names of the
    sources a document belongs to (null is a name too). A document's size is
    its count of words; a null text has none. The counts of sources and of
    distinct sets of sources must fit the driver; both are names in the
    configuration of a corpus, not data.

    Returns for each document doc_id, text_hash, sources, size, copies, and
    taken (copies * size); other columns are not read. Documents without
    words are taken once if their pattern is taken at all. Reruns agree."""
    work = Workspace(docs.sparkSession, "mixing")
    text_hash = F.xxhash64("text")
    rows = work.store(docs.select(
        "doc_id", text_hash.alias("text_hash"), F.array_sort(F.array_distinct(sources)).alias("sources"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", text_hash).alias("place")))

    totals = rows.groupBy("sources").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).orderBy("sources").collect()
    patterns = {i: (row["size"], row.sources) for i, row in enumerate(totals)}
    sizes: dict[str | None, int] = {}
    for size, names in patterns.values():
        for name in names:
            sizes[name] = sizes.get(name, 0) + size
    flows = route(patterns, source_targets(sizes, weights, share, most_copies), most_copies)
    # All documents get the whole passes; some get one more to fill the rest.
    rests = {}
    for i, (size, _) in patterns.items():
        quota = sum(flows[i].values())
        rests[i] = (quota, *(divmod(quota, size) if size else (0, 0)))
    plan = docs.sparkSession.createDataFrame(
        [(row.sources, i, *rests[i], -(-row.n // ROWS_PER_BUCKET)) for i, row in enumerate(totals)],
        "sources array<string>, pattern int, quota long, passes long, rest long, buckets int")

    # A document's offset in its pattern's order: words in earlier buckets,
    # then words before it in its own bucket of bounded size. `small_upto`
    # counts only the words of small documents.
    bucket = F.floor((F.shiftrightunsigned("place", 32) / float(1 << 32)) * F.col("buckets")).cast("int")
    placed = (rows.alias("r").join(F.broadcast(plan.alias("p")), F.col("r.sources").eqNullSafe(F.col("p.sources")))
              .select("r.*", "pattern", "quota", "passes", "rest", bucket.alias("bucket"))
              .withColumn("large", F.col("size") * LARGE_PARTS > F.col("rest"))
              .withColumn("small_size", F.when(F.col("large"), 0).otherwise(F.col("size"))))
    in_order = Window.partitionBy("pattern").orderBy("bucket")
    earlier = (placed.groupBy("pattern", "bucket").agg(F.sum("size").alias("words"), F.sum("small_size").alias("small_words"))
               .select("pattern", "bucket", (F.sum("words").over(in_order) - F.col("words")).alias("before"),
                       (F.sum("small_words").over(in_order) - F.col("small_words")).alias("small_before")))
    within = Window.partitionBy("pattern", "bucket").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    ordered = work.store(placed.join(earlier, ["pattern", "bucket"])
                         .withColumns({"upto": F.col("before") + F.sum("size").over(within),
                                       "small_upto": F.col("small_before") + F.sum("small_size").over(within)}))

    small = {row.pattern: row.words for row in ordered.groupBy("pattern").agg(F.sum("small_size").alias("words")).collect()}
    first = F.row_number().over(Window.partitionBy("pattern").orderBy("upto"))
    chance = F.col("place").bitwiseAND(F.lit((1 << 32) - 1)) / float(1 << 32)
    candidates: dict[int, list] = {}
    for row in (ordered.where("large and rest > 0 and size > 0").select("pattern", "upto", "size", chance.alias("chance"))
                .withColumn("n", first).where(F.col("n") <= MOST_LARGE).orderBy("pattern", "n").collect()):
        candidates.setdefault(row.pattern, []).append(row)
    large, fills = [], []
    for i, (size, _) in patterns.items():
        found, rest = candidates.get(i, []), rests[i][2]
        taken = [found[k] for k in choose_large([r["size"] for r in found], [r.chance for r in found], rest, size, small[i])] if found else []
        large += [(i, row.upto, True) for row in taken]
        fills.append((i, rest - sum(row["size"] for row in taken)))
    large = docs.sparkSession.createDataFrame(large, "pattern int, upto long, chosen boolean")
    fills = docs.sparkSession.createDataFrame(fills, "pattern int, fill long")
    chosen = (ordered.join(F.broadcast(fills), "pattern").join(F.broadcast(large), ["pattern", "upto"], "left")
              .withColumn("more", F.when(F.col("large"), F.coalesce("chosen", F.lit(False))).otherwise(F.col("small_upto") <= F.col("fill"))))
    # One further small document, of the size nearest to what is still missing.
    gaps = chosen.groupBy("pattern").agg((F.first("rest") - F.coalesce(F.sum(F.when(F.col("more"), F.col("size"))), F.lit(0))).alias("gap"))
    nearest = (chosen.where(~F.col("more") & (F.col("small_size") > 0)).join(F.broadcast(gaps), "pattern").where(F.col("size") < 2 * F.col("gap"))
               .groupBy("pattern").agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")).alias("miss"), "upto")).alias("last")))
    extra = F.col("more") | F.coalesce((F.col("upto") == F.col("last.upto")) & (F.col("size") > 0), F.lit(False))
    copies = F.when(F.col("size") == 0, F.col("quota") > 0).otherwise(extra).cast("int")
    copies += F.when(F.col("size") > 0, F.col("passes")).otherwise(0).cast("int")
    result = Workspace(docs.sparkSession, "mixed").store(
        chosen.join(F.broadcast(nearest), "pattern", "left").withColumn("copies", copies).select("doc_id", "text_hash", "sources", "size", "copies", (F.col("copies") * F.col("size")).alias("taken")))
    work.clear()
    return result


def repeat_by_mix(docs: DataFrame, sources: Column, **options) -> DataFrame:
    """The mix itself: every document as many times as `mix_sources` takes it,
    with all its columns. Rows equal in doc_id and text get the same count,
    the largest that one of them has."""
    counts = (mix_sources(docs, sources, **options).groupBy("doc_id", "text_hash").agg(F.max("copies").alias("_copies"))
              .where("_copies > 0").withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash"}))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.xxhash64("text").eqNullSafe(F.col("_hash"))
    return (docs.join(counts, same).withColumn("_copies", F.explode(F.sequence(F.lit(1), "_copies")))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
