"""Repair conversations whose turns were lost, repeated, emptied or mislabelled.

A repaired conversation is empty, or an optional system message followed by
pairs of a user and an assistant message. Edits have integer costs: keep a
message (K, 0), give it another role (R, 3), delete it (D, 4), insert an empty
one (I, 3). Blank and repeated messages have to be deleted; a message that
breaks off costs 3 more unless it is deleted.

The edits of a conversation are paths through a lattice of the next message and
the role that came last. The auction algorithm finds the cheapest: every node
has a price, never more than any arc's cost plus the price behind it. A path
grows from the start along the cheapest arc as long as that bound is met
exactly; otherwise the last node's price rises to the bound and the path gives
that node up. When the path arrives, the start's price is the least cost, and
every cheapest path runs over tight arcs only (those that meet the bound
exactly), so following them by the smallest letter gives the least edit string.

Conversations are read in order as streams. Per message a task keeps its code
and four prices; texts pass one by one. The auction runs on blocks of messages
from the last to the first, so its work grows in proportion to the length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .arrow import bounded
from .storage import Workspace

REROLE, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3

# What came last: nothing, a system, a user or an assistant message.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_AFTER = {"s": (SYSTEM, (NOTHING,)), "u": (USER, (NOTHING, SYSTEM, ASSISTANT)), "a": (ASSISTANT, (USER,))}
_INITIALS = "sua?"
_FAULTS = ("none", "removed", "broken off")
_END = len(_INITIALS) * len(_FAULTS)
_BLOCK = 64
_SPACES = " \t\n\x0b\x0c\r"
_LEGAL_PAIRS = {"su", "ua", "au"}


def _arcs_of(code: int, last: int) -> list[tuple[int, str, int, int]]:
    """Arcs out of a node: cost, edit, messages consumed, what came last then."""
    arcs = [(INSERT, "I", 0, after) for after, before in (_AFTER["u"], _AFTER["a"]) if last in before]
    if code == _END:
        return arcs + ([(0, "", 1, NOTHING)] if last in (NOTHING, ASSISTANT) else [])
    initial, fault = _INITIALS[code // 3], _FAULTS[code % 3]
    arcs.append((DELETE, "D", 1, last))
    if fault != "removed":
        extra = BROKEN_OFF if fault == "broken off" else 0
        if initial in _AFTER and last in _AFTER[initial][1]:
            arcs.append((extra, "K", 1, _AFTER[initial][0]))
        arcs += [(REROLE + extra, "R", 1, after) for after, before in (_AFTER["u"], _AFTER["a"]) if last in before]
    return arcs


_ARCS = [[_arcs_of(code, last) for last in range(4)] for code in range(_END + 1)]
# No path passes a message for less than its cheapest arc that consumes it.
_LEAST = [min(cost for arcs in by_last for cost, _, step, _ in arcs if step) for by_last in _ARCS]


def _auction(codes: bytes, prices: list[list[int]], start: int, last: int, end: int) -> None:
    """Raise prices until a path of tight arcs leads from (start, last) to
    message `end`, whose prices are exact."""
    path = [(start, last)]
    while path[-1][0] < end:
        at, state = path[-1]
        bound, step, after = min((cost + prices[at + step][after], step, after)
                                 for cost, _, step, after in _ARCS[codes[at]][state])
        if prices[at][state] < bound:
            prices[at][state] = bound
            if len(path) > 1:
                path.pop()
        else:
            path.append((at + step, after))


def _tight(codes: bytes, prices: list[list[int]], at: int, state: int) -> list[tuple[str, int, int]]:
    return [(edit, step, after) for cost, edit, step, after in _ARCS[codes[at]][state]
            if prices[at][state] == cost + prices[at + step][after]]


def _solve(codes: bytes) -> tuple[int, str]:
    """The least cost of a conversation and its smallest string of edits."""
    codes += bytes([_END])
    unreachable = (len(codes) + 2) * (DELETE + INSERT)
    prices = [[0] * 4 for _ in codes] + [[0] + [unreachable] * 3]
    leads_on = [[False] * 4 for _ in codes] + [[True, False, False, False]]
    for start in range((len(codes) - 1) // _BLOCK * _BLOCK, -1, -_BLOCK):
        end = min(start + _BLOCK, len(codes))
        bound = min(prices[end])
        for at in range(end - 1, start - 1, -1):
            bound += _LEAST[codes[at]]
            prices[at] = [bound] * 4
        for last in range(4):
            _auction(codes, prices, start, last, end)
        for at in range(end - 1, start - 1, -1):
            # An insertion leads to a lower price, so that node comes first.
            for state in sorted(range(4), key=prices[at].__getitem__):
                leads_on[at][state] = any(leads_on[at + step][after] for _, step, after in _tight(codes, prices, at, state))
    edits, at, states = [], 0, {NOTHING}
    while True:
        arcs = [arc for state in states if leads_on[at][state] for arc in _tight(codes, prices, at, state)
                if leads_on[at + arc[1]][arc[2]]]
        edit = min(arcs)[0]
        if not edit:
            return prices[0][NOTHING], "".join(edits)
        edits.append(edit)
        states = {after for letter, _, after in arcs if letter == edit}
        at += edit != "I"


_solve_short = lru_cache(1 << 16)(_solve)


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """The least cost and the smallest edit string for messages given as codes:
    3 times the place of the role's initial in "sua?", plus 0, 1 if the message
    has to be deleted, or 2 if it breaks off."""
    return _solve_short(codes) if len(codes) <= 32 else _solve(codes)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows as batches of at most 1000 rows or a few million characters."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += sum(len(value) for value in row if isinstance(value, str))
        if len(held) == 1000 or size > 1 << 22:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _audit(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, messages in groupby(rows, key=lambda row: row[0]):
        codes, turns, counts, illegal = bytearray(), [None, None, 0], {"blank": 0, "duplicate": 0, "truncated": 0}, 0
        before = None
        for _, turn, initial, fault in messages:
            if turn is not None and turn != turns[1]:
                turns = [turn if turns[0] is None else turns[0], turn, turns[2] + 1]
            if fault:
                counts[fault] += 1
            if before is not None:
                illegal += before + initial not in _LEGAL_PAIRS
            before = initial
            place = _INITIALS.index(initial) if initial in ("s", "u", "a") else 3
            codes.append(3 * place + (0 if not fault else 2 if fault == "truncated" else 1))
        gaps = 0 if turns[0] is None else turns[1] - turns[0] + 1 - turns[2]
        cost, edits = cheapest_edits(bytes(codes))
        yield conv_id, gaps, *counts.values(), illegal, cost, edits


def _digest(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Apply each conversation's edits, which come before its messages."""
    for conv_id, parts in groupby(rows, key=lambda row: row[0]):
        edits = iter(next(parts)[1])
        repaired, before = hashlib.sha256(), None

        def add(role: str, text: str) -> None:
            nonlocal before
            if before is not None:
                repaired.update(b"\n")
            repaired.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
            before = role[:1]

        def wanted() -> str:
            return "assistant" if before == "u" else "user"

        for _, _, role, text in parts:
            while (edit := next(edits)) == "I":
                add(wanted(), "")
            if edit != "D":
                add(role if edit == "K" else wanted(), text)
        for _ in edits:
            add(wanted(), "")
        yield conv_id, repaired.hexdigest()


def repair_conversations(messages: DataFrame) -> DataFrame:
    """Find the faults of conversations and their cheapest repair.

    `messages` has conv_id, turn, role and text; other columns are ignored.
    Messages are in order of turn (null first), then role, then text. A null
    role or text counts as one space. A message is blank (only white space),
    else a duplicate (same role and text as an earlier one), else truncated
    (its last character other than white space is not one of . ! ?). A role
    whose first letter is not s, u or a cannot be kept.

    Returns one row per conversation: conv_id, gaps (turn numbers missing
    between the first and last), blank, duplicate, truncated, illegal (pairs of
    neighbouring roles out of order), cost, audit (the edits in order; of equally
    cheap ones the smallest string) and repaired_sha256 (of the repaired
    messages as role:text, joined by newlines)."""
    work = Workspace(messages.sparkSession, "conversations")
    rows = bounded(messages).select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"),
                                    F.coalesce("text", F.lit(" ")).alias("text"))
    in_order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    written = F.rtrim("text", F.lit(_SPACES))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = (F.when(written == "", "blank").when(F.col("again"), "duplicate")
             .when(~F.substring(written, -1, 1).isin(".", "!", "?"), "truncated"))
    id_type = messages.schema["conv_id"].dataType.simpleString()
    counted = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([("conv_id", first.schema.field(0).type), *((name, pa.int64()) for name in counted),
                                ("audit", pa.string())])
            yield from _batches(_audit(_rows(_with_first(first, batches))), schema)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is not None:
            schema = pa.schema([("conv_id", first.schema.field(0).type), ("repaired_sha256", pa.string())])
            yield from _batches(_digest(_rows(_with_first(first, batches))), schema)

    audits = work.store(
        rows.repartition("conv_id").withColumn("again", again).sortWithinPartitions(*in_order)
        .select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
        .mapInArrow(audit, f"conv_id {id_type}, {', '.join(f'{name} long' for name in counted)}, audit string"))
    # The edits of a conversation come first, then its messages in order.
    both = audits.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("bigint").alias("turn"), "audit",
                         F.lit("").alias("role"), F.lit("").alias("text")).unionByName(
        rows.select("conv_id", F.lit(1).alias("part"), F.col("turn").cast("bigint").alias("turn"),
                    F.lit(None).cast("string").alias("audit"), "role", "text"))
    digests = (both.repartition("conv_id").sortWithinPartitions("conv_id", "part", *in_order[1:])
               .select("conv_id", "audit", "role", "text")
               .mapInArrow(digest, f"conv_id {id_type}, repaired_sha256 string")
               .withColumnRenamed("conv_id", "repaired_id"))
    return audits.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id"))).drop("repaired_id")


def _with_first(first: pa.RecordBatch, others: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from others
