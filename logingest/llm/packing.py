"""Pack tokenised documents into windows of a fixed length.

Documents are cut into full windows first. What remains of each is placed by
best-fit decreasing: longest first, into the open window with the least room
that still holds it. Each task packs the documents it reads, in groups of a
bounded count of tokens, so nothing is shuffled and a repeated task gives the
same windows.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .arrow import bounded, slices

END_TOKEN = 1
GROUP_TOKENS = 2_000_000
_RECENT_WORDS = 500_000
_TEXTS_AT_ONCE = 200
_SEPARATOR = "<|startoftext|>"
_CLOSING = ".,;:!?*#%$&)\""


class TightestWindow:
    """Open windows by remaining room, in a segment tree over 0..length."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.windows = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(length + 1)]

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.windows[node] += by
            node >>= 1

    def add(self, window: int, room: int) -> None:
        self.at[room].append(window)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least
        `need`, and its room; None if none has so much."""
        node = need + self.leaves
        while not self.windows[node]:
            while node & 1:  # go up until there is a subtree to the right
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.windows[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.at[room].pop(), room


def best_fit_decreasing(lengths: list[int], length: int) -> list[tuple[int, int]]:
    """The window and the offset of each item; no item is longer than a window."""
    free = TightestWindow(length)
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    opened = 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = free.take(lengths[i])
        if found is None:
            found, opened = (opened, length), opened + 1
        window, room = found
        places[i] = (window, length - room)
        if room > lengths[i]:
            free.add(window, room - lengths[i])
    return places


class RecentIds:
    """Ids by word, in two generations: when the newer one is full, it replaces
    the older one. Words in use move to the newer one and so are kept."""

    def __init__(self, most: int = _RECENT_WORDS):
        self.most = most
        self.newer: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def missing(self, words: list[str]) -> list[str]:
        """Which words have to be encoded; all others are in `newer` then."""
        if len(self.newer) > self.most:
            self.newer, self.older = {}, self.newer
        unknown = [word for word in words if word not in self.newer]
        known = {word: self.older[word] for word in unknown if word in self.older}
        self.newer.update(known)
        return [word for word in unknown if word not in known]


def _strings(words: pa.StringArray) -> list[str]:
    return words.to_numpy(zero_copy_only=False).tolist()


class WordTokenizer:
    """Encodes texts word by word and remembers the words used lately.

    For tokenizers that drop white space and case and keep letters apart from
    punctuation, a text's ids are those of its parts between spaces and line
    breaks, one after the other, and of closing punctuation after each. Words
    that may hold a special token are encoded whole and as written."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.separator = self.tokenizer.token_to_id(_SEPARATOR)
        self.recent = RecentIds()
        # Some letters end in a mark once they are normalised and lower-cased;
        # marks join punctuation.
        letters = (chr(code) for code in range(0x80, 0x10000))
        marked = (c for c in letters if c.isalnum() and not normalize("NFC", c).lower()[-1].isalnum())
        self.open_end = f"[{''.join(marked)}]$"

    def _ids(self, text: str) -> np.ndarray:
        # Unlike encode(), this does not track where in the text each id begins.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _word_ids(self, words: pa.StringArray) -> pa.LargeBinaryArray:
        """The ids of distinct words, each distinct one looked up once. New ones
        are encoded together, with a special token between them."""
        found = words.dictionary_encode()
        distinct = _strings(found.dictionary)
        new = self.recent.missing(distinct)
        plain = [word for word in new if "<|" not in word]
        if plain:
            ids = self._ids(_SEPARATOR.join(["", *plain, ""]))
            bounds = (np.flatnonzero(ids == self.separator) * 4).tolist()
            data = ids.tobytes()
            self.recent.newer.update((word, data[a + 4:b]) for word, a, b in zip(plain, bounds, bounds[1:]))
        self.recent.newer.update((word, self._ids(word).tobytes()) for word in new if "<|" in word)
        return pa.array(map(self.recent.newer.__getitem__, distinct), pa.large_binary(), size=len(distinct)).take(found.indices)

    def _split(self, words: pa.StringArray) -> tuple[pa.StringArray, pa.StringArray]:
        """Words in lower case without their closing punctuation, and the latter."""
        as_written = pc.or_(pc.invert(pc.string_is_ascii(words)), pc.match_substring(words, "<|"))
        words = pc.if_else(as_written, words, pc.ascii_lower(words))
        stems = pc.utf8_rtrim(words, characters=_CLOSING)
        apart = pc.and_not(pc.match_substring_regex(stems, r"[\p{L}\p{N}]$"), pc.match_substring_regex(stems, self.open_end))
        closings = pc.struct_field(pc.extract_regex(words, f"(?P<closing>[{_CLOSING}]*)$"), "closing")
        return pc.if_else(apart, stems, words), pc.if_else(apart, closings, "")

    def encode(self, texts: pa.StringArray) -> list[np.ndarray]:
        """The ids of each text; a null text has none. Arrow splits the texts and
        puts the ids together, so Python sees each distinct word once."""
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = split.values.dictionary_encode()
        stems, closings = map(self._word_ids, self._split(words.dictionary))
        ids = pc.binary_join_element_wise(stems, closings, pa.scalar(b"", pa.large_binary())).take(words.indices)
        _, starts, data = ids.buffers()
        bounds = np.frombuffer(starts, np.int64)[split.offsets.to_numpy()] // 4
        return np.split(np.frombuffer(data, "<u4", bounds[-1]), bounds[1:-1])


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker process."""
    return WordTokenizer(path)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, length: int = 2048,
                   group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Cut and pack all documents into sequences of at most `length` tokens.

    `docs` has doc_id and text; other columns are ignored. A document is its
    text's ids and an end token; a null text is empty. `tokenizer_file`
    defaults to `word_bpe_49k.json` in the folder that TOKENIZER_DIR names.

    Returns one row per piece: doc_id, start (ids of its document before it),
    length, doc_tokens, sequence_id, offset (gapless from 0 in each sequence)
    and ids (little-endian unsigned 32-bit). A group's last windows may be
    partly empty; these are cut into sequences whose lengths are powers of two,
    which need no padding."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        end = np.array([END_TOKEN], "<u4")
        first = TaskContext.get().partitionId() << 40
        group: list[tuple[int | None, np.ndarray]] = []
        tokens = 0
        for batch in slices(batches, _TEXTS_AT_ONCE):
            for doc_id, found in zip(batch.column("doc_id").to_pylist(), tokenizer.encode(batch.column("text"))):
                ids = np.concatenate((found, end))
                group.append((doc_id, ids))
                tokens += len(ids)
                if tokens >= group_tokens:
                    first = yield from _pack_group(group, length, first)
                    group, tokens = [], 0
        if group:
            yield from _pack_group(group, length, first)
        # The worker process goes on to other tasks, which need the memory.
        pa.default_memory_pool().release_unused()

    return bounded(docs.select("doc_id", "text")).mapInArrow(
        pack, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def _pack_group(group: list[tuple[int | None, np.ndarray]], length: int, first: int):
    """Yield the pieces of one group; returns the next free sequence id."""
    tails = [(d, len(ids) - len(ids) % length) for d, (_, ids) in enumerate(group) if len(ids) % length]
    places = best_fit_decreasing([len(group[d][1]) - start for d, start in tails], length)
    filled: dict[int, list[tuple[int, int, int]]] = {}
    for (d, start), (window, offset) in zip(tails, places):
        filled.setdefault(window, []).append((offset, d, start))
    rows: list[tuple] = []

    def piece(d: int, start: int, end: int, sequence: int, offset: int) -> None:
        doc_id, ids = group[d]
        rows.append((doc_id, start, end - start, len(ids), sequence, offset, ids[start:end].tobytes()))

    for d, (_, ids) in enumerate(group):
        for start in range(0, len(ids) - length + 1, length):
            piece(d, start, start + length, first, 0)
            first += 1
    for items in filled.values():
        items.sort()
        used = sum(len(group[d][1]) - start for _, d, start in items)
        # A nearly full window is padded; another is cut at powers of two.
        sizes = [length] if length - used <= length // 64 else [1 << b for b in reversed(range(used.bit_length())) if used >> b & 1]
        room, offset = sizes.pop(0), 0
        for _, d, start in items:
            end = len(group[d][1])
            while start < end:
                cut = min(end, start + room - offset)
                piece(d, start, cut, first, offset)
                offset += cut - start
                start = cut
                if offset == room and sizes:
                    first, room, offset = first + 1, sizes.pop(0), 0
        first += 1
    kinds = [pa.int64()] * 6 + [pa.binary()]
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    for begin in range(0, len(rows), 4096):
        columns = zip(*rows[begin:begin + 4096])
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
    return first
