"""Word shingles of texts as arrays of 64-bit hashes.

Words are runs of bytes other than the six ASCII white-space characters, with
A-Z lower-cased. All arithmetic is on whole arrays and wraps at 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (a bijection whose output bits all depend on
    all input bits)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _BASE, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(64)


def _slices(text: bytes) -> Iterator[bytes]:
    """Cut a text at white space into slices of bounded size; a longer word
    stays whole."""
    start = 0
    while len(text) - start > _SLICE_BYTES:
        end = start + _SLICE_BYTES
        while end < len(text) and not _SPACE[text[end]]:
            end += 1
        yield text[start:end]
        start = end
    yield text[start:]


def _hash_words(text: bytes) -> np.ndarray:
    raw = np.frombuffer(text, np.uint8)
    inside = ~_SPACE[raw]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = ends - starts
    firsts = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    values = (raw[inside].astype(np.uint64) + np.uint64(1)) * powers[place]
    return mix(np.add.reduceat(values, firsts) + lengths.astype(np.uint64))


def word_hashes(text: str | None) -> np.ndarray:
    """One hash for each word of the whole text, in order."""
    if not text:
        return np.empty(0, np.uint64)
    parts = [_hash_words(s) for s in _slices(text.encode("utf-8", "surrogatepass").lower())]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def batch_word_hashes(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """`word_hashes` of each text, hashing short texts together."""
    pending: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        joined = b"\n".join(pending)
        words = _hash_words(joined)
        raw = np.frombuffer(joined, np.uint8)
        inside = ~_SPACE[raw]
        starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        bounds = np.cumsum([len(p) + 1 for p in pending])
        yield from np.split(words, np.searchsorted(starts, bounds[:-1]))

    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        if len(data) > _SLICE_BYTES:
            if pending:
                yield from flush()
                pending, size = [], 0
            yield word_hashes(text)
            continue
        pending.append(data)
        size += len(data)
        if size > _SLICE_BYTES:
            yield from flush()
            pending, size = [], 0
    if pending:
        yield from flush()


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of `width` words. A text with
    fewer words has its whole sequence as one shingle; one without words has
    none."""
    if not len(words):
        return words
    span = min(width, len(words))
    total = np.full(len(words) - span + 1, span, np.uint64)
    for i in range(span):
        factor = np.uint64((2 * i + 1) * _BASE & 0xFFFFFFFFFFFFFFFF)
        total += mix(words[i:len(words) - span + 1 + i] ^ np.uint64(i)) * factor
    return np.unique(mix(total))
