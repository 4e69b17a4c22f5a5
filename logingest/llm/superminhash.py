"""SuperMinHash signatures.

Every element visits the slots of the signature in its own random order. Its
rank in the slot it visits at step j is j plus a random fraction, so ranks of
one element are correlated: no two of its slots get ranks of the same step.
This lowers the variance of the similarity estimate against independent
permutations, and lets the computation stop at the first step after which all
slots are filled, about (slots * log(slots)) / elements steps.
"""

from __future__ import annotations

import math

import numpy as np

from .shingles import mix

_STEP_BITS = np.uint64(48)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def signature(elements: np.ndarray, slots: int) -> np.ndarray:
    """The signature of one non-empty set of 64-bit hashes; `slots` is a
    power of two. Slots of two signatures are equal with a probability of the
    sets' Jaccard similarity."""
    mask = np.uint64(slots - 1)
    half = np.uint64(max(1, slots.bit_length() // 2))
    order = mix(elements ^ np.uint64(0xA5A5A5A5A5A5A5A5))
    # An element's order of slots is a bijection of 0..slots-1 with its own keys.
    first, second = order & mask, (order >> np.uint64(16)) & mask
    odd_a, odd_b = (order >> np.uint64(32)) | np.uint64(1), (order >> np.uint64(48)) | np.uint64(1)
    ranks = np.full(slots, _EMPTY)
    begin, count = 0, min(slots, math.ceil(slots * math.log(slots) / len(elements)))
    while True:
        steps = np.arange(begin, begin + count, dtype=np.uint64)[:, None]
        slot = ((steps ^ first) * odd_a) & mask
        slot ^= slot >> half
        slot = ((slot * odd_b) & mask) ^ second
        fraction = mix(elements + (steps + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03)) >> (np.uint64(64) - _STEP_BITS)
        np.minimum.at(ranks, slot.ravel().astype(np.intp), (fraction | (steps << _STEP_BITS)).ravel())
        begin += count
        if begin >= slots or ranks.max() != _EMPTY:
            return ranks
        count = min(slots - begin, max(1, count // 2))


def band_keys(ranks: np.ndarray, rows: int, bands: int) -> np.ndarray:
    """One 64-bit key for each band of `rows` slots."""
    table = ranks[:rows * bands].reshape(bands, rows)
    keys = mix(np.arange(1, bands + 1, dtype=np.uint64))
    for i in range(rows):
        keys = mix(keys ^ table[:, i])
    return keys
