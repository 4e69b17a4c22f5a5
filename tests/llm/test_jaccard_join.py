import re

import numpy as np
import pytest

from logingest.llm.jaccard_join import index_entries, jaccard_components
from logingest.llm.shingles import mix


def _brute_force(rows, width, percent):
    def shingle_set(text):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
        return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = [shingle_set(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return sorted((doc_id, len(s), min(rows[k][0] for k, g in enumerate(group) if g == group[i]))
                  for i, ((doc_id, _), s) in enumerate(zip(rows, sets)))


def _made_up_texts():
    """Invented word numbers: near copies, a passage that all share, odd rows."""
    rng = np.random.default_rng(7)
    passage = [f"common{i}" for i in range(90)]
    texts = []
    for _ in range(12):
        words = passage + [f"w{n}" for n in rng.integers(0, 10**6, 20)]
        texts.append(words)
        for _ in range(4):
            copy = list(words)
            for at in rng.integers(0, len(copy), 3):
                copy[at] = f"edit{rng.integers(0, 10**6)}"
            texts.append(copy)
    odd = [None, "", " \n\t ", "one", "ONE", "one two three", "one two\x0bthree", "Ä b c d e f", "ä b c d e f", "x " * 5000]
    return list(enumerate([" ".join(t) for t in texts] + odd + odd))


@pytest.mark.parametrize("limits", [{}, {"counters": 64, "most_paired": 2, "block_shingles": 300, "block_sets": 3}])
def test_same_groups_as_all_pairs(spark, limits):
    rows = _made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, component string, slots int")
    found = sorted(map(tuple, jaccard_components(docs, **limits).collect()))
    assert found == _brute_force(rows, 5, 80)
    assert any(i != component for i, _, component in found[:60])


def test_no_documents(spark):
    assert jaccard_components(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("frequent", [1, 60, 3000])
def test_linked_sets_share_an_entry(frequent):
    rng = np.random.default_rng(frequent)

    def frequency(found):
        return (mix(found ^ np.uint64(77)) % np.uint64(frequent * 40)).astype(np.int64)

    linked = 0
    for trial in range(400):
        size = int(rng.integers(1, 500))
        a = np.unique(mix(np.arange(size, dtype=np.uint64) + np.uint64(trial * 10**5)))
        kept = rng.permutation(a)[rng.integers(0, size // 8 + 1):]
        new = mix(np.arange(rng.integers(0, size // 8 + 1), dtype=np.uint64) + np.uint64(10**12 + trial * 1000))
        b = np.unique(np.concatenate([kept, new]))
        common = len(np.intersect1d(a, b))
        if 100 * common >= 80 * (len(a) + len(b) - common):
            linked += 1
            assert len(np.intersect1d(index_entries(a, frequency(a), 80, 1.0), index_entries(b, frequency(b), 80, 1.0)))
    assert linked > 300
