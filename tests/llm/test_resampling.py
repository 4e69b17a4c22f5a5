import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import pytest

from logingest.llm.resampling import resample


def _brute_force(docs, target, percent, least_words, width, buckets):
    def features(text):
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
        runs = [" ".join(words[i:i + n]) for n in range(1, width + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(run.encode()) % buckets for run in runs]

    found = [(doc_id, *features(text)) for doc_id, text in docs]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    total_s, total_t = sum(s.values()) + buckets, sum(t.values()) + buckets
    rows = []
    for doc_id, words, own in found:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in own)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(own), weight, score, None, words])
    eligible = sorted((r for r in rows if r[5] >= least_words), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(eligible[:len(eligible) * percent // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


@pytest.mark.parametrize("width", [1, 2, 3])
def test_same_draw_as_brute_force(spark, width):
    lines = ["All rights reserved.", "", "one", "Éa b-c 12", "the cat sat on the mat", "x\x00y\x7fz", "a b"]
    docs = [(i, "\n".join(lines[(i * k) % 7] for k in range(i % 9))) for i in range(80)]
    docs += [(80, None), (81, ""), (82, "\n\n"), (83, "word " * 30_000)]
    target = ["the cat sat\non the mat", None, "a cat"]
    found = resample(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, rank int"),
                     spark.createDataFrame([(t,) for t in target], "text string"),
                     percent=30, least_words=5, width=width, buckets=50)
    assert sorted(map(tuple, found.collect())) == _brute_force(docs, target, 30, 5, width, 50)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resample(none, none).collect() == []
