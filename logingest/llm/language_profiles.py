"""Language identification by rank-order profiles.

A text's most frequent letter n-grams, in order of frequency, are compared to
the same list of each language. Each n-gram counts with the distance between
its two places; one that a language's list lacks counts with the list's
length. The language with the smallest sum wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .arrow import bounded, slices

PROFILE_SIZE = 400
UNDETERMINED = "und"
_BEGINNINGS = (12, 25, 50, 100, 200, 400)


@cache
def _letters() -> np.ndarray:
    """For each code point, itself if it is a letter, else 0."""
    return np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], np.int64)


def ngram_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of all runs of one to three letters of the lower-cased
    text; runs may include one word boundary at either end."""
    codes = _letters()[np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
    a = np.concatenate(([0], codes, [0]))
    pairs = (a[:-1] << 21) | a[1:]
    triples = ((a[:-2] << 42) | (a[1:-1] << 21) | a[2:])[a[1:-1] > 0]
    return np.unique(np.concatenate((codes[codes > 0], pairs[pairs > 0], triples)), return_counts=True)


def _top(codes: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    return codes[np.argsort(-counts, kind="stable")[:size]]


def _labelled_sample(labelled: DataFrame, docs_per_language: int) -> DataFrame:
    """lang and text of about `docs_per_language` documents of each language,
    chosen by a hash of doc_id; all of them if there are fewer. Texts stay where
    they are: only the shares, one row for each language, are sent around."""
    rows = bounded(labelled).where(F.col("lang").isNotNull()).select("doc_id", "text", "lang")
    share = rows.groupBy("lang").agg((F.lit(float(docs_per_language)) / F.count(F.lit(1))).alias("share"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    return rows.join(F.broadcast(share), "lang").where(place < F.col("share")).select("lang", "text")


def learn_profiles(labelled: DataFrame, docs_per_language: int = 5000, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The most frequent n-grams of each language, most frequent first.

    `labelled` has doc_id, text and lang; rows with a null lang are ignored.
    About `docs_per_language` documents of each language are used."""
    sample = _labelled_sample(labelled, docs_per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            parts: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                parts.setdefault(lang, []).append(ngram_counts(text))
            for lang, found in parts.items():
                codes, where = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
                counts = np.bincount(where, np.concatenate([n for _, n in found]), len(codes)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)], names=["lang", "ngram", "n"])

    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    top = (sample.mapInArrow(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
           .withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
           .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "ngram"))).alias("ranked")))
    return {row.lang: [x.ngram for x in row.ranked] for row in top.collect()}


def _scorer(profiles: dict[str, list[int]], size: int) -> Callable[[str | None], tuple[int, np.ndarray]]:
    """A function that gives how many n-grams of a text are compared, and its
    score for each language in code-point order."""
    langs = sorted(profiles)
    known = np.unique(np.array([g for lang in langs for g in profiles[lang]], np.int64))
    places = np.full((len(known) + 1, len(langs)), -1, np.int32)
    for i, lang in enumerate(langs):
        places[np.searchsorted(known, profiles[lang]), i] = np.arange(len(profiles[lang]))

    def score(text: str | None) -> tuple[int, np.ndarray]:
        codes, counts = ngram_counts(text)
        if not len(codes) or not len(known):
            return 0, np.zeros(len(langs))
        top = _top(codes, counts, size)
        at = np.searchsorted(known, top)
        at[known[np.minimum(at, len(known) - 1)] != top] = len(known)
        theirs = places[at]
        distance = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(top))[:, None])).sum(axis=0)
        return len(top), 1.0 - distance / (size * len(top))

    return score


def least_scores(labelled: DataFrame, profiles: dict[str, list[int]], docs_per_language: int = 5000,
                 size: int = PROFILE_SIZE) -> list[float]:
    """The least score of a text in a known language, by the bit length of its
    count of n-grams, as short texts score differently.

    Labelled texts and their beginnings are scored for their own language, and
    for the best other one, as if theirs were unknown. The least score parts
    the two; where they overlap, losing a text in a known language weighs ten
    times as much as keeping one in an unknown language."""
    langs, score = sorted(profiles), _scorer(profiles, size)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                text = text or ""
                for part in (*(text[:n] for n in _BEGINNINGS if n < len(text)), text):
                    n, scores = score(part)
                    if n and lang in profiles:
                        own = langs.index(lang)
                        found.append((n.bit_length(), True, int(100 * scores[own])))
                        found += [(n.bit_length(), False, int(100 * np.delete(scores, own).max()))] if len(langs) > 1 else []
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.int32(), pa.bool_(), pa.int32()))],
                                             names=["length", "own", "score"])

    counts = np.zeros((size.bit_length() + 1, 2, 101))
    for row in _labelled_sample(labelled, docs_per_language).mapInArrow(compare, "length int, own boolean, score int").groupBy("length", "own", "score").count().collect():
        counts[row.length, int(row.own), row.score] = row["count"]
    seen = np.flatnonzero(counts[:, 1].any(axis=1))
    least = []
    for other, own in counts[seen]:
        lost = np.concatenate(([0], np.cumsum(own))) / own.sum()
        if other.any():
            wrong = 10 * lost + 1 - np.concatenate(([0], np.cumsum(other))) / other.sum()
            least.append(float(np.flatnonzero(wrong <= wrong.min() + 1e-9).mean()) / 100)
        else:
            least.append(float(np.flatnonzero(lost <= 0.001).max()) / 100)
    return np.interp(np.arange(len(counts)), seen, least).tolist() if least else [0.0] * len(counts)


def predict_language(text: Column, profiles: dict[str, list[int]], size: int = PROFILE_SIZE,
                     least: list[float] | None = None) -> Column:
    """A struct of lang_pred and score for each whole text.

    The score is 1 minus the mean distance as a share of the largest one.
    Texts that are null or have no letters get `und` and 0, as do all texts
    if there are no profiles. Texts that score less than `least` has for their
    length get `und` too. Ties go to the first language in code-point order."""
    langs, scores_of = sorted(profiles), _scorer(profiles, size)

    def predict(text: str | None) -> tuple[str, float]:
        n, scores = scores_of(text)
        if not n:
            return UNDETERMINED, 0.0
        best = int(scores.argmax())
        known = least is None or scores[best] >= least[n.bit_length()]
        return langs[best] if known else UNDETERMINED, float(scores[best])

    @F.pandas_udf("lang_pred string, score double")
    def languages(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([predict(t) for t in batch], columns=["lang_pred", "score"])

    return languages(text)


def identify_languages(docs: DataFrame, labelled: DataFrame | None = None, docs_per_language: int = 5000) -> DataFrame:
    """Add lang_pred and score to every document, replacing columns of these
    names. Profiles are learned from `labelled`, by default from `docs`."""
    profiles = learn_profiles(docs if labelled is None else labelled, docs_per_language)
    found = docs.withColumn("_language", predict_language(F.col("text"), profiles))
    return found.withColumns({"lang_pred": F.col("_language.lang_pred"), "score": F.col("_language.score")}).drop("_language")


def keep_identified(docs: DataFrame) -> DataFrame:
    """Drop documents in no known language: those without letters, and those
    whose n-grams are far from every profile. A null lang is filled in."""
    profiles = learn_profiles(docs)
    found = docs.withColumn("_language", predict_language(F.col("text"), profiles, least=least_scores(docs, profiles)))
    kept = found.where(F.col("_language.lang_pred") != UNDETERMINED)
    return kept.withColumn("lang", F.coalesce("lang", "_language.lang_pred")).drop("_language")
