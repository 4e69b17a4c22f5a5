"""Toxicity by classifier chains.

Categories are predicted one after the other. Each has a logistic model on the
words that tell it apart and on the probabilities of the categories before it.
While learning, these probabilities come from models that have not seen the
document (out-of-fold), so later models do not trust earlier ones too much.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .arrow import bounded
from .shingles import batch_word_hashes

FOLDS = 5
_NOT_LETTERS = bytes(i if chr(i).isalpha() or i > 127 else 32 for i in range(256))


@dataclass
class CategoryModel:
    """Words with weights; a threshold above which the category is assigned."""

    words: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    weights: np.ndarray = field(default_factory=lambda: np.empty(0))
    chain: np.ndarray = field(default_factory=lambda: np.empty(0))
    bias: float = -20.0
    threshold: float = 0.5

    def probability(self, words: np.ndarray, earlier: Sequence[float]) -> float:
        score = self.bias + float(np.dot(self.chain, earlier)) if len(self.chain) else self.bias
        if len(self.words) and len(words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            score += self.weights[at[self.words[at] == words]].sum()
        return float(1 / (1 + np.exp(-np.clip(score, -50, 50))))


def document_words(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """The distinct words of each whole text, as hashes of runs of letters."""
    spaced = [(t or "").encode("utf-8", "surrogatepass").translate(_NOT_LETTERS).decode("utf-8", "surrogatepass") for t in texts]
    return (np.unique(words) for words in batch_word_hashes(spaced))


def fit(words: list[np.ndarray], earlier: np.ndarray, labels: np.ndarray, features: int = 2000, least_documents: int = 5,
        penalty: float = 1.0, steps: int = 300) -> CategoryModel:
    """A logistic model on the words whose documents' labels differ most from
    the rest (by the chi-squared statistic), by adaptive gradient steps."""
    n, positive = len(labels), float(labels.sum())
    if not 0 < positive < n:
        return CategoryModel(bias=20.0 if n and positive else -20.0, chain=np.zeros(earlier.shape[1]))
    owner = np.repeat(np.arange(n), [len(w) for w in words])
    vocabulary, at = np.unique(np.concatenate(words), return_inverse=True)
    seen = np.bincount(at, minlength=len(vocabulary)).astype(float)
    hits = np.bincount(at, labels[owner], len(vocabulary))
    expected = seen * positive / n
    chi2 = (hits - expected) ** 2 / (expected * (1 - positive / n)) * n / np.maximum(n - seen, 1)
    chi2[seen < least_documents] = 0
    chosen = np.sort(np.argsort(-chi2, kind="stable")[:features])
    chosen = chosen[chi2[chosen] > 10]
    place = np.full(len(vocabulary), -1)
    place[chosen] = np.arange(len(chosen))
    kept = place[at] >= 0
    rows, columns = owner[kept], place[at][kept]

    def scores(w: np.ndarray) -> np.ndarray:
        return np.bincount(rows, w[columns], n) + earlier @ w[len(chosen):-1] + w[-1]

    weights = np.zeros(len(chosen) + earlier.shape[1] + 1)
    weights[-1] = np.log(positive / (n - positive))
    squares = np.full(len(weights), 1e-8)
    for _ in range(steps):
        error = labels - 1 / (1 + np.exp(-np.clip(scores(weights), -50, 50)))
        slope = np.concatenate((np.bincount(columns, error[rows], len(chosen)), earlier.T @ error, [error.sum()]))
        slope[:-1] -= penalty * weights[:-1]
        squares += slope ** 2
        weights += 0.5 * slope / np.sqrt(squares)
    return CategoryModel(vocabulary[chosen], weights[:len(chosen)], weights[len(chosen):-1], float(weights[-1]))


def best_threshold(probabilities: np.ndarray, labels: np.ndarray) -> float:
    """The threshold with the best F1 on out-of-fold probabilities, halfway to
    the next lower one."""
    if not labels.any():
        return 0.5
    order = np.argsort(-probabilities, kind="stable")
    hits = np.cumsum(labels[order])
    ranked = probabilities[order]
    f1 = 2 * hits / (np.arange(1, len(labels) + 1) + labels.sum())
    f1[:-1][ranked[:-1] == ranked[1:]] = 0
    best = int(f1.argmax())
    following = ranked[best + 1] if best + 1 < len(ranked) else 0.0
    return float((ranked[best] + following) / 2)


def learn_chain(docs: DataFrame, labels: DataFrame, categories: Sequence[str], most_labelled: int = 20_000) -> list[CategoryModel]:
    """One model for each category, in the order given.

    `labels` has doc_id and a 0/1 column for each category; rows with a null
    are ignored. About `most_labelled` labelled documents are used, chosen by
    a hash of doc_id. The folds of a category are fitted in parallel tasks."""
    known = labels.select("doc_id", *categories).dropna().dropDuplicates(["doc_id"])
    share = most_labelled / max(1, known.count())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    sample = bounded(docs).select("doc_id", "text").join(known.where(place < share), "doc_id").repartition(FOLDS, "doc_id")

    def words_of(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "words": [w.tobytes() for w in document_words(batch["text"].tolist())],
                                **{c: batch[c].astype("float64") for c in categories}})

    schema = "doc_id long, words binary" + "".join(f", `{c}` double" for c in categories)
    rows = sample.mapInPandas(words_of, schema).toPandas().sort_values("doc_id", ignore_index=True)
    spark = docs.sparkSession
    data = spark.sparkContext.broadcast((rows["words"].tolist(), rows[list(categories)].to_numpy(np.float64)))
    fold = np.random.default_rng(0).permutation(len(rows)) % FOLDS
    earlier = np.zeros((len(rows), 0))
    models: list[CategoryModel] = []
    for number in range(len(categories)):
        before = earlier

        def fit_fold(batches, number=number, before=before):
            packed, truth = data.value
            words = [np.frombuffer(w, np.uint64) for w in packed]
            for batch in batches:
                for left_out in batch["id"]:
                    own = np.flatnonzero(fold != left_out)
                    model = fit([words[i] for i in own], before[own], truth[own, number])
                    tested = np.flatnonzero(fold == left_out)
                    found = [model.probability(words[i], before[i]) for i in tested]
                    yield pd.DataFrame({"left_out": [left_out], "tested": [tested.tolist()], "found": [found],
                                        "words": [model.words.tobytes()], "weights": [model.weights.tolist()],
                                        "chain": [model.chain.tolist()], "bias": [model.bias]})

        fitted = spark.range(0, FOLDS + 1, 1, FOLDS + 1).mapInPandas(
            fit_fold, "left_out long, tested array<long>, found array<double>, words binary, weights array<double>, chain array<double>, bias double"
        ).collect()
        unseen = np.zeros(len(rows))
        for row in fitted:
            unseen[row.tested] = row.found
        full = next(row for row in fitted if row.left_out == FOLDS)
        models.append(CategoryModel(np.frombuffer(full.words, np.uint64), np.array(full.weights), np.array(full.chain), full.bias,
                                    best_threshold(unseen, rows[categories[number]].to_numpy())))
        earlier = np.column_stack((earlier, unseen))
    data.destroy()
    return models


def chain_probabilities(text: Column, models: list[CategoryModel]) -> Column:
    """An array with the probability of each category for each whole text."""
    @F.pandas_udf("array<double>")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            found = []
            for words in document_words(batch.tolist()):
                chain: list[float] = []
                for model in models:
                    chain.append(model.probability(words, chain))
                found.append(chain)
            yield pd.Series(found, dtype=object)

    return predict(text)


def classify_toxicity(docs: DataFrame, labels: DataFrame, categories: Sequence[str] = ("toxic",)) -> DataFrame:
    """Add `<category>_probability` and `is_<category>` for each category to
    all documents, replacing columns of these names. A null text is empty."""
    models = learn_chain(docs, labels, categories)
    found = docs.withColumn("_chain", chain_probabilities(F.col("text"), models))
    return found.withColumns({
        name: column for i, (category, model) in enumerate(zip(categories, models))
        for name, column in ((f"{category}_probability", F.col("_chain")[i]), (f"is_{category}", F.col("_chain")[i] >= model.threshold))
    }).drop("_chain")
