"""Language, personal data, toxicity and language model."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from logingest.llm import personal_data
from logingest.llm.language_model import Counts, MaxEntModel, count_runs, count_tokens, distinct_runs, frequent_counts, score_documents, word_runs
from logingest.llm.language_profiles import identify_languages, keep_identified
from logingest.llm.toxicity import classify_toxicity

SYLLABLES = {"en": ["the", "ing", "th", "er", "wh"], "de": ["sch", "ung", "der", "ein", "ß"], "fr": ["eau", "oi", "é", "ment", "que"]}


def prose(rng, lang, words=60):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(words))


def test_language_of_unseen_texts(spark):
    rng = random.Random(1)
    rows = [(i, prose(rng, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs.where("doc_id >= 60"), docs.where("doc_id < 60")).collect()
    assert len(found) == 60 and all(row.lang == row.lang_pred and 0 < row.score <= 1 for row in found)


def test_language_of_odd_rows(spark, documents):
    found = identify_languages(documents).collect()
    assert len(found) == documents.count()
    assert {row.lang_pred for row in found if not re.search("[^\\W\\d_]", row.text or "")} == {"und"}
    assert keep_identified(documents).columns == documents.columns
    assert identify_languages(documents.limit(0)).count() == 0


def test_unknown_languages_are_dropped(spark):
    # Texts are made up; the last ones are in a language without labels, and random letters.
    rng = random.Random(5)
    rows = [(i, prose(rng, lang), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    rows += [(1000 + i, prose(rng, lang, 6), None) for i, lang in enumerate(list(SYLLABLES) * 10)]
    rows += [(2000 + i, " ".join("".join(rng.choices(["ka", "lo", "mi", "nen", "tta"], k=3)) for _ in range(60)), None) for i in range(10)]
    rows += [(3000 + i, "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=300)), None) for i in range(10)]
    kept = keep_identified(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {row.doc_id for row in kept} == {row[0] for row in rows if row[0] < 2000}


def base_spans(text):
    """The base patterns, written plainly."""
    spans = [(m.start(), 0, m.end(), "email") for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [(m.start(), 1, m.end(), "ip") for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(part) <= 255 for part in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in reversed(m[0]) if c.isdigit()]
        if 12 <= len(digits) <= 19 and sum(sum(divmod(d * 2, 10)) if i % 2 else d for i, d in enumerate(digits)) % 10 == 0:
            spans.append((m.start(), 2, m.end(), "card"))
    spans += [(m.start(), 3, m.end(), "phone") for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
              if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))


def test_personal_data_against_plain_patterns(spark):
    # Addresses, numbers and tokens are made up for the test.
    rng = random.Random(2)
    parts = ["a.b@c-d.ef", "x@a.b.c@d.e", "+1 (555) 010-0199", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.1", "1.2.3.4.5",
             "300.1.1.1", "+49", "é😀", "word", "-", "@", "12", 'token = "0123456789abcdef0123456789abcdef01234567"']
    texts = ["".join(rng.choice(parts) + rng.choice(["", " ", "\n"]) for _ in range(rng.randint(0, 12))) for _ in range(150)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.with_candidates(docs)
    rows = personal_data.with_spans(found, personal_data.learn_classifier(found)).select(
        "text", personal_data.listed(F.filter("spans", lambda s: s["base"])).alias("base")).collect()
    assert all(row.base == base_spans(row.text or "") for row in rows)


def test_personal_data_in_a_text_with_very_many_matches(spark):
    # Addresses are made up for the test.
    text = "".join(f"é 10.0.{i % 300}.1, a{i}@b.example" + " " * (i % 7) for i in range(20_000))
    docs = spark.createDataFrame([(1, text), (2, "no match" * 5000)], "doc_id long, text string")
    spans = personal_data.with_spans(personal_data.with_candidates(docs), None)
    assert [row.base for row in spans.select(personal_data.listed(F.col("spans")).alias("base")).collect()] == [base_spans(text), ""]
    masked = {row.doc_id: row.text for row in personal_data.mask_personal_data(docs).collect()}
    plain = re.sub(r"10\.0\.(\d+)\.1", lambda m: "<IP>" if int(m[1]) < 256 else m[0], re.sub(r"a\d+@b\.example", "<EMAIL>", text))
    assert masked == {1: plain, 2: "no match" * 5000}


def test_masking(spark, documents):
    # The addresses are made up for the test.
    rows = [(1, "mail a@b.example now", 0), (2, "nothing here", 12), (3, None, None)]
    masked = personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string, n_chars long"))
    assert sorted(map(tuple, masked.collect())) == [(1, "mail <EMAIL> now", 16), (2, "nothing here", 12), (3, None, None)]
    assert personal_data.mask_personal_data(documents).count() == documents.count()
    assert personal_data.mask_personal_data(documents.limit(0)).columns == documents.columns


def test_toxicity_on_unlabelled_texts(spark, documents):
    rng = random.Random(3)
    rows = [(i, prose(rng, "en") + (" Scum! you loser." if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int")
    labels = docs.where("doc_id < 200").select("doc_id", F.lit(0).alias("threat"), F.col("truth").alias("toxic"))
    found = classify_toxicity(docs, labels, ("threat", "toxic")).collect()
    assert all(row.is_toxic == bool(row.truth) and not row.is_threat for row in found)
    assert classify_toxicity(documents, labels.limit(0), ("toxic",)).where("is_toxic").count() == 0


def test_language_model_scores(spark, documents):
    rng = random.Random(4)
    texts = [prose(rng, "en" if i % 2 else "fr") for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = score_documents(docs, F.col("doc_id") % 4 == 1).collect()
    counts = Counter(word for i, text in enumerate(texts) if i % 4 != 1 for word in [*text.split(), ""])
    total, distinct = sum(counts.values()), len(counts)
    for row in rows:
        words = [*texts[row.doc_id].split(), ""]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert abs(row.base_score - sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in words)) < 1e-6
    unseen = [row for row in rows if row.held_out]
    assert sum(row.score for row in unseen) > sum(row.base_score for row in unseen)
    assert score_documents(documents, F.lit(None).cast("boolean")).count() == documents.count()
    assert score_documents(documents.limit(0), F.lit(False)).count() == 0


def test_language_model_learns_all_words_from_all_documents(spark):
    # Made-up words: each of 3,000 is always followed by the same other one.
    texts = [f"a{i % 1500} b{i % 1500} " * 10 for i in range(4500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(row.score > row.base_score + 5 for row in score_documents(docs, F.lit(False)).collect())


def test_language_model_grows_with_its_counts():
    tokens = np.arange(1 << 18, dtype=np.uint64)
    small, large = (MaxEntModel(Counts(total, len(tokens), tokens, np.ones(len(tokens), np.int64))) for total in (10**6, 10**9))
    assert large.entry.max() > 10 * small.entry.max() and len(large.weights) > 4 * len(small.weights)


def test_language_model_takes_few_steps_to_frequent_words():
    counts = Counts(2**20 - 11, 10, np.arange(10, dtype=np.uint64), np.array([2**k - 1 for k in range(19, 9, -1)]))
    model = MaxEntModel(counts)
    steps = model.depths[model.entry[:10]]
    assert steps.tolist() == list(range(1, 11))
    # Before any training, words are as likely as they are frequent, whatever precedes them.
    entries = model.entry[:10]
    chances = np.exp(model.log_chances(word_runs(entries, np.array([0, 4]))))
    assert np.allclose(chances, (counts.counts + 1) / 2**20, rtol=1e-4)


def test_language_model_visits_repeated_runs_a_few_times():
    runs, times = distinct_runs(np.repeat([7, 8, 9], [1, 400, 3]))
    assert len(runs) == 102 and times.max() <= 4
    assert [times[runs == run].sum() for run in (7, 8, 9)] == [1, 400, 3]


def test_language_model_trains_on_each_distinct_run_once(spark):
    texts = ["a b c"] * 700 + ["a b d", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    counts = frequent_counts(count_tokens(docs))
    known = spark.sparkContext.broadcast((counts, MaxEntModel(counts)))
    rows = count_runs(docs, known, counts.total).collect()
    runs = np.concatenate([np.frombuffer(row.runs, np.int64) for row in rows])
    times = np.concatenate([np.frombuffer(row.times, np.float32) for row in rows])
    # After "a b" come c and d, and after each of them the end, which also follows nothing.
    assert len(set(runs.tolist())) == len(runs) == 7
    assert sorted(times.tolist()) == [1, 1, 2, 700, 700, 701, 701]
