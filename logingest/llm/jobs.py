"""Corpus jobs over a folder of tables: documents, pages, embeddings, labels,
benchmark.

Each job reads whole tables, applies one operator to them and returns a
table that a later step can join by id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import read_table
from . import personal_data
from .fingerprints import compare_with_next
from .jaccard_join import jaccard_components
from .language_model import score_documents
from .language_profiles import identify_languages
from .mixing import mix_sources, source_targets
from .near_duplicates import near_duplicate_classes
from .packing import pack_documents
from .resampling import resample
from .storage import Workspace
from .toxicity import classify_toxicity
from .url_filter import judge_urls, link_edges
from .vector_search import nearest_vectors

# Host, start of the path, and verdict of each rule.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part kept from training; documents
    without an id do not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    Columns: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", _held_out(3, 1))
    return identify_languages(docs, docs.where("not held_out")).select("doc_id", "held_out", "lang_pred", "score")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document has personal data or credentials.

    Columns: doc_id, the counts of base spans by kind, a SHA-256 of the list of
    base spans, and the list of all spans, each as kind:start:end."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = Workspace(spark, "personal-data").store(personal_data.with_candidates(docs).drop("text"))
    marked = personal_data.with_spans(found, personal_data.learn_classifier(found))
    base = F.filter("spans", lambda s: s["base"])
    counts = [F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    return marked.select("doc_id", *counts, F.sha2(personal_data.listed(base), 256).alias("base_sha256"),
                         personal_data.listed(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix by source weights takes.

    Columns: doc_id, size, source_size, target (of its source), taken."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"), F.array("source"))
    by_source = mixed.groupBy(F.col("sources")[0].alias("source")).agg(F.sum("size").alias("source_size"))
    sizes = {row.source: row.source_size for row in by_source.collect()}
    targets = spark.createDataFrame([(name, sizes[name], target) for name, target in source_targets(sizes).items()],
                                    "source string, source_size long, target double")
    return (mixed.join(F.broadcast(targets), F.col("sources")[0].eqNullSafe(F.col("source")))
            .select("doc_id", "size", "source_size", "target", "taken"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of every document, by four-word shingles.

    Columns: doc_id, n_shingles, component_id, kept."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"), width=4)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every token of every document lies in sequences of 2048 tokens.

    Columns: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the crawl may keep every page, by its url and its aliases.

    Columns: page_id, host, path, rule, verdict."""
    pages = read_table(spark, tables_dir, "pages")
    return judge_urls(pages, spark.createDataFrame(URL_RULES, "host string, path string, verdict string"), link_edges(pages))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one.

    Columns: query_id, rank, vec_id, score."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next."""
    return compare_with_next(read_table(spark, tables_dir, "documents"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from six sevenths.

    Columns: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score."""
    return score_documents(read_table(spark, tables_dir, "documents"), _held_out(7, 2))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether every document is toxic, after whether it is of low quality.

    Columns: doc_id, low_quality_probability, is_low_quality, toxic_probability,
    is_toxic."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    found = classify_toxicity(read_table(spark, tables_dir, "documents").select("doc_id", "text"), labels, ("low_quality", "toxic"))
    return found.drop("text")


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of linked documents of every document, by five-word shingles.

    Columns: doc_id, n_shingles, component_id."""
    return jaccard_components(read_table(spark, tables_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the benchmark.

    Columns: doc_id, n_features, weight, score, rank (null if not drawn)."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
