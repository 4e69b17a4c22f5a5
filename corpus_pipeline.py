"""Prepare the documents of a folder of tables for training a language model.

Each stage takes what the one before kept. Stages are written as Parquet and
read again, so a lost executor costs at most one stage's work."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logingest.llm.language_profiles import keep_identified
from logingest.llm.mixing import repeat_by_mix
from logingest.llm.near_duplicates import drop_near_duplicates
from logingest.llm.packing import pack_documents
from logingest.llm.personal_data import mask_personal_data
from logingest.llm.storage import Workspace
from logingest.session import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language that the corpus has labels for."""
    return keep_identified(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data and credentials in the texts."""
    return mask_personal_data(docs)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop and repeat documents until sources have their target weights."""
    return repeat_by_mix(docs, F.array("source"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mix and pack it into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", remove_near_duplicates),
    ("personal data", mask_private_data),
    ("mixing", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = work.store(stage(spark, docs, sf_dir))
    return docs
