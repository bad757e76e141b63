"""Prepare a corpus for training: from raw documents to packed sequences.

``STAGES`` lists the steps in order. Each takes the documents that the step
before it returned, and all but the last return documents again. ``run`` applies
them to the documents of a folder, writing each step's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recipedeck.llm import mixing, packing, quality, secret_scan, simhash
from recipedeck.llm.tables import read_corpus, saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, trained on the corpus's labels."""
    weights = quality.train_quality(read_corpus(spark, sf_dir, "documents"),
                                    read_corpus(spark, sf_dir, "labels"))
    return docs.where(quality.quality_score(F.col("text"), weights) >= quality.KEEP_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked in their texts."""
    redacted = secret_scan.redact_secrets(docs, secret_scan.ledger_dir(spark, sf_dir))
    if "n_chars" not in docs.columns:
        return redacted
    n_chars = F.when(F.col("n_chars").isNotNull(), F.length("text").cast(docs.schema["n_chars"].dataType))
    return redacted.withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that their sources have the target weights."""
    return mixing.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' tokens and their places in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
