"""From raw documents to token ids for training, in five steps.

Each step works on what the one before it kept. Low-quality documents go, one of each group
of near copies stays, documents with benchmark passages go, secrets are masked, and the
texts that are left become token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm import bpe, line_quality, phrase_index, secrets, simhash
from clinicflow.llm.pieces import vocabulary_path
from clinicflow.llm.texts import read_table
from clinicflow.session import checkpoint_root


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line classifier finds bad; it learns from all labelled ones."""
    labels = read_table(spark, sf_dir, "labels")
    return line_quality.keep_good(docs, line_quality.train(docs, labels, F.lit(True)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one(docs, width=4, radius=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of a benchmark."""
    return phrase_index.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mark, and bring the texts' lengths up to date."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast(
        docs.schema["n_chars"].dataType))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document."""
    return bpe.encode(docs, vocabulary_path("word_bpe_49k.json"), keep=["doc_id", "lang", "source"])


STAGES = [
    ("quality classifier", filter_quality),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", mask_secrets),
    ("byte-pair encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all steps to the documents, each written to the shared folder before the next."""
    docs = read_table(spark, sf_dir, "documents")
    root = f"{checkpoint_root(spark).rstrip('/')}/clinicflow-corpus/{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        path = f"{root}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
