"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, modulus: int) -> Column:
    """crc32 of the ID's text modulo ``modulus``: a stable split of documents."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % modulus


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    learn_from: Column) -> DataFrame:
    """``text`` and ``label`` of up to ``rows`` documents of each class, picked by ID hash.

    ``learn_from`` says which ``doc_id`` may be used. Rows without an ID or a label are left
    out; an ID labelled twice counts once, with its smaller label.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & learn_from)
             .groupBy("doc_id").agg(F.min(label).cast("int").alias("label")))
    order = F.xxhash64("doc_id"), "doc_id"
    picked = (known.where("label = 0").orderBy(*order).limit(rows)
              .unionByName(known.where("label = 1").orderBy(*order).limit(rows)))
    # At most twice ``rows`` IDs: small enough to send everywhere.
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "label")
