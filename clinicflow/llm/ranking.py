"""Ranked lexical search: the documents that best match each item of a query table.

A document's score for an item is a sum over the item's terms of the term's weight times the
term's impact in the document, both whole numbers. Many sums at once are a matrix product: a
tile of items (their weights over the terms that these items use) times a tile of documents
(the impacts of the same terms). The products run as floating-point numbers, since those are
what fast matrix routines take, over so few terms at a time that every partial sum stays below
2**53 and is exact. Each task keeps the best documents of every item; ties go to the smaller ID.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import count
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm.phrase_index import words_of
from clinicflow.llm.texts import read_table, slices
from clinicflow.session import materialize

#: Impacts are fractions of this number.
UNIT = 1_000_000
#: Items and documents that one matrix product takes.
ITEM_TILE, DOC_TILE = 32, 2048
#: Bytes of item text that are sent to the executors together.
QUERY_BYTES = 16_000_000


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, the number of terms ``n`` of each text, and the numbers (``terms``) and
    frequencies (``counts``) of those that ``vocabulary`` holds. Null texts have no terms."""
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for part in slices(batches, "text"):
            found = [Counter(words_of(t or "")) for t in part["text"].to_pylist()]
            held = [known.keys() & c.keys() for c in found]
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], pa.array([c.total() for c in found], pa.int64()),
                pa.array([[known[w] for w in ws] for ws in held], pa.list_(pa.int32())),
                pa.array([[c[w] for w in ws] for c, ws in zip(found, held)], pa.list_(pa.int32()))],
                ["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


class Best:
    """The ``k`` best documents of each item so far."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.scores = [np.zeros(0, np.int64)] * items
        self.ids = [np.zeros(0, np.int64)] * items
        self.least = np.ones(items, np.int64)  # a lower score can't enter any more

    def add(self, first: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in a tile of scores: a row for each item from ``first`` on, a column for each ID."""
        for row in np.flatnonzero(scores.max(1) >= self.least[first:first + len(scores)]).tolist():
            item = first + row
            new = np.flatnonzero(scores[row] >= self.least[item])
            score = np.concatenate([self.scores[item], scores[row, new]])
            doc = np.concatenate([self.ids[item], ids[new]])
            order = np.lexsort((doc, -score))[:self.k]
            self.scores[item], self.ids[item] = score[order], doc[order]
            if len(order) == self.k:
                self.least[item] = score[order[-1]]


class Tiles:
    """The items' weights as matrices over the terms that each tile of items uses."""

    def __init__(self, items: list[list[int]], weights: np.ndarray):
        self.parts = []
        for first in range(0, len(items), ITEM_TILE):
            some = items[first:first + ITEM_TILE]
            terms = np.unique(np.concatenate([np.array(t, np.int64) for t in some]))
            matrix = np.zeros((len(some), len(terms)))
            for row, own in enumerate(some):
                at = np.searchsorted(terms, own)
                matrix[row, at] = weights[terms[at]]
            column = np.full(len(weights), -1)
            column[terms] = np.arange(len(terms))
            self.parts.append((first, matrix, column))
        # So many products of a weight and an impact add up to less than 2**53.
        self.exact = max(1, (2**53 - 1) // (UNIT * max(1, int(weights.max(initial=0)))))

    def scores(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray,
               n: int) -> Iterator[tuple[int, np.ndarray]]:
        """For each tile of items its first item and the scores of ``n`` documents, whose
        impacts are given as (term, document, impact) entries."""
        for first, matrix, column in self.parts:
            at = column[term]
            held = at >= 0
            tile = np.zeros((matrix.shape[1], n))
            tile[at[held], doc[held]] = impact[held]
            total = np.zeros((len(matrix), n), np.int64)
            for k in range(0, matrix.shape[1], self.exact):
                total += (matrix[:, k:k + self.exact] @ tile[k:k + self.exact]).astype(np.int64)
            yield first, total


def best_documents(counts: DataFrame, tiles: Tiles, items: int, n_docs: int, n_terms: int,
                   k: int) -> DataFrame:
    """(item, doc_id, score) of the ``k`` best documents for each item in every task."""
    sent = counts.sparkSession.sparkContext.broadcast(tiles)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, tiles = Best(items, k), sent.value
        for batch in batches:
            for low in range(0, batch.num_rows, DOC_TILE):
                part = batch.slice(low, DOC_TILE)
                lists, freq = part["terms"], part["counts"].flatten().to_numpy()
                size = np.diff(lists.offsets.to_numpy())
                doc = np.repeat(np.arange(part.num_rows), size)
                tf = freq.astype(np.int64)
                length = 50 + 50 * part["n"].to_numpy() * n_docs // n_terms
                impact = 1000 * UNIT * tf // (1000 * tf + 20 * length[doc])
                ids = part["doc_id"].to_numpy()
                for first, scores in tiles.scores(lists.flatten().to_numpy(), doc, impact,
                                                  part.num_rows):
                    best.add(first, scores, ids)
        sizes = [len(s) for s in best.scores]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.repeat(np.arange(items), sizes), pa.int32()),
            pa.array(np.concatenate(best.ids)), pa.array(np.concatenate(best.scores))],
            ["item", "doc_id", "score"])

    return counts.where("size(terms) > 0").mapInArrow(run, "item int, doc_id bigint, score bigint")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50,
                   query_bytes: int = QUERY_BYTES) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every item: ``item_id``, ``rank``
    from 1, ``doc_id`` and ``score``; equal scores are ranked by ascending ``doc_id``.

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z lower-cased. A
    term's weight falls with the share of documents that hold it, and its impact grows with
    its frequency in a document and falls with the document's length.

    Items go to the executors in blocks of about ``query_bytes`` of text. Rows of ``items``
    that are equal in ID and text are one item; items without terms have no documents. Rows of
    ``docs`` without an ID are not ranked, but count towards how common a term is.
    """
    asked = items.select("item_id", "text").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // query_bytes + 1
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        one = rank_block(docs, rows, asked.schema["item_id"].dataType, k)
        found = one if found is None else found.union(one)
    return found


def rank_block(docs: DataFrame, rows: list, id_type, k: int) -> DataFrame:
    """``rank_documents`` for items that were collected."""
    spark = docs.sparkSession
    number: dict[bytes, int] = {}
    new = count()
    wanted = []
    for row in rows:
        words = set(words_of(row["text"] or ""))
        for word in words:
            if word not in number:
                number[word] = next(new)
        if words:
            wanted.append((row["item_id"], [number[w] for w in words]))
    counts = materialize(count_terms(docs, number))
    n_docs, n_terms = counts.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    held = {r.term: r["count"] for r in counts.select(F.explode("terms").alias("term"))
            .groupBy("term").count().collect()}  # at most the terms of this block's items
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * held.get(t, 0) + 1)))
                        for t in range(len(number))], np.int64)
    names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(wanted)],
                                  f"item int, item_id {id_type.simpleString()}")
    if not wanted or not n_docs:
        return names.where("false").selectExpr("item_id", "1 as rank", "0L as doc_id", "0L as score")
    best = best_documents(counts.where("doc_id is not null"), Tiles([t for _, t in wanted], weights),
                          len(wanted), n_docs, n_terms, k)
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return (best.withColumn("rank", place).where(F.col("rank") <= k).join(names, "item")
            .select("item_id", "rank", "doc_id", "score"))


def run_ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"),
                          read_table(spark, folder, "benchmark"))
