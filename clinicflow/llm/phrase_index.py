"""Benchmark decontamination with a positional inverted index.

The training texts are indexed in shards: each shard holds, for every word, the places where
it stands. Benchmark texts are looked up as phrases: the list of a phrase's rarest word gives
the places where the phrase could begin, and the lists of the next rarer words, shifted by
their places in the phrase, thin them out until all words agree. All phrases of a shard are
intersected together in arrays. A proximity search asks for the words near one another in
any order.

The index is a Parquet table, so that several benchmarks can be checked against it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.texts import read_table, row_key, slices
from clinicflow.session import materialize

#: Bytes that part words; upper-case letters are folded first. Bytes above 127 are letters.
PARTING = bytes(b if 48 <= b < 58 or 97 <= b < 123 or b > 127 else 32 for b in range(256))
SHARD = "doc_ids array<bigint>, digests array<bigint>, lengths binary, words binary, sizes binary, places binary"
#: Places where a phrase could begin that are looked at together.
AT_ONCE = 2_000_000
#: Bytes of benchmark text that are sent to the executors together.
QUERY_BYTES = 32_000_000


def words_of(text: str) -> list[bytes]:
    """Lower-case runs of digits, ASCII letters and characters beyond ASCII."""
    return text.encode().lower().translate(PARTING).split()


def word_code(word: bytes) -> int:
    return xxhash.xxh64_intdigest(word)


def build_index(docs: DataFrame) -> DataFrame:
    """The index of ``text``: one row per shard with the ``shard`` number, its documents' IDs,
    text digests and lengths, the sorted codes of its words, how often each occurs, and their places.

    Documents follow one another with a gap of one place. Null texts have no words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            number: dict[bytes, int] = {}
            new = count()
            ids, lengths = [], []
            for text in part["text"].to_pylist():
                words = words_of(text or "")
                for word in set(words):
                    if word not in number:
                        number[word] = next(new)
                ids.append(np.fromiter(map(number.__getitem__, words), np.uint64, len(words)))
                lengths.append(len(words))
            lengths = np.array(lengths, np.int64)
            codes = np.fromiter(map(word_code, number), np.uint64, len(number))
            order = np.argsort(codes)
            rank = np.empty(len(order), np.uint64)
            rank[order] = np.arange(len(order), dtype=np.uint64)
            word = rank[np.concatenate(ids).astype(np.int64)]
            doc = np.repeat(np.arange(len(lengths)), lengths)
            place = np.arange(len(word)) + doc
            listed = np.sort(word << np.uint64(32) | place.astype(np.uint64))
            yield pa.RecordBatch.from_arrays([
                *[pa.array([part[c].to_pylist()], pa.list_(pa.int64())) for c in ("doc_id", "digest")],
                *[pa.array([x.tobytes()], pa.binary()) for x in (
                    lengths, codes[order],
                    np.bincount(word.astype(np.int64), minlength=len(codes)).astype("<u4"),
                    (listed & np.uint64(2**32 - 1)).astype("<u4"))]],
                ["doc_ids", "digests", "lengths", "words", "sizes", "places"])

    return materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                                   F.xxhash64("text").alias("digest"))
                       .mapInArrow(run, SHARD)
                       .withColumn("shard", F.monotonically_increasing_id()), rebalance=False)


class Shard:
    """One shard of the index, ready for searching."""

    def __init__(self, row: dict):
        self.lengths = np.frombuffer(row["lengths"], np.int64)
        self.words = np.frombuffer(row["words"], np.uint64)
        self.sizes = np.frombuffer(row["sizes"], "<u4").astype(np.int64)
        self.places = np.frombuffer(row["places"], "<u4").astype(np.int64)
        self.first = np.cumsum(self.sizes) - self.sizes
        # All lists as one sorted array, in which any (word, place) can be looked up.
        self.entries = np.repeat(np.arange(len(self.words)) << 32, self.sizes) | self.places
        self.begins = np.cumsum(self.lengths + 1) - self.lengths - 1

    def has(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Whether each word stands at each place."""
        wanted = word << 32 | place
        at = np.minimum(np.searchsorted(self.entries, wanted), len(self.entries) - 1)
        return (self.entries[at] == wanted) & (place >= 0)

    def near(self, word: np.ndarray, place: np.ndarray, reach: int) -> np.ndarray:
        """Whether each word stands within ``reach`` words of each place, in the same document."""
        doc = self.document(place)
        low = np.maximum(place - reach, self.begins[doc])
        high = np.minimum(place + reach, self.begins[doc] + self.lengths[doc] - 1)
        at = np.searchsorted(self.entries, word << 32 | low)
        found = self.entries[np.minimum(at, len(self.entries) - 1)]
        return (at < len(self.entries)) & (found <= (word << 32 | high))

    def document(self, place: np.ndarray) -> np.ndarray:
        """The number of the document that holds each place."""
        return np.searchsorted(self.begins, place, "right") - 1

    def search(self, phrases: np.ndarray, reach: int | None) -> Iterator[tuple]:
        """(phrase, place) arrays of all occurrences. ``phrases`` has a row of word codes for
        each phrase, all of one length.

        With ``reach``, a place is one of the phrase's rarest word that has all its other words
        within so many words; else the phrase begins there.
        """
        if not len(self.entries):
            return
        word = np.minimum(np.searchsorted(self.words, phrases), len(self.words) - 1)
        whole = np.flatnonzero((self.words[word] == phrases).all(1))
        word = word[whole]
        rarest = np.argsort(self.sizes[word], 1, kind="stable")
        row = np.arange(len(word))
        lists = self.sizes[word[row, rarest[:, 0]]]
        ends = np.cumsum(lists)
        low = 0
        while low < len(word):
            # As many phrases as have the given number of places, one at least.
            high = max(low + 1, int(np.searchsorted(ends, ends[low] - lists[low] + AT_ONCE)))
            some = np.repeat(row[low:high], lists[low:high])
            lead = rarest[some, 0]
            inside = np.arange(len(some)) - np.repeat(
                ends[low:high] - lists[low:high] - (ends[low] - lists[low]), lists[low:high])
            place = self.places[self.first[word[some, lead]] + inside]
            start = place if reach is not None else place - lead
            for k in range(1, phrases.shape[1]):
                column = rarest[some, k]
                good = (self.near(word[some, column], start, reach) if reach is not None
                        else self.has(word[some, column], start + column))
                some, start = some[good], start[good]
            yield whole[some], start
            low = high


def phrases_of(items: list[tuple[str, str]], width: int) -> dict[int, tuple]:
    """Runs of ``width`` words of each item, by length: an array of word codes with a row for
    each run, and the items' IDs. An item of fewer words, but not none, is one run."""
    found: dict[int, tuple[list, list]] = {}
    for item, text in items:
        codes = np.fromiter(map(word_code, words_of(text)), np.uint64)
        if len(codes):
            runs = np.lib.stride_tricks.sliding_window_view(codes, min(width, len(codes)))
            rows, ids = found.setdefault(runs.shape[1], ([], []))
            rows.append(runs)
            ids += [item] * len(runs)
    return {n: (np.concatenate(rows), np.array(ids, object)) for n, (rows, ids) in found.items()}


FOUND = ("shard bigint, number int, doc_id bigint, digest bigint, n_words bigint, "
         "spans array<struct<start:bigint,end:bigint>>, items array<string>")


def look_up(index: DataFrame, phrases: dict[int, tuple], reach: int | None = None) -> DataFrame:
    """For each indexed document the spans of words that lie in a phrase, merged, and the IDs of
    the phrases' items. With ``reach``, a span is the phrase's rarest word at a place where all
    the others are within so many words.
    """
    sent = index.sparkSession.sparkContext.broadcast(phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard, n = Shard(row), len(row["doc_ids"])
            edge = np.zeros(int((shard.lengths + 1).sum()) + 1, np.int64)
            items: list[set] = [set() for _ in range(n)]
            for length, (codes, ids) in sent.value.items():
                for phrase, place in shard.search(codes, reach):
                    np.add.at(edge, place, 1)
                    np.add.at(edge, place + (length if reach is None else 1), -1)
                    for doc, item in set(zip(shard.document(place).tolist(), ids[phrase])):
                        items[doc].add(item)
            covered = np.concatenate([[0], np.cumsum(edge) > 0]).astype(np.int8)
            starts, ends = (np.flatnonzero(np.diff(covered) == d) for d in (1, -1))
            spans: list[list] = [[] for _ in range(n)]
            docs = shard.document(starts)
            for doc, a, b in zip(docs.tolist(), (starts - shard.begins[docs]).tolist(),
                                 (ends - shard.begins[docs]).tolist(), strict=True):
                spans[doc].append({"start": a, "end": b})
            yield pa.RecordBatch.from_pydict({
                "shard": pa.array([row["shard"]] * n, pa.int64()),
                "number": pa.array(range(n), pa.int32()),
                "doc_id": pa.array(row["doc_ids"], pa.int64()),
                "digest": pa.array(row["digests"], pa.int64()),
                "n_words": pa.array(shard.lengths),
                "spans": pa.array(spans, pa.list_(pa.struct([("start", pa.int64()),
                                                             ("end", pa.int64())]))),
                "items": pa.array(map(sorted, items), pa.list_(pa.string()))})

    return index.mapInArrow(run, FOUND)


def find_items(index: DataFrame, items: DataFrame, width: int = 10, reach: int | None = None,
               query_bytes: int = QUERY_BYTES) -> DataFrame:
    """For each indexed document: ``doc_id``, the ``digest`` of its text, ``n_words``, ``n_hit``
    (words inside any occurrence of ``width`` consecutive words of an item) and ``item_ids``
    (the items found, as sorted text).

    The items go to the executors in blocks of about ``query_bytes`` of text, each looked up
    in the whole index. Items without an ID or words are not looked for.
    """
    asked = items.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item_id"), "text")
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // query_bytes + 1
    found = None
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        one = look_up(index, phrases_of([tuple(r) for r in rows], width), reach)
        found = one if found is None else found.union(one)
    spans = F.array_sort(F.flatten(F.collect_list("spans")))
    merged = F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("n"),
                                         F.lit(0).cast("long").alias("upto")),
                         lambda had, s: F.struct(
        (had["n"] + F.greatest(s["end"] - F.greatest(s["start"], had["upto"]), F.lit(0))).alias("n"),
        F.greatest(had["upto"], s["end"]).alias("upto")), lambda had: had["n"])
    return found.groupBy("shard", "number").agg(
        F.first("doc_id").alias("doc_id"), F.first("digest").alias("digest"),
        F.first("n_words").alias("n_words"), merged.alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("item_ids"),
    ).drop("shard", "number")


def decontaminate(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """The documents that hold no ``width`` consecutive words of any item."""
    held = find_items(build_index(docs), items, width).where("n_hit > 0").select(
        F.coalesce("doc_id", F.lit(-2**63)).alias("__id"), F.col("digest").alias("__digest"))
    return (docs.select("*", *row_key()).join(held.distinct(), ["__id", "__digest"], "left_anti")
            .drop("__id", "__digest"))


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark texts, and which."""
    index = build_index(read_table(spark, folder, "documents"))
    return find_items(index, read_table(spark, folder, "benchmark")).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
