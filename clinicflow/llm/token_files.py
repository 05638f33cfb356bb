"""Token ids on disk as directly addressable codes.

An id is split into chunks of eight bits. All lowest chunks form the first level; a bitmap
says which ids go on, and their next chunks form the second level, and so on. A directory
of the set bits before each block of 512 turns a position of one level into that of the
next, so any token is read from a few bytes without decoding its neighbours.

A corpus is written as a Parquet table of segments in ascending ``doc_id`` order: each row
holds the codes of some whole documents, their ids and their ends. Spark's writer commits
it, so a lost executor leaves no torn files and every store that Spark writes to will do.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm.bpe import LETTERS
from clinicflow.llm.pieces import PieceEncoder, vocabulary_path
from clinicflow.llm.texts import read_table, slices
from clinicflow.session import checkpoint_root

BLOCK = 512
SEGMENTS = ("part int, part_start bigint, n_tokens bigint, doc_ids array<bigint>, "
            "doc_ends array<bigint>, codes binary")


def pack(ids: np.ndarray) -> bytes:
    """Directly addressable codes of ids below 2**32."""
    levels, rest = [], np.asarray(ids, np.uint32)
    while len(rest):
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        sums = np.add.reduceat(more, np.arange(0, len(more), BLOCK), dtype=np.uint32)
        before = np.concatenate([[0], np.cumsum(sums)[:-1]]).astype("<u4")
        levels.append((len(rest), (rest & 255).astype(np.uint8).tobytes() + bits.tobytes()
                       + before.tobytes()))
        rest = rest[more] >> 8
    head = struct.pack(f"<{len(levels) + 1}I", len(levels), *(n for n, _ in levels))
    return head + b"".join(body for _, body in levels)


class Codes:
    """Reads packed ids."""

    def __init__(self, packed: bytes):
        (n,) = struct.unpack_from("<I", packed)
        at = 4 * n + 4
        self.levels = []
        for size in struct.unpack_from(f"<{n}I", packed, 4):
            chunks = np.frombuffer(packed, np.uint8, size, at)
            bits = np.frombuffer(packed, np.uint8, -(-size // 8), at + size)
            at += size + len(bits)
            before = np.frombuffer(packed, "<u4", -(-size // BLOCK), at)
            at += 4 * len(before)
            self.levels.append((chunks, bits, before))

    def __len__(self) -> int:
        return len(self.levels[0][0]) if self.levels else 0

    def __getitem__(self, position: int) -> int:
        """The id at a position, read through the directories alone."""
        if not 0 <= position < len(self):
            raise IndexError(position)
        out = 0
        for shift, (chunks, bits, before) in enumerate(self.levels):
            out |= int(chunks[position]) << 8 * shift
            byte, bit = divmod(position, 8)
            if not bits[byte] >> bit & 1:
                break
            block = position // BLOCK
            inside = int.from_bytes(bits[block * BLOCK // 8:byte + 1].tobytes(), "little")
            inside &= (1 << position - block * BLOCK) - 1
            position = int(before[block]) + inside.bit_count()
        return out

    def all(self) -> np.ndarray:
        """Every id in order."""
        out = np.zeros(len(self), np.uint32)
        at = np.arange(len(self))
        for shift, (chunks, bits, _) in enumerate(self.levels):
            out[at] |= chunks.astype(np.uint32) << np.uint32(8 * shift)
            at = at[np.unpackbits(bits, count=len(chunks), bitorder="little").astype(bool)]
        return out


class LibraryEncoder(PieceEncoder):
    """Encodes with the tokenizers library."""

    def new_words(self, words: list[str]) -> list[bytes]:
        """Ids of lower-case words. Since they are folded and parted already, they go straight to
        the library's model, in the letters that it has for bytes."""
        tokenize = self.library.model.tokenize
        written = (w if w.isascii() and w.isprintable() else
                   "".join(map(LETTERS.__getitem__, w.encode())) for w in words)
        return [array("I", [t.id for t in tokenize(w)]).tobytes() for w in written]

    def whole(self, text: str) -> bytes:
        """Ids of a text of any kind."""
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> LibraryEncoder:
    """The encoder of the vocabulary at ``path``, loaded once per Python worker."""
    return LibraryEncoder(path)


def write_token_files(docs: DataFrame, vocabulary: str, end_id: int, path: str) -> None:
    """Write the ids of every ``text``, each followed by ``end_id``, in ``doc_id`` order.

    Rows with equal ``doc_id`` follow one another in the order of their texts' hashes, rows
    without one come first, and null and empty texts have the end id alone.
    """
    order = [F.col("doc_id"), F.xxhash64("text")]

    def run(batches):
        start = 0
        end = np.array([end_id], "<u4").tobytes()
        work = encoder(vocabulary)
        for part in slices(batches, "text"):
            ids = [i + end for i in work.encode([t or "" for t in part["text"].to_pylist()])]
            ends = np.cumsum([len(i) // 4 for i in ids])
            yield pa.RecordBatch.from_arrays([
                part["part"][:1], pa.array([start], pa.int64()), pa.array(ends[-1:], pa.int64()),
                pa.array([part["doc_id"].to_pylist()], pa.list_(pa.int64())),
                pa.array([ends], pa.list_(pa.int64())),
                pa.array([pack(np.frombuffer(b"".join(ids), "<u4"))], pa.binary())],
                ["part", "part_start", "n_tokens", "doc_ids", "doc_ends", "codes"])
            start += int(ends[-1])

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("part", F.spark_partition_id()).mapInArrow(run, SEGMENTS).write.parquet(path))


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The segments of a written corpus with ``start``, the number of ids before each."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    # One row for each written part: as many as there were tasks, whatever the corpus holds.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (segments.groupBy("part").agg(F.sum("n_tokens").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (segments.join(F.broadcast(parts), "part")
            .withColumn("start", F.col("before") + F.col("part_start")))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each written document's ``doc_id``, ``start``, ``n_tokens`` and the crc32 of its ids."""
    def run(batches):
        for batch in batches:
            for start, docs, ends, codes in zip(*(batch[c].to_pylist() for c in (
                    "start", "doc_ids", "doc_ends", "codes")), strict=True):
                ids = Codes(codes).all().astype("<u4")
                begins = [0, *ends[:-1]]
                yield pa.RecordBatch.from_arrays([
                    pa.array(docs, pa.int64()), pa.array([start + b for b in begins], pa.int64()),
                    pa.array([e - b for b, e in zip(begins, ends, strict=True)], pa.int64()),
                    pa.array([zlib.crc32(ids[b:e]) for b, e in zip(begins, ends, strict=True)],
                             pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return (read_segments(spark, path).select("start", "doc_ids", "doc_ends", "codes")
            .mapInArrow(run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def run_token_files(spark: SparkSession, folder: str, end_id: int = 2) -> DataFrame:
    """Write all documents as token files, read them back and list the documents."""
    path = f"{checkpoint_root(spark).rstrip('/')}/clinicflow-tokens/{uuid.uuid4().hex}"
    write_token_files(read_table(spark, folder, "documents"), vocabulary_path("word_bpe_49k.json"),
                      end_id, path)
    return read_documents(spark, path)
