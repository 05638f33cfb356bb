"""Near-duplicates by SimHash with covering locality-sensitive hashing.

Every bit position gets a vector of ``radius + 1`` bits, and every non-zero vector gives a
mask: the positions whose vectors have an odd overlap with it. For any ``radius`` positions
there is a vector that overlaps none of theirs oddly, so two fingerprints that differ in at
most ``radius`` bits agree under some mask: no near pair is missed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.components import components
from clinicflow.llm.texts import annotate, read_table, row_key
from clinicflow.session import materialize

BITS = 64
SEED = 42
#: Fingerprints of one bucket that a task compares with one another; fuller buckets are
#: linked through shared middles instead.
BUCKET = 16_384


def signed(x: int) -> int:
    """A 64-bit pattern as the number that a bigint column holds."""
    return x - 2**64 if x >= 2**63 else x


def masks(radius: int) -> list[int]:
    """The covering masks for pairs that differ in at most ``radius`` bits."""
    vectors = range(1, 2 ** (radius + 1))
    of_bit = [i % len(vectors) + 1 for i in range(BITS)]
    return [signed(sum(1 << i for i, v in enumerate(of_bit) if (v & m).bit_count() % 2))
            for m in vectors]


def fingerprint(text: str, width: int) -> int:
    """SimHash of the runs of ``width`` words: a bit is set if over half of their hashes set it."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1).tolist()
    last = max(len(words) - width + 1, 1)
    spans = zip(starts[:last], (ends[min(width, len(words)) - 1:] - 1).tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans),
                         np.uint64, last)
    half = np.zeros(BITS, np.int64)
    for i in range(0, last, 65_536):
        bits = np.unpackbits(hashes[i:i + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8), 1,
                             bitorder="little")
        half += bits.sum(0, dtype=np.int32)
    return int(np.packbits(2 * half > last, bitorder="little").view("<i8")[0])


def with_fingerprint(docs: DataFrame, width: int, keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint``, the SimHash of each text; null and empty texts have zero."""
    return annotate(docs, "fingerprint bigint",
                    lambda: lambda texts: [[fingerprint(t, width) for t in texts]], keep)


def stars(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect what is connected among ``values`` by steps of at most ``radius`` bits."""
    links, rest = [], np.sort(values)
    while len(rest) > 1:
        hub, ahead, rest = int(rest[0]), [rest[0]], rest[1:]
        while ahead and len(rest):
            near = np.bitwise_count((rest ^ ahead.pop()).view(np.uint64)) <= radius
            found = rest[near]
            links += [(int(v), hub) for v in found]
            ahead += list(found)
            rest = rest[~near]
    return links


def near_links(prints: DataFrame, radius: int, bucket: int = BUCKET) -> DataFrame:
    """Links (a, b) that connect all distinct ``fingerprint`` values within ``radius`` bits of
    one another, directly or through others that are connected with them. ``radius`` is even."""
    if radius % 2:
        raise ValueError("the radius must be even, or full buckets could lose links")

    def keys() -> DataFrame:
        return prints.select("fingerprint", F.inline(F.array(*[
            F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key"))
            for i, m in enumerate(masks(radius))])))

    groups = materialize(keys().groupBy("mask", "key").agg(
        F.count(F.lit(1)).alias("n"), F.min("fingerprint").alias("a"),
        F.max("fingerprint").alias("b")).where("n > 1"))
    pairs = (groups.where("n = 2").select("a", "b").distinct()
             .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius))

    def link(batches):
        for batch in batches:
            for members in batch["members"]:
                found = stars(members.values.to_numpy(), radius)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    crowded = groups.where("n > 2").select("mask", "key", "n")
    held = keys().join(crowded, ["mask", "key"])
    # Many masks gather the same members: compare them once.
    gathered = (held.where(F.col("n") <= bucket).groupBy("mask", "key")
                .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
                .select("members").distinct().mapInArrow(link, "a bigint, b bigint"))
    # Two values within 2k bits have a middle within k bits of both, and all values around a
    # middle are within 2k bits of each other.
    near = [0] + [signed(sum(1 << i for i in c)) for k in range(1, radius // 2 + 1)
                  for c in combinations(range(BITS), k)]
    full = held.where(F.col("n") > bucket).select("fingerprint").distinct()
    middles = full.select("fingerprint", F.explode(F.transform(
        F.lit(near), lambda m: F.col("fingerprint").bitwiseXOR(m))).alias("middle"))
    hubs = middles.groupBy("middle").agg(F.min("fingerprint").alias("hub"))
    around = (middles.join(hubs, "middle")
              .select(F.col("fingerprint").alias("a"), F.col("hub").alias("b"))
              .where("a <> b").distinct())
    return pairs.union(gathered).union(around)


def grouped(docs: DataFrame, width: int, radius: int, bucket: int, keep: list[str]) -> DataFrame:
    """``keep`` columns and ``fingerprint`` of every row, and the smallest fingerprint (``root``)
    and ``doc_id`` (``component_id``) that its links lead to."""
    prints = materialize(with_fingerprint(docs, width, keep))
    values = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = components(near_links(values, radius, bucket))
    rooted = (values.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(names, "root").select("fingerprint", "root", "component_id"),
                       "fingerprint", "left")


def near_duplicates(docs: DataFrame, width: int = 4, radius: int = 4,
                    bucket: int = BUCKET) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row of ``docs``.

    Texts whose fingerprints differ in at most ``radius`` bits are linked; ``component_id`` is
    the smallest ``doc_id`` reachable over links. Rows without a ``doc_id`` take part, but
    never give a component its name.
    """
    return (grouped(docs, width, radius, bucket, ["doc_id"])
            .select("doc_id", "fingerprint", "component_id"))


def keep_one(docs: DataFrame, width: int = 4, radius: int = 4) -> DataFrame:
    """One row of each group of near copies: that with the smallest ``doc_id``."""
    keyed = docs.select("*", *row_key())
    first = (grouped(keyed, width, radius, BUCKET, ["doc_id", "__id", "__digest"])
             .groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "__id", "__digest"))
                                  .alias("row")).select("row.__id", "row.__digest"))
    return (keyed.join(first, ["__id", "__digest"], "left_semi")
            .dropDuplicates(["__id", "__digest"]).drop("__id", "__digest"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (hexadecimal) and group of near copies of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
