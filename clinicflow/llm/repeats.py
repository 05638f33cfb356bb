"""Finding and removing passages that repeat text of earlier documents.

A passage is a window of ``LENGTH`` bytes that also stands in a document with a smaller ID.
Windows that are equal must meet, wherever their documents lie. So every window has an anchor,
the run of ``GRAM`` bytes in it with the least hash; neighbouring windows mostly share theirs and
travel as one piece of text. Pieces go to the part of the data that their anchor names, and each
part sorts its pieces in suffix arrays, shard by shard (see ``suffixes``), where equal windows
stand side by side. The documents then come together with the spans found in them.

Anchors that very many documents hold would make a part too large. They are known from a sample,
and their windows travel one by one under the hash of the whole window; this changes where equal
windows meet, not whether they do.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.llm.suffixes import (LENGTH, eight_bytes, merge_least, window_classes,
                                     window_texts)
from clinicflow.llm.texts import read_table, slices

GRAM = 12
#: Bytes of text in each part of the data.
PART_BYTES = 2_000_000
#: Bytes in a suffix array, but for one longer piece.
SHARD_BYTES = 2_000_000
#: Bytes of pieces that a task holds before it sends them off.
HELD_BYTES = 32_000_000
#: Bytes of text that it cuts up together.
SLICE_BYTES = 1_500_000
#: Documents in the sample for frequent anchors, and the share of them that makes an anchor frequent.
SAMPLE, FREQUENT = 20_000, 1 / 50

PIECES = np.dtype([("doc", "<i8"), ("start", "<u4"), ("size", "u1"), ("anchor", "u1")])
SPANS = np.dtype([("doc", "<i8"), ("start", "<u4"), ("size", "<u4"), ("check", "<u4")])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ x >> np.uint64(29)


def gram_codes(words: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on; ``words`` has eight bytes a place."""
    return mix(mix(words[:-8]) ^ words[8:] >> np.uint64(64 - 8 * (GRAM - 8)))


def window_codes(words: np.ndarray, places: np.ndarray) -> np.ndarray:
    """A hash of the whole window at each of some places."""
    out = np.zeros(len(places), np.uint64)
    for k in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        out = mix(out ^ words[places + k])
    return out


def least_ahead(values: np.ndarray, n: int) -> np.ndarray:
    """The least of the ``n`` values from each place on."""
    done = 1
    while 2 * done <= n:
        values, done = np.minimum(values[:-done], values[done:]), 2 * done
    return np.minimum(values[:done - n], values[n - done:]) if done < n else values


def cut(data: np.ndarray, ends: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Cut texts that lie end to end into pieces: their places, sizes, keys and anchors."""
    words = eight_bytes(data)
    codes = gram_codes(words)
    key = least_ahead(codes, LENGTH - GRAM + 1)[:len(data)]
    sizes = np.diff(ends, prepend=0)
    inside = np.arange(len(data)) + LENGTH <= np.repeat(ends, sizes)
    single = np.flatnonzero(inside & np.isin(key, frequent)) if len(frequent) else np.zeros(0, int)
    key[single] = window_codes(words, single)
    first = inside & np.concatenate([[True], (key[1:] != key[:-1]) | ~inside[:-1]])
    last = inside & np.concatenate([first[1:] | ~inside[1:], [True]])
    start = np.flatnonzero(first)
    left = np.flatnonzero(last) + 1 - start
    pieces = []
    while len(start):
        # The last place of the anchor in the first window; all windows up to there hold it.
        anchor = np.minimum(left, LENGTH - GRAM + 1) - 1
        for k in range(LENGTH - GRAM + 1):
            anchor[codes[start + k] == key[start]] = k
        windows = np.minimum(left, anchor + 1)
        pieces.append((start, windows + LENGTH - 1, key[start], anchor))
        more = left > windows
        start, left = (start + windows)[more], (left - windows)[more]
    if not pieces:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.int64))
    place, size, key, anchor = map(np.concatenate, zip(*pieces))
    order = np.argsort(place)
    return place[order], size[order], key[order], anchor[order]


def joined(data: np.ndarray, place: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Stretches of ``data`` end to end."""
    ends = np.cumsum(size)
    return data[np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - size - place, size)]


def as_binary(data: np.ndarray, size: np.ndarray) -> pa.Array:
    """Stretches that lie end to end as an Arrow array."""
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(size),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def pack_rows(rows: np.ndarray) -> bytes:
    """``PIECES`` rows so that they compress well: IDs as differences, first bytes first."""
    rows = rows.copy()
    rows["doc"] = np.diff(rows["doc"], prepend=0)
    return rows.view(np.uint8).reshape(len(rows), PIECES.itemsize).T.tobytes()


def unpack_rows(raw: bytes) -> np.ndarray:
    rows = np.frombuffer(raw, np.uint8).reshape(PIECES.itemsize, -1).T.copy().view(PIECES)[:, 0]
    rows["doc"] = np.cumsum(rows["doc"])
    return rows


def spans_of(doc: np.ndarray, start: np.ndarray, texts: list) -> np.ndarray:
    """Spans with the texts they cover; the check tells rows with the same ID apart."""
    out = np.zeros(len(doc), SPANS)
    out["doc"], out["start"] = doc, start
    out["size"], out["check"] = [*map(len, texts)], [*map(zlib.crc32, texts)]
    return out


def text_pieces(docs: DataFrame, parts: int, frequent: np.ndarray) -> DataFrame:
    """Pieces of every text by part, packed, and spans that are known to repeat already.

    Of equal pieces that a task meets together, only those of the smallest ID travel; the
    others repeat them. So a text with very many copies is no burden.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0
        for batch in slices(batches, "text", SLICE_BYTES):
            batch = batch.sort_by("doc")
            texts = [t.encode() for t in batch["text"].to_pylist()]
            held.append(sorted_pieces(batch["doc"].to_numpy(), texts, parts, frequent))
            size += len(held[-1][0])
            if size > HELD_BYTES:
                yield packed(held, parts)
                held, size = [], 0
        if held:
            yield packed(held, parts)

    return (docs.where(F.octet_length("text") >= LENGTH).select("doc", "text")
            .mapInArrow(run, "part int, pieces binary, texts binary, spans binary"))


def sorted_pieces(doc: np.ndarray, texts: list[bytes], parts: int, frequent: np.ndarray) -> tuple:
    """The pieces of some texts in ascending order of ``doc``: their bytes, ``PIECES`` rows and
    part limits in both, in order of parts; and the spans of those that repeat others."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([*map(len, texts)])
    place, size, key, anchor = cut(data, ends, frequent)
    row = np.searchsorted(ends, place, "right")
    part = (key % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    place, size, row, part = place[order], size[order], row[order], part[order]
    bodies = joined(data, place, size)
    same = as_binary(bodies, size).dictionary_encode().indices.to_numpy()
    owner = np.zeros(same.max(initial=-1) + 1, np.int64)
    owner[same[::-1]] = doc[row[::-1]]  # the first of each, which has the smallest ID
    out = np.zeros(len(place), PIECES)
    out["doc"], out["start"] = doc[row], place - (ends - [*map(len, texts)])[row]
    out["size"], out["anchor"] = size, anchor[order]
    repeats = out["doc"] > owner[same]
    spans = spans_of(out["doc"][repeats], out["start"][repeats],
                     as_binary(bodies, size).filter(pa.array(repeats)).to_pylist())
    bodies = bodies[np.repeat(~repeats, size)]
    out, part = out[~repeats], part[~repeats]
    limits = np.searchsorted(part, np.arange(parts + 1))
    return bodies, out, limits, np.concatenate([[0], np.cumsum(out["size"].astype(np.int64))])[limits], spans


def packed(held: list[tuple], parts: int) -> pa.RecordBatch:
    """One row with what several ``sorted_pieces`` have for it, for each part that they have
    anything for."""
    press = zstandard.ZstdCompressor(level=3).compress
    spans = np.array_split(np.concatenate([h[4] for h in held]), parts)
    some = np.flatnonzero(sum(np.diff(h[2]) for h in held) + [*map(len, spans)])
    rows = [(press(pack_rows(np.concatenate([h[1][h[2][p]:h[2][p + 1]] for h in held]))),
             press(b"".join(h[0][h[3][p]:h[3][p + 1]].tobytes() for h in held)),
             spans[p].tobytes()) for p in some]
    return pa.RecordBatch.from_arrays(
        [pa.array(some, pa.int32()), *(pa.array([r[c] for r in rows], pa.binary()) for c in range(3))],
        ["part", "pieces", "texts", "spans"])


def least_owners(distinct: pa.Array, owner: np.ndarray, shard_bytes: int) -> tuple:
    """For every window of some distinct pieces the smallest ID that holds it: all windows' IDs
    piece by piece, and where each piece's begin. ``owner`` has the smallest ID of each piece."""
    offsets = np.frombuffer(distinct.buffers()[1], np.int32)[:len(distinct) + 1].astype(np.int64)
    size = np.diff(offsets)
    data = np.frombuffer(distinct.buffers()[2], np.uint8)
    begins = np.concatenate([[0], np.cumsum(size - LENGTH + 1)])
    least = np.zeros(begins[-1], np.int64)
    shards, low = [], 0
    while low < len(size):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + shard_bytes, "right")) - 1)
        own = data[offsets[low]:offsets[high]]
        count = size[low:high] - LENGTH + 1
        piece = np.repeat(np.arange(low, high), count)
        window = np.arange(begins[low], begins[high])
        windows = window - begins[piece] + offsets[piece] - offsets[low]
        order, new = window_classes(own, windows)
        back = np.zeros(len(own), np.int64)
        back[windows] = window
        window = back[order]
        group = np.cumsum(new) - 1
        found = np.minimum.reduceat(owner[piece[window - begins[low]]], np.flatnonzero(new))
        shards.append((window, group, found, own, order[new]))
        low = high
    if len(shards) > 1:
        tables = [(window_texts(own, first), found) for _, _, found, own, first in shards]
        strings, all_least = merge_least(tables)
        shards = [(window, group, all_least[np.searchsorted(strings, own)])
                  for (window, group, *_), (own, _) in zip(shards, tables)]
    for window, group, found, *_ in shards:
        least[window] = found[group]
    return least, begins


def in_several(pieces: np.ndarray, data: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Whether a window of each piece could stand in another document, too.

    A window holds its piece's anchor and half or more of what is left of it lies on one side.
    So that half, with the anchor, must stand in several documents.
    """
    size, anchor = pieces["size"].astype(np.int64), pieces["anchor"].astype(np.int64)
    side = (LENGTH - GRAM) // 2
    out = np.zeros(len(pieces), bool)
    for first in (anchor - side, anchor):
        own = np.flatnonzero((first >= 0) & (first + side + GRAM <= size))
        if not len(own):
            continue
        width = np.full(len(own), side + GRAM)
        code = as_binary(joined(data, begin[own] + first[own], width), width).dictionary_encode()
        code, doc = code.indices.to_numpy(), pieces["doc"][own]
        low, high = np.full(len(own), 2**63 - 1), np.full(len(own), -2**63)
        np.minimum.at(low, code, doc)
        np.maximum.at(high, code, doc)
        out[own] |= (low < high)[code]
    return out


def repeated_spans(pieces: np.ndarray, texts: bytes, shard_bytes: int) -> np.ndarray:
    """Spans of the pieces of one part that repeat windows of smaller IDs."""
    size = pieces["size"].astype(np.int64)
    data = np.frombuffer(texts, np.uint8)
    begin = np.cumsum(size) - size
    shared = in_several(pieces, data, begin)
    if not shared.any():
        return np.zeros(0, SPANS)
    pieces, size, begin = pieces[shared], size[shared], begin[shared]
    coded = as_binary(joined(data, begin, size), size).dictionary_encode()
    same = coded.indices.to_numpy()
    owner = np.full(len(coded.dictionary), 2**63 - 1)
    np.minimum.at(owner, same, pieces["doc"])
    least, begins = least_owners(coded.dictionary, owner, shard_bytes)
    count = size - LENGTH + 1
    row = np.repeat(np.arange(len(size)), count)
    inner = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    hit = least[begins[same][row] + inner] < pieces["doc"][row]
    edge = np.diff(np.concatenate([[False], hit]).astype(np.int8))
    first = hit & ((edge == 1) | (inner == 0))
    last = hit & np.concatenate([~hit[1:] | (inner[1:] == 0), [True]])
    a, b = np.flatnonzero(first), np.flatnonzero(last)
    at = begin[row[a]] + inner[a]
    return spans_of(pieces["doc"][row[a]], pieces["start"][row[a]] + inner[a],
                    [texts[x:y] for x, y in zip(at.tolist(), (at + b - a + LENGTH).tolist())])


def frequent_anchors(docs: DataFrame, n_docs: int) -> np.ndarray:
    """Keys of the anchors that more than a share ``FREQUENT`` of sampled documents hold."""
    every = n_docs // SAMPLE + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            texts = [t.encode() for t in batch["text"].to_pylist()]
            ends = np.cumsum([*map(len, texts)])
            place, _, key, _ = cut(np.frombuffer(b"".join(texts), np.uint8), ends, np.zeros(0))
            pairs = np.unique(np.stack([key, np.searchsorted(ends, place, "right").astype(np.uint64)]),
                              axis=1)
            keys, counts = np.unique(pairs[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)],
                                             ["key", "n"])

    found = (docs.where(F.octet_length("text") >= LENGTH)
             .where(F.pmod(F.xxhash64("doc"), F.lit(every)) == 0).select("text")
             .mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
             .where(F.col("n") > max(8, FREQUENT * n_docs / every)).select("key").collect())
    return np.array([r.key for r in found], np.int64).view(np.uint64)


def find_repeats(docs: DataFrame, part_bytes: int = PART_BYTES,
                 shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Add to every document the spans of bytes that repeat earlier ones, and what is left.

    A byte is removed if a string of ``LENGTH`` bytes that covers it also starts in a document
    with a smaller ``doc_id``. ``removed`` lists the maximal removed runs (first byte, and the
    byte after the last), ``kept`` joins the remaining bytes; a cut may fall inside a character
    beyond ASCII. Null texts count as empty. A null ``doc_id`` comes before all others, and rows
    with the same ``doc_id`` take nothing from each other.
    """
    own = (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63)).alias("doc"),
                       F.coalesce("text", F.lit("")).alias("text")))
    size, n_docs = own.agg(F.sum(F.octet_length("text")), F.count(F.lit(1))).first()
    parts = int(size or 0) // part_bytes | 1
    frequent = frequent_anchors(own, n_docs)

    def search(group: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        pieces = [unpack_rows(unpack(x)) for x in group["pieces"].to_pylist()]
        found = repeated_spans(np.concatenate(pieces),
                               b"".join(map(unpack, group["texts"].to_pylist())), shard_bytes)
        spans = np.concatenate([found, np.frombuffer(b"".join(group["spans"].to_pylist()), SPANS)])
        home = np.mod(spans["doc"], parts)
        order = np.argsort(home, kind="stable")
        homes, first = np.unique(home[order], return_index=True)
        return pa.table([pa.array(homes, pa.int32()),
                         pa.array([s.tobytes() for s in np.split(spans[order], first[1:])][:len(homes)],
                                  pa.binary())], ["home", "spans"])

    spans = (text_pieces(own, parts, frequent).groupBy("part")
             .applyInArrow(search, "home int, spans binary"))
    columns = [f.name for f in docs.schema if f.name not in ("removed", "kept")]
    schema = T.StructType([*(f for f in docs.schema if f.name in columns), *T.StructType.fromDDL(
        "removed array<struct<start:bigint,end:bigint>>, kept binary")])

    def press(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            texts = [t and small(t.encode()) for t in batch["text"].to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(texts, pa.binary()))

    def apply(texts: pa.Table, found: pa.Table) -> pa.Table:
        unpack = zstandard.ZstdDecompressor().decompress
        spans = np.frombuffer(b"".join(found["spans"].to_pylist()), SPANS)
        spans = spans[np.lexsort((spans["start"], spans["doc"]))]
        ids = texts["__doc"].to_numpy()
        low, high = (np.searchsorted(spans["doc"], ids, side).tolist() for side in ("left", "right"))
        texts = texts.set_column(columns.index("text"), "text", pa.array(
            [t and unpack(t).decode() for t in texts["text"].to_pylist()], pa.string()))
        made = [without((t or "").encode(), spans[a:b])
                for t, a, b in zip(texts["text"].to_pylist(), low, high)]
        return pa.table([*(texts[c] for c in columns),
                         pa.array([m[0] for m in made], pa.list_(pa.struct(
                             [("start", pa.int64()), ("end", pa.int64())]))),
                         pa.array([m[1] for m in made], pa.binary())],
                        [*columns, "removed", "kept"])

    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-2**63))
    keyed = docs.select(*[F.col(f"`{c}`") for c in columns], key.alias("__doc"),
                        F.pmod(key, F.lit(parts)).cast("int").alias("__home"))
    pressed = keyed.mapInArrow(press, T.StructType([
        T.StructField("text", T.BinaryType()) if f.name == "text" else f for f in keyed.schema]))
    return (pressed.groupBy("__home").cogroup(spans.groupBy("home")).applyInArrow(apply, schema))


def without(text: bytes, spans: np.ndarray) -> tuple[list[dict], bytes]:
    """Merge the spans that belong to a text, in order of their starts, and take them out."""
    removed: list[dict] = []
    for start, size, check in spans[["start", "size", "check"]].tolist():
        end = start + size
        if end <= len(text) and zlib.crc32(text[start:end]) == check:
            if removed and start <= removed[-1]["end"]:
                removed[-1]["end"] = max(end, removed[-1]["end"])
            else:
                removed.append({"start": start, "end": end})
    edges = [0, *(x for r in removed for x in (r["start"], r["end"])), len(text)]
    return removed, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def run_remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, and the digest of what is left."""
    found = find_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return found.select("doc_id", size.alias("n_bytes"),
                        (size - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
