"""Log-probabilities of texts under a neural language model learned from the whole corpus.

Word counts cover all documents. The most frequent words are kinds of their own for a
log-bilinear model; all other words fall into kinds by their ending, and within a kind by
their count. Each task trains the model on all of its documents, and the weighted mean of
the tasks' models is the result, so that what is gathered grows with the corpus and no task
or driver sees more than its share.

To look up counts, frequent words are sent to every task, so hot words are never shuffled;
only the rest are joined with the table of counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log10
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.bilinear import Bilinear, contexts
from clinicflow.llm.labels import fold
from clinicflow.llm.texts import annotate, read_table, slices
from clinicflow.session import materialize

#: The token after the last word of a text; no word holds a line break.
END = b"\n"
#: Words with kinds of their own besides the end, and kinds by ending for all others.
NAMED, ENDINGS = 127, 64
#: Words that make up at least this part of all tokens are frequent, and every task gets their
#: counts. There can be no more of them than its inverse, and are far fewer in real text.
FREQUENT = 1 / 1_500_000
#: Distinct words that a counting task holds before it passes their counts on.
HELD = 300_000


def tokens(text: str) -> list[bytes]:
    """The words of a text, ASCII letters in lower case, and the end."""
    return [*text.encode().lower().split(), END]


def count_words(docs: DataFrame, learn_from: Column) -> DataFrame:
    """(word, n, seen): how often each token occurs in the documents to learn from, and in all."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter(), Counter()

        def passed_on() -> pa.RecordBatch:
            words = list(counts[0].keys() | counts[1].keys())
            learned, others = ([c[w] for w in words] for c in (counts[1], counts[0]))
            for c in counts:
                c.clear()
            return pa.RecordBatch.from_arrays([
                pa.array(words, pa.binary()), pa.array(learned, pa.int64()),
                pa.array(np.add(learned, others).astype(np.int64), pa.int64())],
                ["word", "n", "seen"])

        for part in slices(batches, "text"):
            for text, learn in zip(part["text"].to_pylist(), part["learn"].to_pylist()):
                counts[bool(learn)].update(tokens(text or ""))
            if len(counts[0]) + len(counts[1]) > HELD:
                yield passed_on()
        yield passed_on()

    return materialize(docs.select("text", learn_from.alias("learn"))
                       .mapInArrow(run, "word binary, n bigint, seen bigint")
                       .groupBy("word").agg(F.sum("n").alias("n"), F.sum("seen").alias("seen")),
                       rebalance=False)


@dataclass
class Vocabulary:
    """Counts of frequent words, the named ones among them, and what each kind holds."""

    total: int
    distinct: int
    counts: dict[bytes, int]
    named: dict[bytes, int]
    kind_total: np.ndarray
    kind_distinct: np.ndarray

    def kind(self, word: bytes) -> int:
        """A named word's own kind, or that of the word's last two bytes."""
        own = self.named.get(word)
        return len(self.named) + crc32(word[-2:]) % ENDINGS if own is None else own

    def frequency(self) -> np.ndarray:
        return (self.kind_total + 1) / (self.kind_total + 1).sum()


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The vocabulary of a table of word counts; only frequent words come to the driver."""
    everything = counts.agg(F.sum("seen")).first()[0] or 0
    frequent = counts.where(F.col("seen") >= FREQUENT * everything).collect()
    known = {bytes(r.word): r.n for r in frequent}
    most = sorted(known, key=lambda w: (-known[w], w))
    named = {w: i for i, w in enumerate([END, *[w for w in most if w != END][:NAMED]])}
    kinds = (counts.where(~F.col("word").isin(*map(bytearray, named)))
             .groupBy((F.crc32(F.substring("word", -2, 2)) % ENDINGS).alias("ending"))
             .agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("words")).collect())
    total = np.zeros(len(named) + ENDINGS)
    distinct = np.zeros(len(named) + ENDINGS)
    total[:len(named)] = [known.get(w, 0) for w in named]
    for r in kinds:
        total[len(named) + r.ending] = r.n
        distinct[len(named) + r.ending] = r.words
    return Vocabulary(int(total.sum()),
                      int(distinct.sum()) + sum(known.get(w, 0) > 0 for w in named),
                      known, named, total, distinct)


class Reader:
    """Turns texts into arrays, looking each distinct word up once."""

    def __init__(self, words: Vocabulary):
        self.words = words

    def read(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Word numbers of all tokens, tokens of each text, and the words numbered."""
        split = list(map(tokens, texts))
        found = list(set().union(*split))
        number = dict(zip(found, range(len(found))))
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        flat = np.fromiter((number[w] for ws in split for w in ws), np.int64, int(sizes.sum()))
        return flat, sizes, found

    def kinds(self, found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.words.kind, found), np.int64, len(found))


def before(kind: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The kinds before each token within its text."""
    return contexts(kind, np.repeat(np.cumsum(sizes) - sizes, sizes), 0)


def train(docs: DataFrame, words: Vocabulary) -> Bilinear:
    """The mean of the models that tasks train on their documents, weighted by their tokens."""
    frequency = words.frequency()
    begin = Bilinear.untrained(frequency)
    sent = docs.sparkSession.sparkContext.broadcast(words.named)
    small = Vocabulary(0, 0, {}, {}, words.kind_total, words.kind_distinct)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small.named = sent.value
        reader, random = Reader(small), np.random.default_rng(11)
        model = Bilinear.from_flat(begin.flat())
        seen, spread = 0, [np.zeros(p.shape) for p in model.parts]
        for part in slices(batches, "text"):
            flat, sizes, found = reader.read([t or "" for t in part["text"].to_pylist()])
            kind = reader.kinds(found)[flat]
            model.train(before(kind, sizes), kind, frequency, spread, random)
            seen += len(kind)
        if seen:
            values = model.flat().astype(np.float64) * seen
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values),
                pa.array(np.full(len(values), seen, np.int64))], ["at", "value", "weight"])

    parts = (docs.select("text").mapInArrow(run, "at int, value double, weight bigint")
             .groupBy("at").agg((F.sum("value") / F.sum("weight")).alias("value")).collect())
    if not parts:
        return begin
    values = np.empty(len(parts), np.float32)
    for r in parts:
        values[r.at] = r.value
    return Bilinear.from_flat(values)


SCORED = ("n_tokens bigint, known bigint, log_counts double, log_kinds double, "
          "rare array<struct<word:binary,times:int>>")


def score_frequent(docs: DataFrame, words: Vocabulary, model: Bilinear,
                   keep: list[str] | None) -> DataFrame:
    """Add the parts of the scores that need no count of a rare word, and the rare words."""
    sent = docs.sparkSession.sparkContext.broadcast(words)

    def start():
        words = sent.value
        reader = Reader(words)
        # In a kind by ending, a word's share is its count plus one; one more is for new words.
        share = -np.log10(words.kind_total + words.kind_distinct + 1)
        share[:len(words.named)] = 0

        def work(texts: list[str]) -> list:
            flat, sizes, found = reader.read(texts)
            kinds = reader.kinds(found)
            count = np.fromiter((words.counts.get(w, -1) for w in found), np.int64, len(found))
            log_count = np.log10(np.maximum(count, 0) + 1)
            inner = share[kinds] + np.where(kinds < len(words.named), 0, log_count)
            kind, text = kinds[flat], np.repeat(np.arange(len(texts)), sizes)
            total = lambda values: np.bincount(text, values, len(texts))
            rare = count[flat] < 0
            pairs, times = np.unique(text[rare] * len(found) + flat[rare], return_counts=True)
            in_text, word = np.divmod(pairs, len(found))
            held = pa.StructArray.from_arrays(
                [pa.array(found, pa.binary()).take(pa.array(word)),
                 pa.array(times.astype(np.int32))], ["word", "times"])
            offsets = np.searchsorted(in_text, np.arange(len(texts) + 1)).astype(np.int32)
            return [sizes, total(count[flat] > 0).astype(np.int64), total(log_count[flat]),
                    total(model.log10(before(kind, sizes), kind) + inner[flat]),
                    pa.ListArray.from_arrays(pa.array(offsets), held)]

        return work

    return annotate(docs, SCORED, start, keep)


def with_log_probability(docs: DataFrame, learn_from: Column,
                         keep: list[str] | None = None) -> DataFrame:
    """Add each text's tokens (``n_tokens``), those that occur in the documents to learn from
    (``n_known``), all tokens learned from (``train_tokens``), and log10 of the text's
    probability by smoothed word counts (``base_score``) and by the model (``score``).

    Null and empty texts hold the end token alone. Documents for which ``learn_from`` is null
    are not learned from.
    """
    learn = F.coalesce(learn_from, F.lit(False))
    counts = count_words(docs, learn)
    words = vocabulary(counts)
    model = train(docs.where(learn), words)
    scored = materialize(score_frequent(docs, words, model, keep)
                         .withColumn("__row", F.monotonically_increasing_id()), rebalance=False)
    rare = (scored.select("__row", F.inline("rare")).join(counts.where("n > 0"), "word")
            .groupBy("__row").agg(F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("__logs"),
                                  F.sum("times").alias("__times")))
    logs = F.coalesce("__logs", F.lit(0.0))
    return scored.join(rare, "__row", "left").select(
        *[c for c in scored.columns if c not in ("__row", "known", "log_counts", "log_kinds",
                                                 "rare", "n_tokens")],
        "n_tokens", (F.col("known") + F.coalesce("__times", F.lit(0))).alias("n_known"),
        F.lit(words.total).cast("long").alias("train_tokens"),
        (F.col("log_counts") + logs - F.col("n_tokens") * log10(words.total + words.distinct + 1))
        .alias("base_score"), (F.col("log_kinds") + logs).alias("score"))


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of every document; a seventh of the IDs is never learned from."""
    held_out = fold("doc_id", 7) == 2
    return (with_log_probability(read_table(spark, folder, "documents"), ~held_out, ["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                    "base_score", "score"))
