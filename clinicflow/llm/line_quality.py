"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. The field's weights see the line's own make-up and that of its
neighbours, and what label follows what. Forward-backward passes give each line's marginal
probability; a document's quality is their mean weighted by line length, put on the scale
of the labels by a logistic curve.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.fitting import climb, fit_logistic, logistic
from clinicflow.llm.labels import fold, labelled_sample
from clinicflow.llm.texts import annotate, read_table

#: Labelled documents of each class that the field is fitted on, at most.
SAMPLE = 2500
#: Kinds of bytes whose share of a line is a feature.
KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*|<>{}[]\\^~_=+@", b"!?", b".,;:",
         b" \t\r\v\f"]
FEATURES = len(KINDS) + 5


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line with those of its neighbours, line lengths, lines per text."""
    lines = [t.encode().split(b"\n") for t in texts]
    counts = np.fromiter(map(len, lines), np.int64, len(lines))
    flat = [line for ls in lines for line in ls]
    size = np.fromiter(map(len, flat), np.int64, len(flat))
    own = np.zeros((len(flat), FEATURES), np.float32)
    everything = np.frombuffer(b"\n".join(flat) + b"\n", np.uint8)
    starts = np.cumsum(size + 1) - size - 1
    for i, kind in enumerate(KINDS):
        table = np.zeros(256, np.uint8)
        table[list(kind)] = 1
        own[:, i] = np.add.reduceat(table[everything], starts, dtype=np.int32)
    own[:, :len(KINDS)] /= np.maximum(size, 1)[:, None]
    words = [line.split() for line in flat]
    n = np.fromiter(map(len, words), np.float32, len(flat))
    distinct = np.fromiter((len(set(w)) for w in words), np.float32, len(flat))
    doubled = np.fromiter((sum(map(bytes.__eq__, w, w[1:])) for w in words), np.float32, len(flat))
    own[:, -5] = np.log1p(size) / 5
    own[:, -4] = 1 - distinct / np.maximum(n, 1)
    own[:, -3] = doubled / np.maximum(n, 1)
    own[:, -2] = np.minimum(size / np.maximum(n, 1), 50) / 10
    own[:, -1] = 1
    first = np.zeros(len(flat), bool)
    first[np.cumsum(counts) - counts] = True
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first] = 0
    after[np.roll(first, -1)] = 0
    return np.hstack([own, before, after]), size + 1, counts


def forward_backward(unary: np.ndarray, follow: np.ndarray,
                     counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of each line's label, and expected numbers of label pairs.

    All texts advance line by line together, the longest first in the arrays.
    """
    order = np.argsort(-counts, kind="stable")
    starts, longest = (np.cumsum(counts) - counts)[order], counts[order]
    active = np.searchsorted(-longest, -np.arange(longest[0] if len(longest) else 0), "left")
    emit = np.exp(unary - unary.max(1, keepdims=True))
    step = np.exp(follow)
    ahead, back = emit.copy(), np.ones_like(emit)
    for t, k in enumerate(active):
        at = starts[:k] + t
        if t:
            ahead[at] *= ahead[at - 1] @ step
        ahead[at] /= ahead[at].sum(1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = starts[:active[t]] + t
        got = (emit[at] * back[at]) @ step.T
        back[at - 1] = got / got.sum(1, keepdims=True)
    both = ahead * back
    later = np.ones(len(unary), bool)
    later[starts] = False
    at = np.flatnonzero(later)
    pairs = ahead[at - 1][:, :, None] * step * (emit[at] * back[at])[:, None, :]
    return both / both.sum(1, keepdims=True), (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


@dataclass
class LineField:
    """Weights of the field (features by label, label by next label) and of the scale."""

    weights: np.ndarray
    follow: np.ndarray
    scale: tuple[float, float]

    def goodness(self, features: np.ndarray, size: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Length-weighted mean of the lines' probabilities of being good, for each text."""
        good = forward_backward(features @ self.weights, self.follow, counts)[0][:, 1]
        text = np.repeat(np.arange(len(counts)), counts)
        return (np.bincount(text, good * size, len(counts))
                / np.bincount(text, size, len(counts)))

    def score(self, texts: list[str]) -> np.ndarray:
        """Quality of each text between 0 and 1."""
        slope, offset = self.scale
        return logistic(slope * self.goodness(*line_features(texts)) + offset)


def fit(features: np.ndarray, size: np.ndarray, counts: np.ndarray,
        label: np.ndarray) -> LineField:
    """Fit the field to texts labelled as a whole.

    At first each line has its text's label. Then lines of bad texts that the field finds
    good are relabelled, but for the worst of each text, and the fit goes on.
    """
    text = np.repeat(np.arange(len(counts)), counts)
    wide = features.shape[1]
    line = label[text].astype(np.int64)
    first = np.cumsum(counts) - counts
    later = np.ones(len(text), bool)
    later[first] = False
    at = np.flatnonzero(later)
    x = np.zeros(2 * wide + 4)
    # Both classes weigh the same, and each text as much as any other.
    weight = (1 / counts / np.where(label == 1, max(label.sum(), 1), max((1 - label).sum(), 1)))
    weight = weight[text][:, None]
    for _ in range(2):
        truth = np.eye(2)[line]
        pairs = np.zeros((2, 2))
        np.add.at(pairs, (line[at - 1], line[at]), 1)

        def gradient(x: np.ndarray) -> np.ndarray:
            marginal, expected = forward_backward(features @ x[:-4].reshape(wide, 2),
                                                  x[-4:].reshape(2, 2), counts)
            up = features.T @ (weight * (truth - marginal))
            return np.concatenate([up.ravel(), (pairs - expected).ravel() / len(text)]) - 1e-4 * x

        x = climb(gradient, x, 80)
        model = LineField(x[:-4].reshape(wide, 2), x[-4:].reshape(2, 2), (1.0, 0.0))
        good = forward_backward(features @ model.weights, model.follow, counts)[0][:, 1]
        worst = np.minimum.reduceat(good, first)[text]
        line = np.where(label[text] == 1, 1, (good > 0.5) & (good > worst)).astype(np.int64)
    mean = model.goodness(features, size, counts)

    curve = fit_logistic(np.stack([mean, np.ones(len(mean))], 1), label, np.ones(len(mean)))
    model.scale = tuple(curve)
    return model


def train(docs: DataFrame, labels: DataFrame, learn_from, rows: int = SAMPLE) -> LineField:
    """Fit on up to ``rows`` labelled documents of each class; features come from executors.

    Without documents of both classes every text scores one half.
    """
    def start():
        def work(texts: list[str]) -> list:
            features, size, counts = line_features(texts)
            ends = np.cumsum(counts)
            return [[features[e - n:e].tobytes() for n, e in zip(counts, ends)],
                    [size[e - n:e].tobytes() for n, e in zip(counts, ends)]]

        return work

    sample = annotate(labelled_sample(docs, labels, "quality", rows, learn_from),
                      "features binary, sizes binary", start, keep=["label"]).toPandas()
    if sample.label.nunique() < 2:
        return LineField(np.zeros((3 * FEATURES, 2)), np.zeros((2, 2)), (0.0, 0.0))
    size = [np.frombuffer(s, np.int64) for s in sample.sizes]
    features = np.frombuffer(b"".join(sample.features), np.float32).reshape(-1, 3 * FEATURES)
    return fit(features, np.concatenate(size), np.array(list(map(len, size))),
               sample.label.to_numpy(np.int64))


def with_quality(docs: DataFrame, model: LineField, keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the quality of each text. A null or empty text is one empty line."""
    return annotate(docs, "score double", lambda: lambda texts: [model.score(texts)], keep)


def keep_good(docs: DataFrame, model: LineField, least: float = 0.5) -> DataFrame:
    """The documents whose quality is at least ``least``."""
    scored = annotate(docs, "__quality double", lambda: lambda texts: [model.score(texts)])
    return scored.where(F.col("__quality") >= least).drop("__quality")


def run_line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the IDs is never learned from."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 3) == 1
    model = train(docs, read_table(spark, folder, "labels"), ~held_out)
    return (with_quality(docs, model, keep=["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
