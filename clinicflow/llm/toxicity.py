"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on the words of ordinary text, one on the words and
phrases that are typical of toxic text. A window of words that the toxic dictionary helps to compress shorter than the ordinary
one does is near toxic text. A document's score comes from its strongest windows, on a scale
calibrated with labelled documents that the dictionaries have not seen.
"""

from __future__ import annotations

from collections import defaultdict
from math import log

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.fitting import fit_logistic, logistic
from clinicflow.llm.labels import fold, labelled_sample
from clinicflow.llm.texts import annotate, read_table

#: Labelled documents of each class to learn from, at most.
SAMPLE = 3000
WINDOW = 8
#: Words of the longest phrases that the toxic dictionary is trained on.
PHRASE = 4
ORDINARY_BYTES, TOXIC_BYTES = 8192, 4096
#: Bytes that a toxic dictionary must save at least for a window to count as near toxic text.
NEAR = 4
PARAMETERS = zstandard.ZstdCompressionParameters(
    window_log=15, hash_log=14, chain_log=14, search_log=3, min_match=4,
    strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, write_checksum=0, write_dict_id=0)


def windows(text: str) -> list[bytes]:
    """The lower-case text in windows of a few words."""
    words = text.lower().encode().split()
    return [b" %b " % b" ".join(words[i:i + WINDOW]) for i in range(0, len(words), WINDOW)]


def settings(texts: list[str], least: int = 1, longest: int = PHRASE,
             among: dict[bytes, int] | None = None) -> dict[bytes, int]:
    """How many different words come before each phrase of up to ``longest`` words, if at least
    ``least`` do. Copied passages count once. ``among`` names the phrases to look at."""
    split = [text.lower().encode().split() for text in texts]
    out = {}
    for size in range(1, longest + 1):
        before = defaultdict(set)
        for words in split:
            for i in range(1, len(words) - size + 1):
                # What comes before a phrase also comes before its beginning.
                if among is None and size > 1 and b" ".join(words[i:i + size - 1]) not in out:
                    continue
                phrase = b" ".join(words[i:i + size])
                if among is None or phrase in among:
                    before[phrase].add(words[i - 1])
        out |= {p: len(s) for p, s in before.items() if len(s) >= least}
    return out


def typical(toxic: dict[bytes, int], usual: dict[bytes, int], n_toxic: int, n_usual: int
            ) -> dict[bytes, int]:
    """The words and phrases that mark toxic text, by their settings in so many texts each.

    There are so many phrases that some occur in toxic text alone by chance; those do not count,
    nor do phrases that are mostly a setting of a typical word.
    """
    ratio = 20 * n_toxic / max(n_usual, 1)
    chance = log(100 * len(toxic) + 1) / log(1 + n_usual / max(n_toxic, 1)) if n_usual else 0
    found = {p: n for p, n in toxic.items()
             if n > ratio * (usual.get(p, 0) + 0.2) and (b" " not in p or n > chance)}

    def parts(phrase: bytes) -> list[bytes]:
        words = phrase.split(b" ")
        return [b" ".join(words[i:j]) for i in range(len(words))
                for j in range(i + 1, len(words) + 1)]

    return {p: n for p, n in found.items() if all(found.get(q, 0) <= 2 * n for q in parts(p))}


def dictionary(counts: dict[bytes, int], size: int) -> bytes:
    """Content of a zstandard dictionary trained on phrases, each as often as it counts."""
    samples = [b" %b " % w for w, n in sorted(counts.items()) for _ in range(min(n, 50))]
    order = np.random.default_rng(3).permutation(len(samples))[:100_000]
    try:
        trained = zstandard.train_dictionary(size, [samples[i] for i in order]).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from: they are the dictionary
        return b"".join(b" %b " % w for w in sorted(counts, key=counts.get))[-size:]
    # The content follows tables of the entropy coder, which would only add noise here.
    return trained[trained.rfind(b"\0") + 1:]


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    held.precompute_compress(compression_params=PARAMETERS)
    return zstandard.ZstdCompressor(dict_data=held, compression_params=PARAMETERS)


class Distance:
    """Compares window lengths under both dictionaries."""

    def __init__(self, ordinary: bytes, toxic: bytes, scale: np.ndarray):
        self.parts = ordinary, toxic, scale
        # Toxic text holds ordinary words too, so its dictionary goes on from the ordinary one.
        self.ordinary, self.toxic = compressor(ordinary), compressor(toxic + ordinary)
        self.scale = scale

    def __reduce__(self):
        return Distance, self.parts

    def features(self, texts: list[str]) -> np.ndarray:
        """The largest saving, the sum of the three largest, and the share of near windows."""
        out = np.zeros((len(texts), 4))
        for i, text in enumerate(texts):
            saved = sorted((len(self.ordinary.compress(w)) - len(self.toxic.compress(w))
                            for w in windows(text)), reverse=True)
            if saved:
                near = sum(s >= NEAR for s in saved)
                out[i] = saved[0] / 10, sum(saved[:3]) / 10, 10 * near / (len(saved) + 5), 0
        out[:, 3] = 1
        return out

    def score(self, texts: list[str]) -> np.ndarray:
        """Toxicity of each text between 0 and 1."""
        return logistic(self.features(texts) @ self.scale)


def fit(texts: list[str], label: np.ndarray) -> Distance:
    """Train the dictionaries on half of the texts and calibrate on the others."""
    half = np.arange(len(texts)) % 2 == 0
    of = lambda c: [texts[i] for i in np.flatnonzero(half & (label == c))]
    toxic = settings(of(1), max(3, len(of(1)) // 150))
    usual = settings(of(0), among=toxic)
    distance = Distance(dictionary(settings(of(0), 3, longest=1), ORDINARY_BYTES),
                        dictionary(typical(toxic, usual, len(of(1)), len(of(0))), TOXIC_BYTES),
                        np.zeros(4))
    rest = np.flatnonzero(~half)
    features = distance.features([texts[i] for i in rest])
    truth = label[rest]
    # Toxic documents are the rarer class: missing one weighs less than the sample suggests.
    weight = np.where(truth == 1, 0.4 / max(truth.mean(), 1e-9), 1 / max(1 - truth.mean(), 1e-9))
    return Distance(*distance.parts[:2], fit_logistic(features, truth, weight))


def train(docs: DataFrame, labels: DataFrame, learn_from, rows: int = SAMPLE) -> Distance | None:
    """Fit on up to ``rows`` labelled documents of each class; None if a class has none."""
    sample = (labelled_sample(docs, labels, "toxic", rows, learn_from)
              .orderBy(F.xxhash64("text"), "label").toPandas())
    if sample.label.value_counts().min() < 2 or sample.label.nunique() < 2:
        return None
    return fit(sample.text.fillna("").tolist(), sample.label.to_numpy(np.int64))


def with_toxicity(docs: DataFrame, distance: Distance | None,
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the toxicity of each text. Null and empty texts have no windows and so
    the lowest score; without a fitted distance every text has one half."""
    score = distance.score if distance else lambda texts: [0.5] * len(texts)
    return annotate(docs, "score double", lambda: lambda texts: [score(texts)], keep)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the IDs is never learned from."""
    docs = read_table(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    distance = train(docs, read_table(spark, folder, "labels"), ~held_out)
    return (with_toxicity(docs, distance, keep=["doc_id"])
            .select("doc_id", held_out.alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))
