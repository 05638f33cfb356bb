"""Token counts by a finite-state transducer compiled from a sentencepiece BPE vocabulary.

The last token of a prefix's encoding is the one piece ending there that is compatible with
the last token before it. So what the rest of a word can still change depends only on the
places where a piece that runs on could begin, and on the token before each of them. That is
a state; reading a character leads to the next one, and each transition carries the number
of tokens by which the count changes. Transitions are compiled when first needed.

No piece joins a character to a space after it, so a space resets the transducer: the state
map of a space-delimited chunk is constant, and such maps compose by adding their counts.
One prefix sum over all chunks of many texts gives every text's count.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from clinicflow.llm.merging import merge
from clinicflow.llm.pieces import vocabulary_path
from clinicflow.llm.texts import annotate, read_table

SPACE = "▁"
#: Compiled states, known chunks and known pairs are dropped when there are more than this.
REMEMBERED = 800_000
#: Words with the spaces before them; spaces that end a text stand alone.
CHUNKS = re.compile(" *[^ ]+| +")


class State:
    """Where a word stands: the characters that a later token may still take in, and for each
    place where such a token could begin, the token before it and its count against now."""

    __slots__ = ("open", "places", "next")

    def __init__(self, open_: str, places: tuple[tuple[int, str, int], ...]):
        self.open, self.places = open_, places
        self.next: dict[str, tuple[State, int]] = {}


class CountingTransducer:
    """Counts the tokens of texts as sentencepiece's BPE encoding gives them."""

    def __init__(self, path: str):
        model = ModelProto.FromString(open(path, "rb").read())
        if model.normalizer_spec.name != "identity" or not model.normalizer_spec.add_dummy_prefix:
            raise ValueError(f"{path} changes texts before splitting them")
        self.scores = {p.piece: -p.score for p in model.pieces if p.type == p.NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in self.scores):
            raise ValueError(f"{path} has pieces that run over a space")
        self.starts = {p[:n] for p in self.scores for n in range(1, len(p))}
        self._reset()

    def _reset(self) -> None:
        self.chunks: dict[str, int] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.states: dict[tuple, State] = {}
        self.initial = State("", ((0, "", 0),))

    def compatible(self, left: str, right: str) -> bool:
        """Whether the encoding of both together is these two tokens (or one, after nothing)."""
        known = self.pairs.get((left, right))
        if known is None:
            rank = lambda a, b: self.scores.get(a + b)
            known = merge([*left, *right], rank) == ([left, right] if left else [right])
            self.pairs[left, right] = known
        return known

    def compile(self, state: State, char: str) -> tuple[State, int]:
        """The transition of ``state`` for ``char``: the next state and the change of count."""
        text = state.open + char
        for at, before, count in state.places:
            token = text[at:]
            if (len(token) == 1 or token in self.scores) and self.compatible(before, token):
                break
        else:
            raise AssertionError(f"no token ends {text!r}")
        # A character without a piece is written as its bytes.
        change = count + (1 if token in self.scores else len(token.encode()))
        places = [(p, b, c - change) for p, b, c in state.places if text[p:] in self.starts]
        places.append((len(text), token, 0))
        cut = places[0][0]
        key = text[cut:], tuple((p - cut, b, c) for p, b, c in places)
        after = self.states.get(key)
        if after is None:
            after = self.states[key] = State(*key)
        state.next[char] = after, change
        return after, change

    def run(self, chunk: str) -> int:
        """The count of a chunk that follows a space."""
        state, total = self.initial, 0
        for char in SPACE + chunk.replace(" ", SPACE):
            step = state.next.get(char)
            state, change = step if step is not None else self.compile(state, char)
            total += change
        return total

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        if len(self.chunks) > REMEMBERED:
            self.chunks.clear()
        if max(len(self.states), len(self.pairs)) > REMEMBERED:
            self._reset()
        cut = []
        for text in texts:
            if SPACE in text:
                text = text.replace(SPACE, " ")
            if "  " in text or text[:1] == " " or text[-1:] == " ":
                cut.append([c[1:] for c in CHUNKS.findall(" " + text)])
            else:
                cut.append(text.split(" ") if text else [])
        known, run = self.chunks, self.run
        for chunk in set().union(*cut):
            if chunk not in known:
                known[chunk] = run(chunk)
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        counts = np.fromiter((known[c] for cs in cut for c in cs), np.int64, int(sizes.sum()))
        upto = np.concatenate([[0], np.cumsum(counts)])
        ends = np.cumsum(sizes)
        return upto[ends] - upto[ends - sizes]


@lru_cache(maxsize=2)
def transducer(path: str) -> CountingTransducer:
    """The transducer of the vocabulary at ``path``, built once per Python worker."""
    return CountingTransducer(path)


def count_tokens(docs: DataFrame, vocabulary: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` of each text. Null and empty texts have none."""
    def start():
        counter = transducer(vocabulary)
        return lambda texts: [[len(t.encode()) for t in texts], counter.count(texts)]

    return annotate(docs, "n_bytes bigint, n_tokens bigint", start, keep)


def run_token_counts(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context window."""
    counted = count_tokens(read_table(spark, folder, "documents"),
                           vocabulary_path("piece_bpe_32k.model"), keep=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
