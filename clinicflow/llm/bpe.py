"""Byte-pair encoding and decoding by speculation and verification.

A word's tokens are guessed by greedy longest match. The guess is right exactly if no merge
crosses a boundary between neighbouring tokens, which depends on each pair of tokens alone;
so all pairs of all new words are checked at once with array lookups. Only words with a
failing pair go through exact merging.
"""

from __future__ import annotations

import hashlib
from array import array
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from clinicflow.llm.merging import merge
from clinicflow.llm.pieces import END, PieceEncoder, vocabulary_path
from clinicflow.llm.texts import annotate, read_table

#: Words of up to so many letters are merged together in arrays, longer ones each by itself.
SHORT = 64
NEVER = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The letter that byte-level vocabularies write for each byte: printable ones are their
    own, the others are numbered from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


LETTERS = byte_letters()


class WordBpe(PieceEncoder):
    """Encodes by speculation and verification, and decodes."""

    def __init__(self, path: str):
        super().__init__(path)
        rules = self.rules
        if rules["decoder"] is not None:
            raise ValueError(f"{path} decodes by rules of its own")
        self.vocab: dict[str, int] = rules["model"]["vocab"]
        self.ranks = {tuple(m): i for i, m in enumerate(rules["model"]["merges"])}
        self.reach: dict[str, int] = {}  # longest token for each four first letters
        for token in self.vocab:
            letters = token.removesuffix(END)
            self.reach[letters[:4]] = max(self.reach.get(letters[:4], 1), len(letters))
        self.size = max([*self.vocab.values(), *self.special.values()]) + 1
        self.names = [b""] * self.size
        for token, i in [*self.vocab.items(), *self.special.items()]:
            self.names[i] = token.encode()
        self._edges()
        self.checked = np.zeros(0, np.int64), np.zeros(0, bool)

    def _edges(self) -> None:
        """For each token, the symbols at its right and left edge while it is being merged,
        each with the rank of the merge that takes it up; and all merges as sorted codes."""
        made = {a + b: (self.vocab[a], self.vocab[b], r) for (a, b), r in self.ranks.items()}
        parts = {self.vocab[t]: m for t, m in made.items()}

        def edge(token: int, side: int) -> list[tuple[int, int]]:
            out = [(token, NEVER)]
            while token in parts:
                rank = parts[token][2]
                token = parts[token][side]
                out.append((token, rank))
            return out

        self.edges = []
        for side in (1, 0):
            chains = [edge(t, side) for t in range(self.size)]
            symbols = np.full((self.size, max(map(len, chains))), -1, np.int64)
            until = np.full(symbols.shape, -1, np.int64)
            for t, chain in enumerate(chains):
                symbols[t, :len(chain)], until[t, :len(chain)] = zip(*chain)
            self.edges.append((symbols, until))
        codes = np.array([self.vocab[a] * self.size + self.vocab[b] for a, b in self.ranks])
        order = np.argsort(codes)
        result = np.array([self.vocab[a + b] for a, b in self.ranks])
        self.merges = codes[order], np.array([*self.ranks.values()])[order], result[order]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """True where no merge joins the end of ``left`` to the start of ``right``."""
        (ends, ends_until), (starts, starts_until) = self.edges
        codes, ranks, _ = self.merges
        good = np.ones(len(left), bool)
        for i in range(ends.shape[1]):
            for j in range(starts.shape[1]):
                at = np.flatnonzero(good & (ends[left, i] >= 0) & (starts[right, j] >= 0))
                if not len(at):
                    break
                a, b = left[at], right[at]
                pair = ends[a, i] * self.size + starts[b, j]
                k = np.minimum(np.searchsorted(codes, pair), len(codes) - 1)
                rank = ranks[k]
                # Of equal merges the left one comes first.
                good[at[(codes[k] == pair) & (rank < ends_until[a, i])
                        & (rank <= starts_until[b, j])]] = False
        return good

    def verified(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``compatible`` with the answers of earlier calls remembered."""
        pairs, back = np.unique(left * self.size + right, return_inverse=True)
        known, answers = self.checked
        fresh = pairs[~np.isin(pairs, known, assume_unique=True)]
        if len(fresh):
            known = np.concatenate([known, fresh])
            answers = np.concatenate([answers, self.compatible(*np.divmod(fresh, self.size))])
            order = np.argsort(known)
            self.checked = known, answers = known[order], answers[order]
        return answers[np.searchsorted(known, pairs)][back]

    def guess(self, word: str) -> list[int]:
        """Tokens of a word in byte letters by greedy longest match."""
        out, at, n = [], 0, len(word)
        while at < n:
            for end in range(min(n, at + self.reach.get(word[at:at + 4], 3)), at, -1):
                token = self.vocab.get(word[at:end] + END if end == n else word[at:end])
                if token is not None:
                    out.append(token)
                    at = end
                    break
            else:
                raise ValueError(f"no token for {word[at]!r}")
        return out

    def exact(self, word: str) -> list[int]:
        """Tokens of a word in byte letters by merging."""
        rank = lambda a, b: self.ranks.get((a, b))
        return [self.vocab[t] for t in merge([*word[:-1], word[-1] + END], rank)]

    def exact_together(self, words: list[str]) -> list[list[int]]:
        """Tokens of words of at most ``SHORT`` letters: one merge in each word at a time."""
        codes, ranks, results = self.merges
        width = max(map(len, words)) + 1
        symbols = np.full((len(words), width), -1, np.int64)
        for i, w in enumerate(words):
            symbols[i, :len(w)] = [*map(self.vocab.__getitem__, w[:-1]), self.vocab[w[-1] + END]]

        def look_up(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            pair = np.where((left < 0) | (right < 0), -1, left * self.size + right)
            k = np.minimum(np.searchsorted(codes, pair), len(codes) - 1)
            return np.where(codes[k] == pair, ranks[k], NEVER), results[k]

        rank = np.full(symbols.shape, NEVER)
        rank[:, :-1] = look_up(symbols[:, :-1], symbols[:, 1:])[0]
        out, at, column = symbols.copy(), np.arange(len(words)), np.arange(width - 1)
        while True:
            first = rank.argmin(1)
            more = rank[np.arange(len(at)), first] < NEVER
            out[at[~more]] = symbols[~more]
            if not more.any():
                return [row[row >= 0].tolist() for row in out]
            at, symbols, rank, first = at[more], symbols[more], rank[more], first[more]
            row = np.arange(len(at))
            joined = look_up(symbols[row, first], symbols[row, first + 1])[1]
            later = column > first[:, None]
            symbols[:, :-1] = np.where(later, symbols[:, 1:], symbols[:, :-1])
            rank[:, :-1] = np.where(later, rank[:, 1:], rank[:, :-1])
            symbols[:, -1], rank[:, -1] = -1, NEVER
            symbols[row, first] = joined
            rank[row, first] = look_up(joined, symbols[row, first + 1])[0]
            back = np.flatnonzero(first > 0)
            rank[back, first[back] - 1] = look_up(symbols[back, first[back] - 1], joined[back])[0]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Tokens of words in byte letters."""
        out = [self.guess(w) for w in words]
        sizes = np.fromiter(map(len, out), np.int64, len(out))
        tokens = np.fromiter((t for ts in out for t in ts), np.int64, int(sizes.sum()))
        word = np.repeat(np.arange(len(out)), sizes)
        inner = np.flatnonzero(word[1:] == word[:-1])
        wrong = ~self.verified(tokens[inner], tokens[inner + 1])
        failing = sorted(np.unique(word[inner[wrong]]).tolist(), key=lambda i: len(words[i]))
        short = [i for i in failing if len(words[i]) <= SHORT]
        for k in range(0, len(short), 8192):
            some = short[k:k + 8192]
            for i, tokens in zip(some, self.exact_together([words[i] for i in some]), strict=True):
                out[i] = tokens
        for i in failing[len(short):]:
            out[i] = self.exact(words[i])
        return out

    def new_words(self, words: list[str]) -> list[bytes]:
        """Ids of lower-case words as little-endian 32-bit numbers."""
        written = ["".join(map(LETTERS.__getitem__, w.encode())) for w in words]
        return [array("I", ids).tobytes() for ids in self.encode_words(written)]

    def whole(self, text: str) -> bytes:
        """Ids of a text of any kind, cut into words by the library's rules."""
        words: list[str | int] = []
        at = 0
        for m in [*self.special_pattern.finditer(text), None]:
            plain = self.library.normalizer.normalize_str(text[at:m.start() if m else None])
            words += [w for w, _ in self.library.pre_tokenizer.pre_tokenize_str(plain)]
            if m:
                words.append(self.special[m[0]])
                at = m.end()
        new = list({w for w in words if isinstance(w, str)})
        ids = dict(zip(new, self.encode_words(new), strict=True))
        return array("I", [t for w in words
                           for t in (ids[w] if isinstance(w, str) else [w])]).tobytes()

    def decode(self, ids: bytes) -> bytes:
        """The text of ids in UTF-8: their tokens with spaces between, special ones included."""
        return b" ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """The vocabulary at ``path``, loaded once per Python worker."""
    return WordBpe(path)


def encode(docs: DataFrame, vocabulary: str, keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids``: the ids of each text. Null and empty texts have none."""
    return annotate(docs, "token_ids array<int>",
                    lambda: lambda texts: [[np.frombuffer(i, "<i4") for i in
                                            word_bpe(vocabulary).encode(texts)]], keep)


def round_trip(docs: DataFrame, vocabulary: str, keep: list[str] | None = None) -> DataFrame:
    """Encode and decode each text; add the number of tokens and digests of ids and result.

    Null and empty texts have no tokens, and decode to an empty text.
    """
    def start():
        bpe = word_bpe(vocabulary)
        digest = lambda x: hashlib.sha256(x).hexdigest()

        def work(texts: list[str]) -> list:
            ids = bpe.encode(texts)
            return [[len(i) // 4 for i in ids], list(map(digest, ids)),
                    [digest(bpe.decode(i)) for i in ids]]

        return work

    return annotate(docs, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", start, keep)


def run_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of encoding and decoding every document."""
    return round_trip(read_table(spark, folder, "documents"),
                      vocabulary_path("word_bpe_49k.json"), keep=["doc_id"])
