"""Encoding Latin texts piece by piece with a vocabulary whose tokens end words."""

from __future__ import annotations

import json
import os
import re
from itertools import chain, islice

import regex
from tokenizers import Tokenizer

END = "</w>"
#: Pieces of text whose ids a Python worker remembers, and how many it keeps when they are more.
#: Those that it met first are kept, since frequent ones come early.
REMEMBERED, KEPT = 600_000, 300_000
#: Up to here (Latin letters) Python's lower() and character classes are those of the
#: tokenizer's own text rules, and composed forms are stable. White space is the same but for
#: four control characters.
BEYOND_LATIN = re.compile("[^\x00-\x1b\x20-ɏ]")


def vocabulary_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Encodes texts with a vocabulary file whose tokens end words with ``</w>``.

    Such a vocabulary folds case and drops white space, so a Latin text can be cut there and
    the ids of each piece be remembered: most pieces have been seen before. Subclasses say
    how new words are encoded, and texts with other letters or special tokens.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.rules = json.load(file)
        if self.rules["model"]["end_of_word_suffix"] != END:
            raise ValueError(f"{path} is not a vocabulary with word ends")
        # Spark runs a task on each core; threads of the library's own would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.pattern = regex.compile(
            self.rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in self.rules["added_tokens"]}
        self.special_pattern = re.compile("|".join(map(re.escape, self.special)) or "(?!)")
        self.pieces: dict[str, bytes] = {}

    def new_words(self, words: list[str]) -> list[bytes]:
        """Ids of lower-case words as little-endian 32-bit numbers."""
        raise NotImplementedError

    def whole(self, text: str) -> bytes:
        """Ids of a text of any kind."""
        raise NotImplementedError

    def _learn(self, pieces: list[str]) -> None:
        """Remember new pieces. A word is a piece, too."""
        known = self.pieces
        split = list(map(self.pattern.findall, pieces))
        new = list(set(chain.from_iterable(split)).difference(known))
        if new:
            known.update(zip(new, self.new_words(new), strict=True))
        for piece, words in zip(pieces, split, strict=True):
            if len(words) != 1 or words[0] != piece:
                known[piece] = b"".join(map(known.__getitem__, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        cut = [None if BEYOND_LATIN.search(t) or self.special_pattern.search(t)
               else t.lower().split() for t in texts]
        if len(self.pieces) > REMEMBERED:
            self.pieces = dict(islice(self.pieces.items(), KEPT))
        self._learn(list(set().union(*filter(None, cut)).difference(self.pieces)))
        return [self.whole(t) if c is None else b"".join(map(self.pieces.__getitem__, c))
                for t, c in zip(texts, cut, strict=True)]
