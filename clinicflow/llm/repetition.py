"""Quality rules on repetition: how much of a text lies in repeated word runs and lines.

Words get random 64-bit codes; rolling polynomial hashes of several run lengths come from
one another (a run of n+1 words extends a run of n). Only runs that repeat at one length
can repeat at the next, so each longer length looks at fewer positions. Coverage is
measured in characters of words, the first copy of a run included.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.texts import annotate, read_table

BLANKS = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Largest share of a text's word characters that may lie in repeated runs of so many words. The
#: longer a run, the less likely it repeats by chance; all are stricter than the base rule.
RUN_LIMITS = {5: 0.15, 6: 0.14, 8: 0.12, 10: 0.10}
#: Largest share of word characters in lines that repeat an earlier line. The first copy does not
#: count here, so this is as strict as the limit of the longest runs.
LINE_LIMIT = 0.05
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

FIELDS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
          "n_repeat_words bigint, line_share double, run_shares array<double>")


def repeated(hashes: np.ndarray) -> np.ndarray:
    """True where a value occurs twice or more."""
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    out = np.zeros(len(hashes), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def run_coverage(codes: np.ndarray, doc: np.ndarray, lengths: list[int]) -> dict[int, np.ndarray]:
    """For each run length, which words lie in a run that its document holds twice or more.

    ``codes`` are the words' random codes in reading order, ``doc`` their document numbers.
    """
    n = len(codes)
    spread = doc.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
    out = {}
    at = np.arange(n)
    hashes = np.zeros(n, np.uint64)
    done = 0
    for length in sorted(lengths):
        fits = at + length <= n
        at, hashes = at[fits], hashes[fits]
        inside = doc[at] == doc[at + length - 1]
        at, hashes = at[inside], hashes[inside]
        for k in range(done, length):
            hashes = hashes * MULTIPLIER + codes[at + k]
        done = length
        again = repeated(hashes + spread[at])
        at, hashes = at[again], hashes[again]
        edge = np.zeros(n + 1, np.int64)
        np.add.at(edge, at, 1)
        np.add.at(edge, at + length, -1)
        out[length] = np.cumsum(edge[:-1]) > 0
    return out


def duplicate_lines(text: str) -> tuple[int, int]:
    """Lines with a word that equal an earlier line: their number and their word characters."""
    seen, lines, chars = set(), 0, 0
    for line in text.split("\n"):
        if line in seen:
            lines += 1
            chars += sum(map(len, line.translate(TO_SPACE).split(" ")))
        elif line.strip(BLANKS):
            seen.add(line)
    return lines, chars


TO_SPACE = {ord(c): " " for c in BLANKS}


def start():
    """Measures of a list of texts, in the order of ``FIELDS``."""
    lengths = sorted(RUN_LIMITS)

    def work(texts: list[str]) -> list:
        index: dict[bytes, int] = {}
        number = count()
        ids, sizes = [], []
        for text in texts:
            words = text.encode().split()
            for word in set(words):
                if word not in index:
                    index[word] = next(number)
            ids.append(np.fromiter(map(index.__getitem__, words), np.int64, len(words)))
            sizes.append(len(words))
        sizes = np.array(sizes, np.int64)
        word = np.concatenate(ids)
        doc = np.repeat(np.arange(len(texts)), sizes)
        random = np.random.default_rng(7).integers(0, 2**64, len(index), np.uint64)
        chars = np.fromiter((len(w.decode()) for w in index), np.int64, len(index))[word]
        total = np.bincount(doc, chars, len(texts))
        covered = run_coverage(random[word], doc, lengths)
        shares = [np.bincount(doc, chars * covered[n], len(texts)) / np.maximum(total, 1)
                  for n in lengths]
        lines = np.array([duplicate_lines(t) for t in texts], np.int64).reshape(-1, 2)
        return [sizes, total.astype(np.int64), [sum(map(t.count, SYMBOLS)) for t in texts],
                lines[:, 0], np.bincount(doc, covered[5], len(texts)).astype(np.int64),
                lines[:, 1] / np.maximum(total, 1), np.stack(shares, 1).tolist()]

    return work


def repetition(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Add the repetition measures of each text and the verdict of the rules.

    ``base_failed``: under ten words, or over a fifth of the words in repeated five-word
    runs. ``kept``: not failed, and neither repeated lines nor repeated runs of any length
    cover more than their limits. Null and empty texts have no words and so fail.
    """
    limits = [RUN_LIMITS[n] for n in sorted(RUN_LIMITS)]
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    over = F.col("line_share") > LINE_LIMIT
    for i, limit in enumerate(limits):
        over = over | (F.col("run_shares")[i] > limit)
    return (annotate(docs, FIELDS, start, keep)
            .withColumn("base_failed", failed).withColumn("kept", ~failed & ~over))


def run_repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return repetition(read_table(spark, folder, "documents"), keep=["doc_id"])
