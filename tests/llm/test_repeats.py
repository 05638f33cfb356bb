"""Removal of repeated passages against plain rules, on made-up texts."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinicflow.llm import repeats, suffixes
from clinicflow.llm.suffixes import LENGTH


def left_over(rows: list) -> Counter:
    """(doc, removed runs, kept bytes) by a table of all windows and the IDs that hold them."""
    texts = [(-2**63 if d is None else d, (t or "").encode()) for d, t in rows]
    least: dict[bytes, int] = {}
    for doc, text in texts:
        for i in range(len(text) - LENGTH + 1):
            w = text[i:i + LENGTH]
            least[w] = min(doc, least.get(w, doc))
    out = Counter()
    for (doc, text), (given, _) in zip(texts, rows):
        gone = np.zeros(len(text) + 2, np.int8)
        for i in range(len(text) - LENGTH + 1):
            if least[text[i:i + LENGTH]] < doc:
                gone[i + 1:i + LENGTH + 1] = 1
        edge = np.diff(gone)
        runs = tuple(zip(np.flatnonzero(edge == 1).tolist(), np.flatnonzero(edge == -1).tolist()))
        out[given, runs, bytes(b for b, g in zip(text, gone[1:]) if not g)] += 1
    return out


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(8)
    words = ["ab", "abc", "é", "the", "passage", "x", "\n", "漢字", "\x00", "of"]
    say = lambda n: " ".join(pick.choices(words, k=n))
    common = [say(40), say(12), "x" * 60, "ab" * 200]
    out = []
    for i in range(160):
        parts = [say(pick.randint(0, 60)), pick.choice(common), say(pick.randint(0, 30))]
        out.append((pick.randint(0, 10_000), "".join(parts[:pick.randint(1, 3)])))
    out += [(20_000 + i, out[i % 5][1]) for i in range(30)]  # copies
    out += [(-5, out[3][1][7:90]), (30_000, None), (30_001, ""), (30_002, "x" * 49), (30_003, "x" * 3000)]
    out += [(None, out[9][1]), (None, out[9][1]), (30_004, common[0]), (30_004, common[0]), (30_004, common[3])]
    return out


@pytest.mark.parametrize("part,shard,often", [(500, 700, 1 / 400), (10**6, 10**6, 1 / 20), (3000, 300, 2)])
def test_what_is_left_equals_brute_force(spark, rows, part, shard, often, monkeypatch):
    monkeypatch.setattr(repeats, "FREQUENT", often)
    docs = (spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("home", F.lit("clash"))
            .withColumn("removed", F.lit("clash")).repartition(4))
    got = repeats.find_repeats(docs, part, shard).collect()
    assert Counter((r.doc_id, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in got) == left_over(rows)


def test_more_parts_than_a_task_has_pieces_for(spark, rows):
    docs = spark.createDataFrame(rows[:12], "doc_id bigint, text string").repartition(3)
    got = repeats.find_repeats(docs, part_bytes=5).collect()
    assert Counter((r.doc_id, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in got) == left_over(rows[:12])


def test_nothing_repeats_in_no_documents(spark):
    assert repeats.find_repeats(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_windows_in_suffix_order():
    pick = np.random.default_rng(2)
    for letters, n in ((1, 200), (2, 3000), (5, 3000)):
        data = pick.integers(0, letters, n).astype(np.uint8)
        data = np.concatenate([data, data[50:150], data[:70]])
        windows = np.sort(pick.choice(len(data) - LENGTH, 120, replace=False))
        windows = np.union1d(windows, np.arange(60, 120))
        order, new = suffixes.window_classes(data, windows)
        texts = [data[i:i + LENGTH].tobytes() for i in order]
        assert texts == sorted(texts) and sorted(order) == windows.tolist()
        assert new.tolist() == [i == 0 or texts[i] != texts[i - 1] for i in range(len(texts))]


def test_shards_merge_to_the_least_number():
    a = np.array([b"a", b"c", b"d"]), np.array([5, 5, 1])
    b = np.array([b"b", b"c", b"e"]), np.array([2, 3, 4])
    strings, least = suffixes.merge_least([a, b, a])
    assert dict(zip(strings.tolist(), least.tolist())) == {b"a": 5, b"b": 2, b"c": 3, b"d": 1, b"e": 4}
    assert strings.tolist() == sorted(strings.tolist())
