"""Ranked search and the conversation trie against plain rules, on made-up texts and turns."""

from __future__ import annotations

import random
import re
from collections import Counter
from hashlib import sha256
from math import floor, log

import pytest
from pyspark.sql import functions as F

from clinicflow.llm import prefix_trie, ranking

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(ASCII_LOWER))


def ranked(docs: list, items: list, k: int) -> Counter:
    """(item, rank, doc, score) by scoring every document for every item."""
    bags = [(d, Counter(terms(t))) for d, t in docs]
    n_docs = sum(bool(c) for _, c in bags)
    total = sum(c.total() for _, c in bags)
    df = Counter(w for _, c in bags for w in c)
    out = Counter()
    for item, text in set(items):
        scores = []
        for doc, bag in bags:
            score = 0
            for w in set(terms(text)) & bag.keys():
                m = 50 + 50 * bag.total() * n_docs // total
                score += floor(1000 * log((2 * n_docs + 2) / (2 * df[w] + 1))) * (
                    1_000_000_000 * bag[w] // (1000 * bag[w] + 20 * m))
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out.update((item, i + 1, doc, -s) for i, (s, doc) in enumerate(sorted(scores)[:k]))
    return out


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Éa", "eé", "x1", "İ", "漢字"]
    out = [(i, " ".join(pick.choices(words, k=pick.randint(1, 50)))) for i in range(200)]
    out += [(300 + i, out[i % 7][1]) for i in range(60)]  # many equal scores
    return out + [(900, None), (901, ""), (902, "W1,w2;W3\x00w4"), (903, "w5 " * 3000), (None, "w1 w2")]


@pytest.mark.parametrize("query_bytes", [ranking.QUERY_BYTES, 300])
def test_ranks_equal_scoring_everything(spark, texts, query_bytes, monkeypatch):
    monkeypatch.setattr(ranking, "ITEM_TILE", 3)
    items = [(i, texts[i * 3][1]) for i in range(12)]
    items += [(50, "W1 w1 unseen"), (51, None), (52, "unseen"), (None, "w7 w8"), items[0], items[0]]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").withColumn("n", F.lit("clash"))
    got = ranking.rank_documents(docs.repartition(5), spark.createDataFrame(
        items, "item_id bigint, text string"), 20, query_bytes)
    assert Counter(map(tuple, got.collect())) == ranked(texts, items, 20)


def test_sums_beyond_53_bits_stay_exact():
    import numpy as np

    weights = np.full(6, 2**33 - 1)
    tiles = ranking.Tiles([[0, 1, 2, 3, 4, 5]], weights)
    assert tiles.exact == 1
    (_, scores), = tiles.scores(np.arange(6), np.zeros(6, int), np.full(6, 999_999), 1)
    assert scores[0, 0] == 6 * (2**33 - 1) * 999_999


def test_ranking_without_documents_or_items(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    items = spark.createDataFrame([("a", "w1")], "item_id string, text string")
    assert ranking.rank_documents(none, items).count() == 0
    docs = spark.createDataFrame([(1, "w1")], "doc_id bigint, text string")
    assert ranking.rank_documents(docs, items.where("false")).count() == 0
    assert [tuple(r) for r in ranking.rank_documents(docs, items).select(
        "item_id", "rank", "doc_id").collect()] == [("a", 1, 1)]


def trie(conversations: dict[int, list]) -> Counter:
    """All nodes by going through every prefix of every conversation."""
    members: dict[tuple, list] = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    leaves, saved, children = Counter(), Counter(), Counter()
    inner = {p[:-1] for p in members if p}
    for path, convs in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in inner
            saved[path[:d]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
        if path:
            children[path[:-1]] += 1
    ends = {p: ",".join(str(c) for c in sorted(cs) if len(conversations[c]) == len(p))
            for p, cs in members.items()}
    return Counter((min(cs), len(p), min(members[p[:-1]]) if p else None, len(cs), children[p],
                    leaves[p], saved[p], sha256(ends[p].encode()).hexdigest())
                   for p, cs in members.items())


def test_trie_equals_going_through_every_prefix(spark):
    pick = random.Random(5)
    # Made-up turns, some of them long runs that many conversations share.
    turns = [(r, t) for r in ("user", "") for t in ("", "é", "hello there", "no")]
    long = [pick.choice(turns) for _ in range(45)]
    made = {i: [pick.choice(turns[:3]) for _ in range(pick.randint(0, 12))] for i in range(120)}
    made |= {200 + i: long[:i] for i in range(0, 45)} | {300 + i: long for i in range(5)}
    made |= {400 + i: long[:8 * i] + turns[:i] for i in range(5)} | {-7: [], -8: long[:16]}
    rows = [(c, [(None if r == "" else r, None if t == "" else t) for r, t in ts])
            for c, ts in made.items()]
    df = spark.createDataFrame(rows, "conv_id bigint, turns array<struct<role:string,text:string>>")
    got = prefix_trie.prefix_trie(df.withColumn("block", F.lit("clash")).repartition(4))
    assert Counter(map(tuple, got.collect())) == trie(made)
    assert prefix_trie.prefix_trie(df.where("false")).count() == 0
    assert prefix_trie.prefix_trie(df.where("conv_id = -7")).count() == 1
