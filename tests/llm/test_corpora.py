"""Operators over whole corpora against brute force, on made-up texts with odd rows."""

from __future__ import annotations

import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clinicflow.llm import components, language_model, phrase_index, simhash

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "re") for b in ("st", "nd", "rk", "l", "m", "x")]


@pytest.fixture(scope="module")
def rows():
    """Texts of random words, exact and near copies of some, and odd ones."""
    pick = random.Random(4)
    out = [(i, " ".join(pick.choices(WORDS, k=pick.randint(3, 90)))) for i in range(150)]
    out += [(200 + i, out[i][1]) for i in range(0, 30, 3)]
    out += [(300 + i, out[7][1] + f" more{i % 9}") for i in range(40)]
    return out + [(400, None), (401, ""), (402, "One, TWO!"), (None, out[3][1]), out[5], out[5]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return (spark.createDataFrame(rows, "doc_id bigint, text string")
            .withColumn("fingerprint", F.lit("clash")).withColumn("score", F.lit(0)).repartition(4))


def groups(values: list[int], radius: int) -> dict[int, int]:
    """Smallest value reachable from each by steps of at most ``radius`` bits."""
    root = {}
    for start in sorted(set(values)):
        if start not in root:
            ahead = [start]
            while ahead:
                v = ahead.pop()
                if v not in root:
                    root[v] = start
                    ahead += [w for w in set(values) if (v ^ w).bit_count() <= radius]
    return root


@pytest.mark.parametrize("bucket", [simhash.BUCKET, 2])
def test_near_duplicates_equal_brute_force(docs, rows, bucket):
    prints = [simhash.fingerprint(t or "", 4) & 2**64 - 1 for _, t in rows]
    root = groups(prints, 4)
    name: dict[int, int] = {}
    for (doc, _), p in zip(rows, prints):
        if doc is not None:
            name[root[p]] = min(name.get(root[p], doc), doc)
    expected = Counter((doc, p, name[root[p]]) for (doc, _), p in zip(rows, prints))
    got = simhash.near_duplicates(docs, bucket=bucket).collect()
    assert Counter((r.doc_id, r.fingerprint & 2**64 - 1, r.component_id) for r in got) == expected
    kept = simhash.keep_one(docs).collect()
    assert sorted(r.doc_id for r in kept) == sorted(name.values())


def test_masks_cover_every_difference():
    pick = random.Random(1)
    masks = [m & 2**64 - 1 for m in simhash.masks(4)]
    for _ in range(3000):
        bits = sum(1 << b for b in pick.sample(range(64), 4))
        assert any(not bits & m for m in masks)


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.root for r in components.components(
        spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}
    assert components.components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


@pytest.mark.parametrize("block", [phrase_index.QUERY_BYTES, 200])
def test_found_items_equal_brute_force(spark, docs, rows, block):
    items = [(i, " ".join(rows[i][1].split()[5:25]).upper()) for i in range(0, 60, 4)]
    items += [(900, "two"), (901, ""), (902, None), (None, "karst"), (903, "?!")]
    runs: dict[tuple, set] = {}
    for item, text in items:
        words = phrase_index.words_of(text or "")
        for k in range(max(len(words) - 9, 1)) if words and item is not None else ():
            runs.setdefault(tuple(words[k:k + 10]), set()).add(str(item))
    expected = Counter()
    for doc, text in rows:
        words, hit, found = phrase_index.words_of(text or ""), set(), set()
        for n in {len(r) for r in runs}:
            for k in range(len(words) - n + 1):
                if ids := runs.get(tuple(words[k:k + n])):
                    hit |= set(range(k, k + n))
                    found |= ids
        expected[doc, len(words), len(hit), tuple(sorted(found))] += 1
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = phrase_index.find_items(phrase_index.build_index(docs), benchmark, query_bytes=block)
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r.item_ids)) for r in got.collect()) == expected
    clean = phrase_index.decontaminate(docs, benchmark).count()
    assert clean == sum(n for (_, _, hit, _), n in expected.items() if not hit)


def test_proximity_search_stays_within_a_document(spark):
    docs = spark.createDataFrame([(1, "a x b y c"), (2, "c b a"), (3, "a b"), (4, "c a q q q q q q b")],
                                 "doc_id bigint, text string").coalesce(1)
    items = spark.createDataFrame([(1, "a b c")], "item_id int, text string")
    index = phrase_index.build_index(docs)
    near = phrase_index.find_items(index, items, reach=4)
    assert {r.doc_id for r in near.where("n_hit > 0").collect()} == {1, 2}
    assert phrase_index.find_items(index, items).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("share", [language_model.FREQUENT, 1 / 50])
def test_log_probabilities(docs, rows, share, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", share)
    learn = lambda doc: doc is not None and doc % 3 != 0
    counts = Counter(w for d, t in rows if learn(d) for w in language_model.tokens(t or ""))
    total, distinct = sum(counts.values()), len(counts)
    got = language_model.with_log_probability(docs, F.col("doc_id") % 3 != 0, ["doc_id"]).collect()
    texts = {d: t for d, t in rows}
    assert len(got) == len(rows)
    for r in got:
        words = language_model.tokens(texts[r.doc_id] or "")
        assert (r.n_tokens, r.n_known, r.train_tokens) == (
            len(words), sum(w in counts for w in words), total)
        base = sum(log10((counts[w] + 1) / (total + distinct + 1)) for w in words)
        assert r.base_score == pytest.approx(base) and np.isfinite(r.score) and r.score < 0


def test_probabilities_of_all_kinds_sum_to_one(docs):
    words = language_model.vocabulary(language_model.count_words(docs, F.lit(True)))
    model = language_model.train(docs, words)
    kinds = np.arange(len(words.kind_total))
    for context in ([0, 0, 0], [1, 2, 3], [len(kinds) - 1, 5, 0]):
        shares = 10.0 ** model.log10(np.tile(context, (len(kinds), 1)), kinds)
        assert shares.sum() == pytest.approx(1, abs=1e-4)


def test_context_tells_more_than_counts_of_held_out_texts(spark, sf001):
    got = language_model.run_language_model(spark, sf001).where("held_out").agg(
        F.sum("score").alias("model"), F.sum("base_score").alias("counts")).first()
    assert got.model > got.counts


def test_log_probabilities_without_documents(docs):
    assert language_model.with_log_probability(docs.where("false"), F.lit(True)).count() == 0
    alone = language_model.with_log_probability(docs.where("doc_id = 1"), F.lit(False)).collect()
    assert alone[0].train_tokens == 0 and alone[0].base_score == 0


def test_pipeline_keeps_clean_documents(spark, sf0001):
    out = corpus_pipeline.run(spark, sf0001)
    kept = {r.doc_id for r in out.select("doc_id").collect()}
    labels = spark.read.parquet(f"{sf0001}/labels.parquet").collect()
    bad = {r.doc_id for r in labels if r.quality == 0}
    good = {r.doc_id for r in labels if r.quality == 1}
    assert len(kept & bad) <= 0.1 * len(bad) and len(kept & good) > 0.8 * len(good)
    assert out.where("size(token_ids) = 0").count() == 0
