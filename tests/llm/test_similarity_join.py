from __future__ import annotations

import random
import re

import numpy as np
import pytest

from strata.llm import similarity_join
from strata.llm.similarity_join import components, drop_near_duplicates, near_duplicates, runs_needed


def shingles(text: str | None):
    found = re.findall(r"[^\W_]+", (text or "").lower())
    return frozenset(tuple(found[k : k + 5]) for k in range(max(1, len(found) - 4))) if found else text or ""


def brute_force(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int, int]]:
    """Class, links and copies of each document by comparing all pairs of sets."""
    sets: dict = {}
    for doc_id, text in rows:
        sets.setdefault(shingles(text), []).append(doc_id)
    names = {min(ids): key for key, ids in sets.items()}
    root, links = {n: n for n in names}, dict.fromkeys(names, 0)
    for a in sorted(names):
        for b in sorted(names):
            x, y = names[a], names[b]
            if a < b and isinstance(x, frozenset) and isinstance(y, frozenset) and 5 * len(x & y) >= 4 * len(x | y):
                links[a] += 1
                links[b] += 1
                low, high = sorted((root[a], root[b]))
                root = {n: low if r == high else r for n, r in root.items()}
    return {i: (root[min(ids)], links[min(ids)], len(ids)) for ids in sets.values() for i in ids}


def edited(words: list[str], share: float, rng: random.Random) -> str:
    return " ".join(f"x{rng.randrange(10**9)}" if rng.random() < share else word for word in words)


@pytest.fixture()
def documents():
    """Groups of edited copies, exact copies, a passage that many texts share, and odd texts."""
    rng = random.Random(5)
    texts: list[str | None] = [None, None, "", "!!!", "!!!", "two words", "Two, words!", "one"]
    passage = [f"p{k}" for k in range(40)]
    for group in range(12):
        words = [f"g{group}w{rng.randrange(10**6)}" for _ in range(120)]
        texts += [edited(words, share, rng) for share in (0, 0, 0.005, 0.01, 0.02, 0.03, 0.06)]
    texts += [" ".join([*passage, *(f"u{rng.randrange(10**9)}" for _ in range(60))]) for _ in range(60)]
    dense = [f"d{k}" for k in range(150)]
    texts += [edited(dense, 0.01, rng) for _ in range(80)]
    order = list(range(len(texts)))
    rng.shuffle(order)
    return [(10 * k, texts[k]) for k in order]


@pytest.mark.parametrize("small_bucket", [256, 16])
def test_links_and_classes_match_brute_force(spark, documents, monkeypatch, small_bucket):
    monkeypatch.setattr(similarity_join, "SMALL_BUCKET", small_bucket)
    found = near_duplicates(spark.createDataFrame(documents, "doc_id long, text string")).collect()
    assert {row.doc_id: (row.class_id, row.links, row.copies) for row in found} == brute_force(documents)


def test_one_document_of_each_class_stays(spark, documents):
    rows = [(doc_id, text, "x") for doc_id, text in documents] + [(None, "without id", "x"), (*documents[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    classes = {found[0] for found in brute_force(documents).values()}
    assert sorted(row.doc_id for row in kept.collect() if row.doc_id is not None) == sorted(classes)
    assert kept.where("doc_id is null").count() == 1


def test_different_texts_under_one_id_are_judged_apart(spark):
    first, second = (" ".join(f"{name}{k}" for k in range(60)) for name in "ab")
    rows = [(1, first), (1, second), (2, second), (3, second + " more"), (None, "without id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r.doc_id, r.class_id, r.links, r.copies) for r in near_duplicates(docs).collect() if r.doc_id]
    assert sorted(found) == [(1, 1, 0, 1), (1, 1, 1, 2), (2, 1, 1, 2), (3, 1, 1, 1)]
    kept = [tuple(row) for row in drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, first), (1, second), (None, "without id")], key=str)


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k + 1, k) for k in range(40)] + [(100, 99), (100, 98), (7, 7)], "id long, root long")
    roots = {row.id: row.root for row in components(edges).collect()}
    assert roots == {k: 0 for k in range(1, 41)} | {100: 98, 99: 98}


def test_deeper_splits_need_more_runs():
    assert [runs_needed(depth) for depth in (1, 2, 3)] == sorted(runs_needed(depth) for depth in (1, 2, 3))
    assert runs_needed(1) == 4


@pytest.mark.parametrize("depth", [4, 8])
def test_runs_reach_the_recall_though_they_share_hash_orders(depth):
    rng, pairs, orders = np.random.default_rng(3), 40_000, similarity_join.ORDERS
    agree = rng.random((pairs, orders)) < similarity_join.SIMILARITY
    found = np.zeros(pairs, bool)
    for _ in range(runs_needed(depth)):
        shared = np.arange(pairs)
        for _ in range(depth):
            first = rng.integers(orders, size=len(shared))
            second = (first + rng.integers(1, orders, size=len(shared))) % orders
            drawn = rng.random(len(shared)) < similarity_join.SECOND_DRAW
            shared = np.concatenate([shared[agree[shared, first]], shared[drawn & agree[shared, second]]])
        found[shared] = True
    assert found.mean() > similarity_join.RECALL - 0.0005
