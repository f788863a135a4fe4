from __future__ import annotations

import random
import re

import numpy as np

from strata.llm import arrays
from strata.llm.fingerprints import build_lexicon, fingerprint, likeness


def test_words_are_those_of_a_plain_parser(monkeypatch):
    monkeypatch.setattr(arrays, "BLOCK_CHARS", 40)
    texts = ["The the THE, end.", None, "", "über-Straße 12 x2", "!?", "long " * 50 + "unbroken" * 20, "the end"]
    hashes, bounds = arrays.word_hashes(texts)
    found = [hashes[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    words = [re.findall(r"[^\W_]+", (text or "").lower()) for text in texts]
    assert [len(x) for x in found] == [len(x) for x in words]
    names = {}
    for own, hashed in zip(words, found, strict=True):
        for word, value in zip(own, hashed, strict=True):
            assert names.setdefault(word, value) == value
    assert len(set(names.values())) == len(names)


def test_ngrams_stay_within_their_text():
    grams = {}
    for numbers, found in arrays.character_ngrams(["ab", "", "abc", None, "AB"], (2, 3), 30):
        for number, gram in zip(numbers.tolist(), found.tolist(), strict=True):
            grams.setdefault(number, []).append(gram)
    assert {k: len(v) for k, v in grams.items()} == {0: 1, 2: 3, 4: 1}
    assert grams[0] == grams[4] and grams[0][0] in grams[2]


def test_likeness_falls_with_edits(spark):
    rng = random.Random(2)
    words = [f"t{k}" for k in range(3000)]
    base = [rng.choices(words, k=200) for _ in range(300)]
    rows = []
    for k, text in enumerate(base):
        near = [*text[:190], *rng.choices(words, k=10)]
        rng.shuffle(near)
        rows.append((k, " ".join(text), " ".join(near), " ".join(base[k - 1]), " ".join(reversed(text)).upper()))
    docs = spark.createDataFrame(rows, "doc_id long, text string, near string, other string, same string")
    lexicon = build_lexicon(docs)
    assert 0 < len(lexicon.terms) <= 3000
    prints = docs.select(*(fingerprint(docs, lexicon, c).alias(c) for c in ("text", "near", "other", "same")))
    found = prints.select(*(likeness(prints.text, prints[c]).alias(c) for c in ("near", "other", "same"))).toPandas()
    assert (found.same == 1).all()
    assert found.near.mean() > 0.4 > 0.1 > found.other.mean()


def test_lexicon_keeps_the_band(spark):
    rows = [(" ".join(["all", *(["half"] if k % 2 else []), f"only{k}"]),) for k in range(100)]
    lexicon = build_lexicon(spark.createDataFrame(rows, "text string"), 0.5, 4.0)
    half, _ = arrays.word_hashes(["half"])
    assert np.array_equal(lexicon.terms, half)


def test_odd_texts_and_an_empty_corpus(spark):
    docs = spark.createDataFrame([(None,), ("",), ("!",), ("rare words",), ("rare words",)], "text string")
    lexicon = build_lexicon(docs.where("false"))
    prints = [row[0] for row in docs.select(fingerprint(docs, lexicon)).collect()]
    assert prints[0] == prints[1] == prints[2] != prints[3] == prints[4]
