"""Scores, votes and fingerprints equal those that plain loops give for the same model or lexicon."""

from __future__ import annotations

import math
import random
import re
from functools import cache
from itertools import combinations

import pytest

from strata.llm import fingerprints, language, toxicity
from strata.llm.arrays import BLOCK_CHARS, character_ngrams, word_hashes

# Made-up words; the first two languages and the last two are families.
WORDS = {
    "en": "the and with from which their would".split(),
    "de": "der und nicht eine werden durch über".split(),
    "es": "los las una para con está gente".split(),
    "fr": "les des une dans pour être gens".split(),
}
INSULT = "blorknurgle"


def texts_of(lang: str, count: int, words: int = 30) -> list[str]:
    rng = random.Random(lang)
    return [" ".join(rng.choices(WORDS[lang], k=words)) for _ in range(count)]


def grams(text: str, sizes: tuple[int, ...], bits: int) -> list[int]:
    """The number of each run of characters, each run hashed on its own."""

    @cache
    def number(run: str) -> int:
        return next(int(found[0]) for _, found in character_ngrams([run], (len(run),), bits))

    text = "".join(c if c.isalpha() else " " for c in text.lower())
    return [number(text[k : k + size]) for size in sizes for k in range(len(text) - size + 1)]


def sigmoid(x: float) -> float:
    return 1 / (1 + math.exp(-x))


@pytest.fixture(scope="module")
def long_text() -> str:
    text = " ".join(texts_of("en", 900))
    assert len(text) > BLOCK_CHARS
    return text


def test_toxicity_scores(spark, long_text):
    texts = [f"{text} {INSULT}" if k % 3 == 0 else text for k, text in enumerate(texts_of("en", 90))]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(90)], "doc_id long, toxic int")
    model = toxicity.train_toxicity_model(documents, labels)
    asked = [texts[0], texts[1], "", "Blork, nurgle!", f"{long_text} {INSULT}", long_text]
    scored = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(asked)), "k int, text string"), model)
    found = {row.k: row.score for row in scored.collect()}
    for k, text in enumerate(asked):
        features = set(grams(text, toxicity.NGRAM_SIZES, toxicity.HASH_BITS))
        margin = model.intercept + sum(float(model.weights[feature]) for feature in features)
        assert found[k] == pytest.approx(sigmoid(margin), abs=1e-5)
    assert found[4] > 0.3 > found[5]
    assert toxicity.score_toxicity(documents.where("false"), model).count() == 0


def test_language_votes(spark, long_text):
    rows = [(text, lang) for lang in WORDS for text in texts_of(lang, 40)]
    documents = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "doc_id long, text string, lang string")
    model = language.train_language_model(documents)
    asked = [rows[k][0] for k in range(0, 160, 20)] + ["gente und gens", "x", long_text]
    judged = language.identify_language(spark.createDataFrame(list(enumerate(asked)), "k int, text string"), model)
    found = {row.k: row for row in judged.collect()}
    for k, text in enumerate(asked):
        features = grams(text, language.NGRAM_SIZES, language.HASH_BITS)
        margins = [
            sum(float(weights[feature]) for feature in features) / len(features) + intercept
            for weights, intercept in zip(model.weights, model.intercepts)
        ]
        family = max(range(2), key=lambda n: margins[n])
        ((duel, (one, other)),) = ((n, pair) for n, pair in enumerate(model.pairs) if pair[0] in model.families[family])
        margin = margins[2 + duel]
        assert found[k].lang_pred == (one if margin > 0 else other)
        chance = sigmoid(margins[family] - margins[1 - family])
        assert found[k].score == pytest.approx(chance * sigmoid(2 * abs(margin)), abs=1e-3)


def test_fingerprints_hash_the_terms_of_each_subset(spark):
    rng = random.Random(5)
    terms = [f"t{k}" for k in range(400)]
    texts = [" ".join(rng.choices(terms, k=60)) for _ in range(60)]
    texts[1] = f"{texts[0]} {rng.choice(terms)}".upper()
    documents = spark.createDataFrame([(text,) for text in texts], "text string")
    lexicon = fingerprints.build_lexicon(documents)
    numbers = {int(term): n for n, term in enumerate(lexicon.terms)}
    asked = texts[:6]
    own = []
    for text in asked:
        subsets = [set() for _ in range(fingerprints.SUBSETS)]
        for word in re.findall(r"\w+", text.lower()):
            number = numbers.get(int(word_hashes([word])[0][0]))
            if number is not None:
                for subset in lexicon.subsets[lexicon.bounds[number] : lexicon.bounds[number + 1]]:
                    subsets[subset].add(word)
        own.append(subsets)
    rows = spark.createDataFrame([(text,) for text in asked], "text string")
    found = {row.text: row.print for row in rows.select("text", fingerprints.fingerprint(rows, lexicon).alias("print")).collect()}
    prints = [re.findall("....", found[text]) for text in asked]
    assert any(any(subsets) for subsets in own)
    for subsets, hashes in zip(own, prints):
        assert [h == fingerprints.EMPTY for h in hashes] == [not terms for terms in subsets]
    for one, other in combinations(range(len(asked)), 2):
        assert [a == b for a, b in zip(prints[one], prints[other])] == [a == b for a, b in zip(own[one], own[other])]
