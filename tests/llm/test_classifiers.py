"""Language and toxicity classifiers on small made-up texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from strata.llm.language import UNDETERMINED, identify_language, train_language_model
from strata.llm.linear import bounded_sample, held_out
from strata.llm.toxicity import score_toxicity, train_toxicity_model

# Made-up vocabularies; the insult stands in for real ones.
WORDS = {
    "en": "the and with from which their would about there people other".split(),
    "de": "der und nicht eine werden durch zwischen schon wieder über leute".split(),
    "fr": "les des une dans pour avec être cette leurs où gens".split(),
    "es": "los las una para con está más pero gente donde".split(),
}
INSULT = "blorknurgle"
DOCUMENTS = "doc_id long, text string, lang string, lang_pred string"


def sentence(language: str, seed: int, words: int = 30) -> str:
    return " ".join(random.Random(seed).choices(WORDS[language], k=words))


@pytest.fixture(scope="module")
def languages(spark):
    rows = [(k, sentence(lang, k), lang, "x") for k, lang in enumerate(sorted(WORDS) * 30)]
    odd = [(900, None, "en", None), (901, "", "de", None), (902, "123 !?", "fr", None), (None, sentence("en", 1), None, None)]
    return spark.createDataFrame(rows + odd, DOCUMENTS)


def test_languages_of_held_out_texts(spark, languages):
    model = train_language_model(languages.where(~held_out(F.col("doc_id"))))
    assert {frozenset(group) for group in model.families} == {frozenset({"en", "de"}), frozenset({"fr", "es"})}
    found = identify_language(languages, model)
    assert found.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    rows = found.where(held_out(F.col("doc_id")) & (F.col("doc_id") < 900)).collect()
    assert len(rows) > 10
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.95 * len(rows)
    odd = {row.doc_id: row for row in found.where("doc_id >= 900").collect()}
    assert {row.lang_pred for row in odd.values()} == {UNDETERMINED}
    assert {row.score for row in odd.values()} == {0.0}


def test_language_without_training_rows(spark, languages):
    model = train_language_model(languages.where("false"))
    assert {r.lang_pred for r in identify_language(languages, model).collect()} == {UNDETERMINED}
    assert identify_language(languages.where("false"), model).count() == 0


def test_texts_are_judged_once_if_filtered_by_language(languages, capsys):
    model = train_language_model(languages.where("lang = 'en'"))
    identify_language(languages, model).where("lang_pred != 'und'").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_one_language_needs_no_choice(spark, languages):
    model = train_language_model(languages.where("lang = 'en'"))
    assert identify_language(languages.where("doc_id = 1"), model).first().lang_pred == "en"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = []
    for k in range(240):
        text = sentence("en", k, 400 if k % 20 == 0 else 25)
        rows.append((k, f"{text} {INSULT} {text}" if k % 4 == 0 else text, int(k % 4 == 0)))
    documents = spark.createDataFrame([(k, text, "x") for k, text, _ in rows] + [(900, None, "x"), (901, "", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(k, toxic) for k, _, toxic in rows] + [(902, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    return documents, labels


def test_insults_are_found_in_short_and_long_texts(labelled):
    documents, labels = labelled
    model = train_toxicity_model(documents, labels.where(~held_out(F.col("doc_id"))))
    rows = {row.doc_id: row for row in score_toxicity(documents, model).collect()}
    assert all(rows[k].predicted == int(k % 4 == 0) for k in range(240))
    assert all(0 <= row.score <= 1 for row in rows.values())
    assert rows[900].score == rows[901].score < 0.3


def test_toxicity_of_one_class_or_none(labelled):
    documents, labels = labelled
    for part, score in ((labels.where("toxic = 0"), 0.0), (labels.where("toxic = 1"), 1.0), (labels.where("false"), 0.0)):
        found = score_toxicity(documents, train_toxicity_model(documents, part)).first().score
        assert abs(found - score) < 1e-6


def test_sample_is_bounded_for_each_value(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") < 100, "few").otherwise("many").alias("kind"))
    counts = {row.kind: row["count"] for row in bounded_sample(rows, "id", "kind", 500).groupBy("kind").count().collect()}
    assert counts["few"] == 100
    assert 400 < counts["many"] < 600
