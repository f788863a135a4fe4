"""Language identification in two steps: the language family, then the language within it.

A multinomial classifier picks the family. Within a family, one linear support vector
machine for each pair of its languages votes. All of them read the same features: how
often each hashed run of one to three characters occurs, as a share of the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import character_ngrams
from strata.llm.linear import bounded_sample, sparse_vector
from strata.llm.memory import bound_batches
from strata.llm.ranks import saved

UNDETERMINED = "und"
NGRAM_SIZES = (1, 2, 3)
HASH_BITS = 13
TRAINING_ROWS_PER_LANGUAGE = 1_000
# The hinge loss has no gradient at its edge, where further steps cost many trials and gain little.
SVM_STEPS = 12
SLICE_ROWS = 500

# Families of common languages by two-letter code. A language that is not listed is a family of its own.
FAMILIES = {
    "af": "germanic", "da": "germanic", "de": "germanic", "en": "germanic", "is": "germanic", "nl": "germanic",
    "no": "germanic", "sv": "germanic",
    "ca": "romance", "es": "romance", "fr": "romance", "gl": "romance", "it": "romance", "pt": "romance",
    "ro": "romance",
    "be": "slavic", "bg": "slavic", "cs": "slavic", "hr": "slavic", "mk": "slavic", "pl": "slavic", "ru": "slavic",
    "sk": "slavic", "sl": "slavic", "sr": "slavic", "uk": "slavic",
    "bn": "indic", "gu": "indic", "hi": "indic", "mr": "indic", "ne": "indic", "pa": "indic", "ur": "indic",
    "et": "uralic", "fi": "uralic", "hu": "uralic",
}


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row for each family, then one for each pair of languages within a family."""

    families: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    intercepts: np.ndarray


def _shares(texts: list[str]) -> pd.DataFrame:
    """Sorted feature numbers of each text and their shares."""
    seen: list[dict[int, float]] = [{} for _ in texts]
    for numbers, grams in character_ngrams(texts, NGRAM_SIZES, HASH_BITS):
        keys, counts = np.unique((numbers << HASH_BITS) | grams, return_counts=True)
        for key, count in zip(keys.tolist(), counts.tolist(), strict=True):
            features = seen[key >> HASH_BITS]
            feature = key & ((1 << HASH_BITS) - 1)
            features[feature] = features.get(feature, 0) + count
    rows = []
    for features in seen:
        total = sum(features.values()) or 1
        order = sorted(features)
        rows.append((order, [features[k] / total for k in order]))
    return pd.DataFrame(rows, columns=["indices", "values"])


def _in_slices(work: Callable[[list[str | None]], pd.DataFrame]):
    """Apply ``work`` to a bounded number of texts at a time."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for first in range(0, len(texts), SLICE_ROWS):
                yield work(texts.iloc[first : first + SLICE_ROWS].tolist())

    return run


def train_language_model(
    documents: DataFrame, families: Mapping[str, str] = FAMILIES, rows_per_language: int = TRAINING_ROWS_PER_LANGUAGE
) -> LanguageModel:
    """Learn from the columns ``doc_id``, ``text`` and ``lang``; rows without text or language are passed over.

    At most about ``rows_per_language`` whole texts of each language are used. Without any
    usable row the model knows no language.
    """
    bound_batches(documents.sparkSession)
    features = F.pandas_udf(_in_slices(_shares), "indices array<int>, values array<double>")
    labelled = documents.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    known = labelled.where(F.col("text").rlike(r"\p{L}"))
    sample = bounded_sample(known, "doc_id", "lang", rows_per_language).select("lang", features("text").alias("f"))
    # Saved first, so that no task runs two Python functions, and two processes, at once.
    sample = saved(sample, "language")
    sample = sample.select("lang", sparse_vector(1 << HASH_BITS, F.col("f.indices"), F.col("f.values")).alias("features"))
    sample = sample.persist()
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    groups: dict[str, list[str]] = {}
    for language in languages:
        groups.setdefault(families.get(language, language), []).append(language)
    members = list(groups.values())
    weights, intercepts = [np.zeros(1 << HASH_BITS)] * len(members), [0.0] * len(members)
    if len(members) > 1:
        label = F.coalesce(*(F.when(F.col("lang").isin(group), float(k)) for k, group in enumerate(members)))
        fitted = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=30).fit(sample.withColumn("label", label))
        weights, intercepts = list(fitted.coefficientMatrix.toArray()), list(fitted.interceptVector.toArray())
    pairs = [pair for group in members for pair in combinations(group, 2)]
    for one, other in pairs:
        rows = sample.where(F.col("lang").isin(one, other)).withColumn("label", (F.col("lang") == one).cast("double"))
        fitted = LinearSVC(regParam=1e-3, maxIter=SVM_STEPS, tol=1e-3).fit(rows)
        weights.append(fitted.coefficients.toArray())
        intercepts.append(fitted.intercept)
    sample.unpersist()
    return LanguageModel(members, pairs, np.array(weights, np.float32), np.array(intercepts, np.float64))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _judge(model: LanguageModel, texts: list[str | None]) -> pd.DataFrame:
    """Language and score of each text."""
    sums = np.zeros((len(texts), len(model.weights)))
    totals = np.zeros(len(texts))
    for numbers, grams in character_ngrams(texts, NGRAM_SIZES, HASH_BITS):
        if len(grams):
            starts = np.flatnonzero(np.diff(numbers, prepend=-1))
            for k, weights in enumerate(model.weights):
                np.add.at(sums[:, k], numbers[starts], np.add.reduceat(weights[grams], starts, dtype=np.float64))
            np.add.at(totals, numbers[starts], np.diff(starts, append=len(grams)))
    margins = sums / np.maximum(totals, 1)[:, None] + model.intercepts
    family = margins[:, : len(model.families)]
    chances = np.exp(family - family.max(axis=1, keepdims=True, initial=-np.inf))
    chances /= chances.sum(axis=1, keepdims=True)
    languages = [language for group in model.families for language in group]
    points = np.zeros((len(texts), len(languages)))
    for k, (one, other) in enumerate(model.pairs):
        wins = _sigmoid(2 * margins[:, len(model.families) + k])
        # A vote counts one; the strength of the votes settles ties.
        for language, share in ((one, wins), (other, 1 - wins)):
            points[:, languages.index(language)] += (share > 0.5) + share / (2 * len(languages))
    picked, scores = [], []
    for k, text in enumerate(texts):
        if not languages or text is None or not any(map(str.isalpha, text)):
            picked.append(UNDETERMINED)
            scores.append(0.0)
            continue
        group = model.families[int(chances[k].argmax())]
        best = max(group, key=lambda language: (points[k, languages.index(language)], language))
        duels = [
            float(_sigmoid(2 * margins[k, len(model.families) + n] * (1 if best == one else -1)))
            for n, (one, other) in enumerate(model.pairs)
            if best in (one, other)
        ]
        picked.append(best)
        scores.append(float(chances[k].max()) * (min(duels) if duels else 1.0))
    return pd.DataFrame({"lang_pred": picked, "score": scores})


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to documents, replacing columns of these names.

    The whole ``text`` is read. A text that is null or has no letter gets ``und`` and score 0.
    Rows are neither merged nor dropped; repeated rows get equal results.
    """
    bound_batches(documents.sparkSession)
    shipped = documents.sparkSession.sparkContext.broadcast(model)

    judge = F.pandas_udf(_in_slices(lambda texts: _judge(shipped.value, texts)), "lang_pred string, score double")
    # Else a filter by the language moves below the column, and each task judges every text twice, in two processes.
    judge = judge.asNondeterministic()
    judged = documents.withColumn("_judged", judge("text"))
    return judged.withColumns({c: F.col(f"_judged.{c}") for c in ("lang_pred", "score")}).drop("_judged")
