"""Toxicity scores from a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

Each hashed n-gram that occurs in a text counts once, however often it occurs, so an
insult weighs as much in a long text as in a short one. Its value is the logarithm of how
much more often toxic training texts hold it than clean ones; a logistic regression then
learns a weight for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import character_ngrams
from strata.llm.linear import bounded_sample, sparse_vector
from strata.llm.memory import bound_batches
from strata.llm.ranks import saved

NGRAM_SIZES = (4, 5)
HASH_BITS = 20
TRAINING_ROWS_PER_CLASS = 8_000
# An n-gram is a feature if it occurs in this many training texts and its ratio is this far from even.
LEAST_TEXTS = 5
LEAST_RATIO = 1.0
THRESHOLD = 0.3
# Texts worked on at a time, which bounds the memory of a task.
SLICE_ROWS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` holds ratio times learned weight for each hashed n-gram, 0 for those that are no feature."""

    weights: np.ndarray
    intercept: float


def _distinct(texts: list[str | None], wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(text numbers, n-grams) of the distinct n-grams of each text; of the wanted ones only, if given."""
    found = [np.zeros(0, np.int64)]
    for numbers, grams in character_ngrams(texts, NGRAM_SIZES, HASH_BITS):
        if wanted is not None:
            keep = wanted[grams]
            numbers, grams = numbers[keep], grams[keep]
        found.append(np.unique((numbers << HASH_BITS) | grams))
    keys = np.unique(np.concatenate(found))
    return keys >> HASH_BITS, keys & ((1 << HASH_BITS) - 1)


def _ngram_sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        for first in range(0, len(texts), SLICE_ROWS):
            group = texts.iloc[first : first + SLICE_ROWS].tolist()
            numbers, grams = _distinct(group)
            sets = np.split(grams.astype(np.int32), np.searchsorted(numbers, np.arange(1, len(group))))
            yield pd.Series(sets, dtype=object)


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, rows_per_class: int = TRAINING_ROWS_PER_CLASS
) -> ToxicityModel:
    """Learn from the ``text`` of documents whose ``doc_id`` has a label ``toxic`` of 0 or 1.

    At most about ``rows_per_class`` whole texts of each class are used, and the intercept is
    set back to the share of toxic rows among all labelled ones. With rows of one class
    or none, every text scores that class's share (0 without rows).
    """
    bound_batches(documents.sparkSession)
    labelled = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)")
    sizes = {row.toxic: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        share = float(next(iter(sizes), 0))
        return ToxicityModel(np.zeros(1 << HASH_BITS, np.float32), 30.0 * (2 * share - 1))
    # The bounded draw of labels goes to the texts, which stay where they are.
    drawn = F.broadcast(bounded_sample(labelled, "doc_id", "toxic", rows_per_class))
    sample = documents.select("doc_id", "text").join(drawn, "doc_id").where("text is not null")
    sample = sample.select("toxic", F.pandas_udf(_ngram_sets, "array<int>")("text").alias("grams"))
    # Saved at each step, so that no task runs two Python functions, and two processes, at once.
    sample = saved(sample, "toxicity")
    counts = (
        sample.select("toxic", F.explode("grams").alias("gram"))
        .groupBy("gram")
        .agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts"))
        .where(F.col("texts") >= LEAST_TEXTS)
        .toPandas()
    )
    toxic, clean = counts.toxic + 1.0, counts.texts - counts.toxic + 1.0
    sampled = {row.toxic: row["count"] for row in sample.groupBy("toxic").count().collect()}
    ratio = np.log((toxic / sampled.get(1, 1)) / (clean / sampled.get(0, 1))).to_numpy()
    kept = np.abs(ratio) >= LEAST_RATIO
    grams, ratio = counts.gram.to_numpy()[kept], ratio[kept]
    order = np.argsort(grams)
    grams, ratio = grams[order], ratio[order]
    features = sample.sparkSession.sparkContext.broadcast((grams, ratio))

    @F.pandas_udf("indices array<int>, values array<double>")
    def scaled(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names, ratios = features.value
        for sets in batches:
            for first in range(0, len(sets), SLICE_ROWS):
                at = [np.flatnonzero(np.isin(names, found, assume_unique=True)) for found in sets.iloc[first : first + SLICE_ROWS]]
                yield pd.DataFrame({"indices": [x.astype(np.int32) for x in at], "values": [ratios[x] for x in at]})

    weights = np.zeros(1 << HASH_BITS, np.float32)
    intercept = 0.0
    if len(grams):
        rows = saved(sample.select("toxic", scaled("grams").alias("f")), "toxicity")
        vector = sparse_vector(len(grams), F.col("f.indices"), F.col("f.values"))
        rows = rows.select(F.col("toxic").cast("double").alias("label"), vector.alias("features")).persist()
        fitted = LogisticRegression(regParam=1e-3, maxIter=60, standardization=False).fit(rows)
        weights[grams] = fitted.coefficients.toArray() * ratio
        intercept = fitted.intercept
        rows.unpersist()
    odds = np.log(sizes[1] / sizes[0]) - np.log(sampled.get(1, 1) / sampled.get(0, 1))
    return ToxicityModel(weights, float(intercept + odds))


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 at the threshold or above), replacing columns of these names.

    The whole ``text`` is read. A null or empty text has no n-grams and gets the score of
    the intercept. Rows are neither merged nor dropped; repeated rows get equal scores.
    """
    bound_batches(documents.sparkSession)
    shipped = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, intercept = shipped.value.weights, shipped.value.intercept
        wanted = weights != 0
        for texts in batches:
            for first in range(0, len(texts), SLICE_ROWS):
                group = texts.iloc[first : first + SLICE_ROWS].tolist()
                numbers, grams = _distinct(group, wanted)
                margins = intercept + np.bincount(numbers, weights[grams], len(group))
                yield pd.Series(1 / (1 + np.exp(-np.clip(margins, -500, 500))))

    return documents.withColumn("score", score("text")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
