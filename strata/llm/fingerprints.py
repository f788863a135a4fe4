"""I-Match fingerprints: hashes of the terms that tell documents apart.

Terms in most documents say nothing about one of them, and terms in hardly any are noise.
A lexicon keeps those whose inverse document frequency lies in a band. A document's
fingerprint hashes its sorted distinct terms from the lexicon, once for each of several
randomised subsets of the lexicon. An edit changes only the hashes of the subsets that hold a
changed term, so the share of equal hashes tells how alike two documents are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import mix, word_hashes
from strata.llm.memory import bound_batches

# Band of log(documents / documents with the term). Its upper end bounds the lexicon: all documents
# together hold at most (mean distinct terms) * e**HIGHEST_IDF terms of that frequency.
LOWEST_IDF = 1.5
HIGHEST_IDF = 8.0
# Subsets hold these shares of the lexicon, so that long and short documents both have some
# subsets in which they have just a few terms.
SUBSET_SHARES = (1 / 8, 1 / 32, 1 / 128, 1 / 512)
SUBSETS_PER_SHARE = 16
SUBSETS = len(SUBSET_SHARES) * SUBSETS_PER_SHARE
# Texts worked on at a time, which bounds the memory of a task.
SLICE_ROWS = 256
HASH_DIGITS = 4
EMPTY = "0" * HASH_DIGITS


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of the terms in the band; term i is in subsets ``subsets[bounds[i]:bounds[i + 1]]``."""

    terms: np.ndarray
    bounds: np.ndarray
    subsets: np.ndarray


def _with_subsets(terms: np.ndarray) -> Lexicon:
    """Draw the subsets by a hash of term and subset, so they are the same in every run."""
    owners, subsets = [], []
    for subset in range(SUBSETS):
        drawn = mix(terms ^ mix(np.array([subset + 1], np.uint64)))
        share = SUBSET_SHARES[subset // SUBSETS_PER_SHARE]
        inside = np.flatnonzero(drawn < np.uint64(int(share * (1 << 64))))
        owners.append(inside)
        subsets.append(np.full(len(inside), subset))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    bounds = np.searchsorted(owner[order], np.arange(len(terms) + 1))
    return Lexicon(terms, bounds, np.concatenate(subsets)[order])


def build_lexicon(documents: DataFrame, lowest_idf: float = LOWEST_IDF, highest_idf: float = HIGHEST_IDF) -> Lexicon:
    """Count in how many whole texts each term occurs and keep the terms in the band."""
    bound_batches(documents.sparkSession)

    def distinct_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Counts of many texts at a time: fewer rows to shuffle than one for each text and term.
        for batch in batches:
            distinct = []
            for first in range(0, len(batch), SLICE_ROWS):
                hashes, bounds = word_hashes(batch["text"].iloc[first : first + SLICE_ROWS].tolist())
                distinct += [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            terms, counts = np.unique(np.concatenate(distinct or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pd.DataFrame({"term": terms.view(np.int64), "texts": counts})

    total = documents.count()
    counts = documents.select("text").mapInPandas(distinct_terms, "term long, texts long").groupBy("term").agg(
        F.sum("texts").alias("texts")
    )
    idf = F.log(F.lit(float(max(total, 1))) / F.col("texts"))
    kept = counts.where(idf.between(lowest_idf, highest_idf)).select("term").toPandas()
    terms = np.sort(kept["term"].to_numpy(np.int64).view(np.uint64))
    return _with_subsets(terms)


def _fingerprints(lexicon: Lexicon, texts: list[str | None]) -> list[str]:
    """Fingerprint of each text: four hexadecimal digits for each subset, all 0 if no term is in it."""
    hashes, bounds = word_hashes(texts)
    table = np.zeros(len(texts) * SUBSETS, np.uint64)
    if len(lexicon.terms):
        numbers = np.repeat(np.arange(len(texts)), np.diff(bounds))
        at = np.minimum(np.searchsorted(lexicon.terms, hashes), len(lexicon.terms) - 1)
        known = lexicon.terms[at] == hashes
        # Distinct terms of each text in order, then a row for each subset that a term is in.
        distinct = np.unique(numbers[known] * len(lexicon.terms) + at[known])
        numbers, at = np.divmod(distinct, len(lexicon.terms))
        counts = lexicon.bounds[at + 1] - lexicon.bounds[at]
        row = np.repeat(np.arange(len(at)), counts)
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        slot = numbers[row] * SUBSETS + lexicon.subsets[lexicon.bounds[at][row] + within]
        # A sum of scrambled terms is a hash of their sorted list.
        scrambled = (mix(lexicon.terms[at]) >> np.uint64(24)).astype(np.float64) + 1
        sums = np.bincount(slot, scrambled[row], len(table))
        table = np.where(sums > 0, mix(sums.astype(np.uint64)) % np.uint64(0xFFFF) + np.uint64(1), np.uint64(0))
    table = table.reshape(len(texts), SUBSETS).astype(">u2")
    for number in np.flatnonzero(~table.any(axis=1)):
        # No term in any subset: all of the text's terms together stand for it.
        distinct = np.unique(hashes[bounds[number] : bounds[number + 1]])
        total = mix(distinct.sum(dtype=np.uint64, keepdims=True) + np.arange(SUBSETS, dtype=np.uint64))
        table[number] = total % np.uint64(0xFFFF) + np.uint64(1)
    return [row.tobytes().hex() for row in table]


def fingerprint(documents: DataFrame, lexicon: Lexicon, text: str = "text") -> Column:
    """String column with the fingerprint of the whole text; null counts as empty. Equal texts have equal ones."""
    shipped = documents.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("string")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for first in range(0, len(texts), SLICE_ROWS):
                yield pd.Series(_fingerprints(shipped.value, texts.iloc[first : first + SLICE_ROWS].tolist()), dtype=object)

    return fingerprints(F.col(text))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal hashes among those subsets in which either document has terms; 1 for equal fingerprints."""
    slots = F.sequence(F.lit(0), F.lit(SUBSETS - 1))

    def part(value: Column, slot: Column) -> Column:
        return F.substring(value, slot * HASH_DIGITS + 1, F.lit(HASH_DIGITS))

    used = F.filter(slots, lambda i: (part(one, i) != EMPTY) | (part(other, i) != EMPTY))
    equal = F.filter(used, lambda i: part(one, i) == part(other, i))
    return F.when(one == other, 1.0).otherwise(F.coalesce(F.try_divide(F.size(equal), F.size(used)), F.lit(0.0)))
