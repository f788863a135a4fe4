"""Finding benchmark items inside documents: MinHash containment search, then an exact check.

An item is the set of its five-word shingles, or one shingle if it is shorter. The smallest hashes of the set are a random
draw from it, so if a document holds a share c of an item, each of them is in the document
with probability c, however long the document is. Items are partitioned by size: those of up
to ``SKETCH`` shingles are sought by all of their hashes, larger ones by the ``SKETCH`` smallest. A document that
has one of them is a candidate, and its share of the item's shingles is then counted
exactly. All steps are SQL expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.ranks import saved
from strata.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# At a containment of 0.8 an item goes unseen with probability 0.2 ** SKETCH.
SKETCH = 12
# Sketch rows up to this number go to every task (some 40 MB); more are joined by a shuffle.
SHIPPED_SKETCHES = 1_000_000


def _words(text: Column) -> Column:
    """Runs of letters and digits, lower-cased."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def shingles(text: Column, lengths: Sequence[int] = (SHINGLE_WORDS,)) -> Column:
    """Hashes of each run of five words, or of the given numbers of words; null or shorter texts have none."""
    none = F.array().cast("array<bigint>")

    def hashed(found: Column, length: int) -> Column:
        starts = F.sequence(F.lit(0), F.size(found) - length)
        runs = F.transform(starts, lambda i: F.xxhash64(*(found[i + k] for k in range(length))))
        return F.when(F.size(found) >= length, runs).otherwise(none)

    # One pass over the words, bound to a name by the outer function so that they are split once.
    each = F.transform(F.array(_words(text)), lambda found: F.concat(*(hashed(found, length) for length in lengths)))
    return F.coalesce(each[0], none)


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Pairs of document and benchmark item of which the document holds at least the given share.

    Reads ``doc_id`` and ``text``, and ``item_id`` and ``text``. Returns ``doc_id``,
    ``item_id`` and ``containment`` (distinct shingles of the item in the whole document, as a
    share), once for each pair of ids. An item of fewer than five words is a single shingle: it
    is found where all its words stand in a row. Items without words are found nowhere.
    """
    length = F.least(F.size(_words(F.col("text"))), F.lit(SHINGLE_WORDS))
    items = benchmark.where("text is not null").select("item_id", "text", length.alias("length"))
    whole = F.coalesce(*(F.when(F.col("length") == n, shingles(F.col("text"), [n])) for n in range(1, SHINGLE_WORDS + 1)))
    items = saved(items.where("length > 0").select("item_id", "length", F.array_distinct(whole).alias("item_shingles")), "benchmark")
    lengths = sorted(row.length for row in items.select("length").distinct().collect()) or [SHINGLE_WORDS]
    items = items.drop("length")
    smallest = F.when(F.size("item_shingles") <= SKETCH, F.col("item_shingles")).otherwise(
        F.slice(F.sort_array("item_shingles"), 1, SKETCH)
    )
    sketches = items.select("item_id", F.explode(smallest).alias("shingle")).distinct()
    documents = documents.select("doc_id", "text")
    probes = documents.select("doc_id", F.explode(shingles(F.col("text"), lengths)).alias("shingle"))
    candidates = probes.join(broadcast_if_small(sketches, SHIPPED_SKETCHES), "shingle").select("doc_id", "item_id")
    candidates = saved(candidates.distinct(), "candidates")
    held = documents.join(candidates.select("doc_id").distinct(), "doc_id").select(
        "doc_id", F.array_distinct(shingles(F.col("text"), lengths)).alias("shingles")
    )
    shared = F.size(F.array_intersect("item_shingles", "shingles")) / F.size("item_shingles")
    checked = held.join(candidates, "doc_id").join(items, "item_id").select("doc_id", "item_id", shared.alias("containment"))
    return checked.where(F.col("containment") >= containment).groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Documents that hold no benchmark item, with all their columns.

    Each row is judged by its own text, also if it has no ``doc_id`` or shares it with others.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row"))
    rows = saved(rows, "numbered")
    found = find_benchmark_items(rows.select(F.col("number").alias("doc_id"), "row.text"), benchmark, containment)
    return rows.join(found.select(F.col("doc_id").alias("number")).distinct(), "number", "left_anti").select("row.*")
