"""Near-duplicate texts by a chosen-path similarity join on word shingles.

A text is the set of its five-word shingles, and two texts are linked if the Jaccard
similarity of their sets reaches a threshold. Texts with equal sets are one from the start.
The join splits all sets recursively: each bucket draws shingles by random hash orders, and
the sets whose first shingle in an order is the same go on into one bucket. Similar sets
stay together often, others part soon. Small buckets are compared by brute force; a bucket
that splitting no longer shrinks is a dense group of copies and is compared in blocks by many
tasks. Runs with new orders are added until a pair at the threshold is found with the target
probability at the depth that the splitting reached.

No list of pairs is ever written: a task counts the links of each text, leaving those that an
earlier bucket of the same two texts counts, and reports which texts hang together.
"""

from __future__ import annotations

import bisect
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.arrays import mix, shingle_hashes, word_hashes
from strata.llm.memory import bound_batches
from strata.llm.ranks import saved, with_positions
from strata.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
# Hash orders that each bucket draws from, and the chance that it draws a second one.
ORDERS = 64
SECOND_DRAW = 0.25
SMALL_BUCKET = 256
# Texts that share just one passage part in the first splits, before any sets are moved.
LEAST_DEPTH = 3
# A bucket that keeps this share of the one it came from is dense.
DENSE_SHARE = 0.7
FIRST_RUNS = 9
# Up to so many texts in buckets (some 40 MB of ids) are looked up where the documents lie.
SHIPPED_MEMBERS = 200_000
VOCABULARY_STEP = 4096
SLICE_ROWS = 500


def _sets(texts: list[str | None]) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    for first in range(0, len(texts), 100):
        words, bounds = word_hashes(texts[first : first + 100])
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            yield np.unique(shingle_hashes(words[start:end], SHINGLE_WORDS))


def _sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """A key that equal sets share, and the first shingle of the set in each hash order."""
    orders = mix(np.arange(1, ORDERS + 1, dtype=np.uint64))
    for texts in batches:
        rows = []
        for text, found in zip(texts, _sets(texts.tolist()), strict=True):
            if not len(found):
                rows.append((hashlib.sha256((text or "").encode()).hexdigest(), None))
                continue
            sums = (found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64))
            firsts = [int(mix(found ^ order).min() >> np.uint64(33)) for order in orders]
            rows.append((f"{len(found)} {sums[0]:x} {sums[1]:x}", firsts))
        yield pd.DataFrame(rows, columns=["set_key", "firsts"])


def _packed_set(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The set as sorted 32-bit hashes."""
    for texts in batches:
        for first in range(0, len(texts), SLICE_ROWS):
            found = _sets(texts.iloc[first : first + SLICE_ROWS].tolist())
            yield pd.Series([np.unique(s.astype(np.uint32)).tobytes() for s in found], dtype=object)


def runs_needed(depth: int, similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Runs after which a pair at the threshold has shared a bucket of this depth with probability ``recall``.

    All runs draw from the same hash orders, so a pair that agrees in few of them is missed more
    often in every run. The chance of a miss is averaged over the number of orders that a pair agrees in.
    """
    agreed = np.arange(ORDERS + 1)
    weights = np.array([math.comb(ORDERS, k) * similarity**k * (1 - similarity) ** (ORDERS - k) for k in agreed.tolist()])
    if weights[0] >= 1 - recall:
        raise ValueError(f"{ORDERS} hash orders are too few for a recall of {recall} at a similarity of {similarity}")
    one, both = agreed / ORDERS, agreed * (agreed - 1) / (ORDERS * (ORDERS - 1))
    found = np.ones(ORDERS + 1)
    for _ in range(depth):
        found = (1 + SECOND_DRAW) * one * found - SECOND_DRAW * both * found**2
    return bisect.bisect_left(range(2**40), True, lo=1, key=lambda runs: weights @ (1 - found) ** runs <= 1 - recall)


def _split(nodes: DataFrame) -> DataFrame:
    """Send the sets of each bucket on by the hash orders that the bucket draws."""
    draw = F.xxhash64("bucket", F.lit("draw"))
    first = F.pmod(draw, F.lit(ORDERS)).cast("int")
    second = F.pmod(first + 1 + F.pmod(F.shiftright(draw, 20), F.lit(ORDERS - 1)), F.lit(ORDERS)).cast("int")
    drawn = F.pmod(F.shiftright(draw, 40), F.lit(1000)) < 1000 * SECOND_DRAW
    orders = F.when(drawn, F.array(first, second)).otherwise(F.array(first))
    split = nodes.withColumn("order", F.explode(orders))
    return split.withColumn("bucket", F.xxhash64("bucket", "order", F.get("firsts", F.col("order")))).drop("order")


def _find_buckets(sketches: DataFrame, runs: range) -> tuple[DataFrame, int]:
    """Buckets to compare, as rows (bucket, size, members, id), and the depth that was reached."""
    starts = F.explode(F.array(*(F.xxhash64(F.lit(run)) for run in runs)))
    nodes = sketches.select("id", "firsts", starts.alias("bucket"), F.lit(None).cast("long").alias("parent_size"))
    done, depth = None, 0
    while True:
        depth += 1
        children = saved(_split(nodes).select("id", "bucket", "parent_size"), "buckets")
        sizes = children.groupBy("bucket").agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("id")).alias("members"))
        placed = saved(children.join(sizes.where("size > 1"), "bucket"), "buckets")
        ends = (F.col("size") <= SMALL_BUCKET) | (F.col("size") >= DENSE_SHARE * F.col("parent_size"))
        ends = F.coalesce(ends, F.lit(False)) & F.lit(depth >= LEAST_DEPTH)
        ready = placed.where(ends).select("bucket", "size", "members", "id")
        done = ready if done is None else done.unionByName(ready)
        large = placed.where(~ends)
        if large.isEmpty():
            return done, depth
        nodes = large.select("id", "bucket", F.col("size").alias("parent_size")).join(sketches, "id")


def _shared_shingles(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of left and right sets, over a bounded part of the vocabulary at a time."""
    counts = np.zeros((len(left), len(right)), np.float32)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(uses > 1) - 1
    repeated = uses[column] > 1
    row, column = row[repeated], number[column[repeated]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, VOCABULARY_STEP):
        a, b = np.searchsorted(column, (start, start + VOCABULARY_STEP))
        table = np.zeros((len(sets), min(VOCABULARY_STEP, int(column[-1]) + 1 - start)), np.float32)
        table[row[a:b], column[a:b] - start] = 1
        counts += table[left] @ table[right].T
    return counts


def _compare(bucket: int, members: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links within one bucket, or between two blocks of it: (id, root, links) of each linked text."""
    members = members.drop_duplicates("id")
    ids, blocks = members["id"].to_numpy(), members["block"].to_numpy()
    sets = [np.frombuffer(s, np.uint32) for s in members["set"]]
    sizes = np.array([len(s) for s in sets], np.float32)
    within = members["low"].iloc[0] == members["high"].iloc[0]
    left = np.flatnonzero(blocks == members["low"].iloc[0])
    right = left if within else np.flatnonzero(blocks == members["high"].iloc[0])
    both = _shared_shingles(sets, left, right)
    linked = both >= similarity * (sizes[left][:, None] + sizes[right] - both) - 1e-3
    if within:
        np.fill_diagonal(linked, False)
    if not linked.any():
        return pd.DataFrame({"id": ids[:0], "root": ids[:0], "links": ids[:0]})
    # Leave links to the first bucket that both texts are in.
    earlier = [np.sort(b[b < bucket]) for b in members["buckets"]]
    new = linked
    if any(map(len, earlier)):
        new = linked & (_shared_shingles(earlier, left, right) == 0)
    links, roots = np.zeros(len(ids), np.int64), ids.copy()
    links[left] += new.sum(axis=1)
    if not within:
        links[right] += new.sum(axis=0)
    largest = np.iinfo(np.int64).max
    while True:
        before = roots.copy()
        roots[left] = np.minimum(roots[left], np.where(linked, roots[right], largest).min(axis=1))
        roots[right] = np.minimum(roots[right], np.where(linked, roots[left][:, None], largest).min(axis=0))
        if (roots == before).all():
            break
    found = np.zeros(len(ids), bool)
    found[left] |= linked.any(axis=1)
    found[right] |= linked.any(axis=0)
    return pd.DataFrame({"id": ids[found], "root": roots[found], "links": links[found]})


def _compare_buckets(documents: DataFrame, buckets: DataFrame, similarity: float) -> DataFrame:
    """Compare the sets in all buckets; rows (id, root, links) of each linked text and bucket."""
    # Runs often give the same bucket again; one of those with equal members is enough.
    kept = buckets.select("bucket", "size", "members").distinct().groupBy("size", "members").agg(F.min("bucket").alias("bucket"))
    own = buckets.join(kept.select("bucket"), "bucket", "left_semi").select("id", "bucket", "size").distinct()
    own = own.groupBy("id").agg(F.collect_list(F.struct("bucket", "size")).alias("own"))
    own = broadcast_if_small(saved(own, "members"), SHIPPED_MEMBERS)
    texts = documents.select(F.col("doc_id").alias("id"), "text").join(own, "id")
    members = texts.select("id", "own.bucket", "own", F.pandas_udf(_packed_set, "binary")("text").alias("set"))
    members = members.select("id", F.col("bucket").alias("buckets"), "set", F.inline("own"))
    # Blocks meet in pairs; a bucket of one block is its only pair.
    count = F.ceil(F.col("size") / SMALL_BUCKET).cast("int")
    members = members.withColumn("block", F.pmod(F.xxhash64("id", "bucket"), count).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), count - 1)))
    members = members.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, key = [], None

        def result() -> pd.DataFrame:
            return _compare(key[0], pd.concat(held) if len(held) > 1 else held[0], similarity)

        for batch in batches:
            keys = batch[["bucket", "low", "high"]].to_numpy()
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            found = []
            for start, end in zip([0, *edges], [*edges, len(batch)], strict=True):
                if end == start:
                    continue
                if held and tuple(keys[start]) != key:
                    found.append(result())
                    held = []
                key = tuple(keys[start])
                held.append(batch.iloc[start:end])
            if found:
                yield pd.concat(found)
        if held:
            yield result()

    dealt = members.select("bucket", "low", "high", "block", "id", "buckets", "set")
    ordered = dealt.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
    return ordered.mapInPandas(compare, "id long, root long, links long")


def components(edges: DataFrame) -> DataFrame:
    """The smallest id that each id hangs together with, from rows (id, root) with ``root`` below or equal to ``id``.

    Each round points all neighbours of an id to the smallest of them, first the larger ones, then the
    smaller ones, until every id points straight to its component's smallest.
    """
    edges = saved(edges.where("id != root").distinct(), "components")
    while True:
        roots = edges.select(F.col("root").alias("id")).distinct()
        repeated = edges.groupBy("id").count().where("count > 1").select("id")
        if edges.join(roots, "id", "left_semi").isEmpty() and repeated.isEmpty():
            return edges
        both = edges.unionByName(edges.select(F.col("root").alias("id"), F.col("id").alias("root")))
        least = both.groupBy("id").agg(F.least(F.min("root"), F.first("id")).alias("least"))
        larger = both.where("root > id").join(least, "id").select(F.col("root").alias("id"), F.col("least").alias("root"))
        larger = larger.where("id != root").distinct()
        least = larger.groupBy("id").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "id").select(F.col("root").alias("id"), F.col("least").alias("root"))
        smaller = smaller.unionByName(least.select("id", F.col("least").alias("root")))
        edges = saved(smaller.where("id != root").distinct(), "components")


def _ids_repeat(documents: DataFrame) -> bool:
    return not documents.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").isEmpty()


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``number``, an id of each row's own in the order of ``doc_id``; rows without an id have none."""
    placed = with_positions(rows, "number", F.col("doc_id"), F.xxhash64("text"))
    return placed.withColumn("number", F.when(F.col("doc_id").isNotNull(), F.col("number")))


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """Class and number of links of each document, from the columns ``doc_id`` and ``text``.

    Returns one row for each document: ``doc_id``, ``class_id`` (the smallest id of all
    documents that it hangs together with by links or equal sets), ``links`` (other texts,
    by their sets, that are at least ``similarity`` alike) and ``copies`` (documents with the same
    set, itself included). Texts below five words are one shingle. Texts without words, null
    ones as empty ones, are equal only to the same text. A document without an id has no class.
    If an id stands on several rows, each row is judged by its own text.
    """
    bound_batches(documents.sparkSession)
    documents = documents.select("doc_id", "text")
    if _ids_repeat(documents):
        rows = _numbered(documents)
        found = near_duplicates(rows.select(F.col("number").alias("doc_id"), "text"), similarity, recall)
        names = rows.where("number is not null").select("number", "doc_id")
        found = found.toDF("number", "class_number", "links", "copies").join(names, "number", "left")
        found = found.join(names.toDF("class_number", "class_id"), "class_number", "left")
        return found.select("doc_id", "class_id", "links", "copies")
    sketch = F.pandas_udf(_sketch, "set_key string, firsts array<int>")
    sketched = saved(documents.select("doc_id", sketch("text").alias("s")).select("doc_id", "s.*"), "sketches")
    texts = sketched.groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("firsts").alias("firsts"), F.count("*").alias("copies")
    )
    texts = saved(texts, "texts")
    sketches = texts.where("firsts is not null and id is not null").select("id", "firsts")
    done, buckets = 0, None
    needed = FIRST_RUNS
    while done < needed:
        found, depth = _find_buckets(sketches, range(done, needed))
        buckets = found if buckets is None else buckets.unionByName(found)
        done, needed = needed, max(needed, runs_needed(depth, similarity, recall))
    linked = saved(_compare_buckets(documents, buckets, similarity), "links")
    links = linked.groupBy("id").agg(F.sum("links").alias("links"))
    classes = texts.select("set_key", "id", "copies").join(links, "id", "left").join(components(linked.select("id", "root")), "id", "left")
    classes = classes.select(
        "set_key", F.coalesce("root", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links"), "copies"
    )
    return sketched.select("doc_id", "set_key").join(classes, "set_key").select("doc_id", "class_id", "links", "copies")


def drop_near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One document of each class, that with the smallest id, with all its columns; documents without an id stay."""
    if _ids_repeat(documents):
        rows = _numbered(documents.select("doc_id", "text", F.struct("*").alias("row")))
        rows = rows.select(F.col("number").alias("doc_id"), "text", "row")
        return drop_near_duplicates(rows, similarity).select("row.*")
    others = near_duplicates(documents, similarity).where("doc_id != class_id").select("doc_id")
    return documents.join(others, "doc_id", "left_anti").select(*documents.columns)
