"""Phrases whose words stand together more often than apart, per language.

Every word opens a window of up to four words, which its neighbours' columns give: the same
column of words moved up by one, two and three places. Only whole windows are counted, padded with
nulls where a piece of text ends. A ROLLUP over the counted windows then sums ever shorter
beginnings, which gives the count of every phrase of one to four words.

Words travel as numbers, and windows end before words and pairs too rare for any phrase that holds
them to be frequent, so that little is shuffled.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.memory import bound_batches
from strata.llm.ranks import saved, with_positions

MOST_WORDS = 4
LEAST_COUNT = 30
KEPT_PERCENT = 80
SCALE = 2_000_000
BEST = 2_000
# Frequent words and pairs go to every task up to these numbers (some 350 and 32 MB).
MOST_NUMBERED = 2_000_000
MOST_PAIRS = 4_000_000
SHARES = 64
# Texts worked on at a time, which bounds the memory of a task.
SLICE_ROWS = 250
UNDETERMINED = "und"

PIECE_END = r"[.,;:!?\n-\r]"
PLAIN = bytes.maketrans(string.ascii_uppercase.encode() + b".,;:!?\x0b\x0c\r\t", string.ascii_lowercase.encode() + b"\n" * 9 + b" ")
WORDS = [f"w{k}" for k in range(1, MOST_WORDS + 1)]


def _split(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text with A to Z lower-cased, a line end between pieces, and empty words between spaces."""
    return text.translate(PLAIN).replace(b"\n", b" \n ").split(b" ")


def _texts(rows: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    return zip(rows["lang"].to_pylist(), rows["text"].cast(pa.binary()).to_pylist())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = defaultdict(Counter)
        for lang, text in _texts(batch):
            found[lang].update(_split(text))
        for lang, words in found.items():
            del words[b""], words[b"\n"]
            columns = [pa.repeat(lang, len(words)), pa.array(words.keys(), pa.binary()), pa.array(words.values(), pa.int64())]
            yield pa.record_batch(columns, ["lang", "word", "count"])


def _shipped_numbers(numbers: DataFrame) -> Broadcast:
    """The number of each word by language. Empty words between spaces have -1, which leaves them out."""
    known = defaultdict(lambda: {b"": -1})
    table = numbers.select("lang", "word", "number").toArrow()
    for lang, word, number in zip(*(column.to_pylist() for column in table.columns)):
        known[lang][word] = number
    return numbers.sparkSession.sparkContext.broadcast(dict(known))


def _shipped_pairs(pairs: DataFrame) -> Broadcast:
    """Sorted pairs of numbers, each as one number."""
    joined = pairs.select((F.shiftleft("w1", 32) + F.col("w2")).alias("pair")).toArrow()["pair"].to_numpy()
    return pairs.sparkSession.sparkContext.broadcast(np.sort(joined))


def _end_at_rare_pairs(row: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Put a 0 between any two numbers that are no frequent pair."""
    both = (row[:-1] << 32) + row[1:]
    at = np.searchsorted(pairs, both)
    known = np.append(pairs, -1)[at] == both
    return np.insert(row, np.flatnonzero(~known & (row[:-1] > 0) & (row[1:] > 0)) + 1, 0)


def _numbered_windows(texts: DataFrame, numbers: Broadcast, size: int, pairs: Broadcast | None = None) -> DataFrame:
    """(w1, w2, ...) for every numbered word of every text, null from where the piece of text, or what is frequent in it, ends."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ended = numbers.value, np.zeros(1, np.int64)
        for batch in batches:
            for first in range(0, batch.num_rows, SLICE_ROWS):
                found = [ended]
                for lang, text in _texts(batch.slice(first, SLICE_ROWS)):
                    if lang in known:
                        words = _split(text)
                        # A word without a number ends the piece, as line ends do.
                        found += [np.fromiter(map(known[lang].get, words, repeat(0)), np.int64, len(words)), ended]
                row = np.concatenate(found)
                row = row[row >= 0]
                if pairs is not None:
                    row = _end_at_rare_pairs(row, pairs.value)
                starts, padded = np.flatnonzero(row), np.append(row, np.zeros(size, np.int64))
                columns, over = [], np.zeros(len(starts), bool)
                for k in range(size):
                    word = padded[starts + k]
                    over = over | (word == 0)
                    columns.append(pa.array(word, pa.int64(), mask=over))
                yield pa.record_batch(columns, WORDS[:size])

    return texts.mapInArrow(windows, ", ".join(f"{word} long" for word in WORDS[:size]))


def _plain_windows(texts: DataFrame) -> DataFrame:
    """(lang, w1, w2, ...) for every word of every text as it is, null where the piece of text has ended."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    pieces = texts.select("lang", F.explode(F.split(lowered, PIECE_END)).alias("piece"))
    filled = pieces.select("lang", F.btrim("piece", F.lit(" \t")).alias("piece")).where("piece != ''")
    split = filled.select("lang", F.split("piece", "[ \t]+").alias(WORDS[0]))
    rest = F.greatest(F.size(WORDS[0]) - 1, F.lit(0))
    for before, after in zip(WORDS, WORDS[1:]):
        split = split.withColumn(after, F.slice(before, F.lit(2), rest))
    return split.select("lang", F.inline(F.arrays_zip(*WORDS)))


def _beginnings(windows: DataFrame, least: int, *keys: str) -> DataFrame:
    """Count whole windows, then sum up their beginnings; ``words`` tells how many words of a window are left."""
    counted = windows.groupBy(*keys, *WORDS).count()
    summed = counted.rollup(*keys, *WORDS).agg(F.sum("count").alias("count"), F.grouping_id().alias("summed"))
    summed = summed.withColumn("words", F.lit(MOST_WORDS) - F.bit_count("summed")).drop("summed")
    # The last word that is left must be one, not padding.
    return summed.where((F.col("count") >= least) & (F.col("words") >= 1) & F.get(F.array(*WORDS), F.col("words") - 1).isNotNull())


def count_phrases(documents: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Phrases of one to four words that occur ``least`` times or more in a language's texts.

    Reads ``text`` and ``lang`` (null: ``und``). Returns ``lang``, ``phrase`` (joined by spaces), ``words``
    and ``count``, and for each language a row with 0 words and a null phrase that counts all its words.
    Letters A to Z are lower-cased; the signs ``.,;:!?`` and line ends end a piece of text.

    Where frequent words are too many to send to every task, words travel as they are; where frequent
    pairs are, windows don't end at rare ones. Both shuffle more and count the same.
    """
    bound_batches(documents.sparkSession)
    texts = documents.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text").where("text is not null")
    words = texts.mapInArrow(_count_words, "lang string, word binary, count long")
    words = saved(words.groupBy("lang", "word").agg(F.sum("count").alias("count")), "words")
    sizes = words.groupBy("lang").agg(F.sum("count").alias("count"))
    sizes = sizes.select("lang", F.lit(None).cast("string").alias("phrase"), F.lit(0).alias("words"), "count")

    frequent = words.where(F.col("count") >= least)
    if frequent.count() > MOST_NUMBERED:
        phrases = _beginnings(_plain_windows(texts), least, "lang")
        return phrases.select("lang", F.concat_ws(" ", *WORDS).alias("phrase"), "words", "count").unionByName(sizes)

    numbers = with_positions(frequent, "number", F.col("count").desc(), F.col("lang"), F.col("word"))
    numbers = numbers.withColumn("number", F.col("number") + 1)
    shipped = _shipped_numbers(numbers)
    pairs = _numbered_windows(texts, shipped, 2).where("w2 is not null").groupBy("w1", "w2").count()
    pairs = saved(pairs.where(F.col("count") >= least).select("w1", "w2"), "pairs")
    windows = _numbered_windows(texts, shipped, MOST_WORDS, _shipped_pairs(pairs) if pairs.count() <= MOST_PAIRS else None)
    phrases = _beginnings(windows, least)
    for word in WORDS:
        name = numbers.select(F.col("number").alias(word), F.col("word").cast("string").alias(f"{word}_name"), F.col("lang").alias(f"{word}_lang"))
        phrases = phrases.join(name, word, "left")
    phrase = F.concat_ws(" ", *(f"{word}_name" for word in WORDS))
    return phrases.select(F.col("w1_lang").alias("lang"), phrase.alias("phrase"), "words", "count").unionByName(sizes)


def _part(first: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def mine_collocations(documents: DataFrame, least: int = LEAST_COUNT, best: int = BEST, kept_percent: int = KEPT_PERCENT) -> DataFrame:
    """The ``best`` phrases of two to four words of each language, by how seldom their parts occur without each other.

    A phrase cut after its first words scores ``SCALE * a / (l + r)``, rounded down, where ``a`` counts the phrase and
    ``l`` and ``r`` its parts; the cut that scores lowest counts, the earliest of equal ones. A phrase is left
    out if a longer one that holds it occurs in ``kept_percent`` percent of its places or more. Returns ``lang``,
    ``rank`` (from 1), ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``; equal scores are
    ranked by ``a``, then by the phrase's bytes. Null texts count nothing.
    """
    counts = saved(count_phrases(documents, least), "phrases")
    phrases = counts.where("words >= 2").withColumnRenamed("count", "a")
    parts = counts.where("words between 1 and 3")

    inner = reduce(DataFrame.unionByName, [
        phrases.where(F.col("words") == size).select("lang", "a", F.explode(
            F.array(*(_part(first, part) for part in range(2, size) for first in range(1, size - part + 2)))
        ).alias("phrase"))
        for size in range(3, MOST_WORDS + 1)
    ]).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    wide = "decimal(38,0)"
    covered = F.col("longer").cast(wide) * 100 >= F.col("a").cast(wide) * kept_percent
    kept = phrases.join(inner, ["lang", "phrase"], "left").where(F.coalesce(~covered, F.lit(True)))

    cuts = kept.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": _part(1, F.col("k")), "last": _part(F.col("k") + 1, F.col("words") - F.col("k"))})
    left = parts.select("lang", F.col("phrase").alias("first"), F.col("count").alias("l"))
    right = parts.select("lang", F.col("phrase").alias("last"), F.col("count").alias("r"))
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "last"])
    scored = scored.withColumn("score", F.expr(f"(cast(a as {wide}) * {SCALE}) div (cast(l as {wide}) + r)"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    lowest = lowest.select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r")

    # The best of each share of a language first, so that no task sorts all phrases of one.
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    first = lowest.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
    ranked = first.where(F.col("rank") <= best).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    sizes = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    top = ranked.where(F.col("rank") <= best).join(F.broadcast(sizes), "lang")
    return top.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
