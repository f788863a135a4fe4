"""URL filtering by listed canonical URLs: a blocked Bloom filter, then an exact hash join.

A listed entry is a host and the start of a path; it fits that host, its subdomains and
every path that starts so. A URL is looked up under each host suffix and path start that an
entry could have. Most of these keys are in no list: the Bloom filter, whose size is capped
and which every task holds, removes nearly all of them. The few that pass meet the list in
an exact join, so false hits never reach a verdict. All steps are SQL expressions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# A block is four 64-bit words, and an entry sets one bit in each. At the cap the filter takes some
# 6 MB; a longer list only lets more false hits through to the join.
WORDS = 4
ENTRIES_PER_BLOCK = 16
MOST_BLOCKS = 1 << 17


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A to Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).alias("block")


def _bits(key: Column) -> list[Column]:
    """One bit in each word of the block, from a second hash."""
    second = F.xxhash64(key, F.lit("bits"))
    places = (F.shiftright(second, 6 * k).bitwiseAND(63).cast("int") for k in range(WORDS))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]


def bloom_filter(keys: DataFrame) -> tuple[DataFrame, int]:
    """The filter of the column ``key`` as rows (block, words), and its number of blocks."""
    blocks = min(MOST_BLOCKS, keys.count() // ENTRIES_PER_BLOCK + 1)
    words = [F.bit_or(bit).alias(f"word{k}") for k, bit in enumerate(_bits(F.col("key")))]
    return keys.groupBy(_block(F.col("key"), blocks)).agg(*words), blocks


def possible_hits(keys: DataFrame, listed: DataFrame) -> DataFrame:
    """Rows of ``keys`` whose ``key`` may be listed; every listed one passes."""
    blocks, count = bloom_filter(listed)
    present = F.lit(True)
    for k, bit in enumerate(_bits(F.col("key"))):
        present &= F.col(f"word{k}").bitwiseAND(bit) == bit
    placed = keys.withColumn("block", _block(F.col("key"), count)).join(F.broadcast(blocks), "block")
    return placed.where(present).select(*keys.columns)


def judge_urls(pages: DataFrame, listed: DataFrame, otherwise: str = ALLOW) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to rows with a ``url``, replacing columns of these names.

    ``listed`` has ``host``, ``path`` (a path's start) and ``verdict``. Of the entries that
    fit a URL, the one with the longest text wins; without any, ``rule`` is null and
    ``verdict`` is ``otherwise``. A null url, or one without ``://``, has an empty host and path.
    Repeated entries count once; if they disagree, ``block`` wins.
    """
    entries = listed.where("host is not null and path is not null and verdict is not null")
    entries = entries.groupBy(F.concat("host", "path").alias("key"), "host", "path").agg(F.max("verdict").alias("verdict"))
    shape = entries.agg(
        F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(0)).alias("labels"),
        F.sort_array(F.collect_set(F.char_length("path"))).alias("lengths"),
    ).first()
    rows = pages.drop("host", "path", "rule", "verdict", "_url")
    rows = rows.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    labels = F.split("host", r"\.")
    ends = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(shape.labels, 1)))),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    lengths = F.filter(F.array(*map(F.lit, shape.lengths)).cast("array<int>"), lambda n: n <= F.char_length("path"))
    starts = F.transform(lengths, lambda n: F.substring(F.col("path"), F.lit(1), n))
    pairs = F.flatten(F.transform(ends, lambda end: F.transform(starts, lambda start: F.concat(end, start))))
    urls = rows.where("host != ''").select("host", "path").distinct()
    keys = urls.select(F.struct("host", "path").alias("_url"), F.explode(pairs).alias("key"))
    exact = possible_hits(keys, entries).join(entries, "key")
    longest = F.max(F.struct(F.char_length("key"), F.char_length("host"), F.col("key").alias("rule"), "verdict"))
    judged = exact.groupBy("_url").agg(longest.alias("won")).select("_url.host", "_url.path", "won.rule", "won.verdict")
    return rows.join(judged, ["host", "path"], "left").select(
        *(c for c in rows.columns if c not in ("host", "path")),
        "host", "path", "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"),
    )
