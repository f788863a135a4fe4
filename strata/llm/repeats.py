"""Periodic runs of words: stretches that repeat a phrase of q words many times over.

Every run holds a Lyndon word of its period's length (one smaller than all its rotations), in
the order of the words or in the opposite one, and that word is the longest Lyndon word that
starts at its place. The longest ones at all places come from the first phase of a
suffix sorter by groups. Roots found so are extended to both sides as far as words agree at the
period's distance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.memory import bound_batches

WORD = re.compile(r"[^ \t-\r]+")
LEAST_LENGTH = 6
LEAST_EXPONENT = 4
# Times that words too rare for a run are taken out before runs are searched in what lies between.
SIEVES = 4
SLICE_ROWS = 64

Run = tuple[int, int, int]


def longest_lyndon_words(ranks: Sequence[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each position of a sequence.

    Positions are grouped by their known beginning, at first one item each. Groups are taken
    from the greatest down. The nearest position before a member that belongs to a smaller group
    begins with its own group's word followed by the member's; so it moves to a new group just
    above its old one. The word of a position's last group is its longest Lyndon word.
    """
    size = len(ranks)
    order = sorted(set(ranks))
    number = {rank: k for k, rank in enumerate(order)}
    group = [number[rank] for rank in ranks]
    members: list[list[int]] = [[] for _ in order]
    for position, k in enumerate(group):
        members[k].append(position)
    length = [1] * len(order)
    below, above = list(range(-1, len(order) - 1)), [*range(1, len(order)), -1]
    # The nearest position at or before each that is in a group still to come; shifted by one, 0 for none.
    open_at = list(range(size + 1))
    current = len(order) - 1
    while current >= 0:
        own = [position for position in members[current] if group[position] == current]
        for position in own:
            open_at[position + 1] = position
        followers: dict[int, int] = {}
        for position in own:
            at = position
            while open_at[at] != at:
                open_at[at] = at = open_at[open_at[at]]
            if at:
                followers[at - 1] = followers.get(at - 1, 0) + 1
        moved: dict[tuple[int, int], int] = {}
        for position, count in sorted(followers.items(), key=lambda item: -item[1]) if len(followers) > 1 else followers.items():
            old = group[position]
            new = moved.get((count, old))
            if new is None:
                new = moved[count, old] = len(length)
                length.append(length[old] + count * length[current])
                members.append([])
                upper = above[old]
                below.append(old)
                above.append(upper)
                above[old] = new
                below[upper] = new
            group[position] = new
            members[new].append(position)
        current = below[current]
    return [length[k] for k in group]


def _agreeing(words: np.ndarray, one: int, other: int, step: int) -> int:
    """How many words agree from two positions on, going in the direction of ``step``."""
    room = len(words) - max(one, other) if step > 0 else min(one, other) + 1
    found, block = 0, 32
    while found < room:
        block = min(block, room - found)
        a, b = one + step * found, other + step * found
        if step > 0:
            differ = words[a : a + block] != words[b : b + block]
        else:
            differ = (words[a - block + 1 : a + 1] != words[b - block + 1 : b + 1])[::-1]
        if differ.any():
            return found + int(differ.argmax())
        found, block = found + block, block * 4
    return found


def _runs_between(words: np.ndarray, least_length: int, least_exponent: int) -> set[Run]:
    """Runs of a sequence of word numbers."""
    runs: set[Run] = set()
    positions = np.arange(len(words))
    for ranks in (words, -words):
        lyndon = np.array(longest_lyndon_words(ranks.tolist()))
        # A run of so many periods holds at least one root less in a row.
        roots = np.ones(len(words), bool)
        for k in range(1, least_exponent - 1):
            later = positions + k * lyndon
            roots &= (later < len(words)) & (lyndon[np.minimum(later, len(words) - 1)] == lyndon)
        covered: dict[int, int] = {}
        for root in np.flatnonzero(roots).tolist():
            period = int(lyndon[root])
            if root + period <= covered.get(period, 0):
                continue
            end = root + period + _agreeing(words, root, root + period, 1)
            start = root - _agreeing(words, root - 1, root + period - 1, -1) if root else 0
            if end - start >= 2 * period:
                covered[period] = end
                if end - start >= max(least_length, least_exponent * period):
                    runs.add((start, end - start, period))
    return runs


def periodic_runs(
    words: Sequence[str], least_length: int = LEAST_LENGTH, least_exponent: int = LEAST_EXPONENT
) -> list[Run]:
    """(start, length, period) of all maximal runs of a text's words, in order of start, then period.

    A run is ``least_length`` words or more and ``least_exponent`` (at least 2) of its smallest periods or more.
    """
    numbers, _ = pd.factorize(np.array(words, dtype=object)) if len(words) else (np.zeros(0, np.int64), None)
    # Every word of a run occurs in it once in each full period. Rarer words split the text.
    stretches = np.zeros(len(numbers), np.int64)
    kept = np.arange(len(numbers))
    for _ in range(SIEVES):
        _, kinds, counts = np.unique(stretches * (len(numbers) + 1) + numbers[kept], return_inverse=True, return_counts=True)
        often = counts[kinds] >= least_exponent
        if often.all():
            break
        kept = kept[often]
        stretches = np.cumsum(np.diff(kept, prepend=-1) > 1)
    found: list[Run] = []
    edges = [*np.flatnonzero(np.diff(kept, prepend=-2) > 1).tolist(), len(kept)]
    for first, last in zip(edges, edges[1:]):
        if last - first >= least_length:
            start = int(kept[first])
            runs = _runs_between(numbers[start : start + last - first], least_length, least_exponent)
            found += [(start + at, length, period) for at, length, period in runs]
    return sorted(found, key=lambda run: (run[0], run[2]))


def collapse(words: Sequence[str], runs: Sequence[Run]) -> list[str]:
    """The words without those that a run holds after its first period."""
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        dropped[start + period] += 1
        dropped[start + length] -= 1
    return [word for word, inside in zip(words, np.cumsum(dropped).tolist()) if not inside]


def find_periodic_runs(
    documents: DataFrame, least_length: int = LEAST_LENGTH, least_exponent: int = LEAST_EXPONENT
) -> DataFrame:
    """Add ``runs`` (start, length and period in words, in order) and ``collapsed``, the text with each run cut to one period.

    Words are what white space (space, tab to carriage return) separates; ``collapsed`` joins the kept ones
    by one space. Columns of these names are replaced. A null or empty text has no runs and an empty
    ``collapsed``. Rows are neither merged nor dropped.
    """
    bound_batches(documents.sparkSession)

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            for first in range(0, len(texts), SLICE_ROWS):
                rows = []
                for text in texts.iloc[first : first + SLICE_ROWS]:
                    words = WORD.findall(text or "")
                    runs = periodic_runs(words, least_length, least_exponent)
                    named = [{"start": start, "length": length, "period": period} for start, length, period in runs]
                    rows.append((named, " ".join(collapse(words, runs) if runs else words)))
                yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    schema = "runs array<struct<start long, length long, period long>>, collapsed string"
    found = documents.withColumn("_found", F.pandas_udf(search, schema)("text"))
    return found.withColumns({c: F.col(f"_found.{c}") for c in ("runs", "collapsed")}).drop("_found")


def run_digests(found: DataFrame) -> DataFrame:
    """Per document the number of runs, its longest run, and digests of all runs and of the collapsed text.

    Ties for the longest go to the smallest start, then the smallest period; without a run its columns are null.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(run.length, -run.start, -run.period)))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    rows = found.select("doc_id", "runs", "collapsed", longest.alias("top"))
    length, start, period = (F.col("top").getField(name) for name in ("length", "col2", "col3"))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-start).alias("start"),
        length.alias("length"),
        (-period).alias("period"),
        F.floor(length * 1000 / -period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
