from __future__ import annotations

import hashlib
import random

from strata.llm.repeats import collapse, find_periodic_runs, longest_lyndon_words, periodic_runs, run_digests


def every_run(words: list, least_length: int, least_exponent: int) -> list[tuple[int, int, int]]:
    """Runs found by trying every period at every position."""
    found = []
    for period in range(1, len(words) // least_exponent + 1):
        for start in range(len(words) - period):
            if start and words[start - 1] == words[start - 1 + period]:
                continue
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            run = words[start:end]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if len(run) >= max(least_length, least_exponent * period) and not smaller:
                found.append((start, len(run), period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(rng: random.Random) -> list[str]:
    """Made-up words with repeated phrases that overlap, nest and break off."""
    words: list[str] = []
    while len(words) < rng.randint(0, 70):
        phrase = rng.choices("abcde"[: rng.randint(1, 5)], k=rng.randint(1, 6))
        words += phrase * rng.choice([1, 1, 4, 5, 7])
        del words[len(words) - rng.randint(0, 2) :]
    return words


def test_lyndon_words_equal_those_found_by_comparing_rotations():
    rng = random.Random(1)
    for _ in range(500):
        word = [rng.randint(0, rng.choice([1, 2, 4])) for _ in range(rng.randint(0, 16))]
        longest = [
            max(end - k for end in range(k + 1, len(word) + 1) if all(word[k:end] < word[j:end] for j in range(k + 1, end)))
            for k in range(len(word))
        ]
        assert longest_lyndon_words(word) == longest


def test_runs_equal_those_found_by_trying_all_periods():
    rng, total = random.Random(2), 0
    for _ in range(1500):
        words = repetitive(rng)
        for least_length, least_exponent in ((6, 4), (2, 2), (4, 3)):
            runs = every_run(words, least_length, least_exponent)
            assert periodic_runs(words, least_length, least_exponent) == runs, words
            total += len(runs)
    assert total > 5000


def test_long_text_of_one_phrase():
    words = [str(k) for k in range(3000)] * 30
    assert periodic_runs(words) == [(0, 90000, 3000)]
    assert collapse(words, [(0, 90000, 3000)]) == words[:3000]


def test_documents_keep_their_rows_and_columns(spark):
    rng = random.Random(3)
    # Made-up texts, odd ones first.
    texts = [None, "", " \t\n ", "a " * 6, "a " * 5, "x\x0bx\x0cx\rx\nx\tx", "a\xa0a a\xa0a a\xa0a"] + [" ".join(repetitive(rng)) for _ in range(40)]
    rows = [(None if k == 3 else k % 30, text, "kept") for k, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string").withColumnRenamed("runs", "start")
    found = find_periodic_runs(documents)
    assert found.columns == ["doc_id", "text", "start", "runs", "collapsed"]
    assert found.count() == len(rows)
    digests = sorted(map(tuple, run_digests(found).collect()), key=repr)
    expected = []
    for doc_id, text, _ in rows:
        words = [w for w in "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ") if w]
        runs = every_run(words, 6, 4)
        start, length, period = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=(None, None, None))
        inside = {k for at, size, q in runs for k in range(at + q, at + size)}
        lines = "".join(f"{at},{size},{q}\n" for at, size, q in runs)
        left = " ".join(w for k, w in enumerate(words) if k not in inside)
        sums = [hashlib.sha256(x.encode()).hexdigest() for x in (lines, left)]
        expected.append((doc_id, len(runs), start, length, period, length and 1000 * length // period, *sums))
    assert digests == sorted(expected, key=repr)
    assert find_periodic_runs(documents.limit(0)).collect() == []
