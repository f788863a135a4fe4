"""Vectorised text features: character n-grams and words of many texts as numpy arrays.

Texts are worked on in blocks of bounded size, so one very long text never needs
arrays as long as itself for its characters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np

BLOCK_CHARS = 1 << 17
FACTOR = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(1)
def _word_characters() -> np.ndarray:
    """For each code point: is it a letter, a digit or a mark inside a word?"""
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)


@lru_cache(1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return values ^ (values >> np.uint64(31))


def _segments(texts: Sequence[str | None], overlap: int) -> Iterator[tuple[int, str]]:
    """Cut texts into parts of at most a block: overlapping ones, or (overlap 0) ones cut at white space."""
    for number, text in enumerate(texts):
        text = text or ""
        start = 0
        while len(text) - start > BLOCK_CHARS:
            end = start + BLOCK_CHARS
            if not overlap:
                end = max(text.rfind(" ", start + 1, end), text.rfind("\n", start + 1, end))
                if end < 0:
                    end = text.find(" ", start + BLOCK_CHARS)
                if end < 0:
                    break
            yield number, text[start:end]
            start = end - overlap
        yield number, text[start:]


def _blocks(texts: Sequence[str | None], overlap: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text number of each part, length of each part with its separator, code points) of each block."""
    numbers: list[int] = []
    parts: list[str] = []
    size = 0

    def block() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        lengths = np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts))
        joined = "\n".join(parts) + "\n"
        return np.array(numbers), lengths, np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)

    for number, part in _segments(texts, overlap):
        part = part.lower()
        if parts and size + len(part) > BLOCK_CHARS:
            yield block()
            numbers, parts, size = [], [], 0
        numbers.append(number)
        parts.append(part)
        size += len(part) + 1
    if parts:
        yield block()


def character_ngrams(
    texts: Sequence[str | None], sizes: Sequence[int], bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (text numbers, hashed n-grams below 2**bits) for each block and n-gram size.

    Letters are lower-cased; every other character counts as a space. Text numbers rise.
    """
    for numbers, lengths, codes in _blocks(texts, max(sizes) - 1 or 1):
        part = np.repeat(np.arange(len(numbers), dtype=np.int32), lengths)
        part[np.cumsum(lengths) - 1] = -1
        codes = np.where(_letters()[codes], codes, np.uint32(32)).astype(np.uint64)
        rolled = codes
        with np.errstate(over="ignore"):
            for size in range(1, max(sizes) + 1):
                if size > 1:
                    rolled = rolled[:-1] * np.uint64(1_000_003) + codes[size - 1 :]
                if size in sizes and len(rolled):
                    inside = (part[: len(rolled)] == part[size - 1 :]) & (part[: len(rolled)] >= 0)
                    hashed = ((rolled[inside] + np.uint64(size)) * FACTOR) >> np.uint64(64 - bits)
                    yield numbers[part[: len(rolled)][inside]], hashed.astype(np.int64)


@lru_cache(2)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2**64."""
    with np.errstate(over="ignore"):
        up = np.cumprod(np.full(count, 1_000_003, np.uint64))
        down = np.cumprod(np.full(count, pow(1_000_003, -1, 1 << 64), np.uint64))
    return up, down


def word_hashes(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of all texts in order, and the bounds of each text's words.

    A word is a run of letters and digits, lower-cased. Text i has the words
    ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    hashes, counts = [], np.zeros(len(texts) + 1, np.int64)
    for numbers, lengths, codes in _blocks(texts):
        inside = _word_characters()[codes]
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts, ends = edges[::2], edges[1::2]
        size = 1 << max(len(codes) - 1, BLOCK_CHARS).bit_length()
        up, down = _powers(size)
        with np.errstate(over="ignore"):
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * up[: len(codes)])])
            hashes.append(mix((sums[ends] - sums[starts]) * down[starts]))
        words = np.diff(np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)])))
        np.add.at(counts, numbers + 1, words)
    return np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), np.cumsum(counts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words of one text; a shorter text is one shingle, an empty one none."""
    if not len(words):
        return words
    with np.errstate(over="ignore"):
        size = min(size, len(words))
        rolled = words[: len(words) - size + 1].copy()
        for k in range(1, size):
            rolled = rolled * np.uint64(1_000_003) + words[k : len(words) - size + 1 + k]
    return mix(rolled)
