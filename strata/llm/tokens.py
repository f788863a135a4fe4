"""Token ids of whole texts from a public tokenizer's file, fast on repeated and on new words.

Both supported kinds of tokenizer split a text into words before they merge anything, and
most of their time goes into that. Here Python splits texts of common characters, each task
keeps the ids of the words it has met, and new words go straight to the tokenizer's merge
model. Whatever holds other characters goes through the whole tokenizer.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from operator import attrgetter
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.memory import bound_batches

ID_BYTES = 4
# Some 200 MB of words and ids.
REMEMBERED_WORDS = 1_000_000
# Some 40 MB, for tasks that share their memory with what earlier steps left behind.
FEW_REMEMBERED_WORDS = 200_000
LONGEST_REMEMBERED = 64
# Results go back in slices of so many texts, so that a task never holds those of a whole batch.
SLICE_ROWS = 256
PART_CHARS = 1 << 20

# Words of common characters as the tokenizers split them: with their leading space, or lower-cased without white space.
SPACED_WORDS = re.compile(
    r" ?[a-zA-ZÀ-ÖØ-öø-ÿ]+|'(?:[stmd]|re|ve|ll)| ?[0-9]+| ?[^\sa-zA-ZÀ-ÖØ-öø-ÿ0-9]+|\s+(?!\S)|\s+"
)
BARE_WORDS = re.compile(r"[a-zß-öø-ÿ]+|'(?:[stmd]|re|ve|ll)|[0-9]|[^\sa-zß-öø-ÿ0-9]+")
# Common characters are ASCII and Latin-1 letters.
UNCOMMON = re.compile(r"[^ -~\nÀ-ÖØ-öø-ÿ]")
CHUNK = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
OTHER_SPACE = re.compile(r"[^\S \n]")
WORD_END = re.compile(r"\S(?=[ \n])")
PROBE = "It's  12.5 o'clock,\n\n we'LL see_it: ÉTÉ déjà  \n (x2)!? I'd SAY'T 'twas... "


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write a printable byte as itself and the others as letters from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(0x100) if byte not in printable]
    return {byte: chr(0x100 + k) for k, byte in enumerate(others)}


BYTE_LETTERS = _byte_letters()
TOKEN_ID = attrgetter("id")


class WordwiseEncoder:
    """Encodes texts to little-endian 32-bit ids, as the tokenizer does without adding special tokens.

    The string of a special token in a text becomes that token.
    """

    def __init__(self, definition: str, remembered_words: int = REMEMBERED_WORDS):
        self._most = remembered_words
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._added = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        self.largest_id = max(self._tokenizer.get_vocab().values(), default=0)
        self._known: dict[str, bytes] = {}
        self._split = next((split for split in (SPACED_WORDS.findall, self._bare_words) if self._agrees(split)), None)

    @staticmethod
    def _bare_words(text: str) -> list[str]:
        return BARE_WORDS.findall(text.lower())

    def _agrees(self, split) -> bool:
        """Whether words split this way have the tokenizer's ids."""
        return b"".join(map(self._merged, split(PROBE))) == self._whole(PROBE)

    def _merged(self, word: str) -> bytes:
        """Ids of one word from the merge model alone."""
        if word.isascii() and word[-1] > " ":
            # At most a leading space needs another letter.
            written = BYTE_LETTERS[0x20] + word[1:] if word[0] == " " else word
        else:
            written = word.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array("I", map(TOKEN_ID, self._model.tokenize(written))).tobytes()

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _common(self, text: str) -> bool:
        return not UNCOMMON.search(text) and not any(token in text for token in self._added)

    def _chunk(self, chunk: str) -> bytes:
        return b"".join(map(self._merged, self._split(chunk))) if self._common(chunk) else self._whole(chunk)

    def _parts(self, text: str) -> Iterator[str]:
        """Cut a very long text where a word ends."""
        start = 0
        while len(text) - start > PART_CHARS and (end := WORD_END.search(text, start + PART_CHARS)):
            yield text[start : end.end()]
            start = end.end()
        yield text[start:]

    def _ids(self, text: str) -> bytes:
        if self._split is not None and self._common(text):
            words, learn = self._split(text), self._merged
        elif self._split is None or OTHER_SPACE.search(text):
            return self._whole(text)
        else:
            words, learn = CHUNK.findall(text), self._chunk
        ids = list(map(self._known.get, words))
        for k, found in enumerate(ids):
            if found is None:
                # The word may have been learnt earlier in this text.
                ids[k] = self._known.get(words[k]) or learn(words[k])
                if len(words[k]) <= LONGEST_REMEMBERED:
                    self._known[words[k]] = ids[k]
        return b"".join(ids)

    def encode(self, texts: Sequence[str | None]) -> Iterator[bytes]:
        """The ids of each text in order; a null text has none."""
        for text in texts:
            if len(self._known) > self._most:
                self._known.clear()
            yield b"".join(map(self._ids, self._parts(text or "")))


@lru_cache(2)
def encoder(definition: str, remembered_words: int = REMEMBERED_WORDS) -> WordwiseEncoder:
    """The encoder of this process for a tokenizer definition."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordwiseEncoder(definition, remembered_words)


def read_definition(tokenizer_path: str) -> str:
    """The text of a tokenizer's JSON file; only the caller's machine needs the file."""
    return Path(tokenizer_path).read_text(encoding="utf-8")


def token_ids(spark: SparkSession, text: Column, tokenizer_path: str, remembered_words: int = REMEMBERED_WORDS) -> Column:
    """Binary column of little-endian 32-bit ids of each whole text; null texts give an empty value.

    Each Python process keeps the ids of about ``remembered_words`` words; fewer take less memory and more time.
    """
    bound_batches(spark)
    definition = spark.sparkContext.broadcast(read_definition(tokenizer_path))

    @F.pandas_udf("binary")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = encoder(definition.value, remembered_words)
        for texts in batches:
            for first in range(0, len(texts), SLICE_ROWS):
                yield pd.Series(list(own.encode(texts.iloc[first : first + SLICE_ROWS].tolist())), dtype=object)

    return ids(text)
