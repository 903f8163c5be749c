"""Encoding texts with the ``tokenizers`` library, remembering the ids of words already seen.

A byte-pair model encodes each pre-token on its own, so a text's ids are those
of its pre-tokens in order.  For texts in Latin-1 the pre-tokens are found here
with a regular expression and only new ones go to the library's model; other
texts go through the library whole.  The ids are the library's in either case.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

MOST_WORDS = 250_000  # in each of two generations of remembered words; about 130 MB together

#: The letters, numbers and white space of Latin-1.
LETTERS, NUMBERS, SPACES = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", "\\t-\\r \x85\xa0"
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
BYTE_LEVEL = re.compile(rf"{_ENDINGS}| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
                        rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")
WORD_LEVEL = re.compile(rf"{_ENDINGS}|[{LETTERS}]+|[{NUMBERS}]|[^{SPACES}{LETTERS}{NUMBERS}]+")


def _byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class _Words(dict):
    """Pre-token -> its ids as little-endian unsigned 32-bit numbers.

    When the dictionary is full, its words become the older generation, which is
    dropped next time except for words that were used since.
    """

    def __init__(self, model):
        self.tokenize, self.characters, self.older = model.tokenize, _byte_characters(), {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= MOST_WORDS:
            self.older = dict(self)
            self.clear()
        if (ids := self.older.get(word)) is None:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        if word.isascii() and word.isprintable():
            mapped = word.replace(" ", self.characters[32])
        else:
            mapped = word.encode("utf-8").decode("latin-1").translate(self.characters)
        return array("I", [token.id for token in self.tokenize(mapped)]).tobytes()


class Encoder:
    """``encode(text)`` gives the ids of a text, without special tokens, as 32-bit numbers in bytes."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.size = self.tokenizer.get_vocab_size()
        self.lower = self.tokenizer.normalizer is not None
        self.find = (WORD_LEVEL if self.lower else BYTE_LEVEL).findall
        self.words = _Words(self.tokenizer.model)

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        return b"".join(map(self.words.__getitem__, self.find(text.lower() if self.lower else text)))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per Python worker, which keeps its words from task to task."""
    return Encoder(path)
