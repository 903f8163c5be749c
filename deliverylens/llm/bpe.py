"""Byte-pair encoding and decoding of whole documents, long ones by tree concatenation.

A text longer than :data:`PIECE` characters is cut into pieces of equal length
wherever the cuts fall, in the middle of a word if need be.  Spark tasks encode
the pieces side by side; neighbours are then joined two by two until one
encoding is left.  At each join a window that starts a few words before the cut
is encoded again and grown to the right until its last words are also words of
the right half.  A tokenizer splits text into words from left to right and
encodes each word on its own, so from a common word on both encodings are equal
and the joined ids are those of the whole text.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .frames import with_computed
from .tokens import encoder

PIECE = 1 << 15
WINDOW = 64  # characters of the right half that are encoded again at first
EDGE = 3  # words of the left half that a window encodes again: a cut can change two at most


class Half(NamedTuple):
    """The encoding of ``text[begin:end]``; its last ``edge_ids`` ids belong to the words from ``edge`` on."""

    begin: int
    end: int
    ids: bytes
    edge: int
    edge_ids: int


class Codec:
    """Encodes and decodes texts as the ``tokenizers`` library does with one vocabulary file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        self.remembered = encoder(path)
        added = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        size = self.library.get_vocab_size()
        tokens = [self.library.id_to_token(i) or "" for i in range(size)]
        self.joined = self.library.decoder is None
        if not self.joined:
            codes = {c: b for b, c in self.remembered.words.characters.items()}
            tokens = [bytes(codes[c] for c in t) if all(c in codes for c in t) else t.encode() for t in tokens]
        self.tokens = tokens

    def normal(self, text: str) -> str:
        """The text as the vocabulary has it, e.g. in lower case."""
        if not self.library.normalizer:
            return text
        return text.lower() if _latin(text) else self.library.normalizer.normalize_str(text)

    def words(self, text: str) -> list[str]:
        """The parts of a normalized text that are encoded each on its own."""
        if _latin(text):
            return self.remembered.find(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def ids(self, words: list[str]) -> bytes:
        return b"".join(map(self.remembered.words.__getitem__, words))

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as unsigned 32-bit numbers; none for a null or empty text."""
        if not text:
            return b""
        if self.added.search(text):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        return self.ids(self.words(self.normal(text)))

    def decode(self, ids: bytes) -> str:
        """The text of the ids, special tokens included."""
        tokens = map(self.tokens.__getitem__, memoryview(ids).cast("I"))
        return " ".join(tokens) if self.joined else b"".join(tokens).decode("utf-8", "replace")

    def leaf(self, text: str, begin: int) -> Half:
        words = self.words(text)
        return Half(begin, begin + len(text), self.ids(words), *self._edge(text, words, begin))

    def _edge(self, text: str, words: list[str], begin: int) -> tuple[int, int]:
        """Where the last words of ``text`` begin, and how many ids they have."""
        at = len(text) if words else 0
        for word in reversed(words[-EDGE:]):
            at = text.rindex(word, 0, at)
        return begin + at, len(self.ids(words[-EDGE:])) // 4

    def join(self, text: str, left: Half, right: Half) -> Half:
        """The encoding of both halves together; ``text`` is the whole one."""
        kept = left.ids[:len(left.ids) - 4 * left.edge_ids]
        size = WINDOW
        while True:
            end = min(right.begin + size, right.end)
            window, beyond = self.words(text[left.edge:end]), self.words(text[right.begin:end])
            # The window's end can change its last two words, but not where they begin.
            if len(beyond) > 1 and window[-2:] == beyond[-2:]:
                rest = right.ids[len(self.ids(beyond[:-2])):]
                return Half(left.begin, right.end, kept + self.ids(window[:-2]) + rest,
                            *self._joined_edge(left, right, window, beyond))
            if end == right.end:
                return Half(left.begin, right.end, kept + self.ids(window),
                            *self._edge(text[left.edge:end], window, left.edge))
            size *= 2

    def _joined_edge(self, left: Half, right: Half, window: list[str], beyond: list[str]) -> tuple[int, int]:
        """The right half's edge, if the words there are right; else that of the left half, which lies before them."""
        common = len(self.ids(beyond[:-2])) // 4
        if len(right.ids) // 4 - right.edge_ids >= common:
            return right.edge, right.edge_ids
        return left.edge, len(self.ids(window[:-2])) // 4 + len(right.ids) // 4 - common

    def concatenate(self, text: str, halves: list[Half]) -> bytes:
        """The ids of ``text``, whose pieces are encoded in ``halves``."""
        while len(halves) > 1:
            pairs = [self.join(text, a, b) for a, b in zip(halves[::2], halves[1::2])]
            halves = pairs + halves[2 * len(pairs):]
        return halves[0].ids


def _latin(text: str) -> bool:
    if text.isascii():
        return True
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """One codec per Python worker."""
    return Codec(path)


def encode(docs: DataFrame, tokenizer: str, convert=None, fields: str = "ids binary", keep: list | None = None,
           piece: int = PIECE) -> DataFrame:
    """``docs`` with the ids of their whole ``text`` in ``ids``, as unsigned 32-bit numbers.

    ``convert(codec, ids)`` may turn them into other values, one per column of
    ``fields``.  ``keep`` names the columns that stay (all by default).  Null and
    empty texts have no ids; repeated rows are encoded each; an empty table gives
    an empty one.
    """
    def values(found: list[bytes]) -> list:
        if convert is None:
            return [found]
        rows = [convert(codec(tokenizer), ids) for ids in found]
        return [list(c) for c in zip(*rows)] if rows else [[] for _ in fields.split(",")]

    names = [f.split()[0] for f in fields.split(",")]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in names]
    has_added = F.col("text").rlike(codec(tokenizer).added.pattern)  # their strings are found in the whole text
    is_long = F.coalesce((F.length("text") > piece) & ~has_added, F.lit(False))
    short = with_computed(docs.where(~is_long), ["text"], lambda texts: values([codec(tokenizer).encode(t) for t in texts]),
                          fields, keep)

    def cut(batches):
        for batch in batches:
            for i, (row, text) in enumerate(zip(batch.column("row").to_pylist(), batch.column("text").to_pylist())):
                text = codec(tokenizer).normal(text)
                for begin in range(0, len(text), piece):
                    others = batch.column("others").slice(i, 1) if begin == 0 else pa.nulls(1, batch.column("others").type)
                    yield pa.RecordBatch.from_arrays([pa.array([row]), pa.array([begin]), pa.array([text[begin:begin + piece]]),
                                                      others], parts.names)

    def encode_parts(begins, texts):
        halves = [codec(tokenizer).leaf(text, begin) for begin, text in zip(begins, texts)]
        return [[h.ids for h in halves], [h.edge for h in halves], [h.edge_ids for h in halves]]

    def concatenate(key: tuple, pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by("begin")
        texts = pieces.column("part").to_pylist()
        rest = zip(*[pieces.column(c).to_pylist() for c in ("begin", "ids", "edge", "edge_ids")])
        halves = [Half(begin, begin + len(text), *found) for text, (begin, *found) in zip(texts, rest)]
        made = values([codec(tokenizer).concatenate("".join(texts), halves)])
        return pa.Table.from_arrays([pieces.column("others").slice(0, 1), *[pa.array(v) for v in made]], ["others", *names])

    # Each long text is told from the others by its place in the input.
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in keep]).alias("others")
    long = docs.where(is_long).select(F.monotonically_increasing_id().alias("row"), "text", others)
    parts = T.StructType.fromDDL("row long, begin long, part string").add("others", long.schema["others"].dataType)
    encoded = with_computed(long.mapInArrow(cut, parts).repartition("row", "begin"), ["begin", "part"], encode_parts,
                            "ids binary, edge long, edge_ids long")
    made = T.StructType([parts["others"], *T.StructType.fromDDL(fields)])
    whole = encoded.groupBy("row").applyInArrow(concatenate, made)
    return short.unionByName(whole.select(*[F.col(f"others.`{c}`") for c in keep], *names))
