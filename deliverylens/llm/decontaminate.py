"""Finding benchmark passages in training documents with spaced seeds.

Texts are compared as lower-case words without punctuation.  A seed is a fixed
mask over neighbouring words; the positions it leaves out may differ.  Any
twelve aligned words with two or fewer substitutions hold a complete match of
one of the three masks, so hashing the masked words of benchmark and documents
and joining the hashes finds every such overlap.  Around each hit the two texts
are then aligned and counted.

Items of fewer than twelve words are too common to prove anything inside a text;
they match only where they fill a whole line.

The benchmark is taken in blocks of bounded size, each searched in all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import with_computed

MASKS = ((0, 1, 2, 3, 4, 5), (0, 1, 2, 4, 6, 7), (0, 2, 3, 6, 7, 8))
SPAN, MOST_CHANGED = 12, 2
LEAKS = "leaks array<struct<item_id:long,first_word:int,n_words:int,n_equal:int>>"
_WORD = re.compile(r"[^\W_]+")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _seeds(ids: np.ndarray, mask: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which every masked word is known, and the hashes of these words."""
    n = len(ids) - mask[-1]
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    at = np.flatnonzero(ids[:n])
    for offset in mask[1:]:
        at = at[ids[at + offset] != 0]
    key = np.full(len(at), len(mask), np.uint64)
    for offset in mask:
        key = (key ^ ids[at + offset].astype(np.uint64)) * _FACTOR
        key ^= key >> np.uint64(29)
    return at, key


class BenchmarkBlock:
    """Seed index of some benchmark items.  Items without words never match."""

    def __init__(self, items: list[tuple]):
        self.items = [item for item, _ in items]
        self.vocabulary: dict[str, int] = {}
        number = self.vocabulary.setdefault
        self.texts = [np.array([number(w, len(self.vocabulary) + 1) for w in words], np.int64) for _, words in items]
        self.short: dict[tuple, list] = {}
        for item, words in items:
            if 0 < len(words) < SPAN:
                self.short.setdefault(tuple(words), []).append(item)
        keys, owners, places = [], [], []
        for owner, text in enumerate(self.texts):
            for mask in MASKS if len(text) >= SPAN else ():
                at, key = _seeds(text, mask)
                keys.append(key)
                places.append(at)
                owners.append(np.full(len(at), owner))
        join = lambda parts, kind: np.concatenate(parts) if parts else np.empty(0, kind)
        keys = join(keys, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners, self.places = keys[order], join(owners, np.int64)[order], join(places, np.int64)[order]

    def find(self, texts: list) -> list[list[dict]]:
        """For each text, its overlaps with the block's items, one per item and alignment."""
        out = [[] for _ in texts]
        known = self.vocabulary.get
        parts = [np.array([known(w, 0) for w in words_of(text)], np.int64) for text in texts]
        gap = np.zeros(SPAN, np.int64)
        starts = np.cumsum([0] + [len(p) + SPAN for p in parts])
        ids = np.concatenate([x for p in parts for x in (p, gap)]) if parts else gap
        hits = set()
        for mask in MASKS:
            at, key = _seeds(ids, mask)
            first, last = np.searchsorted(self.keys, key, "left"), np.searchsorted(self.keys, key, "right")
            at, first, last = (x[last > first] for x in (at, first, last))
            doc = np.searchsorted(starts, at, "right") - 1
            for i, place, a, b in zip(doc.tolist(), (at - starts[doc]).tolist(), first.tolist(), last.tolist()):
                hits.update((i, owner, place - q) for owner, q in zip(self.owners[a:b].tolist(), self.places[a:b].tolist()))
        for doc, owner, shift in sorted(hits):
            if found := self._overlap(self.texts[owner], parts[doc], shift):
                out[doc].append({"item_id": self.items[owner], **found})
        for text, leaks in zip(texts, out) if self.short else ():
            leaks += self._whole_lines(text)
        return out

    def _whole_lines(self, text: str | None) -> Iterator[dict]:
        at = 0
        for line in (text or "").split("\n"):
            words = tuple(words_of(line))
            for item in self.short.get(words, ()):
                yield {"item_id": item, "first_word": at, "n_words": len(words), "n_equal": len(words)}
            at += len(words)

    @staticmethod
    def _overlap(item: np.ndarray, words: np.ndarray, shift: int) -> dict | None:
        low, high = max(0, -shift), min(len(item), len(words) - shift)
        if high - low < SPAN:
            return None
        equal = item[low:high] == words[low + shift:high + shift]
        total = np.concatenate(([0], np.cumsum(equal)))
        good = np.flatnonzero(total[SPAN:] - total[:-SPAN] >= SPAN - MOST_CHANGED)
        if not len(good):
            return None
        a, b = int(good[0]), int(good[-1]) + SPAN
        return {"first_word": a + low + shift, "n_words": b - a, "n_equal": int(total[b] - total[a])}


def blocks(benchmark: DataFrame, most_words: int) -> Iterator[BenchmarkBlock]:
    """The benchmark's items in blocks of about ``most_words`` words, read one after another."""
    held, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        words = words_of(row["text"])
        held.append((row["item_id"], words))
        size += len(words)
        if size >= most_words:
            yield BenchmarkBlock(held)
            held, size = [], 0
    if held:
        yield BenchmarkBlock(held)


def overlaps(docs: DataFrame, benchmark: DataFrame, most_words: int = 500_000) -> DataFrame:
    """One row per overlap of a document with a benchmark item.

    Columns: ``doc_id, item_id, first_word`` (place in the document), ``n_words``
    (length of the overlap), ``n_equal``.  Null and wordless texts match nothing;
    repeated rows of either table are reported each; an empty table gives no rows.
    """
    out = None
    for block in blocks(benchmark, most_words):
        part = (with_computed(docs, ["text"], lambda texts, b=block: [b.find(texts)], LEAKS, ["doc_id"])
                .select("doc_id", F.inline("leaks")))
        out = part if out is None else out.unionByName(part)
    if out is None:
        return docs.select("doc_id", F.inline(F.from_json(F.lit("[]"), LEAKS.partition(" ")[2])))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, most_words: int = 500_000) -> DataFrame:
    """The documents without any overlap, with their own columns.

    Null and wordless texts stay, as do repeated rows without an overlap; an empty
    benchmark leaves all documents, an empty table none.
    """
    columns = docs.columns
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"), F.col("text").alias("_text"))
    for block in blocks(benchmark, most_words):
        rows = (with_computed(rows, ["_text"], lambda texts, b=block: [b.find(texts)], LEAKS)
                .where(F.size("leaks") == 0).drop("leaks"))
    return rows.select("_row.*")
