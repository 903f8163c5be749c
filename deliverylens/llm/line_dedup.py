"""Removing lines that many documents share, with levelled sorted runs of line hashes.

Documents arrive in batches, newest first.  A batch's lines are summarised as
one row per hash (how many documents hold it, the newest of them) and
merge-anti-joined with the earlier runs' settled hashes: those already found in
enough documents, whose newest holder is known.  What is left is added as a new
sorted run.  When a level has ``fanout`` runs they are merged into one run of
the next level, so the number of runs grows with the logarithm of the input.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.operators.skew import spread_join

from .frames import slices, stored, with_computed

BLANKS = " \t\n\r\x0b\x0c"
_LOWER = {c: c + 32 for c in range(65, 91)}
HASH = ["h1", "h2"]


def line_key(line: str) -> str:
    """A line's identity: ASCII white space stripped at both ends, A-Z lower-cased."""
    line = line.strip(BLANKS)
    return line.lower() if line.isascii() else line.translate(_LOWER)


def _hash(key: str) -> tuple[int, int]:
    raw = xxhash.xxh3_128_digest(key.encode("utf-8", "surrogatepass"))
    return int.from_bytes(raw[:8], "big", signed=True), int.from_bytes(raw[8:], "big", signed=True)


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per document and distinct line of at least ``min_chars`` code points: ``doc_id, h1, h2``."""
    def run(batches):
        for batch in batches:
            for part in slices(batch):
                ids, first, second = [], [], []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    found = {_hash(k) for k in map(line_key, (text or "").split("\n")) if len(k) >= min_chars}
                    ids += [doc] * len(found)
                    first += [h[0] for h in found]
                    second += [h[1] for h in found]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (ids, first, second)],
                                                 ["doc_id", *HASH])

    source = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    return source.mapInArrow(run, "doc_id long, h1 long, h2 long")


class LineRuns:
    """Levelled runs of ``h1, h2, n_docs, newest``, each sorted by hash and stored in the shared folder."""

    def __init__(self, min_docs: int, fanout: int = 4):
        self.min_docs, self.fanout, self.levels = min_docs, fanout, [[]]

    def merged(self) -> DataFrame | None:
        """One row per hash over all runs; None before the first batch."""
        runs = [run for level in self.levels for run in level]
        return self._merge(runs) if runs else None

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        return (reduce(DataFrame.unionByName, runs).groupBy(*HASH)
                .agg(F.sum("n_docs").alias("n_docs"), F.max("newest").alias("newest")))

    @staticmethod
    def _sorted_run(rows: DataFrame) -> DataFrame:
        return stored(rows.sortWithinPartitions(*HASH), "line-run")

    def add(self, lines: DataFrame) -> None:
        """Add a batch (``doc_id, h1, h2``, distinct) whose documents are all older than those before it."""
        fresh = lines.groupBy(*HASH).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("newest"))
        if (known := self.merged()) is not None:
            fresh = fresh.join(known.where(F.col("n_docs") >= self.min_docs), HASH, "left_anti")
        self.levels[0].append(self._sorted_run(fresh))
        for depth, level in enumerate(self.levels):
            if len(level) < self.fanout:
                break
            if depth + 1 == len(self.levels):
                self.levels.append([])
            self.levels[depth + 1].append(self._sorted_run(self._merge(level)))
            self.levels[depth] = []


def shared_lines(docs: DataFrame, min_chars: int, min_docs: int, batches: int) -> DataFrame:
    """Per document the hashes of the lines it loses: ``doc_id, drop`` (an array of ``h1, h2``)."""
    lines = stored(line_hashes(docs, min_chars).distinct(), "lines")
    low, high = lines.agg(F.min("doc_id"), F.max("doc_id")).first()
    runs = LineRuns(min_docs)
    if low is None:
        return lines.select("doc_id", F.array(F.struct(*HASH)).alias("drop"))
    bounds = [high + 1 - (high + 1 - low) * i // batches for i in range(batches + 1)]
    for above, start in zip(bounds, bounds[1:]):
        if start < above:
            runs.add(lines.where((F.col("doc_id") >= start) & (F.col("doc_id") < above)))
    common = runs.merged().where(F.col("n_docs") >= min_docs).drop("n_docs")
    lost = spread_join(lines, common, HASH, "inner").where("doc_id <> newest")
    return lost.groupBy("doc_id").agg(F.collect_list(F.struct(*HASH)).alias("drop"))


def _clean(min_chars: int):
    def compute(texts: list, drops: list) -> list:
        out, n_lines, n_dropped = [], [], []
        for text, drop in zip(texts, drops):
            lines = (text or "").split("\n")
            if drop:
                gone = {(d["h1"], d["h2"]) for d in drop}
                left = [x for x in lines if len(k := line_key(x)) < min_chars or _hash(k) not in gone]
            else:
                left = lines
            out.append(text if len(left) == len(lines) else "\n".join(left))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(left))
        return [out, n_lines, n_dropped]
    return compute


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 4) -> DataFrame:
    """``docs`` with the text freed of shared lines, and ``n_lines`` (before), ``n_dropped``.

    A line counts as shared if its key has at least ``min_chars`` code points and
    occurs in at least ``min_docs`` documents; it stays only in the largest
    ``doc_id`` that holds it, however often it stands there.  A null text has one
    empty line and stays null; rows that repeat a ``doc_id`` are one document;
    rows without a ``doc_id`` lose nothing.  Other columns pass through, except
    that ``n_lines`` and ``n_dropped`` replace columns of these names.
    """
    drops = shared_lines(docs, min_chars, min_docs, batches)
    columns = [F.col(f"`{c}`") for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    rows = docs.select(F.col("doc_id").cast("long").alias("_id"), F.struct(*columns).alias("_row"),
                       F.col("text").alias("_text"))
    both = rows.join(drops.withColumnRenamed("doc_id", "_id"), "_id", "left")
    done = with_computed(both, ["_text", "drop"], _clean(min_chars), "text string, n_lines long, n_dropped long", ["_row"])
    order = [c for c in docs.columns if c not in ("n_lines", "n_dropped")] + ["n_lines", "n_dropped"]
    return done.select("_row.*", "text", "n_lines", "n_dropped").select(*[F.col(f"`{c}`") for c in order])


def text_digest(text: str | None) -> str:
    return hashlib.sha256((text or "").encode("utf-8", "surrogatepass")).hexdigest()
