"""Ranked lexical search: the best documents of a whole table for every item of a query set.

The scores of many items and documents are one matrix product: a tile of items
by vocabulary holds the terms' weights, a tile of vocabulary by documents their
impacts.  Weights and impacts are whole numbers, and the product runs in dense
double precision, which BLAS does fastest; every partial sum is kept below 2^53,
where doubles are exact.  Each tile of documents leaves its best ones for every
item, equal scores ordered by ``doc_id``, and these are merged.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import slices, stored

ITEMS, ITEM_BYTES = 2000, 1 << 19  # how many items, and how much text of theirs, one pass over the documents searches for
VOCABULARY_TILE, DOCUMENT_TILE = 4096, 500
EXACT = 2 ** 53
HIGHEST_IMPACT = 10 ** 6
DIGITS = 16  # bits of the parts into which weights are split when sums could exceed EXACT

_TERM = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_TERM).split()


def exact_product(weights: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """``weights @ impacts`` for whole numbers, as 64-bit integers.

    The double-precision product is exact while a row's weights times the highest
    impact stay below 2^53; larger weights are split into digits first.
    """
    if not weights.size or int(weights.sum(axis=1).max()) * HIGHEST_IMPACT < EXACT:
        return (weights.astype(np.float64) @ impacts).astype(np.int64)
    low = weights & (1 << DIGITS) - 1
    return (exact_product(weights >> DIGITS, impacts) << DIGITS) + (low.astype(np.float64) @ impacts).astype(np.int64)


def best(scores: np.ndarray, doc_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Item numbers, document ids and scores of each item's ``k`` best documents with a score above 0."""
    order = np.argsort(doc_ids, kind="stable")
    # A stable sort by falling score leaves equal scores in order of their ids.
    top = order[np.argsort(-scores[:, order], axis=1, kind="stable")[:, :k]]
    found = np.take_along_axis(scores, top, axis=1)
    items, places = np.nonzero(found > 0)
    return items, doc_ids[top[items, places]], found[items, places]


def _lists(ends: list, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), pa.array(values, pa.int32()))


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms`` and, for terms of the vocabulary, their numbers ``terms`` and ``counts`` in the whole text."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        number = known.value.get
        for batch in batches:
            for part in slices(batch):
                sizes, ends, found, counts, end = [], [], [], [], 0
                for text in part.column(1).to_pylist():
                    words = terms(text)
                    ids = np.array([i for i in map(number, words) if i is not None], np.int32)
                    ids, n = np.unique(ids, return_counts=True)
                    end += len(ids)
                    sizes.append(len(words))
                    ends.append(end)
                    found.append(ids)
                    counts.append(n)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sizes, pa.int64()), _lists(ends, np.concatenate(found)),
                                                  _lists(ends, np.concatenate(counts))], ["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def _tile_search(docs: DataFrame, items: list, k: int) -> DataFrame:
    """``item`` (its number in ``items``), ``doc_id, score`` of the best documents of every task."""
    texts = [terms(text) for text in items]
    vocabulary = {term: i for i, term in enumerate(sorted({t for words in texts for t in words}))}
    counts = stored(term_counts(docs, vocabulary), "term-counts")
    n, total = counts.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    holders = {r["term"]: r["count"] for r in counts.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(vocabulary))]
    entries = [(vocabulary[term], row, times * weights[vocabulary[term]])
               for row, words in enumerate(texts) for term, times in Counter(words).items()]
    shared = docs.sparkSession.sparkContext.broadcast(np.array(sorted(entries), np.int64).reshape(-1, 3))

    def weight_tile(start: int) -> np.ndarray:
        first, last = np.searchsorted(shared.value[:, 0], [start, start + VOCABULARY_TILE])
        numbers, rows, values = shared.value[first:last].T
        tile = np.zeros((len(items), min(VOCABULARY_TILE, len(vocabulary) - start)), np.int64)
        tile[rows, numbers - start] = values
        return tile

    def scores(part: pa.RecordBatch) -> np.ndarray:
        sizes, ids, tf = part.column(1).to_numpy(), part.column(2), part.column(3).flatten().to_numpy().astype(np.int64)
        at, ids = np.repeat(np.arange(len(sizes)), pc.list_value_length(ids).to_numpy()), ids.flatten().to_numpy()
        length = 100 - 75 + 75 * sizes * n // total
        impact = 1_000_000_000 * tf // (1000 * tf + 8 * length[at])
        out = np.zeros((len(items), len(sizes)), np.int64)
        for start in range(0, len(vocabulary), VOCABULARY_TILE):
            tile = weight_tile(start)
            here = (ids >= start) & (ids < start + VOCABULARY_TILE)
            impacts = np.zeros((tile.shape[1], len(sizes)))
            impacts[ids[here] - start, at[here]] = impact[here]
            out += exact_product(tile, impacts)
        return out

    def run(batches):
        held = [np.empty(0, np.int64)] * 3
        for batch in batches:
            for part in slices(batch, DOCUMENT_TILE):
                found = best(scores(part), part.column(0).to_numpy(), k)
                rows = [np.concatenate(pair) for pair in zip(held, found)]
                order = np.lexsort((rows[1], -rows[2], rows[0]))
                item = rows[0][order]
                rank = np.arange(len(item)) - np.searchsorted(item, item)
                held = [r[order][rank < k] for r in rows]
        yield pa.RecordBatch.from_arrays([pa.array(r) for r in held], ["item", "doc_id", "score"])

    return counts.where("doc_id is not null and size(terms) > 0").mapInArrow(run, "item long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that match each item best, from rank 1.

    A term's weight falls with the number of documents that hold it; its impact
    rises with its occurrences in the document and falls with the document's
    length.  Only scores above 0 count, and equal scores rank by ascending
    ``doc_id``.  Null and empty texts match nothing; every row of ``items`` is an
    item of its own, and repeated documents rank each.  Documents without a
    ``doc_id`` count for the weights but are not returned.  Large tables of items
    are searched for in several passes.
    """
    spark = docs.sparkSession
    number, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(number // ITEMS, size // ITEM_BYTES) + 1
    kind = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    for i in range(passes):
        tile = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).select("item_id", "text").collect()
        if not tile:
            continue
        ranked = (_tile_search(docs, [r["text"] for r in tile], k)
                  .withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")))
                  .where(F.col("rank") <= k))
        names = spark.createDataFrame([(n, r["item_id"]) for n, r in enumerate(tile)], f"item long, item_id {kind}")
        found = found.unionByName(ranked.join(names, "item").select("item_id", "rank", "doc_id", "score"))
    return found
