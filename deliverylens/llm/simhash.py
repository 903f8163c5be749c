"""Near-duplicate groups of documents by SimHash and anchor-point covering.

Two 64-bit fingerprints that differ in at most 4 bits agree in one 32-bit half
up to 2 bits.  For each half, a covering code supplies anchors: the 2^27 words
whose first 31 bits form a Hamming codeword.  Every 32-bit value lies within one
bit of an anchor (the covering radius), so the value midway between two close
halves has an anchor that both reach within the radius plus half the half's
threshold.  Replicating each fingerprint to all anchors that near (17 at most
per half) brings every pair to be linked together at some anchor, where the
whole fingerprints are compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deliverylens.operators.skew import spread_join

from .components import components
from .frames import stored, with_computed

BITS = 31  # length of the Hamming code; bit 31 of a half is free
MAX_BITS = 4


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The text's SimHash as a signed 64-bit number; zero for a text without words.

    A-Z are lower-cased, words end at ASCII white space, shingles of ``shingle``
    words (all words, if fewer) are hashed with XXH64, seed 42, and a bit is set
    if more than half of the hashes set it.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    if len(words) > shingle:
        starts, ends = starts[:len(words) - shingle + 1], ends[shingle - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), (ends - 1).tolist())], ">u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, keep: list | None = None) -> DataFrame:
    """``docs`` with ``fingerprint`` (signed 64-bit)."""
    return with_computed(docs, ["text"], lambda texts: [[fingerprint(t, shingle) for t in texts]],
                         "fingerprint long", keep)


def _moves() -> list[np.ndarray]:
    """For each syndrome, the bit changes of weight 2 or less that lead from a half with it to an anchor."""
    moves = [[] for _ in range(BITS + 1)]
    single = [(0, 0)] + [(i, 1 << (i - 1)) for i in range(1, BITS + 1)]
    for i, (s, bit) in enumerate(single):
        moves[s] += [bit, bit | 1 << BITS] if i else [bit, 1 << BITS]
        for t, other in single[i + 1:] if i else []:
            moves[s ^ t].append(bit | other)
    return [np.array(m, np.int64) for m in moves]


def anchors(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All anchors near each fingerprint: row numbers, and anchors (those of the upper half marked by bit 32)."""
    moves = _moves()
    # XOR of the numbers (from 1) of the set bits among the first 31, bit by bit of the result.
    masks = [sum(1 << (i - 1) for i in range(1, BITS + 1) if i >> j & 1) for j in range(5)]
    rows, found = [], []
    for mark, half in ((0, values & 0xFFFFFFFF), (1 << 32, values >> 32 & 0xFFFFFFFF)):
        syndrome = sum((np.bitwise_count(half & mask).astype(np.int64) & 1) << j for j, mask in enumerate(masks))
        for s, change in enumerate(moves):
            at = np.flatnonzero(syndrome == s)
            rows.append(np.repeat(at, len(change)))
            found.append((half[at, None] ^ change).ravel() | mark)
    return np.concatenate(rows), np.concatenate(found)


def _replicate(batches):
    for batch in batches:
        rows, near = anchors(batch.column(0).to_numpy())
        taken = pa.array(rows)
        yield pa.RecordBatch.from_arrays([pa.array(near), batch.column(0).take(taken), batch.column(1).take(taken)],
                                         ["anchor", "fingerprint", "node"])


def _differing_bits(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64))  # of a signed number it would count the bits of its absolute value


def group_links(values: np.ndarray, nodes: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Links that join each component of one anchor's fingerprints: a spanning forest, not all pairs."""
    left, found = np.arange(len(values)), ([], [])
    while len(left):
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            at, front = front[0], front[1:]
            near = _differing_bits(values[left], values[at]) <= max_bits
            if near.any():
                new, left = left[near], left[~near]
                found[0].extend(nodes[new].tolist())
                found[1].extend([int(nodes[at])] * len(new))
                front = np.concatenate((front, new))
    return found


def _compare(max_bits: int):
    """Reads rows sorted by group (anchor and blocks) and yields links; holds one group at a time."""
    def close(groups: list) -> pa.RecordBatch:
        keys, values, nodes = (np.concatenate([g[i] for g in groups]) for i in range(3))
        first, second = [], []
        # In most groups a few rows meet: compare neighbours at growing distance, all groups at once.
        starts = np.flatnonzero(np.concatenate(([True], (keys[1:] != keys[:-1]).any(axis=1))))
        sizes = np.diff(np.append(starts, len(keys)))
        group = np.repeat(np.arange(len(starts)), sizes)
        small = np.flatnonzero(np.repeat(sizes <= 16, sizes))
        v, n, g = values[small], nodes[small], group[small]
        for step in range(1, 16):
            same = g[step:] == g[:-step]
            if not same.any():
                break
            near = same & (_differing_bits(v[step:], v[:-step]) <= max_bits)
            first += n[step:][near].tolist()
            second += n[:-step][near].tolist()
        for k in np.flatnonzero(sizes > 16):
            part = slice(starts[k], starts[k] + sizes[k])
            a, b = group_links(values[part], nodes[part], max_bits)
            first += a
            second += b
        return pa.RecordBatch.from_arrays([pa.array(first, pa.int64()), pa.array(second, pa.int64())], ["a", "b"])

    def run(batches):
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)], axis=1)
            values, nodes = batch.column(3).to_numpy(), batch.column(4).to_numpy()
            change = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1))
            if held and (keys[0] != held[-1][0][-1]).any():
                yield close(held)
                held = []
            if len(change):
                cut = change[-1] + 1
                yield close([*held, (keys[:cut], values[:cut], nodes[:cut])])
                held, keys, values, nodes = [], keys[cut:], values[cut:], nodes[cut:]
            held.append((keys, values, nodes))
        if held:
            yield close(held)

    return run


def near_links(prints: DataFrame, max_bits: int, block: int = 4096) -> DataFrame:
    """Links ``a, b`` between the nodes of ``prints`` (``fingerprint`` distinct, ``node``).

    The links have the same connected components as all pairs within
    ``max_bits``.  An anchor with more than ``block`` fingerprints is split into
    blocks and every two of its blocks are compared in a group of their own.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"anchors cover at most {MAX_BITS} differing bits, not {max_bits}")
    near = prints.select("fingerprint", "node").mapInArrow(_replicate, "anchor long, fingerprint long, node long")
    crowded = (near.groupBy("anchor").agg(F.count("*").alias("size")).where(F.col("size") > block)
               .select("anchor", F.ceil(F.col("size") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0)))
                      .otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = (near.join(crowded, "anchor", "left").select("*", F.coalesce(own, F.lit(0)).alias("own"))
              .select("anchor", "fingerprint", "node", "own", other.alias("other"))
              .select("anchor", F.least("own", "other").cast("long").alias("x"),
                      F.greatest("own", "other").cast("long").alias("y"), "fingerprint", "node"))
    groups = placed.repartition("anchor", "x", "y").sortWithinPartitions("anchor", "x", "y")
    return groups.mapInArrow(_compare(max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint, component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` reachable.  Null and wordless
    texts have fingerprint zero and are linked like any other.  Rows without a
    ``doc_id`` keep a null component and link nothing.
    """
    prints = stored(fingerprints(docs.select(F.col("doc_id").cast("long"), "text"), shingle, ["doc_id"]), "fingerprints")
    distinct = stored(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
                      "distinct-fingerprints")
    roots = components(near_links(distinct, max_bits))
    found = (distinct.join(roots, "node", "left")
             .select("fingerprint", F.coalesce("root", "node").alias("component_id")))
    return (spread_join(prints, found, ["fingerprint"])
            .select("doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    Rows that repeat a ``doc_id`` are copies: one of them stays.  Rows without a
    ``doc_id`` stay.
    """
    groups = near_duplicates(docs, shingle, max_bits)
    firsts = groups.where("doc_id = component_id").select("doc_id").distinct()
    chosen = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).join(firsts, "doc_id", "left_semi")
    return chosen.unionByName(docs.where("doc_id is null"))
