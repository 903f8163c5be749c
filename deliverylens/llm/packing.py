"""Packing documents into training sequences of fixed length.

Packing depends on lengths only, and there are at most ``capacity`` different
ones.  So Spark counts the pieces of each length, the plan is made once from
these counts, and every piece finds its place in the plan by its rank among the
pieces of its length.  The plan starts with the dominance reduction of Martello
and Toth: sets of one or two pieces that no other choice can beat are fixed for
good.  What remains is packed best-fit, longest first.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .frames import slices, stored
from .tokens import encoder

Plan = list[tuple[tuple[int, ...], int]]  # lengths in one sequence, and how many such sequences


def _reduce(counts: dict[int, int], capacity: int) -> Plan:
    """Fix sets that dominate every other set with the same longest piece; takes them from ``counts``."""
    plan, changed = [], True

    def fix(*lengths: int) -> None:
        nonlocal changed
        times = min(counts[x] // lengths.count(x) for x in lengths)
        if times:
            plan.append((lengths, times))
            changed = True
            for x in lengths:
                counts[x] -= times
                if not counts[x]:
                    del counts[x]

    while changed:
        changed = False
        for length in sorted(counts, reverse=True):
            if length not in counts:
                continue
            room = capacity - length
            if room in counts:
                fix(length, room)  # fills the sequence exactly
            if length not in counts or length != max(counts):
                continue
            rest = sorted(x for x in counts if x <= room and (x != length or counts[x] > 1))
            if not rest:
                fix(length)  # nothing fits beside it
                continue
            smallest = [x for x in rest[:3] for _ in range(min(3, counts[x] - (x == length)))][:3]
            two, three = sum(smallest[:2]), sum(smallest)
            if len(smallest) < 2 or two > room:
                fix(length, rest[-1])  # one more piece fits, so the longest is best
            elif len(smallest) < 3 or three > room:
                # Two more fit at most: the longest single one is best if no pair outweighs it.
                pairs = (x + rest[i] for x in rest if (i := bisect_left(rest, room - x + 1) - 1) >= 0)
                if rest[-1] >= max(pairs, default=0):
                    fix(length, rest[-1])
    return plan


def _best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Longest first, each into the fullest sequence with room; equal sequences are handled together."""
    rooms: list[int] = []
    open_: dict[int, list] = {}

    def put(room: int, lengths: tuple, times: int) -> None:
        if room not in open_:
            open_[room] = []
            insort(rooms, room)
        open_[room].append((lengths, times))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            i = bisect_left(rooms, length)
            if i == len(rooms):
                fit = capacity // length
                if left // fit:
                    put(capacity - fit * length, (length,) * fit, left // fit)
                if left % fit:
                    put(capacity - left % fit * length, (length,) * (left % fit), 1)
                break
            room = rooms[i]
            lengths, times = open_[room].pop()
            if not open_[room]:
                del open_[room], rooms[i]
            fit = min(room // length, left)
            used = min(times, left // fit)
            if used < times:
                put(room, lengths, times - used)
            put(room - fit * length, lengths + (length,) * fit, used)
            left -= fit * used
    return [x for found in open_.values() for x in found]


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """Sequences for ``counts`` pieces of each length, at most ``capacity`` long."""
    left = {length: n for length, n in counts.items() if n}
    return _reduce(left, capacity) + _best_fit(left, capacity)


def _slots(plan: Plan) -> tuple[np.ndarray, ...]:
    """The plan as runs of places, sorted by length and rank: length, first rank, first sequence, offset."""
    rows, used, sequence = [], {}, 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rank = used.get(length, 0)
            rows.append((length, rank, sequence, offset))
            used[length] = rank + times
            offset += length
        sequence += times
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 4).T)


def cut(docs: DataFrame, tokenizer: str, end_id: int, capacity: int, with_ids: bool = False) -> DataFrame:
    """Encoded pieces of every document: ``doc_id, piece, start, length, ids_crc32[, ids]``, and their
    ``part`` and ``place`` among the pieces of their length in that part."""
    def run(batches):
        encode, end = encoder(tokenizer).encode, end_id.to_bytes(4, "little")
        part, seen = TaskContext.get().partitionId(), {}
        for batch in batches:
            for rows in slices(batch):
                out = []
                for doc, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
                    ids = encode(text) + end
                    n = len(ids) // 4
                    stop = (n - 1) % capacity + 1
                    begin = piece = 0
                    while begin < n:
                        raw, length = ids[4 * begin:4 * stop], stop - begin
                        place = seen[length] = seen.get(length, -1) + 1
                        out.append((doc, piece, begin, length, zlib.crc32(raw), part, place, *([raw] * with_ids)))
                        begin, stop, piece = stop, stop + capacity, piece + 1
                columns = list(zip(*out)) or [[]] * len(types)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"] + ["ids"] * with_ids
    types = [pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()] + [pa.binary()] * with_ids
    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long, part int, place long"
              + ", ids binary" * with_ids)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024, with_ids: bool = False) -> DataFrame:
    """Every document's pieces with their place: ``sequence_id`` and ``offset``, gapless from 0.

    A document (its ids and ``end_id``; a null text has only that) stays whole if
    it fits into ``capacity`` ids.  A longer one is cut into full pieces, of which
    the first may be shorter.  ``with_ids`` adds the ids as little-endian unsigned
    32-bit numbers.  Repeated rows are packed each.
    """
    pieces = stored(cut(docs, tokenizer, end_id, capacity, with_ids), "pieces")
    sizes = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = _slots(plan_sequences(counts, capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(first, ["part", "length"])
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def place(batches):
        lengths, ranks, sequences, offsets = slots
        keys = (lengths << 48) + ranks
        for batch in batches:
            get = lambda name: batch.column(batch.schema.get_field_index(name))
            rank = get("before").to_numpy() + get("place").to_numpy()
            at = np.searchsorted(keys, (get("length").to_numpy() << 48) + rank, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*map(get, columns), pa.array(sequences[at] + rank - ranks[at]), pa.array(offsets[at])],
                [*columns, "sequence_id", "offset"])

    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
              + ", sequence_id long, offset long")
    return ranked.select(*columns, "before", "place").mapInArrow(place, schema)
