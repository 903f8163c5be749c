"""Removing byte strings that an earlier document already has, with suffix arrays.

Every string of 50 bytes has an anchor: its 24-byte part with the smallest hash.
Equal strings have equal anchors, so it is enough to compare the pieces of text
around each anchor: runs of strings that have it in common.

Documents are dealt to blocks.  Each block first sends out its anchors' hashes and
learns which of them other blocks have too; only the pieces around those travel, each
different one once a block.  A piece that an earlier document has as a whole is a
repeat.  The others are cut down to what they can share with any piece around the same
anchor.  All different ones are then joined, and their suffix array (:mod:`.suffixes`)
shows which 50-byte strings they share, and with which document first.  An anchor, the
same in all of its pieces, counts as one symbol there.

The 50-byte strings around an anchor with very many different pieces are compared directly.
"""

from __future__ import annotations

from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .suffixes import suffix_array

LENGTH, ANCHOR = 50, 24
ROOM = LENGTH - ANCHOR  # bytes that a string has beside its anchor
CROWDED = 5000  # different pieces around one anchor
SYMBOLS_AT_ONCE = 1 << 18  # joined for one suffix array, unless one anchor has more
BLOCK_BYTES = 1 << 21
BUCKETS = 1 << 10  # of anchors, by the upper bits of their hashes; the lower 32 bits travel
PLACE_BITS = 22
BYTES_AT_ONCE = 1 << 16  # hashed at a time, so that they stay in the processor's cache
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F], np.uint64)
_NONE = np.uint64(2 ** 64 - 1)


def pieces(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each run of 50-byte strings with one anchor: its hash (42 bits) and place, and the run's first and last start.

    ``data`` is several texts that end at ``ends``; no string crosses an end.
    """
    crossing = np.sort((ends[:, None] - np.arange(1, LENGTH)).ravel())
    found = [(np.empty(0, np.int64),) * 4]
    for begin in range(0, len(data) - LENGTH + 1, BYTES_AT_ONCE):
        size = min(BYTES_AT_ONCE + LENGTH - 1, len(data) - begin)
        eight = np.ndarray(size - 7, np.uint64, data, begin, (1,))  # the eight bytes from every place on
        least = eight[:-16] * _FACTORS[0]
        least += eight[8:-8] * _FACTORS[1]
        least += eight[16:] * _FACTORS[2]
        least ^= least >> np.uint64(32)
        least *= _FACTORS[0]
        least >>= np.uint64(PLACE_BITS)
        least <<= np.uint64(PLACE_BITS)
        least |= np.arange(len(least), dtype=np.uint64)  # of equal hashes the leftmost is the smallest
        width = 1
        while width < ROOM + 1:
            step = min(width, ROOM + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        low, high = np.searchsorted(crossing, (begin, begin + len(least)))
        least[crossing[low:high] - begin] = _NONE
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        last = np.append(first[1:], len(least)) - 1
        taken = least[first] != _NONE
        first, last = first[taken], last[taken]
        anchor = least[first]
        place = (anchor & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
        hashes = (anchor - place.astype(np.uint64)) * _FACTORS[1] >> np.uint64(PLACE_BITS)  # the smallest are low: spread them again
        found.append((hashes.astype(np.int64), place + begin, first + begin, last + begin))
    return tuple(map(np.concatenate, zip(*found)))


def _joined(block: pa.Table) -> tuple[pa.Table, bytes, np.ndarray]:
    """A block's rows in a fixed order, their texts as one, and where each ends."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    texts = block.column("text").cast(pa.binary()).to_pylist()
    return block, b"".join(texts), np.cumsum([len(t) for t in texts], dtype=np.int64)


def _by_bucket(hashes: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The buckets of ascending hashes, and which of the hashes each has."""
    bucket = hashes >> 32
    begin = np.flatnonzero(np.diff(bucket, prepend=-1))
    for a, b in zip(begin.tolist(), [*begin[1:].tolist(), len(hashes)]):
        yield int(bucket[a]), slice(a, b)


def _anchors(key: tuple, block: pa.Table) -> pa.Table:
    _, data, ends = _joined(block)
    hashes = np.unique(pieces(data, ends)[0])
    low = hashes.astype(np.uint32)
    rows = [(bucket, low[part].tobytes()) for bucket, part in _by_bucket(hashes)]
    return pa.table([pa.array([r[0] for r in rows], pa.int32()), pa.array([key[0].as_py()] * len(rows), pa.int64()),
                     pa.array([r[1] for r in rows], pa.binary())], ["bucket", "block", "hashes"])


def _in_several(key: tuple, bucket: pa.Table) -> pa.Table:
    """For each block the hashes that other blocks have too."""
    rows = bucket.column("hashes").to_pylist()
    hashes = np.frombuffer(b"".join(rows), np.uint32)
    order = np.argsort(hashes)
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    several = np.zeros(len(hashes), bool)
    several[order[same]] = several[order[same + 1]] = True
    ends = np.cumsum([len(r) // 4 for r in rows]).tolist()
    full = hashes.astype(np.int64) + (key[0].as_py() << 32)
    shared = [full[a:b][several[a:b]].tobytes() for a, b in zip([0, *ends], ends)]
    return pa.table([bucket.column("block"), pa.array(shared, pa.binary())], ["block", "shared"])


#: Of each block's pieces in a bucket: the different ones joined, then numbers of these types; a piece has at most 76 bytes.
_NUMBERS = {"size": "B", "at": "B", "first": "q", "piece": "i", "place": "i", "begins": "i", "ends": "i"}
_PIECES = "bucket int, block long, pieces binary, " + ", ".join(f"{name} binary" for name in _NUMBERS)


def _packed(kind: str, numbers: list[int]) -> bytes:
    return array(kind, numbers).tobytes()


def _cut(key: tuple, block: pa.Table, shared: pa.Table) -> pa.Table:
    """The different pieces around shared anchors by bucket, each with its first document and its places there.

    ``begins`` and ``ends`` are the places of pieces that an earlier document of the block has.
    """
    block, data, ends = _joined(block)
    hashes, at, first, last = pieces(data, ends)
    doc = block.column("doc_id").to_numpy()[np.searchsorted(ends, first, "right")]
    order = np.argsort(hashes, kind="stable")  # documents stay in order
    hashes, at, first, last, doc = (x[order] for x in (hashes, at, first, last, doc))
    again = (hashes[1:] == hashes[:-1]) & (doc[1:] != doc[:-1])  # in several documents of this block
    known = np.frombuffer(b"".join(shared.column("shared").to_pylist()), np.int64)
    take = np.isin(hashes, np.concatenate((known, hashes[1:][again])))
    hashes, at, first, last, doc = (x[take] for x in (hashes, at, first, last, doc))

    rows = []
    for bucket, part in _by_bucket(hashes):
        seen, texts, ats, docs, which, places, begins, stops = {}, [], [], [], [], [], [], []
        for a, f, b, d in zip(at[part].tolist(), first[part].tolist(), last[part].tolist(), doc[part].tolist()):
            text = data[f:b + LENGTH]
            n = seen.setdefault((a - f, text), len(texts))
            if n == len(texts):
                texts.append(text)
                ats.append(a - f)
                docs.append(d)
            if docs[n] < d:
                begins.append(f)
                stops.append(b + LENGTH)
            else:
                which.append(n)
                places.append(f)
        rows.append((bucket, key[0].as_py(), b"".join(texts), *map(_packed, _NUMBERS.values(), ([len(t) for t in texts], ats, docs, which, places, begins, stops))))
    types = [pa.int32(), pa.int64(), *[pa.binary()] * (len(_NUMBERS) + 1)]
    columns = list(zip(*rows)) or [[]] * len(types)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "block", "pieces", *_NUMBERS])


def _longest_shared(sides: list[bytes]) -> list[int]:
    """For each string the length of the longest beginning that another one has too."""
    order, out, before = sorted(range(len(sides)), key=sides.__getitem__), [0] * len(sides), 0
    for i, j in zip(order, order[1:]):
        size = min(len(sides[i]), len(sides[j]))
        differing = int.from_bytes(sides[i][:size]) ^ int.from_bytes(sides[j][:size])
        shared = size - (differing.bit_length() + 7) // 8
        out[i], before = max(before, shared), shared
    out[order[-1]] = before
    return out


def _repeated_starts(groups: list[list[tuple[int, bytes, int]]]) -> list[list[list[int]]]:
    """For pieces by anchor (``the anchor's place, piece, first document``): the starts of 50-byte strings that a smaller first document has."""
    members = [piece for group in groups for piece in group]
    anchors = [256 + n for n, group in enumerate(groups) for _ in group]
    text, owner, offset = [], [], []
    for i, ((at, piece, _), anchor) in enumerate(zip(members, anchors)):
        symbols = [*piece[:at], anchor, *piece[at + ANCHOR:], 256 + len(groups) + i]  # a different end after each: no match crosses it
        text += symbols
        owner += [i] * len(symbols)
        offset += range(len(symbols))
    out, run, before = [[] for _ in members], [], None
    for suffix in suffix_array(text):
        i, start = owner[suffix], offset[suffix]
        if start > members[i][0] or start > len(members[i][1]) - LENGTH:
            continue  # shorter than 50 bytes
        string = text[suffix:suffix + ROOM + 1]
        if string != before:
            _note_repeats(run, out)
            run, before = [], string
        run.append((members[i][2], i, start))
    _note_repeats(run, out)
    starts = iter(out)
    return [[next(starts) for _ in group] for group in groups]


def _note_repeats(run: list[tuple[int, int, int]], out: list[list[int]]) -> None:
    """Add to ``out`` where one string starts (``document, piece, start``), except in its first document."""
    lowest = min(run, default=(0,))[0]
    for doc, i, start in run:
        if lowest < doc:
            out[i].append(start)


def _repeated_starts_of_many(group: list[tuple[int, bytes, int]]) -> list[list[int]]:
    """The same for one anchor by comparing the strings themselves; equal ones have it in the same place."""
    out = [[] for _ in group]
    for before in range(ROOM + 1):
        runs = defaultdict(list)
        for i, (at, piece, doc) in enumerate(group):
            if 0 <= at - before <= len(piece) - LENGTH:
                runs[piece[at - before:at - before + LENGTH]].append((doc, i, at - before))
        for run in runs.values():
            _note_repeats(run, out)
    return out


def repeated_spans(groups: list[dict[tuple[int, bytes], int]]) -> dict[tuple[int, bytes], list[tuple[int, int]]]:
    """What a smaller first document has of each piece, as ranges that may overlap.

    Each group has the different pieces around one anchor, ``(the anchor's place, piece): first document``.
    """
    spans, parts, waiting, size = {}, {}, [], 0

    def settle(compared: list, starts: list) -> None:
        for group, found in zip(compared, starts):
            for (at, part, _), own in zip(group, found):
                for piece, a in parts.pop((at, part)):
                    spans[piece] = [(a + o, a + o + LENGTH) for o in own]

    for group in groups:
        if len(group) < 2:
            continue
        before = _longest_shared([piece[:at][::-1] for at, piece in group])
        after = _longest_shared([piece[at + ANCHOR:] for at, piece in group])
        lowest: dict[tuple[int, bytes], int] = {}
        cut = [((a, piece[at - a:at + ANCHOR + b]), at - a, (at, piece), doc)
               for ((at, piece), doc), a, b in zip(group.items(), before, after) if a + b >= ROOM]
        for part, _, _, doc in cut:
            lowest[part] = min(doc, lowest.get(part, doc))
        for part, a, piece, doc in cut:
            if lowest[part] < doc:
                spans[piece] = [(a, a + len(part[1]))]
            elif len(lowest) > 1:
                parts.setdefault(part, []).append((piece, a))
        different = [(*part, doc) for part, doc in lowest.items()]
        if len(different) > CROWDED:
            settle([different], [_repeated_starts_of_many(different)])
        elif len(different) > 1:
            waiting.append(different)
            size += sum(len(part) - ANCHOR + 2 for _, part, _ in different)
            if size > SYMBOLS_AT_ONCE:
                settle(waiting, _repeated_starts(waiting))
                waiting, size = [], 0
    if waiting:
        settle(waiting, _repeated_starts(waiting))
    return spans


def _compare(bucket: pa.Table) -> pa.Table:
    """For each block the places of repeated strings."""
    rows = []
    groups: dict[bytes, dict[tuple[int, bytes], int]] = defaultdict(dict)
    for joined, *packed in zip(*(bucket.column(c).to_pylist() for c in ["pieces", *_NUMBERS])):
        sizes, ats, docs, *places = (memoryview(p).cast(kind).tolist() for kind, p in zip(_NUMBERS.values(), packed))
        own, end = [], 0
        for size, at, doc in zip(sizes, ats, docs):
            piece = at, joined[end:end + size]
            end += size
            group = groups[piece[1][at:at + ANCHOR]]
            if group.setdefault(piece, doc) > doc:
                group[piece] = doc
            own.append((piece, doc, group))
        rows.append((own, *places))
    spans = repeated_spans(list(groups.values()))
    for own, which, places, begins, ends in rows:
        for n, place in zip(which, places):
            piece, doc, group = own[n]
            for a, b in [(0, len(piece[1]))] if group[piece] < doc else spans.get(piece, ()):
                begins.append(place + a)
                ends.append(place + b)
    found = [pa.array([_packed("i", row[c]) for row in rows], pa.binary()) for c in (-2, -1)]
    return pa.table([bucket.column("block"), *found], ["block", "begins", "ends"])


def _remove(block: pa.Table, spans: pa.Table) -> pa.Table:
    block, data, ends = _joined(block)
    begins, stops = (np.frombuffer(b"".join(spans.column(c).to_pylist()), np.int32) for c in ("begins", "ends"))
    steps = np.bincount(begins, minlength=len(data) + 1) - np.bincount(stops, minlength=len(data) + 1)
    gone, text = np.cumsum(steps)[:-1] > 0, np.frombuffer(data, np.uint8)
    out = []
    for a, b in zip([0, *ends[:-1].tolist()], ends.tolist()):
        own = gone[a:b]
        if own.any():
            out.append((text[a:b][~own].tobytes(), b - a, int(own.sum()), int(own[0]) + int((own[1:] > own[:-1]).sum())))
        else:
            out.append((data[a:b], b - a, 0, 0))
    types = [pa.binary(), *[pa.int64()] * 3]
    return pa.table([block.column("doc_id"), *[pa.array(c, t) for c, t in zip(list(zip(*out)) or [[]] * 4, types)]],
                    ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, kept, n_bytes, n_removed, n_spans`` for every row of ``docs`` (``doc_id, text``).

    Each byte goes that lies in a 50-byte string which also starts in a document with a
    smaller ``doc_id``, judged on the texts as they came; ``kept`` is what remains of the UTF-8 bytes.
    A null text is empty.  Rows that repeat a ``doc_id`` are one document; rows without one stay whole.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id"), F.lit(size // BLOCK_BYTES + 1)).alias("block")
    # Grouped the same way three times, the texts are shuffled once.
    blocks = rows.where("doc_id is not null").select("doc_id", "text", block).groupBy("block")

    anchors = blocks.applyInArrow(_anchors, "bucket int, block long, hashes binary")
    shared = anchors.groupBy("bucket").applyInArrow(_in_several, "block long, shared binary")
    around = blocks.cogroup(shared.groupBy("block")).applyInArrow(_cut, _PIECES)
    spans = around.groupBy("bucket").applyInArrow(_compare, "block long, begins binary, ends binary")
    kept = blocks.cogroup(spans.groupBy("block")).applyInArrow(_remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    n_bytes = F.octet_length("text").cast("long")
    whole = rows.where("doc_id is null").select("doc_id", F.col("text").cast("binary").alias("kept"), n_bytes.alias("n_bytes"),
                                                F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"))
    return kept.unionByName(whole)
