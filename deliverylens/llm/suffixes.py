"""Suffix arrays by linear grouping.

Suffixes are grouped by their Lyndon prefix, the longest prefix that is smaller
than all its proper suffixes.  Groups are processed in descending order.  Each
member points to the nearest smaller position before it; positions that are
pointed to get longer prefixes and move to new groups right above their old
ones.  Once all groups are final, following the same pointers from the suffixes
already in order puts the members of each group into place: no ranks are renamed
and nothing is sorted twice.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """Start positions of the suffixes of ``text`` in ascending order."""
    text = [*text, -1]  # an end below every symbol
    members: list[list[int]] = []
    at: dict[int, list[int]] = defaultdict(list)
    for i, symbol in enumerate(text):
        at[symbol].append(i)
    group = [0] * len(text)
    for symbol in sorted(at):
        for i in at[symbol]:
            group[i] = len(members)
        members.append(at[symbol])
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    above[-1] = -1

    smaller = list(range(-1, len(text) - 1))  # the nearest position before, known not to be larger
    done = bytearray(len(text))
    current = len(members) - 1
    while current >= 0:
        own = [i for i in members[current] if group[i] == current]
        for i in own:
            done[i] = 1
        for i in own:
            j = smaller[i]
            while j >= 0 and done[j]:
                j = smaller[j]
            smaller[i] = j
        moves = defaultdict(list)
        for j, times in Counter(smaller[i] for i in own).items():
            if j >= 0:
                moves[times, group[j]].append(j)
        for times, old in sorted(moves, reverse=True):
            new = len(members)
            members.append(moves[times, old])
            for j in members[new]:
                group[j] = new
            below.append(old)
            above.append(above[old])
            if above[old] >= 0:
                below[above[old]] = new
            above[old] = new
        current = below[current]

    sizes, free, place = Counter(group), {}, 0
    current = group[-1]  # the end's group is the lowest
    while current >= 0:
        free[current] = place
        place += sizes[current]
        current = above[current]
    order, placed = [0] * len(text), bytearray(len(text))
    order[0], placed[-1] = len(text) - 1, 1
    for i in range(len(text)):
        j = order[i] - 1
        while j >= 0 and not placed[j]:
            order[free[group[j]]] = j
            free[group[j]] += 1
            placed[j] = 1
            j = smaller[j]
    return order[1:]


def common_prefixes(text: Sequence[int], order: list[int]) -> list[int]:
    """For each suffix in order, the length of the prefix that it shares with the one before it."""
    rank, out, length = [0] * len(order), [0] * len(order), 0
    for r, i in enumerate(order):
        rank[i] = r
    for i, r in enumerate(rank):
        if r:
            j = order[r - 1]
            while i + length < len(text) and j + length < len(text) and text[i + length] == text[j + length]:
                length += 1
            out[r] = length
            length = max(length - 1, 0)
        else:
            length = 0
    return out
