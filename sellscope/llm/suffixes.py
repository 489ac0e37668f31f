"""Suffix arrays by grouping suffixes that share their longest Lyndon prefix."""

from __future__ import annotations


def suffix_array(symbols: list[int]) -> list[int]:
    """Order of all suffixes of ``symbols``, whose last symbol is the smallest and unique.

    Suffixes start out grouped by first symbol. Groups are taken in descending
    order. For each suffix of a group, a previous-smaller pointer names the last
    suffix before it in a lower group; that suffix's known prefix is followed by
    as many copies of this group's prefix as pointers reach it, so it moves to a
    new group right above its old one, the higher the more copies. In the end a
    group holds the suffixes with one and the same longest Lyndon prefix. A last
    scan emits each group's order: the suffixes whose remainder comes first are
    placed first. Both steps take linear time (besides sorting small integers),
    and no suffix is ever renamed and sorted again.
    """
    size = len(symbols)
    group, members, below, above = [0] * size, [], [], []
    places: dict[int, list[int]] = {}
    for i, symbol in enumerate(symbols):
        places.setdefault(symbol, []).append(i)
    for g, symbol in enumerate(sorted(places)):
        members.append(places[symbol])
        below.append(g - 1)
        above.append(g + 1)
        for i in places[symbol]:
            group[i] = g
    top = current = len(members) - 1
    above[top] = -1
    done = [False] * len(members)
    smaller = [-1] * size
    while current >= 0:
        own = sorted(i for i in members[current] if group[i] == current)
        members[current] = own
        copies: dict[int, int] = {}
        for i in own:
            j = i - 1
            while j >= 0 and (done[group[j]] or group[j] == current):
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                copies[j] = copies.get(j, 0) + 1
        done[current] = True
        moved: dict[tuple[int, int], list[int]] = {}
        for j, n in copies.items():
            moved.setdefault((n, group[j]), []).append(j)
        for n, old in sorted(moved, reverse=True):
            new, over = len(members), above[old]
            members.append(moved[n, old])
            done.append(False)
            below.append(old)
            above.append(over)
            above[old] = new
            if over >= 0:
                below[over] = new
            for j in members[new]:
                group[j] = new
        current = below[current]

    order, start, g, room = [0] * size, [0] * len(members), 0, 0
    while g >= 0:
        start[g] = room
        room += sum(1 for i in members[g] if group[i] == g)
        g = above[g]
    placed = [False] * size
    order[0], placed[size - 1] = size - 1, True
    for k in range(size):
        i = order[k] - 1
        while i >= 0 and not placed[i]:
            g = group[i]
            order[start[g]] = i
            start[g] += 1
            placed[i] = True
            i = smaller[i]
    return order


def neighbour_matches(symbols: list[int], order: list[int]) -> list[int]:
    """For every suffix, the symbols it shares with the suffix most like it."""
    size = len(symbols)
    rank = [0] * size
    for k, i in enumerate(order):
        rank[i] = k
    best, shared = [0] * size, 0
    for i in range(size):
        if rank[i] == 0:
            shared = 0
            continue
        j = order[rank[i] - 1]
        while i + shared < size and j + shared < size and symbols[i + shared] == symbols[j + shared]:
            shared += 1
        best[i] = max(best[i], shared)
        best[j] = max(best[j], shared)
        shared = max(0, shared - 1)
    return best
